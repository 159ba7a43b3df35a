"""The corpus pipeline from the raw tables to training sequences."""

from __future__ import annotations

from collections import defaultdict

import corpus_pipeline
from eddy.llm import leak_removal, near_duplicates, packing, secret_scan


def test_sequences_hold_the_clean_documents(spark, sf001, tmp_path):
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    # Invented rows: copies, an empty and a null text, a null id, a leaked question, a credential.
    good = docs.join(spark.read.parquet(f"{sf001}/labels.parquet").where("quality = 1 AND toxic = 0"), "doc_id").where("lang = 'en' AND n_chars > 800").first().text
    question = spark.read.parquet(f"{sf001}/benchmark.parquet").where("text IS NOT NULL").first().text
    extra = [(10**6, good), (10**6 + 1, good), (10**6 + 2, ""), (10**6 + 3, None), (None, good + " More of it."), (10**6 + 4, f"{good} {question}"),
             (10**6 + 5, " ".join(reversed(good.split())) + "\npassword = hunter2hunter2")]
    made = spark.createDataFrame(extra, "doc_id long, text string")
    docs.unionByName(made, allowMissingColumns=True).write.parquet(f"{tmp_path}/documents.parquet")

    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    texts, bins = defaultdict(str), defaultdict(list)
    for r in sorted(rows, key=lambda r: r.first):
        texts[r.doc_id] += r.text
        bins[r.bin_id].append(r)
    for members in bins.values():
        assert sum(r.length for r in members) == members[0].filled <= members[0].capacity <= max(packing.CAPACITY_COSTS)
    original = {r.doc_id: r.text for r in docs.collect()}
    changed = [k for k, t in texts.items() if k in original and t != original[k]]
    assert len(texts) > 50 and all("<" in texts[k] for k in changed)
    assert not texts.keys() & {10**6 + 2, 10**6 + 3, 10**6 + 4}
    assert "hunter2" not in "".join(texts.values())
    kept = spark.createDataFrame([(k, t) for k, t in texts.items()], "doc_id long, text string")
    assert near_duplicates.near_duplicate_classes(kept).where("n_links > 0").count() == 0
    assert leak_removal.leaked_documents(kept, spark.read.parquet(f"{tmp_path}/benchmark.parquet")).count() == 0
    assert secret_scan.scan_versions(kept)[0].where("n_assign + n_access + n_hex + n_private_key + n_web_token > 0").count() == 0
