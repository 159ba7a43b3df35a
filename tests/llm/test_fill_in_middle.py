"""Rearranged documents: cuts and forms against a plain version, and the
exact way back."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from eddy.llm import fill_in_middle

#: Made-up texts; some quote a sentinel or end like the start of one.
TEXTS = [None, "", "a", "one two", "é中 <S> quoted", "ends with <", "S> begins", "😀ab\n\n12 Çc", "word " * 50_000, " " * 3000 + "x" * 3000]


def plain_version(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    drawn = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(drawn[k : k + 8], 16) for k in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(units[a:b]) for a, b in ((0, low), (low, high), (high, None)))
    form = "spm" if h[3] % 100 < 20 else "psm"
    out = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), form, len(prefix), len(middle), out


def test_documents_are_arranged_as_drawn_and_come_back_whole(spark, monkeypatch):
    draw = random.Random(1)
    texts = TEXTS + ["".join(draw.choices("ab Zé中<>PSM\n", k=draw.randint(1, 40))) for _ in range(400)]
    rows = [(k, t, 1) for k, t in enumerate(texts)] + [(None, "no id, but a text", 1), (3, "one two", 1)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, n int")
    arranged = fill_in_middle.filled_in_middle(df)
    back = fill_in_middle.restored(F.col("text"), F.col("form")).alias("back")
    digest = fill_in_middle.restored_digest(F.col("text"), F.col("form")).alias("digest")
    found = arranged.select("*", back, digest).collect()
    assert len(found) == len(rows)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    for r, (doc_id, text, _) in zip(found, rows, strict=True):
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.text) == plain_version(doc_id, text)
        assert (r.doc_id, r.back, r.digest, r.output_sha256) == (doc_id, text or "", sha(text or ""), sha(r.text))
    assert fill_in_middle.filled_in_middle(df.where("false")).count() == 0


def test_units_are_found_across_stretches(monkeypatch):
    monkeypatch.setattr(fill_in_middle, "STRETCH", 5)
    for k, text in enumerate(["abc def, éé中 ghijklmnop q", "aaaaaaaaaaaaaaaaaaaa b", "中" * 9]):
        for doc_id in range(40 * k, 40 * k + 40):
            n, form, prefix, middle, pieces = fill_in_middle._arrange(memoryview(text.encode()), doc_id, 1)
            assert (n, form, prefix, middle, b"".join(pieces.stretches()).decode()) == plain_version(doc_id, text)
