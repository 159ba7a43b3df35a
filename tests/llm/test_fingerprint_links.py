"""Similarity fingerprints and their links against plain Python versions."""

from __future__ import annotations

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from eddy.llm import fingerprint_links as links

#: Made-up texts with odd white space, repeated rows and few words.
TEXTS = [None, "", " \t\n", "one", "ONE", "two words", "Ä b\x0bc\x85d e　f G", "a b c d " * 300, "x " * 80_000 + "tail", "one"]


def plain_fingerprint(text, n=4):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, distance):
    """Lowest id that each id reaches, from all pairs of (id, fingerprint)."""
    root = {k: k for k, _ in prints}
    for a, p in prints:
        for b, q in prints:
            if (p ^ q).bit_count() <= distance and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {k: low if r == high else r for k, r in root.items()}
    return root


def test_fingerprints_take_the_majority_of_all_shingles(spark):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string")
    found = {r.doc_id: r.p % (1 << 64) for r in df.select("doc_id", links.text_fingerprint(F.col("text")).alias("p")).collect()}
    assert found == {k: plain_fingerprint(t) for k, t in enumerate(TEXTS)}


def clustered(seed, centres=40, members=12):
    """Fingerprints in chains of small changes, which link over long ways."""
    draw = random.Random(seed)
    out = {0}
    for _ in range(centres):
        value = draw.getrandbits(64)
        for _ in range(members):
            out.add(value)
            for _ in range(draw.randint(1, 7)):
                value ^= 1 << draw.randrange(64)
    return sorted(out)


@pytest.mark.parametrize("bands", [None, 5, 6, 8, 10])
def test_links_reach_all_close_fingerprints(spark, bands, monkeypatch):
    monkeypatch.setattr(links, "BLOCK", 5)
    prints = clustered(bands or 0)
    signed = lambda p: p - (1 << 64) if p >> 63 else p
    df = spark.createDataFrame([(signed(p),) for p in prints], "print bigint")
    edges = [(r.a % (1 << 64), r.b % (1 << 64)) for r in links.close_fingerprints(df, 4, bands).collect()]
    root = {p: p for p in prints}
    for a, b in edges:
        low, high = sorted((root[a], root[b]))
        root = {k: low if r == high else r for k, r in root.items()}
    assert root == plain_components([(p, p) for p in prints], 4)


def test_groups_of_documents(spark):
    draw = random.Random(3)
    vocabulary = [f"w{k}" for k in range(500)]
    texts = [*TEXTS]
    for _ in range(12):
        words = draw.choices(vocabulary, k=400)
        for _ in range(6):
            texts.append(" ".join(words))
            words[draw.randrange(400)] = "changed"
    rows = [(k, t, 0, "clash") for k, t in enumerate(texts)] + [(None, "one", 0, ""), (7, texts[7], 0, ""), (None, "alone", 0, "")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, root int, print string")
    found = links.fingerprint_groups(df).collect()
    wanted = plain_components([(k, plain_fingerprint(t)) for k, t in enumerate(texts)], 4)
    assert len(found) == len(rows)
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == wanted
    assert sorted((r.component_id is None, r.component_id) for r in found if r.doc_id is None) == [(False, 3), (True, None)]
    assert links.fingerprint_groups(df.where("false")).count() == 0
