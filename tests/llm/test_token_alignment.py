"""Alignments of two tokenizers against a comparison of all token pairs."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from functools import cache

import numpy as np
import pytest
import sentencepiece

from eddy.llm import token_alignment, vocabularies

tokenizers = pytest.importorskip("tokenizers")

#: Made-up texts: special strings, signs that a vocabulary can't give back, odd white space.
TEXTS = [None, "", "a", " ", "\n\n a  b\t", "<s> and <|endoftext|> are text", "a▁b", "é中文😀́ ½", "un" * 4000, "Straßenbahnhaltestelle, déjà-vu 12345"]


@cache
def libraries():
    """Both tokenizers as their own libraries load them, with the bytes of all tokens."""
    folder = os.environ["TOKENIZER_DIR"]
    first = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = {c: b for b, c in enumerate(vocabularies.byte_letters())}
    bytes_a = [bytes(letters[c] for c in first.id_to_token(k)) for k in range(first.get_vocab_size())]
    return first, second, bytes_a, vocabularies.piece_bytes(second)


def library_tokens(text):
    """Identifiers and bytes of all tokens of a text."""
    first, second, bytes_a, bytes_b = libraries()
    a, b = first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text)
    return a, [bytes_a[k] for k in a], b, [bytes_b[k] for k in b]


def plain_alignment(text):
    a, bytes_a, b, bytes_b = library_tokens(text) if text else ([], [], [], [])
    if not text or b"".join(bytes_a) != f" {text}".encode() or b"".join(bytes_b) != f" {text}".encode():
        return 0, 0, 0, [], ""
    spans = []
    for parts in (bytes_a, bytes_b):
        ends = np.cumsum([len(p) for p in parts]).tolist()
        spans.append(list(zip([0, *ends], ends)))
    links = [(a[i], b[j]) for i, (s, e) in enumerate(spans[0]) for j, (t, f) in enumerate(spans[1]) if s < f and t < e]
    shared = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
    groups = []
    for begin, end in zip([0, *shared], shared):
        sides = [",".join(str(k) for k, (s, e) in zip(ids, own) if begin <= s and e <= end) for ids, own in zip((a, b), spans)]
        groups.append("|".join(sides))
    return len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()


def test_alignments_equal_a_comparison_of_all_tokens(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "CHUNK_BYTES", 300)
    draw = random.Random(4)
    words = ["Haus", "unlikely", "zqx", "the", "the", "l'eau", "42", "naïve", "\n", "cab", "tion", "  ", "ing."]
    texts = [t for t in TEXTS if len(t or "") < 5000] + [" ".join(draw.choices(words, k=draw.randint(1, 60))) for _ in range(60)]
    rows = [(k, t, 1) for k, t in enumerate(texts)] + [(None, "the Haus", 1), (2, "a", 1)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, links int")
    paths = [vocabularies.default_vocabulary(n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    chunks = token_alignment.aligned_chunks(df, *paths, keep_groups=True)
    found = token_alignment.aligned_documents(chunks).collect()
    wanted = [(doc_id, *plain_alignment(text)) for doc_id, text, _ in rows]
    counts = Counter(link for row in wanted for link in row[4])
    top = {}
    for (_, b), n in counts.items():
        top[b] = max(top.get(b, 0), n)
    key = lambda row: tuple((v is None, v) for v in row)
    expected = [
        (d, a, b, g, len(links), sum(counts[x] == top[x[1]] for x in links), sum(counts[x] for x in links), sha) for d, a, b, g, links, sha in wanted
    ]
    got = [(r.doc_id, r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in found]
    assert sorted(got, key=key) == sorted(expected, key=key)
    assert all(hashlib.sha256(r.groups.encode()).hexdigest() == r.groups_sha256 for r in found if r.groups)
    assert {(r.a, r.b): r.links for r in token_alignment.pair_counts(chunks).collect()} == counts
    empty = token_alignment.aligned_chunks(df.where("false"), *paths)
    assert token_alignment.aligned_documents(empty).count() == 0


def test_ends_are_aligned_over_long_and_short_stretches():
    draw = random.Random(9)
    for _ in range(300):
        n = draw.choice((1, 5, 40, 2000))
        cuts = [sorted({*draw.sample(range(1, 3 * n), draw.randint(0, n)), 3 * n}) for _ in range(2)]
        common = set(range(draw.randint(0, 3 * n), 3 * n))  # from here on both split alike
        a, b = (np.array(sorted(common.union(c)), np.int32) for c in cuts)
        found = token_alignment.align(a, b)
        assert a[found.ends_a].tolist() == b[found.ends_b].tolist() == sorted({*a.tolist()} & {*b.tolist()})
        segments = sorted({*a.tolist(), *b.tolist()})
        links = sorted(zip(found.links_a.tolist(), found.links_b.tolist()))
        assert links == [(int(np.searchsorted(a, e)), int(np.searchsorted(b, e))) for e in segments]
