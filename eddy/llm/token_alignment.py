"""Aligns the tokens of two tokenizers over the same texts.

Tokens are compared by the byte offsets at which they end.  Most of a text
splits alike, so the two arrays of ends are equal over long stretches once
one of them is shifted by the right number of tokens.  Exponential probing
runs along such a diagonal until the ends differ; the irregular group behind
it is resolved token by token, which gives the shift of the next stretch.

How often an identifier of one vocabulary meets one of the other is counted
over the whole corpus.  Documents are handled in chunks: a chunk lists its
distinct pairs once, looks up their counts once, and its links refer to them
by number, so neither links nor texts are shuffled by pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.vocabularies import byte_pairs, default_vocabulary, local_file, piece_bytes, pieces, shared_file
from eddy.llm.words import table
from eddy.streaming.runner import work_dir

#: UTF-8 bytes of text in one chunk; only a single longer text exceeds it.
CHUNK_BYTES = 4_000_000
#: Tokens compared at once at the start of a stretch.
FIRST_PROBE = 16
WIDTH = 4  # bytes of one end offset


class Aligned(NamedTuple):
    """Groups and links of two token sequences.

    ``ends_a`` and ``ends_b`` hold the last token of each group, ``links_a``
    and ``links_b`` the two tokens of each link.
    """

    ends_a: np.ndarray
    ends_b: np.ndarray
    links_a: np.ndarray
    links_b: np.ndarray


def _stretch(a: bytes, b: bytes, at_a: int, at_b: int) -> int:
    """Number of offsets from ``at_a`` and ``at_b`` on that are equal."""
    i, j, probe = at_a * WIDTH, at_b * WIDTH, FIRST_PROBE * WIDTH
    while (left := a[i : i + probe]) == (right := b[j : j + probe]):
        i, j = i + len(left), j + len(left)
        if len(left) < probe:
            return i // WIDTH - at_a
        probe *= 2
    # The lowest bit that differs lies in the first offset that differs.
    unlike = int.from_bytes(left, "little") ^ int.from_bytes(right, "little")
    return (i + ((unlike & -unlike).bit_length() - 1) // 8) // WIDTH - at_a


def align(ends_a: np.ndarray, ends_b: np.ndarray) -> Aligned:
    """Groups and links of tokens that end at these byte offsets (int32,
    rising, with the same last one)."""
    a, b = ends_a.tolist(), ends_b.tolist()
    raw_a, raw_b = ends_a.tobytes(), ends_b.tobytes()
    i = j = 0
    stretches, uneven_a, uneven_b = [], [], []
    while i < len(a):
        while (end := a[i]) != (other := b[j]):
            uneven_a.append(i)
            uneven_b.append(j)
            if end < other:
                i += 1
            else:
                j += 1
        length = _stretch(raw_a, raw_b, i, j)
        stretches.append((i, j, length))
        i, j = i + length, j + length
    first_a, first_b, lengths = np.array(stretches, np.int64).reshape(-1, 3).T
    within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    groups_a, groups_b = np.repeat(first_a, lengths) + within, np.repeat(first_b, lengths) + within
    # The last tokens of a group overlap too, so each group adds that link.
    links_a = np.concatenate((groups_a, np.array(uneven_a, np.int64)))
    links_b = np.concatenate((groups_b, np.array(uneven_b, np.int64)))
    return Aligned(groups_a, groups_b, links_a, links_b)


class Vocabularies(NamedTuple):
    """Both tokenizers with the bytes of their tokens."""

    encode_a: object
    encode_b: object
    bytes_a: list[bytes]
    bytes_b: list[bytes]
    lengths_a: np.ndarray
    lengths_b: np.ndarray
    #: The decimal identifiers, each with "," and with the sign that ends its side of a group.
    decimals: np.ndarray

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Identifiers of both vocabularies; none where a vocabulary can't
        give the text back byte for byte."""
        ids_a = self.encode_a(text)
        ids_b = self.encode_b(text)
        data = text.encode("utf-8")
        if not len(data) > 1 or any(
            b"".join(map(names.__getitem__, ids)) != data for names, ids in ((self.bytes_a, ids_a), (self.bytes_b, ids_b))
        ):
            ids_a = ids_b = []
        return np.array(ids_a, np.int64), np.array(ids_b, np.int64)

    def groups_text(self, ids_a: np.ndarray, ids_b: np.ndarray, found: Aligned) -> bytes:
        """The groups as ``a1,a2|b1;a3|b2,b3``."""
        if not len(ids_a):
            return b""
        marks_a, marks_b = np.zeros(len(ids_a), np.int64), np.zeros(len(ids_b), np.int64)
        marks_a[found.ends_a], marks_b[found.ends_b] = 1, 2
        # A token stands behind all tokens of its side and of earlier groups of the other.
        sizes_a, sizes_b = np.diff(found.ends_a, prepend=-1), np.diff(found.ends_b, prepend=-1)
        out = np.empty(len(ids_a) + len(ids_b), object)
        out[np.arange(len(ids_a)) + np.repeat(found.ends_b + 1 - sizes_b, sizes_a)] = self.decimals[marks_a, ids_a]
        out[np.arange(len(ids_b)) + np.repeat(found.ends_a + 1, sizes_b)] = self.decimals[marks_b, ids_b]
        return b"".join(out.tolist())[:-1]


@lru_cache(1)
def _vocabularies(name_a: str, name_b: str) -> Vocabularies:
    a, b = byte_pairs(local_file(name_a)), pieces(local_file(name_b))
    specials = {a.encode_single_token(s): s.encode() for s in a.special_tokens_set}
    bytes_a = [specials.get(k) or a.decode_single_token_bytes(k) for k in range(a.n_vocab)]
    bytes_b = piece_bytes(b)
    decimals = np.array([[b"%d%c" % (k, sign) for k in range(max(len(bytes_a), len(bytes_b)))] for sign in b",|;"], object)
    lengths = [np.array(list(map(len, names)), np.int32) for names in (bytes_a, bytes_b)]
    # The second tokenizer puts the space before a text itself.
    return Vocabularies(a.encode_ordinary, lambda text: b.encode(text[1:], num_threads=1), bytes_a, bytes_b, *lengths, decimals)


def _chunk(ids: list, texts: list[str], use: Vocabularies, id_type: pa.DataType, chunk: int, keep_groups: bool) -> pa.RecordBatch:
    """One row with all documents of a chunk, its distinct pairs and its links."""
    rows, links = [], []
    for text in texts:
        ids_a, ids_b = use.tokens(f" {text}")
        found = align(*(np.cumsum(w[i], dtype=np.int32) for w, i in ((use.lengths_a, ids_a), (use.lengths_b, ids_b))))
        groups = use.groups_text(ids_a, ids_b, found)
        links.append(ids_a[found.links_a] << 32 | ids_b[found.links_b])
        digest = hashlib.sha256(groups).hexdigest() if groups else ""
        rows.append((len(ids_a), len(ids_b), len(found.ends_a), len(found.links_a), digest, groups.decode() if keep_groups else None))
    pairs, numbers, times = np.unique(np.concatenate(links), return_inverse=True, return_counts=True)
    # Frequent pairs get low numbers, which compress well.
    order = np.argsort(-times)
    places = np.empty(len(order), np.int32)
    places[order] = np.arange(len(order))
    fields = [pa.array(ids, id_type), *(pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int64()] * 4 + [pa.string()] * 2, strict=True))]
    docs = pa.StructArray.from_arrays(fields, ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "groups"])
    counted = pa.StructArray.from_arrays([pa.array(pairs[order]), pa.array(times[order].astype(np.int64))], ["pair", "times"])
    listed = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in (docs, counted)]
    packed = pa.compress(places[numbers].tobytes(), codec="zstd", asbytes=True)
    return pa.RecordBatch.from_arrays([pa.array([chunk]), *listed, pa.array([packed], pa.binary())], ["chunk", "docs", "pairs", "links"])


def aligned_chunks(docs: DataFrame, vocabulary_a: str, vocabulary_b: str, keep_groups: bool = False) -> DataFrame:
    """Tokens of ``docs`` (doc_id, text) aligned, in rows of many documents.

    ``vocabulary_a`` is a byte-level ``tokenizer.json``, ``vocabulary_b`` a
    sentencepiece model.  The result is written to the session's shared
    folder, as ``pair_counts`` and ``aligned_documents`` read it several times.
    """
    spark, id_type = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
    names = shared_file(spark, vocabulary_a), shared_file(spark, vocabulary_b)

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        use, number = _vocabularies(*names), TaskContext.get().partitionId() << 33
        ids, texts, size, kind = [], [], 0, None
        for batch in batches:
            kind = batch.column(0).type
            for doc_id, text in zip(*batch.columns, strict=True):
                ids.append(doc_id.as_py())
                texts.append(text.as_py() or "")
                size += len(text.as_buffer() or b"")
                if size >= CHUNK_BYTES:
                    yield _chunk(ids, texts, use, kind, number, keep_groups)
                    ids, texts, size, number = [], [], 0, number + 1
        if ids:
            yield _chunk(ids, texts, use, kind, number, keep_groups)

    doc = f"doc_id: {id_type}, n_a: bigint, n_b: bigint, n_groups: bigint, n_links: bigint, groups_sha256: string, groups: string"
    schema = f"chunk bigint, docs array<struct<{doc}>>, pairs array<struct<pair: bigint, times: bigint>>, links binary"
    folder = work_dir(spark, "alignment")
    docs.select("doc_id", "text").mapInArrow(chunks, schema).write.option("compression", "zstd").parquet(folder)
    return spark.read.parquet(folder)


def pair_counts(chunks: DataFrame) -> DataFrame:
    """How often tokens of both vocabularies overlap: a, b, links, and
    whether no other ``a`` meets this ``b`` more often."""
    each = chunks.select(F.explode("pairs").alias("p")).groupBy("p.pair").agg(F.sum("p.times").alias("links"))
    each = each.select(F.shiftright("pair", 32).cast("int").alias("a"), F.col("pair").bitwiseAND(0xFFFFFFFF).cast("int").alias("b"), "links")
    top = each.groupBy("b").agg(F.max("links").alias("top"))
    return each.join(top, "b").select("a", "b", "links", (F.col("links") == F.col("top")).alias("best"))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for docs, links, counts in zip(*(batch.column(c) for c in ("docs", "links", "counts")), strict=True):
            rows, counts = docs.values, counts.values
            times, best = np.zeros(len(counts or []), np.int64), np.zeros(len(counts or []), np.int64)
            if len(times):
                at = counts.field("at").to_numpy()
                times[at], best[at] = counts.field("links").to_numpy(), counts.field("best").to_numpy(zero_copy_only=False)
            ends = np.cumsum(rows.field("n_links").to_numpy())
            numbers = np.frombuffer(pa.decompress(links.as_buffer(), int(ends[-1]) * 4, codec="zstd"), np.int32)
            columns = {name: rows.field(name) for name in (f.name for f in rows.type)}
            for name, values in (("n_best", best), ("count_sum", times)):
                sums = np.concatenate(([0], np.cumsum(values[numbers])))
                columns[name] = pa.array(np.diff(sums[np.concatenate(([0], ends))]))
            yield pa.RecordBatch.from_pydict(columns)


def aligned_documents(chunks: DataFrame) -> DataFrame:
    """One row for each document of ``aligned_chunks``: its tokens, groups
    and links, n_best (links to the token that its ``b`` meets most often in
    the corpus, ties included) and count_sum (how often the pairs of all its
    links occur in the corpus).

    Null and empty texts, and those that a vocabulary can't give back byte
    for byte, have no tokens and zeros.
    """
    pair = F.shiftleft(F.col("a").cast("bigint"), 32) + F.col("b")
    wanted = chunks.select("chunk", F.posexplode("pairs").alias("at", "p")).select("chunk", "at", "p.pair")
    known = wanted.join(pair_counts(chunks).select(pair.alias("pair"), "links", "best"), "pair")
    # A chunk's distinct pairs are bounded by its bytes.
    known = known.groupBy("chunk").agg(F.collect_list(F.struct("at", "links", "best")).alias("counts"))
    fields = chunks.schema["docs"].dataType.elementType
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields) + ", n_best bigint, count_sum bigint"
    return chunks.select("chunk", "docs", "links").join(known, "chunk", "left").mapInArrow(_documents, schema)


def document_alignments(spark: SparkSession, base: str) -> DataFrame:
    """Every document's tokens in the byte-level vocabulary aligned with
    those in the piece vocabulary."""
    docs = table(spark, base, "documents")
    found = aligned_documents(aligned_chunks(docs, default_vocabulary("byte_bpe_50k.json"), default_vocabulary("piece_bpe_32k.model")))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
