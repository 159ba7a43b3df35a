"""Rearranges documents so that a model learns to fill in a missing middle.

A document is a piece table: descriptors (buffer, start, end) over its text
and over a buffer of sentinels, neither of which is ever changed or copied.
Cutting a document splits descriptors, an arrangement permutes them and the
inverse permutation restores the text.  Digests read the buffers piece by
piece, so no arranged text has to be put together for them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from eddy.llm.words import table

SENTINELS = b"<P><S><M>"
SENTINEL = re.compile(rb"<[PSM]>")
#: Places of prefix, middle, suffix, <P>, <S> and <M> in each arrangement.
ARRANGEMENTS = {"psm": (3, 0, 4, 2, 5, 1), "spm": (4, 2, 3, 0, 5, 1)}
#: Percentage of documents left as they are, and of the others that begin with their suffix.
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20
#: Bytes whose units are counted at a time.
STRETCH = 1 << 20

ARRANGED = "n bigint, form string, prefix_chars bigint, middle_chars bigint, text string, output_sha256 string"


class Pieces(NamedTuple):
    """A text as pieces (buffer, start, end) of unchanging buffers."""

    buffers: tuple[memoryview, ...]
    table: tuple[tuple[int, int, int], ...]

    def cut(self, places: list[int]) -> Pieces:
        """Split the pieces at positions of the text, given in rising order;
        a place at an edge gives an empty piece."""
        out, places, begin = [], list(places), 0
        for buffer, start, end in self.table:
            while places and places[0] - begin <= end - start:
                middle = start + places.pop(0) - begin
                out.append((buffer, start, middle))
                begin, start = begin + middle - start, middle
            out.append((buffer, start, end))
            begin += end - start
        return Pieces(self.buffers, tuple(out))

    def arranged(self, order: tuple[int, ...]) -> Pieces:
        return Pieces(self.buffers, tuple(self.table[k] for k in order))

    def restored(self, order: tuple[int, ...]) -> Pieces:
        """Undo ``arranged``."""
        return self.arranged(tuple(np.argsort(order)))

    def stretches(self) -> Iterator[memoryview]:
        return (self.buffers[buffer][start:end] for buffer, start, end in self.table)

    def digest(self) -> str:
        sha = hashlib.sha256()
        for stretch in self.stretches():
            sha.update(stretch)
        return sha.hexdigest()


def _unit_begins(data: np.ndarray, start: int) -> np.ndarray:
    """Marks the bytes from ``start`` on, one stretch of them, that begin a
    unit: a run of A-Z and a-z, or any other character."""
    letter = (data[max(start - 1, 0) : start + STRETCH] | 0x20) - np.uint8(97) < 26
    before = letter[:-1] if start else np.concatenate(([False], letter[:-1]))
    return ((data[start : start + STRETCH] & 0xC0) != 0x80) & ~(letter[-len(before) :] & before)


def _characters(data: np.ndarray) -> int:
    return sum(int(np.count_nonzero((data[at : at + STRETCH] & 0xC0) != 0x80)) for at in range(0, len(data), STRETCH))


def _draws(seed: int, doc_id: object) -> list[int]:
    drawn = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(drawn[at : at + 8], 16) for at in range(0, 32, 8)]


def _arrange(text: memoryview, doc_id: object, seed: int) -> tuple[int, str, int | None, int | None, Pieces]:
    """(units, form, characters of the prefix, of the middle, pieces) of one document."""
    data = np.frombuffer(text, np.uint8)
    counts = [int(np.count_nonzero(_unit_begins(data, at))) for at in range(0, len(data), STRETCH)]
    n, first, second, plain, order = sum(counts), *_draws(seed, doc_id)
    whole = Pieces((text, memoryview(SENTINELS)), ((0, 0, len(data)),))
    if not n or plain % 100 >= 100 - PLAIN_PERCENT or SENTINEL.search(text):
        return n, "plain", None, None, whole
    form = "spm" if order % 100 < SUFFIX_FIRST_PERCENT else "psm"

    def position(unit: int) -> int:
        for k, count in enumerate(counts):
            if unit < count:
                return k * STRETCH + int(np.flatnonzero(_unit_begins(data, k * STRETCH))[unit])
            unit -= count
        return len(data)

    begin, end = map(position, sorted((first % (n + 1), second % (n + 1))))
    cut = whole.cut([begin, end])
    cut = Pieces(cut.buffers, (*cut.table, (1, 0, 3), (1, 3, 6), (1, 6, 9)))
    return n, form, _characters(data[:begin]), _characters(data[begin:end]), cut.arranged(ARRANGEMENTS[form])


def _restore(text: memoryview, form: str | None) -> Pieces:
    """The pieces of the document behind an arranged text."""
    whole = Pieces((text,), ((0, 0, len(text)),))
    if form not in ARRANGEMENTS:
        return whole
    places = [place for found in SENTINEL.finditer(text) for place in found.span()]
    return Pieces(whole.buffers, whole.cut(places[1:]).restored(ARRANGEMENTS[form]).table[:3])


def _bytes(value: pa.Scalar) -> memoryview:
    return memoryview(value.as_buffer() or b"")


def _strings(texts: list[bytes]) -> pa.Array:
    return pa.array(texts, pa.binary()).view(pa.string())


def filled_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """``docs`` (doc_id, text) with a middle part moved to the end.

    Returns doc_id, n (units of the text), form (``psm``: prefix, suffix,
    middle; ``spm``: suffix first; ``plain``: unchanged), the characters of
    prefix and middle, the arranged text and its SHA-256.  Cuts and forms are
    drawn from ``seed`` and doc_id alone, so a repeated task or row gives the
    same text.  Empty and null texts stay empty, and texts that already
    contain a sentinel stay unchanged.  A null id draws like an empty one.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [_arrange(_bytes(t), d.as_py(), seed) for d, t in zip(*batch.columns, strict=True)]
            n, form, prefix, middle, pieces = zip(*done, strict=True) if done else [[]] * 5
            columns = [pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64())]
            columns += [_strings([b"".join(p.stretches()) for p in pieces]), pa.array([p.digest() for p in pieces], pa.string())]
            names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "text", "output_sha256"]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    return docs.select("doc_id", "text").mapInArrow(arrange, f"doc_id {id_type}, {ARRANGED}")


@F.arrow_udf(StringType())
def _restored(texts: pa.Array, forms: pa.Array) -> pa.Array:
    return _strings([b"".join(_restore(_bytes(t), f.as_py()).stretches()) for t, f in zip(texts, forms, strict=True)])


@F.arrow_udf(StringType())
def _restored_digest(texts: pa.Array, forms: pa.Array) -> pa.Array:
    return pa.array([_restore(_bytes(t), f.as_py()).digest() for t, f in zip(texts, forms, strict=True)], pa.string())


def restored(text: Column, form: Column) -> Column:
    """The document's own text, from its arranged text and form."""
    return _restored(text, form)


def restored_digest(text: Column, form: Column) -> Column:
    """SHA-256 of ``restored``, read from the arranged text in place."""
    return _restored_digest(text, form)


def document_middles(spark: SparkSession, base: str) -> DataFrame:
    """How every document is arranged, with digests of the arranged and of
    the restored text."""
    arranged = filled_in_middle(table(spark, base, "documents"))
    back = restored_digest(F.col("text"), F.col("form")).alias("restored_sha256")
    return arranged.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", back)
