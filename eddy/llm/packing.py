"""Packs documents into training sequences of several permitted lengths.

Best fit: documents go in order of falling length, each into the open bin
that it fills best.  Where none has room, a new bin opens.  Its size is the one
that costs least per token once it is filled with the lengths that are still
waiting, so the permitted lengths are chosen for the documents at hand.  At
the end every bin shrinks to the smallest permitted length that holds its
contents.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.vocabularies import byte_pairs, default_vocabulary, local_file, shared_file
from eddy.llm.words import table

#: Permitted sequence lengths with the cost of a sequence: attention makes
#: long ones dearer, start-up makes short ones dearer.
CAPACITY_COSTS = {512: 560, 1024: 1090, 2048: 2160, 4096: 4400}
#: Documents, and bytes of their rows, that a task packs at a time.
PACKED_TOGETHER = 200_000
PACKED_BYTES = 64_000_000

BINS = "bin_id bigint, capacity int, filled int, place int"


class Waiting:
    """The lengths still to be packed, longest first."""

    def __init__(self, lengths: list[int]):
        self.counts = Counter(lengths)
        self.values = sorted(self.counts)

    def take(self, length: int) -> None:
        """Remove one of the longest lengths."""
        self.counts[length] -= 1
        if not self.counts[length]:
            self.values.pop()

    def filled(self, room: int) -> int:
        """Tokens that go into a bin with this room, longest first."""
        left, at = room, len(self.values)
        while left and (at := bisect_right(self.values, left, 0, at)):
            at -= 1
            left -= self.values[at] * min(self.counts[self.values[at]], left // self.values[at])
        return room - left


def pack(lengths: list[int], costs: dict[int, int]) -> list[tuple[int, int, int, int]]:
    """(bin, capacity, filled, place in the bin) for each length; no length
    may exceed the largest capacity."""
    waiting = Waiting(lengths)
    sizes = sorted(costs)
    bins: list[list[int]] = []  # room, filled, members
    rooms: list[int] = []  # rooms of open bins, each once, in order
    by_room: dict[int, list[int]] = {}
    placed: list[tuple[int, int]] = [(0, 0)] * len(lengths)

    def offer(number: int) -> None:
        room = bins[number][0]
        if room > 0:
            if not by_room.get(room):
                insort(rooms, room)
            by_room.setdefault(room, []).append(number)

    for item in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        length = lengths[item]
        waiting.take(length)
        at = bisect_left(rooms, length)
        if at < len(rooms):
            room = rooms[at]
            number = by_room[room].pop()
            if not by_room[room]:
                rooms.pop(at)
        else:
            number = len(bins)
            per_token = {s: costs[s] / (length + waiting.filled(s - length)) for s in sizes if s >= length}
            bins.append([min(per_token, key=per_token.get), 0, 0])
        chosen = bins[number]
        placed[item] = (number, chosen[2])
        chosen[0] -= length
        chosen[1] += length
        chosen[2] += 1
        offer(number)
    fitted = [sizes[bisect_left(sizes, filled)] for _, filled, _ in bins]
    return [(number, fitted[number], bins[number][1], place) for number, place in placed]


def pack_pieces(pieces: DataFrame, costs: dict[int, int] | None = None) -> DataFrame:
    """``pieces`` with the training sequence of each: bin_id, capacity,
    filled and place.

    The column ``length`` has their tokens, between 1 and the largest
    capacity; other columns are carried along.  Bins never mix tasks, so a
    lost task is packed again the same way.
    """
    costs = costs or CAPACITY_COSTS

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows, size, opened = [], 0, 0, TaskContext.get().partitionId() << 33

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal held, rows, size, opened
            every = pa.Table.from_batches(held)
            number, capacity, filled, place = map(np.array, zip(*pack(every["length"].to_pylist(), costs), strict=True))
            for name, values in (("bin_id", number + opened), ("capacity", capacity), ("filled", filled), ("place", place)):
                every = every.append_column(name, pa.array(values, pa.int64() if name == "bin_id" else pa.int32()))
            held, rows, size, opened = [], 0, 0, opened + int(number.max()) + 1
            yield from every.to_batches()

        for batch in batches:
            held.append(batch)
            rows, size = rows + batch.num_rows, size + batch.nbytes
            if rows >= PACKED_TOGETHER or size >= PACKED_BYTES:
                yield from flush()
        if rows:
            yield from flush()

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return pieces.hint("rebalance").mapInArrow(packed, f"{fields}, {BINS}")


def pack_documents(docs: DataFrame, length: Column, costs: dict[int, int] | None = None) -> DataFrame:
    """Where each document goes: doc_id, first, length, bin_id, capacity,
    filled and place.

    A document longer than the largest capacity is cut: ``first`` is the
    position of the piece's first token, and all pieces are packed.  Null and
    zero lengths take no room and get no row.
    """
    largest = max(costs or CAPACITY_COSTS)
    # A filter on the total would be moved down and compute the length twice.
    starts = F.explode(F.when(F.col("total") > 0, F.sequence(F.lit(0), F.col("total") - 1, F.lit(largest))))
    pieces = docs.select("doc_id", length.cast("int").alias("total")).select("doc_id", "total", starts.alias("first"))
    return pack_pieces(pieces.select("doc_id", "first", F.least(F.col("total") - F.col("first"), F.lit(largest)).alias("length")), costs)


def _cut(text: str, vocabulary, largest: int) -> Iterator[tuple[int, int, str]]:
    """(first token, tokens, text) of the pieces of a text.

    A piece ends before a word, whose tokens don't depend on the text before
    it; a single word longer than a piece is cut between characters.
    """
    ids = vocabulary.encode(text, allowed_special="all")
    first = 0
    while len(ids) - first > largest:
        parts = vocabulary.decode_tokens_bytes(ids[first : first + largest + 1])
        word = (k for k in range(largest, 0, -1) if parts[k][:1] == b" " and parts[k][1:2] not in (b"", b" "))
        letter = (k for k in range(largest, 0, -1) if parts[k][0] & 0xC0 != 0x80)
        end = next(word, None) or next(letter, largest)
        yield first, end, b"".join(parts[:end]).decode("utf-8", "replace")
        first += end
    if first < len(ids):
        yield first, len(ids) - first, vocabulary.decode(ids[first:]) if first else text


def text_pieces(docs: DataFrame, vocabulary: str, largest: int, keep_text: bool = True) -> DataFrame:
    """``docs`` (doc_id, text) in pieces of at most ``largest`` tokens:
    doc_id, first, length and text, which joined in order give the document.

    A special string of the vocabulary inside a text is one token.  Null and
    empty texts have no pieces.
    """
    id_type, name = docs.schema["doc_id"].dataType.simpleString(), shared_file(docs.sparkSession, vocabulary)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = byte_pairs(local_file(name))
        for batch in batches:
            rows = [(k, *piece) for k, text in enumerate(batch.column(1)) for piece in _cut(text.as_py() or "", tokens, largest)]
            at, first, length, texts = zip(*rows, strict=True) if rows else [[]] * 4
            columns = [batch.column(0).take(pa.array(at, pa.int32())), pa.array(first, pa.int32()), pa.array(length, pa.int32())]
            columns.append(pa.array(texts if keep_text else [None] * len(at), pa.string()))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "first", "length", "text"])

    pieces = docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {id_type}, first int, length int, text string")
    return pieces if keep_text else pieces.drop("text")


def bins_of(docs: DataFrame, vocabulary: str | None = None, keep_text: bool = False) -> DataFrame:
    """Training sequences of documents (doc_id, text) measured in tokens of
    ``vocabulary``, or else of the default one; with the text of each piece
    if ``keep_text`` is set."""
    vocabulary = vocabulary or default_vocabulary("byte_bpe_50k.json")
    return pack_pieces(text_pieces(docs, vocabulary, max(CAPACITY_COSTS), keep_text))


def document_bins(spark: SparkSession, base: str) -> DataFrame:
    """Training sequence of every piece of every document, by tokens."""
    return bins_of(table(spark, base, "documents"))
