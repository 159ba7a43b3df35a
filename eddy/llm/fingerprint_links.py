"""Near-duplicate groups from 64-bit similarity hashes of texts.

A text's fingerprint takes each bit from the majority of its word shingles,
so similar texts differ in few bits.  To find close fingerprints, each one is
embedded as 32 counts, the bits set in its two-bit segments: the Manhattan
distance of two such vectors never exceeds the number of differing bits.  The
segments are dealt out to bands.  Within distance d at most d bands of two
vectors differ, so the vectors share a cell of the grid that some choice of
all bands but d spans.  Only fingerprints in one cell are compared, exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from eddy.llm.components import checkpointed, connected, lowest_linked, whole_groups
from eddy.llm.words import join_counted, small, table

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEGMENTS = 32
#: Shingles whose bits are counted at a time.
COUNTED_TOGETHER = 1 << 16
#: Bands are added until chance puts no more than about this many fingerprints into a cell.
CELL_SIZE = 256
#: How many bands of close vectors may be asked to agree.
AGREEING_BANDS = range(2, 7)
#: Fingerprints of one cell that one task compares; fuller cells go to several.
BLOCK = 4096


def fingerprint(text: bytes | None, n: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a UTF-8 text; 0 without any word.

    A-Z count as a-z, and repeated shingles count each time.  A text of
    fewer than ``n`` words is one shingle.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: max(len(words) - n + 1, 1)].tolist()
    ends = ends[min(n, len(words)) - 1 :].tolist()
    hashed = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), COUNTED_TOGETHER):
        part = slice(at, at + COUNTED_TOGETHER)
        hashes = np.array([hashed(joined[a:b], 42) for a, b in zip(starts[part], ends[part], strict=True)], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts), bitorder="little").tobytes(), "little")


@F.arrow_udf(LongType())
def _fingerprints(texts: pa.Array) -> pa.Array:
    found = np.fromiter((fingerprint(bytes(t.as_buffer() or b"")) for t in texts), np.uint64, len(texts))
    return pa.array(found.view(np.int64))


def text_fingerprint(text: Column) -> Column:
    """``fingerprint`` of a text as a bigint of the same 64 bits."""
    return _fingerprints(text)


def bands_for(fingerprints: int, distance: int) -> int:
    """Bands whose cells hold few of this many fingerprints by chance.

    Every number of bands above ``distance`` finds the same links; more of
    them make cells smaller and their number larger.
    """
    # Two random segments have equal counts with probability 3/8.
    by_chance = lambda agreeing: fingerprints * 0.375 ** (SEGMENTS * agreeing / (agreeing + distance))
    return distance + next((a for a in AGREEING_BANDS if by_chance(a) <= CELL_SIZE), AGREEING_BANDS[-1])


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _cells(prints: Column, distance: int, bands: int) -> Column:
    """Keys of all cells of a fingerprint, one for each choice of bands."""
    lanes = [sum(3 << (2 * s) for s in range(band, SEGMENTS, bands)) for band in range(bands)]
    grids = F.array(*[F.lit(_signed(sum(chosen))).cast("bigint") for chosen in combinations(lanes, bands - distance)])
    every_other = F.lit(0x5555555555555555)
    low, high = prints.bitwiseAND(every_other), F.shiftrightunsigned(prints, 1).bitwiseAND(every_other)
    # The sum of both bits of each segment, side by side in 64 bits.
    counts = low.bitwiseXOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))
    return F.transform(grids, lambda grid: F.xxhash64(grid, counts.bitwiseAND(grid)))


def _comparer(distance: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, "cell"):
            cell, prints, ones = (rows[c].to_numpy() for c in ("cell", "print", "ones"))
            bits = prints.view(np.uint64)
            found, step, left = [], 0, np.arange(len(cell))
            while True:
                step += 1
                left = left[left + step < len(cell)]
                # Cells are in order of bits set, whose difference bounds the distance too.
                left = left[(cell[left] == cell[left + step]) & (ones[left + step] - ones[left] <= distance)]
                if not len(left):
                    break
                near = np.bitwise_count(bits[left] ^ bits[left + step]) <= distance
                found.append((left[near], left[near] + step))
            if found:
                root = lowest_linked(len(cell), *map(np.concatenate, zip(*found, strict=True)))
                linked = root != np.arange(len(cell))
                yield pa.RecordBatch.from_arrays([pa.array(prints[linked]), pa.array(prints[root[linked]])], ["a", "b"])

    return compare


def close_fingerprints(prints: DataFrame, distance: int = MAX_DISTANCE, bands: int | None = None) -> DataFrame:
    """Edges (a, b) that connect all fingerprints within ``distance`` bits.

    ``prints`` has one bigint column ``print`` without repeats.  Within a
    cell, each group of linked fingerprints is a star and not all its pairs.
    """
    bands = bands or bands_for(prints.count(), distance)
    cells = checkpointed(prints.select("print", F.explode(_cells(F.col("print"), distance, bands)).alias("cell")))
    full = cells.groupBy("cell").agg(F.count("*").alias("size")).where(F.col("size") > BLOCK)
    parts = F.ceil(F.coalesce("size", F.lit(1)) / BLOCK).cast("int")
    dealt = cells.join(small(checkpointed(full)), "cell", "left").withColumn("parts", parts)
    # Any two parts of a full cell meet in one block.
    dealt = dealt.withColumn("part", F.pmod(F.hash("print"), "parts")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    block = F.when(F.col("parts") == 1, F.col("cell")).otherwise(F.xxhash64("cell", F.least("part", "other"), F.greatest("part", "other")))
    blocks = dealt.select(block.alias("cell"), "print", F.bit_count("print").alias("ones"))
    return blocks.repartition("cell").sortWithinPartitions("cell", "ones").mapInArrow(_comparer(distance), "a bigint, b bigint")


def fingerprint_groups(docs: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): doc_id, print and
    component_id.

    ``component_id`` is the lowest doc_id that links lead to; two documents
    are linked if their fingerprints differ in at most ``distance`` bits.
    Null, empty and blank texts all have fingerprint 0 and are linked like
    any other.  Rows without an id get a group but never name one, so it is
    null where no row of the group has an id.
    """
    rows = checkpointed(docs.select("doc_id", text_fingerprint(F.col("text")).alias("print")))
    nodes = checkpointed(rows.groupBy("print").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")))
    groups = connected(close_fingerprints(nodes.select("print"), distance)).withColumnRenamed("node", "print")
    rooted = checkpointed(nodes.join(groups, "print", "left").withColumn("root", F.coalesce("root", "print")))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = rooted.join(named, "root").select("print", "component_id", "copies")
    return join_counted(rows, found, "print", "copies").select("doc_id", "print", "component_id")


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = fingerprint_groups(table(spark, base, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
