"""Similarity join of documents on word n-grams by chosen paths.

Every distinct text is a set of five-word shingles.  A run samples one
shingle of each set, by min-wise hashing, so that two sets draw the same one
with a probability equal to their Jaccard similarity, and puts sets with the
same draw into one bucket.  Buckets that are still large are split again on
the next draw; small ones are searched pair by pair on 64-value sketches.
Runs repeat until a pair at the threshold is found with the wanted recall.
The groups found this way are then compared exactly on all their shingles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.components import checkpointed, connected, lowest_linked, whole_groups
from eddy.llm.words import has_words, small, table, text_key, words

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
#: Draws of one run: a bucket is split at most DEPTH - 1 times.
DEPTH = 3
#: Buckets up to this size are not split further.
SMALL_BUCKET = 64
#: Sets that one task compares pair by pair; larger groups go to several.
BLOCK = 2048
SKETCH = 64
#: Four standard deviations of the similarity that a sketch estimates.
SKETCH_MARGIN = 0.2


def runs_needed(similarity: float, recall: float, depth: int) -> int:
    """Runs after which a pair of this similarity has shared all draws of
    one run with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**depth))


def _shingles(hashes: pa.ListArray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """64-bit shingles of all texts and the position at which each text's
    shingles begin.  A text of fewer than ``n`` words is one shingle."""
    ends = hashes.offsets.to_numpy().astype(np.int64)
    base = ends[0]
    values = hashes.values.to_numpy()[base : ends[-1]].view(np.uint64)
    ends = ends - base
    lengths = np.diff(ends)
    counts = np.maximum(lengths - n + 1, 1)
    begins = np.concatenate(([0], np.cumsum(counts)))[:-1]
    first = np.arange(counts.sum()) + np.repeat(ends[:-1] - begins, counts)
    last = np.repeat(ends[1:], counts)
    padded = np.concatenate((values, np.zeros(n, np.uint64)))
    out = np.zeros(len(first), np.uint64)
    for k in range(n):
        out = out * np.uint64(0x9E3779B97F4A7C15) + np.where(first + k < last, padded[first + k], np.uint64(0))
    out ^= out >> np.uint64(31)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    return out ^ (out >> np.uint64(29)), begins


def _sketcher(n: int):
    factors = np.random.default_rng(7).integers(1, 2**63, SKETCH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                shingles, begins = _shingles(batch.column("words"), n)
                draws = np.empty((batch.num_rows, SKETCH), np.int32)
                for k, factor in enumerate(factors):
                    mixed = ((shingles * factor) >> np.uint64(32)).astype(np.uint32)
                    draws[:, k] = np.minimum.reduceat(mixed, begins).view(np.int32)
                offsets = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * SKETCH)
                lists = pa.ListArray.from_arrays(offsets, pa.array(draws.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column("node"), lists], ["node", "draws"])

    return sketch


def _bucket_searcher(similarity: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, "bucket"):
            bucket, node = rows["bucket"].to_numpy(), rows["node"].to_numpy()
            draws = rows["draws"].combine_chunks()
            draws = (draws.chunk(0) if isinstance(draws, pa.ChunkedArray) else draws).flatten().to_numpy().reshape(-1, SKETCH)
            found, step, left = [], 0, np.arange(len(node))
            while True:
                step += 1
                left = left[left + step < len(node)]
                left = left[bucket[left] == bucket[left + step]]
                if not len(left):
                    break
                alike = (draws[left] == draws[left + step]).mean(axis=1) >= similarity - SKETCH_MARGIN
                found.append((left[alike], left[alike] + step))
            if not found:
                continue
            root = lowest_linked(len(node), *map(np.concatenate, zip(*found, strict=True)))
            linked = root != np.arange(len(node))
            yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[root[linked]])], ["a", "b"])

    return search


def _in_blocks(members: DataFrame, group: str, size: str) -> DataFrame:
    """Deal each group out to blocks of about BLOCK members, so that any two
    members meet in one block; ``part`` is the member's own share."""
    parts = F.ceil(F.col(size) / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node", F.lit(1)), parts).cast("int")
    other = F.explode(F.sequence(F.lit(0), parts - 1))
    dealt = members.withColumn("part", own).withColumn("other", other)
    return dealt.withColumn("bucket", F.xxhash64(group, F.least("part", "other"), F.greatest("part", "other")))


def _sorted_buckets(rows: DataFrame) -> DataFrame:
    return rows.repartition("bucket").sortWithinPartitions("bucket")


def _candidates(sketches: DataFrame, similarity: float, recall: float) -> DataFrame:
    """Edges that join all sets whose sketches are alike in some bucket."""
    runs = runs_needed(similarity, recall, DEPTH)
    # Runs may share sketch values: 64 values hold 21 runs of three draws.
    starts = [(run * DEPTH) % (SKETCH - DEPTH + 1) for run in range(runs)]
    first = F.array(*[
        F.struct(F.xxhash64(F.lit(run), F.col("draws")[at]).alias("key"), F.slice("draws", at + 2, DEPTH - 1).alias("next"))
        for run, at in enumerate(starts)
    ])
    open_ = sketches.select("node", F.explode(first).alias("path")).select("node", "path.*")
    done = None
    for level in range(DEPTH):
        sizes = open_.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
        sized = open_.join(sizes, "key")
        last = level == DEPTH - 1
        ready = (sized if last else sized.where(F.col("size") <= SMALL_BUCKET)).select("node", "key", "size")
        done = ready if done is None else done.union(ready)
        if not last:
            open_ = sized.where(F.col("size") > SMALL_BUCKET).select(
                "node", F.xxhash64("key", F.col("next")[level]).alias("key"), "next"
            )
    rows = _in_blocks(done, "key", "size").join(sketches, "node").select("bucket", "node", "draws")
    return _sorted_buckets(rows).mapInArrow(_bucket_searcher(similarity), "a bigint, b bigint")


def _comparer(similarity: float, n: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, "bucket"):
            bucket = rows["bucket"].to_numpy()
            edges = np.flatnonzero(np.diff(bucket)) + 1
            for begin, end in zip([0, *edges], [*edges, len(bucket)], strict=True):
                group = rows.slice(begin, end - begin).combine_chunks()
                node, copies, part = (group[c].to_numpy() for c in ("node", "copies", "part"))
                hashes = group["words"].combine_chunks()
                hashes = hashes.chunk(0) if isinstance(hashes, pa.ChunkedArray) else hashes
                shingles, begins = _shingles(hashes, n)
                sets = [np.unique(x) for x in np.split(shingles, begins[1:])]
                sizes = np.array([len(x) for x in sets])
                starts = np.concatenate(([0], np.cumsum(sizes)))
                values, ids = np.unique(np.concatenate(sets), return_inverse=True)
                across = len(np.unique(part)) > 1
                mark = np.zeros(len(values), bool)
                links, root = np.zeros(len(node), np.int64), np.arange(len(node))
                for i in range(len(node)):
                    own = ids[starts[i] : starts[i + 1]]
                    mark[own] = True
                    both = np.add.reduceat(mark[ids], starts[:-1], dtype=np.int64)
                    mark[own] = False
                    alike = both / (sizes + sizes[i] - both) >= similarity
                    alike[i] = False
                    if across:  # members of one part are compared in that part's own block
                        alike &= part != part[i]
                    links[i] = copies[alike].sum()
                    joined = np.unique(np.append(root[alike], root[i]))
                    if len(joined) > 1:
                        root[np.isin(root, joined)] = joined[0]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node), pa.array(node[root]), pa.array(links)], ["node", "linked", "links"]
                )

    return compare


def near_duplicate_texts(
    texts: DataFrame, similarity: float = SIMILARITY, n: int = SHINGLE_WORDS, recall: float = RECALL
) -> DataFrame:
    """Classes of similar texts: rows (node, root, links).

    ``texts`` has one column ``text``; ``node`` is ``text_key`` of a text
    that has another similar one, ``root`` names its class, which joins all
    texts that links lead to, and ``links`` counts the documents with other
    texts whose shingle sets have at least this Jaccard similarity.  Exact
    copies count each; texts without any word are similar to nothing.
    """
    texts = texts.where(has_words(F.col("text")))
    hashed = texts.select(text_key(F.col("text")).alias("node"), F.transform(words(F.col("text")), lambda w: F.xxhash64(w)).alias("words"))
    sketches = checkpointed(hashed.mapInArrow(_sketcher(n), "node bigint, draws array<int>").dropDuplicates(["node"]))
    groups = connected(_candidates(sketches, similarity, recall))
    copies = texts.groupBy(text_key(F.col("text")).alias("node")).agg(F.count("*").alias("copies"))
    sizes = groups.groupBy("root").agg(F.count("*").alias("size"))
    members = checkpointed(groups.join(sizes, "root").join(copies, "node"))
    whole = hashed.join(small(members), "node").dropDuplicates(["node"])
    rows = _sorted_buckets(_in_blocks(whole, "root", "size").select("bucket", "node", "copies", "part", "words"))
    compared = checkpointed(rows.mapInArrow(_comparer(similarity, n), "node bigint, linked bigint, links bigint"))
    links = compared.groupBy("node").agg(F.sum("links").alias("links")).where("links > 0")
    return links.join(connected(compared.select("node", "linked")), "node").select("node", "root", "links")


def near_duplicate_classes(docs: DataFrame, **options) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): doc_id, class_id and
    n_links.

    ``class_id`` is the lowest doc_id of the class, ``n_links`` the number
    of other rows whose text is a copy or similar.  A text without words is
    a class of its own.  Null ids are kept and never name a class that has
    another id.
    """
    rows = docs.select("doc_id", text_key(F.col("text")).alias("node"), has_words(F.col("text")).alias("worded"))
    found = near_duplicate_texts(docs.select("text"), **options)
    nodes = rows.where("worded").groupBy("node").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    nodes = checkpointed(
        nodes.join(found, "node", "left").select(
            "node", "first_id", F.coalesce("root", "node").alias("root"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
        )
    )
    named = nodes.groupBy("root").agg(F.min("first_id").alias("class_id"))
    nodes = nodes.join(named, "root").select("node", "class_id", "n_links", F.lit(True).alias("worded"))
    return rows.join(nodes, ["node", "worded"], "left").select(
        "doc_id",
        F.when(F.col("worded"), F.col("class_id")).otherwise(F.col("doc_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def one_of_each_class(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one row left of each class of similar texts.

    The row with the lowest doc_id stays.  Texts without words all stay.
    """
    rows = docs.select(
        F.struct("*").alias("row"), F.col("doc_id").alias("id"), text_key(F.col("text")).alias("node"), has_words(F.col("text")).alias("worded")
    )
    found = near_duplicate_texts(docs.select("text"), **options)
    nodes = rows.where("worded").groupBy("node").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
    nodes = checkpointed(nodes.join(found, "node", "left").select("node", "first_id", "copies", F.coalesce("root", "node").alias("root")))
    best = nodes.groupBy("root").agg(
        F.min(F.struct(F.col("first_id").isNull(), F.col("first_id"), F.col("node"))).alias("best"), F.sum("copies").alias("members")
    ).where("members > 1")
    stays = best.select(F.col("best.node").alias("node"), F.col("best.first_id").alias("first_id"))
    grouped = nodes.join(best, "root").select("node")
    single = rows.where("worded").join(small(grouped), "node", "left_anti").select("row").union(rows.where("not worded").select("row"))
    chosen = rows.where("worded").join(small(stays), "node").where(F.col("id").eqNullSafe(F.col("first_id"))).dropDuplicates(["node"])
    return single.select("row.*").union(chosen.select("row.*"))


def document_links(spark: SparkSession, base: str) -> DataFrame:
    """Similarity class and number of similar documents of every document."""
    return near_duplicate_classes(table(spark, base, "documents"))
