"""Connected components of a graph held as a DataFrame of edges, and helpers
for tasks that find such edges within groups of rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.streaming.runner import shared_dir


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the session's shared checkpoint folder."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def _towards_lower(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Hang the neighbours of every node on the lowest of them.

    ``both_ways`` moves the higher neighbours, otherwise the node itself and
    its lower neighbours move.
    """
    if both_ways:
        pairs = edges.union(edges.select("b", "a")).toDF("a", "b")
    else:
        pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    moved = pairs.join(lowest, "a")
    if both_ways:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
    return (
        moved.select(F.col("b").alias("a"), F.col("root").alias("b"))
        .union(lowest.select("a", "root"))
        .where("a != b")
        .distinct()
    )


def connected(edges: DataFrame) -> DataFrame:
    """Rows (node, root) for every node of ``edges`` (a, b), both bigint;
    ``root`` is the lowest node of its component.

    Alternates the two star operations until the edges stay as they are, a
    number of steps that grows with the logarithm of the longest path.
    """
    state = F.struct(F.count("*"), F.sum(F.hash("a", "b").cast("bigint")))
    edges = checkpointed(edges.toDF("a", "b").where("a != b").distinct())
    before = None
    while (now := edges.agg(state).first()[0]) != before:
        before = now
        edges = checkpointed(_towards_lower(_towards_lower(edges, True), False))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables that hold all rows of their ``key`` values, from batches
    sorted by ``key``."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if held is None else pa.concat_tables([held, rows])
        if not rows.num_rows:
            continue
        keys = rows[key].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            yield rows.slice(0, cut).combine_chunks()
        held = rows.slice(cut)
    if held is not None and held.num_rows:
        yield held.combine_chunks()


def lowest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` positions the lowest one that links lead to."""
    root = np.arange(n)
    while True:
        new = root.copy()
        low = np.minimum(root[a], root[b])
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new
