"""Replay-safe keyed tables on a file system.

A streaming job that upserts rows by key needs a target whose writes can be
replayed: after a failure Spark re-runs the last micro-batch with the same
batch id.  :class:`BatchLog` writes each batch into its own folder
``batch=<id>`` with ``mode("overwrite")``, so a replay replaces that batch
instead of adding a copy, and reading resolves each key to its newest row.
Writes cost one batch, reads scan the log; compact by rewriting the latest
rows when the log grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class BatchLog:
    """Keyed table stored as one Parquet folder per micro-batch."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str], order: list[str] | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = keys
        self.order = order or []

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write (or re-write, on replay) the rows of one batch."""
        rows.write.mode("overwrite").parquet(f"{self.path}/batch={int(batch_id)}")

    def history(self) -> DataFrame:
        """Every row ever written, with its ``batch`` number."""
        return self.spark.read.option("basePath", self.path).parquet(f"{self.path}/batch=*")

    def latest(self) -> DataFrame:
        """One row per key: the one from the newest batch, ties broken by ``order``."""
        hist = self.history()
        cols = [c for c in hist.columns if c != "batch"]
        rank = F.struct(F.col("batch"), *[F.col(o) for o in self.order])
        newest = hist.groupBy(*self.keys).agg(F.max_by(F.struct(*cols), rank).alias("_row"))
        return newest.select("_row.*")

    def first(self) -> DataFrame:
        """One row per key: the one from the oldest batch."""
        hist = self.history()
        cols = [c for c in hist.columns if c != "batch"]
        return hist.groupBy(*self.keys).agg(F.min_by(F.struct(*cols), "batch").alias("_row")).select("_row.*")
