"""Top-N rankings and text leaderboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_n(
    df: DataFrame,
    group: str,
    item: str,
    count: str,
    n: int = 3,
    rank: str = "rank",
) -> DataFrame:
    """Keep the first ``n`` items per ``group`` by ``count`` descending,
    ties to the smaller ``item``; ``rank`` numbers them from 1.

    ``row_number() <= n`` lets Spark insert a partial per-group limit before
    the shuffle, so only ``n`` rows per group and map task move.
    """
    w = Window.partitionBy(group).orderBy(F.col(count).desc(), F.col(item).asc())
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)


def in_the_running(df: DataFrame, group: str, count: str, n: int = 3) -> DataFrame:
    """Drop rows that ``n`` others of their ``group`` exceed in ``count``.

    How often each count occurs is enough to tell, so a ranking of what is
    left need not sort all rows.  For few groups, such as windows of time:
    one row for each is sent to every task.
    """
    times = df.groupBy(group, count).agg(F.count("*").alias("_times"))
    above = Window.partitionBy(group).orderBy(F.col(count).desc()).rowsBetween(Window.unboundedPreceding, -1)
    least = times.withColumn("_above", F.coalesce(F.sum("_times").over(above), F.lit(0))).where(F.col("_above") < n)
    least = least.groupBy(group).agg(F.min(count).alias("_least"))
    return df.join(F.broadcast(least), group).where(F.col(count) >= F.col("_least")).drop("_least")


def leaderboard(
    ranked: DataFrame,
    group: str,
    item: str,
    count: str,
    rank: str = "rank",
    out: str = "report",
) -> DataFrame:
    """One text report per ``group``: lines ``'<rank>. item <item>: <count>'``
    in rank order, joined by newlines.  The input holds at most ``n`` rows
    per group, so the collected list is bounded."""
    entries = F.sort_array(F.collect_list(F.struct(F.col(rank).alias("r"), F.col(item).alias("i"), F.col(count).alias("c"))))
    lines = F.transform(
        entries,
        lambda e: F.format_string("%d. item %d: %d", e["r"], e["i"], e["c"]),
    )
    return ranked.groupBy(group).agg(F.array_join(lines, "\n").alias(out))
