"""Time-window aggregations: tumbling, sliding and early-firing windows.

Windows are aligned to the epoch and half-open ``[start, end)``; a window
without rows produces nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddy.functions.columns import bucket_of, micros, window_bounds


def tumbling(
    df: DataFrame,
    keys: list[str],
    time: str,
    size: str | int,
    aggs: list[Column],
) -> DataFrame:
    """Aggregate ``aggs`` per ``keys`` and tumbling window of ``size`` over ``time``.

    Output columns: keys, ``window_start``, ``window_end``, then the aggregates.
    Rows without a time are left out.  On a stream with a watermark on
    ``time``, each window is written once it has closed.
    """
    window = F.window(time, f"{micros(size)} microseconds")
    totals = df.groupBy(*keys, window.alias("_window")).agg(*aggs)
    return totals.select(
        *keys,
        F.col("_window.start").alias("window_start"),
        F.col("_window.end").alias("window_end"),
        *[c for c in totals.columns if c not in (*keys, "_window")],
    )


def in_parts(df: DataFrame, *keys: str) -> DataFrame:
    """The rows dealt by ``keys`` over all shuffle partitions.

    Narrow rows pack so well that Spark would merge them into a few
    partitions, and fill a task's memory once they are unpacked.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def sliding_counts(
    df: DataFrame,
    key: str,
    time: str,
    size: str | int,
    slide: str | int,
    distinct: str | None = None,
) -> DataFrame:
    """Rows per ``key`` and sliding window (``size`` long, one every ``slide``).

    Each row lies in ``size / slide`` windows.  Rather than copying every row
    into each of its windows, rows are first counted per slide-long pane.
    The panes of a key are then taken in order, each with those that can
    share a window with it, so every window is made once, ready summed, and
    only pane counts are shuffled and sorted.  ``distinct`` names a column
    whose repeated values count once per pane (repeated deliveries share it
    and fall into the same pane).

    Output: key, ``window_start``, ``window_end``, ``item_count``.
    """
    size_us, slide_us = micros(size), micros(slide)
    if size_us % slide_us:
        raise ValueError("window size must be a multiple of the slide")
    per_window = size_us // slide_us
    rows = df.where(F.col(time).isNotNull()).select(key, bucket_of(time, slide_us).alias("_pane"), *([distinct] if distinct else []))
    if distinct:
        # Equal values are neighbours in a sorted pane, so its last row knows how many there are.
        in_pane = Window.partitionBy(key, "_pane").orderBy(F.col(distinct).asc_nulls_first())
        unknown = F.first(distinct).over(in_pane).isNull().cast("long")
        rows = in_parts(rows, key, "_pane").withColumn("_n", F.dense_rank().over(in_pane) - unknown)
        panes = rows.withColumn("_next", F.lead(F.lit(1)).over(in_pane)).where(F.col("_next").isNull()).select(key, "_pane", "_n")
    else:
        panes = rows.groupBy(key, "_pane").agg(F.count(F.lit(1)).alias("_n"))
    panes = in_parts(panes, key)
    # Pane p (covering [p*slide, (p+1)*slide)) is the last one with rows in the windows
    # that end with pane p or later, but before the key's next pane.
    by_time = Window.partitionBy(key).orderBy("_pane")
    near = F.collect_list(F.struct("_pane", "_n")).over(by_time.rangeBetween(1 - per_window, 0))
    last_end = F.least(F.lead("_pane").over(by_time), F.col("_pane") + per_window)
    ends = panes.select(key, "_pane", near.alias("_near"), last_end.alias("_last_end"))
    ends = ends.select(key, "_near", F.explode(F.sequence(F.col("_pane") + 1, "_last_end")).alias("_end_pane"))
    inside = F.filter("_near", lambda p: p["_pane"] >= F.col("_end_pane") - per_window)
    total = F.aggregate(inside, F.lit(0).cast("long"), lambda n, p: n + p["_n"])
    counts = ends.select(key, "_end_pane", total.alias("item_count"))
    return counts.select(
        key,
        F.timestamp_micros(F.col("_end_pane") * F.lit(slide_us) - F.lit(size_us)).alias("window_start"),
        F.timestamp_micros(F.col("_end_pane") * F.lit(slide_us)).alias("window_end"),
        "item_count",
    )


def early_firing_counts(
    df: DataFrame,
    key: str,
    time: str,
    size: str | int,
    tick: str | int = "1 second",
) -> DataFrame:
    """Running count of each tumbling window at every whole tick before it
    closes, and finally at its end.

    For a window with earliest row time ``e``, ticks are the multiples ``t``
    of ``tick`` with ``e < t <= end``; each reports the rows with time below
    ``t``.  Rows are counted per (key, window, tick) first, so the per-window
    work is at most ``size / tick`` rows however many readings a window has.

    Output: key, ``window_start``, ``tick``, ``row_count``, ``is_final``.
    """
    size_us, tick_us = micros(size), micros(tick)
    start, end = window_bounds(time, size_us)
    # A row at time x is first counted at tick floor(x / tick) + 1.
    first_tick = (bucket_of(time, tick_us) + 1) * F.lit(tick_us)
    per_tick = (
        df.withColumn("window_start", start)
        .withColumn("_end", F.unix_micros(end))
        .groupBy(key, "window_start", "_end", first_tick.alias("_tick"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    windows = per_tick.groupBy(key, "window_start", "_end").agg(F.min("_tick").alias("_from"))
    ticks = windows.select(
        key,
        "window_start",
        "_end",
        F.explode(F.sequence(F.col("_from"), F.col("_end"), F.lit(tick_us))).alias("_tick"),
    )
    filled = ticks.join(per_tick, on=[key, "window_start", "_end", "_tick"], how="left")
    w = Window.partitionBy(key, "window_start").orderBy("_tick").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select(
        key,
        "window_start",
        F.timestamp_micros(F.col("_tick")).alias("tick"),
        F.sum(F.coalesce(F.col("_n"), F.lit(0))).over(w).cast("long").alias("row_count"),
        (F.col("_tick") == F.col("_end")).alias("is_final"),
    )


def with_session_start(df: DataFrame, key: str, time: str, gap: str | int, bucket: str, out: str = "session_start") -> DataFrame:
    """Add the time at which each row's session began.

    A session of a key ends where more than ``gap`` lies between two rows.
    ``bucket`` names a column of epoch-aligned stretches of ``time``: the rows
    of one stretch are taken in order, and only the first session of a stretch
    can go on from an earlier one.  So the stretches are linked by one row for
    each, and a key with many rows is spread over many tasks.
    """

    def apart(later: str, earlier: Column) -> Column:
        return F.coalesce(F.unix_micros(later) - F.unix_micros(earlier) > micros(gap), F.lit(True))

    inside = Window.partitionBy(key, bucket).orderBy(time)
    df = df.withColumn("_begins", F.when(apart(time, F.lag(time).over(inside)), F.col(time)))
    df = df.withColumn(out, F.max("_begins").over(inside)).drop("_begins")

    stretches = df.groupBy(key, bucket).agg(F.min(time).alias("_first"), F.max(time).alias("_last"), F.max(out).alias("_begun"))
    by_time = Window.partitionBy(key).orderBy(bucket)
    stretches = stretches.withColumn("_new", apart("_first", F.lag("_last").over(by_time)))
    begun = F.when(F.col("_new") | (F.col("_begun") > F.col("_first")), F.col("_begun"))
    stretches = stretches.withColumn("_begun", begun)
    stretches = stretches.withColumn("_from", F.max("_begun").over(by_time.rowsBetween(Window.unboundedPreceding, -1)))
    going_on = stretches.where(~F.col("_new")).select(key, bucket, "_first", "_from")
    df = df.join(going_on, [key, bucket], "left")
    return df.withColumn(out, F.when(F.col(out) == F.col("_first"), F.col("_from")).otherwise(F.col(out))).drop("_first", "_from")
