"""Event-time watermarks and late data, evaluated per record.

For a record ``r``, ``M(r)`` is the highest event time among records that
arrived strictly before it (over all keys); the watermark it meets is
``M - delay - 1 ms`` and is null for the first arrivals.  Late-data rules
are stated against ``M``:

* a row is *late* when ``ts < watermark``;
* a row's tumbling window (end ``E``) has *closed* when ``M >= E + delay``;
* with allowed lateness ``L`` a row of a closed window is a *correction*
  while ``M < E + delay + L`` and is *dropped* after that.

Defining lateness by ``M`` instead of by what a streaming engine happened to
drop makes batch and streaming answers agree and the results repeatable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.functions.columns import bucket_of, micros, window_bounds
from eddy.functions.prefix import prior_max

MAX_SEEN = "max_seen_ts"


def with_max_seen(
    df: DataFrame,
    arrival: str,
    time: str = "ts",
    out: str = MAX_SEEN,
    bucket_width: str | int = "1 second",
    unique_arrival: bool = False,
) -> DataFrame:
    """Add ``out`` = highest ``time`` among rows with strictly smaller ``arrival``.

    ``arrival`` may be a timestamp (arrival clock) or a long (log position);
    ``bucket_width`` is then a duration or a number of positions.
    """
    dtype = df.schema[arrival].dataType.typeName()
    if dtype in ("timestamp", "timestamp_ntz"):
        bucket = bucket_of(arrival, bucket_width)
    else:
        width = int(bucket_width)
        bucket = F.floor(F.col(arrival) / F.lit(width)).cast("long")
    return prior_max(df, arrival, F.col(time), out, bucket, unique_order=unique_arrival)


def watermark(max_seen: str | Column, delay: str | int = 0) -> Column:
    """Watermark met by a row: ``max_seen - delay - 1 ms`` (null stays null)."""
    m = F.col(max_seen) if isinstance(max_seen, str) else max_seen
    return F.timestamp_micros(F.unix_micros(m) - F.lit(micros(delay) + 1_000))


def is_late(time: str, max_seen: str = MAX_SEEN, delay: str | int = 0) -> Column:
    """True when the row's time is below the watermark it met."""
    wm = watermark(max_seen, delay)
    return F.coalesce(F.col(time) < wm, F.lit(False))


def window_closed(window_end: Column, max_seen: str = MAX_SEEN, delay: str | int = 0) -> Column:
    """True when the watermark had passed the row's window: ``M >= end + delay``."""
    m = F.unix_micros(F.col(max_seen))
    return F.coalesce(m >= F.unix_micros(window_end) + F.lit(micros(delay)), F.lit(False))


def split_late_rows(df: DataFrame, time: str = "ts", delay: str | int = 0) -> tuple[DataFrame, DataFrame]:
    """(on time, late) rows of a frame carrying ``max_seen_ts``."""
    flagged = df.withColumn("is_late", is_late(time, MAX_SEEN, delay))
    return flagged.where(~F.col("is_late")), flagged.where(F.col("is_late"))


def classify_windows(
    df: DataFrame,
    time: str,
    size: str | int,
    delay: str | int,
    lateness: str | int = 0,
) -> DataFrame:
    """Add ``window_start``, ``window_end`` and ``status``: ``on_time``,
    ``correction`` (window closed, within the allowed lateness) or
    ``dropped``."""
    start, end = window_bounds(time, size)
    m = F.unix_micros(F.col(MAX_SEEN))
    e = F.unix_micros(end)
    d, lt = micros(delay), micros(lateness)
    status = (
        F.when(F.col(MAX_SEEN).isNull() | (m < e + F.lit(d)), F.lit("on_time"))
        .when(m < e + F.lit(d + lt), F.lit("correction"))
        .otherwise(F.lit("dropped"))
    )
    return df.withColumn("window_start", start).withColumn("window_end", end).withColumn("status", status)


def window_firings(classified: DataFrame, keys: list[str]) -> DataFrame:
    """Firings of windows with allowed lateness.

    A window first fires with its on-time count ``a`` (once its watermark
    passes, or at end of input), then once more per correction, each time
    with one more row; a window without on-time rows first fires on its
    first correction.  So the firing counts are ``max(a, 1) .. a + c`` for
    ``c`` corrections.  Output: keys, window bounds, ``firing_no``,
    ``row_count``.
    """
    per = classified.groupBy(*keys, "window_start", "window_end").agg(
        F.sum(F.when(F.col("status") == "on_time", 1).otherwise(0)).cast("long").alias("_a"),
        F.sum(F.when(F.col("status") == "correction", 1).otherwise(0)).cast("long").alias("_c"),
    )
    per = per.where(F.col("_a") + F.col("_c") > 0)
    first = F.greatest(F.col("_a"), F.lit(1).cast("long"))
    fired = per.withColumn("row_count", F.explode(F.sequence(first, F.col("_a") + F.col("_c"))))
    return fired.select(
        *keys,
        "window_start",
        "window_end",
        (F.col("row_count") - first + 1).cast("int").alias("firing_no"),
        "row_count",
    )
