"""As-of lookup: the latest event value in force at each data row's time.

Used for control streams (a plant-wide level, a per-sensor gate).  Events
and data rows are merged into one time order per key; ties at one instant
are broken by a rank column so that control rows apply before data rows.

Instead of one window per key (one task per key) the time axis is cut into
epoch-aligned buckets: a window partitioned by ``(key, bucket)`` finds the
latest event inside the bucket, and a small per-bucket table carries the
last event of earlier buckets forward.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eddy.functions.columns import bucket_of

_UNBOUNDED = Window.unboundedPreceding


def asof_last(
    data: DataFrame,
    events: DataFrame,
    keys: list[str],
    time: str,
    rank: str,
    seq: str,
    value: str,
    out: str,
    width: str | int,
) -> DataFrame:
    """Add ``out``: the ``value`` of the last event at or before each data row.

    ``events`` has columns ``keys + [time, rank, seq, value]``; ``data`` has
    ``keys + [time, rank, seq]`` plus anything else.  Order is
    ``(time, rank, seq)``; give events a smaller rank than data rows to make
    an event apply to a data row at the same instant.  ``out`` is null when
    no event precedes the row.
    """
    b = "_bucket"
    tag = "_is_data"
    ev = events.select(*keys, time, rank, seq, value).withColumn(tag, F.lit(False))
    dt = data.withColumn(tag, F.lit(True))
    merged = dt.unionByName(ev, allowMissingColumns=True).withColumn(b, bucket_of(time, width))
    w_in = Window.partitionBy(*keys, b).orderBy(time, rank, seq, tag).rowsBetween(_UNBOUNDED, 0)
    merged = merged.withColumn("_inside", F.last(F.col(value), ignorenulls=True).over(w_in))

    ev_b = ev.withColumn(b, bucket_of(time, width))
    ev_last = ev_b.groupBy(*keys, b).agg(
        F.max_by(F.col(value), F.struct(time, rank, seq)).alias("_last")
    )
    data_b = dt.select(*keys, bucket_of(time, width).alias(b)).distinct()
    per_bucket = data_b.join(ev_last, on=[*keys, b], how="full")
    w_prev = Window.partitionBy(*keys).orderBy(b).rowsBetween(_UNBOUNDED, -1)
    carried = per_bucket.select(*keys, b, F.last("_last", ignorenulls=True).over(w_prev).alias("_carried"))

    result = (
        merged.where(F.col(tag))
        .join(carried, on=[*keys, b], how="left")
        .withColumn(out, F.coalesce(F.col("_inside"), F.col("_carried")))
    )
    return result.drop(b, tag, "_inside", "_carried", value)


def following_within(
    df: DataFrame,
    keys: list[str],
    time: str,
    seq: str,
    horizon: int,
    n: int,
    fields: list[str],
    prefix: str = "next",
) -> DataFrame:
    """Add ``<prefix>1 .. <prefix>n``: structs of ``fields`` of the next ``n``
    rows of the same key in ``(time, seq)`` order.

    Exact for every following row whose time is less than ``horizon``
    microseconds after this row; a farther row may show as null.  Each row is
    also copied into the previous bucket of width ``horizon``, so a window
    partitioned by ``(key, bucket)`` sees every row it could pair with, and no
    task has to hold a whole key.
    """
    b = "_bucket"
    own = df.withColumn(b, bucket_of(time, horizon)).withColumn("_own", F.lit(True))
    copy = df.withColumn(b, bucket_of(time, horizon) - 1).withColumn("_own", F.lit(False))
    both = own.unionByName(copy)
    w = Window.partitionBy(*keys, b).orderBy(time, seq)
    payload = F.struct(*[F.col(f) for f in fields])
    for i in range(1, n + 1):
        both = both.withColumn(f"{prefix}{i}", F.lead(payload, i).over(w))
    return both.where(F.col("_own")).drop(b, "_own")
