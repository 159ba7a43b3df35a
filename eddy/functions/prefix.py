"""Scalable prefix (running) aggregates.

A running aggregate over ``Window.partitionBy(key).orderBy(ts)`` puts every
row of a key into one task, and a global one puts the whole table into one
task.  Both break when one key holds a large share of the rows.  The helpers
here split the order into epoch-aligned buckets instead:

1. a window partitioned by ``(key, bucket)`` computes the running value
   inside each bucket, in parallel over buckets;
2. a grouped aggregate gives each bucket's total (map-side combined);
3. a window over the small per-bucket table adds the totals of all earlier
   buckets of the key;
4. the two parts are combined per row.

The per-bucket table has one row per non-empty bucket and key; it grows with
the time span, not with the data volume, and adaptive execution broadcasts
it when it is small.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddy.functions.columns import col_of

_UNBOUNDED = Window.unboundedPreceding


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``kind`` of ``value`` written to ``name``.

    kind is ``sum``, ``count``, ``max``, ``min``, ``first`` (the value of the
    first row in order) or ``sum_before`` / ``count_before`` /
    ``max_before`` (over earlier rows only, this row excluded).
    """

    name: str
    kind: str
    value: str | Column


def _in_bucket(kind: str, v: Column, w_incl, w_excl) -> Column:
    if kind == "sum":
        return F.sum(v).over(w_incl)
    if kind == "count":
        return F.count(v).over(w_incl)
    if kind == "max":
        return F.max(v).over(w_incl)
    if kind == "min":
        return F.min(v).over(w_incl)
    if kind == "first":
        return F.first(F.struct(v.alias("v"))).over(w_incl)
    if kind == "sum_before":
        return F.sum(v).over(w_excl)
    if kind == "count_before":
        return F.count(v).over(w_excl)
    if kind == "max_before":
        return F.max(v).over(w_excl)
    raise ValueError(f"unknown running aggregate {kind!r}")


def _bucket_total(kind: str, v: Column, order_struct: Column, inclusive: str) -> Column:
    if kind in ("sum", "sum_before"):
        # The running sum at the bucket's last row, so that carried sums add
        # up in exactly the order the in-bucket running sums do.
        return F.max_by(F.col(inclusive), order_struct)
    if kind in ("count", "count_before"):
        return F.count(v)
    if kind in ("max", "max_before"):
        return F.max(v)
    if kind == "min":
        return F.min(v)
    if kind == "first":
        return F.min_by(F.struct(v.alias("v")), order_struct)
    raise ValueError(kind)


def _carry(kind: str, total: str, w_prev) -> Column:
    if kind in ("sum", "sum_before", "count", "count_before"):
        return F.sum(total).over(w_prev)
    if kind in ("max", "max_before"):
        return F.max(total).over(w_prev)
    if kind == "min":
        return F.min(total).over(w_prev)
    if kind == "first":
        return F.first(total, ignorenulls=True).over(w_prev)
    raise ValueError(kind)


def _combine(kind: str, carried: Column, inside: Column) -> Column:
    if kind in ("sum", "count", "sum_before", "count_before"):
        zero = F.lit(0)
        if kind.startswith("sum"):
            return F.when(carried.isNull(), inside).otherwise(carried + F.coalesce(inside, zero))
        return F.coalesce(carried, zero) + F.coalesce(inside, zero)
    if kind in ("max", "max_before"):
        return F.greatest(carried, inside)
    if kind == "min":
        return F.least(carried, inside)
    if kind == "first":
        return F.coalesce(carried, inside).getField("v")
    raise ValueError(kind)


def running_aggregate(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    bucket: Column,
    aggs: list[Running],
) -> DataFrame:
    """Add running aggregates per ``keys`` in ``order`` to every row.

    ``bucket`` must be a long column that never decreases along ``order``
    (for example :func:`eddy.functions.columns.bucket_of` of the leading
    time column).  Rows tied in ``order`` must not exist (add ``seq``).
    """
    b = "_bucket"
    data = df.withColumn(b, bucket)
    w_incl = Window.partitionBy(*keys, b).orderBy(*order).rowsBetween(_UNBOUNDED, 0)
    w_excl = Window.partitionBy(*keys, b).orderBy(*order).rowsBetween(_UNBOUNDED, -1)
    for a in aggs:
        data = data.withColumn(f"_in_{a.name}", _in_bucket(a.kind, col_of(a.value), w_incl, w_excl))
        if a.kind in ("sum", "sum_before"):
            data = data.withColumn(f"_inc_{a.name}", F.sum(col_of(a.value)).over(w_incl))

    order_struct = F.struct(*[F.col(o) for o in order])
    totals = data.groupBy(*keys, b).agg(
        *[
            _bucket_total(a.kind, col_of(a.value), order_struct, f"_inc_{a.name}").alias(f"_tot_{a.name}")
            for a in aggs
        ]
    )
    w_prev = Window.partitionBy(*keys).orderBy(b).rowsBetween(_UNBOUNDED, -1)
    carried = totals.select(
        *keys, b, *[_carry(a.kind, f"_tot_{a.name}", w_prev).alias(f"_car_{a.name}") for a in aggs]
    )
    out = data.join(carried, on=[*keys, b], how="left")
    for a in aggs:
        out = out.withColumn(a.name, _combine(a.kind, F.col(f"_car_{a.name}"), F.col(f"_in_{a.name}")))
    drop = [b] + [f"_in_{a.name}" for a in aggs] + [f"_car_{a.name}" for a in aggs]
    drop += [f"_inc_{a.name}" for a in aggs if a.kind in ("sum", "sum_before")]
    return out.drop(*drop)


def prior_max(
    df: DataFrame,
    order: str,
    value: str | Column,
    out: str,
    bucket: Column,
    unique_order: bool = False,
) -> DataFrame:
    """Add ``out`` = max of ``value`` over all rows whose ``order`` is strictly smaller.

    No key: this is the global "highest event time seen before this arrival"
    that defines an event-time watermark.  Rows equal in ``order`` see the
    same value.  ``bucket`` is a long column, non-decreasing in ``order``.

    The rows are first reduced to one row per distinct ``order`` value, so a
    bucket holds at most as many rows as there are distinct order values in
    its span, however the data is skewed.  With ``unique_order`` the input
    already has distinct order values and is used as it is.
    """
    b = "_bucket"
    v = "_value"
    if unique_order:
        per = df.withColumn(v, col_of(value)).withColumn(b, bucket)
        totals = per.groupBy(b).agg(F.max(v).alias("_total"))
    else:
        per = (
            df.withColumn(b, bucket)
            .groupBy(order, b)
            .agg(F.max(col_of(value)).alias(v))
        )
        totals = df.groupBy(bucket.alias(b)).agg(F.max(col_of(value)).alias("_total"))
    w_in = Window.partitionBy(b).orderBy(order).rowsBetween(_UNBOUNDED, -1)
    per = per.withColumn("_inside", F.max(v).over(w_in))
    # One row per non-empty bucket: small, ordered once.
    w_prev = Window.orderBy(b).rowsBetween(_UNBOUNDED, -1)
    carried = totals.select(b, F.max("_total").over(w_prev).alias("_carried"))
    per = per.join(carried, on=b, how="left").withColumn(
        out, F.greatest(F.col("_inside"), F.col("_carried"))
    )
    if unique_order:
        return per.drop(b, v, "_inside", "_carried")
    return df.join(per.select(order, out), on=order, how="left")
