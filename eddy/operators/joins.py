"""Time-bounded joins: interval joins and tumbling-window joins.

An interval join on a key with a time band is an equi-join plus a range
filter.  Joining on the key alone makes a hot key pair every left row with
every right row before filtering.  Here the time axis is cut into buckets as
wide as the band, each right row is copied into the few left buckets its
band can reach, and the join runs on ``(key, bucket)``: every task sees only
rows that are close in time, and each qualifying pair is produced once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.functions.columns import bucket_of, micros, window_bounds


def interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    left_time: str,
    right_time: str,
    lower: str | int,
    upper: str | int,
) -> DataFrame:
    """Inner join rows with equal ``keys`` and
    ``left_time + lower <= right_time <= left_time + upper`` (both bounds
    inclusive; ``lower`` may be negative, e.g. ``"-10 minutes"``).

    Column names of the two sides other than ``keys`` must differ.  Both
    sides may be streams with watermarks on their times.
    """
    lo, hi = _signed_micros(lower), _signed_micros(upper)
    if hi < lo:
        raise ValueError("upper bound below lower bound")
    width = max(hi - lo, 1)
    lb = bucket_of(left_time, width)
    # A right row at time r pairs with left rows l where r - hi <= l <= r - lo,
    # i.e. left buckets from bucket(r - hi) to bucket(r - lo).
    r_us = F.unix_micros(F.col(right_time))
    first = F.floor((r_us - F.lit(hi)) / F.lit(width)).cast("long")
    last = F.floor((r_us - F.lit(lo)) / F.lit(width)).cast("long")
    right_b = right.withColumn("_bucket", F.explode(F.sequence(first, last)))
    left_b = left.withColumn("_bucket", lb)
    cond = [left_b[k] == right_b[k] for k in keys] + [left_b["_bucket"] == right_b["_bucket"]]
    # Bounds on the time columns themselves let a stream expire its join state.
    cond.append(right_b[right_time] >= left_b[left_time] + F.expr(f"INTERVAL '{lo}' MICROSECOND"))
    cond.append(right_b[right_time] <= left_b[left_time] + F.expr(f"INTERVAL '{hi}' MICROSECOND"))
    joined = left_b.join(right_b, on=cond, how="inner")
    out_cols = [left_b[k] for k in keys]
    out_cols += [left_b[c] for c in left.columns if c not in keys]
    out_cols += [right_b[c] for c in right.columns if c not in keys]
    return joined.select(*out_cols)


def window_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    left_time: str,
    right_time: str,
    size: str | int,
) -> DataFrame:
    """Pair rows with equal ``keys`` whose times fall in the same tumbling
    window of ``size``.  Output: keys, ``window_start``, ``window_end`` and
    the other columns of both sides."""
    ls, le = window_bounds(left_time, size)
    rs, _ = window_bounds(right_time, size)
    lw = left.withColumn("window_start", ls).withColumn("window_end", le)
    rw = right.withColumn("window_start", rs)
    return lw.join(rw, on=[*keys, "window_start"], how="inner")


def _signed_micros(d: str | int) -> int:
    if isinstance(d, int):
        return d
    d = d.strip()
    if d.startswith("-"):
        return -micros(d[1:].strip())
    return micros(d)
