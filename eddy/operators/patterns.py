"""Sequence patterns over each key's rows in (time, seq) order.

Patterns have a strict time limit (``last.ts - first.ts < within``), so a
match never spans more than ``within``.  :func:`eddy.functions.asof.following_within`
gives every row its next rows inside that horizon, partitioned by
``(key, time bucket)``: the steps of a pattern become plain column tests and
no task holds a whole key.  Matches may overlap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.functions.asof import following_within
from eddy.functions.columns import micros, plus


def repeated_events(
    df: DataFrame,
    key: str,
    time: str,
    seq: str,
    is_step: F.Column,
    n: int = 3,
    within: str | int = "5 seconds",
    fields: list[str] | None = None,
) -> DataFrame:
    """Runs of ``n`` adjacent rows of a key that all satisfy ``is_step``,
    the last less than ``within`` after the first.

    To let other rows come between the steps, filter the input to the step
    rows first.  Output: key, one ``step<i>`` struct per step holding
    ``seq``, ``time`` and ``fields``.
    """
    fields = fields or []
    w = micros(within)
    prepared = df.withColumn("_hit", is_step)
    payload = [seq, time, "_hit", *fields]
    nxt = following_within(prepared, [key], time, seq, w, n - 1, payload)
    cond = F.col("_hit")
    for i in range(1, n):
        cond = cond & F.coalesce(F.col(f"next{i}._hit"), F.lit(False))
    last = F.col(f"next{n - 1}").getField(time)
    cond = cond & (F.unix_micros(last) - F.unix_micros(F.col(time)) < F.lit(w))
    matched = nxt.where(cond)
    first = F.struct(*[F.col(c) for c in [seq, time, *fields]])
    steps = [first.alias("step1")]
    for i in range(1, n):
        steps.append(F.struct(*[F.col(f"next{i}").getField(c).alias(c) for c in [seq, time, *fields]]).alias(f"step{i + 1}"))
    return matched.select(key, *steps)


def create_then_pay(
    df: DataFrame,
    key: str,
    time: str,
    seq: str,
    kind: str,
    within: str | int = "5 seconds",
    fields: list[str] | None = None,
) -> DataFrame:
    """``create`` directly followed by ``pay`` of the same key within the limit.

    For each ``create`` row ``c`` with next row ``x`` of its key:

    * ``x`` is a ``pay`` and ``x.ts - c.ts < within``: status ``paid``, with
      ``x``'s seq, time and ``fields``;
    * no ``x``, or ``x.ts - c.ts >= within``: status ``timeout`` at
      ``c.ts + within``;
    * otherwise nothing.

    Output: key, ``status``, ``create_seq``, ``pay_seq``, ``event_ts`` and
    ``fields`` of the pay (null for timeouts).
    """
    fields = fields or []
    w = micros(within)
    nxt = following_within(df, [key], time, seq, w, 1, [seq, time, kind, *fields])
    creates = nxt.where(F.col(kind) == "create")
    gap = F.unix_micros(F.col(f"next1.{time}")) - F.unix_micros(F.col(time))
    in_time = F.col("next1").isNotNull() & (gap < F.lit(w))
    paid = in_time & (F.col(f"next1.{kind}") == "pay")
    status = F.when(paid, F.lit("paid")).when(~in_time, F.lit("timeout"))
    out = creates.withColumn("status", status).where(F.col("status").isNotNull())
    return out.select(
        key,
        "status",
        F.col(seq).alias("create_seq"),
        F.when(paid, F.col(f"next1.{seq}")).alias("pay_seq"),
        *[F.when(paid, F.col(f"next1.{f}")).alias(f) for f in fields],
        F.when(paid, F.col(f"next1.{time}")).otherwise(plus(time, w)).alias("event_ts"),
    )
