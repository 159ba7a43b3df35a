"""Keyed state and timers.

Timer rule shared by all operators: a timer at ``T`` fires after every row
with time ``<= T`` and before any later row; at the end of input every pending
timer fires.  The batch operators give each row the timer that covers it (see
:mod:`eddy.functions.deadlines`) and group by it; orders and transactions, which
have few rows each, are scanned in order (:mod:`eddy.functions.scan`).  The
small state machines serve the streaming jobs.  Times inside the machines are
epoch microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eddy.functions.columns import bucket_of, micros
from eddy.functions.deadlines import with_deadline
from eddy.functions.scan import ordered_scan

# Width of the time buckets that split a key's history.
HISTORY_BUCKET = "1 minute"


# --- rising trend -------------------------------------------------------------


class RisingTrend:
    """A rise arms a timer at ``time + interval`` unless one is armed; a fall
    cancels it; an equal value changes nothing; the first row only sets the
    previous value.  A fired timer yields one alert and disarms."""

    def __init__(self, interval_us: int):
        self.interval = interval_us

    def start(self, key):
        self.prev = None
        self.timer = None

    def step(self, key, row):
        t, value = row
        out = []
        if self.timer is not None and self.timer < t:
            out.append((key[0], self.timer))
            self.timer = None
        if self.prev is not None:
            if value > self.prev:
                if self.timer is None:
                    self.timer = t + self.interval
            elif value < self.prev:
                self.timer = None
        self.prev = value
        return out

    def finish(self, key):
        return [(key[0], self.timer)] if self.timer is not None else []

    def due(self, key, now):
        """Fire the timer if it is at or before ``now``."""
        if self.timer is not None and self.timer <= now:
            out = self.finish(key)
            self.timer = None
            return out
        return []

    def deadline(self):
        return self.timer


def _fell(now: str, before: str) -> Column:
    """Whether a value is below the one before it; not-a-number is neither."""
    return F.coalesce((F.col(now) < F.col(before)) & ~F.isnan(before), F.lit(False))


def falls_and_rises(df: DataFrame, key: str, time: str, value: str, seq: str) -> DataFrame:
    """Rows whose value differs from the key's row before: key, time,
    ``_fall``, and ``_run``, the number of falls before the row.

    Falls are counted inside time buckets; one row per key and bucket carries
    the last value and the count on to later buckets.
    """
    order = Window.partitionBy(key, "_bucket").orderBy(time, seq)
    rows = df.select(key, seq, time, F.col(value).alias("_now"), bucket_of(time, HISTORY_BUCKET).alias("_bucket"))
    rows = rows.withColumn("_inside", F.lag("_now").over(order))
    rows = rows.withColumn("_falls", F.sum(_fell("_now", "_inside").cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    at, buckets = F.struct(time, seq), Window.partitionBy(key).orderBy("_bucket")
    carried = rows.groupBy(key, "_bucket").agg(
        F.min_by("_now", at).alias("_first"), F.max_by("_now", at).alias("_last"), F.max("_falls").alias("_own")
    )
    carried = carried.withColumn("_carried", F.lag("_last").over(buckets))
    carried = carried.withColumn("_edge", _fell("_first", "_carried").cast("long"))
    earlier = F.sum(F.col("_own") + F.col("_edge")).over(buckets.rowsBetween(Window.unboundedPreceding, -1))
    carried = carried.select(key, "_bucket", "_carried", (F.coalesce(earlier, F.lit(0)) + F.col("_edge")).alias("_earlier"))
    rows = rows.join(carried, [key, "_bucket"]).withColumn("_before", F.coalesce("_inside", "_carried"))
    rows = rows.withColumn("_fall", _fell("_now", "_before"))
    rise = (F.col("_now") > F.col("_before")) & ~F.isnan("_now")
    run = F.col("_earlier") + F.col("_falls") - F.col("_fall").cast("long")
    return rows.where(F.col("_fall") | rise).select(key, time, "_fall", run.alias("_run"))


def rising_trend_alerts(
    df: DataFrame, key: str, time: str, value: str, seq: str, interval: str | int = "1 second"
) -> DataFrame:
    """Alert ``interval`` after a rise that no fall cancelled.

    A fall leaves no timer running, so the rows from one fall to the next are
    worked on by themselves.  Output: key, ``alert_ts``."""
    timers = with_deadline(falls_and_rises(df, key, time, value, seq), [key, "_run"], time, interval)
    # The fall that ends a run is either under a timer, which it cancels, or alone.
    fired = timers.groupBy(key, "_run", "deadline_us").agg(F.bool_or("_fall").alias("_fall")).where("NOT _fall")
    return fired.select(key, F.timestamp_micros("deadline_us").alias("alert_ts"))


# --- periodic cumulative report -------------------------------------------------


class PeriodicReport:
    """A row arms a timer at ``time + delay`` when none is armed; the timer
    reports the key's row count and value total since the start."""

    def __init__(self, delay_us: int):
        self.delay = delay_us

    def start(self, key):
        self.count = 0
        self.total = 0
        self.timer = None

    def step(self, key, row):
        t, value = row
        out = []
        if self.timer is not None and self.timer < t:
            out.append((*key, self.timer, self.count, self.total))
            self.timer = None
        self.count += 1
        if value is not None and value == value:
            self.total += int(value)
        if self.timer is None:
            self.timer = t + self.delay
        return out

    def finish(self, key):
        if self.timer is None:
            return []
        return [(*key, self.timer, self.count, self.total)]

    def due(self, key, now):
        if self.timer is not None and self.timer <= now:
            out = self.finish(key)
            self.timer = None
            return out
        return []

    def deadline(self):
        return self.timer


def periodic_reports(
    df: DataFrame, keys: list[str], time: str, delay: str | int = "10 seconds", value: str | None = None
) -> DataFrame:
    """Cumulative per-key reports ``delay`` after the row that armed the timer.

    Output: keys, ``report_ts``, ``row_count`` (rows with time <= report
    time) and ``total`` (sum of ``value`` over them, 0 without ``value``).
    """
    v = F.coalesce(F.col(value).try_cast("long"), F.lit(0)) if value else F.lit(0)
    timers = with_deadline(df.select(*keys, time, v.alias("_v")), keys, time, delay)
    reports = timers.groupBy(*keys, F.timestamp_micros("deadline_us").alias("report_ts")).agg(
        F.count("*").alias("_rows"), F.sum("_v").alias("_sum")
    )
    # At most one report per key and delay, however many rows there are.
    so_far = Window.partitionBy(*keys).orderBy("report_ts").rowsBetween(Window.unboundedPreceding, 0)
    return reports.select(
        *keys, "report_ts", F.sum("_rows").over(so_far).alias("row_count"), F.sum("_sum").over(so_far).alias("total")
    )


# --- order timeout with keyed state -------------------------------------------


class OrderTimeout:
    """'create' starts a pending creation (deadline ts + timeout) unless one is
    pending or the order has paid; every 'pay' reports 'paid', clears the
    pending creation and marks the order paid; a deadline still pending when
    it passes reports 'timeout'."""

    def __init__(self, timeout_us: int):
        self.timeout = timeout_us

    def start(self, key):
        self.pending = None
        self.paid = False

    def step(self, key, row):
        t, seq, kind = row
        out = []
        if self.pending is not None and self.pending[0] < t:
            out.append((self.pending[1], key[0], "timeout", self.pending[0]))
            self.pending = None
        if kind == "pay":
            out.append((seq, key[0], "paid", t))
            self.pending = None
            self.paid = True
        elif kind == "create" and self.pending is None and not self.paid:
            self.pending = (t + self.timeout, seq)
        return out

    def finish(self, key):
        if self.pending is None:
            return []
        return [(self.pending[1], key[0], "timeout", self.pending[0])]

    def due(self, key, now):
        if self.pending is not None and self.pending[0] <= now:
            out = self.finish(key)
            self.pending = None
            return out
        return []

    def deadline(self):
        return None if self.pending is None else self.pending[0]


def order_timeouts(
    df: DataFrame, key: str, time: str, seq: str, kind: str, timeout: str | int = "5 seconds"
) -> DataFrame:
    """Paid and timed-out orders from an order event log.

    An order has few events, so each one is scanned in order at once.  Output:
    ``seq`` (of the pay or the create), key, ``status``, ``event_ts``."""
    events = df.where(F.col(time).isNotNull()).select(key, F.unix_micros(time).alias("_t"), F.col(seq).alias("_s"), F.col(kind).alias("_kind"))
    schema = T.StructType(
        [T.StructField("seq", T.LongType()), df.schema[key], T.StructField("status", T.StringType()), T.StructField("_event", T.LongType())]
    )
    wait = micros(timeout)
    out = ordered_scan(events, [key], ["_t", "_s"], ["_t", "_s", "_kind"], lambda: OrderTimeout(wait), schema)
    return out.select("seq", key, "status", F.timestamp_micros("_event").alias("event_ts"))


# --- two-sided reconciliation ------------------------------------------------------


class Reconcile:
    """One waiting record per key.  A record of the other side matches it;
    a record of the same side replaces it; a waiting record whose deadline
    passes is reported as unmatched."""

    def __init__(self, timeout_us: int):
        self.timeout = timeout_us

    def start(self, key):
        self.waiting = None  # (side, seq, deadline)

    def _expire(self, key):
        side, seq, deadline = self.waiting
        self.waiting = None
        if side == 0:
            return (key[0], "left_only", deadline, seq, None)
        return (key[0], "right_only", deadline, None, seq)

    def step(self, key, row):
        t, side, seq = row
        out = []
        if self.waiting is not None and self.waiting[2] < t:
            out.append(self._expire(key))
        if self.waiting is not None and self.waiting[0] != side:
            left = seq if side == 0 else self.waiting[1]
            right = seq if side == 1 else self.waiting[1]
            out.append((key[0], "matched", t, left, right))
            self.waiting = None
        else:
            self.waiting = (side, seq, t + self.timeout)
        return out

    def finish(self, key):
        return [self._expire(key)] if self.waiting is not None else []

    def due(self, key, now):
        if self.waiting is not None and self.waiting[2] <= now:
            return [self._expire(key)]
        return []

    def deadline(self):
        return None if self.waiting is None else self.waiting[2]


def reconcile(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time: str,
    seq: str,
    timeout: str | int = "5 seconds",
    left_name: str = "left_seq",
    right_name: str = "right_seq",
) -> DataFrame:
    """Match left and right records one to one per key within ``timeout``.

    Per key, records of both sides are taken in (time, side, seq) order,
    left first at equal times.  Output: key, ``status`` (``matched``,
    ``left_only``, ``right_only``), ``event_ts``, ``left_name``,
    ``right_name``."""
    both = left.select(key, time, seq, F.lit(0).alias("_side")).unionByName(
        right.select(key, time, seq, F.lit(1).alias("_side"))
    )
    prepared = both.select(key, F.unix_micros(time).alias("_t"), "_side", F.col(seq).alias("_s"))
    schema = T.StructType(
        [
            T.StructField(key, T.StringType()),
            T.StructField("status", T.StringType()),
            T.StructField("_event", T.LongType()),
            T.StructField(left_name, T.LongType()),
            T.StructField(right_name, T.LongType()),
        ]
    )
    to = micros(timeout)
    out = ordered_scan(prepared, [key], ["_t", "_side", "_s"], ["_t", "_side", "_s"], lambda: Reconcile(to), schema)
    return out.select(key, "status", F.timestamp_micros("_event").alias("event_ts"), left_name, right_name)
