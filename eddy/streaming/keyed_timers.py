"""Keyed state machines with event-time timers on streams.

Spark hands a stateful function each group's rows per micro-batch in no
particular order.  :class:`BufferedMachine` keeps a group's rows in list state
until the watermark passes them, then feeds them in (time, seq) order to
the same per-key state machine the batch scans use
(:mod:`eddy.operators.timers`).  The machines' own deadlines become
event-time timers, so a key with no new rows still fires; machine state
survives restarts in the state store.

Calls to the state store cost far more than a step of a machine, so the keys
are dealt over a fixed number of groups (:func:`in_groups`), and a group is
loaded and stored as a whole.

The streams come from :class:`eddy.streaming.clock.ClockedLog`, which has
dropped copies and records that are too late, and whose end makes the last
timers fire.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType

from eddy.functions.columns import micros
from eddy.operators import timers
from eddy.sinks.keyed import BatchLog
from eddy.streaming.runner import stateful

#: Groups that share the keys of a stream.
GROUPS = 1024
#: What the machines of a group remember, as JSON [[key, fields, time of the last row], ...],
#: and when the next row, deadline or removal of the group is due.
MACHINES = "machines string, due_us long"


def in_groups(df: DataFrame, *keys: str) -> GroupedData:
    """The rows grouped for a stateful function that handles many keys at a time."""
    return df.withColumn("key_group", F.pmod(F.xxhash64(*keys), F.lit(GROUPS))).groupBy("key_group")


def set_timer(handle: StatefulProcessorHandle, before_us: int | None, due_us: int | None) -> None:
    """Move the only timer of a group."""
    if before_us == due_us:
        return
    if before_us is not None:
        handle.deleteTimer(-(-before_us // 1000))
    if due_us is not None:
        handle.registerTimer(-(-due_us // 1000))


class BufferedMachine(StatefulProcessor):
    """Release buffered rows in order as the watermark passes them.

    ``keys`` name the columns that tell the machines of a group apart, and
    ``fields`` those handed to the machine (the first two must be the time in
    microseconds and a unique ``seq``); ``columns`` are those of its outputs.
    With ``forget_us`` a key's state is removed that long after its last row,
    unless a timer is pending; without it, once it equals that of a new key.
    """

    def __init__(
        self,
        machine: Callable[[], object],
        keys: list[str],
        fields: list[str],
        field_types: list,
        columns: list[str],
        pass_seq: bool = True,
        sort_len: int = 2,
        forget_us: int | None = None,
    ):
        self.machine_factory = machine
        self.keys = keys
        self.fields = fields
        self.field_types = field_types
        self.pass_seq = pass_seq
        self.sort_len = sort_len
        self.forget = forget_us
        self.columns = columns

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        # Each element holds many rows as JSON [[key, row], ...].
        self.buffer = handle.getListState("buffer", "rows string")
        self.state = handle.getValueState("machine", MACHINES)

    def _machine(self, key: tuple, fields: dict | None = None):
        m = self.machine_factory()
        settings = set(vars(m))
        m.start(key)
        fresh = {k: v for k, v in vars(m).items() if k not in settings}
        vars(m).update(fields or {})
        return m, fresh

    def _release(self, machines: list, watermark_us: int) -> tuple[list[tuple], list, int | None]:
        """Outputs up to the watermark, the machines after them and the next due time."""
        ready, waiting = defaultdict(list), []
        for (chunk,) in self.buffer.get():
            for key, row in json.loads(chunk):
                if row[0] <= watermark_us:
                    ready[tuple(key)].append(row)
                else:
                    waiting.append((key, row))
        self.buffer.clear()
        if waiting:
            self.buffer.put([(json.dumps(waiting),)])
        known = {tuple(key): (fields, last) for key, fields, last in machines}
        still_waiting = {tuple(key) for key, _ in waiting} if self.forget is not None else set()
        times, out, kept = [row[0] for _, row in waiting], [], []
        for key in known.keys() | ready.keys():
            fields, last = known.get(key, (None, None))
            m, fresh = self._machine(key, fields)
            for r in sorted(ready.get(key, ()), key=lambda r: r[: self.sort_len]):
                out.extend(m.step(key, tuple(r) if self.pass_seq else (r[0], *r[2:])))
                last = r[0]
            out.extend(m.due(key, watermark_us))
            fields, deadline = {k: getattr(m, k) for k in fresh}, m.deadline()
            if deadline is not None:
                times.append(deadline)
            elif self.forget is None:
                if fields == fresh:
                    continue
            elif key not in still_waiting:
                if last + self.forget <= watermark_us:
                    continue
                times.append(last + self.forget)
            kept.append((key, fields, last))
        return out, kept, min(times, default=None)

    def _advance(self, watermark_us: int, new_us: int | None = None) -> Iterator[pd.DataFrame]:
        machines, before = self.state.get() if self.state.exists() else ("[]", None)
        due = min((t for t in (before, new_us) if t is not None), default=None)
        out = []
        if due is not None and due <= watermark_us:
            out, kept, due = self._release(json.loads(machines), watermark_us)
            machines = json.dumps(kept)
        set_timer(self.handle, before, due)
        if due is None and machines == "[]":
            self.state.clear()
        else:
            self.state.update((machines, due))
        if out:
            yield pd.DataFrame(out, columns=self.columns)

    def _typed(self, column: pd.Series, kind) -> list:
        # Nullable long columns arrive as floats when a batch mixes nulls in.
        values = column.tolist()
        if isinstance(kind, LongType):
            return [None if v is None or v != v else int(v) for v in values]
        return [None if v is None or v != v else v for v in values]

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        chunks, first = [], None
        for pdf in rows:
            if len(pdf):
                keys = zip(*[pdf[k].tolist() for k in self.keys])
                fields = [self._typed(pdf[f], t) for f, t in zip(self.fields, self.field_types)]
                chunks.append((json.dumps(list(zip(keys, zip(*fields)))),))
                first = min(fields[0]) if first is None else min(first, *fields[0])
        if chunks:
            self.buffer.appendList(chunks)
            yield from self._advance(timerValues.getCurrentWatermarkInMs() * 1000, first)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield from self._advance(timerValues.getCurrentWatermarkInMs() * 1000)

    def close(self) -> None:
        pass


def _start(out: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    writer = out.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    return writer.outputMode("append").trigger(availableNow=True).start()


def _start_split(out: DataFrame, tables: dict[BatchLog, str], checkpoint: str) -> StreamingQuery:
    """Write the rows of each condition to a table of their own."""

    def write(batch: DataFrame, number: int) -> None:
        rows = batch.persist()
        for table, condition in tables.items():
            table.write(rows.where(condition), number)
        rows.unpersist()

    return out.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


@stateful
def start_order_timeouts(
    orders: DataFrame, path: str, checkpoint: str, timeout: str = "5 seconds", forget: str = "24 hours"
) -> StreamingQuery:
    """Streaming order timeouts: payments reported, unpaid creations timed
    out ``timeout`` after them, records released in event-time order.  An
    order leaves the state store ``forget`` after its last record; were it
    created again later, it would count as a new one."""
    to = micros(timeout)
    rows = orders.select("order_id", F.unix_micros("ts").alias("t_us"), "seq", "event_type")
    proc = BufferedMachine(
        lambda: timers.OrderTimeout(to),
        ["order_id"],
        ["t_us", "seq", "event_type"],
        [LongType(), LongType(), StringType()],
        ["seq", "order_id", "status", "event_us"],
        forget_us=micros(forget),
    )
    out = rows.groupBy("order_id").transformWithStateInPandas(
        proc, "seq long, order_id long, status string, event_us long", "append", "EventTime"
    )
    return _start(out, path, checkpoint)


@stateful
def start_rising_trend(readings: DataFrame, path: str, checkpoint: str, interval: str = "1 second") -> StreamingQuery:
    """Streaming rising-temperature alerts on the arrival clock ``proc_ts``."""
    iv = micros(interval)
    rows = (
        readings.where(F.col("sensor_id").isNotNull() & F.col("temperature").isNotNull())
        .select("sensor_id", F.unix_micros("proc_ts").alias("t_us"), "seq", "temperature")
    )
    proc = BufferedMachine(
        lambda: timers.RisingTrend(iv),
        ["sensor_id"],
        ["t_us", "seq", "temperature"],
        [LongType(), LongType(), DoubleType()],
        ["sensor_id", "alert_us"],
        pass_seq=False,
    )
    out = in_groups(rows, "sensor_id").transformWithStateInPandas(proc, "sensor_id string, alert_us long", "append", "EventTime")
    return _start(out, path, checkpoint)


@stateful
def start_periodic_counts(readings: DataFrame, path: str, checkpoint: str, every: str = "10 seconds") -> StreamingQuery:
    """Streaming per-sensor cumulative reading counts, reported ``every``
    after the reading that armed the timer; a counter, not the readings,
    is kept in state once rows are released."""
    d = micros(every)
    rows = (
        readings.where(F.col("sensor_id").isNotNull() & F.col("ts").isNotNull())
        .select("sensor_id", F.unix_micros("ts").alias("t_us"), "seq", F.lit(None).cast("long").alias("v"))
    )
    proc = BufferedMachine(
        lambda: timers.PeriodicReport(d),
        ["sensor_id"],
        ["t_us", "seq", "v"],
        [LongType(), LongType(), LongType()],
        ["sensor_id", "report_us", "reading_count", "total"],
        pass_seq=False,
    )
    out = in_groups(rows, "sensor_id").transformWithStateInPandas(
        proc, "sensor_id string, report_us long, reading_count long, total long", "append", "EventTime"
    )
    return _start(out, path, checkpoint)


class ConsecutiveFailures:
    """Three adjacent records of a user, all failures, spanning less than
    ``within``: keeps the user's last two records."""

    def __init__(self, within_us: int):
        self.within = within_us

    def start(self, key):
        self.last: list[tuple] = []

    def step(self, key, row):
        self.last = (self.last + [row])[-3:]
        if len(self.last) == 3 and all(r[2] == "fail" for r in self.last):
            a, b, c = self.last
            if c[0] - a[0] < self.within:
                return [(key[0], a[1], b[1], c[1], a[3], b[3], c[3], a[0], c[0])]
        return []

    def due(self, key, now):
        return []

    def deadline(self):
        return None


class CreateThenPay:
    """A 'create' directly followed by a 'pay' within the limit is paid; a
    create whose next record comes at the limit or later, or never, times
    out at create time + limit."""

    def __init__(self, within_us: int):
        self.within = within_us

    def start(self, key):
        self.pending = None  # (time, seq) of a create awaiting its next record

    def step(self, key, row):
        t, seq, kind, tx = row
        out = []
        if self.pending is not None:
            ct, cseq = self.pending
            if t - ct >= self.within:
                out.append((key[0], "timeout", cseq, None, None, ct + self.within))
            elif kind == "pay":
                out.append((key[0], "paid", cseq, seq, tx, t))
            self.pending = None
        if kind == "create":
            self.pending = (t, seq)
        return out

    def due(self, key, now):
        if self.pending is not None and self.pending[0] + self.within <= now:
            ct, cseq = self.pending
            self.pending = None
            return [(key[0], "timeout", cseq, None, None, ct + self.within)]
        return []

    def deadline(self):
        return None if self.pending is None else self.pending[0] + self.within


@stateful
def start_login_alerts(logins: DataFrame, path: str, checkpoint: str, within: str = "5 seconds") -> StreamingQuery:
    """Streaming alerts for three adjacent failed logins within ``within``."""
    w = micros(within)
    rows = (
        logins.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
        .select("user_id", F.unix_micros("ts").alias("t_us"), "seq", "event_type", "ip")
    )
    proc = BufferedMachine(
        lambda: ConsecutiveFailures(w),
        ["user_id"],
        ["t_us", "seq", "event_type", "ip"],
        [LongType(), LongType(), StringType(), StringType()],
        ["user_id", "first_seq", "second_seq", "third_seq", "ip1", "ip2", "ip3", "first_us", "last_us"],
    )
    schema = (
        "user_id long, first_seq long, second_seq long, third_seq long, ip1 string, ip2 string, ip3 string, "
        "first_us long, last_us long"
    )
    out = in_groups(rows, "user_id").transformWithStateInPandas(proc, schema, "append", "EventTime")
    return _start(out, path, checkpoint)


@stateful
def start_order_pattern(orders: DataFrame, paid: BatchLog, timeouts: BatchLog, checkpoint: str, within: str = "5 seconds") -> StreamingQuery:
    """Streaming create-then-pay pattern: paid orders go to one table,
    creations that time out to another."""
    w = micros(within)
    rows = orders.select("order_id", F.unix_micros("ts").alias("t_us"), "seq", "event_type", "tx_id")
    proc = BufferedMachine(
        lambda: CreateThenPay(w),
        ["order_id"],
        ["t_us", "seq", "event_type", "tx_id"],
        [LongType(), LongType(), StringType(), StringType()],
        ["order_id", "status", "create_seq", "pay_seq", "tx_id", "event_us"],
    )
    schema = "order_id long, status string, create_seq long, pay_seq long, tx_id string, event_us long"
    out = in_groups(rows, "order_id").transformWithStateInPandas(proc, schema, "append", "EventTime")
    return _start_split(out, {paid: "status = 'paid'", timeouts: "status = 'timeout'"}, checkpoint)


@stateful
def start_payment_reconcile(
    pays: DataFrame, receipts: DataFrame, matched: BatchLog, unmatched: BatchLog, checkpoint: str, timeout: str = "5 seconds"
) -> StreamingQuery:
    """Payments and receipts as two streams, matched one to one per
    transaction; records left waiting go to a table of their own after
    ``timeout``."""
    to = micros(timeout)

    def side(df: DataFrame, n: int) -> DataFrame:
        return df.select("tx_id", F.unix_micros("ts").alias("t_us"), F.lit(n).cast("long").alias("side"), "seq")

    both = side(pays, 0).unionByName(side(receipts, 1))
    proc = BufferedMachine(
        lambda: timers.Reconcile(to),
        ["tx_id"],
        ["t_us", "side", "seq"],
        [LongType(), LongType(), LongType()],
        ["tx_id", "status", "event_us", "pay_seq", "receipt_seq"],
        sort_len=3,
    )
    schema = "tx_id string, status string, event_us long, pay_seq long, receipt_seq long"
    out = in_groups(both, "tx_id").transformWithStateInPandas(proc, schema, "append", "EventTime")
    return _start_split(out, {matched: "status = 'matched'", unmatched: "status != 'matched'"}, checkpoint)


class Gate:
    """A sensor's gate: opened by a command, shut by every expiry; a
    reading passes while it is open.  Rows are (time, rank, seq, ...) with
    rank 0 for a close, 1 for an open and 2 for a reading."""

    def start(self, key):
        self.open = False

    def step(self, key, row):
        t, rank, seq, temperature, ts_us, proc_us = row
        if rank == 0:
            self.open = False
        elif rank == 1:
            self.open = True
        elif self.open:
            return [(seq, key[0], temperature, ts_us, proc_us)]
        return []

    def due(self, key, now):
        return []

    def deadline(self):
        return None


@stateful
def start_switch_gate(readings: DataFrame, commands: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Readings (arrival clock ``proc_ts``) passed while switch commands
    (clock ``ts``) hold their sensor's gate open."""
    r = (
        readings.where(F.col("sensor_id").isNotNull())
        .select(
            "sensor_id",
            F.unix_micros("proc_ts").alias("t_us"),
            F.lit(2).cast("long").alias("rank"),
            "seq",
            "temperature",
            F.unix_micros("ts").alias("ts_us"),
            F.unix_micros("proc_ts").alias("proc_us"),
        )
    )
    c = (
        commands.where(F.col("duration_ms") > 0)
        .select(
            "sensor_id",
            "seq",
            F.explode(
                F.array(
                    F.struct(F.unix_micros("ts").alias("t_us"), F.lit(1).cast("long").alias("rank")),
                    F.struct((F.unix_micros("ts") + F.col("duration_ms") * 1000).alias("t_us"), F.lit(0).cast("long").alias("rank")),
                )
            ).alias("e"),
        )
        .select(
            "sensor_id", "e.t_us", "e.rank", "seq",
            F.lit(None).cast("double").alias("temperature"),
            F.lit(None).cast("long").alias("ts_us"),
            F.lit(None).cast("long").alias("proc_us"),
        )
    )
    proc = BufferedMachine(
        Gate,
        ["sensor_id"],
        ["t_us", "rank", "seq", "temperature", "ts_us", "proc_us"],
        [LongType(), LongType(), LongType(), DoubleType(), LongType(), LongType()],
        ["seq", "sensor_id", "temperature", "ts_us", "proc_us"],
        sort_len=3,
    )
    schema = "seq long, sensor_id string, temperature double, ts_us long, proc_us long"
    out = in_groups(r.unionByName(c), "sensor_id").transformWithStateInPandas(proc, schema, "append", "EventTime")
    return _start(out, path, checkpoint)
