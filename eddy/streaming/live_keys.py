"""Jobs on live streams whose results are corrected or completed later:
averages that withdraw their last value, alerts for silent sensors, totals
from salted partial sums, pairs of two streams and visitors per day.

Each job takes a ``folder``; run again with the same one, it goes on with the
records that came since.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery
from pyspark.sql.types import LongType

from eddy.functions.columns import micros, window_bounds
from eddy.operators import timers
from eddy.operators.joins import interval_join
from eddy.sinks.keyed import BatchLog
from eddy.sources.tables import SCHEMAS, not_null
from eddy.streaming.clock import ClockedLog
from eddy.streaming.jobs import AVAILABLE_NOW, start_append
from eddy.streaming.keyed_timers import BufferedMachine
from eddy.streaming.runner import run_until_drained, stateful, table_stream, work_dir


def _into(table: BatchLog, rows: DataFrame, checkpoint: str, trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    return rows.writeStream.foreachBatch(table.write).option("checkpointLocation", checkpoint).trigger(**trigger).start()


# --- pairs of two streams ------------------------------------------------------------


def start_order_payments(orders: DataFrame, receipts: DataFrame, path: str, checkpoint: str, within: str = "20 minutes") -> StreamingQuery:
    """Append each order creation paired with a receipt for the order up to
    ``within`` after it.  Both streams need a watermark on ``ts``: it tells
    which records can't pair any more and leave the join's state."""
    creates = orders.where("event_type = 'create'").select("order_id", F.col("seq").alias("create_seq"), F.col("ts").alias("create_ts"))
    paid = receipts.select("order_id", F.col("seq").alias("receipt_seq"), "tx_id", F.col("ts").alias("receipt_ts"))
    pairs = interval_join(creates, paid, ["order_id"], "create_ts", "receipt_ts", 0, within)
    return start_append(pairs.select("order_id", "create_seq", "create_ts", "receipt_seq", "tx_id", "receipt_ts"), path, checkpoint)


def order_payment_job(spark: SparkSession, base: str, folder: str | None = None, delay: str = "1 minute") -> DataFrame:
    """Order creations with the receipts of their next twenty minutes, from
    two streams.  Records more than ``delay`` behind their stream go to
    ``folder/late-<table>`` instead."""
    out, streams = folder or work_dir(spark, "order-payments"), []
    for name in ("order_events", "payment_receipts"):
        log = ClockedLog(spark, f"{out}/{name}", SCHEMAS[name]).take_all(table_stream(spark, base, name))
        run_until_drained(start_append(log.late(delay), f"{out}/late-{name}", f"{out}/checkpoint-late-{name}"))
        streams.append(log.on_time(delay))
    run_until_drained(start_order_payments(*streams, f"{out}/pairs", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/pairs")


# --- averages that withdraw their last value ------------------------------------------


class AverageChanges(StatefulProcessor):
    """The mean of a key's values as changes: a new mean withdraws the one
    published before it, which is kept in state."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.published = handle.getValueState("published", "n long, total double, average double, change_no long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        n, total, average, change = self.published.get() if self.published.exists() else (0, 0.0, None, 0)
        for batch in rows:
            n, total = n + len(batch), total + float(batch["temperature"].sum())
        if (new := total / n) == average:
            changes = []
        else:
            changes = [(False, average)] * (average is not None) + [(True, new)]
        self.published.update((n, total, new, change + len(changes)))
        if changes:
            numbers = range(change + 1, change + 1 + len(changes))
            yield pd.DataFrame([(key[0], k, *c) for k, c in zip(numbers, changes, strict=True)], columns=["sensor_id", "change_no", "is_add", "avg_temperature"])

    def close(self) -> None:
        pass


@stateful
def start_average_changes(readings: DataFrame, path: str, checkpoint: str, trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Append what each micro-batch changes in the sensors' mean temperatures."""
    changes = readings.select("sensor_id", "temperature").groupBy("sensor_id").transformWithStateInPandas(
        AverageChanges(), "sensor_id string, change_no long, is_add boolean, avg_temperature double", "append", "None"
    )
    return start_append(changes, path, checkpoint, trigger)


def average_changelog_stream(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Changelog of every sensor's mean temperature, published per
    micro-batch; applied in order, it leaves the mean of all readings."""
    out = folder or work_dir(spark, "average-changes")
    log = ClockedLog(spark, f"{out}/readings", SCHEMAS["sensor_readings"], "proc_ts", "1 second")
    log.take_all(not_null(table_stream(spark, base, "sensor_readings"), "sensor_id", "ts", "temperature"))
    run_until_drained(start_average_changes(log.stream(), f"{out}/changes", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/changes")


# --- silent keys ---------------------------------------------------------------------------


class Silence(StatefulProcessor):
    """Reports a key once nothing has come from it for longer than a limit,
    and again, completed, when it comes back."""

    def __init__(self, limit_us: int):
        self.limit = limit_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.last = handle.getValueState("last", "seen_us long")

    def _rows(self, key: tuple, seen: list, back: list) -> pd.DataFrame:
        return pd.DataFrame({"sensor_id": [key[0]] * len(seen), "seen_us": seen, "back_us": pd.array(back, "Int64")})

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        times = [np.sort(batch["seen_us"].to_numpy()) for batch in rows]
        times = np.sort(np.concatenate([np.array(self.last.get() if self.last.exists() else [], np.int64), *times]))
        ends = np.flatnonzero(np.diff(times) > self.limit)
        self.last.update((int(times[-1]),))
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        self.handle.registerTimer((int(times[-1]) + self.limit) // 1000 + 1)
        if len(ends):
            yield self._rows(key, times[ends].tolist(), times[ends + 1].tolist())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield self._rows(key, [self.last.get()[0]], [None])

    def close(self) -> None:
        pass


@stateful
def start_silence_alerts(
    readings: DataFrame, table: BatchLog, checkpoint: str, seen: Column, limit: str | int = "10 seconds",
    clock: str = "EventTime", trigger: dict = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert an alert for each sensor that is silent for longer than ``limit``.

    ``seen`` is when a reading arrived.  With ``clock="ProcessingTime"`` and
    readings stamped on arrival, the wall clock raises the alerts, also while
    no sensor reports at all; otherwise the stream's watermark does.
    """
    rows = readings.select("sensor_id", F.unix_micros(seen).alias("seen_us")).groupBy("sensor_id")
    silent = rows.transformWithStateInPandas(Silence(micros(limit)), "sensor_id string, seen_us long, back_us long", "append", clock)
    alert = F.timestamp_micros(F.col("seen_us") + micros(limit)).alias("alert_ts")
    return _into(table, silent.select("sensor_id", F.timestamp_micros("seen_us").alias("last_seen"), alert, F.timestamp_micros("back_us").alias("back_ts")), checkpoint, trigger)


def sensor_outages(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Every silence of a sensor longer than ten seconds of the arrival
    clock, with the time at which it came back, if it did."""
    out = folder or work_dir(spark, "outages")
    log = ClockedLog(spark, f"{out}/readings", SCHEMAS["sensor_readings"], "proc_ts", "1 second", time="proc_ts")
    log.take_all(not_null(table_stream(spark, base, "sensor_readings"), "sensor_id")).end()
    table = BatchLog(spark, f"{out}/alerts", ["sensor_id", "last_seen"], ["back_ts"])
    run_until_drained(start_silence_alerts(log.stream(), table, f"{out}/checkpoint", F.col("proc_ts")))
    return table.latest()


# --- salted partial sums --------------------------------------------------------------------


class LatestReports(StatefulProcessor):
    """The sum of the latest report of each salt of a key."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.reports = handle.getMapState("reports", "salt int", "total long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        for batch in rows:
            # Sums of positive amounts only grow, so the highest is the latest.
            for salt, total in batch.groupby("salt")["total"].max().items():
                before = self.reports.getValue((int(salt),))[0] if self.reports.containsKey((int(salt),)) else 0
                self.reports.updateValue((int(salt),), (max(before, int(total)),))
        yield pd.DataFrame({"channel": [key[0]], "total_cents": [sum(total for (total,) in self.reports.values())]})

    def close(self) -> None:
        pass


@stateful
def start_salted_sums(receipts: DataFrame, table: BatchLog, checkpoint: str, salts: int = 4, every: str = "10 seconds") -> StreamingQuery:
    """Upsert each channel's total amount.

    A channel is dealt out to ``salts`` partial sums, so a hot one is spread
    over several tasks; each reports ``every`` after the receipt that armed
    its timer, and only these reports meet in one place.
    """
    salt = F.pmod(F.xxhash64("seq"), F.lit(salts)).cast("int")
    rows = receipts.select("channel", salt.alias("salt"), F.unix_micros("ts").alias("t_us"), "seq", F.col("amount_cents").alias("v"))
    delay = micros(every)
    partial = BufferedMachine(
        lambda: timers.PeriodicReport(delay), ["channel", "salt"], ["t_us", "seq", "v"], [LongType()] * 3,
        ["channel", "salt", "report_us", "n", "total"], pass_seq=False,
    )
    reports = rows.groupBy("channel", "salt").transformWithStateInPandas(
        partial, "channel string, salt int, report_us long, n long, total long", "append", "EventTime"
    )
    totals = reports.groupBy("channel").transformWithStateInPandas(LatestReports(), "channel string, total_cents long", "append", "None")
    return _into(table, totals, checkpoint)


def salted_periodic_sum(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Total amount per channel from a stream of receipts, all timers fired."""
    out = folder or work_dir(spark, "salted-sums")
    log = ClockedLog(spark, f"{out}/receipts", SCHEMAS["payment_receipts"]).take_all(table_stream(spark, base, "payment_receipts"))
    log.end()
    table = BatchLog(spark, f"{out}/totals", ["channel"])
    run_until_drained(start_salted_sums(log.stream(), table, f"{out}/checkpoint"))
    return table.latest()


# --- visitors from stored summaries -----------------------------------------------------------

#: Base-2 logarithm of a sketch's registers: errors near half a per cent, 32 kB an hour.
SKETCH_SIZE = 15


def start_visitor_summaries(events: DataFrame, summaries: BatchLog, checkpoint: str) -> StreamingQuery:
    """Store a sketch of each hour's page-viewing users per micro-batch.
    Sketches merge, so late views and repeated ones do no harm."""
    start, end = window_bounds("ts", "1 hour")

    def write(batch: DataFrame, number: int) -> None:
        views = batch.where("behavior = 'pv' AND user_id IS NOT NULL AND ts IS NOT NULL")
        summaries.write(views.groupBy(end.alias("hour_end")).agg(F.hll_sketch_agg("user_id", SKETCH_SIZE).alias("visitors")), number)

    return events.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def visitors_of_last_hours(summaries: DataFrame, hours: int = 24) -> DataFrame:
    """Estimated distinct users of the ``hours`` up to each hour_end that has
    any, from summaries (hour_end, visitors) alone."""
    spread = F.explode(F.sequence(F.lit(0), F.lit(hours - 1)))
    reach = summaries.withColumn("later", spread).withColumn("hour_end", F.timestamp_micros(F.unix_micros("hour_end") + F.col("later") * micros("1 hour")))
    merged = reach.groupBy("hour_end").agg(F.hll_union_agg("visitors").alias("visitors"), F.min("later").alias("own"))
    return merged.where("own = 0").select("hour_end", F.hll_sketch_estimate("visitors").cast("double").alias("visitors"))


def trailing_day_visitors(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Estimated distinct visitors of the last 24 hours at the end of each
    hour.  A later run reads only new events and the stored summaries."""
    out = folder or work_dir(spark, "visitor-summaries")
    summaries = BatchLog(spark, f"{out}/hours", ["hour_end"])
    run_until_drained(start_visitor_summaries(table_stream(spark, base, "user_behavior"), summaries, f"{out}/checkpoint"))
    return visitors_of_last_hours(summaries.history())
