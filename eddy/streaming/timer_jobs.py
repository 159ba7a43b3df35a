"""The timer jobs over the event tables, read as streams.

Each job takes in its tables as stamped logs, runs the state machine of
:mod:`eddy.streaming.keyed_timers` until every timer has fired, and returns
what it wrote.  Records that come too late for their place in time are kept
unchanged in ``folder/late-<table>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.sinks.keyed import BatchLog
from eddy.sources.tables import SCHEMAS
from eddy.streaming import keyed_timers
from eddy.streaming.clock import ClockedLog
from eddy.streaming.jobs import start_append
from eddy.streaming.runner import run_until_drained, table_stream, work_dir

ONE_MINUTE = "1 minute"


def _in_order(
    spark: SparkSession, base: str, folder: str, name: str, delay: str | int = ONE_MINUTE, where: str = "true", arrival: str = "seq", time: str = "ts"
) -> DataFrame:
    """A whole table as a stream that a job can take in order of ``time``."""
    bucket = 10_000 if arrival == "seq" else "1 second"
    log = ClockedLog(spark, f"{folder}/{name}", SCHEMAS[name], arrival, bucket, time)
    log.take_all(table_stream(spark, base, name).where(where)).end()
    run_until_drained(start_append(log.late(delay), f"{folder}/late-{name}", f"{folder}/checkpoint-late-{name}"))
    return log.ordered(delay)


def _run(spark: SparkSession, start, streams: list[DataFrame], folder: str) -> DataFrame:
    run_until_drained(start(*streams, f"{folder}/result", f"{folder}/checkpoint"))
    return spark.read.parquet(f"{folder}/result")


def order_timeout_state_stream(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Every payment, and every creation left unpaid for five seconds."""
    out = folder or work_dir(spark, "order-timeouts")
    rows = _run(spark, keyed_timers.start_order_timeouts, [_in_order(spark, base, out, "order_events")], out)
    return rows.select("seq", "order_id", "status", F.timestamp_micros("event_us").alias("event_ts"))


def rising_trend_alert_stream(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Alerts for temperatures that rise for a second of the arrival clock."""
    out = folder or work_dir(spark, "rising-trends")
    readings = _in_order(spark, base, out, "sensor_readings", 0, arrival="proc_ts", time="proc_ts")
    return _run(spark, keyed_timers.start_rising_trend, [readings], out).select("sensor_id", F.timestamp_micros("alert_us").alias("alert_ts"))


def periodic_cumulative_count_stream(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Each sensor's number of readings so far, ten seconds after one arms
    the timer; readings may come up to 90 minutes late."""
    out = folder or work_dir(spark, "periodic-counts")
    readings = _in_order(spark, base, out, "sensor_readings", "90 minutes", "sensor_id IS NOT NULL AND ts IS NOT NULL", arrival="proc_ts")
    rows = _run(spark, keyed_timers.start_periodic_counts, [readings], out)
    return rows.select("sensor_id", F.timestamp_micros("report_us").alias("report_ts"), "reading_count")


def login_alert_job(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Alerts for three adjacent failed logins of a user within five seconds."""
    out = folder or work_dir(spark, "login-alerts")
    return _run(spark, keyed_timers.start_login_alerts, [_in_order(spark, base, out, "login_events")], out).select(
        "user_id", "first_seq", "second_seq", "third_seq", "ip1", "ip2", "ip3",
        F.timestamp_micros("first_us").alias("first_ts"), F.timestamp_micros("last_us").alias("last_ts"),
    )


def _tables(spark: SparkSession, folder: str, *names: str) -> list[BatchLog]:
    return [BatchLog(spark, f"{folder}/{name}", []) for name in names]


def order_timeout_job(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Orders paid within five seconds (``folder/paid``) and those that timed
    out (``folder/timeouts``)."""
    out = folder or work_dir(spark, "order-pattern")
    paid, timeouts = _tables(spark, out, "paid", "timeouts")
    run_until_drained(keyed_timers.start_order_pattern(_in_order(spark, base, out, "order_events"), paid, timeouts, f"{out}/checkpoint"))
    rows = paid.history().unionByName(timeouts.history())
    return rows.select("order_id", "status", "create_seq", "pay_seq", "tx_id", F.timestamp_micros("event_us").alias("event_ts"))


def payment_reconcile_job(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Payments reconciled with the provider's receipts (``folder/matched``)
    and records of either side left without the other (``folder/unmatched``)."""
    out = folder or work_dir(spark, "reconciliation")
    matched, unmatched = _tables(spark, out, "matched", "unmatched")
    pays = _in_order(spark, base, out, "order_events", where="event_type = 'pay' AND tx_id IS NOT NULL")
    receipts = _in_order(spark, base, out, "payment_receipts")
    run_until_drained(keyed_timers.start_payment_reconcile(pays, receipts, matched, unmatched, f"{out}/checkpoint"))
    rows = matched.history().unionByName(unmatched.history())
    return rows.select("tx_id", "status", F.timestamp_micros("event_us").alias("event_ts"), "pay_seq", "receipt_seq")


def switch_gate_stream(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Readings that pass while a command holds their sensor's gate open."""
    out = folder or work_dir(spark, "switch-gate")
    readings = _in_order(spark, base, out, "sensor_readings", 0, arrival="proc_ts", time="proc_ts")
    rows = _run(spark, keyed_timers.start_switch_gate, [readings, _in_order(spark, base, out, "switch_commands")], out)
    return rows.select("seq", "sensor_id", "temperature", F.timestamp_micros("ts_us").alias("ts"), F.timestamp_micros("proc_us").alias("proc_ts"))
