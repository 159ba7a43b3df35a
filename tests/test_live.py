"""Live jobs whose records come in several parts, with stops in between."""

from __future__ import annotations

import time
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from conftest import rows_of

from eddy.plans import orders, sensors
from eddy.sinks.keyed import BatchLog
from eddy.sources.tables import SCHEMAS, not_null
from eddy.streaming import live_keys, live_windows
from eddy.streaming.clock import ClockedLog
from eddy.streaming.keyed_timers import start_order_timeouts
from eddy.streaming.runner import run_until_drained, table_stream


def deliveries(spark, base, name, order, cuts):
    """The rows of a table cut at quantiles of their order of arrival; some
    rows of each part come again with the next one."""
    rows = spark.read.parquet(f"{base}/{name}.parquet").withColumn("_at", F.unix_micros(order) if order != "seq" else F.col(order))
    edges = [float("-inf"), *rows.approxQuantile("_at", cuts, 0.0), float("inf")]
    for low, high in zip(edges, edges[1:]):
        part = rows.where((F.col("_at") > low) & (F.col("_at") <= high))
        again = rows.where((F.col("_at") <= low) & (F.col("seq") % 50 == 7))
        yield part.unionByName(again).drop("_at").coalesce(1)


def micros_of(moment):
    return None if moment is None else int((moment.replace(tzinfo=timezone.utc) - datetime(1970, 1, 1, tzinfo=timezone.utc)) / timedelta(microseconds=1))


@pytest.fixture
def readings_in_parts(spark, sf001, tmp_path):
    """Runs a step after each delivery of readings and after their end."""

    def run(step, time="ts", needed=("sensor_id", "ts")):
        log = ClockedLog(spark, f"{tmp_path}/log", SCHEMAS["sensor_readings"], "proc_ts", "1 second", time)
        for part in deliveries(spark, sf001, "sensor_readings", "proc_ts", [0.4, 0.7]):
            part.write.mode("append").parquet(f"{tmp_path}/sensor_readings.parquet")
            log.take_all(not_null(table_stream(spark, str(tmp_path), "sensor_readings"), *needed))
            step(log)
        log.end()
        step(log)

    return run


def test_late_readings_correct_counts_over_restarts(spark, sf001, tmp_path, readings_in_parts):
    tables = []
    readings_in_parts(lambda log: tables.append(live_windows.correct_counts(log, str(tmp_path))))
    assert rows_of(tables[-1].history().drop("batch")) == rows_of(sensors.allowed_lateness_count(spark, sf001))
    final = tables[-1].latest().withColumnRenamed("firing_no", "firings")
    assert rows_of(final) == rows_of(sensors.late_corrections_upsert(spark, sf001).select(final.columns))
    assert rows_of(spark.read.parquet(f"{tmp_path}/dropped")) == rows_of(sensors.dropped_readings(spark, sf001))


def plain_early_counts(rows):
    """Count of every sensor, window and tick by the rule for single readings."""
    second, size = 1_000_000, 5_000_000
    rows, highest, at_once = sorted(rows, key=lambda r: (r[2], r[0])), None, []
    counts = defaultdict(Counter)
    for k, (_, sensor, arrived, ts) in enumerate(rows):
        at_once.append(ts)
        end = (ts // size + 1) * size
        for tick in range(end - size + second, end + 1, second):
            counts[sensor, end][tick] += ts < tick and (highest is None or highest < tick)
        if k + 1 == len(rows) or rows[k + 1][2] != arrived:
            highest, at_once = max([*at_once, *([highest] if highest is not None else [])]), []
    return sorted((s, e - size, t, n, t == e) for (s, e), ticks in counts.items() for t, n in ticks.items() if n)


def test_early_counts_are_reported_before_windows_close(spark, sf001, tmp_path, readings_in_parts):
    seen = []

    def step(log):
        run_until_drained(live_windows.start_early_counts(log.stream(), f"{tmp_path}/out", f"{tmp_path}/checkpoint"))
        seen.append(spark.read.parquet(f"{tmp_path}/out"))

    readings_in_parts(step)
    found = [(r.sensor_id, micros_of(r.window_start), micros_of(r.tick), r.row_count, r.is_final) for r in seen[-1].collect()]
    clean = not_null(spark.read.parquet(f"{sf001}/sensor_readings.parquet"), "sensor_id", "ts").dropDuplicates(["seq"])
    rows = [(r.seq, r.sensor_id, micros_of(r.proc_ts), micros_of(r.ts)) for r in clean.collect()]
    assert sorted(found) == plain_early_counts(rows)
    final = seen[-1].where("is_final").select("sensor_id", "window_start", F.col("row_count").alias("reading_count"))
    assert rows_of(final) == rows_of(sensors.late_window_split(spark, sf001).select(final.columns))


def test_silences_are_completed_over_restarts(spark, sf001, tmp_path, readings_in_parts):
    table = BatchLog(spark, f"{tmp_path}/alerts", ["sensor_id", "last_seen"], ["back_ts"])
    readings_in_parts(
        lambda log: run_until_drained(live_keys.start_silence_alerts(log.stream(), table, f"{tmp_path}/checkpoint", F.col("proc_ts"))),
        time="proc_ts", needed=["sensor_id"],
    )
    arrivals = defaultdict(list)
    for r in spark.read.parquet(f"{sf001}/sensor_readings.parquet").where("sensor_id IS NOT NULL").select("sensor_id", "proc_ts").collect():
        arrivals[r.sensor_id].append(r.proc_ts)
    limit = timedelta(seconds=10)
    wanted = []
    for sensor, times in arrivals.items():
        times.sort()
        wanted += [(sensor, a, a + limit, b) for a, b in zip(times, [*times[1:], None]) if b is None or b - a > limit]
    assert sorted(map(tuple, table.latest().collect()), key=repr) == sorted(wanted, key=repr)


def test_the_wall_clock_reports_silent_sensors(spark, tmp_path):
    """No record comes between the first one and the alert."""
    stream_in = lambda: spark.createDataFrame([("a", 1.0)], "sensor_id string, temperature double").write.mode("append").parquet(f"{tmp_path}/in")
    stream_in()
    live = spark.readStream.schema("sensor_id string, temperature double").parquet(f"{tmp_path}/in")
    table = BatchLog(spark, f"{tmp_path}/alerts", ["sensor_id", "last_seen"], ["back_ts"])
    query = live_keys.start_silence_alerts(
        live, table, f"{tmp_path}/checkpoint", F.current_timestamp(), "2 seconds", "ProcessingTime", {"processingTime": "1 second"}
    )

    def until(condition):
        for _ in range(120):
            if any(tmp_path.glob("alerts/batch=*/*.parquet")) and table.history().where(condition).count():
                return True
            assert query.exception() is None
            time.sleep(1)
        return False

    try:
        assert until("back_ts IS NULL")
        stream_in()
        assert until("back_ts > alert_ts")
    finally:
        query.stop()


def test_jobs_of_two_and_of_salted_streams_resume(spark, sf001, tmp_path):
    base = str(tmp_path)
    parts = [list(deliveries(spark, sf001, name, "seq", [0.5])) for name in ("order_events", "payment_receipts")]
    # Orders first, then receipts, then both: either side of a pair may come first.
    for names in ((0, 1), (1,), (0,)):
        for k in names:
            parts[k].pop(0).write.mode("append").parquet(f"{base}/{('order_events', 'payment_receipts')[k]}.parquet")
        pairs = live_keys.order_payment_job(spark, base, f"{base}/pairs")
    assert rows_of(pairs) == rows_of(orders.order_payment_join(spark, sf001))


def test_salted_sums_add_up_after_a_restart(spark, sf001, tmp_path):
    log = ClockedLog(spark, f"{tmp_path}/log", SCHEMAS["payment_receipts"])
    table = BatchLog(spark, f"{tmp_path}/totals", ["channel"])
    run = lambda: run_until_drained(live_keys.start_salted_sums(log.stream(), table, f"{tmp_path}/checkpoint"))
    for part in deliveries(spark, sf001, "payment_receipts", "seq", [0.5]):
        part.write.mode("append").parquet(f"{tmp_path}/payment_receipts.parquet")
        log.take_all(table_stream(spark, str(tmp_path), "payment_receipts"))
        run()
    log.end()
    run()
    assert rows_of(table.latest()) == rows_of(orders.salted_sum(spark, sf001))


def test_changes_of_averages_leave_the_averages(spark, sf001, tmp_path):
    for part in deliveries(spark, sf001, "sensor_readings", "proc_ts", [0.5]):
        part.write.mode("append").parquet(f"{tmp_path}/sensor_readings.parquet")
        changes = live_keys.average_changelog_stream(spark, str(tmp_path), f"{tmp_path}/job")
    left = defaultdict(list)
    for r in changes.orderBy("sensor_id", "change_no").collect():
        left[r.sensor_id].append(r.avg_temperature) if r.is_add else left[r.sensor_id].remove(r.avg_temperature)
    wanted = not_null(spark.read.parquet(f"{sf001}/sensor_readings.parquet"), "sensor_id", "ts", "temperature").dropDuplicates(["seq"])
    wanted = {r.sensor_id: r.mean for r in wanted.groupBy("sensor_id").agg(F.avg("temperature").alias("mean")).collect()}
    assert {k: len(v) for k, v in left.items()} == dict.fromkeys(wanted, 1)
    assert all(abs(left[k][0] - mean) < 1e-9 for k, mean in wanted.items())


def test_stored_summaries_estimate_visitors_of_a_day(spark, sf001, tmp_path):
    for part in deliveries(spark, sf001, "user_behavior", "seq", [0.5]):
        part.write.mode("append").parquet(f"{tmp_path}/user_behavior.parquet")
        found = live_keys.trailing_day_visitors(spark, str(tmp_path), f"{tmp_path}/job")
    views = spark.read.parquet(f"{sf001}/user_behavior.parquet").where("behavior = 'pv' AND user_id IS NOT NULL AND ts IS NOT NULL")
    hours = defaultdict(set)
    for r in views.select("user_id", F.unix_seconds("ts").alias("s")).collect():
        hours[r.s // 3600 + 1].add(r.user_id)
    found = {micros_of(r.hour_end) // 3_600_000_000: r.visitors for r in found.collect()}
    assert set(found) == set(hours)
    for end, estimate in found.items():
        exact = len(set().union(*(users for hour, users in hours.items() if end - 24 < hour <= end)))
        assert abs(estimate - exact) <= 0.03 * exact


def test_a_user_function_sees_each_window_once_and_whole(spark, sf001, tmp_path, readings_in_parts):
    schema = "sensor_id string, window_start timestamp, window_end timestamp, reading_count bigint, avg_temperature double"
    readings_in_parts(
        lambda log: run_until_drained(
            live_windows.start_window_apply(log.stream(), sensors.window_means, schema, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
        ),
        time="proc_ts", needed=["sensor_id", "temperature"],
    )
    assert rows_of(spark.read.parquet(f"{tmp_path}/out")) == rows_of(sensors.window_apply(spark, sf001))


def test_finished_orders_leave_the_state_store(spark, tmp_path):
    log = ClockedLog(spark, f"{tmp_path}/log", SCHEMAS["order_events"])
    start = lambda: start_order_timeouts(log.ordered("1 minute"), f"{tmp_path}/out", f"{tmp_path}/checkpoint", forget="10 minutes")

    def deliver(*events):
        rows = spark.createDataFrame(events, "seq long, order_id long, event_type string, s long")
        rows = rows.selectExpr("seq", "order_id", "1L user_id", "event_type", "'tx' tx_id", "timestamp_seconds(s) ts")
        rows.coalesce(1).write.mode("append").parquet(f"{tmp_path}/order_events.parquet")
        log.take_all(table_stream(spark, str(tmp_path), "order_events"))
        run_until_drained(start())
        state = spark.read.format("statestore").option("stateVarName", "machine").load(f"{tmp_path}/checkpoint")
        return {r.key.order_id for r in state.collect()}

    assert deliver((1, 1, "create", 0), (2, 1, "pay", 3), (3, 2, "create", 400)) >= {1}
    assert deliver((4, 3, "create", 900)) == {2, 3}
    result = spark.read.parquet(f"{tmp_path}/out")
    assert sorted((r.order_id, r.status) for r in result.collect()) == [(1, "paid"), (2, "timeout")]
