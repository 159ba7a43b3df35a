"""Work that must stay small however many keys and records there are."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import rows_of

from eddy.operators import ranking, windows
from eddy.plans import clickstream
from eddy.sinks.keyed import BatchLog
from eddy.sources.tables import SCHEMAS
from eddy.streaming import keyed_timers, live_windows
from eddy.streaming.clock import ClockedLog
from eddy.streaming.runner import run_until_drained, table_stream

KEYS = 3000


def log_of(spark, folder, name, rows, *arrival):
    """A stamped log of made-up rows; columns that they lack are null."""
    have = set(rows.columns)
    rows = rows.select(*[(F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name) for f in SCHEMAS[name]])
    rows.write.parquet(f"{folder}/{name}.parquet")
    return ClockedLog(spark, f"{folder}/log", SCHEMAS[name], *arrival).take_all(table_stream(spark, str(folder), name))


def groups_in_state(spark, checkpoint, variable):
    return spark.read.format("statestore").option("stateVarName", variable).load(checkpoint).count()


def readings(spark):
    at = "timestamp_millis(id) ts", "timestamp_millis(id) proc_ts"
    return spark.range(KEYS).selectExpr("id seq", "concat('s', id) sensor_id", "1.0D temperature", *at)


def test_open_windows_of_many_sensors_share_state(spark, tmp_path):
    log = log_of(spark, tmp_path, "sensor_readings", readings(spark), "proc_ts", "1 second")
    table = live_windows.correct_counts(log, str(tmp_path))
    assert groups_in_state(spark, f"{tmp_path}/checkpoint-counts", "windows") <= keyed_timers.GROUPS
    log.end()
    live_windows.correct_counts(log, str(tmp_path))
    assert table.latest().where("row_count = 1 AND firing_no = 1").count() == KEYS


@pytest.mark.parametrize("start", [keyed_timers.start_rising_trend, keyed_timers.start_periodic_counts, keyed_timers.start_switch_gate])
def test_sensors_share_state(spark, tmp_path, start):
    log = log_of(spark, tmp_path, "sensor_readings", readings(spark), "proc_ts", "1 second")
    streams = [log.ordered("1 minute")]
    if start is keyed_timers.start_switch_gate:
        streams.append(log_of(spark, tmp_path / "commands", "switch_commands", spark.sql("SELECT 1 seq, 's1' sensor_id, 5 duration_ms, timestamp_millis(0) ts")).ordered(0))
    run_until_drained(start(*streams, f"{tmp_path}/out", f"{tmp_path}/checkpoint"))
    assert 0 < groups_in_state(spark, f"{tmp_path}/checkpoint", "machine") <= keyed_timers.GROUPS


def test_orders_and_payments_share_state(spark, tmp_path):
    orders = spark.range(KEYS).selectExpr("id seq", "id order_id", "1 user_id", "'create' event_type", "concat('t', id) tx_id", "timestamp_millis(id) ts")
    log = log_of(spark, tmp_path, "order_events", orders)
    tables = [BatchLog(spark, f"{tmp_path}/{name}", []) for name in ("a", "b", "c", "d")]
    run_until_drained(keyed_timers.start_order_pattern(log.ordered("1 minute"), *tables[:2], f"{tmp_path}/pattern"))
    run_until_drained(keyed_timers.start_payment_reconcile(log.ordered("1 minute"), log.ordered("1 minute"), *tables[2:], f"{tmp_path}/pairs"))
    for job in ("pattern", "pairs"):
        assert 0 < groups_in_state(spark, f"{tmp_path}/{job}", "machine") <= keyed_timers.GROUPS


def test_a_range_of_records_is_one_file(spark, tmp_path):
    rows = readings(spark).withColumn("seq", F.col("seq") * 1000).repartition(8)
    log_of(spark, tmp_path, "sensor_readings", rows, "proc_ts", "1 second")
    files = Counter(f.parent.name for f in (tmp_path / "log/records").rglob("*.parquet"))
    assert files == {"seq_range=0": 1, "seq_range=1": 1, "seq_range=2": 1}


def test_sparse_records_share_files(spark, tmp_path):
    rows = readings(spark).where("id < 200").withColumn("seq", F.col("seq") * 1_000_000)
    log = log_of(spark, tmp_path, "sensor_readings", rows, "proc_ts", "1 second")
    assert len({f.parent.name for f in (tmp_path / "log/records").rglob("*.parquet")}) <= 32
    # The next delivery brings some records again.
    late = spark.read.parquet(f"{tmp_path}/sensor_readings.parquet").where("seq >= 150000000")
    late.unionByName(late.withColumn("seq", F.col("seq") + 100_000_000)).write.mode("append").parquet(f"{tmp_path}/sensor_readings.parquet")
    log.take_all(table_stream(spark, str(tmp_path), "sensor_readings"))
    stored = spark.read.parquet(f"{tmp_path}/log/records")
    assert sorted(r.seq // 1_000_000 for r in stored.select("seq").collect()) == list(range(200)) + list(range(250, 300))


def test_closed_windows_are_reported_without_waiting_in_state(spark, tmp_path):
    at = "timestamp_seconds(5 * id) ts", "timestamp_seconds(5 * id) proc_ts"
    rows = spark.range(20_000).selectExpr("id seq", "'s' sensor_id", "1.0D temperature", *at)
    log = log_of(spark, tmp_path, "sensor_readings", rows, "proc_ts", "1 hour")
    table = live_windows.correct_counts(log, str(tmp_path))
    # A group can't tell that its last window has closed before its timer is due.
    assert table.history().where("batch = 0").count() >= 20_000 - 2 * keyed_timers.GROUPS
    log.end()
    live_windows.correct_counts(log, str(tmp_path))
    assert table.history().where("row_count = 1 AND firing_no = 1").select("window_end").distinct().count() == table.history().count() == 20_000


def test_sliding_counts_do_not_regroup_their_windows(spark):
    rows = [(1, 0), (1, 1), (1, 5), (1, 30), (2, -3), (2, -3)]
    df = spark.createDataFrame(rows, "k long, s long").select("k", F.timestamp_seconds("s").alias("ts"))
    got = windows.sliding_counts(df, "k", "ts", "4 seconds", "1 second")
    wanted = Counter((k, end) for k, s in rows for end in range(s + 1, s + 5))
    assert {(r.k, r.e): r.item_count for r in got.select("k", F.unix_seconds("window_end").alias("e"), "item_count").collect()} == wanted
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan[: plan.index("Generate explode")]


def test_only_rows_that_can_rank_are_sorted(spark):
    df = spark.createDataFrame([("a", i, c) for i, c in enumerate([9, 7, 7, 7, 1, 1])] + [("b", 1, 2)], "g string, i int, c long")
    left = ranking.in_the_running(df, "g", "c", 3)
    assert sorted(r.i for r in left.where("g = 'a'").collect()) == [0, 1, 2, 3]
    assert rows_of(ranking.top_n(left, "g", "i", "c")) == rows_of(ranking.top_n(df, "g", "i", "c"))


def optimized_plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_distinct_records_of_a_pane_are_not_kept_in_memory(spark):
    rows = [(1, 7, 0), (1, 7, 0), (1, 8, 0), (1, 9, 3), (2, None, 1), (2, None, 1), (2, 5, 1)]
    df = spark.createDataFrame(rows, "k long, seq long, s long").select("k", "seq", F.timestamp_seconds("s").alias("ts"))
    got = windows.sliding_counts(df, "k", "ts", "2 seconds", "1 second", distinct="seq")
    wanted = {(1, 1): 2, (1, 2): 2, (1, 4): 1, (1, 5): 1, (2, 2): 1, (2, 3): 1}
    assert {(r.k, r.e): r.item_count for r in got.select("k", F.unix_seconds("window_end").alias("e"), "item_count").collect()} == wanted
    assert "Aggregate" not in optimized_plan(got)


def test_sessions_over_many_hours_move_their_records_once(spark, tmp_path):
    minutes = [0, 20, 50, 80, 110, 141, 150, 175, 300, 330, 360, 391]
    rows = [(seq, user, seq % 3, 1, "pv", 60 * m) for user in (1, 2) for seq, m in enumerate(minutes, 100 * user)]
    df = spark.createDataFrame(rows + rows[:4], "seq long, user_id long, item_id long, category_id long, behavior string, s long")
    df.select("*", F.timestamp_seconds("s").alias("ts")).drop("s").write.parquet(f"{tmp_path}/user_behavior.parquet")
    got = clickstream.user_sessions(spark, str(tmp_path))
    found = got.select("user_id", *[F.unix_seconds(f"session_{at}") / 60 for at in ("start", "end")], "record_count", "views").collect()
    wanted = [(0, 110, 5), (141, 175, 3), (300, 360, 3), (391, 391, 1)]
    assert sorted(tuple(r) for r in found) == [(user, start, end, n, n) for user in (1, 2) for start, end, n in wanted]
    assert optimized_plan(got).count("Join ") == 1
