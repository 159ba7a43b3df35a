"""The streaming timer jobs end with the same rows as their batch forms."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import rows_of

from eddy.plans import logins, orders, sensors
from eddy.streaming import timer_jobs

PAIRS = [
    (timer_jobs.order_timeout_state_stream, orders.order_timeout_state),
    (timer_jobs.rising_trend_alert_stream, sensors.rising_trend_alert),
    (timer_jobs.periodic_cumulative_count_stream, sensors.periodic_cumulative_count),
    (timer_jobs.login_alert_job, logins.consecutive_failures),
    (timer_jobs.order_timeout_job, orders.order_timeout_pattern),
    (timer_jobs.payment_reconcile_job, orders.reconcile_streams),
    (timer_jobs.switch_gate_stream, sensors.switch_gate),
]


@pytest.mark.parametrize(("stream", "batch"), PAIRS, ids=lambda f: f.__name__)
def test_stream_equals_batch(spark, sf001, stream, batch):
    assert rows_of(stream(spark, sf001)) == rows_of(batch(spark, sf001))


def test_late_orders_and_timeouts_get_tables_of_their_own(spark, sf001, tmp_path):
    schema = spark.read.parquet(f"{sf001}/order_events.parquet").schema
    # Order 3 is created two minutes behind the record before it.
    events = [(1, 1, "create", 0), (2, 1, "pay", 2), (3, 2, "create", 180), (4, 3, "create", 60), (5, 2, "modify", 190)]
    rows = spark.createDataFrame(events, "seq long, order_id long, event_type string, s long")
    rows = rows.select("seq", "order_id", F.lit(1).cast("long").alias("user_id"), "event_type", F.lit("tx").alias("tx_id"), F.timestamp_seconds("s").alias("ts"))
    rows.select(schema.names).write.parquet(f"{tmp_path}/order_events.parquet")
    found = timer_jobs.order_timeout_job(spark, str(tmp_path), f"{tmp_path}/job")
    assert sorted((r.order_id, r.status) for r in found.collect()) == [(1, "paid"), (2, "timeout")]
    read = lambda name: [r.order_id for r in spark.read.parquet(f"{tmp_path}/job/{name}").collect()]
    assert (read("paid"), read("timeouts"), read("late-order_events")) == ([1], [2], [3])
