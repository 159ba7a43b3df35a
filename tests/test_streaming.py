"""Streams that stop, resume and get records late or twice."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import rows_of

from eddy.operators.joins import interval_join
from eddy.operators.windows import tumbling
from eddy.sinks.keyed import BatchLog
from eddy.sources.tables import SCHEMAS
from eddy.streaming import jobs
from eddy.streaming.runner import run_until_drained, table_stream


def test_late_and_repeated_records_survive_a_restart(spark, sf001, tmp_path):
    readings = spark.read.parquet(f"{sf001}/sensor_readings.parquet")
    landing, table, checkpoint = (f"{tmp_path}/{x}" for x in ("landing", "table", "checkpoint"))

    def deliver(part):
        part.coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(SCHEMAS["sensor_readings"]).parquet(landing)
        run_until_drained(jobs.start_resumable_ingest(stream, table, checkpoint, jobs.AVAILABLE_NOW))

    # The newest records come first, and some of them come again at the end.
    deliver(readings.where("seq >= 1400"))
    deliver(readings.where("seq >= 700 AND seq < 1400"))
    deliver(readings.where("seq < 700 OR seq % 100 = 3"))
    assert rows_of(jobs.ingested(spark, table)) == rows_of(readings.dropDuplicates(["seq"]).select(jobs.ingested(spark, table).columns))


def test_hottest_so_far_keeps_its_state_over_restarts(spark, tmp_path):
    log = BatchLog(spark, f"{tmp_path}/rows", ["seq"])
    day = "2024-03-04 0{}:00:00"
    for rows in ([(1, 50.0, 5)], [(2, 40.0, 1), (1, 50.0, 5)], [(3, 60.0, 6)]):
        batch = spark.createDataFrame([(s, "a", t, day.format(h), day.format(h)) for s, t, h in rows], "seq long, sensor_id string, temperature double, ts string, proc_ts string")
        batch.selectExpr("seq", "sensor_id", "temperature", "timestamp(ts) ts", "timestamp(proc_ts) proc_ts").write.mode("append").parquet(f"{tmp_path}/in")
        stream = spark.readStream.schema(SCHEMAS["sensor_readings"]).parquet(f"{tmp_path}/in")
        run_until_drained(jobs.start_hottest_so_far(stream, log, f"{tmp_path}/checkpoint"))
    assert {r.seq: r.best_seq for r in log.first().collect()} == {1: 1, 2: 1, 3: 3}


def streamed(spark, folder, name, time):
    """A table of ``folder`` as a stream with a watermark."""
    return table_stream(spark, folder, name).withWatermark(time, "10 seconds")


def appended(spark, df, tmp_path):
    """What a stream has written in append mode when its input is used up."""
    out = f"{tmp_path}/out"
    run_until_drained(df.writeStream.option("checkpointLocation", f"{tmp_path}/chk").trigger(availableNow=True).start(out, "parquet", "append"))
    return spark.read.schema(df.schema).parquet(out)


def test_windows_of_a_stream_are_written_once_closed(spark, sf001, tmp_path):
    def counts(df):
        return tumbling(df.where("ts IS NOT NULL"), ["sensor_id"], "ts", "5 seconds", [F.count("*").alias("n")])

    readings = spark.read.parquet(f"{sf001}/sensor_readings.parquet")
    got = appended(spark, counts(streamed(spark, sf001, "sensor_readings", "ts")), tmp_path)
    closed = readings.agg(F.max("ts") - F.expr("INTERVAL 10 SECONDS")).first()[0]
    assert got.count() > 0
    assert rows_of(got) == rows_of(counts(readings).where(F.col("window_end") <= F.lit(closed)))


def test_interval_join_of_two_streams(spark, sf001, tmp_path):
    def pairs(orders, receipts):
        creates = orders.where("event_type = 'create'").select("order_id", F.col("seq").alias("create_seq"), F.col("ts").alias("created"))
        paid = receipts.select("order_id", F.col("seq").alias("receipt_seq"), F.col("ts").alias("received"))
        return interval_join(creates, paid, ["order_id"], "created", "received", 0, "20 minutes")

    names = ["order_events", "payment_receipts"]
    got = appended(spark, pairs(*[streamed(spark, sf001, n, "ts") for n in names]), tmp_path)
    expected = pairs(*[spark.read.parquet(f"{sf001}/{n}.parquet") for n in names])
    assert expected.count() > 0
    assert rows_of(got) == rows_of(expected)
