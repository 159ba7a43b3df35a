"""Structured Streaming forms of the jobs.

Each ``start_*`` function builds and starts a streaming query from a
streaming DataFrame, a target and a checkpoint folder, so it runs the same
live (``processingTime`` triggers) and in tests (``availableNow``).  The
``(spark, base)`` functions run a job over the event tables read as file
streams until the input is drained and return the target's content.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from eddy.functions.columns import space_words
from eddy.plans import delivery, sensors
from eddy.sinks import jdbc
from eddy.sinks.keyed import BatchLog
from eddy.sources.landing import parse_behavior_lines, parse_key_time_lines
from eddy.sources.tables import BEHAVIOR_LINES, not_null
from eddy.streaming.runner import folder_exists, run_until_drained, stateful, table_stream, work_dir

AVAILABLE_NOW = {"availableNow": True}


def _trigger(writer, trigger: dict):
    return writer.trigger(**trigger)


# --- append and exactly-once ingest ------------------------------------------------


def start_append(stream: DataFrame, path: str, checkpoint: str, trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Append every delivered row to a Parquet table.  The file sink's commit
    log and the checkpoint make a restart write no row twice."""
    writer = stream.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    return _trigger(writer.outputMode("append"), trigger).start()


def append_sink(spark: SparkSession, base: str) -> DataFrame:
    """The reading stream appended, as delivered, to a file table."""
    out = work_dir(spark, "append-sink")
    run_until_drained(start_append(table_stream(spark, base, "sensor_readings"), f"{out}/table", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/table")


#: Records of so many consecutive ``seq`` values share a folder of the ingested table.
SEQ_RANGE = 1_000_000


def start_resumable_ingest(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write each record once, whatever is redelivered and however late.

    The table is stored by batch and range of ``seq``; a batch is compared
    only with the ranges that its own records fall into.  A batch that runs
    again after a failure replaces what it had written.  Progress is
    snapshotted every 10 seconds when run live.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(["seq"]).withColumn("seq_range", F.floor(F.col("seq") / SEQ_RANGE)).persist()
        new = rows
        if folder_exists(batch.sparkSession, path):
            touched = [r.seq_range for r in rows.select("seq_range").distinct().collect()]
            written = BatchLog(batch.sparkSession, path, ["seq"]).history().where(F.col("seq_range").isin(touched))
            new = rows.join(written.where(F.col("batch") < batch_id).select("seq"), "seq", "left_anti")
        new.write.mode("overwrite").partitionBy("seq_range").parquet(f"{path}/batch={batch_id}")
        rows.unpersist()

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger or {"processingTime": "10 seconds"}).start()


def ingested(spark: SparkSession, path: str) -> DataFrame:
    """The records that :func:`start_resumable_ingest` has written."""
    return BatchLog(spark, path, ["seq"]).history().select("seq", "sensor_id", "temperature", "ts", "proc_ts")


def resumable_ingest(spark: SparkSession, base: str) -> DataFrame:
    """The reading stream ingested once per record into a file table."""
    out = work_dir(spark, "resumable-ingest")
    q = start_resumable_ingest(table_stream(spark, base, "sensor_readings"), f"{out}/table", f"{out}/checkpoint", AVAILABLE_NOW)
    run_until_drained(q)
    return ingested(spark, f"{out}/table")


def start_landing_ingest(
    spark: SparkSession, landing: str, out: str, checkpoint: str, trigger: dict = AVAILABLE_NOW
) -> StreamingQuery:
    """Parse every new landing file once: typed rows to ``out/rows`` and
    invalid lines to ``out/quarantine``.  The file source remembers the
    files it has read in the checkpoint, so a restart skips them."""
    lines = spark.readStream.schema(BEHAVIOR_LINES).parquet(landing)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows, bad = parse_behavior_lines(batch)
        rows.write.mode("overwrite").parquet(f"{out}/rows/batch={batch_id}")
        bad.write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id}")

    writer = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def ingest_landing_files(spark: SparkSession, landing: str) -> DataFrame:
    """Run :func:`start_landing_ingest` over ``landing`` until drained and
    return the typed rows."""
    out = work_dir(spark, "landing-ingest")
    run_until_drained(start_landing_ingest(spark, landing, out, f"{out}/checkpoint"))
    return BatchLog(spark, f"{out}/rows", ["line_id"]).history().drop("batch")


# --- updated aggregates -------------------------------------------------------------


def start_word_counts(stream: DataFrame, log: BatchLog, checkpoint: str, trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Running word counts of a text stream; each micro-batch writes the
    counts it changed (update mode) to a replay-safe keyed log."""
    words = stream.select(F.explode(space_words("value")).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    writer = counts.writeStream.outputMode("update").foreachBatch(lambda b, i: log.write(b, i))
    return _trigger(writer.option("checkpointLocation", checkpoint), trigger).start()


def word_count_stream(spark: SparkSession, base: str) -> DataFrame:
    """Word counts of the chat topic read as a stream; the final table."""
    out = work_dir(spark, "word-count-stream")
    chat = table_stream(spark, base, "topic_records").where(F.col("topic") == "chat-lines")
    log = BatchLog(spark, f"{out}/counts", ["word"])
    run_until_drained(start_word_counts(chat, log, f"{out}/checkpoint"))
    return log.latest().select("word", "count")


def start_latest_upsert(
    stream: DataFrame, target: jdbc.JdbcTarget, checkpoint: str, trigger: dict = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert each micro-batch's latest temperature per sensor into
    ``temps``; the merge keeps the newer of stored and incoming values, so a
    replayed batch leaves the table unchanged."""
    clean = not_null(stream, "sensor_id", "ts", "temperature")
    writer = clean.writeStream.foreachBatch(lambda b, i: delivery.upsert_temps(b, target))
    return _trigger(writer.option("checkpointLocation", checkpoint), trigger).start()


def sensor_latest_upsert_stream(spark: SparkSession, base: str) -> DataFrame:
    """temps after streaming every reading through the upsert."""
    target = delivery.derby_target(spark, "latest-upsert")
    out = work_dir(spark, "latest-upsert")
    run_until_drained(start_latest_upsert(table_stream(spark, base, "sensor_readings"), target, f"{out}/checkpoint"))
    return jdbc.read_table(spark, target).select("id", "temp")


# --- control stream broadcast to every sensor ----------------------------------------


def start_level_history(stream: DataFrame, path: str, checkpoint: str, trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Append the plant-wide level stream to a history table."""
    return start_append(stream.select("seq", "level", "ts"), path, checkpoint, trigger)


def start_fire_alerts(
    readings: DataFrame, levels_path: str, alerts: BatchLog, checkpoint: str, trigger: dict = AVAILABLE_NOW
) -> StreamingQuery:
    """Fire alerts for each micro-batch of readings against the level
    history received so far (one level holds for all sensors)."""
    spark = readings.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        levels = spark.read.parquet(levels_path).dropDuplicates(["seq"])
        hot = not_null(batch, "sensor_id", "ts", "temperature").dropDuplicates(["seq"])
        alerts.write(sensors.fire_alerts(hot, levels), batch_id)

    writer = readings.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def fire_alert_stream(spark: SparkSession, base: str) -> DataFrame:
    """Readings and smoke levels as two streams; alerts appended to a table."""
    out = work_dir(spark, "fire-alerts")
    run_until_drained(start_level_history(table_stream(spark, base, "smoke_levels"), f"{out}/levels", f"{out}/ck-levels"))
    alerts = BatchLog(spark, f"{out}/alerts", ["seq"])
    run_until_drained(start_fire_alerts(table_stream(spark, base, "sensor_readings"), f"{out}/levels", alerts, f"{out}/ck-alerts"))
    return alerts.latest().select("seq", "sensor_id", "temperature", "ts")


# --- keyed state --------------------------------------------------------------------------

BEST = StructType(
    [
        StructField("temperature", DoubleType()),
        StructField("proc_us", LongType()),
        StructField("seq", LongType()),
        StructField("ts_us", LongType()),
    ]
)


class HottestSoFar(StatefulProcessor):
    """Per sensor: the hottest reading among those arrived so far, the later
    arrival winning a tie.  One output row per input row."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.best = handle.getValueState("best", BEST)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True).sort_values(["proc_us", "seq"], kind="stable")
        best = self.best.get() if self.best.exists() else None
        out_best = []
        for t, p, s, u in zip(batch["temperature"], batch["proc_us"], batch["seq"], batch["ts_us"]):
            if best is None or t >= best[0]:
                best = (float(t), int(p), int(s), None if pd.isna(u) else int(u))
            out_best.append(best)
        self.best.update(best)
        yield pd.DataFrame(
            {
                "seq": batch["seq"].astype("int64"),
                "sensor_id": key[0],
                "ts_us": batch["ts_us"],
                "best_seq": [b[2] for b in out_best],
                "best_temperature": [b[0] for b in out_best],
                "best_ts_us": [b[3] for b in out_best],
            }
        )

    def close(self) -> None:
        pass


@stateful
def start_hottest_so_far(stream: DataFrame, log: BatchLog, checkpoint: str, trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Per-reading hottest reading so far per sensor, in arrival order.

    A redelivered reading can't change the maximum; the row from its first
    delivery is the valid one, which ``log.first()`` returns.
    """
    clean = not_null(stream, "sensor_id", "temperature").select(
        "sensor_id",
        "temperature",
        "seq",
        F.unix_micros("proc_ts").alias("proc_us"),
        F.unix_micros("ts").alias("ts_us"),
    )
    out = clean.groupBy("sensor_id").transformWithStateInPandas(
        HottestSoFar(),
        "seq long, sensor_id string, ts_us long, best_seq long, best_temperature double, best_ts_us long",
        "append",
        "None",
    )
    writer = out.writeStream.outputMode("append").foreachBatch(lambda b, i: log.write(b, i))
    return _trigger(writer.option("checkpointLocation", checkpoint), trigger).start()


def rolling_argmax_stream(spark: SparkSession, base: str) -> DataFrame:
    """Streaming hottest reading so far per sensor, by arrival."""
    out = work_dir(spark, "hottest-stream")
    log = BatchLog(spark, f"{out}/rows", ["seq"])
    run_until_drained(start_hottest_so_far(table_stream(spark, base, "sensor_readings"), log, f"{out}/checkpoint"))
    rows = log.first()
    return rows.select(
        "seq",
        "sensor_id",
        F.timestamp_micros("ts_us").alias("ts"),
        "best_seq",
        "best_temperature",
        F.timestamp_micros("best_ts_us").alias("best_ts"),
    )


# --- 'key time' lines of a topic ---------------------------------------------------------


def ingest_lines(lines: DataFrame, folder: str, stamp: bool = False, trigger: dict = AVAILABLE_NOW) -> list[StreamingQuery]:
    """Append typed rows to ``folder/rows`` and malformed records, unchanged,
    to ``folder/malformed``.

    With ``stamp`` each row gets ``proc_ts``, the clock time at which its
    batch was taken in.  Spark logs that time with the batch, so a batch
    repeated after a restart keeps it.  Calling this again with the same
    folder resumes where the last run stopped.
    """
    rows, malformed = parse_key_time_lines(lines)
    if stamp:
        rows = rows.withColumn("proc_ts", F.current_timestamp())
    outputs = {"rows": rows, "malformed": malformed}
    return [start_append(df, f"{folder}/{name}", f"{folder}/checkpoint-{name}", trigger) for name, df in outputs.items()]


def _ingested(spark: SparkSession, base: str, folder: str, stamp: bool) -> DataFrame:
    lines = table_stream(spark, base, "topic_records").where(F.col("topic") == "sensor-lines")
    for query in ingest_lines(lines, folder, stamp):
        run_until_drained(query)
    return spark.read.parquet(f"{folder}/rows")


def line_stream_ingest(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Typed rows of the sensor lines, read as a text stream."""
    return _ingested(spark, base, folder or work_dir(spark, "sensor-lines"), stamp=False)


def arrival_stamped_ingest(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Typed rows of the sensor lines with the clock time of their arrival."""
    return _ingested(spark, base, folder or work_dir(spark, "stamped-lines"), stamp=True)


# --- windows emitted once when they close --------------------------------------------
#
# Each job keeps its state, checkpoint and output under ``folder``; run again
# with the same folder, it goes on with the files that came since.


def _closer_run(spark: SparkSession, stream: DataFrame, closer, checkpoint: str) -> None:
    q = stream.writeStream.foreachBatch(closer.process).option("checkpointLocation", checkpoint)
    run_until_drained(q.trigger(availableNow=True).start())
    closer.flush()


def hot_items_topn_stream(spark: SparkSession, base: str, folder: str | None = None, n: int = 3) -> DataFrame:
    """Top three items per sliding hour from the clickstream read as a stream;
    a record counts only in windows still open when it arrives, and each
    window's ranking is emitted once, 200 ms of event time after it ends."""
    from eddy.operators import ranking
    from eddy.streaming.closing import WindowCloser

    slide, size = micros_of("5 minutes"), micros_of("1 hour")
    per = size // slide

    def contribute(records: DataFrame) -> DataFrame:
        # A record counts from the first window end that event time had not reached.
        pane = F.floor(F.unix_micros("ts") / slide).cast("long")
        first_end = F.greatest(pane, F.floor(F.col("_m") / slide).cast("long")) + 1
        panes = records.groupBy("item_id", first_end.alias("_first"), (pane + per).alias("_last")).agg(F.count(F.lit(1)).alias("n"))
        ends = panes.where("_first <= _last").select("item_id", "n", F.explode(F.sequence("_first", "_last")).alias("_end_pane"))
        return ends.select("item_id", F.timestamp_micros(F.col("_end_pane") * slide).alias("window_end"), "n")

    def finish(partials: DataFrame) -> DataFrame:
        counts = partials.groupBy("item_id", "window_end").agg(F.sum("n").cast("long").alias("item_count"))
        counts = ranking.in_the_running(counts, "window_end", "item_count", n)
        ranked = ranking.top_n(counts, "window_end", "item_id", "item_count", n)
        return ranked.select("window_end", "item_id", "item_count", F.col("rank").cast("int").alias("rank"))

    out = folder or work_dir(spark, "hot-items-stream")
    closer = WindowCloser(spark, f"{out}/state", "seq", contribute, finish, close_delay=200_000)
    stream = table_stream(spark, base, "user_behavior").select("seq", "item_id", "ts")
    _closer_run(spark, stream, closer, f"{out}/checkpoint")
    return closer.output()


def unique_visitors_stream(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Distinct page-viewing users per hour from the clickstream as a stream;
    each hour is emitted once it closes, rows too late for it ignored."""
    from eddy.functions.columns import window_bounds
    from eddy.streaming.closing import WindowCloser

    def contribute(records: DataFrame) -> DataFrame:
        start, end = window_bounds("ts", "1 hour")
        pv = records.where((F.col("behavior") == "pv") & F.col("user_id").isNotNull())
        framed = pv.select(start.alias("window_start"), end.alias("window_end"), "user_id", "_m")
        kept = framed.where(F.col("_m").isNull() | (F.col("_m") < F.unix_micros("window_end")))
        return kept.select("window_start", "window_end", "user_id").distinct()

    def finish(partials: DataFrame) -> DataFrame:
        users = partials.select("window_start", "window_end", "user_id").distinct()
        return users.groupBy("window_start", "window_end").agg(F.count(F.lit(1)).alias("uv"))

    out = folder or work_dir(spark, "uv-stream")
    closer = WindowCloser(spark, f"{out}/state", "seq", contribute, finish)
    stream = table_stream(spark, base, "user_behavior").select("seq", "user_id", "behavior", "ts")
    _closer_run(spark, stream, closer, f"{out}/checkpoint")
    return closer.output()


def late_window_split_stream(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Five-second window counts per sensor from the reading stream in
    arrival order; readings whose window had closed go to a late table."""
    from eddy.functions.columns import bucket_of, window_bounds
    from eddy.streaming.closing import WindowCloser

    def framed(records: DataFrame) -> DataFrame:
        start, end = window_bounds("ts", "5 seconds")
        late = F.col("_m").isNotNull() & (F.col("_m") >= F.unix_micros(end))
        return records.withColumn("window_start", start).withColumn("window_end", end).withColumn("_late", late)

    def contribute(records: DataFrame) -> DataFrame:
        on_time = framed(records).where(~F.col("_late"))
        return on_time.groupBy("sensor_id", "window_start", "window_end").agg(F.count(F.lit(1)).alias("n"))

    def late_rows(records: DataFrame) -> DataFrame:
        return framed(records).where(F.col("_late")).select("seq", "sensor_id", "temperature", "ts", "proc_ts")

    def finish(partials: DataFrame) -> DataFrame:
        return partials.groupBy("sensor_id", "window_start", "window_end").agg(
            F.sum("n").cast("long").alias("reading_count")
        )

    out = folder or work_dir(spark, "late-window-stream")
    closer = WindowCloser(
        spark, f"{out}/state", "proc_ts", contribute, finish,
        order_bucket=lambda c: bucket_of(c, "1 second"), side=late_rows,
    )
    stream = not_null(table_stream(spark, base, "sensor_readings"), "sensor_id", "ts")
    _closer_run(spark, stream, closer, f"{out}/checkpoint")
    return closer.output()


def sensor_stats_job(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Count, lowest, highest and mean temperature per sensor and five
    seconds from the reading stream in arrival order.  A window waits five
    seconds of event time for late readings and is then written once; later
    ones go to a side table."""
    from eddy.functions.columns import bucket_of, window_bounds
    from eddy.streaming.closing import WindowCloser

    window = ["sensor_id", "window_start", "window_end"]
    start, end = window_bounds("ts", "5 seconds")
    late = F.coalesce(F.col("_m") >= F.unix_micros(end) + micros_of("5 seconds"), F.lit(False))

    def contribute(records: DataFrame) -> DataFrame:
        on_time = records.where(~late).groupBy("sensor_id", start.alias("window_start"), end.alias("window_end"))
        t = "temperature"
        return on_time.agg(F.count(t).alias("n"), F.min(t).alias("low"), F.max(t).alias("high"), F.sum(t).alias("total"))

    def finish(partials: DataFrame) -> DataFrame:
        return partials.groupBy(*window).agg(
            F.sum("n").alias("reading_count"), F.min("low").alias("min_temp"), F.max("high").alias("max_temp"),
            (F.sum("total") / F.sum("n")).alias("avg_temp"),
        )

    def late_rows(records: DataFrame) -> DataFrame:
        return records.where(late).select("seq", "sensor_id", "temperature", "ts", "proc_ts")

    out = folder or work_dir(spark, "sensor-stats")
    closer = WindowCloser(
        spark, f"{out}/state", "proc_ts", contribute, finish, close_delay="5 seconds",
        order_bucket=lambda c: bucket_of(c, "1 second"), side=late_rows,
    )
    stream = not_null(table_stream(spark, base, "sensor_readings"), "sensor_id", "ts", "temperature")
    _closer_run(spark, stream, closer, f"{out}/checkpoint")
    return closer.output()


def micros_of(duration: str) -> int:
    from eddy.functions.columns import micros

    return micros(duration)


def keyed_lines_window_stream(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """'key time' lines of the sensor-lines topic read as a stream, counted
    per key in 5 s event-time windows with 5 s of disorder; malformed lines
    go to a side table, and each window is emitted once it closes."""
    from eddy.functions.columns import window_bounds
    from eddy.streaming.closing import WindowCloser

    def contribute(records: DataFrame) -> DataFrame:
        start, end = window_bounds("ts", "5 seconds")
        framed = records.withColumn("window_start", start).withColumn("window_end", end)
        kept = framed.where(F.col("_m").isNull() | (F.col("_m") < F.unix_micros("window_end") + F.lit(5_000_000)))
        return kept.groupBy("sensor_id", "window_start", "window_end").agg(F.count(F.lit(1)).alias("n"))

    def finish(partials: DataFrame) -> DataFrame:
        return partials.groupBy("sensor_id", "window_start", "window_end").agg(
            F.sum("n").cast("long").alias("line_count")
        )

    out = folder or work_dir(spark, "keyed-lines-stream")
    closer = WindowCloser(spark, f"{out}/state", "seq", contribute, finish, close_delay=5_000_000)

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed, bad = parse_key_time_lines(batch)
        bad.write.mode("overwrite").parquet(f"{out}/malformed/batch={batch_id}")
        closer.process(parsed, batch_id)

    lines = table_stream(spark, base, "topic_records").where(F.col("topic") == "sensor-lines")
    q = lines.writeStream.foreachBatch(process).option("checkpointLocation", f"{out}/checkpoint")
    run_until_drained(q.trigger(availableNow=True).start())
    closer.flush()
    return closer.output()
