"""Sensor-plant jobs over ``sensor_readings``, ``smoke_levels`` and
``switch_commands``.

``ts`` is a reading's event time and ``proc_ts`` its arrival time.  Each
public function takes ``(spark, base)`` and returns the job's result.
"""

from __future__ import annotations

from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.asof import asof_last
from eddy.functions.columns import bucket_of, double_text, micros, window_bounds
from eddy.functions.prefix import Running, running_aggregate
from eddy.operators import callbacks, lateness, timers, transforms, windows
from eddy.sources.tables import not_null, read_table, records

SQL_DIR = Path(__file__).parent
FIVE_SECONDS = "5 seconds"
# Width of the time buckets that split a sensor's history for running
# aggregates and as-of lookups; bounds the rows any one task orders.
HISTORY_BUCKET = "1 minute"


def sql_text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def readings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sensor_readings")


def clean_readings(spark: SparkSession, base: str, *required: str) -> DataFrame:
    """Readings with ``required`` columns set, one row per ``seq``."""
    return records(not_null(readings(spark, base), *required))


# --- row-level transforms ----------------------------------------------------


def project(spark: SparkSession, base: str) -> DataFrame:
    """Every reading mapped to ``(seq, sensor_id)``."""
    return readings(spark, base).select("seq", "sensor_id")


def filter_rows(spark: SparkSession, base: str, sensor_id: str = "sensor_1") -> DataFrame:
    """Readings of one sensor, compared exactly."""
    return readings(spark, base).where(F.col("sensor_id") == F.lit(sensor_id))


def side_output(spark: SparkSession, base: str) -> DataFrame:
    """Notices for readings below 65.0 (the side output); every reading
    stays in the main output, returned by :func:`cold_notices`."""
    _, side = cold_notices(readings(spark, base))
    return side


def cold_notices(df: DataFrame, threshold: float = 65.0) -> tuple[DataFrame, DataFrame]:
    """(main, side): main is every row; side has rows below ``threshold``."""
    main, side = transforms.side_output(df, F.col("temperature") < F.lit(threshold))
    return main, side.select("seq", "sensor_id", "temperature", "ts")


def stream_view_select(spark: SparkSession, base: str, view: str = "readings_view") -> DataFrame:
    """Readings renamed to ``(id, temp, ts)``, registered as a view and
    answered by SQL."""
    transforms.register_view(
        readings(spark, base),
        view,
        {"id": F.col("sensor_id"), "temp": F.col("temperature"), "ts": F.col("ts")},
    )
    return spark.sql(f"SELECT id, temp, ts FROM {view}")


def map_with_resource(spark: SparkSession, base: str) -> DataFrame:
    """Add one to every temperature with a per-task resource opened before the
    first row and released after the last."""
    return callbacks.map_with_resource(
        readings(spark, base).select("seq", "sensor_id", "temperature"),
        open_resource=callbacks.Offset.open,
        apply=lambda offset, pdf: pd.DataFrame(
            {
                "seq": pdf["seq"],
                "sensor_id": pdf["sensor_id"],
                "temperature_plus_one": pdf["temperature"] + offset.value,
            }
        ),
        close_resource=callbacks.Offset.close,
        schema="seq long, sensor_id string, temperature_plus_one double",
    )


def co_map(spark: SparkSession, base: str) -> DataFrame:
    """Readings and switch commands merged into one stream, each side mapped
    by its own function."""
    r = readings(spark, base).select(
        F.lit("reading").alias("source"), "seq", "sensor_id", "ts", double_text("temperature").alias("detail")
    )
    c = read_table(spark, base, "switch_commands").select(
        F.lit("command").alias("source"), "seq", "sensor_id", "ts", F.col("duration_ms").cast("string").alias("detail")
    )
    return transforms.union_all([r, c])


# --- aggregates ------------------------------------------------------------


def continuous_avg(spark: SparkSession, base: str) -> DataFrame:
    """Mean temperature per sensor over all its readings."""
    df = clean_readings(spark, base, "sensor_id", "temperature")
    return df.groupBy("sensor_id").agg(F.avg("temperature").alias("avg_temperature"))


def tumbling_avg(spark: SparkSession, base: str) -> DataFrame:
    """Mean temperature per sensor in 5 s windows of arrival time."""
    df = clean_readings(spark, base, "sensor_id", "temperature")
    return windows.tumbling(df, ["sensor_id"], "proc_ts", FIVE_SECONDS, [F.avg("temperature").alias("avg_temperature")])


def tumbling_min_max(spark: SparkSession, base: str) -> DataFrame:
    """True extremes per sensor in 5 s windows of arrival time.  Extremes
    ignore repeated rows, so no de-duplication is needed."""
    df = not_null(readings(spark, base), "sensor_id", "temperature")
    out = windows.tumbling(
        df, ["sensor_id"], "proc_ts", FIVE_SECONDS,
        [F.min("temperature").alias("min_temp"), F.max("temperature").alias("max_temp")],
    )
    return out.select("sensor_id", "min_temp", "max_temp", "window_start", "window_end")


def sql_tumble_avg(spark: SparkSession, base: str, view: str = "sensor_records") -> DataFrame:
    """SQL: mean temperature per sensor over 10 s arrival-time windows."""
    clean_readings(spark, base, "sensor_id", "temperature").createOrReplaceTempView(view)
    return spark.sql(sql_text("sensor_tumble_avg").replace("{view}", view))


def window_custom_aggregate(spark: SparkSession, base: str) -> DataFrame:
    """A user aggregate (sum and count, finished as their ratio) per sensor
    and 5 s event-time window, run incrementally by Spark's partial
    aggregation."""
    df = clean_readings(spark, base, "sensor_id", "ts", "temperature")
    mean = callbacks.IncrementalAggregate(
        partials={"reading_count": F.count(F.lit(1)), "_sum": F.sum("temperature")},
        finish={
            "reading_count": F.col("reading_count"),
            "avg_temperature": F.col("_sum") / F.col("reading_count"),
        },
    )
    return callbacks.window_aggregate(df, ["sensor_id"], "ts", FIVE_SECONDS, mean)


def window_means(rows: pd.DataFrame) -> pd.DataFrame:
    """Count and mean temperature of each whole window in ``rows``."""
    stats = rows.groupby(["sensor_id", "window_start", "window_end"], sort=False)["temperature"].agg(["count", "mean"]).reset_index()
    return stats.rename(columns={"count": "reading_count", "mean": "avg_temperature"})


def window_apply(spark: SparkSession, base: str) -> DataFrame:
    """A user function given whole 5 s arrival-time windows of each sensor;
    returns every window's count and mean."""
    df = clean_readings(spark, base, "sensor_id", "temperature")
    return callbacks.window_apply(
        df.select("sensor_id", "proc_ts", "temperature"),
        ["sensor_id"],
        "proc_ts",
        FIVE_SECONDS,
        window_means,
        "sensor_id string, window_start timestamp, window_end timestamp, reading_count long, avg_temperature double",
    )


# --- running aggregates --------------------------------------------------------


def _history(df: DataFrame, aggs: list[Running], order=("ts", "seq")) -> DataFrame:
    return running_aggregate(df, ["sensor_id"], list(order), bucket_of(order[0], HISTORY_BUCKET), aggs)


def rolling_max(spark: SparkSession, base: str) -> DataFrame:
    """Per reading: its sensor's highest temperature so far and first time."""
    df = clean_readings(spark, base, "sensor_id", "ts", "temperature")
    out = _history(df, [Running("max_temperature", "max", "temperature"), Running("first_ts", "first", "ts")])
    return out.select("seq", "sensor_id", "max_temperature", "first_ts")


def hottest_so_far(df: DataFrame, order=("ts", "seq")) -> DataFrame:
    """Per row: the whole hottest row of its sensor so far, the later row in
    ``order`` winning a tie."""
    best = F.struct(F.col("temperature"), *[F.col(o) for o in order], F.col("ts").alias("_ts"), F.col("seq").alias("_seq"))
    out = _history(df, [Running("_best", "max", best)], order)
    return out.select(
        "seq",
        "sensor_id",
        "ts",
        F.col("_best._seq").alias("best_seq"),
        F.col("_best.temperature").alias("best_temperature"),
        F.col("_best._ts").alias("best_ts"),
    )


def rolling_argmax(spark: SparkSession, base: str) -> DataFrame:
    """Per reading: the hottest reading of its sensor so far in event time."""
    return hottest_so_far(clean_readings(spark, base, "sensor_id", "ts", "temperature"))


def retract_changelog(spark: SparkSession, base: str) -> DataFrame:
    """Changelog of each sensor's running mean: each new reading withdraws
    the previous mean and adds the new one."""
    df = clean_readings(spark, base, "sensor_id", "ts", "temperature")
    run = _history(
        df,
        [
            Running("_sum", "sum", "temperature"),
            Running("_n", "count", "temperature"),
            Running("_sum_before", "sum_before", "temperature"),
        ],
    )
    n = F.col("_n")
    # Reading k yields change 2k-2, which withdraws the mean before it, and
    # change 2k-1, which adds the new one; the first reading only adds, as 1.
    add = F.struct((2 * n - 1).alias("change_no"), F.lit(True).alias("is_add"), (F.col("_sum") / n).alias("avg_temperature"))
    withdraw = F.struct((2 * n - 2).alias("change_no"), F.lit(False).alias("is_add"), F.try_divide("_sum_before", n - 1).alias("avg_temperature"))
    changes = F.when(n > 1, F.array(withdraw, add)).otherwise(F.array(add))
    return run.select("sensor_id", "seq", F.inline(changes))


# --- follow-ups ------------------------------------------------------------------


def event_time_followup(spark: SparkSession, base: str, delay: str = "10 seconds") -> DataFrame:
    """An arrival row per reading, plus one follow-up per distinct
    (sensor, ts + delay)."""
    df = clean_readings(spark, base, "sensor_id", "ts")
    return transforms.with_followups(df, "sensor_id", "ts", "seq", delay, time_name="ts")


def processing_time_followup(spark: SparkSession, base: str, delay: str = "10 seconds") -> DataFrame:
    """Arrival rows and follow-ups on the arrival clock."""
    df = clean_readings(spark, base, "sensor_id")
    return transforms.with_followups(df, "sensor_id", "proc_ts", "seq", delay, time_name="time")


# --- control streams ------------------------------------------------------------


def fire_alerts(hot_readings: DataFrame, levels: DataFrame, threshold: float = 100.0) -> DataFrame:
    """Readings above ``threshold`` while the latest level (at or before the
    reading, default ``LOW``) is ``HIGH``.  Levels have no key: one level
    holds for every sensor."""
    data = hot_readings.where(F.col("temperature") > F.lit(threshold)).select(
        "seq", "sensor_id", "temperature", "ts",
        F.col("ts").alias("_t"), F.lit(1).alias("_r"), F.col("seq").alias("_s"),
    )
    events = levels.select(
        F.col("ts").alias("_t"), F.lit(0).alias("_r"), F.col("seq").alias("_s"), F.col("level").alias("_v")
    )
    joined = asof_last(data, events, [], "_t", "_r", "_s", "_v", "_level", HISTORY_BUCKET)
    return joined.where(F.coalesce(F.col("_level"), F.lit("LOW")) == "HIGH").select(
        "seq", "sensor_id", "temperature", "ts"
    )


def broadcast_asof_alert(spark: SparkSession, base: str) -> DataFrame:
    """Fire alerts: readings above 100 while the plant-wide level is HIGH."""
    hot = clean_readings(spark, base, "sensor_id", "ts", "temperature")
    levels = records(read_table(spark, base, "smoke_levels"))
    return fire_alerts(hot, levels)


def gate_passes(readings_df: DataFrame, commands: DataFrame) -> DataFrame:
    """Readings that find their sensor's gate open at arrival.

    A command opens the gate at ``ts`` and closes it at ``ts + duration_ms``;
    every close shuts it, so overlapping commands do not extend each other.
    At one instant closes come first, then opens, then readings.
    """
    valid = commands.where(F.col("duration_ms") > 0)
    opens = valid.select(
        "sensor_id", F.col("ts").alias("_t"), F.lit(1).alias("_r"), F.col("seq").alias("_s"), F.lit(True).alias("_v")
    )
    closes = valid.select(
        "sensor_id",
        F.timestamp_micros(F.unix_micros("ts") + F.col("duration_ms") * 1000).alias("_t"),
        F.lit(0).alias("_r"),
        F.col("seq").alias("_s"),
        F.lit(False).alias("_v"),
    )
    data = readings_df.select(
        "seq", "sensor_id", "temperature", "ts", "proc_ts",
        F.col("proc_ts").alias("_t"), F.lit(2).alias("_r"), F.col("seq").alias("_s"),
    )
    joined = asof_last(data, opens.unionByName(closes), ["sensor_id"], "_t", "_r", "_s", "_v", "_open", HISTORY_BUCKET)
    return joined.where(F.coalesce(F.col("_open"), F.lit(False))).select(
        "seq", "sensor_id", "temperature", "ts", "proc_ts"
    )


def switch_gate(spark: SparkSession, base: str) -> DataFrame:
    """Readings passed while a switch command holds their sensor's gate open."""
    r = clean_readings(spark, base, "sensor_id")
    c = records(read_table(spark, base, "switch_commands"))
    return gate_passes(r, c)


# --- keyed timers ---------------------------------------------------------------


def rising_trend_alert(spark: SparkSession, base: str, interval: str = "1 second") -> DataFrame:
    """Alerts for rises not cancelled by a fall within ``interval`` of arrival time."""
    df = clean_readings(spark, base, "sensor_id", "temperature")
    return timers.rising_trend_alerts(df, "sensor_id", "proc_ts", "temperature", "seq", interval)


def periodic_cumulative_count(spark: SparkSession, base: str, delay: str = "10 seconds") -> DataFrame:
    """Total readings per sensor, reported ``delay`` after the reading that
    armed the timer."""
    df = clean_readings(spark, base, "sensor_id", "ts")
    out = timers.periodic_reports(df, ["sensor_id"], "ts", delay)
    return out.select("sensor_id", "report_ts", F.col("row_count").alias("reading_count"))


# --- watermarks and late data --------------------------------------------------------


def readings_with_max_seen(spark: SparkSession, base: str) -> DataFrame:
    """Readings (sensor and time set, one per seq) with the highest event
    time seen among earlier arrivals."""
    df = clean_readings(spark, base, "sensor_id", "ts")
    return lateness.with_max_seen(df, "proc_ts")


def watermark_audit(spark: SparkSession, base: str, delay: str | int = 0) -> DataFrame:
    """The watermark each reading met on arrival."""
    df = readings_with_max_seen(spark, base)
    return df.select(
        "seq", "sensor_id", "ts", "proc_ts", lateness.watermark(lateness.MAX_SEEN, delay).alias("watermark")
    )


def late_row_split(spark: SparkSession, base: str) -> DataFrame:
    """Every reading flagged late (below its watermark, delay 0) or on time;
    :func:`lateness.split_late_rows` gives the two outputs."""
    df = readings_with_max_seen(spark, base)
    return df.select("seq", "sensor_id", "ts", "proc_ts", lateness.is_late("ts").alias("is_late"))


def split_closed_windows(df: DataFrame, delay: str | int = 0) -> tuple[DataFrame, DataFrame]:
    """(window counts, late rows): rows whose 5 s window had closed on
    arrival go to the late output unchanged; the rest are counted."""
    start, end = window_bounds("ts", FIVE_SECONDS)
    flagged = df.withColumn("_closed", lateness.window_closed(end, lateness.MAX_SEEN, delay))
    late = flagged.where("_closed").select("seq", "sensor_id", "temperature", "ts", "proc_ts")
    counts = windows.tumbling(
        flagged.where(~F.col("_closed")), ["sensor_id"], "ts", FIVE_SECONDS,
        [F.count(F.lit(1)).alias("reading_count")],
    )
    return counts, late


def late_window_split(spark: SparkSession, base: str) -> DataFrame:
    """On-time counts per sensor and 5 s window (delay 0)."""
    counts, _ = split_closed_windows(readings_with_max_seen(spark, base), 0)
    return counts


def tumbling_count(spark: SparkSession, base: str) -> DataFrame:
    """Counts per sensor and 5 s event-time window, tolerating 5 s of disorder."""
    counts, _ = split_closed_windows(readings_with_max_seen(spark, base), FIVE_SECONDS)
    return counts


def sql_tumble_count(spark: SparkSession, base: str, view: str = "sensor_arrivals") -> DataFrame:
    """SQL: counts per sensor over 5 s event-time windows with an ascending
    watermark, over a view carrying each reading's highest earlier time."""
    readings_with_max_seen(spark, base).createOrReplaceTempView(view)
    return spark.sql(sql_text("sensor_tumble_count").replace("{view}", view))


def lateness_classes(spark: SparkSession, base: str) -> DataFrame:
    df = readings_with_max_seen(spark, base)
    return lateness.classify_windows(df, "ts", FIVE_SECONDS, FIVE_SECONDS, FIVE_SECONDS)


def allowed_lateness_count(spark: SparkSession, base: str) -> DataFrame:
    """Window firings with 5 s delay and 5 s allowed lateness."""
    return lateness.window_firings(lateness_classes(spark, base), ["sensor_id"])


def late_update_flag(spark: SparkSession, base: str) -> DataFrame:
    """Firings flagged as first result or late update."""
    f = allowed_lateness_count(spark, base)
    return f.select(
        "sensor_id", "window_start", "window_end", "row_count", (F.col("firing_no") > 1).alias("is_update")
    )


def late_corrections_upsert(spark: SparkSession, base: str) -> DataFrame:
    """The window-count table after every firing upserted by (sensor, window)."""
    f = allowed_lateness_count(spark, base)
    return f.groupBy("sensor_id", "window_start", "window_end").agg(
        F.max("row_count").alias("row_count"), F.max("firing_no").cast("int").alias("firings")
    )


def dropped_readings_by_hour(spark: SparkSession, base: str) -> DataFrame:
    """Dropped readings per sensor and hour, and the lateness in microseconds
    beyond which a longer allowance would have kept them all."""
    _, end = window_bounds("ts", FIVE_SECONDS)
    hour, _ = window_bounds("ts", "1 hour")
    beyond = F.unix_micros(F.col(lateness.MAX_SEEN)) - F.unix_micros(end) - micros(FIVE_SECONDS)
    dropped = lateness_classes(spark, base).where(F.col("status") == "dropped")
    return dropped.groupBy("sensor_id", hour.alias("hour_start")).agg(
        F.count("*").alias("dropped_count"), F.max(beyond).alias("needed_lateness_us")
    )


def dropped_readings(spark: SparkSession, base: str) -> DataFrame:
    """Readings beyond the allowed lateness (the side output of the upsert job)."""
    return lateness_classes(spark, base).where(F.col("status") == "dropped").select(
        "seq", "sensor_id", "temperature", "ts", "proc_ts"
    )


def multi_source_watermark(spark: SparkSession, base: str) -> DataFrame:
    """Watermark after merging readings with smoke levels: the slower input
    holds it back, and it stays null until both have delivered a record."""
    r = records(not_null(readings(spark, base), "ts")).select(
        F.lit("reading").alias("source"), "seq", F.col("proc_ts").alias("arrival"), "ts"
    )
    lv = records(read_table(spark, base, "smoke_levels")).select(
        F.lit("level").alias("source"), "seq", F.col("ts").alias("arrival"), "ts"
    )
    both = r.unionByName(lv)
    highest = [F.max(F.when(F.col("source") == source, F.col("ts"))).alias(f"_{source}") for source in ("reading", "level")]
    seen = running_aggregate(
        both.groupBy("arrival").agg(*highest), [], ["arrival"], bucket_of("arrival", HISTORY_BUCKET),
        [Running("_m_reading", "max_before", "_reading"), Running("_m_level", "max_before", "_level")],
    )
    both = both.join(seen.select("arrival", "_m_reading", "_m_level"), "arrival")
    slowest = F.when(
        F.col("_m_reading").isNotNull() & F.col("_m_level").isNotNull(), F.least("_m_reading", "_m_level")
    )
    return both.select("source", "seq", "arrival", "ts", lateness.watermark(slowest, 0).alias("watermark"))


def early_firing_count(spark: SparkSession, base: str) -> DataFrame:
    """Running count of each 5 s window at every whole second, then final."""
    df = clean_readings(spark, base, "sensor_id", "ts")
    return windows.early_firing_counts(df, "sensor_id", "ts", FIVE_SECONDS, "1 second")


# --- latest value per sensor (input of the keyed sinks) -------------------------------


def latest_per_sensor(df: DataFrame) -> DataFrame:
    """Latest reading per sensor by (ts, seq), as ``(sensor_id, temperature, ts, seq)``."""
    latest = F.max_by(F.struct("temperature", "ts", "seq"), F.struct("ts", "seq"))
    return df.groupBy("sensor_id").agg(latest.alias("_l")).select(
        "sensor_id", F.col("_l.temperature").alias("temperature"), F.col("_l.ts").alias("ts"), F.col("_l.seq").alias("seq")
    )


def readings_for_sinks(spark: SparkSession, base: str) -> DataFrame:
    return not_null(readings(spark, base), "sensor_id", "ts", "temperature")


def search_documents(df: DataFrame) -> DataFrame:
    """One search document per reading with an id derived from sensor, time
    and seq, so a replay overwrites instead of duplicating."""
    doc_id = F.concat_ws("|", F.col("sensor_id"), F.unix_millis("ts").cast("string"), F.col("seq").cast("string"))
    doc = F.to_json(F.create_map(F.col("sensor_id"), double_text("temperature")))
    return df.select(doc_id.alias("doc_id"), doc.alias("doc"))
