"""Window counts on a stream that are reported more than once: early, while
the window is open, or again, when late readings correct it.

Both jobs read a log of stamped readings (:mod:`eddy.streaming.clock`), so
whether a reading counts never depends on the micro-batch that brought it.
Counts of open windows are kept in state, and event-time timers report and
remove them.  Each job takes a ``folder``; run again with
the same one, it goes on with the readings that came since.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from eddy.functions.columns import bucket_of, micros
from eddy.operators.lateness import MAX_SEEN, classify_windows
from eddy.plans.sensors import window_means
from eddy.sinks.keyed import BatchLog
from eddy.sources.tables import SCHEMAS, not_null
from eddy.streaming.clock import ClockedLog
from eddy.streaming.jobs import start_append
from eddy.streaming.keyed_timers import in_groups, set_timer
from eddy.streaming.runner import run_until_drained, stateful, table_stream, work_dir

FIVE_SECONDS = "5 seconds"


def reading_log(spark: SparkSession, folder: str, time: str = "ts") -> ClockedLog:
    """Readings in order of arrival; the clock follows ``time``."""
    return ClockedLog(spark, folder, SCHEMAS["sensor_readings"], "proc_ts", "1 second", time)


def _whole(rows: Iterator[pd.DataFrame]) -> pd.DataFrame:
    return pd.concat(list(rows), ignore_index=True)


# --- corrections by late readings -----------------------------------------------------


class CorrectedCounts(StatefulProcessor):
    """Counts of the windows of many sensors, reported when a window closes
    and again for each late row, until its time for corrections is over.

    Rows are (sensor_id, end_us, on_time, clock_us), where the rows not on
    time are corrections.  The highest clock among a group's new rows tells how
    far the stream has got, so windows that have closed by then are reported
    without being stored.  The others of a group are kept together and have one
    timer, for the one that is due next.
    """

    def __init__(self, delay_us: int, lateness_us: int):
        self.delay, self.lateness = delay_us, lateness_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        # JSON [[sensor, end, rows, firings], ...] and when the first of them is due.
        self.state = handle.getValueState("windows", "windows string, due_us long")

    def _advance(self, now_us: int, new: pd.DataFrame | None = None) -> Iterator[pd.DataFrame]:
        stored, before = self.state.get() if self.state.exists() else ("[]", None)
        windows, out = {(sensor, end): (count, firings) for sensor, end, count, firings in json.loads(stored)}, []
        for sensor, end, on_time, late in () if new is None else zip(*[new[c].tolist() for c in new.columns]):
            count, firings = windows.get((sensor, end), (0, 0))
            count += on_time
            # A correction shows that the window has closed.
            if late and count and not firings:
                firings = 1
                out.append((sensor, end, firings, count))
            out += [(sensor, end, firings + n, count + n) for n in range(1, late + 1)]
            windows[sensor, end] = (count + late, firings + late)
        kept, due = [], None
        for (sensor, end), (count, firings) in windows.items():
            if not firings and end + self.delay <= now_us:
                firings = 1
                out.append((sensor, end, firings, count))
            next_us = end + self.delay + (self.lateness if firings else 0)
            if next_us > now_us:
                kept.append((sensor, end, count, firings))
                due = next_us if due is None else min(due, next_us)
        set_timer(self.handle, before, due)
        if kept:
            self.state.update((json.dumps(kept), due))
        else:
            self.state.clear()
        if out:
            yield pd.DataFrame(out, columns=["sensor_id", "end_us", "firing_no", "row_count"])

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        window, parts, now_us = ["sensor_id", "end_us"], [], timerValues.getCurrentWatermarkInMs() * 1000
        for pdf in rows:
            parts.append(pdf.assign(late=~pdf["on_time"]).groupby(window, as_index=False)[["on_time", "late"]].sum())
            now_us = max(now_us, int(pdf["clock_us"].max()))
        new = pd.concat(parts).groupby(window, as_index=False)[["on_time", "late"]].sum()
        yield from self._advance(now_us, new)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield from self._advance(timerValues.getCurrentWatermarkInMs() * 1000)

    def close(self) -> None:
        pass


def _classified(readings: DataFrame, size: str, delay: str, lateness: str) -> DataFrame:
    return classify_windows(readings, "ts", size, delay, lateness)


@stateful
def start_corrected_counts(
    readings: DataFrame, table: BatchLog, checkpoint: str, size: str = FIVE_SECONDS, delay: str = FIVE_SECONDS, lateness: str = FIVE_SECONDS
) -> StreamingQuery:
    """Upsert window counts per sensor into ``table``: once when event time
    passes the window's end by ``delay``, then for each reading that comes up
    to ``lateness`` later.  Readings must come from a stamped log."""
    rows = _classified(readings, size, delay, lateness).where("status != 'dropped'")
    rows = rows.select(
        "sensor_id", F.unix_micros("window_end").alias("end_us"), (F.col("status") == "on_time").alias("on_time"), F.unix_micros("clock").alias("clock_us")
    )
    fired = in_groups(rows, "sensor_id", "end_us").transformWithStateInPandas(
        CorrectedCounts(micros(delay), micros(lateness)), "sensor_id string, end_us long, firing_no int, row_count long", "append", "EventTime"
    )
    fired = fired.select(
        "sensor_id", F.timestamp_micros(F.col("end_us") - micros(size)).alias("window_start"), F.timestamp_micros("end_us").alias("window_end"), "firing_no", "row_count"
    )
    return fired.writeStream.foreachBatch(table.write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def correct_counts(log: ClockedLog, folder: str) -> BatchLog:
    """Bring the table of window counts and the side table of dropped
    readings, both under ``folder``, up to date with the log."""
    table = BatchLog(log.spark, f"{folder}/counts", ["sensor_id", "window_start"], ["firing_no"])
    run_until_drained(start_corrected_counts(log.stream(), table, f"{folder}/checkpoint-counts"))
    dropped = _classified(log.stream(), FIVE_SECONDS, FIVE_SECONDS, FIVE_SECONDS).where("status = 'dropped'")
    dropped = dropped.select(SCHEMAS["sensor_readings"].names)
    run_until_drained(start_append(dropped, f"{folder}/dropped", f"{folder}/checkpoint-dropped"))
    return table


def _corrected(spark: SparkSession, base: str, folder: str) -> BatchLog:
    log = reading_log(spark, f"{folder}/readings")
    log.take_all(not_null(table_stream(spark, base, "sensor_readings"), "sensor_id", "ts")).end()
    return correct_counts(log, folder)


def late_corrections_upsert(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Reading counts per sensor and five seconds as the stream leaves them,
    late readings included; ``folder/dropped`` gets those that came too late."""
    table = _corrected(spark, base, folder or work_dir(spark, "corrected-counts"))
    return table.latest().select("sensor_id", "window_start", "window_end", "row_count", F.col("firing_no").alias("firings"))


def allowed_lateness_stream(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Every report of those counts, first results and corrections."""
    return _corrected(spark, base, folder or work_dir(spark, "late-firings")).history().drop("batch")


# --- early counts ------------------------------------------------------------------------


class EarlyCounts(StatefulProcessor):
    """Running counts of a key's windows, reported at every tick up to the
    window's end.  Rows are (end_us, tick_us), the first tick they count for.

    The open windows of a key are kept together and have one timer, for the
    tick that is due next, so a step costs the same however many are due.
    """

    def __init__(self, every_us: int):
        self.every = every_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        # End of each open window -> [next tick, rows so far, {tick: rows that count from it on}], as JSON.
        self.state = handle.getValueState("windows", "windows string")

    def _load(self) -> dict[str, list]:
        return json.loads(self.state.get()[0]) if self.state.exists() else {}

    def _keep(self, windows: dict[str, list]) -> None:
        if windows:
            self.state.update((json.dumps(windows),))
            self.handle.registerTimer(min(due for due, *_ in windows.values()) // 1000)
        else:
            self.state.clear()

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        windows = self._load()
        for (end, tick), n in _whole(rows).groupby(["end_us", "tick_us"]).size().items():
            fresh = windows.setdefault(str(end), [int(tick), 0, {}])[2]
            fresh[str(tick)] = fresh.get(str(tick), 0) + int(n)
        self._keep(windows)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        now, windows, out = timerValues.getCurrentWatermarkInMs() * 1000, self._load(), []
        for end, (tick, total, fresh) in list(windows.items()):
            while tick <= min(now, int(end)):
                total += fresh.pop(str(tick), 0)
                out.append((key[0], int(end), tick, total))
                tick += self.every
            if tick > int(end):
                del windows[end]
            else:
                windows[end] = [tick, total, fresh]
        self._keep(windows)
        if out:
            yield pd.DataFrame(out, columns=["sensor_id", "end_us", "tick_us", "row_count"])

    def close(self) -> None:
        pass


@stateful
def start_early_counts(readings: DataFrame, path: str, checkpoint: str, size: str = FIVE_SECONDS, every: str = "1 second") -> StreamingQuery:
    """Append each sensor's window counts at every tick of event time.

    A reading counts from the first tick that event time had not reached when
    it came; one whose window had ended is left out.  ``size`` must be a
    multiple of ``every``, and readings must come from a stamped log.
    """
    next_tick = F.greatest(bucket_of("ts", every), bucket_of(MAX_SEEN, every)) + 1
    rows = readings.select("sensor_id", ((bucket_of("ts", size) + 1) * micros(size)).alias("end_us"), (next_tick * micros(every)).alias("tick_us"))
    counted = rows.where("tick_us <= end_us").groupBy("sensor_id").transformWithStateInPandas(
        EarlyCounts(micros(every)), "sensor_id string, end_us long, tick_us long, row_count long", "append", "EventTime"
    )
    out = counted.select(
        "sensor_id", F.timestamp_micros(F.col("end_us") - micros(size)).alias("window_start"),
        F.timestamp_micros("tick_us").alias("tick"), "row_count", (F.col("tick_us") == F.col("end_us")).alias("is_final"),
    )
    return start_append(out, path, checkpoint)


def early_firing_count_stream(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Reading counts per sensor and five seconds, each reported at every
    whole second while its window is open and finally at its end."""
    out = folder or work_dir(spark, "early-counts")
    log = reading_log(spark, f"{out}/readings")
    log.take_all(not_null(table_stream(spark, base, "sensor_readings"), "sensor_id", "ts")).end()
    run_until_drained(start_early_counts(log.stream(), f"{out}/counts", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/counts")


# --- whole windows for a user function ---------------------------------------------------


def start_window_apply(
    readings: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str, path: str, checkpoint: str, size: str = FIVE_SECONDS
) -> StreamingQuery:
    """Call ``fn`` once with all temperatures of each sensor and window.

    Windows follow the stream's clock and are handed over when it has passed
    their end.  ``fn`` gets frames of one or more whole windows with the
    columns sensor_id, window_start, window_end and temperature.
    """
    windows = readings.groupBy("sensor_id", F.window("clock", size).alias("w")).agg(F.collect_list("temperature").alias("temperature"))
    whole = windows.select("sensor_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "temperature")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield fn(batch.explode("temperature", ignore_index=True).astype({"temperature": "float64"}))

    return start_append(whole.mapInPandas(run, schema), path, checkpoint)


def window_apply_stream(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Count and mean temperature per sensor and five seconds of the arrival
    clock, by a user function that sees each window once and whole."""
    out = folder or work_dir(spark, "window-apply")
    log = reading_log(spark, f"{out}/readings", "proc_ts")
    log.take_all(not_null(table_stream(spark, base, "sensor_readings"), "sensor_id", "temperature")).end()
    schema = "sensor_id string, window_start timestamp, window_end timestamp, reading_count bigint, avg_temperature double"
    run_until_drained(start_window_apply(log.stream(), window_means, schema, f"{out}/windows", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/windows")
