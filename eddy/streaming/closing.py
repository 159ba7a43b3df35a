"""Window counts on a stream with a per-record watermark, emitted once per
window when it closes.

Spark's own watermark advances only between micro-batches.  These jobs
apply the rule per record instead: a record counts in a window ending at
``E`` only while the highest event time among earlier records is below
``E``.  Each micro-batch (``foreachBatch``):

1. drops copies of records already seen (an anti-join against the log of
   seen ``seq`` values, read only for the ``seq`` buckets of the batch);
2. computes, for every record, the highest earlier event time: the maximum
   carried from earlier batches combined with a prefix maximum inside the
   batch (:func:`eddy.functions.prefix.prior_max`);
3. appends the batch's partial counts per window to a log;
4. emits the windows that closed during the batch, from the partial counts
   of all batches.

Every write goes to a folder named by the batch id and is overwritten when
Spark replays the batch, so a restart emits no window twice.
:meth:`WindowCloser.flush` emits the windows still open when the input ends.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.columns import micros
from eddy.functions.prefix import prior_max
from eddy.streaming.runner import folder_exists

SEQ_BUCKET = 1_000_000


class WindowCloser:
    """State and emission of one closing-window job.

    ``contribute(records)`` turns the batch's records (with column ``_m``,
    the highest earlier event time in microseconds) into partial rows keyed
    by ``window_end`` (a timestamp); ``finish(partials)`` turns the partial
    rows of a set of closed windows into output rows.  A window closes when
    the highest event time seen reaches ``window_end + close_delay``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        order: str,
        contribute: Callable[[DataFrame], DataFrame],
        finish: Callable[[DataFrame], DataFrame],
        close_delay: str | int = 0,
        order_bucket: Callable[[str], F.Column] | None = None,
        side: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.spark, self.folder, self.order = spark, folder.rstrip("/"), order
        self.contribute, self.finish, self.side = contribute, finish, side
        self.delay = micros(close_delay)
        self.order_bucket = order_bucket

    def _log(self, name: str, below: int | None = None) -> DataFrame | None:
        if not folder_exists(self.spark, f"{self.folder}/{name}"):
            return None
        df = self.spark.read.option("basePath", f"{self.folder}/{name}").parquet(f"{self.folder}/{name}/batch=*")
        return df if below is None else df.where(F.col("batch") < below)

    def _carried_max(self, batch_id: int) -> int | None:
        before = f"{self.folder}/max/batch={batch_id - 1}"
        return self.spark.read.parquet(before).first()[0] if folder_exists(self.spark, before) else None

    def process(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("ts").isNotNull()).dropDuplicates(["seq"])
        rows = rows.withColumn("_seq_bucket", F.floor(F.col("seq") / SEQ_BUCKET).cast("long"))
        if folder_exists(self.spark, f"{self.folder}/seen"):
            touched = [r[0] for r in rows.select("_seq_bucket").distinct().collect()]
            seen = self.spark.read.schema("seq bigint, batch bigint, _seq_bucket bigint").parquet(f"{self.folder}/seen")
            seen = seen.where((F.col("batch") < batch_id) & F.col("_seq_bucket").isin(touched))
            rows = rows.join(seen.select("seq", "_seq_bucket"), on=["_seq_bucket", "seq"], how="left_anti")
        rows = rows.persist()
        carried = self._carried_max(batch_id)
        bucket = self.order_bucket(self.order) if self.order_bucket else F.floor(F.col(self.order) / SEQ_BUCKET).cast("long")
        unique = self.order == "seq"
        with_m = prior_max(rows, self.order, F.unix_micros("ts"), "_prior", bucket, unique_order=unique)
        m = F.col("_prior") if carried is None else F.greatest(F.col("_prior"), F.lit(carried))
        records = with_m.withColumn("_m", m)
        # One task writes a whole bucket, so there is one file for each.
        seen = rows.select("seq", "_seq_bucket").repartition("_seq_bucket")
        seen.write.mode("overwrite").partitionBy("_seq_bucket").parquet(f"{self.folder}/seen/batch={batch_id}")
        self.contribute(records).write.mode("overwrite").parquet(f"{self.folder}/partials/batch={batch_id}")
        if self.side is not None:
            self.side(records).write.mode("overwrite").parquet(f"{self.folder}/side/batch={batch_id}")
        batch_max = rows.agg(F.max(F.unix_micros("ts"))).first()[0]
        known = [x for x in (carried, batch_max) if x is not None]
        new_max = max(known) if known else None
        self.spark.createDataFrame([(new_max,)], "max_us long").write.mode("overwrite").parquet(
            f"{self.folder}/max/batch={batch_id}"
        )
        rows.unpersist()
        if new_max is not None:
            self._emit(batch_id, carried, new_max)

    def _emit(self, batch_id: int, low: int | None, high: int | None) -> None:
        partials = self._log("partials", batch_id + 1)
        if partials is None:
            return
        # Conditions on the column itself let the scan skip parts whose windows are long closed.
        cond = F.lit(True) if high is None else F.col("window_end") <= F.timestamp_micros(F.lit(high - self.delay))
        if low is not None:
            cond = cond & (F.col("window_end") > F.timestamp_micros(F.lit(low - self.delay)))
        closing = partials.where(cond).drop("batch")
        self.finish(closing).write.mode("overwrite").parquet(f"{self.folder}/out/batch={batch_id}")

    def flush(self) -> None:
        """Emit the windows still open at the end of the input."""
        log = self._log("max")
        final = None if log is None else log.agg(F.max("max_us")).first()[0]
        partials = self._log("partials")
        if partials is None:
            return
        close = F.unix_micros("window_end") + F.lit(self.delay)
        still_open = partials if final is None else partials.where(close > F.lit(final))
        self.finish(still_open.drop("batch")).write.mode("overwrite").parquet(f"{self.folder}/flushed")

    def output(self) -> DataFrame:
        """Every emitted row: windows closed by the stream, then those flushed."""
        flushed = self.spark.read.parquet(f"{self.folder}/flushed")
        emitted = self._log("out")
        return flushed if emitted is None else emitted.drop("batch").unionByName(flushed)

    def side_output(self) -> DataFrame | None:
        log = self._log("side")
        return None if log is None else log.drop("batch")
