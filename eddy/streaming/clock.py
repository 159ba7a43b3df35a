"""Streams whose records know how far event time had got when they arrived.

Spark's own watermark moves between micro-batches, so which records count as
late depends on how the input was cut into batches.  Here each record is
stamped once, on its way into a log, with the highest event time among all
records that arrived before it.  Jobs read the log as a stream and decide by
that stamp, record by record; their results are the same however the input
was batched or how often the job was stopped.

The column ``clock`` is the event time that the stream had reached with the
record.  It never falls, so a watermark on it drops nothing, and timers set
in event time fire as soon as any record of the stream passes them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType, TimestampType

from eddy.functions.columns import micros
from eddy.operators.lateness import MAX_SEEN, with_max_seen
from eddy.streaming.runner import folder_exists, run_until_drained

#: Records of so many consecutive ``seq`` values share a folder of the log.
SEQ_RANGE = 1_000_000
#: If a log begins with more folders than this, they cover several ranges each,
#: as long as they hold no more than so many records.
FOLDERS = 24
FOLDER_ROWS = 1_000_000
#: Clock of the row that ends a bounded input.
END = "2200-01-01 00:00:00"


class ClockedLog:
    """The stamped records of one stream under ``folder``.

    ``arrival`` is the column that orders them, ``seq`` or an arrival time;
    ``bucket`` is the stretch of it that one task orders at a time.  ``time``
    is the column that the clock follows; records without it are left out.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType, arrival: str = "seq", bucket: str | int = 10_000, time: str = "ts"
    ):
        self.spark, self.folder, self.arrival, self.bucket, self.time = spark, folder.rstrip("/"), arrival, bucket, time
        self.schema = StructType(list(schema.fields)).add(MAX_SEEN, TimestampType()).add("clock", TimestampType())
        self.records = f"{self.folder}/records"

    def _publish(self, rows: DataFrame, batch: int) -> None:
        """Make a batch visible as a whole: readers find its folder complete
        or not at all."""
        staged = f"{self.folder}/staged/batch={batch}"
        # One task writes a whole range, so there is one file for each.
        rows.repartition("seq_range").write.mode("overwrite").partitionBy("seq_range").parquet(staged)
        path = self.spark._jvm.org.apache.hadoop.fs.Path
        files = path(staged).getFileSystem(self.spark._jsc.hadoopConfiguration())
        files.mkdirs(path(self.records))
        if not files.rename(path(staged), path(f"{self.records}/batch={batch}")):
            raise OSError(f"could not publish {staged}")

    def _reached(self, batch: int) -> tuple[int | None, int]:
        """Highest event time, in microseconds, up to and including a batch,
        and the ``seq`` values that a folder covers."""
        reached, width = self.spark.read.schema("reached bigint, width bigint").parquet(f"{self.folder}/reached/batch={batch}").first()
        return reached, width or SEQ_RANGE

    def _width(self, first: DataFrame) -> int:
        """``seq`` values for a folder, so that sparse ones don't make many small files."""
        n, ranges = first.agg(F.count("*"), F.countDistinct(F.floor(F.col("seq") / SEQ_RANGE))).first()
        return SEQ_RANGE * max(1, min(ranges // FOLDERS, FOLDER_ROWS * ranges // max(n, 1)))

    def write(self, batch: DataFrame, number: int) -> None:
        """Stamp the new records of a micro-batch.  A batch that is repeated
        after a failure is left as it was published."""
        if folder_exists(self.spark, f"{self.records}/batch={number}"):
            return
        kept = batch.where(F.col(self.time).isNotNull()).dropDuplicates(["seq"]).persist()
        highest, width = self._reached(number - 1) if number else (None, self._width(kept))
        rows = kept.withColumn("seq_range", F.floor(F.col("seq") / width))
        new = rows
        if number and folder_exists(self.spark, self.records):
            touched = [r.seq_range for r in rows.select("seq_range").distinct().collect()]
            old = self.spark.read.schema("seq bigint, seq_range bigint").parquet(self.records).where(F.col("seq_range").isin(touched))
            new = rows.join(old.select("seq"), "seq", "left_anti")
        before = F.lit(highest).cast("bigint")
        stamped = with_max_seen(new, self.arrival, self.time, bucket_width=self.bucket, unique_arrival=self.arrival == "seq")
        stamped = stamped.withColumn(MAX_SEEN, F.greatest(MAX_SEEN, F.timestamp_micros(before)))
        stamped = stamped.withColumn("clock", F.greatest(MAX_SEEN, self.time))
        reached = rows.agg(F.greatest(F.max(F.unix_micros(self.time)), before).alias("reached"), F.lit(width).cast("bigint").alias("width"))
        reached.write.mode("overwrite").parquet(f"{self.folder}/reached/batch={number}")
        self._publish(stamped.select(*self.schema.names, "seq_range"), number)
        kept.unpersist()

    def start(self, stream: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        """Take in a stream; run again with the same folder, it resumes."""
        writer = stream.writeStream.foreachBatch(self.write).option("checkpointLocation", f"{self.folder}/checkpoint")
        return writer.trigger(**(trigger or {"availableNow": True})).start()

    def take_all(self, stream: DataFrame) -> ClockedLog:
        """Take in what the stream has now."""
        run_until_drained(self.start(stream))
        return self

    def end(self) -> None:
        """Close a bounded input: its clock passes every pending timer."""
        if folder_exists(self.spark, f"{self.records}/batch=-1"):
            return
        last = self.spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema])
        self._publish(last.withColumn("clock", F.to_timestamp(F.lit(END))).withColumn("seq_range", F.lit(-1)), -1)

    def _read(self) -> DataFrame:
        return self.spark.readStream.schema(self.schema).parquet(self.records)

    def stream(self, delay: str | int = 0) -> DataFrame:
        """The records with a watermark ``delay`` behind their clock."""
        # One millisecond keeps records that arrive while the clock stands still.
        rows = self._read().withWatermark("clock", f"{micros(delay) // 1000 + 1} milliseconds")
        # The watermark needs the row that ends the input.  Spark would move later
        # filters in front of it, but moves none past a condition on chance.
        return rows.where((F.col("clock") < F.lit(END).cast("timestamp")) & ~F.isnan(F.rand(0)))

    def _too_late(self, delay: str | int) -> Column:
        behind = F.unix_micros(F.col(MAX_SEEN)) - F.unix_micros(self.time)
        return F.coalesce(behind > micros(delay) + 1000, F.lit(False))

    def ordered(self, delay: str | int) -> DataFrame:
        """The records for jobs that take them in order of their own time:
        those that came no more than ``delay`` (and one millisecond) behind
        the highest time before them.  None of them lies before the watermark
        that records up to its arrival have set."""
        return self.stream(micros(delay) + 2000).where(~self._too_late(delay))

    def on_time(self, delay: str | int) -> DataFrame:
        """The same records with a watermark on their own time that drops
        none of them."""
        return self._read().where(~self._too_late(delay)).withWatermark(self.time, f"{micros(delay) // 1000 + 1000} milliseconds")

    def late(self, delay: str | int) -> DataFrame:
        """The other records, unchanged."""
        return self._read().where(self._too_late(delay)).drop(MAX_SEEN, "clock")
