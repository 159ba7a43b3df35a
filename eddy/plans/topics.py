"""Jobs over the message log ``topic_records``: chat word counts and
'key time' sensor lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.columns import space_words
from eddy.functions.prefix import Running, running_aggregate
from eddy.operators import lateness, windows
from eddy.sources.landing import parse_key_time_lines
from eddy.sources.tables import read_table

CHAT = "chat-lines"
SENSOR_LINES = "sensor-lines"
# Records per bucket when splitting a word's history by log position.
SEQ_BUCKET = 10_000


def topic(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, "topic_records").where(F.col("topic") == F.lit(name))


def count_words(lines: DataFrame, text: str = "value") -> DataFrame:
    """Occurrences per word (split at single spaces, case kept)."""
    words = lines.select(F.explode(space_words(text)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count(spark: SparkSession, base: str) -> DataFrame:
    """Word counts over the chat topic."""
    return count_words(topic(spark, base, CHAT))


def word_count_rolling(spark: SparkSession, base: str) -> DataFrame:
    """Each word occurrence with the word's count so far, in (seq, position) order."""
    chat = topic(spark, base, CHAT)
    occ = chat.select("seq", F.posexplode(space_words("value")).alias("_pos", "word")).withColumn(
        "position", (F.col("_pos") + 1).cast("int")
    )
    bucket = F.floor(F.col("seq") / F.lit(SEQ_BUCKET)).cast("long")
    out = running_aggregate(occ, ["word"], ["seq", "position"], bucket, [Running("count_so_far", "count", F.lit(1))])
    return out.select("seq", "position", "word", F.col("count_so_far").cast("long").alias("count_so_far"))


def sensor_lines(spark: SparkSession, base: str, unit: str = "s") -> tuple[DataFrame, DataFrame]:
    """(parsed, malformed) records of the sensor-lines topic."""
    return parse_key_time_lines(topic(spark, base, SENSOR_LINES), unit)


def keyed_lines_window_count(spark: SparkSession, base: str) -> DataFrame:
    """Per-key counts in 5 s event-time windows with 5 s of disorder, the
    watermark advancing with the highest time among earlier log records."""
    parsed, _ = sensor_lines(spark, base)
    with_m = lateness.with_max_seen(parsed, "seq", "ts", bucket_width=SEQ_BUCKET, unique_arrival=True)
    start_end = lateness.classify_windows(with_m, "ts", "5 seconds", "5 seconds", 0)
    kept = start_end.where(F.col("status") == "on_time")
    return windows.tumbling(kept, ["sensor_id"], "ts", "5 seconds", [F.count(F.lit(1)).alias("line_count")])


def chat_messages(spark: SparkSession, base: str) -> DataFrame:
    """Chat values as message payloads: no key, text unchanged."""
    return topic(spark, base, CHAT).select(F.lit(None).cast("string").alias("msg_key"), "value")
