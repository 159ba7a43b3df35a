"""Reading message topics.

``topic_stream`` subscribes to a Kafka topic with Spark's Kafka source,
starting at the latest offsets when the consumer group has none, and
``decode_messages`` turns Kafka's binary columns into text.  The Kafka
connector must be on the classpath; :func:`decode_messages` works on any
DataFrame with Kafka's column layout, such as one read back from files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def topic_stream(
    spark: SparkSession,
    brokers: str,
    topic: str,
    group: str,
    starting_offsets: str = "latest",
) -> DataFrame:
    """Stream the records of ``topic`` as Kafka rows (key, value, topic,
    partition, offset, timestamp)."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topic)
        .option("kafka.group.id", group)
        .option("startingOffsets", starting_offsets)
        .load()
    )


def decode_messages(kafka_rows: DataFrame) -> DataFrame:
    """Kafka rows as text: ``topic, msg_key, value, ts`` (UTF-8 decoding)."""
    return kafka_rows.select(
        "topic",
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("ts"),
    )
