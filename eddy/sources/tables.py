"""Loaders for the event tables.

Every table is one Parquet dataset named ``<name>.parquet`` under a base
folder.  Schemas are fixed here, never inferred, so a job fails loudly when
an upstream producer changes a column.

Event logs may deliver a record twice: the copies share ``seq`` and every
other column.  :func:`records` collapses them, which costs one shuffle on
``seq`` (uniformly spread, so it is skew-free).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

USER_BEHAVIOR = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("behavior", T.StringType()),
        T.StructField("ts", T.TimestampType()),
    ]
)

BEHAVIOR_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

SENSOR_READINGS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("proc_ts", T.TimestampType()),
    ]
)

SMOKE_LEVELS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("level", T.StringType()),
        T.StructField("ts", T.TimestampType()),
    ]
)

SWITCH_COMMANDS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("duration_ms", T.LongType()),
        T.StructField("ts", T.TimestampType()),
    ]
)

LOGIN_EVENTS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("ip", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("ts", T.TimestampType()),
    ]
)

ORDER_EVENTS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("tx_id", T.StringType()),
        T.StructField("ts", T.TimestampType()),
    ]
)

PAYMENT_RECEIPTS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("tx_id", T.StringType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("channel", T.StringType()),
        T.StructField("amount_cents", T.LongType()),
        T.StructField("ts", T.TimestampType()),
    ]
)

TOPIC_RECORDS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("ts", T.TimestampType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "user_behavior": USER_BEHAVIOR,
    "behavior_lines": BEHAVIOR_LINES,
    "sensor_readings": SENSOR_READINGS,
    "smoke_levels": SMOKE_LEVELS,
    "switch_commands": SWITCH_COMMANDS,
    "login_events": LOGIN_EVENTS,
    "order_events": ORDER_EVENTS,
    "payment_receipts": PAYMENT_RECEIPTS,
    "topic_records": TOPIC_RECORDS,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one event table with its fixed schema."""
    schema = SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(base, name))
    return df.select(*schema.fieldNames())


def records(df: DataFrame, key: str = "seq") -> DataFrame:
    """Collapse repeated deliveries: rows equal in ``key`` are one record."""
    return df.dropDuplicates([key])


def not_null(df: DataFrame, *cols: str) -> DataFrame:
    """Drop rows with a null in any of ``cols`` (a pushed-down scan filter)."""
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df if cond is None else df.where(cond)
