"""Cross-log jobs: one stream of all user activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators.transforms import union_all
from eddy.sources.tables import read_table


def union_streams(spark: SparkSession, base: str) -> DataFrame:
    """Logins, order events and clickstream rows as one activity stream
    ``(source, seq, user_id, event_type, ts)``, duplicates kept."""
    logins = read_table(spark, base, "login_events").select(
        F.lit("login").alias("source"), "seq", "user_id", "event_type", "ts"
    )
    orders = read_table(spark, base, "order_events").select(
        F.lit("order").alias("source"), "seq", "user_id", "event_type", "ts"
    )
    clicks = read_table(spark, base, "user_behavior").select(
        F.lit("behavior").alias("source"), "seq", "user_id", F.col("behavior").alias("event_type"), "ts"
    )
    return union_all([logins, orders, clicks])
