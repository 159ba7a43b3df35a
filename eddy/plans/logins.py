"""Login jobs over ``login_events``: repeated-failure alerts and a report of
accounts that may have been taken over."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.asof import following_within
from eddy.functions.columns import micros
from eddy.operators import patterns
from eddy.operators.joins import interval_join
from eddy.plans.orders import order_events, receipts
from eddy.sources.tables import not_null, read_table, records


def logins(spark: SparkSession, base: str) -> DataFrame:
    """Login records with user and time set, one per seq."""
    return records(not_null(read_table(spark, base, "login_events"), "user_id", "ts"))


def failure_alerts(df: DataFrame, n: int = 3, within: str = "5 seconds") -> DataFrame:
    """``n`` adjacent rows of a user, all failures (``event_type`` exactly
    ``'fail'``), spanning less than ``within``.  Filter the input to
    failures first to let other events come between them."""
    m = patterns.repeated_events(
        df, "user_id", "ts", "seq", F.col("event_type") == "fail", n, within, ["ip"]
    )
    return m.select(
        "user_id",
        F.col("step1.seq").alias("first_seq"),
        F.col("step2.seq").alias("second_seq"),
        F.col("step3.seq").alias("third_seq"),
        F.col("step1.ip").alias("ip1"),
        F.col("step2.ip").alias("ip2"),
        F.col("step3.ip").alias("ip3"),
        F.col("step1.ts").alias("first_ts"),
        F.col(f"step{n}.ts").alias("last_ts"),
    )


def consecutive_failures(spark: SparkSession, base: str) -> DataFrame:
    """Three adjacent failed logins of a user within 5 s, nothing between."""
    return failure_alerts(logins(spark, base))


def repeated_failures(spark: SparkSession, base: str) -> DataFrame:
    """Three failed logins of a user within 5 s, other events allowed between."""
    return failure_alerts(logins(spark, base).where(F.col("event_type") == "fail"))


def breaches(df: DataFrame, within: str = "5 seconds") -> DataFrame:
    """Logins that succeed right after three failures of the user, all four
    adjacent and spanning less than ``within``."""
    rows = following_within(df, ["user_id"], "ts", "seq", micros(within), 3, ["seq", "ts", "event_type", "ip"])
    kinds = F.array("event_type", *[f"next{k}.event_type" for k in (1, 2, 3)])
    span = F.unix_micros("next3.ts") - F.unix_micros("ts")
    found = rows.where((kinds == F.array(*map(F.lit, ["fail", "fail", "fail", "success"]))) & (span < micros(within)))
    return found.select("user_id", F.col("next3.seq").alias("breach_seq"), F.col("next3.ts").alias("breach_ts"), F.col("next3.ip").alias("ip"))


def account_takeover_report(spark: SparkSession, base: str) -> DataFrame:
    """Every breach with the orders that its user created in the next twenty
    minutes and the money received for them, for the fraud desk."""
    found = breaches(logins(spark, base))
    creates = order_events(spark, base).where("event_type = 'create'").select("user_id", "order_id", F.col("ts").alias("create_ts"))
    risky = interval_join(found.drop("ip"), creates, ["user_id"], "breach_ts", "create_ts", 0, "20 minutes")
    received = receipts(spark, base).groupBy("order_id").agg(F.sum("amount_cents").alias("cents"))
    risky = risky.select("breach_seq", "order_id").distinct().join(received, "order_id", "left")
    totals = risky.groupBy("breach_seq").agg(F.count("*").alias("order_count"), F.sum("cents").alias("received_cents"))
    none = {"order_count": 0, "received_cents": 0}
    return found.join(totals, "breach_seq", "left").fillna(none).select("user_id", "breach_seq", "breach_ts", "ip", *none)
