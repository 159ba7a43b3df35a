"""Order and payment jobs over ``order_events`` and ``payment_receipts``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.functions.columns import bucket_of, window_bounds
from eddy.functions.prefix import Running, running_aggregate
from eddy.operators import joins, patterns, timers
from eddy.sources.tables import read_table, records

# Width of the time buckets that split a channel's history for running sums.
HISTORY_BUCKET = "1 minute"


def order_events(spark: SparkSession, base: str) -> DataFrame:
    return records(read_table(spark, base, "order_events"))


def receipts(spark: SparkSession, base: str) -> DataFrame:
    return records(read_table(spark, base, "payment_receipts"))


def payments(spark: SparkSession, base: str) -> DataFrame:
    """Order-side payments: ``pay`` events that carry a transaction id."""
    oe = order_events(spark, base)
    return oe.where((F.col("event_type") == "pay") & F.col("tx_id").isNotNull())


# --- sums per channel ------------------------------------------------------------


def rolling_sum(spark: SparkSession, base: str) -> DataFrame:
    """Running total of amounts per channel, with the channel's first tx id."""
    r = receipts(spark, base)
    out = running_aggregate(
        r,
        ["channel"],
        ["ts", "seq"],
        bucket_of("ts", HISTORY_BUCKET),
        [Running("total_cents", "sum", "amount_cents"), Running("first_tx_id", "first", "tx_id")],
    )
    return out.select("seq", "channel", F.col("total_cents").cast("long").alias("total_cents"), "first_tx_id")


def salted_totals(df: DataFrame, key: str, value: str, salts: int = 4) -> DataFrame:
    """Total of ``value`` per ``key``, each key first split over ``salts``
    sub-keys.  The salt hashes ``seq``, so it is stable under task retries
    and the result does not depend on it."""
    salt = F.pmod(F.xxhash64("seq"), F.lit(salts))
    partial = df.groupBy(key, salt.alias("salt")).agg(F.sum(value).alias("_part"))
    return partial.groupBy(key).agg(F.sum("_part").cast("long").alias("total_cents"))


def salted_sum(spark: SparkSession, base: str, salts: int = 4) -> DataFrame:
    """Skew-safe total of receipt amounts per channel."""
    r = receipts(spark, base).select("seq", "channel", "amount_cents")
    return salted_totals(r, "channel", "amount_cents", salts)


def salted_periodic_reports(
    df: DataFrame, salts: int = 4, delay: str = "10 seconds", spread: Column | None = None
) -> DataFrame:
    """Per (channel, salt): the cumulative amount reported ``delay`` after the
    record that armed the salt's timer.  Output: channel, salt,
    ``report_ts``, ``total``.  The salt is ``spread`` (a hash of ``seq``
    unless given) modulo ``salts``."""
    spread = F.xxhash64("seq") if spread is None else spread
    salted = df.withColumn("salt", F.pmod(spread, F.lit(salts)).cast("int"))
    return timers.periodic_reports(
        salted, ["channel", "salt"], "ts", delay, value="amount_cents"
    ).select("channel", "salt", "report_ts", "total")


def channel_totals_from_reports(reports: DataFrame) -> DataFrame:
    """Channel total: the sum of each salt's latest report."""
    latest = reports.groupBy("channel", "salt").agg(F.max_by("total", "report_ts").alias("_latest"))
    return latest.groupBy("channel").agg(F.sum("_latest").cast("long").alias("total_cents"))


def salted_periodic_sum(spark: SparkSession, base: str, salts: int = 4) -> DataFrame:
    """Final channel totals of the periodic salted sums, all timers fired."""
    r = receipts(spark, base).select("seq", "channel", "amount_cents", "ts")
    return channel_totals_from_reports(salted_periodic_reports(r, salts))


def salted_periodic_sum_reports(spark: SparkSession, base: str, run: int = 100) -> DataFrame:
    """Every report behind the periodic channel totals, with runs of ``run``
    consecutive receipts dealt to the salts in turn."""
    r = receipts(spark, base).select("seq", "channel", "amount_cents", "ts")
    reports = salted_periodic_reports(r, spread=F.floor(F.col("seq") / run))
    return reports.withColumnRenamed("total", "cumulative_cents")


# --- joins -------------------------------------------------------------------------


def order_payment_join(spark: SparkSession, base: str) -> DataFrame:
    """Order creations paired with receipts for the order 0 to 20 minutes later."""
    creates = order_events(spark, base).where(F.col("event_type") == "create").select(
        "order_id", F.col("seq").alias("create_seq"), F.col("ts").alias("create_ts")
    )
    rec = receipts(spark, base).select(
        "order_id", F.col("seq").alias("receipt_seq"), "tx_id", F.col("ts").alias("receipt_ts")
    )
    pairs = joins.interval_join(creates, rec, ["order_id"], "create_ts", "receipt_ts", 0, "20 minutes")
    return pairs.select("order_id", "create_seq", "create_ts", "receipt_seq", "tx_id", "receipt_ts")


def window_join(spark: SparkSession, base: str) -> DataFrame:
    """Payments and receipts of one transaction in the same 5 s window."""
    pays = payments(spark, base).select("tx_id", F.col("seq").alias("pay_seq"), F.col("ts").alias("pay_ts"))
    rec = receipts(spark, base).select("tx_id", F.col("seq").alias("receipt_seq"), F.col("ts").alias("receipt_ts"))
    pairs = joins.window_join(pays, rec, ["tx_id"], "pay_ts", "receipt_ts", "5 seconds")
    return pairs.select("tx_id", "window_start", "window_end", "pay_seq", "receipt_seq")


# --- timeouts and reconciliation ------------------------------------------------------


def order_timeout_pattern(spark: SparkSession, base: str) -> DataFrame:
    """Creations directly followed by a payment within 5 s ('paid'), and
    creations with nothing following in time ('timeout')."""
    oe = order_events(spark, base)
    out = patterns.create_then_pay(oe, "order_id", "ts", "seq", "event_type", "5 seconds", ["tx_id"])
    return out.select("order_id", "status", "create_seq", "pay_seq", "tx_id", "event_ts")


def order_timeout_state(spark: SparkSession, base: str) -> DataFrame:
    """Every payment, and every creation left unpaid for 5 s."""
    oe = order_events(spark, base)
    return timers.order_timeouts(oe, "order_id", "ts", "seq", "event_type", "5 seconds")


def reconcile_payments(pays: DataFrame, rec: DataFrame, timeout: str = "5 seconds") -> DataFrame:
    return timers.reconcile(
        pays.select("tx_id", "ts", "seq"),
        rec.select("tx_id", "ts", "seq"),
        "tx_id",
        "ts",
        "seq",
        timeout,
        left_name="pay_seq",
        right_name="receipt_seq",
    )


def reconcile_streams(spark: SparkSession, base: str) -> DataFrame:
    """Payments reconciled one to one with provider receipts within 5 s."""
    return reconcile_payments(payments(spark, base), receipts(spark, base))


def settlement_report(spark: SparkSession, base: str) -> DataFrame:
    """Receipts and their amounts per UTC day and channel, in all and as far
    as they reconcile with the shop's payments."""
    matched = reconcile_streams(spark, base).where("status = 'matched'").select(F.col("receipt_seq").alias("seq"))
    rec = receipts(spark, base).join(matched.withColumn("matched", F.lit(1)), "seq", "left")
    day = F.date_from_unix_date(bucket_of("ts", "24 hours").cast("int"))
    cents = F.when(F.col("matched") == 1, F.col("amount_cents")).otherwise(0)
    return rec.groupBy(day.alias("day"), "channel").agg(
        F.count("*").alias("receipt_count"), F.sum("amount_cents").alias("total_cents"),
        F.count("matched").alias("matched_count"), F.sum(cents).alias("matched_cents"),
    )


def waiting_changes(side: DataFrame, other: DataFrame, name: str, limit: str) -> DataFrame:
    """Changes (minute_start, waiting_name, overdue_name, seen) in the number
    of records of ``side`` without a partner in ``other``.

    A record counts from the minute of its time, or of its time plus
    ``limit`` to be overdue, up to the minute in which its partner comes.
    """
    partner = other.groupBy("tx_id").agg(F.min("ts").alias("partner_ts"))
    rows = side.join(partner, "tx_id", "left")
    late = F.col("ts") + F.expr(f"INTERVAL {limit}")

    def change(at: Column, waiting: int, overdue: int, seen: int) -> Column:
        fields = {f"waiting_{name}": waiting, f"overdue_{name}": overdue, "seen": seen}
        return F.struct(at.alias("at"), *[F.lit(v).alias(k) for k, v in fields.items()])

    came = F.col("partner_ts")
    ends = [F.when(came.isNotNull(), F.greatest(came, start)) for start in (F.col("ts"), late)]
    changes = F.array(change(F.col("ts"), 1, 0, 1), change(late, 0, 1, 0), change(ends[0], -1, 0, 0), change(ends[1], 0, -1, 0))
    return rows.select(F.explode(changes).alias("c")).select("c.*").where("at IS NOT NULL")


def reconcile_backlog(spark: SparkSession, base: str, limit: str = "5 seconds") -> DataFrame:
    """Payments and receipts still without their other side at the end of
    each minute that has any, and how many of them for longer than ``limit``.

    Changes are summed per minute first; the running sum then goes over one
    row per minute of the time covered, however many records there are.
    """
    pays, rec = payments(spark, base).select("tx_id", "ts"), receipts(spark, base).select("tx_id", "ts")
    changes = waiting_changes(pays, rec, "payments", limit).unionByName(
        waiting_changes(rec, pays, "receipts", limit), allowMissingColumns=True
    )
    start, end = window_bounds("at", "1 minute")
    counts = ["waiting_payments", "waiting_receipts", "overdue_payments", "overdue_receipts"]
    minutes = changes.groupBy(start.alias("minute_start"), end.alias("minute_end")).agg(
        F.sum("seen").alias("seen"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts]
    )
    so_far = Window.orderBy("minute_start").rowsBetween(Window.unboundedPreceding, 0)
    totals = minutes.select("minute_start", "minute_end", "seen", *[F.sum(c).over(so_far).alias(c) for c in counts])
    return totals.where("seen > 0").drop("seen")
