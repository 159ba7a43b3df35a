"""Clickstream jobs over ``user_behavior`` and its raw landing lines.

Each public function takes ``(spark, base)`` where ``base`` is the folder
holding the tables, and returns the job's result DataFrame.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.functions.columns import bucket_of, window_bounds
from eddy.operators import joins, ranking, windows
from eddy.sources.landing import parse_behavior_lines
from eddy.sources.tables import not_null, read_table, records
from eddy.streaming.runner import work_dir

HOUR = "1 hour"
FIVE_MINUTES = "5 minutes"
SQL_DIR = Path(__file__).parent


def sql_text(name: str) -> str:
    """The Spark SQL statement stored beside this module as ``<name>.sql``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def behavior(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "user_behavior")


# --- hot items -------------------------------------------------------------


def item_window_counts(events: DataFrame, size: str = HOUR, slide: str = FIVE_MINUTES) -> DataFrame:
    """Records per item and sliding window; rows sharing ``seq`` count once."""
    return windows.sliding_counts(events, "item_id", "ts", size, slide, distinct="seq")


def top_items(events: DataFrame, n: int = 3, size: str = HOUR, slide: str = FIVE_MINUTES) -> DataFrame:
    """The ``n`` most counted items per sliding-window end."""
    counts = ranking.in_the_running(item_window_counts(events, size, slide), "window_end", "item_count", n)
    ranked = ranking.top_n(counts, "window_end", "item_id", "item_count", n)
    return ranked.select("window_end", "item_id", "item_count", F.col("rank").cast("int").alias("rank"))


def hot_items_topn(spark: SparkSession, base: str) -> DataFrame:
    """Top three items per one-hour window sliding every five minutes."""
    return top_items(behavior(spark, base).select("seq", "item_id", "ts"))


def sliding_count(spark: SparkSession, base: str) -> DataFrame:
    """Records per item in every one-hour window sliding by five minutes."""
    return item_window_counts(behavior(spark, base).select("seq", "item_id", "ts"))


def hot_items_report(spark: SparkSession, base: str) -> DataFrame:
    """One text leaderboard of the top three items per sliding-window end."""
    ranked = hot_items_topn(spark, base)
    return ranking.leaderboard(ranked, "window_end", "item_id", "item_count")


def register_behavior_view(spark: SparkSession, base: str, name: str = "user_behavior") -> None:
    """Expose the clickstream as a named view for SQL jobs."""
    behavior(spark, base).createOrReplaceTempView(name)


def sql_hop_count(spark: SparkSession, base: str) -> DataFrame:
    """SQL: records per item in hopping windows (slide 5 min, size 1 h)."""
    register_behavior_view(spark, base)
    return spark.sql(sql_text("item_hop_counts"))


def sql_hot_items_topn(spark: SparkSession, base: str) -> DataFrame:
    """SQL: top three items per hopping-window end, numbered by row_number."""
    register_behavior_view(spark, base)
    return spark.sql(sql_text("hot_items_topn"))


# --- distinct visitors -------------------------------------------------------


def page_views(events: DataFrame) -> DataFrame:
    """Page views: behaviour exactly ``'pv'`` with a known user and time."""
    return not_null(events.where(F.col("behavior") == "pv"), "user_id", "ts")


def unique_visitors(spark: SparkSession, base: str) -> DataFrame:
    """Exact distinct page-viewing users per one-hour window.

    Repeated deliveries cannot change a distinct count, so no ``seq``
    de-duplication is needed.  Users are first made distinct per window (a
    shuffle on window and user, spread over all tasks), then counted per
    window with map-side partial counts; a single distinct aggregate would
    put every user of an hour into one task.
    """
    pv = page_views(behavior(spark, base).select("user_id", "behavior", "ts"))
    start, end = window_bounds("ts", HOUR)
    users = pv.select(start.alias("window_start"), end.alias("window_end"), "user_id").distinct()
    return users.groupBy("window_start", "window_end").agg(F.count(F.lit(1)).alias("uv"))


def unique_visitors_approx(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct page-viewing users per hour in fixed memory.

    HyperLogLog++ sketches (``approx_count_distinct``) have a fixed size
    per window set by ``rsd`` and merge across partitions.
    """
    pv = page_views(behavior(spark, base).select("user_id", "behavior", "ts"))
    start, end = window_bounds("ts", HOUR)
    return (
        pv.groupBy(start.alias("window_start"), end.alias("window_end"))
        .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("uv"))
    )


# --- conversion ---------------------------------------------------------------


def conversion_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Users per item who viewed it, then put it in the cart, then bought it.

    Each step is the user's earliest one at or after the step before.  Only
    the earliest view, cart and buy times of (item, user) are kept, so a
    popular item spreads over its users, and all joins share one shuffle key.
    """
    pair = ["item_id", "user_id"]
    events = not_null(behavior(spark, base).select(*pair, "behavior", "ts"), "user_id", "ts")

    def step(name: str) -> DataFrame:
        return events.where(F.col("behavior") == name).select(*pair, F.col("ts").alias("step_ts"))

    def then(reached: DataFrame, before: str, name: str) -> DataFrame:
        later = reached.join(step(name).distinct(), pair).where(F.col("step_ts") >= F.col(before))
        return later.groupBy(*pair).agg(F.min("step_ts").alias(name))

    views = step("pv").groupBy(*pair).agg(F.min("step_ts").alias("pv"))
    carts = then(views, "pv", "cart")
    buys = then(carts, "cart", "buy")
    users = views.join(carts, pair, "left").join(buys, pair, "left")
    return users.groupBy("item_id").agg(
        F.count("pv").alias("viewers"), F.count("cart").alias("carters"), F.count("buy").alias("buyers")
    )


# --- skew-safe counts ----------------------------------------------------------


def salted_item_count(spark: SparkSession, base: str, salts: int = 4) -> DataFrame:
    """Records per item, with each item spread over ``salts`` sub-keys.

    The salt is a hash of ``seq``, so copies of a record land in the same
    sub-key and count once, and a task retry recomputes the same salt.
    """
    ub = behavior(spark, base).select("seq", "item_id")
    salt = F.pmod(F.xxhash64("seq"), F.lit(salts))
    partial = ub.groupBy("item_id", salt.alias("salt")).agg(F.count_distinct("seq").alias("n"))
    return partial.groupBy("item_id").agg(F.sum("n").cast("long").alias("record_count"))


# --- row-level transforms ----------------------------------------------------


def flat_map(spark: SparkSession, base: str) -> DataFrame:
    """Emit ``cart`` rows once and ``buy`` rows twice; drop the rest."""
    ub = behavior(spark, base)
    times = F.when(F.col("behavior") == "buy", 2).otherwise(1)
    kept = ub.where(F.col("behavior").isin("cart", "buy"))
    return kept.withColumn("_copy", F.explode(F.sequence(F.lit(1), times))).drop("_copy")


# --- joins -----------------------------------------------------------------------


def interval_join(spark: SparkSession, base: str) -> DataFrame:
    """Pair each page view with the same user's cart additions within ±10 minutes."""
    ub = records(not_null(behavior(spark, base), "user_id", "ts"))
    pv = ub.where(F.col("behavior") == "pv").select(
        "user_id", F.col("seq").alias("pv_seq"), F.col("item_id").alias("pv_item_id"), F.col("ts").alias("pv_ts")
    )
    cart = ub.where(F.col("behavior") == "cart").select(
        "user_id",
        F.col("seq").alias("cart_seq"),
        F.col("item_id").alias("cart_item_id"),
        F.col("ts").alias("cart_ts"),
    )
    pairs = joins.interval_join(pv, cart, ["user_id"], "pv_ts", "cart_ts", "-10 minutes", "10 minutes")
    return pairs.select("user_id", "pv_seq", "pv_item_id", "pv_ts", "cart_seq", "cart_item_id", "cart_ts")


# --- landing files -----------------------------------------------------------


def write_tables(folder: str, **tables: DataFrame) -> None:
    """Write each table as Parquet under ``folder``, which must be new to it."""
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}")


def ingest_behavior_lines(lines: DataFrame, folder: str) -> None:
    """Landing lines to two tables under ``folder``: typed rows in
    ``behavior`` and every other line, unchanged, in ``quarantine``."""
    rows, quarantine = parse_behavior_lines(lines)
    write_tables(folder, behavior=rows, quarantine=quarantine)


def behavior_csv_scan(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Typed behaviour rows of the landing lines, read back from their table."""
    folder = folder or work_dir(spark, "behavior-lines")
    ingest_behavior_lines(read_table(spark, base, "behavior_lines"), folder)
    return spark.read.parquet(f"{folder}/behavior")


def hot_items_job(spark: SparkSession, base: str, folder: str | None = None, n: int = 3) -> DataFrame:
    """Landing CSV lines to a table of the top ``n`` items per sliding hour.

    Each valid line is one record, so a repeated line counts twice: rows are
    told apart by ``line_id``.  Under ``folder`` the job leaves the ranking
    in ``hot_items`` and the lines it could not read in ``quarantine``.
    """
    folder = folder or work_dir(spark, "hot-items")
    rows, quarantine = parse_behavior_lines(read_table(spark, base, "behavior_lines"))
    events = rows.select(F.col("line_id").alias("seq"), "item_id", "ts")
    write_tables(folder, hot_items=top_items(events, n), quarantine=quarantine)
    return spark.read.parquet(f"{folder}/hot_items")


# --- visits ------------------------------------------------------------------


def user_sessions(spark: SparkSession, base: str, gap: str = "30 minutes") -> DataFrame:
    """Visits of each user, parted where more than ``gap`` lies between two
    records, with what was viewed, carted, marked and bought."""
    df = not_null(behavior(spark, base).select("seq", "user_id", "item_id", "behavior", "ts"), "user_id", "ts")
    df = windows.in_parts(df.withColumn("_hour", bucket_of("ts", HOUR)), "user_id", "_hour")
    # Copies of a record are neighbours in the order that the sessions need anyway.
    in_order = Window.partitionBy("user_id", "_hour").orderBy("ts", "seq")
    df = df.withColumn("_before", F.lag("seq").over(in_order)).where(~F.col("seq").eqNullSafe(F.col("_before"))).drop("_before")
    df = windows.with_session_start(df, "user_id", "ts", gap, "_hour")
    kinds = {"views": "pv", "carts": "cart", "favs": "fav", "buys": "buy"}
    return df.groupBy("user_id", "session_start").agg(
        F.max("ts").alias("session_end"), F.count("*").alias("record_count"),
        F.countDistinct("item_id").alias("item_count"), *[F.count_if(F.col("behavior") == kind).alias(name) for name, kind in kinds.items()],
    )
