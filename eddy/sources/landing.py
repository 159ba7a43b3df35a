"""Parsers for raw landing data: clickstream CSV lines and 'key time' lines.

Both parsers use a fixed field layout, infer nothing, and never drop a line
silently: every line either becomes a typed row or goes unchanged to a
quarantine output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.functions.columns import digits, millis_to_ts, seconds_to_ts


def _behavior_fields(line: Column) -> Column:
    # Drop one trailing carriage return, then split on every comma.
    body = F.when(line.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(line)
    return F.split(body, ",", -1)


def parse_behavior_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split landing lines ``user_id,item_id,category_id,behavior,epoch_seconds``
    into typed rows and quarantined lines.

    A line is valid with exactly five fields, fields 1, 2, 3 and 5 being 1 to
    18 ASCII digits once surrounding spaces are trimmed, and field 4 non-empty
    after trimming.  Headers, blank lines, other separators, byte-order marks,
    signs, decimals and exponents all fail these tests.

    Returns ``(rows, quarantine)``: rows have ``line_id, user_id, item_id,
    category_id, behavior, ts``; quarantine keeps ``line_id, file, line_no,
    line`` unchanged.
    """
    f = _behavior_fields(F.col("line"))
    parsed = lines.withColumn("_f", f)
    field = [F.trim(F.get(F.col("_f"), i)) for i in range(5)]
    valid = (
        (F.size("_f") == 5)
        & digits(field[0])
        & digits(field[1])
        & digits(field[2])
        & (F.length(field[3]) > 0)
        & digits(field[4])
    )
    parsed = parsed.withColumn("_valid", F.coalesce(valid, F.lit(False)))
    rows = parsed.where("_valid").select(
        "line_id",
        field[0].cast("long").alias("user_id"),
        field[1].cast("long").alias("item_id"),
        field[2].cast("long").alias("category_id"),
        field[3].alias("behavior"),
        seconds_to_ts(field[4].cast("long")).alias("ts"),
    )
    quarantine = parsed.where(~F.col("_valid")).select("line_id", "file", "line_no", "line")
    return rows, quarantine


def parse_key_time_lines(
    records: DataFrame,
    unit: str = "s",
    text: str = "value",
    key: str = "sensor_id",
) -> tuple[DataFrame, DataFrame]:
    """Split ``'<key> <time>'`` lines into typed ``(seq, key, ts)`` rows.

    The text is split on each single space; a line is valid with exactly two
    fields, the first non-empty and the second 1 to 18 ASCII digits, read as
    epoch seconds (``unit='s'``) or milliseconds (``unit='ms'``).  Invalid
    records go unchanged to the second output.
    """
    f = F.split(F.col(text), " ", -1)
    parsed = records.withColumn("_f", f)
    first, second = F.get(F.col("_f"), 0), F.get(F.col("_f"), 1)
    valid = (F.size("_f") == 2) & (F.length(first) > 0) & digits(second)
    parsed = parsed.withColumn("_valid", F.coalesce(valid, F.lit(False)))
    to_ts = seconds_to_ts if unit == "s" else millis_to_ts
    rows = parsed.where("_valid").select(
        "seq", first.alias(key), to_ts(second.cast("long")).alias("ts")
    )
    bad = parsed.where(~F.col("_valid")).drop("_f", "_valid")
    return rows, bad
