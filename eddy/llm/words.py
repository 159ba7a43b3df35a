"""Words and keys of texts as Spark columns, and joins with small tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: ASCII white space; everything else belongs to a word.
BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A corpus table of folder ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def words(text: Column) -> Column:
    """The words of a text in order; none for null."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANK_RUN))


def has_words(text: Column) -> Column:
    return F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS)) != ""


def text_key(text: Column) -> Column:
    """A 64-bit fingerprint that stands for all exact copies of a text."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once a row, also where the
    body uses it inside the function of a ``transform``."""
    return F.transform(F.array(value), body)[0]


#: Tables of up to this many narrow rows are sent to every executor.
SMALL_ROWS = 500_000


def small(df: DataFrame, rows: int = SMALL_ROWS) -> DataFrame:
    """``df`` marked for a broadcast join if it has at most ``rows`` rows;
    beyond that Spark shuffles both sides.  ``df`` is evaluated to count it,
    so pass a checkpointed or cheap one."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


#: A key is hot if it holds more than one in this many rows.
HOT_SHARE = 1000


def join_counted(rows: DataFrame, values: DataFrame, key: str, copies: str) -> DataFrame:
    """``rows`` with the columns of ``values``, which has one row for each key
    and in ``copies`` the number of rows that have it.

    Fewer than HOT_SHARE keys can be hot, so their values are always few
    enough to broadcast, and no task of the join gets all rows of a hot key.
    ``rows`` and ``values`` are read twice: pass checkpointed ones.
    """
    total = values.agg(F.sum(copies)).first()[0] or 0
    hot = values.where(F.col(copies) * HOT_SHARE > total).drop(copies)
    rest = values.where(F.col(copies) * HOT_SHARE <= total).drop(copies)
    others = rows.join(F.broadcast(hot.select(key)), key, "left_anti")
    return rows.join(F.broadcast(hot), key).unionByName(others.join(rest, key))
