"""Row-level operators: projections, routing, unions and follow-up rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.functions.columns import plus


def side_output(df: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """(main, side): main keeps every row; side has the rows where
    ``condition`` is true (null counts as false).  Both outputs share one
    scan when written through a single ``foreachBatch``."""
    return df, df.where(F.coalesce(condition, F.lit(False)))


def register_view(df: DataFrame, name: str, columns: dict[str, Column]) -> DataFrame:
    """Pick and rename columns and expose the result to SQL as ``name``."""
    view = df.select(*[c.alias(n) for n, c in columns.items()])
    view.createOrReplaceTempView(name)
    return view


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Union of any number of frames by column name, duplicates kept."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def with_followups(
    df: DataFrame, key: str, time: str, seq: str, delay: str, time_name: str = "ts"
) -> DataFrame:
    """Arrival rows plus one follow-up row per distinct (key, time + delay).

    Output: key, ``kind`` (``arrival`` or ``followup``), ``time_name``,
    ``seq`` (null for follow-ups)."""
    arrivals = df.select(key, F.lit("arrival").alias("kind"), F.col(time).alias(time_name), F.col(seq).alias("seq"))
    followups = (
        df.select(key, plus(time, delay).alias(time_name))
        .distinct()
        .select(key, F.lit("followup").alias("kind"), time_name, F.lit(None).cast("long").alias("seq"))
    )
    return arrivals.unionByName(followups)
