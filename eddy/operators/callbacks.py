"""User-function operators: per-task resources, incremental window
aggregates and whole-window functions."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame

from eddy.functions.columns import window_bounds


def map_with_resource(
    df: DataFrame,
    open_resource: Callable[[], object],
    apply: Callable[[object, pd.DataFrame], pd.DataFrame],
    close_resource: Callable[[object], None],
    schema: str,
) -> DataFrame:
    """Transform each Arrow batch with a resource that every task opens once
    before its first row and releases once after its last, also when the
    task fails."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = open_resource()
        try:
            for pdf in batches:
                yield apply(resource, pdf)
        finally:
            close_resource(resource)

    return df.mapInPandas(run, schema)


@dataclass
class Offset:
    """A trivial per-task resource: a constant to add, opened and closed
    explicitly so that use outside its lifetime fails."""

    value: float = 1.0
    is_open: bool = field(default=True)

    @staticmethod
    def open() -> Offset:
        return Offset()

    @staticmethod
    def close(resource: Offset) -> None:
        resource.is_open = False


@dataclass
class IncrementalAggregate:
    """A user aggregate stated as Spark partial aggregates and a finishing
    projection.

    ``partials`` are aggregate expressions Spark merges across partitions
    (its map-side combine); ``finish`` maps their results to output columns.
    """

    partials: dict[str, Column]
    finish: dict[str, Column]


def window_aggregate(
    df: DataFrame, keys: list[str], time: str, size: str, agg: IncrementalAggregate
) -> DataFrame:
    """Apply ``agg`` per ``keys`` and tumbling window of ``size``."""
    start, end = window_bounds(time, size)
    partial = df.groupBy(*keys, start.alias("window_start"), end.alias("window_end")).agg(
        *[c.alias(n) for n, c in agg.partials.items()]
    )
    return partial.select(*keys, "window_start", "window_end", *[c.alias(n) for n, c in agg.finish.items()])


def window_apply(
    df: DataFrame,
    keys: list[str],
    time: str,
    size: str,
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Call ``fn`` with whole tumbling windows: every call receives a pandas
    frame holding all rows of one or more (key, window) groups, with the
    ``keys``, ``window_start`` and ``window_end`` columns, and no group is
    ever split across calls.  ``fn`` returns any rows matching ``schema``.

    Rows are hash-partitioned on ``(keys, window)`` and sorted, then streamed
    through ``mapInPandas``: each Arrow batch is cut at its last group
    boundary and only the group running past the batch end is held back, so a
    task holds at most one batch plus one window.  Handing ``fn`` many
    windows at once lets it work vectorised (``groupby``) instead of paying a
    Python call per window; :func:`per_window` adapts a one-window function.
    """
    start, end = window_bounds(time, size)
    group = [*keys, "window_start", "window_end"]
    framed = df.withColumn("window_start", start).withColumn("window_end", end)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry: pd.DataFrame | None = None
        for pdf in batches:
            if carry is not None and not carry.empty:
                pdf = pd.concat([carry, pdf], ignore_index=True)
            if pdf.empty:
                continue
            last = pdf.iloc[-1][group]
            same = (pdf[group] == last).all(axis=1).to_numpy()
            # Rows are sorted by group, so the last group is a tail block.
            cut = len(pdf) - int(same[::-1].argmin()) if not same.all() else 0
            done, carry = pdf.iloc[:cut], pdf.iloc[cut:]
            if not done.empty:
                yield fn(done)
        if carry is not None and not carry.empty:
            yield fn(carry)

    return framed.repartition(*group).sortWithinPartitions(*group).mapInPandas(run, schema)


def per_window(
    keys: list[str], fn: Callable[[tuple, pd.DataFrame], pd.DataFrame]
) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Adapt ``fn(key, rows)`` for one window to :func:`window_apply`;
    ``key`` is ``(*keys, window_start, window_end)``."""
    group = [*keys, "window_start", "window_end"]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([fn(tuple(k), g) for k, g in pdf.groupby(group, sort=False)], ignore_index=True)

    return run
