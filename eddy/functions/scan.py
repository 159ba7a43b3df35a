"""Ordered keyed scan: a per-key state machine run on executors.

Some operators carry state from one row to the next in a way no window frame
can express: a timer armed by one row and cancelled or fired by a later one,
a waiting record replaced or matched.  They are written as a small step
function and run here:

* ``repartition(keys)`` sends every row of a key to one partition;
* ``sortWithinPartitions(keys + order)`` orders them;
* ``mapInPandas`` streams each partition through the step function in Arrow
  batches, keeping state only for the current key.

Memory per task is the state of one key, not the rows of a key, so a hot key
costs time in one task but never memory.  Times enter the step function as
epoch microseconds (``long``) to keep the Python side free of time zones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any, Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T


class KeyedMachine(Protocol):
    """Per-key state machine driven by :func:`ordered_scan`."""

    def start(self, key: tuple) -> None: ...

    def step(self, key: tuple, row: tuple) -> Iterable[tuple]: ...

    def finish(self, key: tuple) -> Iterable[tuple]: ...


def ordered_scan(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    fields: list[str],
    machine: Callable[[], KeyedMachine],
    schema: T.StructType,
) -> DataFrame:
    """Run ``machine`` over each key's rows in ``order``.

    ``fields`` are the columns passed to ``step`` as a tuple, in that order.
    Outputs are tuples matching ``schema``.
    """
    names = schema.fieldNames()
    cols = list(dict.fromkeys([*keys, *order, *fields]))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        m = machine()
        current: Any = None
        started = False
        for pdf in batches:
            out: list[tuple] = []
            key_cols = [pdf[k].to_numpy(dtype=object) for k in keys]
            field_cols = [pdf[f].to_numpy(dtype=object) for f in fields]
            for i in range(len(pdf)):
                key = tuple(c[i] for c in key_cols)
                if not started or key != current:
                    if started:
                        out.extend(m.finish(current))
                    current, started = key, True
                    m.start(key)
                out.extend(m.step(key, tuple(c[i] for c in field_cols)))
            if out:
                yield pd.DataFrame(out, columns=names)
        if started:
            tail = list(m.finish(current))
            if tail:
                yield pd.DataFrame(tail, columns=names)

    return (
        df.select(*cols)
        .repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .mapInPandas(run, schema)
    )
