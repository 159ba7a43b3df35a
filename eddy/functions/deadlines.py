"""Which timer covers each row, found in parallel over stretches of time.

A row of a key starts a timer unless one is running, so whether a row starts
one depends on all rows before it.  Reading a hot key from end to end in one
task is avoided in three steps:

1. every (key, stretch of time) works out where its timers would end for each
   row that could start the first of them;
2. these few ends are followed from stretch to stretch, which tells until when
   a timer from the stretch before is still running;
3. knowing that, every stretch gives its rows their timers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eddy.functions.columns import bucket_of, micros
from eddy.functions.scan import ordered_scan

STRETCH = "1 hour"


def _whole_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables that never part the rows of one key and stretch."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        starts = np.flatnonzero(batch.column("_first").to_numpy(zero_copy_only=False))
        if len(starts):
            held.append(batch.slice(0, starts[-1]))
            if sum(b.num_rows for b in held):
                yield pa.Table.from_batches(held).combine_chunks()
            held, batch = [], batch.slice(starts[-1])
        held.append(batch)
    if sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held).combine_chunks()


class _Chains:
    """For each row of some stretches, the row that starts the next timer if
    this one starts one; ``last`` marks rows without such a row."""

    def __init__(self, rows: pa.Table, width: int, delay: int):
        self.begins = np.flatnonzero(rows["_first"].to_numpy())
        self.ends = np.append(self.begins[1:], rows.num_rows)
        self.stretch = np.repeat(np.arange(len(self.begins)), self.ends - self.begins)
        self.offset = rows["_t"].to_numpy() - rows["_stretch"].to_numpy() * width
        # One ascending line for all stretches, with gaps no timer reaches over.
        self.gap = width + 2 * delay
        self.line = self.stretch * self.gap + self.offset
        self.next = np.searchsorted(self.line, self.line + delay, "right")
        self.last = self.next == self.ends[self.stretch]


def _possible_ends(keys: list[str], width: int, delay: int):
    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_stretches(batches):
            chains = _Chains(rows, width, delay)
            end = np.where(chains.last, np.arange(rows.num_rows), chains.next)
            while (further := end[end] != end).any():
                end = np.where(further, end[end], end)
            # A timer from before ends within ``delay``: only these rows can follow it.
            starters = np.append(True, chains.offset[:-1] < delay)
            starters[chains.begins] = True
            reaches_on = chains.offset[end] + delay >= width
            needed = np.bincount(chains.stretch, starters & reaches_on) > 0
            at = np.flatnonzero(starters & needed[chains.stretch])
            at = at[np.append(end[at[1:]] != end[at[:-1]], True)] if len(at) else at
            found = rows.take(pa.array(at)).select([*keys, "_stretch", "_t"])
            found = found.append_column("_end", pa.array(rows["_t"].to_numpy()[end[at]] + delay))
            yield from found.combine_chunks().to_batches()

    return ends


class _Carry:
    """Follows the running timer of a key from one stretch to the next."""

    def __init__(self, width: int):
        self.width = width

    def start(self, key):
        self.stretch, self.until = None, -(2**63)

    def step(self, key, row):
        stretch, starter, end = row
        if stretch == self.stretch or starter <= self.until:
            return []
        self.stretch, self.until = stretch, end
        return [(*key, stretch + 1, end)] if end >= (stretch + 1) * self.width else []

    def finish(self, key):
        return []


def _deadlines(columns: list[str], width: int, delay: int):
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_stretches(batches):
            chains = _Chains(rows, width, delay)
            t, begins = rows["_t"].to_numpy(), chains.begins
            before = rows["_until"].to_numpy()
            running = before[begins] - rows["_stretch"].to_numpy()[begins] * width
            at = np.searchsorted(chains.line, np.arange(len(begins)) * chains.gap + np.maximum(running, -1), "right")
            at = at[at < chains.ends]
            starts = np.full(len(t), -1)
            while len(at):
                starts[at] = at
                at = chains.next[at[~chains.last[at]]]
            latest = np.maximum.accumulate(starts)
            own = latest >= begins[chains.stretch]
            out = rows.select(columns).append_column("deadline_us", pa.array(np.where(own, t[latest] + delay, before)))
            yield from out.to_batches()

    return deal


def with_deadline(df: DataFrame, keys: list[str], time: str, delay: str | int, stretch: str | int = STRETCH) -> DataFrame:
    """Add ``deadline_us``, the epoch microsecond at which the timer that
    covers the row fires.

    A row at ``t`` starts a timer for ``t + delay`` unless one of its key is
    running; a timer covers all rows up to and including its deadline.  Keys
    must not be null; rows without a time are left out.  A task holds the rows
    of one key and ``stretch`` in memory.
    """
    wait = micros(delay)
    width = max(micros(stretch), wait)
    rows = df.where(F.col(time).isNotNull()).withColumn("_t", F.unix_micros(time)).withColumn("_stretch", bucket_of(time, width))
    first = F.row_number().over(Window.partitionBy(*keys, "_stretch").orderBy("_t")) == 1

    def schema(*names: str) -> T.StructType:
        return T.StructType([df.schema[k] for k in keys] + [T.StructField(n, T.LongType()) for n in names])

    ends = rows.select(*keys, "_stretch", "_t").withColumn("_first", first).mapInArrow(
        _possible_ends(keys, width, wait), schema("_stretch", "_t", "_end")
    )
    fields = ["_stretch", "_t", "_end"]
    running = ordered_scan(ends, keys, fields[:2], fields, lambda: _Carry(width), schema("_stretch", "_until"))
    known = rows.join(running, [*keys, "_stretch"], "left").withColumn("_until", F.coalesce("_until", F.lit(-(2**62))))
    out = T.StructType([*df.schema.fields, T.StructField("deadline_us", T.LongType())])
    return known.withColumn("_first", first).mapInArrow(_deadlines(df.columns, width, wait), out)
