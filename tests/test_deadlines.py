"""Timers dealt out in stretches against one pass over each key."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest

from eddy.functions.deadlines import with_deadline

START = datetime(2024, 1, 1, tzinfo=timezone.utc)


@pytest.mark.parametrize("stretch", ["2 seconds", "7 seconds", "1 hour"])
def test_timers_do_not_depend_on_stretches(spark, stretch):
    pick = random.Random(5)
    # A hot key with rows closer than any timer, keys with gaps, and repeated times.
    rows = [("hot", pick.randrange(0, 90_000)) for _ in range(3000)]
    rows += [(f"k{pick.randrange(40)}", pick.randrange(0, 90_000)) for _ in range(600)]
    rows += [("even", t) for t in range(0, 60_000, 500)] * 2
    df = spark.createDataFrame([(k, START + timedelta(milliseconds=t)) for k, t in rows], "k string, ts timestamp")
    got = sorted((r.k, r.ms, r.due) for r in with_deadline(df, ["k"], "ts", "2 seconds", stretch).selectExpr(
        "k", "unix_millis(ts) AS ms", "deadline_us div 1000 AS due").collect())
    expected, due, key = [], None, None
    base = int(START.timestamp() * 1000)
    for k, t in sorted(rows):
        if k != key or t > due:
            key, due = k, t + 2000
        expected.append((k, base + t, base + due))
    assert got == expected


def test_no_rows(spark):
    df = spark.createDataFrame([("a", None)], "k string, ts timestamp")
    assert with_deadline(df, ["k"], "ts", "2 seconds").count() == 0
