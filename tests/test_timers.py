"""Timer-driven operators checked against plain Python simulations of their
rules, run row by row over the whole table (regular and odd tables)."""

from __future__ import annotations

import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from eddy.plans import orders, sensors

SECOND = 1_000_000


def table(folder: str, name: str) -> list[dict]:
    rows = pq.read_table(os.path.join(data_dir(), folder, f"{name}.parquet")).to_pylist()
    seen, out = set(), []
    for r in rows:
        if r["seq"] not in seen:
            seen.add(r["seq"])
            out.append(r)
    return out


def us(t) -> int:
    return int(t.timestamp() * 1_000_000) if t is not None else None


def spark_rows(df, cols):
    return sorted(tuple(us(v) if hasattr(v, "timestamp") else v for v in (r[c] for c in cols)) for r in df.collect())


def simulate_rising(rows):
    by = defaultdict(list)
    for r in rows:
        if r["sensor_id"] is not None and r["temperature"] is not None:
            by[r["sensor_id"]].append((us(r["proc_ts"]), r["seq"], r["temperature"]))
    alerts = []
    for sensor, items in by.items():
        items.sort()
        prev, timer = None, None
        for t, _, v in items:
            if timer is not None and timer < t:
                alerts.append((sensor, timer))
                timer = None
            if prev is not None and v > prev and timer is None:
                timer = t + SECOND
            elif prev is not None and v < prev:
                timer = None
            prev = v
        if timer is not None:
            alerts.append((sensor, timer))
    return sorted(alerts)


def simulate_periodic(rows, delay=10 * SECOND):
    by = defaultdict(list)
    for r in rows:
        if r["sensor_id"] is not None and r["ts"] is not None:
            by[r["sensor_id"]].append((us(r["ts"]), r["seq"]))
    reports = []
    for sensor, items in by.items():
        items.sort()
        times = [t for t, _ in items]
        i = 0
        while i < len(times):
            deadline = times[i] + delay
            count = sum(1 for t in times if t <= deadline)
            reports.append((sensor, deadline, count))
            while i < len(times) and times[i] <= deadline:
                i += 1
    return sorted(reports)


def simulate_order_state(rows, timeout=5 * SECOND):
    by = defaultdict(list)
    for r in rows:
        by[r["order_id"]].append((us(r["ts"]), r["seq"], r["event_type"]))
    out = []
    for order, items in by.items():
        items.sort()
        pending, paid = None, False
        for t, seq, kind in items:
            if pending and pending[0] < t:
                out.append((pending[1], order, "timeout", pending[0]))
                pending = None
            if kind == "pay":
                out.append((seq, order, "paid", t))
                pending, paid = None, True
            elif kind == "create" and pending is None and not paid:
                pending = (t + timeout, seq)
        if pending:
            out.append((pending[1], order, "timeout", pending[0]))
    return sorted(out)


def simulate_reconcile(pays, receipts, timeout=5 * SECOND):
    by = defaultdict(list)
    for r in pays:
        if r["event_type"] == "pay" and r["tx_id"] is not None:
            by[r["tx_id"]].append((us(r["ts"]), 0, r["seq"]))
    for r in receipts:
        by[r["tx_id"]].append((us(r["ts"]), 1, r["seq"]))
    out = []
    for tx, items in by.items():
        items.sort()
        waiting = None
        for t, side, seq in items:
            if waiting and waiting[2] + timeout < t:
                w_side, w_seq, w_t = waiting
                out.append((tx, "left_only" if w_side == 0 else "right_only", w_t + timeout,
                            w_seq if w_side == 0 else None, w_seq if w_side == 1 else None))
                waiting = None
            if waiting and waiting[0] != side:
                pay = seq if side == 0 else waiting[1]
                rec = seq if side == 1 else waiting[1]
                out.append((tx, "matched", t, pay, rec))
                waiting = None
            else:
                waiting = (side, seq, t)
        if waiting:
            w_side, w_seq, w_t = waiting
            out.append((tx, "left_only" if w_side == 0 else "right_only", w_t + timeout,
                        w_seq if w_side == 0 else None, w_seq if w_side == 1 else None))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rising_trend_alert(spark, folder):
    got = spark_rows(sensors.rising_trend_alert(spark, os.path.join(data_dir(), folder)), ["sensor_id", "alert_ts"])
    assert got == simulate_rising(table(folder, "sensor_readings"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_periodic_cumulative_count(spark, folder):
    df = sensors.periodic_cumulative_count(spark, os.path.join(data_dir(), folder))
    got = spark_rows(df, ["sensor_id", "report_ts", "reading_count"])
    assert got == simulate_periodic(table(folder, "sensor_readings"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_order_timeout_state(spark, folder):
    df = orders.order_timeout_state(spark, os.path.join(data_dir(), folder))
    got = spark_rows(df, ["seq", "order_id", "status", "event_ts"])
    assert got == simulate_order_state(table(folder, "order_events"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reconcile_streams(spark, folder):
    df = orders.reconcile_streams(spark, os.path.join(data_dir(), folder))
    got = sorted(spark_rows(df, ["tx_id", "status", "event_ts", "pay_seq", "receipt_seq"]), key=repr)
    assert got == simulate_reconcile(table(folder, "order_events"), table(folder, "payment_receipts"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_unique_visitors_approx_within_three_percent(spark, folder):
    base = os.path.join(data_dir(), folder)
    from eddy.plans import clickstream

    exact = {r["window_start"]: r["uv"] for r in clickstream.unique_visitors(spark, base).collect()}
    approx = {r["window_start"]: r["uv"] for r in clickstream.unique_visitors_approx(spark, base).collect()}
    assert set(exact) == set(approx)
    for window, n in exact.items():
        assert abs(approx[window] - n) <= 0.03 * n
