"""Small hand-built cases for the operators, including edge cases (ties,
exact bounds, negative values, strict time limits), and randomised checks of
the bucketed building blocks against plain single-partition windows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import Window
from pyspark.sql import functions as F

from eddy.functions.asof import following_within
from eddy.functions.columns import bucket_of
from eddy.functions.prefix import Running, prior_max, running_aggregate
from eddy.operators import joins, lateness, patterns, ranking, timers, windows
from eddy.plans import clickstream, logins, sensors

T0 = datetime(2024, 3, 4, tzinfo=timezone.utc)


def at(seconds: float) -> datetime:
    return T0 + timedelta(seconds=seconds)


def secs(v: datetime) -> float:
    return (v.replace(tzinfo=timezone.utc) - T0).total_seconds()


def logins_df(spark, rows):
    # Made-up login attempts for the test: (user, second, event type).
    data = [(i + 1, user, f"0.0.0.{int(t) - 1}", kind, at(t)) for i, (user, t, kind) in enumerate(rows)]
    return spark.createDataFrame(data, "seq long, user_id long, ip string, event_type string, ts timestamp")


def test_consecutive_failures_overlap_and_breaks(spark):
    rows = [(1, t, "fail") for t in (1, 2, 3)] + [(1, 4, "success")] + [(1, t, "fail") for t in (5, 6, 7, 8)]
    rows += [(2, 9, "success")]
    got = sorted(
        tuple(secs(r[c]) for c in ("first_ts",)) + (r["ip1"], r["ip2"], r["ip3"])
        for r in logins.failure_alerts(logins_df(spark, rows)).collect()
    )
    assert got == [
        (1.0, "0.0.0.0", "0.0.0.1", "0.0.0.2"),
        (5.0, "0.0.0.4", "0.0.0.5", "0.0.0.6"),
        (6.0, "0.0.0.5", "0.0.0.6", "0.0.0.7"),
    ]


def test_repeated_failures_allow_gaps(spark):
    rows = [(1, 1, "fail"), (1, 2, "fail"), (1, 3, "success"), (1, 4, "success")]
    rows += [(1, 5, "fail"), (1, 6, "fail"), (1, 7, "fail"), (2, 8, "success")]
    df = logins_df(spark, rows)
    gaps = logins.failure_alerts(df.where(F.col("event_type") == "fail"))
    strict = logins.failure_alerts(df)
    assert sorted((r["first_seq"], r["second_seq"], r["third_seq"]) for r in gaps.collect()) == [
        (1, 2, 5), (2, 5, 6), (5, 6, 7)
    ]
    assert [(r["first_seq"], r["third_seq"]) for r in strict.collect()] == [(5, 7)]


def test_failure_limit_is_strict(spark):
    df = logins_df(spark, [(1, 1, "fail"), (1, 2, "fail"), (1, 6, "fail")])
    assert logins.failure_alerts(df).count() == 0


def orders_df(spark, rows):
    data = [(i + 1, key, kind, at(t), None) for i, (key, kind, t) in enumerate(rows)]
    return spark.createDataFrame(data, "seq long, order_id long, event_type string, ts timestamp, tx_id string")


def test_order_timeout_pattern_and_state(spark):
    df = orders_df(spark, [(1, "create", 1), (1, "pay", 3), (2, "create", 2)])
    pat = patterns.create_then_pay(df, "order_id", "ts", "seq", "event_type", "5 seconds")
    assert sorted((r["order_id"], r["status"], secs(r["event_ts"])) for r in pat.collect()) == [
        (1, "paid", 3.0), (2, "timeout", 7.0)
    ]
    late = orders_df(spark, [(1, "create", 1), (1, "pay", 9)])
    pat = patterns.create_then_pay(late, "order_id", "ts", "seq", "event_type", "5 seconds")
    assert [(r["status"], secs(r["event_ts"])) for r in pat.collect()] == [("timeout", 6.0)]
    state = timers.order_timeouts(late, "order_id", "ts", "seq", "event_type", "5 seconds")
    assert sorted((r["status"], secs(r["event_ts"])) for r in state.collect()) == [("paid", 9.0), ("timeout", 6.0)]
    broken = orders_df(spark, [(1, "create", 1), (1, "modify", 2), (1, "pay", 3)])
    assert patterns.create_then_pay(broken, "order_id", "ts", "seq", "event_type", "5 seconds").count() == 0
    state = timers.order_timeouts(broken, "order_id", "ts", "seq", "event_type", "5 seconds")
    assert [(r["status"], secs(r["event_ts"])) for r in state.collect()] == [("paid", 3.0)]


def readings_df(spark, rows):
    # Made-up readings for the test: (sensor, temperature, event second, arrival second).
    data = [(i + 1, s, float(v), at(t), at(p)) for i, (s, v, t, p) in enumerate(rows)]
    return spark.createDataFrame(data, "seq long, sensor_id string, temperature double, ts timestamp, proc_ts timestamp")


def test_rising_trend_timer_cancelled_by_fall(spark):
    pts = [(1, 0), (2, 0.2), (2, 0.9), (3, 1.5), (1, 2.0)]
    df = readings_df(spark, [("s", v, p, p) for v, p in pts])
    got = [secs(r["alert_ts"]) for r in timers.rising_trend_alerts(df, "sensor_id", "proc_ts", "temperature", "seq").collect()]
    assert got == [1.2]


def test_periodic_reports_are_cumulative(spark):
    df = readings_df(spark, [("s", 1.0, t, t) for t in (1, 5, 11, 12, 30)])
    out = timers.periodic_reports(df, ["sensor_id"], "ts")
    assert sorted((secs(r["report_ts"]), r["row_count"]) for r in out.collect()) == [(11.0, 3), (22.0, 4), (40.0, 5)]


def test_early_firing_ticks(spark):
    df = readings_df(spark, [("s", 1.0, t, t) for t in (0.5, 1.5, 3.0)])
    out = windows.early_firing_counts(df, "sensor_id", "ts", "5 seconds")
    got = sorted((secs(r["tick"]), r["row_count"], r["is_final"]) for r in out.collect())
    assert got == [(1.0, 1, False), (2.0, 2, False), (3.0, 2, False), (4.0, 3, False), (5.0, 3, True)]


def test_fire_alert_level_applies_at_same_instant(spark):
    levels = spark.createDataFrame([(1, "HIGH", at(2)), (2, "LOW", at(5))], "seq long, level string, ts timestamp")
    r = readings_df(spark, [("s", v, t, t) for v, t in ((101, 1), (101, 2), (100, 3), (101, 5))])
    assert [secs(x["ts"]) for x in sensors.fire_alerts(r, levels).collect()] == [2.0]


def test_gate_closes_on_every_expiry(spark):
    cmds = spark.createDataFrame(
        [(1, "s", 10_000, at(1)), (2, "s", 10_000, at(6))], "seq long, sensor_id string, duration_ms long, ts timestamp"
    )
    r = readings_df(spark, [("s", 1.0, t, t) for t in (0, 1, 10, 11, 12)])
    assert sorted(secs(x["proc_ts"]) for x in sensors.gate_passes(r, cmds).collect()) == [1.0, 10.0]


def test_rolling_max_and_argmax_ties(spark):
    df = readings_df(spark, [("s", v, t, t) for v, t in ((5, 1), (9, 2), (9, 3))])
    run = running_aggregate(
        df, ["sensor_id"], ["ts", "seq"], bucket_of("ts", 1_000_000),
        [Running("mx", "max", "temperature"), Running("first_ts", "first", "ts"),
         Running("best", "max", F.struct("temperature", "ts", "seq"))],
    ).orderBy("seq").collect()
    assert [r["mx"] for r in run] == [5.0, 9.0, 9.0]
    assert [secs(r["first_ts"]) for r in run] == [1.0, 1.0, 1.0]
    assert [secs(r["best"]["ts"]) for r in run] == [1.0, 2.0, 3.0]


def test_negative_window_extremes(spark):
    df = readings_df(spark, [("s", v, t, t) for v, t in ((-3, 1), (-1, 2), (-2, 3), (7, 5))])
    out = windows.tumbling(df, ["sensor_id"], "proc_ts", "5 seconds", [F.min("temperature").alias("lo"), F.max("temperature").alias("hi")])
    assert sorted((secs(r["window_start"]), r["lo"], r["hi"]) for r in out.collect()) == [(0.0, -3.0, -1.0), (5.0, 7.0, 7.0)]


def test_top_items_tie_goes_to_smaller_item(spark):
    ev = spark.createDataFrame([(1, 20, at(0)), (2, 10, at(0))], "seq long, item_id long, ts timestamp")
    out = clickstream.top_items(ev).collect()
    ends = {r["window_end"] for r in out}
    assert len(ends) == 12
    for end in ends:
        assert [r["item_id"] for r in sorted((r for r in out if r["window_end"] == end), key=lambda r: r["rank"])] == [10, 20]


def test_interval_join_bounds_inclusive(spark):
    browse = spark.createDataFrame([(1, i, at(60 * m)) for i, m in enumerate((1, 6, 20))], "k long, l_id long, l_ts timestamp")
    click = spark.createDataFrame([(1, 9, at(600))], "k long, r_id long, r_ts timestamp")
    both = joins.interval_join(browse, click, ["k"], "l_ts", "r_ts", "-10 minutes", "10 minutes")
    assert sorted(r["l_id"] for r in both.collect()) == [0, 1, 2]
    back = joins.interval_join(browse, click, ["k"], "l_ts", "r_ts", "-10 minutes", 0)
    assert sorted(r["l_id"] for r in back.collect()) == [2]


def test_reconcile_sides(spark):
    left = spark.createDataFrame([("order_1", 1, at(1)), ("order_2", 2, at(2))], "k string, seq long, ts timestamp")
    right = spark.createDataFrame([("order_1", 3, at(3)), ("order_3", 4, at(4))], "k string, seq long, ts timestamp")
    out = timers.reconcile(left, right, "k", "ts", "seq")
    assert sorted((r["k"], r["status"], secs(r["event_ts"])) for r in out.collect()) == [
        ("order_1", "matched", 3.0), ("order_2", "left_only", 7.0), ("order_3", "right_only", 9.0)
    ]


def test_watermarks_of_two_sources(spark):
    rows = [("a", 1, 10.0, 1.0), ("b", 2, 3.0, 2.0), ("a", 3, 11.0, 3.0)]
    df = spark.createDataFrame([(s, q, at(t), at(p)) for s, q, t, p in rows], "source string, seq long, ts timestamp, arrival timestamp")
    df = lateness.with_max_seen(df.withColumn("_a", F.when(F.col("source") == "a", F.col("ts"))), "arrival", "_a", "ma")
    df = lateness.with_max_seen(df.withColumn("_b", F.when(F.col("source") == "b", F.col("ts"))), "arrival", "_b", "mb")
    wm = F.when(F.col("ma").isNotNull() & F.col("mb").isNotNull(), F.least("ma", "mb"))
    got = [r["wm"] for r in df.select("seq", lateness.watermark(wm).alias("wm")).orderBy("seq").collect()]
    assert got[0] is None and got[1] is None and secs(got[2]) == 2.999


def test_late_rows_and_closed_windows(spark):
    df = readings_df(spark, [("s", 1.0, t, i) for i, t in enumerate((1, 4, 2, 5, 3))])
    df = lateness.with_max_seen(df, "proc_ts")
    late = sorted(secs(r["ts"]) for r in df.where(lateness.is_late("ts")).collect())
    assert late == [2.0, 3.0]
    counts, closed = sensors.split_closed_windows(df, 0)
    assert [secs(r["ts"]) for r in closed.collect()] == [3.0]
    assert sorted((secs(r["window_start"]), r["reading_count"]) for r in counts.collect()) == [(0.0, 3), (5.0, 1)]


def test_allowed_lateness_firings(spark):
    df = readings_df(spark, [("s", 1.0, t, i) for i, t in enumerate((1, 2, 10, 3, 15, 4))])
    df = lateness.with_max_seen(df, "proc_ts")
    classes = lateness.classify_windows(df, "ts", "5 seconds", "5 seconds", "5 seconds")
    fired = lateness.window_firings(classes, ["sensor_id"])
    got = sorted((secs(r["window_start"]), r["firing_no"], r["row_count"]) for r in fired.collect())
    assert got == [(0.0, 1, 2), (0.0, 2, 3), (10.0, 1, 1), (15.0, 1, 1)]


def test_rolling_sum_carries_first_field(spark):
    df = spark.createDataFrame([(1, 1, 2, 2), (2, 2, 3, 1), (3, 2, 2, 4), (4, 1, 5, 3)], "seq long, k long, v long, rest long")
    out = running_aggregate(df, ["k"], ["seq"], F.lit(0).cast("long"), [Running("s", "sum", "v"), Running("r", "first", "rest")])
    assert [(r["k"], r["s"], r["r"]) for r in out.orderBy("seq").collect()] == [(1, 2, 2), (2, 3, 1), (2, 5, 1), (1, 7, 2)]


def test_running_aggregate_matches_plain_window(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.choice("abc"), rnd.randint(0, 50), rnd.choice([None, rnd.uniform(-5, 5)])) for i in range(400)]
    df = spark.createDataFrame(rows, "seq long, k string, t long, v double")
    bucket = F.floor(F.col("t") / 3).cast("long")
    got = running_aggregate(
        df, ["k"], ["t", "seq"], bucket,
        [Running("s", "sum", "v"), Running("n", "count", "v"), Running("mx", "max", "v"),
         Running("f", "first", "v"), Running("sb", "sum_before", "v")],
    )
    w = Window.partitionBy("k").orderBy("t", "seq")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    want = df.select(
        "seq", F.sum("v").over(run).alias("s"), F.count("v").over(run).alias("n"), F.max("v").over(run).alias("mx"),
        F.first("v").over(run).alias("f"), F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("sb"),
    )
    a = {r["seq"]: r for r in got.collect()}
    for r in want.collect():
        g = a[r["seq"]]
        for c in ("s", "mx", "f", "sb"):
            assert (g[c] is None and r[c] is None) or abs(g[c] - r[c]) < 1e-9, (c, g, r)
        assert g["n"] == r["n"]


def test_prior_max_and_following_match_brute_force(spark):
    rnd = random.Random(11)
    rows = [(i, rnd.randint(0, 30), rnd.randint(0, 100), rnd.choice("xy")) for i in range(300)]
    df = spark.createDataFrame(rows, "seq long, arrival long, v long, k string")
    got = {r["seq"]: r["m"] for r in prior_max(df, "arrival", "v", "m", F.floor(F.col("arrival") / 4).cast("long")).collect()}
    for seq, arrival, _, _ in rows:
        earlier = [v for _, a, v, _ in rows if a < arrival]
        assert got[seq] == (max(earlier) if earlier else None)
    tdf = df.withColumn("ts", F.timestamp_micros(F.col("arrival") * 1_000_000))
    nxt = following_within(tdf, ["k"], "ts", "seq", 5_000_000, 2, ["seq", "ts"])
    by_key: dict[str, list] = {}
    for seq, arrival, _, k in sorted(rows, key=lambda r: (r[1], r[0])):
        by_key.setdefault(k, []).append((arrival, seq))
    position = {seq: i for order in by_key.values() for i, (_, seq) in enumerate(order)}
    for r in nxt.collect():
        order = by_key[r["k"]]
        i = position[r["seq"]]
        for step in (1, 2):
            true_next = order[i + step] if i + step < len(order) else None
            got_next = r[f"next{step}"]
            if true_next is not None and true_next[0] - order[i][0] < 5:
                assert got_next is not None and got_next["seq"] == true_next[1]
            if got_next is not None:
                assert true_next is not None and got_next["seq"] == true_next[1]


def test_leaderboard_lines(spark):
    ranked = spark.createDataFrame([(1, 7, 3, 2), (1, 5, 9, 1)], "g long, item long, cnt long, rank int")
    out = ranking.leaderboard(ranked, "g", "item", "cnt").collect()
    assert out[0]["report"] == "1. item 5: 9\n2. item 7: 3"


def test_topic_messages_round_trip(spark):
    from eddy.sinks.clients import kafka_frame
    from eddy.sources.topics import decode_messages

    # Made-up chat payloads for the test, with an empty one and accents.
    msgs = spark.createDataFrame([(None, "héllo  wörld"), (None, ""), ("k", "x\ty")], "msg_key string, value string")
    framed = kafka_frame(msgs, "chat-out").withColumn("timestamp", F.lit(at(0)))
    back = decode_messages(framed)
    got = sorted(((r["topic"], r["msg_key"], r["value"]) for r in back.collect()), key=repr)
    want = sorted((("chat-out", k, v) for k, v in [(None, "héllo  wörld"), (None, ""), ("k", "x\ty")]), key=repr)
    assert got == want
