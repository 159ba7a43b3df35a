"""Jobs with several output tables account for every input row, and streams
run again with the same folder go on where they stopped."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import rows_of
from eddy.plans import clickstream, orders
from eddy.sinks.clients import in_chunks
from eddy.sources.tables import read_table
from eddy.streaming import jobs


def test_landing_lines_are_typed_or_quarantined(spark, odd, tmp_path):
    typed = clickstream.behavior_csv_scan(spark, odd, f"{tmp_path}/scan")
    quarantined = spark.read.parquet(f"{tmp_path}/scan/quarantine")
    lines = read_table(spark, odd, "behavior_lines")
    both = typed.select("line_id").union(quarantined.select("line_id"))
    assert rows_of(both) == rows_of(lines.select("line_id"))
    clickstream.hot_items_job(spark, odd, f"{tmp_path}/hot")
    assert rows_of(spark.read.parquet(f"{tmp_path}/hot/quarantine")) == rows_of(quarantined)


def test_settlement_matches_reconciled_payments(spark, sf001):
    """Every day and channel, summed up in plain Python."""
    matched = {r.receipt_seq for r in orders.reconcile_streams(spark, sf001).where("status = 'matched'").collect()}
    sums = {}
    for r in orders.receipts(spark, sf001).collect():
        totals = sums.setdefault((r.ts.date(), r.channel), [0, 0, 0, 0])
        found = r.seq in matched
        totals[:] = [t + x for t, x in zip(totals, (1, r.amount_cents, found, found * r.amount_cents))]
    report = orders.settlement_report(spark, sf001).select("day", "channel", "receipt_count", "total_cents", "matched_count", "matched_cents")
    assert {tuple(r)[:2]: list(r)[2:] for r in report.collect()} == sums


def in_two_files(spark, source, name, order, tmp_path):
    """The table in a folder of its own: its first half, and a function that
    adds the second."""
    rows = read_table(spark, source, name)
    middle = rows.select(F.percentile_approx(F.unix_micros(order) if order != "seq" else "seq", 0.5)).first()[0]
    at = F.unix_micros(order) if order != "seq" else F.col("seq")
    path = f"{tmp_path}/tables/{name}.parquet"
    rows.where(at <= middle).coalesce(1).write.parquet(path)
    return lambda: rows.where(at > middle).coalesce(1).write.mode("append").parquet(path)


def test_arrival_times_survive_a_second_run(spark, sf001, tmp_path):
    add_rest = in_two_files(spark, sf001, "topic_records", "seq", tmp_path)
    first = rows_of(jobs.arrival_stamped_ingest(spark, f"{tmp_path}/tables", f"{tmp_path}/out"))
    add_rest()
    both = rows_of(jobs.arrival_stamped_ingest(spark, f"{tmp_path}/tables", f"{tmp_path}/out"))
    assert set(first) < set(both)
    assert min(r[3] for r in set(both) - set(first)) >= max(r[3] for r in first)
    whole = jobs.line_stream_ingest(spark, sf001)
    assert sorted(r[:3] for r in both) == sorted(rows_of(whole))
    malformed = spark.read.parquet(f"{tmp_path}/out/malformed").count()
    assert len(both) + malformed == read_table(spark, sf001, "topic_records").where("topic = 'sensor-lines'").count()


def test_windows_are_written_once_over_two_runs(spark, sf001, tmp_path):
    add_rest = in_two_files(spark, sf001, "sensor_readings", "proc_ts", tmp_path)
    jobs.sensor_stats_job(spark, f"{tmp_path}/tables", f"{tmp_path}/out")
    add_rest()
    resumed = jobs.sensor_stats_job(spark, f"{tmp_path}/tables", f"{tmp_path}/out")
    assert rows_of(resumed) == rows_of(jobs.sensor_stats_job(spark, sf001))


def test_tasks_send_their_rows_in_chunks():
    class Service:
        sent, closed = [], False

        def close(self):
            self.closed = True

    service = Service()
    in_chunks(lambda: service, lambda client, rows: client.sent.append(list(rows)), 3)(iter(range(7)))
    assert service.sent == [[0, 1, 2], [3, 4, 5], [6]] and service.closed
