"""The streaming jobs equal the batch jobs after any batching, stops and restarts."""

from __future__ import annotations

import os
import tempfile
from datetime import date, datetime, timezone

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from apportion.operators import feed
from apportion.plans import quarters_sql
from apportion.sources.tables import CELL_REPORTS, TABLE_SCHEMAS, read_table
from apportion.streaming.quarters import is_late, late_rows, quarter_results, start_quarter_streams
from apportion.streaming.results import BUCKET_FILES, current_results, result_changes, start_results_stream
from tests.compare import diff_rows, duckdb_rows
from tests.conftest import data_root


def _write_chunks(table, folder: str, order: list[int], n_chunks: int, prefix: str) -> list[str]:
    """Write the rows of ``table`` in ``order`` as ``n_chunks`` feed files; returns their paths."""
    size = -(-len(order) // max(n_chunks, 1))
    paths = []
    for i in range(n_chunks):
        part = table.take(order[i * size:(i + 1) * size])
        path = os.path.join(folder, f"{prefix}-{i:03d}.parquet")
        pq.write_table(part, path)
        paths.append(path)
    return paths


def test_stream_with_restarts_matches_batch(spark):
    src_table = os.path.join(data_root(), "odd", "result_reports.parquet")
    table = pq.read_table(src_table)
    times = table.column("Reported_At").to_pylist()
    # Newest rows first, so earlier versions of a report arrive after the ones replacing them.
    order = sorted(range(len(times)), key=lambda i: (times[i] is None, times[i]), reverse=True)
    run = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    source = os.path.join(run, "feed")
    os.makedirs(source)
    out = os.path.join(run, "out")
    checkpoint = os.path.join(run, "checkpoint")

    half = len(order) // 2
    _write_chunks(table, source, order[:half], 3, "a")
    start_results_stream(spark, source, out, checkpoint, files_per_batch=1).awaitTermination()
    first = current_results(spark, out).count()
    assert first > 0

    # New files (and a repeated copy of an old one) arrive; the job restarts from its checkpoint.
    _write_chunks(table, source, order[half:], 4, "b")
    _write_chunks(table, source, order[:half], 1, "repeat")
    start_results_stream(spark, source, out, checkpoint, files_per_batch=2).awaitTermination()
    # A restart with nothing new changes nothing.
    start_results_stream(spark, source, out, checkpoint, files_per_batch=2).awaitTermination()

    got = [tuple(r) for r in current_results(spark, out).collect()]
    reports = read_table(spark, os.path.join(data_root(), "odd"), "result_reports")
    want = [tuple(r) for r in feed.district_results(feed.current_reports(reports)).select(
        "district", "attribute", "value", "n_reports", "n_sites", "last_reported_at"
    ).collect()]
    problem = diff_rows(got, want)
    assert problem is None, problem


def test_a_batch_adds_few_files_to_each_bucket(spark):
    run = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    schema = TABLE_SCHEMAS["result_reports"]
    made = {"report_id": F.col("id"), "Reported_At": F.lit(datetime(2019, 10, 5)), "Value": F.lit(1.0)}
    rows = spark.range(2000).select(*[made.get(c.name, F.lit("a")).cast(c.dataType).alias(c.name) for c in schema])
    rows.write.parquet(f"{run}/feed")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "32")
    try:
        start_results_stream(spark, f"{run}/feed", f"{run}/out", f"{run}/checkpoint").awaitTermination()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert [(r.value, r.n_reports) for r in current_results(spark, f"{run}/out").collect()] == [(2000.0, 2000)]
    # All reports are of one group, so of one bucket.
    assert 1 < len(spark.read.parquet(f"{run}/out/versions").inputFiles()) <= BUCKET_FILES


def _row(report, district, site, value, day):
    return report, district, site, "ARV PEPFAR", value, datetime(2019, 10, day, tzinfo=timezone.utc), None


def test_a_batch_rewrites_only_the_groups_it_touches(spark):
    # Reports and districts made up for the test.
    run = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    source, out, checkpoint = (os.path.join(run, x) for x in ("feed", "out", "checkpoint"))

    def deliver(*rows):
        spark.createDataFrame(rows, TABLE_SCHEMAS["result_reports"]).coalesce(1).write.mode("append").parquet(source)
        start_results_stream(spark, source, out, checkpoint).awaitTermination()
        changes = [(r["batch_id"], r["district"]) for r in result_changes(spark, out).collect()]
        last = max(b for b, _ in changes)
        now = {r["district"]: (r["value"], r["n_reports"], r["n_sites"]) for r in current_results(spark, out).collect()}
        return {d for b, d in changes if b == last}, now

    touched, now = deliver(_row(1, "A", "s1", 5.0, 1), _row(2, "A", "s2", 7.0, 1), _row(3, "B", "s3", 1.0, 1),
                           _row(4, None, "s4", None, 1), _row(5, "C", "s5", 2.0, 1))
    assert touched == {"A", "B", "C", None}
    assert now == {"A": (12.0, 2, 2), "B": (1.0, 1, 1), "C": (2.0, 1, 1), None: (0.0, 1, 1)}

    # A newer version counts instead of the old one; an older one changes nothing.
    touched, now = deliver(_row(1, "A", "s1", 6.0, 9), _row(1, "A", "s1", 50.0, 2))
    assert touched == {"A"} and now["A"] == (13.0, 2, 2) and now["B"] == (1.0, 1, 1)

    # A report moves: its old district loses it, and one left without reports disappears.
    touched, now = deliver(_row(5, "B", "s5", 3.0, 8))
    assert touched == {"B", "C"}
    assert now["B"] == (4.0, 2, 2) and "C" not in now

    # An old version from the former district, delivered again, does not bring it back.
    _, now = deliver(_row(5, "C", "s5", 2.0, 1))
    assert now["B"] == (4.0, 2, 2) and "C" not in now


def test_quarter_stream_with_restarts_matches_batch(spark):
    table = pq.read_table(os.path.join(data_root(), "odd", "cell_reports.parquet"))
    run = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    source, out = os.path.join(run, "feed"), os.path.join(run, "out")
    os.makedirs(source)

    def deliver(order, n_chunks, prefix, files_per_batch):
        _write_chunks(table, source, order, n_chunks, prefix)
        queries = start_quarter_streams(spark, source, out, files_per_batch)
        for query in queries:
            query.awaitTermination()
        return queries[0]

    times = table.column("Reported_At").to_pylist()
    rows = sorted(range(len(times)), key=times.__getitem__)
    deliver(rows[: len(rows) // 3], 2, "a", 1)
    last = deliver(rows[len(rows) // 3 :], 5, "b", 2)
    deliver([], 0, "c", 2)  # a restart with nothing new changes nothing

    got = [tuple(r) for r in quarter_results(spark, out).collect()]
    _, want = duckdb_rows(os.path.join(data_root(), "odd"), quarters_sql.RESULT_REPORTS_STREAM_WATERMARKED_SQL)
    assert diff_rows(got, want) is None, diff_rows(got, want)
    late = read_table(spark, os.path.join(data_root(), "odd"), "cell_reports").filter(is_late(45))
    assert diff_rows([tuple(r) for r in late_rows(spark, out).collect()], [tuple(r) for r in late.collect()]) is None
    # Closed quarters' reports have left the state: it holds fewer than have been counted.
    state = last.recentProgress[-1]["stateOperators"][0]
    assert state["numRowsTotal"] < sum(r[4] for r in want)


def test_state_of_a_closed_quarter_is_dropped(spark):
    run = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    source, out = os.path.join(run, "feed"), os.path.join(run, "out")
    june, september = date(2019, 6, 30), date(2019, 9, 30)

    def deliver(*rows):
        full = [(i, q, "P", d, "s", "50+", "Female", v, datetime(2019, month, day, tzinfo=timezone.utc)) for i, q, d, v, month, day in rows]
        spark.createDataFrame(full, CELL_REPORTS).coalesce(1).write.mode("append").parquet(source)
        queries = start_quarter_streams(spark, source, out)
        for query in queries:
            query.awaitTermination()
        results = {(r.quarter_end.month, r.district): (r.value, r.n_reports, r.n_late) for r in quarter_results(spark, out).collect()}
        return queries[0].recentProgress[-1]["stateOperators"][0]["numRowsTotal"], results

    # Report 2 moves to another district in time; report 1 is revised a day after the bound (14 August).
    assert deliver((1, june, "A", 5.0, 7, 1), (2, june, "A", 7.0, 7, 2)) == (2, {(6, "A"): (12.0, 2, 0)})
    assert deliver((2, june, "B", 8.0, 8, 14), (1, june, "A", 50.0, 8, 15)) == (2, {(6, "A"): (5.0, 1, 1), (6, "B"): (8.0, 1, 0)})
    state, results = deliver((3, september, "A", 1.0, 10, 1), (4, june, "C", 1.0, 10, 1))
    assert state == 1
    assert results == {(6, "A"): (5.0, 1, 1), (6, "B"): (8.0, 1, 0), (6, "C"): (0.0, 0, 1), (9, "A"): (1.0, 1, 0)}
