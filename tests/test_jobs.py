"""Writing jobs: every written table holds exactly its job's rows; reruns replace; bad input is rejected."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from apportion.operators.upsert import ReportsTable
from apportion.plans import gross, incremental
from apportion.sources.sinks import OPEN_FILES, write_bundle, write_partitioned, write_table
from apportion.sources.tables import read_table
from tests.compare import diff_rows
from tests.conftest import data_root


def _same(a, b):
    assert a.columns == b.columns, (a.columns, b.columns)
    problem = diff_rows([tuple(r) for r in a.collect()], [tuple(r) for r in b.collect()])
    assert problem is None, problem


def _period(spark, path, k):
    return spark.read.parquet(path).filter(F.col("period") == k).drop("period")


@pytest.fixture(scope="module")
def gross_run(spark):
    data_dir = os.path.join(data_root(), "odd")
    out = tempfile.mkdtemp(prefix="gross-", dir="/tmp")
    paths = gross.run_gross_model(spark, data_dir, out)
    return data_dir, out, paths


@pytest.mark.parametrize("k", [1, 2])
def test_gross_tables_equal_their_jobs(spark, gross_run, k):
    data_dir, _, paths = gross_run
    targets = gross.allocate_by_gap(spark, data_dir) if k == 1 else gross.period2_gross_targets(spark, data_dir)
    _same(_period(spark, paths["district_targets"], k), targets)
    _same(_period(spark, paths["partner"], k), gross.split_fixed_shares(spark, data_dir, k))
    _same(_period(spark, paths["phase"], k), gross.split_observed_shares(spark, data_dir, k))
    _same(_period(spark, paths["agesex"], k), gross.split_parent_profile(spark, data_dir, k))
    _same(_period(spark, paths["tree"], k), gross.allocate_tree(spark, data_dir, k))
    growth = gross.growth_vs_baseline(spark, data_dir).filter(F.col("period") == k).drop("period")
    _same(_period(spark, paths["growth"], k), growth)
    if k == 1:
        _same(_period(spark, paths["parent_totals"], 1), gross.reconcile_parent_totals(spark, data_dir))


def test_gross_rerun_replaces_each_period(spark, gross_run):
    data_dir, out, paths = gross_run
    before = {n: spark.read.parquet(p).count() for n, p in paths.items()}
    gross.run_gross_model(spark, data_dir, out)
    gross.run_gross_model(spark, data_dir, out, periods=(2,))
    after = {n: spark.read.parquet(p).count() for n, p in paths.items()}
    assert before == after


def test_gross_periods_share_one_query(spark, gross_run, monkeypatch):
    """Both periods' district targets are one write, in which their need is shuffled once; period 2 alone gives the same rows."""
    data_dir, _, _ = gross_run
    out, calls = tempfile.mkdtemp(prefix="gross-", dir="/tmp"), []
    monkeypatch.setattr(gross, "write_partitioned", lambda df, path, *by: calls.append(os.path.basename(path)) or write_partitioned(df, path, *by))
    paths = gross.run_gross_model(spark, data_dir, out)
    assert sorted(calls) == sorted(paths)
    rows = lambda: [tuple(r) for r in _period(spark, paths["district_targets"], 2).collect()]
    before = rows()
    gross.run_gross_model(spark, data_dir, out, periods=(2,))
    assert before and diff_rows(before, rows()) is None


def test_incremental_job_writes_table_and_totals(spark):
    data_dir = os.path.join(data_root(), "odd")
    out = tempfile.mkdtemp(prefix="incremental-", dir="/tmp")
    paths = incremental.run_incremental_model(spark, data_dir, out)
    incremental.run_incremental_model(spark, data_dir, out)
    _same(spark.read.parquet(paths["cell_targets"]), incremental.allocate_increment(spark, data_dir))
    _same(spark.read.parquet(paths["totals"]), incremental.model2_totals(spark, data_dir))


def test_a_merge_writes_only_its_batch(spark):
    reports = read_table(spark, os.path.join(data_root(), "odd"), "result_reports")
    table = ReportsTable(spark, tempfile.mkdtemp(prefix="reports-", dir="/tmp"))
    table.merge(reports)
    one = reports.where("report_id is not null").limit(1).collect()
    n = table.merge(spark.createDataFrame(one, reports.schema))
    assert spark.read.parquet(f"{table.path}/merge={n}").count() == 1
    assert table.read().count() == reports.select("report_id").distinct().count()


def test_sinks_round_trip(spark):
    out = tempfile.mkdtemp(prefix="sinks-", dir="/tmp")
    df = spark.createDataFrame(
        [(1, "North", 1.5), (2, "South", None), (1, "East", -2.0)], "period int, province string, target double"
    )
    write_table(df, f"{out}/csv", "csv")
    back = spark.read.option("header", "true").schema(df.schema).csv(f"{out}/csv")
    _same(back, df)
    paths = write_bundle({"targets": df, "copy": df}, f"{out}/bundle", [1, 2])
    assert set(paths) == {"targets", "copy"}
    # Rewriting only period 1 replaces that period and keeps period 2.
    write_bundle({"targets": df.filter(F.col("period") == 1).limit(1)}, f"{out}/bundle", [1])
    again = spark.read.parquet(paths["targets"])
    assert again.filter(F.col("period") == 1).count() == 1
    assert again.filter(F.col("period") == 2).count() == 1
    # A rerun without rows for period 2 leaves none there, and period 1 as it was.
    write_bundle({"targets": df.limit(0)}, f"{out}/bundle", [2])
    assert [r["period"] for r in spark.read.parquet(paths["targets"]).collect()] == [1]


@pytest.mark.parametrize("period", [1, 2])
def test_tree_on_capped_targets(spark, period):
    data_dir = os.path.join(data_root(), "sf0.01")
    out = tempfile.mkdtemp(prefix="capped-", dir="/tmp")
    tree = gross.capped_tree(spark, data_dir, period, out)
    targets = spark.read.parquet(f"{out}/district_targets")
    if period == 1:
        _same(targets, gross.iterative_capped_allocation(spark, data_dir))
    assert targets.filter("status <> 'held' and target > need + 1e-6").count() == 0
    # The capped targets carry through to every row of the tree.
    known = targets.select("province", "district", F.col("target").alias("want"))
    rows = tree.filter("province is not null").join(known, ["province", "district"], "left")
    assert rows.count() > 0 and rows.filter("not new_target <=> want").count() == 0
    # Provinces in which nobody is capped have the rows of the plain tree.
    capped = targets.filter("status = 'capped'").select("province").distinct()
    assert capped.count() > 0
    plain = gross.allocate_tree(spark, data_dir, period)
    _same(tree.filter("province is not null").join(capped, "province", "anti").select(*tree.columns),
          plain.filter("province is not null").join(capped, "province", "anti").select(*tree.columns))


def test_periods_are_written_side_by_side(spark, monkeypatch):
    path = os.path.join(tempfile.mkdtemp(prefix="periods-", dir="/tmp"), "t")
    seen, write, before = [], DataFrameWriter.parquet, spark.conf.get(OPEN_FILES)

    def parquet(self, *args, **kwargs):
        seen.append(int(spark.conf.get(OPEN_FILES)))
        return write(self, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    rows = spark.range(1000).select("id", (F.col("id") % 2 + 1).cast("int").alias("period"))
    write_partitioned(rows, path, "period", [1, 2])
    # With fewer open files than periods, Spark would sort each task's rows first.
    assert seen == [2] and spark.conf.get(OPEN_FILES) == before
    _same(spark.read.parquet(path).select("id", "period"), rows)
