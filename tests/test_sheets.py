"""Sheet preparation and quality jobs on a few rows whose results are worked out by hand."""

from __future__ import annotations

import pytest

from apportion.operators import audit
from apportion.plans import sheets
from apportion.sources.tables import TABLE_SCHEMAS

# Made up for the test: a repeated row, a second spelling, a name in two provinces, missing values and names.
TABLES = {
    "need_cells": [
        ("P", "A", "15-19", "Female", 10.0), ("P", "A", "15-19", "Female", 10.0), ("P", "A", "15-19", "Male", 5.0),
        ("P", "a", "15-19", "Male", 1.0), ("Q", "A", "15-19", "Male", None), ("Q", "B", "15-19", "Male", 7.0),
    ],
    "tx_cells": [("P", "A [x1]", "15-19", "Female", 3.0, 4.0), ("R", "Z [x2]", "15-19", "Male", 1.0, 1.0)],
    "prior_targets": [("P", "A [x1]", 9.0)],
    "partner_shares": [("P", "A", 0.5, 0.5), ("Q", "A", 0.5, 0.75), ("Q", "B", None, 1.0)],
    "agesex_profile": [("P", "F1519", 0.5)],
    "stratum_targets": [("P", "15-19", "Female", 20.0)],
    "province_targets": [("P", 100.0, 90.0), ("Q", 50.0, None), ("TOTAL", 155.0, 95.0)],
    "label_aliases": [("district", "a", "A")],
    "result_reports": [(1, "A", "s", "x", 1.0, None, None), (2, "C", "s", "x", 1.0, None, None)],
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("sheets"))
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


EXPECTED = {
    sheets.unit_need: [("P", "A", 16.0), ("Q", "A", None), ("Q", "B", 7.0)],
    sheets.grand_total_lookup: [(95.0, 155.0, 90.0, 150.0)],
    sheets.unpivot_shares: [
        ("P", "A", "moh", 0.5), ("P", "A", "ip", 0.5), ("Q", "A", "moh", 0.5), ("Q", "A", "ip", 0.75),
        ("Q", "B", "moh", None), ("Q", "B", "ip", 1.0),
    ],
    sheets.share_anomalies: [("Q", "A", 0.5, 0.75, 1.25), ("Q", "B", None, 1.0, None)],
    sheets.duplicate_district_names: [("A", 2, ["P", "Q"])],
    sheets.cell_grid_completeness: [
        ("P", "A", 2, 0, 1), ("Q", "A", 1, 1, 0), ("Q", "B", 1, 0, 0), ("R", "Z", 0, 0, 1),
    ],
    sheets.harmonise_names: [
        ("province", "P", "P", False, 7), ("province", "Q", "Q", False, 3), ("province", "R", "R", False, 1),
        ("district", "A", "A", False, 5), ("district", "a", "A", True, 1), ("district", "B", "B", False, 2),
        ("district", "C", "C", False, 1), ("district", "Z", "Z", False, 1),
    ],
    sheets.key_coverage: [
        ("tx_cells", "province", "P", "both"), ("tx_cells", "province", "Q", "master_only"),
        ("tx_cells", "province", "R", "source_only"), ("tx_cells", "district", "A", "both"),
        ("tx_cells", "district", "B", "master_only"), ("tx_cells", "district", "Z", "source_only"),
        ("prior_targets", "province", "P", "both"), ("prior_targets", "province", "Q", "master_only"),
        ("prior_targets", "district", "A", "both"), ("prior_targets", "district", "B", "master_only"),
        ("partner_shares", "province", "P", "both"), ("partner_shares", "province", "Q", "both"),
        ("partner_shares", "district", "A", "both"), ("partner_shares", "district", "B", "both"),
        ("agesex_profile", "province", "P", "both"), ("agesex_profile", "province", "Q", "master_only"),
        ("stratum_targets", "province", "P", "both"), ("stratum_targets", "province", "Q", "master_only"),
        ("province_targets", "province", "P", "both"), ("province_targets", "province", "Q", "both"),
        ("result_reports", "district", "A", "both"), ("result_reports", "district", "B", "master_only"),
        ("result_reports", "district", "C", "source_only"),
    ],
    sheets.key_sets_equal: [
        ("tx_cells", False, 1, 1), ("prior_targets", False, 1, 0), ("partner_shares", True, 0, 0),
        ("result_reports", False, 1, 1),
    ],
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_hand_worked_rows(spark, data_dir, job):
    got = [tuple(r) for r in job(spark, data_dir).collect()]
    assert sorted(got, key=repr) == sorted(EXPECTED[job], key=repr)


def test_validation_counts_odd_values_and_empty_tables(spark):
    # Made up for the test: repeated rows, missing values, both zeros, values that are no number, no rows at all.
    nan = float("nan")
    rows = [("a", 0.0), ("a", -0.0), ("a", nan), ("a", nan), (None, -1.0), (None, -1.0), (None, -2.0), (None, None), (None, None)]
    tables = {
        "odd": spark.createDataFrame(rows, "name string, amount double"),
        "empty": spark.createDataFrame([], "name string, amount double, id bigint"),
    }
    assert sorted(tuple(r) for r in audit.input_validation(tables).collect()) == [
        ("empty", "amount", 0, 0, 0, 0, 0), ("empty", "id", 0, 0, 0, 0, None), ("empty", "name", 0, 0, 0, 0, None),
        ("odd", "amount", 9, 2, 4, 4, 3), ("odd", "name", 9, 5, 4, 1, None),
    ]


def test_validation_does_not_group_all_columns_at_once(spark, data_dir):
    """Distinct counts of several columns in one aggregate would copy each row for every column and hold them all."""
    plan = sheets.input_validation(spark, data_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan
