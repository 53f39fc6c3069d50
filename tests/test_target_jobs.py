"""Bounds, whole numbers, carried results, spellings and the audit on small tables made up for the tests."""

from __future__ import annotations

import os
import random
import re
import tempfile
from datetime import date, datetime, timezone
from math import floor

import pytest
from pyspark.sql import functions as F

from apportion.operators import bounded, quarters, suggest
from apportion.sources.tables import CELL_REPORTS, read_table

UNITS = "province string, district string, need double, result double, target double, status string"


def test_targets_stay_between_result_and_need(spark):
    units = [
        # Gaps 10, 30 and 60; a plain share of 40 would leave A1 with 4 and A3 with 24.
        ("A", "A1", 20.0, 10.0, 4.0, "open"), ("A", "A2", 40.0, 10.0, 12.0, "open"), ("A", "A3", 60.0, 0.0, 24.0, "open"),
        ("A", "A4", 5.0, 9.0, 9.0, "held"),
        ("Low", "L1", 20.0, 10.0, 1.0, "open"), ("Low", "L2", 9.0, 4.0, 1.0, "open"),
        ("High", "H1", 20.0, 10.0, 90.0, "open"), ("High", "H2", 9.0, 9.0, 9.0, "held"),
        ("Fits", "F1", 20.0, 10.0, 15.0, "open"), ("Null", "N1", 20.0, 10.0, None, "open"), ("Null", "N2", 1.0, 1.0, 1.0, "held"),
    ]
    parents = spark.createDataFrame([("A", 49.0), ("Low", 5.0), ("High", 100.0), ("Fits", 15.0), ("Null", None), ("None", 7.0)],
                                    "province string, parent_target double")
    got = bounded.allocate_bounded(spark.createDataFrame(units, UNITS), parents, slices=3)
    # A has 40 to share: A1 and A2 keep their 10 until the factor is a third, so A3 takes the other 20.
    assert {r.district: r.target for r in got.collect()} == {
        "A1": 10.0, "A2": 10.0, "A3": 20.0, "A4": 9.0, "L1": 10.0, "L2": 4.0, "H1": 20.0, "H2": 9.0, "F1": 15.0, "N1": None, "N2": 1.0}
    left = {r.province: r.unplaced for r in bounded.unplaced(got, parents).collect()}
    assert left == {"A": 0.0, "Low": -9.0, "High": 71.0, "Fits": 0.0, "Null": None, "None": 7.0}


@pytest.mark.parametrize("seed", range(3))
def test_bounded_factor_equals_bisection(spark, seed):
    rng = random.Random(seed)
    rows, parents = [], []
    for p in range(8):
        of = [(f"p{p}", f"d{i}", r + rng.choice([1.0, 5.0, rng.uniform(0.1, 300)]), float(r), None, "open") for i, r in enumerate(rng.choices(range(200), k=30))]
        rows += of
        parents.append((f"p{p}", rng.uniform(sum(u[3] for u in of), sum(u[2] for u in of))))
    got = {(r.province, r.district): r.target for r in bounded.allocate_bounded(
        spark.createDataFrame(rows, UNITS), spark.createDataFrame(parents, "province string, parent_target double")).collect()}
    for p, total in parents:
        of = [u for u in rows if u[0] == p]
        low, high = 0.0, 1e9
        for _ in range(200):
            f = (low + high) / 2
            low, high = (f, high) if sum(min(max(f * (u[2] - u[3]), u[3]), u[2]) for u in of) < total else (low, f)
        assert [got[p, u[1]] for u in of] == pytest.approx([min(max(low * (u[2] - u[3]), u[3]), u[2]) for u in of], abs=1e-6)


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def test_suggestions_equal_comparing_all_names(spark):
    rng = random.Random(9)
    known = ["", "a", "Ab", "São João", "Sao Joao", "KA TEMBE", "ka tembe", *["".join(rng.choices("abcé ", k=rng.randrange(2, 12))) for _ in range(120)]]
    names = [k.upper() for k in known[:20]] + ["".join(rng.choices("abcé ", k=rng.randrange(0, 14))) for _ in range(150)] + ["nowhere near any"]
    for most in (1, 3):
        want = set()
        for name in names:
            scored = [(_distance(name.lower(), k.lower()), k) for k in set(known)]
            least = min(scored)[0]
            want |= {(name, k, d) for d, k in scored if d == least <= most}
        got = suggest.closest_names(spark.createDataFrame([(n,) for n in names], "name string"), spark.createDataFrame([(k,) for k in known], "known string"), most)
        rows = [tuple(r) for r in got.collect()]
        assert set(rows) == want and len(rows) == len(want)


def test_silent_sites_keep_their_last_result(spark):
    q1, q2, q3 = date(2019, 3, 31), date(2019, 6, 30), date(2019, 9, 30)
    at = lambda day: datetime(2020, 1, day, tzinfo=timezone.utc)
    rows = [
        (1, q1, "P", "D", "s1", "50+", "F", 10.0, at(1)), (2, q1, "P", "D", "s1", "50+", "M", 5.0, at(1)),
        (3, q1, "P", "D", "s2", "50+", "F", 7.0, at(1)), (4, q2, "P", "D", "s2", "50+", "F", None, at(2)),
        (5, q3, "P", "D", "s1", "50+", "F", 1.0, at(3)), (5, q3, "P", "D", "s1", "50+", "F", 4.0, at(4)),
        (6, q2, "P", "E", "s3", "50+", "F", 2.0, at(2)), (7, q1, "P", "E", "s3", "50+", "F", None, at(2)),
    ]
    counted = quarters.counted_reports(spark.createDataFrame(rows, CELL_REPORTS))
    assert sorted(tuple(r) for r in quarters.completed_results(counted).collect()) == [
        (q1, "P", "D", 22.0, 0.0, 22.0, 2, 0),
        (q2, "P", "D", 0.0, 22.0, 22.0, 0, 2), (q2, "P", "E", 2.0, 0.0, 2.0, 1, 0),
        (q3, "P", "D", 4.0, 7.0, 11.0, 1, 1), (q3, "P", "E", 0.0, 2.0, 2.0, 0, 1),
    ]
