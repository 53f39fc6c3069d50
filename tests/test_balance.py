"""Targets that fit two sets of totals, on small tables made up for the tests."""

from __future__ import annotations

import itertools
import os
import tempfile

import numpy as np
import pytest

from apportion.operators.balance import balance

CELLS = "province string, district string, age string, sex string, need double, district_total double, stratum_total double"


def _rows(name, need, units, strata):
    return [(name, f"d{i:03}", f"a{j:02}", "Female", float(need[i][j]), units[i], strata[j])
            for i in range(len(units)) for j in range(len(strata)) if need[i][j] is not None]


def _fit(need, units, strata):
    """Plain proportional fitting, row by row and column by column; None if some strata can't hold their units."""
    n = len(strata)
    for k in range(n + 1):
        for of in itertools.combinations(range(n), k):
            inside = sum(u for row, u in zip(need, units) if not any(row[j] > 0 and strata[j] > 0 for j in range(n) if j not in of))
            if inside > sum(strata[j] for j in of) + 1e-6 * sum(strata):
                return None
    t = np.array(need, float)
    for _ in range(20_000):
        t *= np.divide(units, t.sum(1), out=np.zeros(len(units)), where=t.sum(1) > 0)[:, None]
        t *= np.divide(strata, t.sum(0), out=np.zeros(n), where=t.sum(0) > 0)
    return t


def test_equals_plain_proportional_fitting(spark):
    rng = np.random.default_rng(4)
    rows, want = [], {}
    for p in range(40):
        m, n = rng.integers(1, 9), rng.integers(1, 6)
        need = rng.integers(1, 5000, (m, n)) * (rng.random((m, n)) < rng.choice([0.5, 0.9]))
        need[need.sum(1) == 0, 0] = 3
        need[0, need.sum(0) == 0] = 3
        units = np.where(rng.random(m) < 0.1, 0.0, rng.uniform(1, 1e5, m))
        units[0] += 1.0
        strata = rng.uniform(1, 100, n) * np.where(rng.random(n) < 0.1, 0.0, 1.0)
        strata[0] += 1.0
        rows += _rows(f"p{p}", need, units.tolist(), strata.tolist())
        want[f"p{p}"] = _fit(need, units, strata * units.sum() / strata.sum()), strata * units.sum() / strata.sum()
    got = balance(spark.createDataFrame(rows, CELLS).repartition(7)).collect()
    assert len(got) == sum(r[4] > 0 for r in rows)
    assert 5 < sum(w[0] is None for w in want.values()) < 35
    for r in got:
        fitted, strata = want[r.province]
        assert r.stratum_total == pytest.approx(strata[int(r.age[1:])])
        if fitted is None:
            assert r.target is None
        else:
            assert r.target == pytest.approx(fitted[int(r.district[1:]), int(r.age[1:])], rel=1e-4, abs=1e-3 * r.stratum_total)


def test_totals_without_an_outcome_and_cells_without_part(spark):
    rows = (
        # By hand: needs 1 and 3 against 1 and 1 with even totals; the factors give 20 * (sqrt 3 - 1) / 2 in the first cell.
        _rows("Even", [[1, 3], [1, 1]], [10.0, 10.0], [1.0, 1.0])
        + _rows("Apart", [[1, 0], [0, 1]], [10.0, 20.0], [1.0, 1.0])  # d000 can only use a00, which has 15
        + _rows("Edge", [[1, 0], [1, 1]], [10.0, 10.0], [1.0, 1.0])  # d000 fills a00, which leaves d001 nothing there
        + _rows("Zero", [[1, 2]], [0.0], [0.0, 0.0]) + _rows("None", [[1, 2]], [5.0], [0.0, 0.0])
        + _rows("Minus", [[1, 2]], [5.0], [-1.0, 3.0])
        + _rows("Gap", [[1, 2, 5], [1, 1, 5]], [6.0, None], [1.0, 2.0, None]))
    got = {(r.province, r.district, r.age): r.target for r in balance(spark.createDataFrame(rows, CELLS)).collect()}
    low = 10 * (3 ** 0.5 - 1) / 2
    even = [got["Even", d, a] for d in ("d000", "d001") for a in ("a00", "a01")]
    assert even == pytest.approx([low, 10 - low, 10 - low, low])
    assert [got["Edge", "d000", "a00"], got["Edge", "d001", "a00"], got["Edge", "d001", "a01"]] == pytest.approx([10, 0, 10], abs=1e-5)
    assert got["Zero", "d000", "a00"] == 0 and got["Zero", "d000", "a01"] == 0
    assert {got[k] for k in got if k[0] in ("Apart", "None", "Minus")} == {None}
    assert {k: v for k, v in got.items() if k[0] == "Gap"} == pytest.approx({("Gap", "d000", "a00"): 2.0, ("Gap", "d000", "a01"): 4.0})
    assert balance(spark.createDataFrame([], CELLS)).count() == 0
