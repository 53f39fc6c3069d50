"""Properties of the allocations on generated inputs with complete data and unique keys."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from apportion.operators import allocate

unit = st.tuples(
    st.integers(min_value=1, max_value=500),   # need
    st.integers(min_value=0, max_value=600),   # result
)
province = st.tuples(
    st.integers(min_value=0, max_value=5000),  # target
    st.lists(unit, min_size=1, max_size=6),
)


def _frames(spark, provinces, scale: float = 1.0):
    need, results, previous, parents = [], [], [], []
    for p, (target, units) in enumerate(provinces):
        parents.append((f"P{p}", target * scale, target * scale))
        for u, (n, r) in enumerate(units):
            d = f"P{p}-U{u}"
            need.append((f"P{p}", d, n * scale))
            results.append((d, "x_PEPFAR_1", r * scale))
            previous.append((f"P{p}", d, 1.0))
    units = allocate.hold_saturated(
        spark.createDataFrame(need, "province string, district string, need double"),
        spark.createDataFrame(results, "district string, attribute string, value double"),
        spark.createDataFrame(previous, "province string, district string, previous_target double"),
    )
    return units, spark.createDataFrame(parents, "province string, target1 double, target2 double")


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(province, min_size=1, max_size=4))
def test_open_targets_sum_to_parent_target(spark, provinces):
    units, parents = _frames(spark, provinces)
    rows = allocate.allocate_by_gap(units, parents).collect()
    for p, (target, us) in enumerate(provinces):
        mine = [r for r in rows if r["province"] == f"P{p}"]
        assert len(mine) == len(us)
        for r in mine:
            if r["status"] == "held":
                assert r["target"] == r["result"]
        if any(r["status"] == "open" for r in mine):
            assert sum(r["target"] for r in mine) == pytest.approx(target, abs=1e-6)


@SETTINGS
@given(st.lists(province, min_size=1, max_size=4))
def test_capped_equals_plain_when_nothing_capped_and_caps_hold(spark, provinces):
    units, parents = _frames(spark, provinces)
    plain = {r["district"]: r for r in allocate.allocate_by_gap(units, parents).collect()}
    capped = {r["district"]: r for r in allocate.allocate_capped(units, parents).collect()}
    full = {r["district"]: r for r in allocate.allocate_capped_iterative(units, parents).collect()}
    assert set(plain) == set(capped) == set(full)
    for p, (target, us) in enumerate(provinces):
        ds = [d for d in plain if d.startswith(f"P{p}-")]
        if not any(capped[d]["status"] == "capped" for d in ds):
            for d in ds:
                assert capped[d]["target"] == pytest.approx(plain[d]["target"], abs=1e-9)
        # After iterating, no open unit is left at or above its need.
        for d in ds:
            if full[d]["status"] == "open":
                assert full[d]["target"] < full[d]["need"] + 1e-9
            if full[d]["status"] == "capped":
                assert full[d]["target"] == full[d]["need"]


@SETTINGS
@given(st.lists(province, min_size=1, max_size=3), st.sampled_from([0.5, 2.0, 8.0]))
def test_scaling_all_amounts_scales_targets(spark, provinces, k):
    u1, p1 = _frames(spark, provinces)
    uk, pk = _frames(spark, provinces, scale=k)
    a = {r["district"]: r["target"] for r in allocate.allocate_by_gap(u1, p1).collect()}
    b = {r["district"]: r["target"] for r in allocate.allocate_by_gap(uk, pk).collect()}
    assert set(a) == set(b)
    for d in a:
        if a[d] is None:
            assert b[d] is None
        else:
            assert b[d] == pytest.approx(a[d] * k, rel=1e-9, abs=1e-6)


def test_partition_count_changes_nothing(spark):
    provinces = [(1000, [(100, 120), (200, 20), (500, 400), (300, 180)]), (300, [(400, 100), (100, 0)])]
    units, parents = _frames(spark, provinces)
    base = sorted(tuple(r) for r in allocate.allocate_by_gap(units, parents).collect())
    shuffled = sorted(
        tuple(r) for r in allocate.allocate_by_gap(units.repartition(7), parents.repartition(3)).collect()
    )
    assert base == shuffled
