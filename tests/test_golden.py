"""Small hand-worked cases for both models, the splits, the audits and the label functions.

Every table here is made up for the test; expected values were worked out
from the formulas by hand (exact fractions where they are not whole).
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from apportion.functions import clean_unit_label, decode_age, decode_sex
from apportion.operators import allocate, audit, increment, metrics, prepare, split
from apportion.sources.tables import read_table
from tests.conftest import data_root

NEED = [
    ("North", "Na", 100.0), ("North", "Nb", 200.0), ("North", "Nc", 500.0), ("North", "Nd", 300.0),
    ("South", "Sa", 400.0), ("South", "Sb", 100.0), ("South", "Sc", None), ("South", "Sd", 70.0),
    ("East", "Ea", 50.0), ("East", "Eb", 0.0), ("West", "Wa", 60.0), ("West", "Wb", 40.0),
    ("Orphan", "Oa", 10.0), ("Orphan", "Ob", 30.0),
]
RESULTS = [
    ("Na", "x_PEPFAR_1", 60.0), ("Na", "x_PEPFAR_2", 30.0), ("Na", "x_MISAU", 30.0),
    ("Nb", "x_PEPFAR_1", 10.0), ("Nb", "x_MISAU", 5.0), ("Nb", "other", 5.0),
    ("Nc", "PEPFAR_1", 100.0), ("Nc", "x_PEPFAR_2", 200.0), ("Nc", "x_MISAU", 100.0),
    ("Nd", "x_PEPFAR_1", 180.0), ("Sa", "x_PEPFAR_1", 100.0), ("Sb", "x_PEPFAR_1", None),
    ("Sc", "x_MISAU", 5.0), ("Sd", "x_MISAU", 5.0), ("Ea", "x_MISAU", 50.0), ("Eb", "x_MISAU", 0.0),
    ("Wa", "x_MISAU", 80.0), ("Wb", "x_MISAU", 10.0), ("Oa", "x_MISAU", 15.0), ("Ob", "x_MISAU", 5.0),
]
PARENTS = [("North", 1000.0, 1100.0), ("South", 300.0, 360.0), ("East", 90.0, 95.0), ("West", 50.0, 100.0)]
SHARES = [
    ("North", "Na", 0.25, 0.75), ("North", "Nb", 0.5, 0.5), ("North", "Nc", 0.25, 0.75),
    ("North", "Nd", 0.25, 0.75), ("South", "Sb", 0.0, 1.0),
]
PROFILE = [("North", "F_0_1", 0.25), ("North", "M_50", 0.75), ("South", "F_15_19", 1.0)]

PERIOD1 = {
    "Na": 120, "Nb": 396, "Nc": 220, "Nd": 264, "Sa": 225, "Sb": 75,
    "Ea": 50, "Eb": 0, "Wa": 80, "Wb": -30, "Oa": 15,
}
CAPPED = {**PERIOD1, "Nb": 200, "Nc": 3400 / 11, "Nd": 4080 / 11}
PERIOD2 = {**PERIOD1, "Nb": 441, "Nc": 245, "Nd": 294, "Sa": 270, "Sb": 90, "Wb": 20}


@pytest.fixture(scope="module")
def model1(spark):
    need = spark.createDataFrame(NEED, "province string, district string, need double")
    results = spark.createDataFrame(RESULTS, "district string, attribute string, value double")
    previous = need.filter(F.col("district") != "Sd").select(
        "province", "district", F.lit(1.0).alias("previous_target")
    )
    parents = spark.createDataFrame(PARENTS, "province string, target1 double, target2 double")
    shares = spark.createDataFrame(SHARES, "province string, district string, moh double, ip double")
    profile = prepare.decode_agesex_profile(
        spark.createDataFrame(PROFILE, "Province string, AgeSex string, Value double")
    )
    units = allocate.hold_saturated(need, results, previous)
    return {
        "need": need, "results": results, "parents": parents, "shares": shares,
        "profile": profile, "units": units,
    }


def _targets(df) -> dict:
    return {r["district"]: r["target"] for r in df.collect()}


def _close(got: dict, want: dict):
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-12, abs=1e-9), k


def test_period1_plain_allocation(model1):
    t = allocate.allocate_by_gap(model1["units"], model1["parents"], "target1")
    _close(_targets(t), PERIOD1)
    rows = {r["district"]: r for r in t.collect()}
    assert rows["Na"]["status"] == "held" and rows["Ea"]["status"] == "held"
    assert rows["Eb"]["coverage"] is None
    assert rows["Sa"]["coverage"] == pytest.approx(225 / 400)


def test_period1_capped_allocation(model1):
    t = allocate.allocate_capped(model1["units"], model1["parents"], "target1")
    _close(_targets(t), CAPPED)
    assert {r["district"] for r in t.filter(F.col("status") == "capped").collect()} == {"Nb"}


def test_iterative_capping_caps_until_none_exceeds(model1):
    t = allocate.allocate_capped_iterative(model1["units"], model1["parents"], "target1")
    got = _targets(t)
    # North: Nb capped first (200); then Nc and Nd share 680 by gaps 100 and 120, and
    # Nd's 680 * 120 / 220 = 370.9 exceeds its need of 300, so Nd is capped too and Nc takes 380.
    want = {**PERIOD1, "Nb": 200, "Nd": 300, "Nc": 380}
    _close(got, want)


def test_period2_chains_on_period1(model1):
    p1 = allocate.allocate_by_gap(model1["units"], model1["parents"], "target1")
    units2 = allocate.hold_saturated(model1["need"], model1["results"], allocate.as_previous(p1))
    p2 = allocate.allocate_by_gap(units2, model1["parents"], "target2")
    _close(_targets(p2), PERIOD2)
    prev = {r["district"]: r["previous_target"] for r in p2.collect()}
    assert prev["Nb"] == 396


def test_splits(model1):
    t = allocate.allocate_by_gap(model1["units"], model1["parents"], "target1")
    fixed = {r["district"]: (r["moh_target"], r["ip_target"]) for r in split.split_fixed_shares(t, model1["shares"]).collect()}
    assert fixed == {"Na": (30, 90), "Nb": (198, 198), "Nc": (55, 165), "Nd": (66, 198), "Sb": (0, 75)}
    observed = split.split_observed_shares(split.split_fixed_shares(t, model1["shares"]), model1["results"])
    got = {(r["district"], r["attribute"]): r["phase_target"] for r in observed.collect()}
    assert got == {
        ("Na", "x_PEPFAR_1"): 60, ("Na", "x_PEPFAR_2"): 30, ("Nb", "x_PEPFAR_1"): 198,
        ("Nc", "x_PEPFAR_2"): 165, ("Nd", "x_PEPFAR_1"): 198, ("Sb", "x_PEPFAR_1"): None,
    }
    strata = split.split_parent_profile(t, model1["profile"])
    got = {(r["district"], r["sex"], r["age"]): r["agesex_target"] for r in strata.collect()}
    assert got == {
        ("Na", "Female", "<01"): 30, ("Na", "Male", "50+"): 90, ("Nb", "Female", "<01"): 99,
        ("Nb", "Male", "50+"): 297, ("Nc", "Female", "<01"): 55, ("Nc", "Male", "50+"): 165,
        ("Nd", "Female", "<01"): 66, ("Nd", "Male", "50+"): 198, ("Sa", "Female", "15-19"): 225,
        ("Sb", "Female", "15-19"): 75,
    }


def test_tree(model1):
    t = allocate.allocate_by_gap(model1["units"], model1["parents"], "target1")
    branch = model1["shares"].unpivot(["province", "district"], ["moh", "ip"], "branch", "share")
    tree = split.allocate_tree(
        t, branch, split.branch_weights(model1["results"]), split.split_parent_profile(t, model1["profile"])
    )
    rows = tree.collect()
    assert len(rows) == 20
    assert sum(r["final_target"] for r in rows if r["final_target"] is not None) == pytest.approx(835)
    lost = [r for r in rows if r["district"] == "Sa"]
    assert len(lost) == 1 and lost[0]["province"] is None and lost[0]["new_target"] is None
    phase = {}
    for r in rows:
        if r["district"] == "Nb" and r["phase_alloc"] is not None:
            phase[r["attribute"]] = r["phase_alloc"]
    assert phase == {"x_PEPFAR_1": 198, "x_MISAU": 99}


def test_audits(model1):
    rem = allocate.parent_remainder(model1["units"], model1["parents"], "target1")
    s = audit.allocation_summary(rem).first()
    assert (s["total"], s["held"], s["remaining"]) == (1440, 250, 1190)
    t = allocate.allocate_by_gap(model1["units"], model1["parents"], "target1")
    rec = audit.reconcile_parent_totals(t, model1["parents"], "target1")
    total = rec.filter(F.col("level") == "total").first()
    assert (total["expected"], total["actual"]) == (1440, 1415)
    per = {r["province"]: r for r in rec.filter(F.col("level") == "province").collect()}
    assert per["East"]["diff"] == -40 and per["North"]["diff"] == 0
    assert per["Orphan"]["actual"] == 15 and per["Orphan"]["expected"] is None and per["Orphan"]["diff"] is None
    capped = allocate.allocate_capped(model1["units"], model1["parents"], "target1")
    rr = {(r["method"], r["province"]): r for r in audit.reconcile_remainder(rem, t, capped).collect()}
    east = rr[("gap", "East")]
    assert east["expected"] == 40 and east["actual"] == 0 and not east["ok"]
    assert rr[("gap", "North")]["ok"] and rr[("capped", "North")]["ok"]
    assert sum(r["expected"] for (m, _), r in rr.items() if m == "gap" and r["expected"] is not None) == 1190
    assert sum(r["actual"] for (m, _), r in rr.items() if m == "gap") == 1150


def test_growth_vs_baseline(spark):
    keys = ["district", "age", "sex"]
    new = spark.createDataFrame(
        [("Na", "<01", "Female", 30.0), ("Na", "50+", "Male", 90.0)], "district string, age string, sex string, new_target double"
    )
    base = spark.createDataFrame(
        [("Na", "<01", "Female", 24.0), ("Na", "50+", "Male", 0.0)], "district string, age string, sex string, baseline double"
    )
    got = {r["age"]: r["growth"] for r in metrics.growth_vs_baseline(new, base, keys).collect()}
    assert got == {"<01": pytest.approx(0.25), "50+": None}


CELLS = [
    ("X", "15-19", "Female", 100.0, 40.0, 60.0), ("Y", "15-19", "Female", 80.0, 60.0, 70.0),
    ("Z", "15-19", "Female", 15.0, 20.0, 20.0), ("X", "15-19", "Male", 90.0, 30.0, 50.0),
    ("Y", "15-19", "Male", 50.0, 30.0, 35.0), ("Z", "15-19", "Male", None, 10.0, 10.0),
    ("X", "50+", "Male", 10.0, 10.0, 15.0),
]
STRATA = [("P", "15-19", "Female", 180.0), ("P", "15-19", "Male", 120.0), ("P", "50+", "Male", 20.0)]


def _model2(spark, keep_saturated=False):
    rows = [("P", *c) for c in CELLS]
    df = spark.createDataFrame(
        rows, "province string, district string, age string, sex string, need double, result double, earlier_target double"
    )
    need = df.select("province", "district", "age", "sex", "need")
    base = df.select("province", "district", "age", "sex", "result", "earlier_target")
    targets = spark.createDataFrame(STRATA, "province string, age string, sex string, target2 double")
    cells = increment.join_cells(need, base)
    weights = increment.stratum_increment_weights(cells, targets)
    plan = increment.stratum_plan(weights, base)
    return weights, increment.interim_stratum_targets(plan), increment.allocate_increment(cells, plan, keep_saturated)


def test_model2_strata(spark):
    weights, interim, _ = _model2(spark)
    w = {(r["age"], r["sex"]): r["weight"] for r in weights.collect()}
    assert w == {("15-19", "Female"): pytest.approx(1 / 2), ("15-19", "Male"): pytest.approx(5 / 12), ("50+", "Male"): pytest.approx(1 / 12)}
    t1 = {(r["age"], r["sex"]): r["target1"] for r in interim.collect()}
    assert t1 == {("15-19", "Female"): pytest.approx(150), ("15-19", "Male"): pytest.approx(95), ("50+", "Male"): pytest.approx(15)}


def test_model2_cells(spark):
    _, _, t = _model2(spark)
    got = {(r["district"], r["sex"]): r for r in t.collect()}
    assert set(got) == {("X", "Female"), ("Y", "Female"), ("Z", "Female"), ("X", "Male"), ("Y", "Male"), ("Z", "Male")}
    want = {
        ("X", "Female"): (62.5, 85, 0.625, 0.85, 0.36),
        ("Y", "Female"): (67.5, 75, 0.84375, 0.9375, 1 / 9),
        ("Z", "Female"): (20, 20, 4 / 3, 4 / 3, 0),
        ("X", "Male"): (48.75, 67.5, 13 / 24, 0.75, 5 / 13),
        ("Y", "Male"): (36.25, 42.5, 0.725, 0.85, 5 / 29),
    }
    for k, (t1, t2, c1, c2, g) in want.items():
        r = got[k]
        assert (r["target1"], r["target2"], r["coverage1"], r["coverage2"], r["growth"]) == pytest.approx((t1, t2, c1, c2, g)), k
    z = got[("Z", "Male")]
    assert z["target1"] is None and z["target2"] is None
    assert got[("Z", "Female")]["net_new1"] == 20
    totals = increment.model2_totals(t).first()
    assert (totals[0], totals[1]) == pytest.approx((235, 290))


def test_model2_keeps_saturated_strata_on_request(spark):
    _, _, t = _model2(spark, keep_saturated=True)
    row = t.filter((F.col("age") == "50+")).collect()
    assert len(row) == 1 and row[0]["target1"] == 10 and row[0]["target2"] == 10


def test_label_cleaning(spark):
    df = spark.createDataFrame(
        [("Alpha [#x] [id1]",), ("Alpha\t[x]",), ("[x]",), ("Alpha",), (None,)], "psnu string"
    )
    got = [r[0] for r in df.select(clean_unit_label("psnu")).collect()]
    assert got == ["Alpha", "Alpha", "", "Alpha", None]


def test_recode_is_exact_match(spark):
    aliases = read_table(spark, os.path.join(data_root(), "sf0.01"), "label_aliases")
    given = [r for r in aliases.collect() if r["field"] == "district"]
    assert given
    want = []
    for r in given:
        want += [(r["alias"], r["canonical"]), (f" {r['alias']}", f" {r['alias']}"), (r["alias"].upper() + "#", r["alias"].upper() + "#")]
    want.append(("not an alias", "not an alias"))
    names = spark.createDataFrame([(raw, raw) for raw, _ in want], "raw string, name string")
    got = prepare.recode(names, "name", aliases, "district").select("raw", "name").collect()
    assert sorted(map(tuple, got)) == sorted(want)
    # An alias of one field leaves the others alone.
    got = prepare.recode(names, "name", aliases.filter("field = 'district'"), "province").select("raw", "name").collect()
    assert all(r["raw"] == r["name"] for r in got)


def test_partner_amount_of_a_name_in_two_provinces(spark):
    branches = spark.createDataFrame([("North", "Twin", 30.0), ("South", "Twin", 10.0), ("South", "Solo", 5.0)],
                                     "province string, district string, ip_target double")
    results = spark.createDataFrame([("Twin", "Phase_PEPFAR_1", 1.0), ("Twin", "Phase_PEPFAR_2", 3.0), ("Solo", "Phase_PEPFAR_1", 2.0)],
                                    "district string, attribute string, value double")
    got = {(r["province"], r["district"], r["attribute"]): (r["ip_target"], r["phase_target"])
           for r in split.split_observed_shares(branches, results).collect()}
    assert got == {
        ("North", "Twin", "Phase_PEPFAR_1"): (30.0, 7.5), ("North", "Twin", "Phase_PEPFAR_2"): (30.0, 22.5),
        ("South", "Twin", "Phase_PEPFAR_1"): (10.0, 2.5), ("South", "Twin", "Phase_PEPFAR_2"): (10.0, 7.5),
        ("South", "Solo", "Phase_PEPFAR_1"): (5.0, 5.0),
    }


def test_weight_sums_of_a_name_in_two_provinces(spark):
    # "Twin" lies in two provinces with equal shares, "Solo" has no ministry results, "Bare" no shares at all.
    targets = spark.createDataFrame([("North", "Twin", 8.0), ("South", "Twin", 4.0), ("South", "Solo", 2.0), ("South", "Bare", 1.0)],
                                    "province string, district string, target double")
    shares = spark.createDataFrame(
        [(p, d, b, s) for p, d in (("North", "Twin"), ("South", "Twin"), ("South", "Solo")) for b, s in (("moh", 0.25), ("ip", 0.75))],
        "province string, district string, branch string, share double")
    results = spark.createDataFrame([("Twin", "a_PEPFAR_1", 1.0), ("Twin", "a_PEPFAR_2", 3.0), ("Twin", "a_MISAU", 5.0), ("Solo", "a_PEPFAR_1", 2.0)],
                                    "district string, attribute string, value double")
    profile = spark.createDataFrame([("North", "F", "50+", 0.5), ("North", "M", "50+", 0.5), ("South", "F", "50+", None)],
                                    "province string, sex string, age string, share double")
    weights = split.branch_weights(results)
    branches = split.tree_branches(targets, shares)
    tree = split.allocate_tree(targets, shares, weights, split.split_parent_profile(targets, profile))
    got = {tuple(r)[:4]: tuple(r)[4:] for r in audit.weight_sums(branches, split.tree_phases(branches, weights), tree).collect()}
    assert got == {
        ("ip", "North", "Twin", None): (1.0, 2), ("ip", "South", "Twin", None): (1.0, 2), ("ip", "South", "Solo", None): (1.0, 2),
        ("ip", "South", "Bare", None): (None, 1),
        ("phase", "North", "Twin", None): (2.0, 3), ("phase", "South", "Twin", None): (2.0, 3), ("phase", "South", "Solo", None): (1.0, 1),
        # The last step joins by name alone, so either Twin meets the three age/sex rows of both provinces.
        ("agesex", "North", "Twin", "ip"): (None, 6), ("agesex", "North", "Twin", "moh"): (None, 3),
        ("agesex", "South", "Twin", "ip"): (None, 6), ("agesex", "South", "Twin", "moh"): (None, 3),
        ("agesex", "South", "Solo", "ip"): (None, 1), ("agesex", None, "Bare", None): (None, 1),
    }


def test_profile_codes(spark):
    codes = ["F_0_1", "M_1_4", "F_5_9", "M_10_14", "F_45_49", "M_50", "U_99"]
    df = spark.createDataFrame([(c,) for c in codes], "code string")
    got = [(r[0], r[1]) for r in df.select(decode_sex("code"), decode_age("code")).collect()]
    assert got == [
        ("Female", "<01"), ("Male", "01-04"), ("Female", "05-09"), ("Male", "10-14"),
        ("Female", "45-49"), ("Male", "50+"), ("U", "_99"),
    ]
