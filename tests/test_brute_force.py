"""Jobs without reference SQL, checked against plain re-computations of what they promise."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest

from apportion.plans import gross, sheets
from apportion.sources.tables import TABLE_SCHEMAS, table_path
from tests.conftest import data_root

FOLDERS = ["sf0.001", "odd"]


def _pdf(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns)


def _iterate_caps(units: pd.DataFrame, parents: pd.DataFrame) -> dict:
    """Pass-by-pass capping, one province at a time."""
    out = {}
    t_of = dict(zip(parents["province"], parents["target1"]))
    for prov, g in units.groupby("province", dropna=False):
        held = g[g["status"] == "held"]
        for _, r in held.iterrows():
            out[(prov, r["district"])] = r["result"]
        if prov not in t_of:
            continue
        T = t_of[prov]
        opened = g[g["status"] == "open"]
        capped = set()
        while True:
            r = None if T is None or (isinstance(T, float) and math.isnan(T)) else T - held["result"].sum() - opened[opened["district"].isin(capped)]["need"].sum()
            rest = opened[~opened["district"].isin(capped)]
            den = (rest["need"] - rest["result"]).sum()
            shares = {}
            for _, u in rest.iterrows():
                shares[u["district"]] = None if r is None or den == 0 else r * (u["need"] - u["result"]) / den
            newly = {d for d, s in shares.items() if s is not None and s >= opened.set_index("district").loc[d, "need"]}
            if not newly:
                break
            capped |= newly
        for _, u in opened.iterrows():
            d = u["district"]
            out[(prov, d)] = u["need"] if d in capped else shares.get(d)
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_iterative_capping_matches_pass_by_pass(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    units = _pdf(gross.hold_saturated(spark, data_dir))
    from apportion.plans.inputs import PlanningInputs

    parents = _pdf(PlanningInputs(spark, data_dir).parents)
    want = _iterate_caps(units, parents)
    got = {(r["province"], r["district"]): r["target"] for r in gross.iterative_capped_allocation(spark, data_dir).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        if v is None or (isinstance(v, float) and math.isnan(v)):
            assert got[k] is None, k
        else:
            assert got[k] == pytest.approx(v, rel=1e-9, abs=1e-6), k


@pytest.mark.parametrize("folder", FOLDERS)
def test_coverage_quantiles_within_rank_tolerance(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    t = _pdf(gross.allocate_by_gap(spark, data_dir))
    t = t[t["coverage"].notna()]
    got = _pdf(gross.coverage_quantiles_approx(spark, data_dir))
    assert set(got["province"]) == set(t["province"])
    for _, row in got.iterrows():
        cov = sorted(t[t["province"] == row["province"]]["coverage"])
        n = len(cov)
        assert row["n_units"] == n
        tol = max(1, math.ceil(0.01 * n))
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target_rank = q * n
            ranks = [i + 1 for i, v in enumerate(cov) if v == pytest.approx(row[col])]
            assert ranks, (row["province"], col)
            assert min(abs(r - target_rank) for r in ranks) <= tol + 1, (row["province"], col)


@pytest.mark.parametrize("folder", FOLDERS)
def test_input_validation_counts(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    got = _pdf(sheets.input_validation(spark, data_dir)).set_index(["table", "column"])
    for name, schema in TABLE_SCHEMAS.items():
        raw = pd.read_parquet(table_path(data_dir, name))
        repeated = len(raw) - len(raw.drop_duplicates())
        for f in schema.fields:
            row = got.loc[(name, f.name)]
            col = raw[f.name]
            assert row["n_rows"] == len(raw)
            assert row["n_null"] == col.isna().sum(), (name, f.name)
            assert row["n_repeated"] == repeated, name
            assert row["n_distinct"] == col.dropna().nunique(), (name, f.name)
            if f.dataType.simpleString() == "double":
                assert row["n_negative"] == (col.dropna() < 0).sum(), (name, f.name)
            else:
                assert pd.isna(row["n_negative"])


def _strict(series: pd.Series):
    return None if series.isna().any() else float(series.sum())


@pytest.mark.parametrize("folder", FOLDERS)
def test_reconcile_splits_stage_totals(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    units = _pdf(gross.allocate_by_gap(spark, data_dir))
    fixed = _pdf(gross.split_fixed_shares(spark, data_dir))
    observed = _pdf(gross.split_observed_shares(spark, data_dir))
    strata = _pdf(gross.split_parent_profile(spark, data_dir))
    tree = _pdf(gross.allocate_tree(spark, data_dir))
    want = {
        "units": _strict(units["target"]),
        "moh_ip": _strict(pd.concat([fixed["moh_target"], fixed["ip_target"]])),
        "moh_phases": _strict(pd.concat([fixed["moh_target"], observed["phase_target"]])),
        "agesex": _strict(strata["agesex_target"]),
        "tree": float(tree["final_target"].dropna().sum()),
    }
    got = {r["stage"]: r for r in gross.reconcile_splits(spark, data_dir).collect()}
    assert set(got) == set(want)
    for stage, total in want.items():
        if total is None:
            assert got[stage]["total"] is None, stage
        else:
            assert got[stage]["total"] == pytest.approx(total, rel=1e-9, abs=1e-6), stage
            if want["units"] is not None:
                assert got[stage]["diff"] == pytest.approx(total - want["units"], rel=1e-9, abs=1e-6)
