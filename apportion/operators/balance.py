"""Cell targets that add up to two sets of totals at once: those of the units and those of the strata.

A cell's target is its need times a factor of its unit times a factor of its
stratum. A province has few strata but any number of units, so only the strata's
factors are kept between passes. A pass derives each unit's factor from them, adds
up per task how far the strata miss their totals, and takes one Newton step on the
sums of these parts.

Some totals can't be met together: if units whose cells all lie in some strata need
more than these strata hold, no factors help. The factors then drift apart without
end, and their order sets such strata apart from the rest. So every pass also tests
the sets of strata with the lowest factors, which ends the search with a proof.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apportion.functions import ratio
from apportion.session import checkpoint_root

MAX_PASSES = 100
EXACT, ENOUGH = 1e-10, 1e-6
"""Largest error of a stratum, as a share of its total: to stop at once, and to accept after the last pass."""
LONGEST_STEP = 20.0

OPEN, MET, UNMET = "open", "met", "unmet"
_STATE = ("province string, totals array<double>, factors array<double>, step array<double>,"
          " loss double, error double, status string")
_PART = "province string, totals array<double>, factors array<double>, step array<double>, loss double, sums array<double>"


def _part(units: pd.DataFrame) -> np.ndarray:
    """What some units of one province add to the sums: loss, units by reach, strata sums, and their products."""
    first = units.iloc[0]
    totals = np.asarray(first["totals"], float)
    x = np.asarray(first["factors"], float) + np.asarray(first["step"], float)
    n, total = len(totals), units["unit_total"].to_numpy(float)
    need = np.zeros((len(units), n))
    row = np.repeat(np.arange(len(units)), units["strata"].map(len))
    np.add.at(need, (row, np.concatenate(units["strata"].to_list())), np.concatenate(units["needs"].to_list()))
    need[:, totals <= 0] = 0.0
    rank = np.empty(n, int)
    rank[np.argsort(x, kind="stable")] = np.arange(1, n + 1)
    reach = np.bincount(np.where(need > 0, rank, 0).max(axis=1), total, n + 1)
    some = need.any(axis=1)  # a unit without a usable stratum counts in `reach` alone
    need, total = need[some], total[some]
    with np.errstate(divide="ignore"):
        weight = np.log(need) + x
    top = weight.max(axis=1, initial=-np.inf)
    share = np.exp(weight - top[:, None])
    whole = share.sum(axis=1)
    share /= whole[:, None]
    loss = total @ (top + np.log(whole))
    return np.concatenate([[loss], reach, total @ share, ((share * total[:, None]).T @ share).ravel()])


def _parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row of sums per task and province."""
    sums: dict[str, list] = {}
    for batch in batches:
        for province, units in batch.groupby("province"):
            part = _part(units)
            if province in sums:
                sums[province][-1] += part
            else:
                sums[province] = [*units.iloc[0][["totals", "factors", "step", "loss"]], part]
    yield pd.DataFrame([(p, *s) for p, s in sums.items()], columns=["province", "totals", "factors", "step", "loss", "sums"])


def _advance(parts: pd.DataFrame) -> pd.DataFrame:
    """Judge one province's last step by the sums of all tasks and choose the next one."""
    first = parts.iloc[0]
    totals, factors, step = (np.asarray(first[c], float) for c in ("totals", "factors", "step"))
    n, x, sums = len(totals), factors + step, np.sum(parts["sums"].to_list(), axis=0)
    loss, reach, strata, products = sums[0] - totals @ x, sums[1:n + 2], sums[n + 2:2 * n + 2], sums[2 * n + 2:].reshape(n, n)
    # Units that reach no stratum beyond the k lowest must fit into these.
    bound, held = np.cumsum(reach), np.concatenate([[0.0], np.cumsum(totals[np.argsort(x, kind="stable")])])
    used = totals > 0
    error = float(np.max(np.abs(strata - totals)[used] / totals[used], initial=0.0))
    status = OPEN
    if np.any(bound - held > ENOUGH * (bound + held)):
        status = UNMET
    elif error <= EXACT:
        status = MET
    if status == OPEN and loss > first["loss"] + 1e-12 * totals.sum():
        x, loss, step = factors, first["loss"], step / 4  # too long a step: try a shorter one from the same place
    else:
        step = np.zeros(n)
        if status == OPEN:
            scale = np.sqrt(np.maximum(strata[used], 1e-300))
            curve = (np.diag(strata) - products)[np.ix_(used, used)] / np.outer(scale, scale)
            free = scale / np.linalg.norm(scale)  # equal changes of all factors change nothing
            curve += np.outer(free, free) + 1e-13 * np.eye(len(scale))
            step[used] = np.linalg.solve(curve, (totals - strata)[used] / scale) / scale
            step *= min(1.0, LONGEST_STEP / max(np.abs(step).max(), 1e-300))
        x = np.where(used, x - x[used].max(initial=-np.inf), 0.0) if used.any() else x
        loss = loss if np.isfinite(loss) else np.inf
    return pd.DataFrame([(first["province"], totals, x, step, loss, error, status)],
                        columns=["province", "totals", "factors", "step", "loss", "error", "status"])


def balance(cells: DataFrame) -> DataFrame:
    """Add `target` to cells and scale their `stratum_total` to the province's sum of unit totals.

    ``cells`` holds province, district, age, sex, need, district_total and stratum_total, with the
    totals repeated on each cell. Cells without need or without one of the totals are left out. Where a
    province's totals can't be met together, or one is negative, its rows stay with a null target.
    """
    checkpoint_root(cells.sparkSession)
    stratum, unit = ["province", "age", "sex"], ["province", "district"]
    cells = cells.filter((F.col("need") > 0) & F.col("district_total").isNotNull() & F.col("stratum_total").isNotNull()).checkpoint()
    units = cells.groupBy(*unit).agg(F.first("district_total").alias("unit_total"))
    sums = units.groupBy("province").agg(F.sum("unit_total").alias("_units"), F.min("unit_total").alias("_least"))
    strata = cells.groupBy(*stratum).agg(F.first("stratum_total").alias("_raw"))
    of_province = Window.partitionBy("province")
    raw = F.sum("_raw").over(of_province)
    scaled = F.col("_raw") * F.when((raw == 0) & (F.col("_units") == 0), 1.0).otherwise(ratio(F.col("_units"), raw))
    strata = strata.join(sums, "province").select(
        *stratum, "_units", "_least", scaled.alias("_total"),
        (F.row_number().over(of_province.orderBy("age", "sex")) - 1).alias("_stratum")).checkpoint()

    zeros = F.transform("totals", lambda t: F.lit(0.0))
    state = strata.groupBy("province").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("_stratum", "_total"))), lambda s: s["_total"]).alias("totals"),
        F.first("_units").alias("_units"), F.first("_least").alias("_least"))
    impossible = F.exists("totals", lambda t: t.isNull() | (t < 0)) | (F.col("_least") < 0)
    state = state.select(
        "province", "totals", zeros.alias("factors"), zeros.alias("step"), F.lit(float("inf")).alias("loss"), F.lit(0.0).alias("error"),
        F.when(impossible, UNMET).when(F.col("_units") == 0, MET).otherwise(OPEN).alias("status")).checkpoint()
    rows = cells.join(strata.select(*stratum, "_stratum"), stratum).filter(F.col("district_total") > 0).groupBy(*unit).agg(
        F.first("district_total").alias("unit_total"), F.collect_list(F.struct("_stratum", "need")).alias("_cells")).select(
        "province", "unit_total", F.col("_cells._stratum").alias("strata"), F.col("_cells.need").alias("needs")).checkpoint()

    settled = state.filter(F.col("status") != OPEN)
    for _ in range(MAX_PASSES):
        state = state.filter(F.col("status") == OPEN)
        if state.isEmpty():
            break
        parts = rows.join(state.drop("error", "status"), "province").mapInPandas(_parts, _PART)
        state = parts.groupBy("province").applyInPandas(_advance, _STATE).checkpoint()
        done = state.filter(F.col("status") != OPEN)
        if not done.isEmpty():
            settled = settled.unionByName(done)
    late = F.when(F.col("error") <= ENOUGH, MET).otherwise(UNMET)
    settled = settled.unionByName(state.filter(F.col("status") == OPEN).withColumn("status", late))

    found = cells.join(strata.select(*stratum, "_total", "_stratum"), stratum).join(settled.select("province", "factors", "status"), "province")
    weight = F.when(F.col("_total") > 0, F.col("need") * F.exp(F.get("factors", F.col("_stratum")))).otherwise(0.0)
    share = ratio(F.col("_weight"), F.sum("_weight").over(Window.partitionBy(*unit)))
    target = F.when(F.col("status") == MET, F.when(F.col("district_total") == 0, 0.0).otherwise(F.col("district_total") * share))
    return found.withColumn("_weight", weight).select(
        *unit, "age", "sex", "need", "district_total", F.col("_total").alias("stratum_total"), target.alias("target"))
