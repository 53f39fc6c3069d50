"""Model 2: share only the growth over current results, at district x age x sex grain.

Strata are (province, age, sex). Each stratum's period-2 increment is its
target minus its current result; period 1 is reshaped to follow the same
mix of increments. Within a stratum the increment is shared among *open*
cells (need above result) by gap; cells at or above need keep their result.

Stratum and province quantities are ``groupBy`` aggregates joined back on
their keys (no windows), so a large province or stratum is aggregated
partially on every map task rather than in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apportion.functions import ratio, sum0, sum_strict

STRATUM = ["province", "age", "sex"]
CELL = ["province", "district", "age", "sex"]

INCREMENT_COLUMNS = (
    "province", "district", "age", "sex", "need", "result", "stratum_result", "gap", "open_flag",
    "denominator", "weight", "target1_stratum", "increment1_stratum", "net_new1", "target1",
    "increment1", "coverage1", "target2_stratum", "increment2_stratum", "net_new2", "target2",
    "increment2", "coverage2", "growth",
)


def join_cells(cell_need: DataFrame, cell_baseline: DataFrame) -> DataFrame:
    """Cells with both need and baseline rows."""
    return cell_need.select(*CELL, "need").join(
        cell_baseline.select(*CELL, "result", "earlier_target"), CELL
    )


def stratum_increment_weights(cells: DataFrame, stratum_targets: DataFrame) -> DataFrame:
    """Per stratum: strict-sum result, period-2 increment and its share of the province's increment."""
    strata = cells.groupBy(*STRATUM).agg(sum_strict("result").alias("stratum_result"))
    strata = strata.join(stratum_targets.select(*STRATUM, "target2"), STRATUM)
    strata = strata.withColumn("increment2", F.col("target2") - F.col("stratum_result"))
    base = strata.groupBy("province").agg(F.sum("increment2").alias("_base"))
    return strata.join(base, "province").select(
        *STRATUM, "stratum_result", "target2", "increment2", ratio("increment2", "_base").alias("weight")
    )


def stratum_plan(weights: DataFrame, cell_baseline: DataFrame) -> DataFrame:
    """Both periods' stratum targets and increments, one row per stratum.

    Period 1 follows period 2's mix of increments. The province's period-1
    total sums the earlier targets of *all* its baseline cells; its base
    result sums only the strata that were kept.
    """
    pt1 = cell_baseline.groupBy("province").agg(sum0("earlier_target").alias("province_target1"))
    pr = weights.groupBy("province").agg(sum0("stratum_result").alias("province_result"))
    j = weights.join(pt1, "province").join(pr, "province")
    inc1 = (F.col("province_target1") - F.col("province_result")) * F.col("weight")
    return j.select(
        *STRATUM,
        "stratum_result",
        "province_target1",
        "province_result",
        inc1.alias("increment1_stratum"),
        (inc1 + F.col("stratum_result")).alias("target1_stratum"),
        F.col("increment2").alias("increment2_stratum"),
        F.col("target2").alias("target2_stratum"),
    )


def interim_stratum_targets(plan: DataFrame) -> DataFrame:
    """The period-1 side of a stratum plan."""
    return plan.select(
        *STRATUM,
        "province_target1",
        "province_result",
        F.col("increment1_stratum").alias("increment1"),
        F.col("target1_stratum").alias("target1"),
    )


def allocate_increment(cells: DataFrame, plan: DataFrame, keep_saturated: bool = False) -> DataFrame:
    """Cell targets for both periods.

    Open cells (flag 1) take ``weight x stratum increment`` on top of their
    result; held cells (flag 0) keep their result; cells with unknown need
    or result (flag null) get nulls. Strata with no open cell drop out
    unless ``keep_saturated``, which keeps their cells at their result.
    """
    c = cells.join(plan, STRATUM)
    gap = F.col("need") - F.col("result")
    flag = F.when(gap > 0, F.lit(1)).when(gap <= 0, F.lit(0))
    c = c.withColumn("gap", gap).withColumn("open_flag", flag)
    den = c.filter(F.col("open_flag") == 1).groupBy(*STRATUM).agg(F.sum("gap").alias("denominator"))
    c = c.join(den, STRATUM, "left" if keep_saturated else "inner")
    c = c.withColumn("weight", ratio("gap", "denominator"))
    saturated = F.col("denominator").isNull()
    opened = F.col("open_flag") == 1
    held = F.col("open_flag") == 0
    cols = {}
    for k in (1, 2):
        net = F.col("weight") * F.col(f"increment{k}_stratum")
        net_new = (
            F.when(saturated, F.col("result"))
            .when(opened, net)
            .when(held, F.col("result"))
        )
        target = (
            F.when(saturated, F.col("result"))
            .when(opened, net + F.col("result"))
            .when(held, F.col("result"))
        )
        cols[f"net_new{k}"] = net_new
        cols[f"target{k}"] = target
    c = c.withColumns(cols)
    c = c.withColumns(
        {
            "increment1": F.when(saturated, F.lit(0.0)).otherwise(F.col("target1") - F.col("result")),
            "increment2": F.when(saturated, F.lit(0.0)).otherwise(F.col("target2") - F.col("result")),
            "coverage1": ratio("target1", "need"),
            "coverage2": ratio("target2", "need"),
            "growth": ratio(F.col("target2") - F.col("target1"), "target1"),
        }
    )
    return c.select(*INCREMENT_COLUMNS)


def model2_totals(targets: DataFrame) -> DataFrame:
    """Grand totals of both periods' cell targets and of the results (one row)."""
    return targets.agg(
        sum0("target1").alias("total1"),
        sum0("target2").alias("total2"),
        sum0("result").alias("result_total"),
        F.count(F.lit(1)).alias("n_cells"),
    )


def model2_stratum_check(targets: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Per stratum: do open cells' targets plus the other known cells' results rebuild the stratum targets?"""
    opened = F.col("open_flag") == 1
    known_other = ~F.coalesce(opened, F.lit(False)) & F.col("need").isNotNull()
    agg = targets.groupBy(*STRATUM).agg(
        F.max("target1_stratum").alias("expected1"),
        F.max("target2_stratum").alias("expected2"),
        (sum0(F.when(opened, F.col("target1"))) + sum0(F.when(known_other, F.col("result")))).alias("actual1"),
        (sum0(F.when(opened, F.col("target2"))) + sum0(F.when(known_other, F.col("result")))).alias("actual2"),
    )
    out = agg
    for k in (1, 2):
        diff = F.col(f"actual{k}") - F.col(f"expected{k}")
        tol = F.lit(tolerance) * F.greatest(F.lit(1.0), F.abs(F.col(f"expected{k}")))
        out = out.withColumn(f"diff{k}", diff).withColumn(f"ok{k}", F.abs(diff) <= tol)
    return out.select(
        *STRATUM, "expected1", "actual1", "diff1", "ok1", "expected2", "actual2", "diff2", "ok2"
    )
