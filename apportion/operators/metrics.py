"""Planning metrics over allocation results: growth, roll-ups, rankings, quantiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apportion.functions import ratio, sum0


def growth_vs_baseline(new: DataFrame, baseline: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``(new - baseline) / baseline`` for keys present on both sides.

    ``new`` carries ``new_target``, ``baseline`` carries ``baseline``.
    """
    j = new.select(*keys, "new_target").join(baseline.select(*keys, "baseline"), list(keys))
    return j.select(
        *keys,
        "baseline",
        "new_target",
        ratio(F.col("new_target") - F.col("baseline"), "baseline").alias("growth"),
    )


def district_growth(period1: DataFrame, period2: DataFrame) -> DataFrame:
    """Growth of each unit's target from period 1 to period 2."""
    a = period1.select("province", "district", F.col("target").alias("target1"))
    b = period2.select("province", "district", F.col("target").alias("target2"))
    j = a.join(b, ["province", "district"])
    return j.select(
        "province",
        "district",
        "target1",
        "target2",
        ratio(F.col("target2") - F.col("target1"), "target1").alias("growth"),
    )


def province_rollup(targets_by_period: DataFrame) -> DataFrame:
    """Need, result and both periods' targets per province plus an overall row (null province).

    Input rows carry ``period``; need and result come from period 1.
    """
    p1 = F.col("period") == 1
    p2 = F.col("period") == 2
    g = targets_by_period.rollup("province").agg(
        sum0(F.when(p1, F.col("need"))).alias("need"),
        sum0(F.when(p1, F.col("result"))).alias("result"),
        sum0(F.when(p1, F.col("target"))).alias("target1"),
        sum0(F.when(p2, F.col("target"))).alias("target2"),
    )
    return g.select(
        "province",
        "need",
        "result",
        "target1",
        "target2",
        ratio("target1", "need").alias("coverage1"),
        ratio("target2", "need").alias("coverage2"),
    )


def largest_gaps(units: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` open units by gap per province (ties by district, binary order).

    ``row_number() <= k`` lets Spark insert a partial per-group limit before
    the shuffle, so each province sends at most ``k`` rows per map task.
    """
    opened = units.filter(F.col("status") == "open").select(
        "province", "district", (F.col("need") - F.col("result")).alias("gap")
    )
    w = Window.partitionBy("province").orderBy(F.col("gap").desc(), F.col("district").asc())
    ranked = opened.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select("province", "rank", "district", "gap")


def coverage_quantiles(targets: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of unit coverage per province.

    ``percentile_approx`` merges fixed-size sketches, so it is partial on
    the map side; rank error is at most ``n / accuracy``.
    """
    t = targets.filter(F.col("coverage").isNotNull())
    return t.groupBy("province").agg(
        F.count(F.lit(1)).alias("n_units"),
        F.percentile_approx("coverage", 0.5, accuracy).alias("p50"),
        F.percentile_approx("coverage", 0.9, accuracy).alias("p90"),
    )


def target_anomalies(targets: DataFrame) -> DataFrame:
    """Units whose target is negative, below their result or above their need."""
    t = targets.filter(F.col("target").isNotNull())
    neg = F.col("target") < 0
    below = F.col("target") < F.col("result")
    above = F.col("target") > F.col("need")
    flagged = t.select(
        "province",
        "district",
        "target",
        F.coalesce(neg, F.lit(False)).alias("negative"),
        F.coalesce(below, F.lit(False)).alias("below_result"),
        F.coalesce(above, F.lit(False)).alias("above_need"),
    )
    return flagged.filter(F.col("negative") | F.col("below_result") | F.col("above_need"))


def partner_targets_by_province(split: DataFrame) -> DataFrame:
    """Ministry and partner amounts summed per (period, province)."""
    return split.groupBy("period", "province").agg(
        sum0("moh_target").alias("moh_target"),
        sum0("ip_target").alias("ip_target"),
        F.count(F.lit(1)).alias("n_units"),
    )


def tree_rollup(tree: DataFrame) -> DataFrame:
    """Final tree targets per (province, branch, age, sex); null keys form their own group."""
    return tree.groupBy("province", "ip_type", "age", "sex").agg(
        F.sum("final_target").alias("final_target"),
        F.count(F.lit(1)).alias("n_leaves"),
    )
