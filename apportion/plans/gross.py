"""Gross model jobs: province targets shared among districts, then split.

Every public function takes ``(spark, data_dir)`` (plus optional
parameters) and returns a DataFrame over the tables in ``data_dir``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apportion.operators import allocate, audit, metrics, split
from apportion.plans.inputs import PlanningInputs
from apportion.session import fresh_output_dir
from apportion.sources.sinks import write_partitioned, write_table


def hold_saturated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units that already meet their need (held) and the rest (open)."""
    return PlanningInputs(spark, data_dir).units


def parent_remainder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per province: period-1 target, amount held, remainder to share, unit counts."""
    x = PlanningInputs(spark, data_dir)
    return allocate.parent_remainder(x.units, x.parents, "target1")


def gap_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each open unit's share of its province's unmet need."""
    return allocate.gap_weights(PlanningInputs(spark, data_dir).units)


def allocate_by_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period-1 district targets: held keep their result, open share the remainder by gap."""
    return PlanningInputs(spark, data_dir).unit_targets(1)


def allocate_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period-1 targets with one pass capping open districts at their need."""
    x = PlanningInputs(spark, data_dir)
    return allocate.allocate_capped(x.units, x.parents, "target1")


def iterative_capped_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period-1 targets capped at need until no open district exceeds its need."""
    x = PlanningInputs(spark, data_dir)
    return allocate.allocate_capped_iterative(x.units, x.parents, "target1")


def period2_gross_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period-2 district targets with period-1 targets as the previous targets."""
    return PlanningInputs(spark, data_dir).unit_targets(2)


def target_scenarios(
    spark: SparkSession, data_dir: str, factors: Sequence[float] = (0.9, 1.0, 1.1)
) -> DataFrame:
    """Period-1 allocation with every province target scaled by each factor."""
    x = PlanningInputs(spark, data_dir)
    units = allocate.with_factors(x.units, factors)
    parents = allocate.scale_targets(x.parents, factors, "target1")
    t = allocate.allocate_by_gap(units, parents, "target1", scenario=["factor"])
    return t.select("factor", "province", "district", "status", "target", "coverage")


def district_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth of each district's gross target from period 1 to period 2."""
    x = PlanningInputs(spark, data_dir)
    return metrics.district_growth(x.unit_targets(1), x.unit_targets(2))


def _both_periods(x: PlanningInputs) -> DataFrame:
    return x.unit_targets(1).withColumn("period", F.lit(1)).unionByName(
        x.unit_targets(2).withColumn("period", F.lit(2))
    )


def province_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Need, result and both periods' targets per province and overall, with coverage."""
    return metrics.province_rollup(_both_periods(PlanningInputs(spark, data_dir)))


def largest_gaps(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` open districts with the largest unmet need in each province."""
    return metrics.largest_gaps(PlanningInputs(spark, data_dir).units, k)


def coverage_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of district coverage per province."""
    return metrics.coverage_quantiles(PlanningInputs(spark, data_dir).unit_targets(1))


def target_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Districts whose period-1 target is negative, below result or above need."""
    return metrics.target_anomalies(PlanningInputs(spark, data_dir).unit_targets(1))


def dropped_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Districts that fall out of the period-1 allocation, with the first reason."""
    x = PlanningInputs(spark, data_dir)
    return audit.dropped_units(x.unit_need, x.phase_results, x.previous, x.parents)


def allocation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall period-1 target, amount held and amount left to share."""
    return audit.allocation_summary(parent_remainder(spark, data_dir))


def reconcile_remainder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per province: open targets against the remainder, plain and capped allocations."""
    x = PlanningInputs(spark, data_dir)
    rem = allocate.parent_remainder(x.units, x.parents, "target1")
    capped = allocate.allocate_capped(x.units, x.parents, "target1")
    return audit.reconcile_remainder(rem, x.unit_targets(1), capped)


def reconcile_parent_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed district targets against each province's target, and overall."""
    x = PlanningInputs(spark, data_dir)
    return audit.reconcile_parent_totals(x.unit_targets(1), x.parents, "target1")


def split_fixed_shares(spark: SparkSession, data_dir: str, period: int = 1) -> DataFrame:
    """District targets split between ministry and partner by fixed shares."""
    return PlanningInputs(spark, data_dir).fixed_split(period)


def split_observed_shares(spark: SparkSession, data_dir: str, period: int = 1) -> DataFrame:
    """Partner amounts split across phases in proportion to current partner results."""
    return PlanningInputs(spark, data_dir).observed_split(period)


def split_parent_profile(spark: SparkSession, data_dir: str, period: int = 1) -> DataFrame:
    """District targets split across age/sex groups by the province profile."""
    return PlanningInputs(spark, data_dir).strata_split(period)


def branch_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phase weights per district for the ministry and partner branches."""
    return PlanningInputs(spark, data_dir).phase_weights


def allocate_tree(spark: SparkSession, data_dir: str, period: int = 1) -> DataFrame:
    """District targets down branch, phase and age/sex, with each level's weight and amount."""
    return PlanningInputs(spark, data_dir).tree(period)


def capped_tree(spark: SparkSession, data_dir: str, period: int = 1, out_dir: str | None = None) -> DataFrame:
    """Branch, phase and age/sex targets under district targets that are capped at need.

    Writes the capped district targets, their splits and the tree, and
    returns the tree. ``out_dir`` defaults to a fresh folder under the
    session's checkpoint directory. A table there is replaced.
    """
    x = PlanningInputs(spark, data_dir)
    out = (out_dir or fresh_output_dir(spark, "capped-tree")).rstrip("/")
    capped = allocate.allocate_capped_iterative(x.units, x.parents, f"target{period}")
    t = spark.read.parquet(write_table(capped, f"{out}/district_targets"))
    fixed = split.split_fixed_shares(t, x.shares)
    strata = split.split_parent_profile(t, x.profile)
    write_table(fixed, f"{out}/partner")
    write_table(split.split_observed_shares(fixed, x.phase_results), f"{out}/phase")
    write_table(strata, f"{out}/agesex")
    return spark.read.parquet(
        write_table(split.allocate_tree(t, x.branch_shares, x.phase_weights, strata), f"{out}/tree")
    )


def tree_rollup(spark: SparkSession, data_dir: str, period: int = 1) -> DataFrame:
    """Tree final targets per province, branch, age and sex."""
    return metrics.tree_rollup(PlanningInputs(spark, data_dir).tree(period))


def weight_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sums of the split weights after each step of the tree (period 1)."""
    x = PlanningInputs(spark, data_dir)
    branches = split.tree_branches(x.unit_targets(1), x.branch_shares)
    return audit.weight_sums(branches, split.tree_phases(branches, x.phase_weights), x.tree(1))


def reconcile_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total after each period-1 split stage against the district total."""
    x = PlanningInputs(spark, data_dir)
    return audit.reconcile_splits(
        x.unit_targets(1), x.fixed_split(1), x.observed_split(1), x.strata_split(1), x.tree(1)
    )


def _growth_frame(x: PlanningInputs, periods: Sequence[int] = (1, 2)) -> DataFrame:
    baseline = x.cell_baseline.select(
        "province", "district", "age", "sex", F.col("earlier_target").alias("baseline")
    )
    keys = ["period", "province", "district", "age", "sex"]
    out = None
    for k in periods:
        new = x.strata_split(k).select(
            F.lit(k).alias("period"), "province", "district", "age", "sex",
            F.col("agesex_target").alias("new_target"),
        )
        b = baseline.withColumn("period", F.lit(k))
        g = metrics.growth_vs_baseline(new, b, keys)
        out = g if out is None else out.unionByName(g)
    return out


def growth_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth of each district x age x sex target over the earlier period-1 target."""
    return _growth_frame(PlanningInputs(spark, data_dir))


def partner_targets_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ministry and partner targets per province for both periods."""
    x = PlanningInputs(spark, data_dir)
    both = x.fixed_split(1).withColumn("period", F.lit(1)).unionByName(
        x.fixed_split(2).withColumn("period", F.lit(2))
    )
    return metrics.partner_targets_by_province(both)


def run_gross_model(spark: SparkSession, data_dir: str, out_dir: str, periods: Sequence[int] = (1, 2)) -> dict[str, str]:
    """Run the whole gross model and write every result table under ``out_dir``.

    Tables (each partitioned by ``period``; rerunning a period replaces
    that period's partitions whole): ``district_targets``, ``partner``,
    ``phase``, ``agesex``, ``tree``, ``growth`` and the audit
    ``parent_totals``. District targets of all periods are written at once,
    so both periods share the shuffles of their need and results, and are
    read back; each split table is then written once for all periods.
    Without period 1, period 2 chains on the targets written for it earlier.
    """
    x = PlanningInputs(spark, data_dir)
    out = out_dir.rstrip("/")
    paths = {n: f"{out}/{n}" for n in ("district_targets", "partner", "phase", "agesex", "tree", "growth", "parent_totals")}
    baseline = x.cell_baseline.select(
        "province", "district", "age", "sex", F.col("earlier_target").alias("baseline")
    )

    def written(period: int) -> DataFrame:
        return spark.read.parquet(paths["district_targets"]).filter(F.col("period") == period).drop("period")

    if 1 in periods:
        units = {period: x.unit_targets(period) for period in sorted(periods)}
    else:
        units2 = allocate.hold_saturated(x.unit_need, x.phase_results, allocate.as_previous(written(1)))
        units = {period: allocate.allocate_by_gap(units2, x.parents, f"target{period}") for period in periods}
    district_targets = audit.union_all([t.withColumn("period", F.lit(period)) for period, t in units.items()])
    write_partitioned(district_targets, paths["district_targets"], "period", units)
    targets = {period: written(period) for period in units}

    tables: dict[str, list[DataFrame]] = {n: [] for n in paths if n != "district_targets"}
    for period, t in targets.items():
        fixed = split.split_fixed_shares(t, x.shares)
        strata = split.split_parent_profile(t, x.profile)
        new = strata.select(
            "province", "district", "age", "sex", F.col("agesex_target").alias("new_target")
        )
        stage = {
            "partner": fixed,
            "phase": split.split_observed_shares(fixed, x.phase_results),
            "agesex": strata,
            "tree": split.allocate_tree(t, x.branch_shares, x.phase_weights, strata),
            "growth": metrics.growth_vs_baseline(new, baseline, ["province", "district", "age", "sex"]),
            "parent_totals": audit.reconcile_parent_totals(t, x.parents, f"target{period}"),
        }
        for name, df in stage.items():
            tables[name].append(df.withColumn("period", F.lit(period)))
    for name, frames in tables.items():
        write_partitioned(audit.union_all(frames), paths[name], "period", targets)
    return paths


def model1_gross_targets_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole gross model for both periods; returns the written district targets.

    ``out_dir`` defaults to a fresh folder under the session's checkpoint
    directory.
    """
    out = out_dir or fresh_output_dir(spark, "gross-model")
    paths = run_gross_model(spark, data_dir, out)
    t = spark.read.parquet(paths["district_targets"])
    return t.select("period", *allocate.TARGET_COLUMNS)
