"""Comparison jobs: the two models side by side, and the two sources of current results.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from apportion.operators import compare
from apportion.plans.inputs import PlanningInputs


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district: gross and incremental targets of both periods and their differences."""
    x = PlanningInputs(spark, data_dir)
    return compare.model_comparison(x.unit_targets(1), x.unit_targets(2), x.cell_targets())


def feed_vs_sheet_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district: current result in the treatment sheet against the site feed."""
    x = PlanningInputs(spark, data_dir)
    return compare.feed_vs_sheet_results(x.cell_baseline, x.phase_results, x.unit_need)


def target_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district: period-1 target against the earlier target, absolute and relative change."""
    return compare.target_changes(PlanningInputs(spark, data_dir).unit_targets(1))
