"""Incremental model jobs: only the growth over current results is shared out.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame
over the tables in ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from apportion.operators import increment
from apportion.plans.inputs import PlanningInputs
from apportion.session import fresh_output_dir
from apportion.sources.sinks import write_table


def stratum_increment_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stratum: current result, period-2 increment and its share of the province's."""
    return PlanningInputs(spark, data_dir).stratum_weights


def interim_stratum_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period-1 stratum targets following period 2's mix of increments."""
    return increment.interim_stratum_targets(PlanningInputs(spark, data_dir).stratum_plan)


def allocate_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell targets of both periods; strata with no open cell drop out."""
    return PlanningInputs(spark, data_dir).cell_targets(keep_saturated=False)


def model2_keep_saturated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell targets keeping the cells of strata with no open cell at their result."""
    return PlanningInputs(spark, data_dir).cell_targets(keep_saturated=True)


def model2_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grand totals of both periods' cell targets (one row)."""
    return increment.model2_totals(allocate_increment(spark, data_dir))


def model2_stratum_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stratum: open cells' targets plus other known results against the stratum targets."""
    return increment.model2_stratum_check(allocate_increment(spark, data_dir))


def run_incremental_model(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write the cell target table and its grand totals under ``out_dir``, replacing earlier runs.

    The totals are computed from the written table, so they describe
    exactly what was published.
    """
    out = out_dir.rstrip("/")
    paths = {"cell_targets": f"{out}/cell_targets", "totals": f"{out}/totals"}
    write_table(allocate_increment(spark, data_dir), paths["cell_targets"])
    written = spark.read.parquet(paths["cell_targets"])
    write_table(increment.model2_totals(written), paths["totals"])
    return paths


def model2_incremental_targets_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole incremental model; returns the written cell target table."""
    out = out_dir or fresh_output_dir(spark, "incremental-model")
    paths = run_incremental_model(spark, data_dir, out)
    return spark.read.parquet(paths["cell_targets"]).select(*increment.INCREMENT_COLUMNS)
