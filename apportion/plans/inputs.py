"""The prepared inputs of one planning run, built from a folder of tables.

``PlanningInputs(spark, data_dir)`` reads each sheet under its declared
schema and exposes the prepared frames the models share (need, baseline,
previous targets, province targets, profile, shares and the current
result feed).

A job uses its prepared inputs many times over (the feed roll-up feeds the
unit table, the phase split, the branch weights and the tree), and each
use prunes and filters them differently, so Spark cannot reuse one shuffle
for all of them. The result feed is by far the largest input, so its
roll-up (current results per district and phase) is computed once per run
on first use and checkpointed to the session's checkpoint folder (a shared
file system): the feed is scanned and deduplicated once per job, whatever
uses its results, and a lost executor costs a re-read of a small table.
Spark removes the files once nothing refers to the roll-up, if
``spark.cleaner.referenceTracking.cleanCheckpoints`` is on. The sheets are an order of
magnitude smaller and stay lazy, so independent branches of a plan still
run concurrently. Pass ``keep=False`` for purely lazy plans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from apportion.operators import allocate, feed, increment, prepare, split
from apportion.session import checkpoint_root
from apportion.sources.tables import read_table


class PlanningInputs:
    """Prepared inputs of the gross and incremental models (feed roll-up kept, sheets lazy)."""

    def __init__(self, spark: SparkSession, data_dir: str, keep: bool = True):
        self.spark = spark
        self.data_dir = data_dir
        self.keep = keep

    def _kept(self, df: DataFrame) -> DataFrame:
        """``df`` computed once and read back from the session's checkpoint folder."""
        if not self.keep:
            return df
        checkpoint_root(self.spark)
        return df.checkpoint()

    def raw(self, name: str) -> DataFrame:
        """One input table as stored, under its declared schema."""
        return read_table(self.spark, self.data_dir, name)

    # Harmonisation ----------------------------------------------------
    @cached_property
    def aliases(self) -> DataFrame:
        return self.raw("label_aliases")

    # Model inputs -------------------------------------------------------
    @cached_property
    def parents(self) -> DataFrame:
        """Province targets of both periods (``target1``, ``target2``), no grand-total row."""
        return prepare.parent_targets(self.raw("province_targets"))

    @cached_property
    def unit_need(self) -> DataFrame:
        return prepare.unit_need(self.raw("need_cells"), self.aliases)

    @cached_property
    def cell_need(self) -> DataFrame:
        return prepare.cell_need(self.raw("need_cells"), self.aliases)

    @cached_property
    def cell_baseline(self) -> DataFrame:
        return prepare.cell_baseline(self.raw("tx_cells"), self.aliases)

    @cached_property
    def previous(self) -> DataFrame:
        return prepare.previous_targets(self.raw("prior_targets"), self.aliases)

    @cached_property
    def shares(self) -> DataFrame:
        return prepare.shares(self.raw("partner_shares"))

    @cached_property
    def branch_shares(self) -> DataFrame:
        return prepare.unpivot_shares(self.raw("partner_shares"))

    @cached_property
    def profile(self) -> DataFrame:
        return prepare.decode_agesex_profile(self.raw("agesex_profile"))

    @cached_property
    def stratum_targets(self) -> DataFrame:
        return prepare.prepared_stratum_targets(self.raw("stratum_targets"), self.aliases)

    # Result feed --------------------------------------------------------
    @cached_property
    def reports(self) -> DataFrame:
        return self.raw("result_reports")

    @cached_property
    def current_reports(self) -> DataFrame:
        return feed.current_reports(self.reports)

    @cached_property
    def district_results(self) -> DataFrame:
        """Current results per (district, attribute) with report and site counts."""
        return feed.district_results(self.current_reports)

    @cached_property
    def phase_results(self) -> DataFrame:
        """Current result value per (district, attribute): what the allocations use.

        Same rows and values as ``district_results`` without the distinct
        site count, so the planning jobs skip that extra aggregation, and
        the de-duplication shuffle carries only the columns it needs.
        Computed on first use and kept (see the module docstring).
        """
        return self._kept(
            feed.phase_results(feed.current_reports(self.reports, ("district", "attribute", "value")))
        )

    # Model 1 ------------------------------------------------------------
    @cached_property
    def units(self) -> DataFrame:
        """Units with status held or open (period-1 previous targets)."""
        return allocate.hold_saturated(self.unit_need, self.phase_results, self.previous)

    @cached_property
    def _period_targets(self) -> dict[int, DataFrame]:
        return {}

    def unit_targets(self, period: int = 1) -> DataFrame:
        """Gross district targets of ``period`` (1 or 2); period 2 chains on period 1."""
        if period not in (1, 2):
            raise ValueError(f"period must be 1 or 2, not {period}")
        built = self._period_targets
        if period not in built:
            if period == 1:
                built[1] = allocate.allocate_by_gap(self.units, self.parents, "target1")
            else:
                units2 = allocate.hold_saturated(
                    self.unit_need, self.phase_results, allocate.as_previous(self.unit_targets(1))
                )
                built[2] = allocate.allocate_by_gap(units2, self.parents, "target2")
        return built[period]

    def fixed_split(self, period: int = 1) -> DataFrame:
        return split.split_fixed_shares(self.unit_targets(period), self.shares)

    def observed_split(self, period: int = 1) -> DataFrame:
        return split.split_observed_shares(self.fixed_split(period), self.phase_results)

    def strata_split(self, period: int = 1) -> DataFrame:
        return split.split_parent_profile(self.unit_targets(period), self.profile)

    @cached_property
    def phase_weights(self) -> DataFrame:
        return split.branch_weights(self.phase_results)

    def tree(self, period: int = 1) -> DataFrame:
        return split.allocate_tree(
            self.unit_targets(period), self.branch_shares, self.phase_weights, self.strata_split(period)
        )

    # Model 2 ------------------------------------------------------------
    @cached_property
    def cells(self) -> DataFrame:
        return increment.join_cells(self.cell_need, self.cell_baseline)

    @cached_property
    def stratum_weights(self) -> DataFrame:
        return increment.stratum_increment_weights(self.cells, self.stratum_targets)

    @cached_property
    def stratum_plan(self) -> DataFrame:
        return increment.stratum_plan(self.stratum_weights, self.cell_baseline)

    def cell_targets(self, keep_saturated: bool = False) -> DataFrame:
        return increment.allocate_increment(self.cells, self.stratum_plan, keep_saturated)
