"""Side-by-side comparisons of plans and of result sources, per district.

Both models produce district plans from the same sheets, and current
results come both from the treatment sheet and from the site feed. These
operators line the figures up per (province, district) so planners can
see where the two models or the two sources part ways. Every input is
aggregated to district grain before the (full outer) join, so the joins
are one row per district on each side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apportion.functions import ratio, sum0

KEYS = ["province", "district"]


def model_comparison(gross1: DataFrame, gross2: DataFrame, cell_targets: DataFrame) -> DataFrame:
    """Gross and incremental district targets of both periods, with their differences.

    The incremental targets are summed over the district's cells, nulls
    skipped (null when none is known).
    """
    g = gross1.select(*KEYS, F.col("target").alias("gross_target1")).join(
        gross2.select(*KEYS, F.col("target").alias("gross_target2")), KEYS, "full"
    )
    inc = cell_targets.groupBy(*KEYS).agg(
        F.sum("target1").alias("incremental_target1"),
        F.sum("target2").alias("incremental_target2"),
        F.count(F.lit(1)).alias("n_cells"),
    )
    j = g.join(inc, KEYS, "full")
    return j.select(
        *KEYS,
        "gross_target1",
        "gross_target2",
        "incremental_target1",
        "incremental_target2",
        F.coalesce(F.col("n_cells"), F.lit(0)).cast("bigint").alias("n_cells"),
        (F.col("incremental_target1") - F.col("gross_target1")).alias("diff1"),
        (F.col("incremental_target2") - F.col("gross_target2")).alias("diff2"),
    )


def feed_vs_sheet_results(cell_baseline: DataFrame, phase_results: DataFrame, places: DataFrame) -> DataFrame:
    """Current result per district from the treatment sheet against the site feed.

    The sheet's result is summed over the district's cells (nulls skipped,
    0 if none; ``sheet_nulls`` counts the missing ones). The feed has no
    province, so its total per district name is attached to every
    (province, district) with that name in ``places``; feed districts found
    nowhere in ``places`` or the sheet get a null province.
    """
    sheet = cell_baseline.groupBy(*KEYS).agg(
        sum0("result").alias("sheet_result"),
        F.count(F.when(F.col("result").isNull(), F.lit(1))).alias("sheet_nulls"),
    )
    feed = phase_results.groupBy("district").agg(sum0("value").alias("feed_result"))
    named = places.select(*KEYS).unionByName(sheet.select(*KEYS)).distinct()
    feed_placed = feed.join(named, "district", "left")
    j = sheet.join(feed_placed, KEYS, "full")
    return j.select(
        *KEYS,
        "sheet_result",
        F.coalesce(F.col("sheet_nulls"), F.lit(0)).cast("bigint").alias("sheet_nulls"),
        "feed_result",
        (F.col("feed_result") - F.col("sheet_result")).alias("diff"),
        ratio("feed_result", "sheet_result").alias("feed_to_sheet"),
    )


def target_changes(targets: DataFrame) -> DataFrame:
    """Each unit's new target against its earlier (previous) target."""
    change = F.col("target") - F.col("previous_target")
    return targets.select(
        *KEYS,
        "status",
        "previous_target",
        "target",
        change.alias("change"),
        ratio(change, "previous_target").alias("relative_change"),
    )
