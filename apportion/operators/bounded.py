"""Gross allocation between a floor and a cap: nobody's target falls below the result or exceeds the need.

An open unit gets ``f x gap``, cut off at its result and at its need, with one
``f`` per group that makes the targets add up to the remainder. Their sum is a
rising line with a kink wherever a unit leaves its result (``f = result / gap``)
or reaches its need (``f = need / gap``). So the kinks are put in order, running
sums give the total at each of them, and ``f`` lies on the stretch that holds the
remainder. No loop is needed, and a large province spans many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apportion.functions import ratio, sum0
from apportion.operators.allocate import HELD
from apportion.operators.prefix import exclusive_prefix_sums
from apportion.session import checkpoint_root


def allocate_bounded(plain: DataFrame, parents: DataFrame, group: Sequence[str] = ("province",), slices: int | None = None) -> DataFrame:
    """Replace the targets of a plain allocation by ones that keep the bounds.

    ``plain`` holds units with need, result, status and the plain target;
    ``parents`` one row per group with its ``parent_target``. Held units keep
    their result. A remainder below the sum of open results gives each its
    result, one above the sum of needs gives each its need; a null parent target
    gives null open targets. Where all plain targets keep the bounds they stay.
    """
    checkpoint_root(plain.sparkSession)
    keys = list(group)
    gap = F.col("need") - F.col("result")
    opened = F.col("status") != F.lit(HELD)
    joined = plain.join(parents.select(*keys, "parent_target"), keys, "left").withColumn("_gap", gap).checkpoint()
    within = (F.col("target") >= F.col("result")) & (F.col("target") <= F.col("need"))
    groups = joined.groupBy(*keys).agg(
        (F.first("parent_target") - sum0(F.when(~opened, F.col("result")))).alias("_remainder"),
        sum0(F.when(opened, F.col("result"))).alias("_base"),
        F.min(F.when(opened, within)).alias("_fits"),
    )
    # At a kink a unit adds its slope and takes its constant part away, or the reverse.
    kink = lambda at, sign: F.struct(
        (F.col(at) / F.col("_gap")).alias("at"), (sign * F.col("_gap")).alias("slope"), (-sign * F.col(at)).alias("level"), F.lit(sign).alias("sign"))
    kinks = joined.filter(opened).select(*keys, "district", F.explode(F.array(kink("result", 1.0), kink("need", -1.0))).alias("k")).select(
        *keys, "district", "k.*")
    order = ["at", "district", "sign"]
    walked = exclusive_prefix_sums(kinks, keys, order, ["slope", "level"], slices).join(groups, keys)
    total = F.col("_base") + F.col("cum_level") + F.col("cum_slope") * F.col("at")
    last = walked.filter(total <= F.col("_remainder")).groupBy(*keys).agg(F.max(F.struct(
        *order, (F.col("cum_slope") + F.col("slope")).alias("rise"), (F.col("_base") + F.col("cum_level") + F.col("level")).alias("start"),
        F.col("_remainder").alias("remainder"))).alias("_k"))
    factor = F.coalesce(F.when(F.col("_k.rise") > 0, (F.col("_k.remainder") - F.col("_k.start")) / F.col("_k.rise")), F.col("_k.at"))
    found = joined.join(groups, keys).join(last.select(*keys, factor.alias("_factor")), keys, "left")
    share = F.least(F.greatest(F.coalesce(F.col("_factor"), F.lit(0.0)) * F.col("_gap"), F.col("result")), F.col("need"))
    target = (F.when(~opened, F.col("result"))
              .when(F.col("_remainder").isNull(), F.lit(None).cast("double"))
              .when(F.col("_fits"), F.col("target")).otherwise(share))
    return found.withColumn("target", target).withColumn("coverage", ratio("target", "need")).select(
        *[c for c in plain.columns if c not in ("target", "coverage")], "target", "coverage")


def unplaced(targets: DataFrame, parents: DataFrame, group: Sequence[str] = ("province",)) -> DataFrame:
    """Per group with a parent target, what its units' targets leave of it; negative if they exceed it."""
    placed = targets.groupBy(*group).agg(sum0("target").alias("_placed"))
    return parents.join(placed, list(group), "left").select(
        *group, "parent_target", (F.col("parent_target") - F.coalesce("_placed", F.lit(0.0))).alias("unplaced"))
