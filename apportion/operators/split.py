"""Splits of unit targets: partner branch, programme phase, age/sex, and the full tree.

Unit-target frames carry ``province, district, target``. Shares are never
normalised: whatever the sheets say is applied as is, and the audits show
what is lost or gained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apportion.functions import has_inner_keyword, ratio, sum0
from apportion.operators.feed import MINISTRY_KEYWORD, PARTNER_KEYWORD

TREE_COLUMNS = (
    "province", "district", "attribute", "ip_type", "age", "sex", "new_target", "ip_weight",
    "ip_alloc", "phase_weight", "phase_alloc", "agesex_weight", "agesex_alloc", "final_target",
)


def split_fixed_shares(unit_targets: DataFrame, shares: DataFrame) -> DataFrame:
    """Ministry and partner amounts ``target x share``; units without a shares row drop out."""
    j = unit_targets.select("province", "district", "target").join(
        shares.select("province", "district", "moh", "ip"), ["province", "district"]
    )
    return j.select(
        "province",
        "district",
        "target",
        "moh",
        "ip",
        (F.col("target") * F.col("moh")).alias("moh_target"),
        (F.col("target") * F.col("ip")).alias("ip_target"),
    )


def split_observed_shares(
    branch_targets: DataFrame, district_results: DataFrame, keyword: str = PARTNER_KEYWORD
) -> DataFrame:
    """Partner amount of each district across phases, in proportion to current partner results.

    Phase rows are results whose label has ``keyword`` with a character on
    each side. The results know districts by name only, so a name that occurs
    in several provinces is split in each of them by the same weights.
    """
    rows = district_results.filter(has_inner_keyword("attribute", keyword)).select(
        "district", "attribute", "value"
    )
    totals = rows.groupBy("district").agg(F.sum("value").alias("tx_total"))
    j = rows.join(totals, "district").join(branch_targets.select("province", "district", "ip_target"), "district")
    weight = ratio("value", "tx_total")
    return j.select(
        "province",
        "district",
        "attribute",
        "value",
        "tx_total",
        weight.alias("weight"),
        "ip_target",
        (weight * F.col("ip_target")).alias("phase_target"),
    )


def split_parent_profile(unit_targets: DataFrame, profile: DataFrame) -> DataFrame:
    """Each unit takes every age/sex share of its province: ``target x share``.

    The profile has at most a few dozen rows per province; units of a
    province without a profile drop out.
    """
    j = unit_targets.select("province", "district", "target").join(
        profile.select("province", "sex", "age", "share"), "province"
    )
    return j.select(
        "province",
        "district",
        "sex",
        "age",
        "target",
        "share",
        (F.col("target") * F.col("share")).alias("agesex_target"),
    )


def branch_weights(
    district_results: DataFrame,
    partner_keyword: str = PARTNER_KEYWORD,
    ministry_keyword: str = MINISTRY_KEYWORD,
) -> DataFrame:
    """Phase weights per district for the ministry (``moh``) and partner (``ip``) branches.

    ``ip`` rows contain the partner keyword and are weighed against the
    district's partner rows; ``moh`` rows contain the ministry keyword and
    are weighed against all of the district's non-partner rows. A label with
    both keywords is in both branches; one with neither only enlarges the
    ministry denominator.
    """
    r = district_results.select("district", "attribute", "value")
    is_ip = F.col("attribute").contains(partner_keyword)
    is_moh = F.col("attribute").contains(ministry_keyword)
    den = r.groupBy("district").agg(
        sum0(F.when(is_ip, F.col("value"))).alias("_den_ip"),
        sum0(F.when(~is_ip, F.col("value"))).alias("_den_moh"),
    )
    tagged = r.withColumn(
        "_branches",
        F.array_compact(F.array(F.when(is_ip, F.lit("ip")), F.when(is_moh, F.lit("moh")))),
    )
    rows = tagged.select("district", "attribute", "value", F.explode("_branches").alias("branch"))
    j = rows.join(den, "district")
    denominator = F.when(F.col("branch") == "ip", F.col("_den_ip")).otherwise(F.col("_den_moh"))
    return j.select(
        "district",
        "branch",
        "attribute",
        "value",
        denominator.alias("denominator"),
        ratio("value", denominator).alias("weight"),
    )


def tree_branches(unit_targets: DataFrame, branch_shares: DataFrame) -> DataFrame:
    """First level of the tree: every unit with its branches (one row without a branch if it has no shares)."""
    u = unit_targets.select("province", "district", F.col("target").alias("new_target"))
    s = branch_shares.select("province", "district", F.col("branch").alias("ip_type"), F.col("share").alias("ip_weight"))
    return u.join(s, ["province", "district"], "left").withColumn("ip_alloc", F.col("new_target") * F.col("ip_weight"))


def tree_phases(branches: DataFrame, phase_weights: DataFrame) -> DataFrame:
    """Second level of the tree: the phases of each branch, matched by district name."""
    pw = phase_weights.select(
        F.col("district").alias("_pw_district"),
        F.col("branch").alias("_pw_branch"),
        "attribute",
        F.col("weight").alias("phase_weight"),
    )
    return branches.join(
        pw, (branches["district"] == pw["_pw_district"]) & (branches["ip_type"] == pw["_pw_branch"])
    ).drop("_pw_district", "_pw_branch").withColumn("phase_alloc", F.col("ip_alloc") * F.col("phase_weight"))


def allocate_tree(
    unit_targets: DataFrame,
    branch_shares: DataFrame,
    phase_weights: DataFrame,
    strata: DataFrame,
) -> DataFrame:
    """Unit target down branch -> phase -> age/sex, keeping each level's weight and amount.

    1. Left join the unpivoted branch shares on (province, district).
    2. Inner join the phase weights on district and branch.
    3. Full outer join the unit's age/sex rows on district alone.

    Rows from only one side of step 3 keep nulls for the other side, so a
    district lost in step 2 comes back with null province and amounts. The
    fan-out is phases x strata per district, and step 3 shuffles on the
    district key.
    """
    t2 = tree_phases(tree_branches(unit_targets, branch_shares), phase_weights)
    st = strata.select("district", "age", "sex", F.col("share").alias("agesex_weight"))
    t3 = t2.join(st, "district", "full")
    final = F.col("phase_alloc") * F.col("agesex_weight")
    return t3.withColumn("agesex_alloc", final).withColumn("final_target", final).select(*TREE_COLUMNS)
