"""Preparation of the raw sheets: headers, names, labels and decoded codes.

Every function maps raw DataFrames (as declared in ``sources.tables``) to the
tidy frames the allocation operators take. Names are harmonised through an
alias table (``field, alias, canonical``): a value equal to an alias of the
field becomes its canonical spelling, everything else passes through. The
match is exact, so case, spacing and accents matter.

The alias table is a dimension-sized lookup with one row per (field,
alias); it is joined with a plain left join, which the planner broadcasts
only when the table's measured size is below the broadcast threshold
(otherwise the join shuffles).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apportion.functions import (
    bracket_uid,
    clean_unit_label,
    decode_age,
    decode_sex,
    sum_strict,
)
from apportion.sources.tables import GRAND_TOTAL_LABEL


def lowercase_headers(df: DataFrame) -> DataFrame:
    """Lower-case every column name (raw exports mix cases)."""
    return df.toDF(*[c.lower() for c in df.columns])


# Separates the field from the alias in the lookup key (a control character no label contains).
_KEY_SEP = "\u0001"


def alias_lookup(aliases: DataFrame) -> DataFrame:
    """``field + alias -> canonical`` for every field at once.

    The alias table holds one row per (field, alias), so the lookup needs
    no aggregation and a join with it never multiplies rows. Every recode
    joins this same lookup (the field is part of the key, not a filter on
    the table), so a plan that recodes several columns builds and
    broadcasts it once and reuses it.
    """
    a = lowercase_headers(aliases)
    return a.select(
        F.concat_ws(_KEY_SEP, "field", "alias").alias("_alias_key"),
        F.col("canonical").alias("_canonical"),
    )


def recode(df: DataFrame, column: str, aliases: DataFrame, field: str) -> DataFrame:
    """Replace ``column`` by its canonical spelling for ``field``; unknown values pass through."""
    lookup = alias_lookup(aliases)
    cols = df.columns
    key = F.concat(F.lit(field + _KEY_SEP), df[column])
    joined = df.join(lookup, key == lookup["_alias_key"], "left")
    return joined.select(
        *[
            F.coalesce(F.col("_canonical"), df[c]).alias(c) if c == column else df[c]
            for c in cols
        ]
    )


def recode_places(df: DataFrame, aliases: DataFrame, province: str | None, district: str | None) -> DataFrame:
    """Recode the province and/or district column through their alias fields."""
    if province:
        df = recode(df, province, aliases, "province")
    if district:
        df = recode(df, district, aliases, "district")
    return df


def cell_need(need_cells: DataFrame, aliases: DataFrame) -> DataFrame:
    """Need per district x age x sex under canonical names (exact repeats once)."""
    n = lowercase_headers(need_cells).distinct()
    n = n.select(
        F.col("snu1").alias("province"),
        F.col("snu2").alias("district"),
        F.col("age"),
        F.col("sex"),
        F.col("plhiv_na_age_sex_hivstatus_t").alias("need"),
    )
    n = recode_places(n, aliases, "province", "district")
    return recode(n, "age", aliases, "age")


def unit_need(need_cells: DataFrame, aliases: DataFrame) -> DataFrame:
    """Need per district: strict sum of its cells (missing if any cell is missing)."""
    n = lowercase_headers(need_cells).distinct()
    per_pair = n.groupBy("snu1", "snu2").agg(
        sum_strict("plhiv_na_age_sex_hivstatus_t").alias("need")
    )
    per_pair = per_pair.select(
        F.col("snu1").alias("province"), F.col("snu2").alias("district"), "need"
    )
    recoded = recode_places(per_pair, aliases, "province", "district")
    # Two raw spellings of one place merge into one unit.
    return recoded.groupBy("province", "district").agg(sum_strict("need").alias("need"))


def cell_baseline(tx_cells: DataFrame, aliases: DataFrame) -> DataFrame:
    """Current result and earlier period-1 target per district x age x sex, clean names."""
    t = lowercase_headers(tx_cells).distinct()
    t = t.select(
        F.col("snu1").alias("province"),
        clean_unit_label("psnu").alias("district"),
        F.col("age"),
        F.col("sex"),
        F.col("tx_curr_n_age_sex_hivstatus_r").alias("result"),
        F.col("tx_curr_n_age_sex_hivstatus_t_1").alias("earlier_target"),
    )
    t = recode_places(t, aliases, "province", "district")
    return recode(t, "age", aliases, "age")


def previous_targets(prior_targets: DataFrame, aliases: DataFrame) -> DataFrame:
    """Earlier district target under canonical names, one row per (province, district).

    When two raw spellings recode to the same place, the row whose raw
    spelling sorts first supplies the target, so the choice is stable.
    """
    p = lowercase_headers(prior_targets).select(
        F.col("snu1").alias("province"),
        F.col("psnu").alias("district"),
        F.col("snu1").alias("_raw_p"),
        F.col("psnu").alias("_raw_d"),
        F.col("txcurr_target").alias("previous_target"),
    )
    p = recode_places(p, aliases, "province", "district")
    return p.groupBy("province", "district").agg(
        F.min(F.struct("_raw_p", "_raw_d", "previous_target"))["previous_target"].alias(
            "previous_target"
        )
    )


def parent_targets(province_targets: DataFrame, total_label: str = GRAND_TOTAL_LABEL) -> DataFrame:
    """Province targets of both periods, without the grand-total row.

    ``target1`` is the period-1 target, ``target2`` the period-2 target.
    """
    p = lowercase_headers(province_targets)
    return p.filter(F.col("province") != F.lit(total_label)).select(
        "province",
        F.col("fy20cop19targetsadj").alias("target1"),
        F.col("fy21cop20targetsadj").alias("target2"),
    )


def grand_total_lookup(province_targets: DataFrame, total_label: str = GRAND_TOTAL_LABEL) -> DataFrame:
    """Stated grand totals of both periods next to the sums of the other rows (one row)."""
    p = lowercase_headers(province_targets)
    is_total = F.col("province") == F.lit(total_label)
    return p.agg(
        F.max(F.when(is_total, F.col("fy20cop19targetsadj"))).alias("total1"),
        F.max(F.when(is_total, F.col("fy21cop20targetsadj"))).alias("total2"),
        F.coalesce(F.sum(F.when(~is_total, F.col("fy20cop19targetsadj"))), F.lit(0.0)).alias("sum1"),
        F.coalesce(F.sum(F.when(~is_total, F.col("fy21cop20targetsadj"))), F.lit(0.0)).alias("sum2"),
    )


def prepared_stratum_targets(stratum_targets: DataFrame, aliases: DataFrame) -> DataFrame:
    """Period-2 target per province x age x sex with harmonised province and age labels."""
    s = lowercase_headers(stratum_targets).select(
        F.col("snu1").alias("province"),
        F.col("ageasentered").alias("age"),
        F.col("sex"),
        F.col("revised_fy21_target_adjusted_by_growth").alias("target2"),
    )
    s = recode(s, "province", aliases, "province")
    return recode(s, "age", aliases, "age")


def decode_agesex_profile(agesex_profile: DataFrame) -> DataFrame:
    """Coded age/sex shares (``F_15_19``) as sex and age-band labels; shares unchanged."""
    a = lowercase_headers(agesex_profile)
    return a.select(
        "province",
        decode_sex("agesex").alias("sex"),
        decode_age("agesex").alias("age"),
        F.col("value").alias("share"),
    )


def shares(partner_shares: DataFrame) -> DataFrame:
    """Ministry and partner shares per district as stored."""
    s = lowercase_headers(partner_shares)
    return s.select("province", "district", "moh", "ip")


def unpivot_shares(partner_shares: DataFrame) -> DataFrame:
    """One row per district and branch (``moh``, ``ip``); null shares are kept."""
    return shares(partner_shares).unpivot(
        ["province", "district"], ["moh", "ip"], "branch", "share"
    )


def clean_unit_labels(tx_cells: DataFrame) -> DataFrame:
    """Each distinct raw unit label with its clean name and bracketed uid."""
    t = lowercase_headers(tx_cells).select("psnu").distinct()
    return t.select(
        "psnu",
        clean_unit_label("psnu").alias("district"),
        bracket_uid("psnu").alias("uid"),
    )
