"""Reconciliation and data-quality audits, each returned as a table.

The planning sheets are only trustworthy if every level adds back up to
its inputs and every name lines up across sheets; these operators make the
checks queryable instead of printing them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from apportion.functions import AGE_BANDS, count_where, sum0, sum_strict


def _within(diff: Column, expected: Column, tolerance: float) -> Column:
    return F.abs(diff) <= F.lit(tolerance) * F.greatest(F.lit(1.0), F.abs(expected))


def allocation_summary(remainders: DataFrame) -> DataFrame:
    """Overall target, amount held and amount left to share (one row)."""
    return remainders.agg(
        sum0("target").alias("total"),
        sum0("allocated").alias("held"),
        sum0("remainder").alias("remaining"),
    )


def reconcile_remainder(
    remainders: DataFrame, gap_targets: DataFrame, capped_targets: DataFrame, tolerance: float = 1e-6
) -> DataFrame:
    """Per (method, province): do open units' targets add up to what was left to share?"""
    outs = []
    for method, t in (("gap", gap_targets), ("capped", capped_targets)):
        per = t.groupBy("province").agg(
            sum0(F.when(F.col("status") == "open", F.col("target"))).alias("actual"),
            sum0(F.when(F.col("status") == "capped", F.col("need"))).alias("_capped_need"),
            count_where(F.col("status").isin("open", "capped")).alias("_n"),
        ).filter(F.col("_n") > 0)
        j = remainders.select("province", "remainder").join(per, "province", "full")
        expected = F.col("remainder") - F.coalesce(F.col("_capped_need"), F.lit(0.0))
        actual = F.coalesce(F.col("actual"), F.lit(0.0))
        j = j.select(
            F.lit(method).alias("method"),
            "province",
            expected.alias("expected"),
            actual.alias("actual"),
        ).withColumn("diff", F.col("actual") - F.col("expected"))
        outs.append(j.withColumn("ok", _within(F.col("diff"), F.col("expected"), tolerance)))
    return outs[0].unionByName(outs[1])


def reconcile_parent_totals(targets: DataFrame, parents: DataFrame, target_col: str = "target1") -> DataFrame:
    """Summed unit targets against each province's input target, plus an overall row."""
    actual = targets.groupBy("province").agg(sum0("target").alias("actual"))
    expected = parents.select("province", F.col(target_col).alias("expected"))
    j = expected.join(actual, "province", "full")
    per = j.select(
        F.lit("province").alias("level"),
        "province",
        "expected",
        "actual",
        (F.col("actual") - F.col("expected")).alias("diff"),
    )
    total = per.agg(
        sum0("expected").alias("expected"), sum0("actual").alias("actual")
    ).select(
        F.lit("total").alias("level"),
        F.lit(None).cast("string").alias("province"),
        "expected",
        "actual",
        (F.col("actual") - F.col("expected")).alias("diff"),
    )
    return per.unionByName(total)


def split_totals(
    unit_targets: DataFrame,
    fixed: DataFrame,
    observed: DataFrame,
    strata: DataFrame,
    tree: DataFrame,
) -> DataFrame:
    """Per split stage its total beside the units' total.

    Stage amounts are tagged and unioned into one long frame, so a single
    global aggregate computes every stage; the first four stages use strict
    sums (null if any term is null), the tree skips nulls.
    """
    def tagged(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
        arr = F.array(*[F.struct(F.lit(s).alias("stage"), F.col(c).alias("v")) for s, c in pairs])
        return df.select(F.explode(arr).alias("_t")).select("_t.stage", "_t.v")

    long = union_all(
        [
            tagged(unit_targets, [("units", "target")]),
            tagged(fixed, [("moh_ip", "moh_target"), ("moh_ip", "ip_target"), ("moh_phases", "moh_target")]),
            tagged(observed, [("moh_phases", "phase_target")]),
            tagged(strata, [("agesex", "agesex_target")]),
            tagged(tree, [("tree", "final_target")]),
        ]
    )
    stages = ("units", "moh_ip", "moh_phases", "agesex")
    aggs = []
    for s in stages:
        here = F.col("stage") == s
        n = count_where(here)
        known = F.count(F.when(here, F.col("v")))
        aggs.append(
            F.when(n == 0, F.lit(0.0)).when(known == n, F.sum(F.when(here, F.col("v")))).alias(s)
        )
    aggs.append(sum0(F.when(F.col("stage") == "tree", F.col("v"))).alias("tree"))
    totals = long.agg(*aggs)
    rows = F.explode(
        F.array(*[F.struct(F.lit(s).alias("stage"), F.col(s).alias("total")) for s in (*stages, "tree")])
    )
    return totals.select("units", rows.alias("_r")).select("_r.stage", "units", "_r.total")


def reconcile_splits(
    unit_targets: DataFrame,
    fixed: DataFrame,
    observed: DataFrame,
    strata: DataFrame,
    tree: DataFrame,
) -> DataFrame:
    """Total after each split stage against the unit total."""
    totals = split_totals(unit_targets, fixed, observed, strata, tree)
    return totals.select("stage", "total", (F.col("total") - F.col("units")).alias("diff"))


def weight_sums(branches: DataFrame, phases: DataFrame, tree: DataFrame) -> DataFrame:
    """Strict sums of the weights that stand after each of the tree's three steps.

    Branch and phase weights are summed per unit, age/sex weights per unit and
    branch. Every row counts, equal ones too. On sound data the sums are 1, the
    number of the unit's branches and the number of the branch's phases.
    """
    def level(df: DataFrame, name: str, branch: Column, weight: str) -> DataFrame:
        return df.select(F.lit(name).alias("level"), "province", "district", branch.alias("ip_type"), F.col(weight).alias("weight"))

    none = F.lit(None).cast("string")
    terms = union_all([
        level(branches, "ip", none, "ip_weight"),
        level(phases, "phase", none, "phase_weight"),
        level(tree, "agesex", F.col("ip_type"), "agesex_weight"),
    ])
    return terms.groupBy("level", "province", "district", "ip_type").agg(
        sum_strict("weight").alias("total"), F.count(F.lit(1)).alias("n_terms"))


def key_coverage(master: DataFrame, sources: DataFrame, carried: Sequence[tuple[str, str]]) -> DataFrame:
    """Which names each source has against the master's names, per field.

    ``master``: ``field, name``. ``sources``: ``source, field, name``.
    ``carried`` lists the (source, field) pairs to compare; every master name
    of a field is paired with each source carrying that field (a fixed,
    small fan-out), then full-joined with the source's own names.
    """
    spark = master.sparkSession
    # A fixed list from the caller (one row per sheet column), so broadcasting it is always safe.
    pairs = F.broadcast(spark.createDataFrame(list(carried), "source string, field string"))
    m = master.select("field", "name").distinct()
    s = sources.select("source", "field", "name").distinct()
    expected = m.join(pairs, "field").withColumn("_in_master", F.lit(True))
    present = s.join(pairs, ["source", "field"]).withColumn("_in_source", F.lit(True))
    j = expected.join(present, ["source", "field", "name"], "full")
    side = (
        F.when(F.col("_in_master") & F.col("_in_source"), "both")
        .when(F.col("_in_master"), "master_only")
        .otherwise("source_only")
    )
    return j.select("source", "field", "name", side.alias("side"))


def key_sets_equal(coverage: DataFrame, field: str = "district") -> DataFrame:
    """Per source: is its set of names for ``field`` the master's set?"""
    c = coverage.filter(F.col("field") == field)
    g = c.groupBy("source").agg(
        count_where(F.col("side") == "master_only").alias("n_missing"),
        count_where(F.col("side") == "source_only").alias("n_extra"),
    )
    return g.select(
        "source",
        ((F.col("n_missing") == 0) & (F.col("n_extra") == 0)).alias("equal"),
        "n_missing",
        "n_extra",
    )


def _row_counts(table: DataFrame) -> DataFrame:
    """Rows of a table, and those beyond the first of each group of equal ones."""
    groups = table.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("n_repeated"),
    )


def _value_counts(values: DataFrame, signed: bool) -> DataFrame:
    """Nulls, distinct values and negatives per ``column_id``; ``signed`` tells whether values can be negative."""
    groups = values.groupBy("column_id", "value").agg(F.count(F.lit(1)).alias("n"))
    negative = F.when(F.col("value") < 0, F.col("n")).otherwise(0) if signed else F.lit(None)
    return groups.groupBy("column_id").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("n_null"),
        F.count("value").alias("n_distinct"),
        F.sum(negative.cast("bigint")).alias("n_negative"),
    )


def input_validation(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per (table, column): rows, nulls, exact repeated rows, distinct values, negatives.

    Every column is read and grouped by value on its own, and whole rows are
    grouped apart from them, so a task that reads a table holds the values of
    one column or the rows, never all of them together. Columns of one type
    share a shuffle. All counts are exact.
    """
    columns, values = [], {}
    for name, df in tables.items():
        for field in df.schema:
            signed = isinstance(field.dataType, (DoubleType, FloatType))
            one = df.select(F.lit(len(columns)).alias("column_id"), F.col(field.name).alias("value"))
            values.setdefault((field.dataType, signed), []).append(one)
            columns.append((len(columns), name, field.name, 0 if signed else None))
    per_column = union_all([_value_counts(union_all(frames), signed) for (_, signed), frames in values.items()])
    per_table = union_all([_row_counts(df).withColumn("table", F.lit(name)) for name, df in tables.items()])
    # Columns of a table without rows have no values to count, but are listed all the same.
    listed = per_table.sparkSession.createDataFrame(columns, "column_id int, table string, column string, none_negative bigint")
    return listed.join(per_column, "column_id", "left").join(per_table, "table").select(
        "table",
        "column",
        "n_rows",
        F.coalesce("n_null", F.lit(0)).cast("bigint").alias("n_null"),
        "n_repeated",
        F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
        F.coalesce("n_negative", "none_negative").alias("n_negative"),
    )


def dropped_units(
    unit_need: DataFrame,
    district_results: DataFrame,
    previous: DataFrame,
    parents: DataFrame,
) -> DataFrame:
    """Units that fall out of the period-1 allocation and the first reason for each."""
    res = district_results.groupBy("district").agg(sum0("value").alias("_result"))
    prev = previous.select("province", "district", F.lit(True).alias("_has_prev"))
    par = parents.select("province", F.lit(True).alias("_has_parent"))
    j = (
        unit_need.join(res, "district", "left")
        .join(prev, ["province", "district"], "left")
        .join(par, "province", "left")
    )
    is_open = F.col("_result") < F.col("need")
    reason = (
        F.when(F.col("need").isNull(), "null_need")
        .when(F.col("_result").isNull(), "no_results")
        .when(F.col("_has_prev").isNull(), "no_previous")
        .when(is_open & F.col("_has_parent").isNull(), "no_parent_target")
    )
    return j.select("province", "district", reason.alias("reason")).filter(F.col("reason").isNotNull())


def share_anomalies(shares: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Share rows with a missing share or shares that do not add to one."""
    total = F.col("moh") + F.col("ip")
    bad = F.col("moh").isNull() | F.col("ip").isNull() | (F.abs(total - F.lit(1.0)) > tolerance)
    return shares.filter(bad).select("province", "district", "moh", "ip", total.alias("total"))


def profile_share_sums(profile: DataFrame) -> DataFrame:
    """Per province: sum of shares, codes, unknown codes and missing known strata."""
    known = F.col("sex").isin("Female", "Male") & F.col("age").isin(*AGE_BANDS)
    g = profile.groupBy("province").agg(
        sum0("share").alias("share_sum"),
        F.count(F.lit(1)).alias("n_codes"),
        count_where(~known).alias("n_unknown"),
        F.countDistinct(F.when(known, F.struct("sex", "age"))).alias("_n_known"),
    )
    n_strata = 2 * len(AGE_BANDS)
    return g.select(
        "province",
        "share_sum",
        "n_codes",
        "n_unknown",
        (F.lit(n_strata) - F.col("_n_known")).cast("bigint").alias("n_missing"),
    )


def cell_grid_completeness(cell_need: DataFrame, cell_baseline: DataFrame) -> DataFrame:
    """Per district: distinct age/sex cells in each cell table and need cells with null need."""
    n = cell_need.groupBy("province", "district").agg(
        F.countDistinct("age", "sex").alias("need_cells"),
        F.countDistinct(F.when(F.col("need").isNull(), F.struct("age", "sex"))).alias("need_null"),
    )
    t = cell_baseline.groupBy("province", "district").agg(F.countDistinct("age", "sex").alias("tx_cells"))
    j = n.join(t, ["province", "district"], "full")
    return j.select(
        "province",
        "district",
        F.coalesce("need_cells", F.lit(0)).cast("bigint").alias("need_cells"),
        F.coalesce("need_null", F.lit(0)).cast("bigint").alias("need_null"),
        F.coalesce("tx_cells", F.lit(0)).cast("bigint").alias("tx_cells"),
    )


def duplicate_district_names(unit_need: DataFrame) -> DataFrame:
    """District names found under two or more provinces, with the sorted province list."""
    g = unit_need.groupBy("district").agg(
        F.countDistinct("province").alias("n_provinces"),
        F.array_sort(F.collect_set("province")).alias("provinces"),
    )
    return g.filter(F.col("n_provinces") >= 2)


def harmonise_names(spellings: DataFrame, recoded: DataFrame) -> DataFrame:
    """Per (field, spelling): canonical name, whether it changed, tables it occurs in.

    ``spellings``: ``source, field, spelling``; ``recoded``: ``field, spelling, canonical``.
    """
    g = spellings.groupBy("field", "spelling").agg(F.countDistinct("source").cast("int").alias("n_tables"))
    j = g.join(recoded, ["field", "spelling"])
    return j.select(
        "field",
        "spelling",
        "canonical",
        (F.col("canonical") != F.col("spelling")).alias("changed"),
        "n_tables",
    )


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
