"""Preparation and data-quality jobs over the planning sheets.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apportion.functions import clean_unit_label
from apportion.operators import audit, prepare, suggest
from apportion.plans.inputs import PlanningInputs
from apportion.sources.tables import GRAND_TOTAL_LABEL, TABLE_SCHEMAS

# Sheets that carry place names, and which raw column holds each field.
# The need sheet is the master list the others are compared with.
PLACE_COLUMNS = (
    ("need_cells", "province", "SNU1"),
    ("need_cells", "district", "SNU2"),
    ("tx_cells", "province", "SNU1"),
    ("tx_cells", "district", "PSNU"),
    ("prior_targets", "province", "SNU1"),
    ("prior_targets", "district", "PSNU"),
    ("partner_shares", "province", "Province"),
    ("partner_shares", "district", "District"),
    ("agesex_profile", "province", "Province"),
    ("stratum_targets", "province", "SNU1"),
    ("province_targets", "province", "Province"),
    ("result_reports", "district", "District"),
)
MASTER_TABLE = "need_cells"


def unit_need(spark: SparkSession, data_dir: str) -> DataFrame:
    """Need per district (strict sum of its cells) under canonical names."""
    return PlanningInputs(spark, data_dir).unit_need


def cell_need(spark: SparkSession, data_dir: str) -> DataFrame:
    """Need per district x age x sex under canonical names."""
    return PlanningInputs(spark, data_dir).cell_need


def cell_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current result and earlier period-1 target per district x age x sex."""
    return PlanningInputs(spark, data_dir).cell_baseline


def prepared_stratum_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period-2 target per province x age x sex with harmonised labels."""
    return PlanningInputs(spark, data_dir).stratum_targets


def decode_agesex_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province age/sex shares decoded into sex and age-band labels."""
    return PlanningInputs(spark, data_dir).profile


def grand_total_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stated grand totals of both periods and the sums of the province rows."""
    return prepare.grand_total_lookup(PlanningInputs(spark, data_dir).raw("province_targets"))


def unpivot_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ministry and partner share columns as one row per branch."""
    return PlanningInputs(spark, data_dir).branch_shares


def clean_unit_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw district labels with their clean names and bracketed ids."""
    return prepare.clean_unit_labels(PlanningInputs(spark, data_dir).raw("tx_cells"))


def _spellings(x: PlanningInputs) -> DataFrame:
    """Every (source, field, spelling) of a place name across the sheets (labels cleaned)."""
    frames = []
    for table, field, column in PLACE_COLUMNS:
        raw = x.raw(table)
        value = clean_unit_label(column) if column == "PSNU" else F.col(column)
        df = raw.select(F.lit(table).alias("source"), F.lit(field).alias("field"), value.alias("spelling"))
        if table == "province_targets":
            df = df.filter(F.col("spelling") != F.lit(GRAND_TOTAL_LABEL))
        frames.append(df.distinct())
    return audit.union_all(frames).filter(F.col("spelling").isNotNull())


def _recoded(spellings: DataFrame, aliases: DataFrame) -> DataFrame:
    """Distinct (field, spelling) with its canonical name."""
    d = spellings.select("field", "spelling").distinct()
    lookup = prepare.lowercase_headers(aliases).select("field", "alias", "canonical")
    j = d.join(lookup, (d["field"] == lookup["field"]) & (d["spelling"] == lookup["alias"]), "left")
    return j.select(d["field"], d["spelling"], F.coalesce(lookup["canonical"], d["spelling"]).alias("canonical"))


def harmonise_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every province and district spelling in the sheets with its canonical name."""
    x = PlanningInputs(spark, data_dir)
    sp = _spellings(x)
    return audit.harmonise_names(sp, _recoded(sp, x.aliases))


def key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical names per input against the need sheet's names (both, master_only, source_only)."""
    x = PlanningInputs(spark, data_dir)
    sp = _spellings(x)
    rec = _recoded(sp, x.aliases)
    names = sp.join(rec, ["field", "spelling"]).select("source", "field", F.col("canonical").alias("name"))
    master = names.filter(F.col("source") == MASTER_TABLE).select("field", "name")
    sources = names.filter(F.col("source") != MASTER_TABLE)
    carried = [(t, f) for t, f, _ in PLACE_COLUMNS if t != MASTER_TABLE]
    return audit.key_coverage(master, sources, carried)


def key_sets_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per input: is its set of canonical district names the need sheet's set?"""
    return audit.key_sets_equal(key_coverage(spark, data_dir), "district")


def input_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per input table and column: rows, nulls, exact repeats, distinct values, negatives."""
    x = PlanningInputs(spark, data_dir)
    return audit.input_validation({name: x.raw(name) for name in TABLE_SCHEMAS})


def share_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partner share rows with a missing share or shares not adding to one."""
    return audit.share_anomalies(PlanningInputs(spark, data_dir).shares)


def profile_share_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per province: sum of age/sex shares, unknown codes and missing strata."""
    return audit.profile_share_sums(PlanningInputs(spark, data_dir).profile)


def cell_grid_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district: how many of the age/sex cells each cell sheet has."""
    x = PlanningInputs(spark, data_dir)
    return audit.cell_grid_completeness(x.cell_need, x.cell_baseline)


def duplicate_district_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """District names found under more than one province."""
    return audit.duplicate_district_names(PlanningInputs(spark, data_dir).unit_need)


def spelling_suggestions(spark: SparkSession, data_dir: str, max_distance: int = 3) -> DataFrame:
    """For each district spelling that the treatment sheet doesn't know, the closest names that it does know."""
    x = PlanningInputs(spark, data_dir)
    known = x.raw("tx_cells").select(clean_unit_label("PSNU").alias("known")).distinct()
    columns = {"need_cells": "SNU2", "prior_targets": "PSNU", "partner_shares": "District", "result_reports": "District", "cell_reports": "District"}
    spellings = audit.union_all([x.raw(t).select(F.lit(t).alias("source"), F.col(c).alias("spelling")).distinct() for t, c in columns.items()])
    unknown = spellings.join(known, F.col("spelling") == F.col("known"), "left_anti")
    closest = suggest.closest_names(unknown.select(F.col("spelling").alias("name")), known, max_distance)
    return unknown.join(closest, F.col("spelling") == F.col("name"), "left").select("source", "spelling", F.col("known").alias("suggestion"), "distance")
