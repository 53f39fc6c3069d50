"""Declared schemas and readers for the planning sheets and the result feed.

Every input is read with a declared ``StructType`` (no inference), so a
Parquet scan only decodes the columns a plan uses and Catalyst can push
filters into it. Column names are kept as exported; ``lowercase_headers``
(applied by the preparation operators) gives the names the operators use.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, D = StringType(), DoubleType()

TABLE_SCHEMAS: dict[str, StructType] = {
    "province_targets": _schema(
        ("Province", S), ("FY21COP20TargetsAdj", D), ("FY20COP19TargetsAdj", D)
    ),
    "need_cells": _schema(
        ("SNU1", S), ("SNU2", S), ("Age", S), ("Sex", S), ("PLHIV_NA_Age_Sex_HIVStatus_T", D)
    ),
    "tx_cells": _schema(
        ("SNU1", S), ("PSNU", S), ("Age", S), ("Sex", S),
        ("TX_CURR_N_Age_Sex_HIVStatus_R", D), ("TX_CURR_N_Age_Sex_HIVStatus_T_1", D),
    ),
    "prior_targets": _schema(("SNU1", S), ("PSNU", S), ("TXCURR_Target", D)),
    "partner_shares": _schema(("Province", S), ("District", S), ("MOH", D), ("IP", D)),
    "agesex_profile": _schema(("Province", S), ("AgeSex", S), ("Value", D)),
    "stratum_targets": _schema(
        ("SNU1", S), ("AgeAsEntered", S), ("Sex", S), ("Revised_FY21_Target_Adjusted_by_growth", D)
    ),
    "label_aliases": _schema(("field", S), ("alias", S), ("canonical", S)),
    "result_reports": _schema(
        ("report_id", LongType()), ("District", S), ("Site", S), ("Attribute", S),
        ("Value", D), ("Reported_At", TimestampType()), ("Comment", S),
    ),
}

# Quarterly site reports per age and sex: a feed beside the planning sheets.
CELL_REPORTS = _schema(
    ("report_id", LongType()), ("Quarter_End", DateType()), ("Province", S), ("District", S), ("Site", S),
    ("Age", S), ("Sex", S), ("Value", D), ("Reported_At", TimestampType()),
)

# Name of the grand-total row of the province target sheet.
GRAND_TOTAL_LABEL = "TOTAL"


class SchemaMismatch(ValueError):
    """An input's stored columns or types differ from the declared schema."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table under its declared schema."""
    schema = CELL_REPORTS if name == "cell_reports" else TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def check_stored_schema(spark: SparkSession, path: str, expected: StructType) -> None:
    """Raise ``SchemaMismatch`` unless every Parquet file under ``path`` has exactly the columns ``expected``.

    Each file's own footer is compared, since a merged schema would hide a
    column that only some files lack. No rows are read; footers are fetched
    several at a time.
    """
    want = sorted((f.name, f.dataType.simpleString()) for f in expected.fields)

    def differs(file: str) -> str | None:
        got = sorted((f.name, f.dataType.simpleString()) for f in spark.read.parquet(file).schema.fields)
        return None if got == want else f"{file}: stored columns {got} differ from declared {want}"

    with ThreadPoolExecutor(16) as pool:
        for problem in pool.map(differs, spark.read.schema(expected).parquet(path).inputFiles()):
            if problem:
                raise SchemaMismatch(problem)


def read_checked(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read ``path`` under ``schema`` after rejecting files whose schema differs."""
    check_stored_schema(spark, path, schema)
    return spark.read.schema(schema).parquet(path)
