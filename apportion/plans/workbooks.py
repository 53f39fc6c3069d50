"""Jobs over the planning workbooks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from apportion.functions import clean_unit_label
from apportion.operators import prepare
from apportion.session import checkpoint_root, fresh_output_dir
from apportion.sources.sinks import write_table
from apportion.sources.tables import read_table, table_path
from apportion.sources.workbooks import UNREADABLE, extract_range, ingest_workbooks, read_sheet_tables

NEED_SHEET = "Epi Cascade I"
NEED_RANGE = "A14:Z"
"""The header stands in row 14; columns are found by header text, so further ones may stand between."""
NEED_HEADERS = {
    "SNU1": StringType(), "SNU2": StringType(), "Age": StringType(), "Sex": StringType(),
    "PLHIV.NA.Age/Sex/HIVStatus.T": DoubleType(),
}

TREATMENT_SHEET = "TX"
HEADER_ROW = 14
TREATMENT_HEADERS = ["SNU1", "PSNU", "Age", "Sex", "TX_CURR.N.Age_Sex_HIVStatus.R", "TX_CURR.N.Age_Sex_HIVStatus.T_1"]
NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "planning_workbooks"))


def workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of every sheet of every planning workbook; an unreadable workbook is reported in one row."""
    return ingest_workbooks(_files(spark, data_dir))


def extract_sheet_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """The need sheet of every planning workbook as one typed table, with each row's file and row number."""
    cells = ingest_workbooks(_files(spark, data_dir), sheets=[NEED_SHEET])
    schema = StructType([StructField(name, kind) for name, kind in NEED_HEADERS.items()])
    return extract_range(cells, NEED_SHEET, NEED_RANGE, schema).toDF("file", "row", "SNU1", "SNU2", "Age", "Sex", "need")


def planning_workbooks_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Need and treatment sheets of all planning workbooks as one table of cells; unusable workbooks are listed beside it."""
    out = (out_dir or fresh_output_dir(spark, "planning-workbooks")).rstrip("/")
    checkpoint_root(spark)
    tables = {NEED_SHEET: list(NEED_HEADERS), TREATMENT_SHEET: TREATMENT_HEADERS}
    rows = read_sheet_tables(_files(spark, data_dir), tables, HEADER_ROW).checkpoint()
    unusable = F.col("sheet") == UNREADABLE
    write_table(rows.filter(unusable).select(F.col("file").alias("path"), F.get("values", F.lit(0)).alias("reason")), f"{out}/quarantine")

    value = lambda i: F.get("values", F.lit(i))
    amount = lambda i: F.when(value(i).rlike(NUMBER), value(i).try_cast("double"))
    of_need = F.col("sheet") == NEED_SHEET
    cells = rows.filter(~unusable).select(
        F.col("file").alias("path"), of_need.alias("of_need"), value(0).alias("province"),
        F.when(of_need, value(1)).otherwise(clean_unit_label(value(1))).alias("district"), value(2).alias("age"), value(3).alias("sex"),
        amount(4).alias("first"), amount(5).alias("second"))
    aliases = read_table(spark, data_dir, "label_aliases")
    cells = prepare.recode(prepare.recode_places(cells, aliases, "province", "district"), "age", aliases, "age")

    def total(column: str, on_sheet) -> Column:
        """Sum over one sheet's rows; null if one of them is, or if there is none."""
        return F.when(F.count_if(on_sheet & F.col(column).isNull()) == 0, F.sum(F.when(on_sheet, F.col(column))))

    key = ["path", "province", "district", "age", "sex"]
    summed = cells.groupBy(*key).agg(total("first", F.col("of_need")).alias("need"), total("first", ~F.col("of_need")).alias("result"),
                                     total("second", ~F.col("of_need")).alias("earlier_target"))
    return spark.read.parquet(write_table(summed, f"{out}/cells"))
