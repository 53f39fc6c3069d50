"""Quarterly site reports: counted versions, district results, and results carried over missed quarters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apportion.functions import sum0
from apportion.operators.prepare import lowercase_headers

PLACE = ["province", "district"]


def counted_reports(cell_reports: DataFrame, columns: Sequence[str] = ("quarter_end", "province", "district", "site", "value")) -> DataFrame:
    """The latest version of every report: one row per ``report_id`` with ``columns``."""
    latest = lowercase_headers(cell_reports).groupBy("report_id").agg(F.max(F.struct("reported_at", *columns)).alias("v"))
    return latest.select("report_id", *[F.col(f"v.{c}").alias(c) for c in columns])


def quarterly_results(counted: DataFrame) -> DataFrame:
    """Result per quarter and district, with the change since the district's quarter before."""
    results = counted.groupBy("quarter_end", *PLACE).agg(sum0("value").alias("result"))
    before = F.lag("result").over(Window.partitionBy(*PLACE).orderBy("quarter_end"))
    return results.withColumn("net_new", F.col("result") - before)


def completed_results(counted: DataFrame) -> DataFrame:
    """Results per quarter and district in which silent sites count with their last known result.

    A site's result stands from the quarter it reported until the next one it
    reported. A site's quarters are few, so its window stays small however large
    the district is.
    """
    quarters = [r[0] for r in counted.select("quarter_end").distinct().orderBy("quarter_end").collect()]  # one date a quarter
    every = F.array(*[F.lit(q) for q in quarters]).cast("array<date>")
    sites = counted.groupBy("quarter_end", *PLACE, "site").agg(F.sum("value").alias("value")).filter(F.col("value").isNotNull())
    following = F.lead("quarter_end").over(Window.partitionBy(*PLACE, "site").orderBy("quarter_end"))
    spans = sites.withColumn("until", following)
    lasting = F.filter(every, lambda q: (q >= F.col("quarter_end")) & (F.col("until").isNull() | (q < F.col("until"))))
    held = spans.select(*PLACE, "value", F.col("quarter_end").alias("of"), F.explode(lasting).alias("quarter_end"))
    own = F.col("of") == F.col("quarter_end")
    totals = held.groupBy("quarter_end", *PLACE).agg(
        sum0(F.when(own, F.col("value"))).alias("reported"), sum0(F.when(~own, F.col("value"))).alias("carried"),
        F.count_if(own).alias("n_reported"), F.count_if(~own).alias("n_carried"))
    return totals.select("quarter_end", *PLACE, "reported", "carried", (F.col("reported") + F.col("carried")).alias("result"),
                         "n_reported", "n_carried")


def feed_cells(cell_reports: DataFrame, quarter) -> DataFrame:
    """Results per district, age and sex as reported for one quarter; other quarters' rows don't exist here."""
    rows = cell_reports.filter(F.col("Quarter_End") == F.lit(quarter).cast("date"))
    counted = counted_reports(rows, ("province", "district", "age", "sex", "value"))
    return counted.groupBy(*PLACE, "age", "sex").agg(sum0("value").alias("result"))
