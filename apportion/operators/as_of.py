"""What the result feed said at every month end, from one pass over its versions.

A report version counts from the month it arrives in until the month in which a
later version replaces it. It therefore adds its value to its district in the
first month and takes it away in the second; running sums over a district's
months give its result at every month end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apportion.functions import sum0
from apportion.operators.feed import feed


def utc_date(timestamp: str | Column) -> Column:
    """Calendar date in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))


def month_ends(reports: DataFrame) -> Column:
    """The last days of all months from the first arrival to the last, as an array (one small aggregate)."""
    first, last = feed(reports).agg(F.min(utc_date("reported_at")), F.max(utc_date("reported_at"))).first()
    if first is None:
        return F.array().cast("array<date>")
    months = F.sequence(F.trunc(F.lit(first), "MM"), F.trunc(F.lit(last), "MM"), F.expr("interval 1 month"))
    return F.transform(months, F.last_day)


def results_at(reports: DataFrame, ends: Column) -> DataFrame:
    """Per month end and district: result and number of counted reports, for districts that then have any.

    ``ends`` are consecutive month ends up to the last arrival.
    """
    versions = feed(reports).groupBy("report_id", "reported_at").agg(F.max(F.struct("district", "value")).alias("v"))
    replaced = F.lead("reported_at").over(Window.partitionBy("report_id").orderBy("reported_at"))
    spans = versions.select("v.*", F.last_day(utc_date("reported_at")).alias("since"), F.last_day(utc_date(replaced)).alias("until"))
    # A version that is replaced in the month it arrives in counts at no month end.
    changes = spans.filter(~F.col("since").eqNullSafe(F.col("until"))).select("district", F.explode(F.array(
        F.struct(F.col("since").alias("month_end"), F.col("value"), F.lit(1).alias("n")),
        F.struct(F.col("until").alias("month_end"), (-F.col("value")).alias("value"), F.lit(-1).alias("n")))).alias("c"))
    monthly = changes.select("district", "c.*").filter(F.col("month_end").isNotNull()).groupBy("district", "month_end").agg(
        sum0("value").alias("value"), F.sum("n").alias("n"))
    by_month = Window.partitionBy("district").orderBy("month_end")
    held = monthly.select(
        "district", "month_end", F.lead("month_end").over(by_month).alias("next"),
        F.sum("value").over(by_month).alias("result"), F.sum("n").over(by_month).alias("n_reports"))
    lasting = F.filter(ends, lambda e: (e >= F.col("month_end")) & (F.col("next").isNull() | (e < F.col("next"))))
    return held.filter(F.col("n_reports") > 0).select(F.explode(lasting).alias("month_end"), "district", "result", "n_reports")
