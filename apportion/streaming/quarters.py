"""Quarterly results per district from a stream of site reports, with a bound on lateness.

A report counts if it arrives within a number of days after its quarter's end.
Later ones go to a table of their own, unchanged, and never alter a result.

Two streaming queries read the feed, each with its own checkpoint:

* **Late rows** are appended to the late table by Spark's file sink, which
  publishes each batch exactly once.
* **Results.** A streaming aggregation keeps each report's latest version. Its
  key holds the time at which the quarter closes, and a second branch of the
  same stream moves the watermark along with the arrival times. So once reports
  arrive that are newer than a quarter's close, Spark drops the quarter's state.
  Each batch appends its changed versions (``versions/quarter_end=<d>/bucket=<b>/batch_id=<k>``)
  and recomputes the districts they touch (``results/batch_id=<k>``). It reads
  only touched buckets of the quarters that are still open.

A replayed batch rewrites its own folders with the same rows, so stops and
restarts neither lose nor repeat a report. Reports are expected in the order of
their arrival, give or take ``DISORDER``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from apportion.functions import count_where, sum0
from apportion.operators.as_of import utc_date
from apportion.operators.prepare import lowercase_headers
from apportion.session import RECOMMENDED_CONF
from apportion.sources.folders import committed_numbers
from apportion.sources.tables import CELL_REPORTS

LATENESS_DAYS = 45
DISORDER = "1 day"
BUCKETS = 16
GROUP = ["quarter_end", "province", "district"]
VERSION = "v struct<reported_at: timestamp, province: string, district: string, value: double>"
VERSIONS = f"report_id long, in_province string, in_district string, {VERSION}, quarter_end date, bucket int, batch_id int"
RESULTS = "quarter_end date, province string, district string, value double, n_reports long, batch_id int"


def is_late(days: int) -> Column:
    """Whether a report arrived more than ``days`` days after its quarter's end."""
    return utc_date("Reported_At") > F.date_add("Quarter_End", days)


def report_states(reports: DataFrame, days: int) -> DataFrame:
    """Latest version of each report that came in time, kept until its quarter's lateness bound has passed."""
    names = ["report_id", "quarter_end", "reported_at", "province", "district", "value"]
    in_time = lowercase_headers(reports.filter(~is_late(days))).select(*names)
    close = F.timestamp_seconds(F.unix_date(F.date_add("quarter_end", days + 1)).cast("long") * 86400)
    # The first branch holds the reports but hardly moves the watermark; the second one moves it and holds no rows.
    counted = in_time.withColumn("closes", close).withWatermark("closes", "36500 days")
    clock = lowercase_headers(reports).select(*names, F.col("reported_at").alias("closes")).withWatermark("closes", DISORDER)
    never = F.col("closes") < F.timestamp_seconds(F.lit(-(10**11)))
    return counted.union(clock.filter(never)).groupBy("closes", "quarter_end", "report_id").agg(
        F.max(F.struct("reported_at", "province", "district", "value")).alias("v"),
        F.collect_set(F.struct("province", "district")).alias("places"),
    )


class QuarterSink:
    """``foreachBatch`` target: append the changed versions, then the results of the districts they touch."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark, self.out = spark, out_dir.rstrip("/")

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        folder = f"{self.out}/versions"
        placed = changed.select("quarter_end", "report_id", "v", F.explode("places").alias("p")).select(
            "report_id", F.col("p.province").alias("in_province"), F.col("p.district").alias("in_district"), "v", "quarter_end",
            F.pmod(F.xxhash64("p.province", "p.district"), F.lit(BUCKETS)).cast("int").alias("bucket"), F.lit(batch_id).alias("batch_id"))
        (placed.hint("rebalance", "quarter_end", "bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("quarter_end", "bucket", "batch_id").parquet(folder))

        versions = self.spark.read.schema(VERSIONS).parquet(folder)
        here = [F.col("quarter_end"), F.col("in_province"), F.col("in_district")]
        touched = versions.filter(F.col("batch_id") == batch_id).select("bucket", *here).distinct()
        parts = touched.select("quarter_end", "bucket").distinct().collect()  # open quarters times BUCKETS at most
        in_parts = F.lit(False)
        for quarter in {p["quarter_end"] for p in parts}:
            buckets = [p["bucket"] for p in parts if p["quarter_end"] == quarter]
            in_parts = in_parts | (F.col("quarter_end").eqNullSafe(F.lit(quarter)) & F.col("bucket").isin(buckets))
        t = touched.toDF("_bucket", "_quarter", "_province", "_district")
        history = versions.filter(in_parts & (F.col("batch_id") <= batch_id)).join(
            t, (F.col("bucket") == F.col("_bucket")) & F.col("quarter_end").eqNullSafe(F.col("_quarter"))
            & F.col("in_province").eqNullSafe(F.col("_province")) & F.col("in_district").eqNullSafe(F.col("_district")), "left_semi")
        newest = history.groupBy(*here, "report_id").agg(F.max("v").alias("v"))
        still = F.col("v.province").eqNullSafe(F.col("in_province")) & F.col("v.district").eqNullSafe(F.col("in_district"))
        results = newest.groupBy(*here).agg(sum0(F.when(still, F.col("v.value"))).alias("value"), count_where(still).alias("n_reports"))
        results.toDF(*GROUP, "value", "n_reports").write.mode("overwrite").parquet(f"{self.out}/results/batch_id={batch_id}")


def start_quarter_streams(
    spark: SparkSession,
    source: str,
    out_dir: str,
    files_per_batch: int | None = None,
    file_glob: str | None = None,
    days: int = LATENESS_DAYS,
    available_now: bool = True,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the results query and the late-row query over the feed files in ``source``.

    Both keep their checkpoints under ``out_dir`` and resume from them.
    ``available_now`` processes what is there and stops.
    """
    out = out_dir.rstrip("/")
    store = "spark.sql.streaming.stateStore.providerClass"
    spark.conf.set(store, RECOMMENDED_CONF[store])
    # The branch with the arrival times is always ahead of the other one and sets the watermark.
    spark.conf.set("spark.sql.streaming.multipleWatermarkPolicy", "max")
    reader = spark.readStream.schema(CELL_REPORTS)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    reports = reader.parquet(source)
    results = (report_states(reports, days).writeStream.outputMode("update")
               .option("checkpointLocation", f"{out}/_checkpoint/results").foreachBatch(QuarterSink(spark, out)))
    late = (reports.filter(is_late(days)).writeStream.format("parquet")
            .option("checkpointLocation", f"{out}/_checkpoint/late").option("path", f"{out}/late"))
    if available_now:
        results, late = results.trigger(availableNow=True), late.trigger(availableNow=True)
    return results.start(), late.start()


def late_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The reports that arrived after the bound, unchanged."""
    return spark.read.schema(CELL_REPORTS).parquet(f"{out_dir.rstrip('/')}/late")


def quarter_results(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest committed result of every quarter and district, with its number of late rows."""
    folder = f"{out_dir.rstrip('/')}/results"
    done = committed_numbers(spark, folder, "batch_id")
    written = spark.read.schema(RESULTS).parquet(folder).filter(F.col("batch_id") <= done[-1]) if done else spark.createDataFrame([], RESULTS)
    newest = written.groupBy(*GROUP).agg(F.max(F.struct("batch_id", "value", "n_reports")).alias("r"))
    counted = newest.select(*GROUP, "r.value", "r.n_reports", F.lit(0).alias("late"))
    late = lowercase_headers(late_rows(spark, out_dir)).select(*GROUP, F.lit(0.0).alias("value"), F.lit(0).alias("n_reports"), F.lit(1).alias("late"))
    return counted.unionByName(late).groupBy(*GROUP).agg(
        F.sum("value").alias("value"), F.sum("n_reports").alias("n_reports"), F.sum("late").alias("n_late"))
