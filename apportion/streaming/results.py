"""Current results per district and phase, kept up to date from a stream of reports.

The feed arrives as files of report rows. A report may be resubmitted
under the same ``report_id`` with a later ``Reported_At`` (the later one
counts, even if it names another district or phase), and files may repeat
rows.

The job is one Structured Streaming query whose work per batch depends on
the reports that changed and the (district, phase) groups they touch:

1. **State per report** is a streaming aggregation in update mode: the latest
   version and every group that the report has ever named, almost always one.
   Only the batch's own reports come out of it. Spark checkpoints the state
   with the source offsets. It is partitioned by ``report_id``, so a district
   with a large share of the feed spreads over every partition.
2. **Versions** (``versions/batch_id=<k>``) are appended by each batch: a
   changed report's latest version, once for each of its groups, in the bucket
   of that group.
3. **Results** (``results/batch_id=<k>``) are appended for the touched groups
   alone, each recomputed from the versions in its bucket. A group that a
   report has left sees there that the newest version is no longer its own.
   A group without reports is written with a count of 0.

Readers take each group's newest result. A batch that is replayed after a
failure sees the same input and state, and rewrites its own two folders with
the same rows: nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from apportion.functions import count_where, sum0
from apportion.operators import feed
from apportion.session import RECOMMENDED_CONF
from apportion.sources.folders import committed_numbers
from apportion.sources.tables import TABLE_SCHEMAS

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"

RESULT_COLUMNS = ("district", "attribute", "value", "n_reports", "n_sites", "last_reported_at")
BUCKETS = 64
"""Folders that groups are spread over. A table must keep the number it was begun with."""

BUCKET_FILES = 8
"""Files at most that a batch adds to a bucket."""

VERSIONS = (
    "report_id long, in_district string, in_attribute string, v struct<reported_at: timestamp, district: string,"
    " site: string, attribute: string, value: double>, batch_id int, bucket int"
)
RESULTS = (
    "district string, attribute string, value double, n_reports long, n_sites long, last_reported_at timestamp,"
    " batch_id int"
)


def report_states(reports: DataFrame) -> DataFrame:
    """Per report its latest version and every (district, attribute) it has named."""
    return feed.feed(reports).groupBy("report_id").agg(
        F.max(F.struct("reported_at", "district", "site", "attribute", "value")).alias("v"),
        F.collect_set(F.struct("district", "attribute")).alias("groups"),
    )


def group_results(versions: DataFrame) -> DataFrame:
    """Current results of every group in ``versions``, from the newest version of each report there."""
    newest = versions.groupBy("in_district", "in_attribute", "report_id").agg(F.max("v").alias("v"))
    here = F.col("v.district").eqNullSafe(F.col("in_district")) & F.col("v.attribute").eqNullSafe(F.col("in_attribute"))
    return newest.groupBy(F.col("in_district").alias("district"), F.col("in_attribute").alias("attribute")).agg(
        sum0(F.when(here, F.col("v.value"))).alias("value"),
        count_where(here).alias("n_reports"),
        F.countDistinct(F.when(here, F.col("v.site"))).alias("n_sites"),
        F.max(F.when(here, F.col("v.reported_at"))).alias("last_reported_at"),
    )


class ResultsSink:
    """``foreachBatch`` target: append the changed versions, then the results of the groups they touch."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.out = out_dir.rstrip("/")

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        placed = changed.select("report_id", "v", F.explode("groups").alias("g")).select(
            "report_id", F.col("g.district").alias("in_district"), F.col("g.attribute").alias("in_attribute"), "v",
            F.pmod(F.xxhash64("g.district", "g.attribute"), F.lit(BUCKETS)).cast("int").alias("bucket"),
        )
        # Few files per bucket, yet a bucket with much of the batch is split over tasks. Spark ignores a
        # rebalance hint here, since streams run without adaptive execution.
        (placed.repartition("bucket", F.pmod(F.xxhash64("report_id"), F.lit(BUCKET_FILES))).write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("bucket").parquet(f"{self.out}/versions/batch_id={batch_id}"))

        versions = self.spark.read.schema(VERSIONS).parquet(f"{self.out}/versions")
        group = ["in_district", "in_attribute"]
        touched = versions.where(F.col("batch_id") == batch_id).select("bucket", *group).distinct()
        buckets = [r["bucket"] for r in touched.select("bucket").distinct().collect()]  # BUCKETS at most
        t = touched.toDF("_bucket", "_district", "_attribute")
        history = versions.where(F.col("bucket").isin(buckets) & (F.col("batch_id") <= batch_id)).join(
            t, (F.col("bucket") == t["_bucket"]) & F.col("in_district").eqNullSafe(t["_district"])
            & F.col("in_attribute").eqNullSafe(t["_attribute"]), "left_semi")
        group_results(history).write.mode("overwrite").parquet(f"{self.out}/results/batch_id={batch_id}")


def start_results_stream(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    file_glob: str | None = None,
) -> StreamingQuery:
    """Start the streaming job reading feed files in folder ``source`` (declared schema).

    ``file_glob`` limits the files read to names matching it.
    ``available_now`` processes what is there in one or more batches and
    stops; otherwise the query keeps running and picks up new files.
    """
    # One version per report is kept for good, so the state belongs on disk, not in executor memory.
    spark.conf.set(STATE_STORE, RECOMMENDED_CONF[STATE_STORE])
    reader = spark.readStream.schema(TABLE_SCHEMAS["result_reports"])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = (
        report_states(reader.parquet(source))
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(ResultsSink(spark, out_dir))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def result_changes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every result that a committed batch wrote, with its ``batch_id``."""
    folder = f"{out_dir.rstrip('/')}/results"
    done = committed_numbers(spark, folder, "batch_id")
    if not done:
        raise ValueError(f"no committed results under {out_dir}")
    return spark.read.schema(RESULTS).parquet(folder).where(F.col("batch_id") <= done[-1])


def current_results(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest result of every group that has reports."""
    rest = [c for c in RESULT_COLUMNS if c not in ("district", "attribute")]
    newest = result_changes(spark, out_dir).groupBy("district", "attribute").agg(
        F.max(F.struct("batch_id", *rest)).alias("r"))
    return newest.where("r.n_reports > 0").select("district", "attribute", *[F.col(f"r.{c}").alias(c) for c in rest])
