"""Jobs over the quarterly site reports (``cell_reports``).

Every public function takes ``(spark, data_dir)`` and returns a DataFrame.
Those that write tables take an output folder; where none is given, they use a
fresh one under the session's checkpoint folder.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apportion.functions import ratio
from apportion.operators import increment, quarters
from apportion.plans.inputs import PlanningInputs
from apportion.session import fresh_output_dir
from apportion.sources.folders import is_folder
from apportion.sources.sinks import write_table
from apportion.sources.tables import read_table, table_path
from apportion.streaming.quarters import quarter_results, start_quarter_streams

BASE_QUARTER = date(2019, 9, 30)
"""Last quarter of the base year."""


def completed_results_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarterly results per district; sites that missed a quarter count with their last known result."""
    out = (out_dir or fresh_output_dir(spark, "completed-results")).rstrip("/")
    completed = quarters.completed_results(quarters.counted_reports(read_table(spark, data_dir, "cell_reports")))
    return spark.read.parquet(write_table(completed, f"{out}/results"))


def quarterly_target_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each district's reported results, quarter by quarter, against its period-1 target."""
    counted = quarters.counted_reports(read_table(spark, data_dir, "cell_reports"), ("quarter_end", "province", "district", "value"))
    targets = PlanningInputs(spark, data_dir).unit_targets(1).select("province", "district", "target")
    rows = quarters.quarterly_results(counted).join(targets, ["province", "district"], "left")
    return rows.select("quarter_end", "province", "district", "result", "net_new", "target", ratio("result", "target").alias("achievement"))


def model2_from_feed(spark: SparkSession, data_dir: str, quarter: date = BASE_QUARTER, out_dir: str | None = None) -> DataFrame:
    """Incremental model with the current results of one quarter's site reports in place of the treatment sheet's."""
    x = PlanningInputs(spark, data_dir)
    out = (out_dir or fresh_output_dir(spark, "model2-from-feed")).rstrip("/")
    current = quarters.feed_cells(read_table(spark, data_dir, "cell_reports"), quarter)
    cells = x.cell_need.select(*increment.CELL, "need").join(current, increment.CELL)
    plan = increment.stratum_plan(increment.stratum_increment_weights(cells, x.stratum_targets), x.cell_baseline)
    written = spark.read.parquet(write_table(increment.allocate_increment(cells, plan), f"{out}/cell_targets"))
    write_table(increment.model2_totals(written), f"{out}/totals")
    return written.select(*increment.INCREMENT_COLUMNS)


def result_reports_stream_watermarked(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Streaming job: quarterly results per district from the reports that came in time; late ones go to a late table.

    Processes the files available now and returns the newest results. Running it
    again with the same ``out_dir`` resumes from its checkpoints.
    """
    out = (out_dir or fresh_output_dir(spark, "quarter-stream")).rstrip("/")
    path = table_path(data_dir, "cell_reports")
    source, glob = (path, None) if is_folder(spark, path) else (data_dir, path.rsplit("/", 1)[1])
    for query in start_quarter_streams(spark, source, out, files_per_batch, glob):
        query.awaitTermination()
    return quarter_results(spark, out)
