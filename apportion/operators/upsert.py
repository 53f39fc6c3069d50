"""A reports table keyed by ``report_id`` that keeps the latest version of each report.

A merge folds its batch of feed rows to one row per report and appends it
as the next folder (``merge=<n>``); nothing already stored is read or
rewritten. Readers fold the stored folders by ``report_id``: the latest
version wins, and the version times seen are united. Both are the same
whatever the order, so batches may arrive late, out of order or twice.

``compact`` folds what is stored into one folder (``compacted=<n>``, standing
for all merges up to ``n``), so that readers do not have to. Run it as often
as reading needs it, for instance nightly. A folder counts only once Spark's
commit protocol has written its ``_SUCCESS`` marker: a failed merge or
compaction leaves the table as it was, and rerunning it is safe.

Folds shuffle on ``report_id``, a key that never concentrates. One writer at
a time may merge or compact.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apportion.operators.feed import feed
from apportion.sources.folders import committed_numbers, remove_folder

REPORT_COLUMNS = ("district", "site", "attribute", "value", "reported_at", "comment")


def _fold(rows: DataFrame) -> DataFrame:
    """One row per report: its latest version and the times of all versions seen."""
    version = F.struct("reported_at", *[c for c in REPORT_COLUMNS if c != "reported_at"])
    folded = rows.groupBy("report_id").agg(
        F.max(version).alias("v"),
        # collect_set drops repeated copies on the map side, so a report that arrives as
        # many identical rows still sends one small array per task.
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("version_times")))).alias("version_times"),
    )
    return folded.select("report_id", *[F.col(f"v.{c}").alias(c) for c in REPORT_COLUMNS], "version_times")


class ReportsTable:
    """Latest version per report, stored as Parquet folders under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.written: dict[str, int] = {}

    def _stored(self) -> dict[str, int]:
        """Folders that make up the table: the newest compaction and the merges after it."""
        compacted = committed_numbers(self.spark, self.path, "compacted")[-1:]
        upto = compacted[0] if compacted else 0
        merges = [n for n in committed_numbers(self.spark, self.path, "merge") if n > upto]
        return {f"{self.path}/compacted={n}": n for n in compacted} | {f"{self.path}/merge={n}": n for n in merges}

    def _write(self, rows: DataFrame, folder: str, n: int) -> None:
        rows.write.mode("overwrite").parquet(folder)
        self.written[folder] = n

    def merge(self, batch: DataFrame) -> int:
        """Append raw feed rows as the next merge; returns its number."""
        n = max(self._stored().values(), default=0) + 1
        rows = feed(batch).select("report_id", *REPORT_COLUMNS, F.array("reported_at").alias("version_times"))
        self._write(_fold(rows), f"{self.path}/merge={n}", n)
        return n

    def compact(self) -> None:
        """Fold the stored folders into one.

        Folders that this object wrote and that the new one stands for are
        removed; those of earlier runs are left to the table's owner. A reader
        that began before may miss the removed ones, so compact when none is at work.
        """
        stored = self._stored()
        if len(stored) < 2:
            return
        n = max(stored.values())
        self._write(self._rows(stored), f"{self.path}/compacted={n}", n)
        for folder in [f for f in self.written if f in stored]:
            remove_folder(self.spark, folder)
            del self.written[folder]

    def _rows(self, stored: dict[str, int]) -> DataFrame:
        parts = [self.spark.read.parquet(folder) for folder in stored]
        return parts[0] if len(parts) == 1 else _fold(reduce(DataFrame.unionByName, parts))

    def read(self) -> DataFrame:
        """Current rows: one per report, with the number of distinct versions seen."""
        stored = self._stored()
        if not stored:
            raise ValueError(f"reports table at {self.path} has no merge yet")
        return self._rows(stored).select(
            "report_id",
            *REPORT_COLUMNS[:-2],
            "reported_at",
            "comment",
            F.size("version_times").cast("bigint").alias("version_count"),
        )
