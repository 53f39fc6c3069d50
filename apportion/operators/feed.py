"""The site result feed: de-duplication, current versions and roll-ups.

A report can be resubmitted under the same ``report_id`` with a revised
value; only the latest version (by ``reported_at``) counts, and exact
repeated rows count once. Rows sharing ``(report_id, reported_at)`` are
copies, so "latest version" is one aggregate per ``report_id``:
``max(struct(reported_at, ...))``. That is an aggregate with a map-side
partial step (it drops repeated copies before the shuffle) and a single
shuffle on ``report_id``, a key that never concentrates (a report has a
handful of versions), even when one district carries a large share of the
rows.

Frames here use the lower-cased feed columns:
``report_id, district, site, attribute, value, reported_at, comment``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apportion.functions import count_where, has_inner_keyword, sum0
from apportion.operators.prepare import lowercase_headers

FEED_COLUMNS = ("district", "site", "attribute", "value")

# Keywords of the programme-phase labels: partner (PEPFAR) and ministry (MISAU) rows.
PARTNER_KEYWORD = "PEPFAR"
MINISTRY_KEYWORD = "MISAU"


def feed(reports: DataFrame) -> DataFrame:
    """Raw feed with lower-cased headers."""
    return lowercase_headers(reports)


def current_reports(reports: DataFrame, columns: Sequence[str] = FEED_COLUMNS) -> DataFrame:
    """Latest version of every report: one row per ``report_id``.

    Only ``columns`` (plus the id and time) are carried through the shuffle,
    so the free-text comment is not moved unless asked for.
    """
    r = feed(reports)
    latest = r.groupBy("report_id").agg(
        F.max(F.struct("reported_at", *columns)).alias("_v")
    )
    return latest.select("report_id", *[F.col(f"_v.{c}").alias(c) for c in ("reported_at", *columns)])


def district_results(current: DataFrame) -> DataFrame:
    """Current results per (district, attribute) from the current report versions."""
    return current.groupBy("district", "attribute").agg(
        sum0("value").alias("value"),
        F.count(F.lit(1)).alias("n_reports"),
        F.countDistinct("site").alias("n_sites"),
        F.max("reported_at").alias("last_reported_at"),
    )


def phase_results(current: DataFrame) -> DataFrame:
    """Current result value per (district, attribute), nulls skipped (0 if all null)."""
    return current.groupBy("district", "attribute").agg(sum0("value").alias("value"))


def results_as_of(reports: DataFrame, cutoff) -> DataFrame:
    """Results per (district, attribute) as known at ``cutoff`` (reports after it do not exist yet).

    The time filter is applied to the scan, so Parquet row groups entirely
    after the cutoff are skipped.
    """
    r = reports.filter(F.col("Reported_At") <= F.lit(cutoff).cast("timestamp"))
    cur = current_reports(r, ("district", "attribute", "value"))
    return cur.groupBy("district", "attribute").agg(
        sum0("value").alias("value"), F.count(F.lit(1)).alias("n_reports")
    )


def site_results(current: DataFrame) -> DataFrame:
    """Current results per (site, attribute) with the site's district."""
    return current.groupBy("site", "attribute").agg(
        F.min("district").alias("district"),
        sum0("value").alias("value"),
        F.count(F.lit(1)).alias("n_reports"),
    ).select("site", "attribute", "district", "value", "n_reports")


def late_reports(current: DataFrame, close) -> DataFrame:
    """Per district: counted reports, those after ``close`` and their values."""
    late = F.col("reported_at") > F.lit(close).cast("timestamp")
    return current.groupBy("district").agg(
        F.count(F.lit(1)).alias("n_reports"),
        count_where(late).alias("n_late"),
        sum0(F.when(late, F.col("value"))).alias("late_value"),
        sum0("value").alias("total_value"),
    )


def superseded_reports(reports: DataFrame) -> DataFrame:
    """Every version replaced by a later resubmission, with the replacing value.

    The window is partitioned by ``report_id``; its groups are the versions
    of one report, so no task receives a hot group.
    """
    r = feed(reports).select("report_id", "reported_at", "value").distinct()
    w = Window.partitionBy("report_id")
    latest = F.max(F.struct("reported_at", "value")).over(w)
    r = r.withColumn("_latest", latest)
    return r.filter(F.col("reported_at") < F.col("_latest.reported_at")).select(
        "report_id",
        "reported_at",
        "value",
        F.col("_latest.reported_at").alias("replaced_at"),
        F.col("_latest.value").alias("new_value"),
        (F.col("_latest.value") - F.col("value")).alias("delta"),
    )


def daily_report_arrivals(reports: DataFrame) -> DataFrame:
    """Rows per UTC calendar day of arrival, split into first versions and resubmissions."""
    r = feed(reports).select("report_id", "reported_at").distinct()
    first = F.min("reported_at").over(Window.partitionBy("report_id"))
    r = r.withColumn("_is_new", F.col("reported_at") == first)
    # Day from epoch seconds, independent of the session time zone.
    day = F.date_from_unix_date(F.floor(F.unix_seconds("reported_at") / 86400).cast("int"))
    return r.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        count_where(F.col("_is_new")).alias("n_new"),
        count_where(~F.col("_is_new")).alias("n_resubmitted"),
    )


def distinct_sites_approx(reports: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct sites per district (all versions counted).

    ``rsd`` 0.01 gives 2^14 registers (about 12 KB per district sketch).
    The sketches merge on the map side, so the capital district's rows never
    meet in one task.
    """
    r = feed(reports)
    return r.groupBy("district").agg(
        F.approx_count_distinct("site", rsd).cast("bigint").alias("sites_estimate")
    )


def phase_label_classes(reports: DataFrame) -> DataFrame:
    """Each phase label with its row count and keyword matches (case-sensitive)."""
    r = feed(reports)
    counts = r.groupBy("attribute").agg(F.count(F.lit(1)).alias("n_rows"))
    a = F.col("attribute")
    pepfar_any = a.contains(PARTNER_KEYWORD)
    misau = a.contains(MINISTRY_KEYWORD)
    cls = (
        F.when(pepfar_any & misau, "both")
        .when(pepfar_any, "partner")
        .when(misau, "ministry")
        .otherwise("neither")
    )
    return counts.select(
        "attribute",
        "n_rows",
        pepfar_any.alias("pepfar_any"),
        has_inner_keyword(a, PARTNER_KEYWORD).alias("pepfar_inner"),
        misau.alias("misau"),
        cls.alias("class"),
    )
