"""Reference SQL (DuckDB) for the result feed jobs in ``results_feed.py``.

Timestamps are returned as UTC wall-clock values.
"""

from __future__ import annotations

from apportion.plans.views_sql import with_views

_CLOSE = "TIMESTAMPTZ '2019-11-15 00:00:00+00'"

RESULT_REPORTS_INGEST_SQL = with_views("""
SELECT District AS district, Attribute AS attribute, coalesce(sum(Value), 0) AS value,
       count(*) AS n_reports, count(DISTINCT Site) AS n_sites,
       max(Reported_At) AT TIME ZONE 'UTC' AS last_reported_at
FROM cur GROUP BY District, Attribute
""")

SITE_RESULTS_SQL = with_views("""
SELECT Site AS site, Attribute AS attribute, min(District) AS district,
       coalesce(sum(Value), 0) AS value, count(*) AS n_reports
FROM cur GROUP BY Site, Attribute
""")

RESULTS_AS_OF_SQL = f"""
WITH rep AS (SELECT DISTINCT * FROM result_reports WHERE Reported_At <= {_CLOSE}),
cur AS (
  SELECT r.* FROM rep r
  JOIN (SELECT report_id, max(Reported_At) AS ts FROM rep GROUP BY report_id) m
    ON r.report_id = m.report_id AND r.Reported_At = m.ts
)
SELECT District AS district, Attribute AS attribute, coalesce(sum(Value), 0) AS value, count(*) AS n_reports
FROM cur GROUP BY District, Attribute
"""

LATE_REPORTS_SQL = with_views(f"""
SELECT District AS district, count(*) AS n_reports,
       count(*) FILTER (WHERE Reported_At > {_CLOSE}) AS n_late,
       coalesce(sum(CASE WHEN Reported_At > {_CLOSE} THEN Value END), 0) AS late_value,
       coalesce(sum(Value), 0) AS total_value
FROM cur GROUP BY District
""")

SUPERSEDED_REPORTS_SQL = """
WITH v AS (SELECT DISTINCT report_id, Reported_At, Value FROM result_reports),
latest AS (
  SELECT v.report_id, v.Reported_At AS ts, v.Value AS value FROM v
  JOIN (SELECT report_id, max(Reported_At) AS ts FROM v GROUP BY report_id) m
    ON m.report_id = v.report_id AND m.ts = v.Reported_At
)
SELECT v.report_id, v.Reported_At AT TIME ZONE 'UTC' AS reported_at, v.Value AS value,
       l.ts AT TIME ZONE 'UTC' AS replaced_at, l.value AS new_value, l.value - v.Value AS delta
FROM v JOIN latest l ON l.report_id = v.report_id
WHERE v.Reported_At < l.ts
"""

PHASE_LABEL_CLASSES_SQL = """
SELECT Attribute AS attribute, count(*) AS n_rows,
       contains(Attribute, 'PEPFAR') AS pepfar_any,
       regexp_matches(Attribute, '.PEPFAR.', 's') AS pepfar_inner,
       contains(Attribute, 'MISAU') AS misau,
       CASE WHEN contains(Attribute, 'PEPFAR') AND contains(Attribute, 'MISAU') THEN 'both'
            WHEN contains(Attribute, 'PEPFAR') THEN 'partner'
            WHEN contains(Attribute, 'MISAU') THEN 'ministry' ELSE 'neither' END AS class
FROM result_reports GROUP BY Attribute
"""

DAILY_REPORT_ARRIVALS_SQL = """
WITH v AS (SELECT DISTINCT report_id, Reported_At FROM result_reports),
f AS (SELECT report_id, min(Reported_At) AS first_ts FROM v GROUP BY report_id)
SELECT CAST(v.Reported_At AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_rows,
       count(*) FILTER (WHERE v.Reported_At = f.first_ts) AS n_new,
       count(*) FILTER (WHERE v.Reported_At <> f.first_ts) AS n_resubmitted
FROM v JOIN f ON f.report_id = v.report_id
GROUP BY 1
"""

PHASE_MIX_BY_PROVINCE_SQL = with_views("""
, g AS (
  SELECT n.province, r.attribute, coalesce(sum(r.value), 0) AS value
  FROM phase_results r LEFT JOIN unit_need n ON n.district = r.district
  GROUP BY n.province, r.attribute
)
SELECT g.province, g.attribute, g.value, g.value / nullif(t.total, 0) AS share
FROM g JOIN (SELECT province, sum(value) AS total FROM g GROUP BY province) t
  ON t.province IS NOT DISTINCT FROM g.province
""")

REPORT_UPSERT_SQL = """
WITH rep AS (SELECT DISTINCT * FROM result_reports),
m AS (SELECT report_id, max(Reported_At) AS ts, count(*) AS version_count FROM rep GROUP BY report_id)
SELECT r.report_id, r.District AS district, r.Site AS site, r.Attribute AS attribute, r.Value AS value,
       r.Reported_At AT TIME ZONE 'UTC' AS reported_at, r.Comment AS comment, m.version_count
FROM rep r JOIN m ON m.report_id = r.report_id AND m.ts = r.Reported_At
"""

# The streaming job ends, after any batching and restarts, with exactly the batch job's rows.
RESULT_REPORTS_STREAM_SQL = RESULT_REPORTS_INGEST_SQL
