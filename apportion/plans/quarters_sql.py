"""Reference SQL (DuckDB) for the jobs in ``quarters.py``."""

from __future__ import annotations

from apportion.plans.views_sql import PREPARED_VIEWS, with_views

_COUNTED = """
counted AS (
  SELECT * FROM (SELECT DISTINCT * FROM cell_reports)
  QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY Reported_At DESC) = 1
)"""

COMPLETED_RESULTS_JOB_SQL = f"""
WITH {_COUNTED},
site AS (
  SELECT Quarter_End AS q, Province AS province, District AS district, Site AS site, sum(Value) AS value
  FROM counted WHERE Value IS NOT NULL GROUP BY ALL
), known AS (
  SELECT e.q AS quarter_end, s.* FROM (SELECT DISTINCT Quarter_End AS q FROM counted) e JOIN site s ON s.q <= e.q
  QUALIFY row_number() OVER (PARTITION BY e.q, s.province, s.district, s.site ORDER BY s.q DESC) = 1
)
SELECT quarter_end, province, district,
       coalesce(sum(CASE WHEN q = quarter_end THEN value END), 0) AS reported,
       coalesce(sum(CASE WHEN q < quarter_end THEN value END), 0) AS carried,
       sum(value) AS result,
       count(*) FILTER (WHERE q = quarter_end) AS n_reported, count(*) FILTER (WHERE q < quarter_end) AS n_carried
FROM known GROUP BY quarter_end, province, district
"""

QUARTERLY_TARGET_PROGRESS_SQL = with_views(f"""
, {_COUNTED},
r AS (
  SELECT Quarter_End AS quarter_end, Province AS province, District AS district, coalesce(sum(Value), 0) AS result
  FROM counted GROUP BY ALL
)
SELECT r.quarter_end, r.province, r.district, r.result,
       r.result - lag(r.result) OVER (PARTITION BY r.province, r.district ORDER BY r.quarter_end) AS net_new,
       g.target, r.result / nullif(g.target, 0) AS achievement
FROM r LEFT JOIN gross1 g ON g.province = r.province AND g.district = r.district
""")

_FEED_CELLS = """
counted AS (
  SELECT * FROM (SELECT DISTINCT * FROM cell_reports WHERE Quarter_End = DATE '2019-09-30')
  QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY Reported_At DESC) = 1
),
feed_cells AS (
  SELECT Province AS province, District AS district, Age AS age, Sex AS sex, coalesce(sum(Value), 0) AS result, NULL AS earlier_target
  FROM counted GROUP BY ALL
),
cells AS ("""
# The incremental model's views, with the feed's cells joined to the need instead of the sheet's.
MODEL2_FROM_FEED_SQL = PREPARED_VIEWS.replace("\ncells AS (", _FEED_CELLS).replace(
    "FROM cell_need n\n  JOIN cell_baseline b", "FROM cell_need n\n  JOIN feed_cells b") + "SELECT * FROM allocate_inc"

RESULT_REPORTS_STREAM_WATERMARKED_SQL = """
WITH r AS (SELECT *, CAST(Reported_At AT TIME ZONE 'UTC' AS DATE) > Quarter_End + 45 AS late FROM cell_reports),
counted AS (
  SELECT * FROM (SELECT DISTINCT * FROM r WHERE NOT late)
  QUALIFY row_number() OVER (PARTITION BY report_id, Quarter_End ORDER BY Reported_At DESC) = 1
), every AS (SELECT Quarter_End, Province, District, count(*) FILTER (WHERE late) AS n_late FROM r GROUP BY ALL)
SELECT e.Quarter_End AS quarter_end, e.Province AS province, e.District AS district,
       coalesce(sum(c.Value), 0) AS value, count(c.report_id) AS n_reports, e.n_late
FROM every e LEFT JOIN counted c ON c.Quarter_End = e.Quarter_End AND c.Province = e.Province AND c.District = e.District
GROUP BY e.Quarter_End, e.Province, e.District, e.n_late
"""
