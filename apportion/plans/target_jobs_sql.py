"""Reference SQL (DuckDB) for the jobs in ``target_jobs.py``."""

from __future__ import annotations

from apportion.plans.views_sql import with_views

_BOTH = """
, u AS (SELECT 1 AS period, * FROM gross1 UNION ALL SELECT 2, * FROM gross2),
parent AS (SELECT 1 AS period, province, target1 AS t FROM parents UNION ALL SELECT 2, province, target2 FROM parents)
"""

# The factor is found by trying every kink of the province's total and drawing a line between two of them.
BOUNDED_TARGETS_JOB_SQL = with_views(_BOTH + """
, o AS (SELECT *, need - result AS g FROM u WHERE status = 'open'),
r AS (
  SELECT u.period, u.province, any_value(p.t) - coalesce(sum(CASE WHEN status = 'held' THEN result END), 0) AS remainder,
         bool_and(CASE WHEN status = 'open' THEN target BETWEEN result AND need END) AS fits
  FROM u LEFT JOIN parent p ON p.period = u.period AND p.province = u.province GROUP BY u.period, u.province
), k AS (
  SELECT period, province, result / g AS f FROM o UNION SELECT period, province, need / g FROM o
), s AS (
  SELECT k.period, k.province, k.f, sum(greatest(o.result, least(o.need, k.f * o.g))) AS total
  FROM k JOIN o ON o.period = k.period AND o.province = k.province GROUP BY k.period, k.province, k.f
), f AS (
  SELECT s.period, s.province, any_value(r.remainder) AS remainder,
         max(CASE WHEN total <= remainder THEN f END) AS f0, max(CASE WHEN total <= remainder THEN total END) AS t0,
         min(CASE WHEN total > remainder THEN f END) AS f1, min(CASE WHEN total > remainder THEN total END) AS t1
  FROM s JOIN r ON r.period = s.period AND r.province = s.province GROUP BY s.period, s.province
), t AS (
  SELECT u.period, u.province, u.district, u.need, u.result, u.status,
         CASE WHEN u.status = 'held' THEN u.result WHEN r.remainder IS NULL THEN NULL WHEN r.fits THEN u.target
              ELSE greatest(u.result, least(u.need, (u.need - u.result) *
                   coalesce(f0 + (f.remainder - t0) * (f1 - f0) / (t1 - t0), f0, 0))) END AS target
  FROM u JOIN r ON r.period = u.period AND r.province = u.province
  LEFT JOIN f ON f.period = u.period AND f.province = u.province
)
SELECT *, target / nullif(need, 0) AS coverage FROM t
""")

WHOLE_NUMBER_TARGETS_JOB_SQL = with_views("""
, c AS (
  SELECT 1 AS period, province, district, age, sex, target1 AS target FROM allocate_inc
  UNION ALL SELECT 2, province, district, age, sex, target2 FROM allocate_inc
), d AS (SELECT *, CAST(round(target, 8) AS DECIMAL(28, 8)) AS amount FROM c),
r AS (
  SELECT *, floor(sum(amount) OVER (PARTITION BY period, province, age, sex) + 0.5)
            - sum(floor(amount)) OVER (PARTITION BY period, province, age, sex) AS lacking,
         row_number() OVER (PARTITION BY period, province, age, sex, amount IS NULL ORDER BY amount - floor(amount) DESC, district) AS rank
  FROM d
)
SELECT period, province, district, age, sex, target,
       CAST(floor(amount) + CASE WHEN rank <= lacking THEN 1 ELSE 0 END AS BIGINT) AS whole_target
FROM r
""")

PLAN_BY_CLOSE_JOB_SQL = with_views("""
, dated AS (SELECT *, CAST(Reported_At AT TIME ZONE 'UTC' AS DATE) AS day FROM rep),
ends AS (
  SELECT CAST(last_day(m) AS DATE) AS month_end
  FROM (SELECT unnest(generate_series(date_trunc('month', min(day)), date_trunc('month', max(day)), INTERVAL 1 MONTH)) AS m FROM dated)
), known AS (
  SELECT e.month_end, d.District, d.Value FROM ends e JOIN dated d ON d.day <= e.month_end
  QUALIFY row_number() OVER (PARTITION BY e.month_end, d.report_id ORDER BY d.Reported_At DESC) = 1
), res AS (SELECT month_end, District AS district, coalesce(sum(Value), 0) AS result FROM known GROUP BY month_end, District),
cu AS (
  SELECT r.month_end, n.province, n.district, n.need, r.result, CASE WHEN r.result >= n.need THEN 'held' ELSE 'open' END AS status
  FROM unit_need n JOIN res r ON r.district = n.district
  JOIN previous pv ON pv.province = n.province AND pv.district = n.district WHERE n.need IS NOT NULL
), cs AS (
  SELECT month_end, province, coalesce(sum(CASE WHEN status = 'held' THEN result END), 0) AS allocated,
         sum(CASE WHEN status = 'open' THEN need - result END) AS denominator FROM cu GROUP BY month_end, province
), ct AS (
  SELECT cu.month_end, cu.province, cu.district, cu.result, cu.status,
         CASE WHEN cu.status = 'held' THEN cu.result
              ELSE ((cu.need - cu.result) / nullif(cs.denominator, 0)) * (p.target1 - cs.allocated) END AS target
  FROM cu JOIN cs ON cs.month_end = cu.month_end AND cs.province = cu.province
  LEFT JOIN parents p ON p.province = cu.province WHERE cu.status = 'held' OR p.province IS NOT NULL
)
SELECT t.*, l.target AS final_target, t.target - l.target AS change
FROM ct t LEFT JOIN ct l ON l.province = t.province AND l.district = t.district AND l.month_end = (SELECT max(month_end) FROM ends)
""")

SITE_TARGETS_JOB_SQL = with_views(_BOTH + """
, d AS (SELECT period, district, CASE WHEN count(target) = count(*) THEN sum(target) END AS district_target FROM u GROUP BY period, district),
s AS (SELECT District AS district, Site AS site, coalesce(sum(Value), 0) AS result FROM cur GROUP BY District, Site),
w AS (SELECT *, result / nullif(sum(result) OVER (PARTITION BY district), 0) AS weight FROM s)
SELECT d.period, w.district, w.site, w.result, w.weight, d.district_target, d.district_target * w.weight AS target
FROM w JOIN d ON d.district = w.district
""")
