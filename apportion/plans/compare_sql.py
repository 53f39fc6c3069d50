"""Reference SQL (DuckDB) for the comparison jobs in ``compare.py``."""

from __future__ import annotations

from apportion.plans.views_sql import with_views

MODEL_COMPARISON_SQL = with_views("""
, gross AS (
  SELECT coalesce(a.province, b.province) AS province, coalesce(a.district, b.district) AS district,
         a.target AS gross_target1, b.target AS gross_target2
  FROM gross1 a FULL JOIN gross2 b ON a.province = b.province AND a.district = b.district
), inc AS (
  SELECT province, district, sum(target1) AS incremental_target1, sum(target2) AS incremental_target2,
         count(*) AS n_cells
  FROM allocate_inc GROUP BY province, district
)
SELECT coalesce(g.province, i.province) AS province, coalesce(g.district, i.district) AS district,
       g.gross_target1, g.gross_target2, i.incremental_target1, i.incremental_target2,
       coalesce(i.n_cells, 0) AS n_cells,
       i.incremental_target1 - g.gross_target1 AS diff1,
       i.incremental_target2 - g.gross_target2 AS diff2
FROM gross g FULL JOIN inc i ON g.province = i.province AND g.district = i.district
""")

FEED_VS_SHEET_RESULTS_SQL = with_views("""
, sheet AS (
  SELECT province, district, coalesce(sum(result), 0) AS sheet_result,
         count(*) - count(result) AS sheet_nulls
  FROM cell_baseline GROUP BY province, district
), names AS (
  SELECT province, district FROM unit_need UNION SELECT province, district FROM sheet
), feed AS (
  SELECT f.district, n.province, f.feed_result
  FROM (SELECT district, coalesce(sum(value), 0) AS feed_result FROM phase_results GROUP BY district) f
  LEFT JOIN names n ON n.district = f.district
)
SELECT coalesce(s.province, f.province) AS province, coalesce(s.district, f.district) AS district,
       s.sheet_result, coalesce(s.sheet_nulls, 0) AS sheet_nulls, f.feed_result,
       f.feed_result - s.sheet_result AS diff,
       f.feed_result / nullif(s.sheet_result, 0) AS feed_to_sheet
FROM sheet s FULL JOIN feed f ON s.province = f.province AND s.district = f.district
""")

TARGET_CHANGES_SQL = with_views("""
SELECT province, district, status, previous_target, target, target - previous_target AS change,
       (target - previous_target) / nullif(previous_target, 0) AS relative_change
FROM gross1
""")
