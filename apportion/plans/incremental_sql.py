"""Reference SQL (DuckDB) for the incremental model jobs in ``incremental.py``."""

from __future__ import annotations

from apportion.plans.views_sql import with_views

STRATUM_INCREMENT_WEIGHTS_SQL = with_views(
    "SELECT province, age, sex, stratum_result, target2, increment2, weight FROM strata_weights"
)

INTERIM_STRATUM_TARGETS_SQL = with_views("SELECT * FROM interim")

ALLOCATE_INCREMENT_SQL = with_views("SELECT * FROM allocate_inc")

MODEL2_INCREMENTAL_TARGETS_JOB_SQL = ALLOCATE_INCREMENT_SQL

MODEL2_TOTALS_SQL = with_views("""
SELECT coalesce(sum(target1), 0) AS total1, coalesce(sum(target2), 0) AS total2,
       coalesce(sum(result), 0) AS result_total, count(*) AS n_cells
FROM allocate_inc
""")

MODEL2_STRATUM_CHECK_SQL = with_views("""
, s AS (
  SELECT province, age, sex, max(target1_stratum) AS expected1, max(target2_stratum) AS expected2,
         coalesce(sum(CASE WHEN open_flag = 1 THEN target1 END), 0)
           + coalesce(sum(CASE WHEN coalesce(open_flag, 0) <> 1 AND need IS NOT NULL THEN result END), 0) AS actual1,
         coalesce(sum(CASE WHEN open_flag = 1 THEN target2 END), 0)
           + coalesce(sum(CASE WHEN coalesce(open_flag, 0) <> 1 AND need IS NOT NULL THEN result END), 0) AS actual2
  FROM allocate_inc GROUP BY province, age, sex
)
SELECT province, age, sex,
       expected1, actual1, actual1 - expected1 AS diff1,
       abs(actual1 - expected1) <= 1e-6 * greatest(1.0, abs(expected1)) AS ok1,
       expected2, actual2, actual2 - expected2 AS diff2,
       abs(actual2 - expected2) <= 1e-6 * greatest(1.0, abs(expected2)) AS ok2
FROM s
""")

MODEL2_KEEP_SATURATED_SQL = with_views("""
, kept AS (
  SELECT c.*, d.denominator, c.gap / nullif(d.denominator, 0) AS weight
  FROM inc_cells c
  LEFT JOIN inc_den d ON d.province = c.province AND d.age = c.age AND d.sex = c.sex
), t AS (
  SELECT province, district, age, sex, need, result, stratum_result, gap, open_flag, denominator, weight,
         target1_stratum, increment1_stratum,
         CASE WHEN denominator IS NULL THEN result
              WHEN open_flag = 1 THEN weight * increment1_stratum WHEN open_flag = 0 THEN result END AS net_new1,
         CASE WHEN denominator IS NULL THEN result
              WHEN open_flag = 1 THEN weight * increment1_stratum + result WHEN open_flag = 0 THEN result END AS target1,
         target2_stratum, increment2_stratum,
         CASE WHEN denominator IS NULL THEN result
              WHEN open_flag = 1 THEN weight * increment2_stratum WHEN open_flag = 0 THEN result END AS net_new2,
         CASE WHEN denominator IS NULL THEN result
              WHEN open_flag = 1 THEN weight * increment2_stratum + result WHEN open_flag = 0 THEN result END AS target2
  FROM kept
)
SELECT province, district, age, sex, need, result, stratum_result, gap, open_flag, denominator, weight,
       target1_stratum, increment1_stratum, net_new1, target1,
       CASE WHEN denominator IS NULL THEN 0.0 ELSE target1 - result END AS increment1,
       target1 / nullif(need, 0) AS coverage1,
       target2_stratum, increment2_stratum, net_new2, target2,
       CASE WHEN denominator IS NULL THEN 0.0 ELSE target2 - result END AS increment2,
       target2 / nullif(need, 0) AS coverage2,
       (target2 - target1) / nullif(target1, 0) AS growth
FROM t
""")
