"""Reference SQL (DuckDB) for the gross model jobs in ``gross.py``."""

from __future__ import annotations

from apportion.plans.views_sql import with_views

_TARGET_COLUMNS = "province, district, need, result, previous_target, target, target / nullif(need, 0) AS coverage, status"

HOLD_SATURATED_SQL = with_views(
    "SELECT province, district, need, result, previous_target, status, held_target FROM units"
)

PARENT_REMAINDER_SQL = with_views("""
SELECT p.province, p.target1 AS target,
       coalesce(s.allocated, 0) AS allocated,
       p.target1 - coalesce(s.allocated, 0) AS remainder,
       coalesce(c.n_held, 0) AS n_held, coalesce(c.n_open, 0) AS n_open
FROM parents p
LEFT JOIN gross1_stats s ON s.province = p.province
LEFT JOIN (SELECT province, count(*) FILTER (WHERE status = 'held') AS n_held,
                  count(*) FILTER (WHERE status = 'open') AS n_open
           FROM units GROUP BY province) c ON c.province = p.province
""")

GAP_WEIGHTS_SQL = with_views("""
SELECT u.province, u.district, u.need - u.result AS gap, d.denominator,
       (u.need - u.result) / nullif(d.denominator, 0) AS weight
FROM units u
JOIN (SELECT province, sum(need - result) AS denominator FROM units WHERE status = 'open' GROUP BY province) d
  ON d.province = u.province
WHERE u.status = 'open'
""")

ALLOCATE_BY_GAP_SQL = with_views(f"SELECT {_TARGET_COLUMNS} FROM gross1")

PERIOD2_GROSS_TARGETS_SQL = with_views(f"SELECT {_TARGET_COLUMNS} FROM gross2")

# The one-pass capped allocation as CTEs (``capped_base``, ``capped_stats``, ``capped``).
_CAPPED_CTES = """
, capped_base AS (
  SELECT u.*, s.allocated, p.target1 AS t, p.province IS NOT NULL AS has_parent,
         coalesce(u.status = 'open'
                  AND ((u.need - u.result) / nullif(s.denominator, 0)) * (p.target1 - s.allocated)
                      / nullif(u.need, 0) >= 1, false) AS capped
  FROM units u
  JOIN gross1_stats s ON s.province = u.province
  LEFT JOIN parents p ON p.province = u.province
), capped_stats AS (
  SELECT province, coalesce(sum(CASE WHEN capped THEN need END), 0) AS capped_need,
         sum(CASE WHEN status = 'open' AND NOT capped THEN need - result END) AS den2
  FROM capped_base GROUP BY province
), capped AS (
  SELECT b.province, b.district, b.need, b.result, b.previous_target,
         CASE WHEN b.status = 'held' THEN b.result
              WHEN b.capped THEN b.need
              ELSE ((b.need - b.result) / nullif(c.den2, 0)) * (b.t - b.allocated - c.capped_need) END AS target,
         CASE WHEN b.capped THEN 'capped' ELSE b.status END AS status
  FROM capped_base b JOIN capped_stats c ON c.province = b.province
  WHERE b.status = 'held' OR b.has_parent
)"""

ALLOCATE_CAPPED_SQL = with_views(f"""{_CAPPED_CTES}
SELECT {_TARGET_COLUMNS} FROM capped
""")

RECONCILE_REMAINDER_SQL = with_views(f"""{_CAPPED_CTES}
, remainders AS (
  SELECT p.province, p.target1 - coalesce(s.allocated, 0) AS remainder
  FROM parents p LEFT JOIN gross1_stats s ON s.province = p.province
), per_method AS (
  SELECT 'gap' AS method, province,
         coalesce(sum(CASE WHEN status = 'open' THEN target END), 0) AS actual,
         0.0 AS capped_need
  FROM gross1 WHERE status IN ('open', 'capped') GROUP BY province
  UNION ALL
  SELECT 'capped', province,
         coalesce(sum(CASE WHEN status = 'open' THEN target END), 0),
         coalesce(sum(CASE WHEN status = 'capped' THEN need END), 0)
  FROM capped WHERE status IN ('open', 'capped') GROUP BY province
), expected_rows AS (
  SELECT 'gap' AS method, province, remainder FROM remainders
  UNION ALL
  SELECT 'capped', province, remainder FROM remainders
), checked AS (
  SELECT coalesce(e.method, pm.method) AS method, coalesce(e.province, pm.province) AS province,
         e.remainder - coalesce(pm.capped_need, 0) AS expected,
         coalesce(pm.actual, 0) AS actual
  FROM expected_rows e
  FULL JOIN per_method pm ON pm.method = e.method AND pm.province = e.province
)
SELECT method, province, expected, actual, actual - expected AS diff,
       CASE WHEN expected IS NULL THEN NULL
            ELSE abs(actual - expected) <= 1e-6 * greatest(1.0, abs(expected)) END AS ok
FROM checked
""")

DISTRICT_GROWTH_SQL = with_views("""
SELECT a.province, a.district, a.target AS target1, b.target AS target2,
       (b.target - a.target) / nullif(a.target, 0) AS growth
FROM gross1 a JOIN gross2 b ON a.province = b.province AND a.district = b.district
""")

ALLOCATION_SUMMARY_SQL = with_views("""
SELECT coalesce(sum(p.target1), 0) AS total,
       coalesce(sum(coalesce(s.allocated, 0)), 0) AS held,
       coalesce(sum(p.target1 - coalesce(s.allocated, 0)), 0) AS remaining
FROM parents p LEFT JOIN gross1_stats s ON s.province = p.province
""")

TARGET_ANOMALIES_SQL = with_views("""
SELECT province, district, target, coalesce(target < 0, false) AS negative,
       coalesce(target < result, false) AS below_result, coalesce(target > need, false) AS above_need
FROM gross1
WHERE target IS NOT NULL AND (target < 0 OR target < result OR target > need)
""")

SPLIT_FIXED_SHARES_SQL = with_views("SELECT * FROM fixed1")

SPLIT_OBSERVED_SHARES_SQL = with_views("SELECT * FROM observed1")

SPLIT_PARENT_PROFILE_SQL = with_views("SELECT * FROM strata1")

BRANCH_WEIGHTS_SQL = with_views("SELECT * FROM branch_w")

ALLOCATE_TREE_SQL = with_views("SELECT * FROM tree1")

TREE_ROLLUP_SQL = with_views("""
SELECT province, ip_type, age, sex, sum(final_target) AS final_target, count(*) AS n_leaves
FROM tree1 GROUP BY province, ip_type, age, sex
""")

RECONCILE_PARENT_TOTALS_SQL = with_views("""
, per AS (
  SELECT 'province' AS level, coalesce(p.province, a.province) AS province,
         p.target1 AS expected, a.actual, a.actual - p.target1 AS diff
  FROM parents p
  FULL OUTER JOIN (SELECT province, coalesce(sum(target), 0) AS actual FROM gross1 GROUP BY province) a
    ON a.province = p.province
)
SELECT * FROM per
UNION ALL
SELECT 'total', NULL, coalesce(sum(expected), 0), coalesce(sum(actual), 0),
       coalesce(sum(actual), 0) - coalesce(sum(expected), 0)
FROM per
""")

PARTNER_TARGETS_BY_PROVINCE_SQL = with_views("""
SELECT 1 AS period, province, coalesce(sum(moh_target), 0) AS moh_target,
       coalesce(sum(ip_target), 0) AS ip_target, count(*) AS n_units
FROM fixed1 GROUP BY province
UNION ALL
SELECT 2, province, coalesce(sum(moh_target), 0), coalesce(sum(ip_target), 0), count(*)
FROM fixed2 GROUP BY province
""")

PROVINCE_ROLLUP_SQL = with_views("""
, per AS (
  SELECT province, sum(need) AS need, sum(result) AS result, sum(target) AS target1
  FROM gross1 GROUP BY province
), per2 AS (
  SELECT province, sum(target) AS target2 FROM gross2 GROUP BY province
), j AS (
  SELECT p.province, coalesce(p.need, 0) AS need, coalesce(p.result, 0) AS result,
         coalesce(p.target1, 0) AS target1, coalesce(q.target2, 0) AS target2
  FROM per p LEFT JOIN per2 q ON q.province = p.province
), allrows AS (
  SELECT * FROM j
  UNION ALL
  SELECT NULL, coalesce(sum(need), 0), coalesce(sum(result), 0), coalesce(sum(target1), 0), coalesce(sum(target2), 0) FROM j
)
SELECT province, need, result, target1, target2, target1 / nullif(need, 0) AS coverage1,
       target2 / nullif(need, 0) AS coverage2
FROM allrows
""")

LARGEST_GAPS_SQL = with_views("""
SELECT province, rank, district, gap FROM (
  SELECT province, district, need - result AS gap,
         CAST(row_number() OVER (PARTITION BY province ORDER BY need - result DESC, district ASC) AS INTEGER) AS rank
  FROM units WHERE status = 'open'
) WHERE rank <= 10
""")

DROPPED_UNITS_SQL = with_views("""
SELECT n.province, n.district,
       CASE WHEN n.need IS NULL THEN 'null_need'
            WHEN r.district IS NULL THEN 'no_results'
            WHEN pv.district IS NULL THEN 'no_previous'
            WHEN r.result < n.need AND p.province IS NULL THEN 'no_parent_target' END AS reason
FROM unit_need n
LEFT JOIN unit_results r ON r.district = n.district
LEFT JOIN previous pv ON pv.province = n.province AND pv.district = n.district
LEFT JOIN parents p ON p.province = n.province
WHERE n.need IS NULL OR r.district IS NULL OR pv.district IS NULL
   OR (r.result < n.need AND p.province IS NULL)
""")

TARGET_SCENARIOS_SQL = with_views("""
, scenario_units AS (SELECT unnest([0.9, 1.0, 1.1]::DOUBLE[]) AS factor, * FROM units)
SELECT u.factor, u.province, u.district, u.status,
       CASE WHEN u.status = 'held' THEN u.result
            ELSE ((u.need - u.result) / nullif(s.denominator, 0)) * (p.target1 * u.factor - s.allocated) END AS target,
       CASE WHEN u.status = 'held' THEN u.result
            ELSE ((u.need - u.result) / nullif(s.denominator, 0)) * (p.target1 * u.factor - s.allocated) END
         / nullif(u.need, 0) AS coverage
FROM scenario_units u
JOIN gross1_stats s ON s.province = u.province
LEFT JOIN parents p ON p.province = u.province
WHERE u.status = 'held' OR p.province IS NOT NULL
""")

GROWTH_VS_BASELINE_SQL = with_views("""
SELECT 1 AS period, s.province, s.district, s.age, s.sex, b.earlier_target AS baseline,
       s.agesex_target AS new_target, (s.agesex_target - b.earlier_target) / nullif(b.earlier_target, 0) AS growth
FROM strata1 s JOIN cell_baseline b
  ON b.province = s.province AND b.district = s.district AND b.age = s.age AND b.sex = s.sex
UNION ALL
SELECT 2, s.province, s.district, s.age, s.sex, b.earlier_target, s.agesex_target,
       (s.agesex_target - b.earlier_target) / nullif(b.earlier_target, 0)
FROM strata2 s JOIN cell_baseline b
  ON b.province = s.province AND b.district = s.district AND b.age = s.age AND b.sex = s.sex
""")

MODEL1_GROSS_TARGETS_JOB_SQL = with_views(f"""
SELECT 1 AS period, {_TARGET_COLUMNS} FROM gross1
UNION ALL
SELECT 2 AS period, {_TARGET_COLUMNS} FROM gross2
""")

RECONCILE_SPLITS_SQL = with_views("""
, stage_totals AS (
  SELECT 'units' AS stage,
         CASE WHEN count(*) = 0 THEN 0.0 WHEN count(target) = count(*) THEN sum(target) END AS total FROM gross1
  UNION ALL
  SELECT 'moh_ip',
         CASE WHEN count(*) = 0 THEN 0.0
              WHEN count(moh_target) = count(*) AND count(ip_target) = count(*)
              THEN sum(moh_target) + sum(ip_target) END FROM fixed1
  UNION ALL
  SELECT 'moh_phases',
         CASE WHEN (SELECT count(*) FROM fixed1) + (SELECT count(*) FROM observed1) = 0 THEN 0.0
              WHEN (SELECT count(*) - count(moh_target) FROM fixed1) = 0
               AND (SELECT count(*) - count(phase_target) FROM observed1) = 0
              THEN coalesce((SELECT sum(moh_target) FROM fixed1), 0)
                   + coalesce((SELECT sum(phase_target) FROM observed1), 0) END
  UNION ALL
  SELECT 'agesex',
         CASE WHEN count(*) = 0 THEN 0.0 WHEN count(agesex_target) = count(*) THEN sum(agesex_target) END
  FROM strata1
  UNION ALL
  SELECT 'tree', coalesce(sum(final_target), 0) FROM tree1
)
SELECT stage, total, total - (SELECT total FROM stage_totals WHERE stage = 'units') AS diff
FROM stage_totals
""")

WEIGHT_SUMS_SQL = with_views("""
, terms AS (
  SELECT 'ip' AS level, province, district, NULL AS ip_type, ip_weight AS weight FROM tree_branches
  UNION ALL SELECT 'phase', province, district, NULL, phase_weight FROM tree_phases
  UNION ALL SELECT 'agesex', province, district, ip_type, agesex_weight FROM tree1
)
SELECT level, province, district, ip_type,
       CASE WHEN count(weight) = count(*) THEN sum(weight) END AS total, count(*) AS n_terms
FROM terms GROUP BY level, province, district, ip_type
""")

# Capping repeated until no open unit reaches its need, stated through the ordering it implies:
# units are capped in ascending need/gap, and capping stops at the first unit that would not be
# capped with every unit before it capped.
ITERATIVE_CAPPED_ALLOCATION_SQL = with_views(f"""
, walk AS (
  SELECT u.province, u.district, u.need, u.need - u.result AS g, u.need / (u.need - u.result) AS q,
         p.target1 AS t, s.allocated, s.denominator,
         coalesce(sum(u.need) OVER w, 0) AS cum_need,
         coalesce(sum(u.need - u.result) OVER w, 0) AS cum_g
  FROM units u
  JOIN gross1_stats s ON s.province = u.province
  JOIN parents p ON p.province = u.province
  WHERE u.status = 'open'
  WINDOW w AS (PARTITION BY u.province ORDER BY u.need / (u.need - u.result), u.district
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), tested AS (
  SELECT *, coalesce((t - allocated - cum_need) * (g / nullif(denominator - cum_g, 0)) >= need, false) AS passes
  FROM walk
), stops AS (
  SELECT province, min((q, district)) AS stop FROM tested WHERE NOT passes GROUP BY province
), capped_units AS (
  SELECT w.province, w.district FROM tested w LEFT JOIN stops s ON s.province = w.province
  WHERE s.stop IS NULL OR (w.q, w.district) < s.stop
), flagged AS (
  SELECT u.*, c.district IS NOT NULL AS capped
  FROM units u LEFT JOIN capped_units c ON c.province = u.province AND c.district = u.district
), final_stats AS (
  SELECT province, coalesce(sum(CASE WHEN capped THEN need END), 0) AS capped_need,
         sum(CASE WHEN status = 'open' AND NOT capped THEN need - result END) AS den2
  FROM flagged GROUP BY province
), final AS (
  SELECT f.province, f.district, f.need, f.result, f.previous_target,
         CASE WHEN f.status = 'held' THEN f.result
              WHEN f.capped THEN f.need
              ELSE ((f.need - f.result) / nullif(c.den2, 0)) * (p.target1 - s.allocated - c.capped_need) END AS target,
         CASE WHEN f.capped THEN 'capped' ELSE f.status END AS status
  FROM flagged f
  JOIN final_stats c ON c.province = f.province
  JOIN gross1_stats s ON s.province = f.province
  LEFT JOIN parents p ON p.province = f.province
  WHERE f.status = 'held' OR p.province IS NOT NULL
)
SELECT {_TARGET_COLUMNS} FROM final
""")
