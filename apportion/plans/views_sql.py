"""Reference SQL (DuckDB dialect) for the prepared inputs the jobs share.

Each query's reference SQL is ``PREPARED_VIEWS`` followed by its own final
``SELECT``; the views read the raw tables under their stored names. The
SQL is written independently of the Spark plans (aggregates joined back
instead of the operators' formulations) so that comparing the two checks
the DataFrame code.
"""

from __future__ import annotations

from apportion.functions.labels import AGE_CODES, SEX_CODES

_AGE_CASE = " ".join(f"WHEN '{code}' THEN '{band}'" for code, band in AGE_CODES.items())
_SEX_CASE = " ".join(f"WHEN '{code}' THEN '{label}'" for code, label in SEX_CODES.items())
_BLANKS = "' ' || chr(9) || chr(13) || chr(10)"


def gross_targets_sql(name: str, units: str, target_col: str) -> str:
    """CTEs ``{name}_stats`` and ``{name}``: the plain gap allocation of ``units``."""
    return f"""
{name}_stats AS (
  SELECT province,
         coalesce(sum(CASE WHEN status = 'held' THEN result END), 0) AS allocated,
         sum(CASE WHEN status = 'open' THEN need - result END) AS denominator
  FROM {units} GROUP BY province
),
{name} AS (
  SELECT u.province, u.district, u.need, u.result, u.previous_target,
         CASE WHEN u.status = 'held' THEN u.result
              ELSE ((u.need - u.result) / nullif(s.denominator, 0)) * (p.{target_col} - s.allocated)
         END AS target,
         u.status
  FROM {units} u
  JOIN {name}_stats s ON s.province = u.province
  LEFT JOIN parents p ON p.province = u.province
  WHERE u.status = 'held' OR p.province IS NOT NULL
)"""


PREPARED_VIEWS = f"""
WITH
al AS (
  SELECT field, alias, min(canonical) AS canonical FROM label_aliases GROUP BY field, alias
),
cell_need AS (
  SELECT coalesce(ap.canonical, n.SNU1) AS province,
         coalesce(ad.canonical, n.SNU2) AS district,
         coalesce(aa.canonical, n.Age) AS age,
         n.Sex AS sex,
         n.PLHIV_NA_Age_Sex_HIVStatus_T AS need
  FROM (SELECT DISTINCT * FROM need_cells) n
  LEFT JOIN al ap ON ap.field = 'province' AND ap.alias = n.SNU1
  LEFT JOIN al ad ON ad.field = 'district' AND ad.alias = n.SNU2
  LEFT JOIN al aa ON aa.field = 'age' AND aa.alias = n.Age
),
unit_need AS (
  SELECT province, district, CASE WHEN count(need) = count(*) THEN sum(need) END AS need
  FROM cell_need GROUP BY province, district
),
cell_baseline AS (
  SELECT coalesce(ap.canonical, t.SNU1) AS province,
         coalesce(ad.canonical, t.clean) AS district,
         coalesce(aa.canonical, t.Age) AS age,
         t.Sex AS sex,
         t.TX_CURR_N_Age_Sex_HIVStatus_R AS result,
         t.TX_CURR_N_Age_Sex_HIVStatus_T_1 AS earlier_target
  FROM (SELECT *, rtrim(split_part(PSNU, '[', 1), {_BLANKS}) AS clean
        FROM (SELECT DISTINCT * FROM tx_cells)) t
  LEFT JOIN al ap ON ap.field = 'province' AND ap.alias = t.SNU1
  LEFT JOIN al ad ON ad.field = 'district' AND ad.alias = t.clean
  LEFT JOIN al aa ON aa.field = 'age' AND aa.alias = t.Age
),
previous AS (
  SELECT province, district, min({{'p': raw_p, 'd': raw_d, 't': previous_target}}).t AS previous_target
  FROM (
    SELECT coalesce(ap.canonical, p.SNU1) AS province, coalesce(ad.canonical, p.PSNU) AS district,
           p.SNU1 AS raw_p, p.PSNU AS raw_d, p.TXCURR_Target AS previous_target
    FROM prior_targets p
    LEFT JOIN al ap ON ap.field = 'province' AND ap.alias = p.SNU1
    LEFT JOIN al ad ON ad.field = 'district' AND ad.alias = p.PSNU
  ) GROUP BY province, district
),
parents AS (
  SELECT Province AS province, FY20COP19TargetsAdj AS target1, FY21COP20TargetsAdj AS target2
  FROM province_targets WHERE Province <> 'TOTAL'
),
profile AS (
  SELECT Province AS province,
         CASE substr(AgeSex, 1, 1) {_SEX_CASE} ELSE substr(AgeSex, 1, 1) END AS sex,
         CASE substr(AgeSex, 2) {_AGE_CASE} ELSE substr(AgeSex, 2) END AS age,
         Value AS share
  FROM agesex_profile
),
strata_targets AS (
  SELECT coalesce(ap.canonical, s.SNU1) AS province,
         coalesce(aa.canonical, s.AgeAsEntered) AS age,
         s.Sex AS sex,
         s.Revised_FY21_Target_Adjusted_by_growth AS target2
  FROM stratum_targets s
  LEFT JOIN al ap ON ap.field = 'province' AND ap.alias = s.SNU1
  LEFT JOIN al aa ON aa.field = 'age' AND aa.alias = s.AgeAsEntered
),
shares AS (
  SELECT Province AS province, District AS district, MOH AS moh, IP AS ip FROM partner_shares
),
rep AS (SELECT DISTINCT * FROM result_reports),
cur AS (
  SELECT r.* FROM rep r
  JOIN (SELECT report_id, max(Reported_At) AS ts FROM rep GROUP BY report_id) m
    ON r.report_id = m.report_id AND r.Reported_At = m.ts
),
phase_results AS (
  SELECT District AS district, Attribute AS attribute, coalesce(sum(Value), 0) AS value
  FROM cur GROUP BY District, Attribute
),
unit_results AS (
  SELECT district, sum(value) AS result FROM phase_results GROUP BY district
),
units AS (
  SELECT n.province, n.district, n.need, r.result, pv.previous_target,
         CASE WHEN r.result >= n.need THEN 'held' ELSE 'open' END AS status,
         CASE WHEN r.result >= n.need THEN r.result END AS held_target
  FROM unit_need n
  JOIN unit_results r ON r.district = n.district
  JOIN previous pv ON pv.province = n.province AND pv.district = n.district
  WHERE n.need IS NOT NULL
),
{gross_targets_sql("gross1", "units", "target1")},
units2 AS (
  SELECT n.province, n.district, n.need, r.result, g.target AS previous_target,
         CASE WHEN r.result >= n.need THEN 'held' ELSE 'open' END AS status
  FROM unit_need n
  JOIN unit_results r ON r.district = n.district
  JOIN gross1 g ON g.province = n.province AND g.district = n.district
  WHERE n.need IS NOT NULL
),
{gross_targets_sql("gross2", "units2", "target2")},
fixed1 AS (
  SELECT g.province, g.district, g.target, s.moh, s.ip, g.target * s.moh AS moh_target, g.target * s.ip AS ip_target
  FROM gross1 g JOIN shares s ON s.province = g.province AND s.district = g.district
),
fixed2 AS (
  SELECT g.province, g.district, g.target, s.moh, s.ip, g.target * s.moh AS moh_target, g.target * s.ip AS ip_target
  FROM gross2 g JOIN shares s ON s.province = g.province AND s.district = g.district
),
partner_rows AS (
  SELECT r.district, r.attribute, r.value, t.tx_total
  FROM phase_results r
  JOIN (SELECT district, sum(value) AS tx_total FROM phase_results
        WHERE regexp_matches(attribute, '.PEPFAR.', 's') GROUP BY district) t ON t.district = r.district
  WHERE regexp_matches(r.attribute, '.PEPFAR.', 's')
),
observed1 AS (
  SELECT f.province, p.district, p.attribute, p.value, p.tx_total, p.value / nullif(p.tx_total, 0) AS weight,
         f.ip_target, (p.value / nullif(p.tx_total, 0)) * f.ip_target AS phase_target
  FROM partner_rows p JOIN fixed1 f ON f.district = p.district
),
strata1 AS (
  SELECT g.province, g.district, pr.sex, pr.age, g.target, pr.share, g.target * pr.share AS agesex_target
  FROM gross1 g JOIN profile pr ON pr.province = g.province
),
strata2 AS (
  SELECT g.province, g.district, pr.sex, pr.age, g.target, pr.share, g.target * pr.share AS agesex_target
  FROM gross2 g JOIN profile pr ON pr.province = g.province
),
branch_w AS (
  SELECT r.district, b.branch, r.attribute, r.value,
         CASE WHEN b.branch = 'ip' THEN d.den_ip ELSE d.den_moh END AS denominator,
         r.value / nullif(CASE WHEN b.branch = 'ip' THEN d.den_ip ELSE d.den_moh END, 0) AS weight
  FROM phase_results r
  JOIN (SELECT district,
               coalesce(sum(CASE WHEN contains(attribute, 'PEPFAR') THEN value END), 0) AS den_ip,
               coalesce(sum(CASE WHEN NOT contains(attribute, 'PEPFAR') THEN value END), 0) AS den_moh
        FROM phase_results GROUP BY district) d ON d.district = r.district
  JOIN (SELECT 'ip' AS branch UNION ALL SELECT 'moh') b
    ON (b.branch = 'ip' AND contains(r.attribute, 'PEPFAR'))
    OR (b.branch = 'moh' AND contains(r.attribute, 'MISAU'))
),
tree_branches AS (
  SELECT g.province, g.district, g.target AS new_target, b.branch AS ip_type, b.share AS ip_weight,
         g.target * b.share AS ip_alloc
  FROM gross1 g
  LEFT JOIN (SELECT province, district, 'moh' AS branch, moh AS share FROM shares
             UNION ALL SELECT province, district, 'ip', ip FROM shares) b
    ON b.province = g.province AND b.district = g.district
),
tree_phases AS (
  SELECT u.province, u.district, w.attribute, u.ip_type, u.new_target, u.ip_weight, u.ip_alloc,
         w.weight AS phase_weight, u.ip_alloc * w.weight AS phase_alloc
  FROM tree_branches u JOIN branch_w w ON w.district = u.district AND w.branch = u.ip_type
),
tree1 AS (
  SELECT t.province, coalesce(t.district, s.district) AS district, t.attribute, t.ip_type, s.age, s.sex,
         t.new_target, t.ip_weight, t.ip_alloc, t.phase_weight, t.phase_alloc,
         s.share AS agesex_weight, t.phase_alloc * s.share AS agesex_alloc, t.phase_alloc * s.share AS final_target
  FROM tree_phases t FULL OUTER JOIN strata1 s ON s.district = t.district
),
cells AS (
  SELECT n.province, n.district, n.age, n.sex, n.need, b.result, b.earlier_target
  FROM cell_need n
  JOIN cell_baseline b ON b.province = n.province AND b.district = n.district AND b.age = n.age AND b.sex = n.sex
),
strata_w AS (
  SELECT s.province, s.age, s.sex, s.stratum_result, t.target2, t.target2 - s.stratum_result AS increment2
  FROM (SELECT province, age, sex, CASE WHEN count(result) = count(*) THEN sum(result) END AS stratum_result
        FROM cells GROUP BY province, age, sex) s
  JOIN strata_targets t ON t.province = s.province AND t.age = s.age AND t.sex = s.sex
),
strata_weights AS (
  SELECT w.*, w.increment2 / nullif(b.base, 0) AS weight
  FROM strata_w w JOIN (SELECT province, sum(increment2) AS base FROM strata_w GROUP BY province) b
    ON b.province = w.province
),
interim AS (
  SELECT w.province, w.age, w.sex, t1.province_target1, r.province_result,
         (t1.province_target1 - r.province_result) * w.weight AS increment1,
         (t1.province_target1 - r.province_result) * w.weight + w.stratum_result AS target1
  FROM strata_weights w
  JOIN (SELECT province, coalesce(sum(earlier_target), 0) AS province_target1 FROM cell_baseline GROUP BY province) t1
    ON t1.province = w.province
  JOIN (SELECT province, coalesce(sum(stratum_result), 0) AS province_result FROM strata_weights GROUP BY province) r
    ON r.province = w.province
),
inc_cells AS (
  SELECT c.province, c.district, c.age, c.sex, c.need, c.result, w.stratum_result,
         c.need - c.result AS gap,
         CASE WHEN c.need - c.result > 0 THEN 1 WHEN c.need - c.result <= 0 THEN 0 END AS open_flag,
         i.target1 AS target1_stratum, i.increment1 AS increment1_stratum,
         w.target2 AS target2_stratum, w.increment2 AS increment2_stratum
  FROM cells c
  JOIN strata_weights w ON w.province = c.province AND w.age = c.age AND w.sex = c.sex
  JOIN interim i ON i.province = c.province AND i.age = c.age AND i.sex = c.sex
),
inc_den AS (
  SELECT province, age, sex, sum(gap) AS denominator FROM inc_cells WHERE open_flag = 1
  GROUP BY province, age, sex
),
inc_targets AS (
  SELECT c.province, c.district, c.age, c.sex, c.need, c.result, c.stratum_result, c.gap, c.open_flag,
         d.denominator, c.gap / nullif(d.denominator, 0) AS weight,
         c.target1_stratum, c.increment1_stratum,
         CASE c.open_flag WHEN 1 THEN (c.gap / nullif(d.denominator, 0)) * c.increment1_stratum
                          WHEN 0 THEN c.result END AS net_new1,
         CASE c.open_flag WHEN 1 THEN (c.gap / nullif(d.denominator, 0)) * c.increment1_stratum + c.result
                          WHEN 0 THEN c.result END AS target1,
         c.target2_stratum, c.increment2_stratum,
         CASE c.open_flag WHEN 1 THEN (c.gap / nullif(d.denominator, 0)) * c.increment2_stratum
                          WHEN 0 THEN c.result END AS net_new2,
         CASE c.open_flag WHEN 1 THEN (c.gap / nullif(d.denominator, 0)) * c.increment2_stratum + c.result
                          WHEN 0 THEN c.result END AS target2
  FROM inc_cells c
  JOIN inc_den d ON d.province = c.province AND d.age = c.age AND d.sex = c.sex
),
allocate_inc AS (
  SELECT province, district, age, sex, need, result, stratum_result, gap, open_flag, denominator, weight,
         target1_stratum, increment1_stratum, net_new1, target1, target1 - result AS increment1,
         target1 / nullif(need, 0) AS coverage1,
         target2_stratum, increment2_stratum, net_new2, target2, target2 - result AS increment2,
         target2 / nullif(need, 0) AS coverage2,
         (target2 - target1) / nullif(target1, 0) AS growth
  FROM inc_targets
)
"""


def with_views(select: str) -> str:
    """The shared views followed by one final ``SELECT``."""
    return PREPARED_VIEWS + select
