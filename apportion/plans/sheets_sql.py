"""Reference SQL (DuckDB) for the preparation and quality jobs in ``sheets.py``."""

from __future__ import annotations

from apportion.functions.labels import AGE_BANDS
from apportion.plans.views_sql import with_views
from apportion.sources.tables import TABLE_SCHEMAS

_BANDS = ", ".join(f"'{b}'" for b in AGE_BANDS)

UNIT_NEED_SQL = with_views("SELECT * FROM unit_need")

CELL_NEED_SQL = with_views("SELECT * FROM cell_need")

CELL_BASELINE_SQL = with_views("SELECT * FROM cell_baseline")

PREPARED_STRATUM_TARGETS_SQL = with_views("SELECT * FROM strata_targets")

DECODE_AGESEX_PROFILE_SQL = with_views("SELECT * FROM profile")

GRAND_TOTAL_LOOKUP_SQL = """
SELECT max(CASE WHEN Province = 'TOTAL' THEN FY20COP19TargetsAdj END) AS total1,
       max(CASE WHEN Province = 'TOTAL' THEN FY21COP20TargetsAdj END) AS total2,
       coalesce(sum(CASE WHEN Province <> 'TOTAL' THEN FY20COP19TargetsAdj END), 0) AS sum1,
       coalesce(sum(CASE WHEN Province <> 'TOTAL' THEN FY21COP20TargetsAdj END), 0) AS sum2
FROM province_targets
"""

UNPIVOT_SHARES_SQL = """
SELECT Province AS province, District AS district, 'moh' AS branch, MOH AS share FROM partner_shares
UNION ALL
SELECT Province, District, 'ip', IP FROM partner_shares
"""

CLEAN_UNIT_LABELS_SQL = """
SELECT psnu,
       rtrim(split_part(psnu, '[', 1), ' ' || chr(9) || chr(13) || chr(10)) AS district,
       CASE WHEN regexp_matches(psnu, '\\[[^\\[\\]]*\\]')
            THEN regexp_extract(psnu, '^.*\\[([^\\[\\]]*)\\]', 1, 's') END AS uid
FROM (SELECT DISTINCT PSNU AS psnu FROM tx_cells)
"""

SHARE_ANOMALIES_SQL = """
SELECT Province AS province, District AS district, MOH AS moh, IP AS ip, MOH + IP AS total
FROM partner_shares
WHERE MOH IS NULL OR IP IS NULL OR abs(MOH + IP - 1) > 1e-9
"""

PROFILE_SHARE_SUMS_SQL = with_views(f"""
SELECT province, coalesce(sum(share), 0) AS share_sum, count(*) AS n_codes,
       count(*) FILTER (WHERE NOT (sex IN ('Female', 'Male') AND age IN ({_BANDS}))) AS n_unknown,
       24 - count(DISTINCT CASE WHEN sex IN ('Female', 'Male') AND age IN ({_BANDS}) THEN sex || '|' || age END)
         AS n_missing
FROM profile GROUP BY province
""")

CELL_GRID_COMPLETENESS_SQL = with_views("""
, n AS (
  SELECT province, district, count(DISTINCT (age, sex)) AS need_cells,
         count(DISTINCT CASE WHEN need IS NULL THEN (age, sex) END) AS need_null
  FROM cell_need GROUP BY province, district
), t AS (
  SELECT province, district, count(DISTINCT (age, sex)) AS tx_cells FROM cell_baseline GROUP BY province, district
)
SELECT coalesce(n.province, t.province) AS province, coalesce(n.district, t.district) AS district,
       coalesce(n.need_cells, 0) AS need_cells, coalesce(n.need_null, 0) AS need_null,
       coalesce(t.tx_cells, 0) AS tx_cells
FROM n FULL OUTER JOIN t ON n.province = t.province AND n.district = t.district
""")

DUPLICATE_DISTRICT_NAMES_SQL = with_views("""
SELECT district, count(DISTINCT province) AS n_provinces, list_sort(list(DISTINCT province)) AS provinces
FROM unit_need GROUP BY district HAVING count(DISTINCT province) >= 2
""")

_SPELLINGS = """
, spellings AS (
  SELECT DISTINCT 'need_cells' AS source, 'province' AS field, SNU1 AS spelling FROM need_cells
  UNION SELECT DISTINCT 'need_cells', 'district', SNU2 FROM need_cells
  UNION SELECT DISTINCT 'tx_cells', 'province', SNU1 FROM tx_cells
  UNION SELECT DISTINCT 'tx_cells', 'district', rtrim(split_part(PSNU, '[', 1), ' ' || chr(9) || chr(13) || chr(10)) FROM tx_cells
  UNION SELECT DISTINCT 'prior_targets', 'province', SNU1 FROM prior_targets
  UNION SELECT DISTINCT 'prior_targets', 'district', rtrim(split_part(PSNU, '[', 1), ' ' || chr(9) || chr(13) || chr(10)) FROM prior_targets
  UNION SELECT DISTINCT 'partner_shares', 'province', Province FROM partner_shares
  UNION SELECT DISTINCT 'partner_shares', 'district', District FROM partner_shares
  UNION SELECT DISTINCT 'agesex_profile', 'province', Province FROM agesex_profile
  UNION SELECT DISTINCT 'stratum_targets', 'province', SNU1 FROM stratum_targets
  UNION SELECT DISTINCT 'province_targets', 'province', Province FROM province_targets WHERE Province <> 'TOTAL'
  UNION SELECT DISTINCT 'result_reports', 'district', District FROM result_reports
), named AS (
  SELECT s.source, s.field, s.spelling, coalesce(a.canonical, s.spelling) AS canonical
  FROM spellings s LEFT JOIN al a ON a.field = s.field AND a.alias = s.spelling
  WHERE s.spelling IS NOT NULL
)
"""

HARMONISE_NAMES_SQL = with_views(_SPELLINGS + """
SELECT field, spelling, min(canonical) AS canonical, min(canonical) <> spelling AS changed,
       CAST(count(DISTINCT source) AS INTEGER) AS n_tables
FROM named GROUP BY field, spelling
""")

_COVERAGE = _SPELLINGS + """
, pairs AS (SELECT DISTINCT source, field FROM (VALUES
    ('tx_cells', 'province'), ('tx_cells', 'district'), ('prior_targets', 'province'),
    ('prior_targets', 'district'), ('partner_shares', 'province'), ('partner_shares', 'district'),
    ('agesex_profile', 'province'), ('stratum_targets', 'province'), ('province_targets', 'province'),
    ('result_reports', 'district')) v(source, field)
), master AS (
  SELECT DISTINCT field, canonical AS name FROM named WHERE source = 'need_cells'
), src AS (
  SELECT DISTINCT source, field, canonical AS name FROM named WHERE source <> 'need_cells'
), coverage AS (
  SELECT p.source, p.field, n.name,
         CASE WHEN m.name IS NOT NULL AND s.name IS NOT NULL THEN 'both'
              WHEN m.name IS NOT NULL THEN 'master_only' ELSE 'source_only' END AS side
  FROM pairs p
  JOIN (SELECT field, name FROM master UNION SELECT field, name FROM src) n ON n.field = p.field
  LEFT JOIN master m ON m.field = p.field AND m.name = n.name
  LEFT JOIN src s ON s.source = p.source AND s.field = p.field AND s.name = n.name
  WHERE m.name IS NOT NULL OR s.name IS NOT NULL
)
"""

KEY_COVERAGE_SQL = with_views(_COVERAGE + "SELECT * FROM coverage")

KEY_SETS_EQUAL_SQL = with_views(_COVERAGE + """
SELECT source,
       count(*) FILTER (WHERE side = 'master_only') = 0 AND count(*) FILTER (WHERE side = 'source_only') = 0 AS equal,
       count(*) FILTER (WHERE side = 'master_only') AS n_missing,
       count(*) FILTER (WHERE side = 'source_only') AS n_extra
FROM coverage WHERE field = 'district' GROUP BY source
""")


def _validation_rows(table: str, schema) -> list[str]:
    rows = []
    for f in schema.fields:
        col = f'"{f.name}"'
        negative = (
            f"(SELECT count(*) FROM {table} WHERE {col} < 0)"
            if f.dataType.simpleString() == "double"
            else "CAST(NULL AS BIGINT)"
        )
        rows.append(
            f"SELECT '{table}' AS \"table\", '{f.name}' AS \"column\", "
            f"(SELECT count(*) FROM {table}) AS n_rows, "
            f"(SELECT count(*) - count({col}) FROM {table}) AS n_null, "
            f"(SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS n_repeated, "
            f"(SELECT count(DISTINCT {col}) FROM {table}) AS n_distinct, "
            f"{negative} AS n_negative"
        )
    return rows


# One row per (table, column) of every input, counted directly on the stored tables.
INPUT_VALIDATION_SQL = "\nUNION ALL\n".join(
    row for name, schema in TABLE_SCHEMAS.items() for row in _validation_rows(name, schema)
)
