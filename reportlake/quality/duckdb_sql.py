"""DuckDB reference queries that give the expected results of the quality checks in tests."""

from reportlake.operators.duckdb_sql import (
    NO_NULLS,
    PERIOD_DATE,
    REPORT_COLUMNS_SQL,
    WITH_LANDED,
    WITH_ROLES,
    cell_sql,
    cast_decimal_sql,
    is_numeric_sql,
    replace_markers_sql,
)
from reportlake.plans.duckdb_sql import (
    LONG_BY_POSITION,
    LONG_BY_TITLES,
    REJECTED_SHEETS,
)

LAYOUT_DRIFT = f"""{WITH_ROLES}, placed AS (
    SELECT *, row_idx BETWEEN 7 AND 20 OR row_idx IN (24, 25, 29, 33, 34, 35)
              OR row_idx BETWEEN 39 AND 75
              OR row_idx BETWEEN 79 AND CASE sheet WHEN '9649' THEN 87 ELSE 82 END AS in_band
    FROM roles
)
SELECT workbook, sheet,
       6 - count(*) FILTER (role = 'title' AND row_idx IN (6, 23, 28, 32, 38, 78))
           AS missing_titles,
       count(*) FILTER (in_band AND role IN ('title', 'total')) AS foreign_rows,
       count(*) FILTER (NOT in_band AND role = 'institution') AS lost_rows,
       missing_titles + foreign_rows + lost_rows > 0 AS drifted
FROM placed GROUP BY workbook, sheet"""

SECTION_TOTALS = f"""{WITH_ROLES}, amounts AS (
    SELECT *, {cast_decimal_sql(replace_markers_sql(cell_sql("label_col")), precision=18)} AS amount
    FROM (SELECT *, unnest([2, 5, 8, 11]) AS label_col FROM roles)
), totals AS (
    SELECT *, CASE WHEN name = 'TOTAL GENERAL' THEN -1
                   ELSE lag(row_idx, 1, -1)
                        OVER (PARTITION BY workbook, sheet, label_col ORDER BY row_idx) END AS since
    FROM amounts WHERE role = 'total'
)
SELECT t.workbook, t.sheet, t.row_idx, t.label_col, t.amount AS stated,
       coalesce(sum(i.amount), 0)::DECIMAL(28, 2) AS summed, count(i.row_idx) AS n_covered,
       count(i.row_idx) - count(i.amount) AS n_unreadable,
       (stated - summed)::DECIMAL(29, 2) AS difference
FROM totals t
LEFT JOIN amounts i
       ON i.workbook = t.workbook AND i.sheet = t.sheet AND i.label_col = t.label_col
      AND i.role = 'institution' AND i.row_idx BETWEEN t.since AND t.row_idx
GROUP BY 1, 2, 3, 4, 5"""

MALFORMED_LINES = r"""
WITH split AS (
    SELECT *, line = 'BANCO|CARTERA|% DE PARTICIP.|LUGAR RANKING|Periodo|Tipo Entidad' AS is_header,
           regexp_extract_all('|' || line, '\|((?:"(?:[^"]|"")*"?)?[^|]*)', 1) AS fields
    FROM workload_lines
)
SELECT file_path, line_no,
       CASE WHEN line_no = 0 THEN CASE WHEN NOT is_header THEN 'bad_header' END
            WHEN is_header THEN 'repeated_header'
            WHEN trim(line, ' ') = '' THEN 'blank'
            WHEN regexp_full_match(fields[-1], '"([^"]|"")*') THEN 'open_quote'
            WHEN len(fields) < 6 THEN 'too_few_fields'
            WHEN len(fields) > 6 THEN 'too_many_fields' END AS reason,
       line
FROM split WHERE reason IS NOT NULL"""

_WITH_MEASURES = f"""{WITH_LANDED}, measures AS (
    SELECT *, {is_numeric_sql(replace_markers_sql("raw_value"))} AS is_readable,
           contains(raw_value, '- - -') AS has_marker,
           CASE WHEN measure_name = 'participacion' THEN {cast_decimal_sql(replace_markers_sql("raw_value"), scale=4)}
                ELSE {cast_decimal_sql(replace_markers_sql("raw_value"))} END AS value
    FROM (SELECT tipoproducto, report_id, row_no,
                 unnest(['cartera', 'participacion', 'ranking']) AS measure_name,
                 unnest([cartera, participacion, ranking]) AS raw_value
          FROM landed)
)"""

MEASURE_PROFILE = f"""{_WITH_MEASURES}
SELECT tipoproducto, measure_name,
       count(*) FILTER (raw_value IS NULL) AS n_null,
       count(*) FILTER (raw_value = '- - -') AS n_marker,
       count(*) FILTER (has_marker AND raw_value <> '- - -') AS n_mixed,
       count(value) FILTER (NOT has_marker) AS n_number,
       count(*) FILTER (NOT has_marker AND is_readable AND value IS NULL) AS n_overflow,
       count(*) FILTER (NOT has_marker AND NOT is_readable) AS n_unreadable,
       min(value) FILTER (NOT has_marker) AS min_value,
       max(value) FILTER (NOT has_marker) AS max_value
FROM measures GROUP BY ALL"""

CAST_LOSSES = f"""{_WITH_MEASURES}
SELECT DISTINCT tipoproducto, report_id, row_no, measure_name, raw_value,
       CASE WHEN NOT is_readable THEN 'unreadable' WHEN value IS NULL THEN 'overflow'
            WHEN has_marker AND regexp_matches(raw_value, '[0-9]') THEN 'marker_joined'
       END AS reason
FROM measures WHERE raw_value IS NOT NULL AND reason IS NOT NULL"""

ZONE_COUNTS = f"""{WITH_LANDED}, staged AS (
    SELECT 1 AS stage, tipoproducto, periodo, monto FROM typed
    UNION ALL SELECT 2, tipoproducto, periodo, monto FROM fact
    UNION ALL SELECT 3, tipoproducto, periodo, monto FROM fact WHERE {NO_NULLS}
)
SELECT tipoproducto, periodo, count(*) FILTER (stage = 1) AS landed_rows,
       count(*) FILTER (stage = 2) AS fact_rows, count(*) FILTER (stage = 3) AS publishable_rows,
       coalesce(sum(monto) FILTER (stage = 1), 0)::DECIMAL(20, 2) AS landed_monto,
       coalesce(sum(monto) FILTER (stage = 2), 0)::DECIMAL(20, 2) AS fact_monto,
       coalesce(sum(monto) FILTER (stage = 3), 0)::DECIMAL(20, 2) AS publishable_monto
FROM staged GROUP BY ALL"""

_WITH_ENTRIES = f"""{WITH_LANDED}, entries AS (
    SELECT * FROM typed WHERE periodo IS NOT NULL
    QUALIFY row_number()
            OVER (PARTITION BY tipoproducto, report_id, periodo, banco ORDER BY row_no) = 1
), computed AS (
    SELECT *, sum(monto) OVER list AS total, rank() OVER (list ORDER BY monto DESC) AS place
    FROM entries WINDOW list AS (PARTITION BY tipoproducto, report_id, periodo)
    QUALIFY count(monto) OVER list = count(*) OVER list
)"""

SHARE_MISMATCHES = f"""{_WITH_ENTRIES}
SELECT tipoproducto, report_id, row_no, periodo, banco, monto, participacion,
       (100 * monto)::DOUBLE / total::DOUBLE AS computed_share
FROM computed WHERE total > 0 AND abs(participacion * total - 100 * monto) * 100 > total"""

RANK_MISMATCHES = f"""{_WITH_ENTRIES}
SELECT tipoproducto, report_id, row_no, periodo, banco, monto, ranking, place::INT AS computed_rank
FROM computed WHERE monto > 0 AND ranking <> place"""

DUPLICATE_FILES = f"""{WITH_LANDED}, files AS (
    SELECT tipoproducto, report_id, min(received_at) AS received_at,
           list_sort(list(DISTINCT json_array(row_no, market_id, {REPORT_COLUMNS_SQL})::TEXT)) AS content
    FROM landed GROUP BY ALL
)
SELECT tipoproducto, report_id, received_at,
       first(report_id) OVER (PARTITION BY tipoproducto, content ORDER BY received_at, report_id)
           AS original_report_id,
       len(content) AS n_rows
FROM files QUALIFY report_id <> original_report_id"""

MISSING_MONTHS = f"""{WITH_LANDED}, due AS (
    SELECT *, unnest((SELECT list(DISTINCT period_month) FROM dated)) AS period_month
    FROM (SELECT market_id, unnest(['colocaciones', 'depositos']) AS tipoproducto FROM markets)
), marked AS (
    SELECT *, count(covered)
              OVER (PARTITION BY market_id, tipoproducto ORDER BY period_month) AS run
    FROM due
    LEFT JOIN (SELECT DISTINCT market_id, tipoproducto, period_month, true AS covered FROM dated)
         USING (market_id, tipoproducto, period_month)
)
SELECT market_id, tipoproducto, min(period_month) AS first_month, max(period_month) AS last_month,
       count(*) AS n_months
FROM marked WHERE covered IS NULL GROUP BY market_id, tipoproducto, run"""

ARRIVAL_DELAYS = f"""{WITH_LANDED}, files AS (
    SELECT tipoproducto, market_id, report_id, max({PERIOD_DATE}) AS closing_day,
           min(received_at)::DATE AS arrival
    FROM dated GROUP BY ALL
), reports AS (
    SELECT tipoproducto, market_id, count(*) AS editions, min(arrival) - closing_day AS delay
    FROM files GROUP BY tipoproducto, market_id, closing_day
)
SELECT tipoproducto, market_id, count(*) AS n_reports, sum(editions)::BIGINT AS n_editions,
       median(delay::DOUBLE) AS median_delay, max(delay)::INT AS max_delay
FROM reports GROUP BY ALL"""

_GIVEN = ", ".join(
    f"coalesce(p.{name}, t.{name}) AS {name}"
    for name in REPORT_COLUMNS_SQL.split(", ")[:-1]
)

EXTRACTION_DIFFERENCES = f"""
SELECT workbook, sheet, row_idx, label_col,
       CASE WHEN refused THEN 'sheet_refused' WHEN p.banco IS NULL THEN 'titles_only'
            WHEN t.banco IS NULL THEN 'position_only'
            WHEN p.tipo_entidad IS DISTINCT FROM t.tipo_entidad THEN 'type_differs'
       END AS disagreement,
       {_GIVEN}, p.tipo_entidad AS tipo_by_position, t.tipo_entidad AS tipo_by_titles
FROM ({LONG_BY_POSITION}) p
FULL JOIN ({LONG_BY_TITLES}) t USING (workbook, sheet, row_idx, label_col)
LEFT JOIN (SELECT *, true AS refused FROM ({REJECTED_SHEETS})) USING (workbook, sheet)
WHERE disagreement IS NOT NULL"""

ORPHANED_FACT_ROWS = f"""{WITH_LANDED}
FROM (FROM fact WHERE {NO_NULLS})
ANTI JOIN (FROM landed WHERE tipo_entidad IS NOT NULL) USING (banco)"""


def _repair_measure_sql(column: str, suffix_pattern: str, scale: int) -> str:
    stripped = f"trim(regexp_replace(trim({replace_markers_sql(column)}, ' '), '({suffix_pattern})$', ''), ' ')"
    integer_part = f"split_part({stripped}, '.', 1)"
    fractional_part = f"{stripped}[instr({stripped}, '.'):]"
    normalized = rf"""
    CASE WHEN NOT contains({stripped}, '.') THEN regexp_replace({stripped}, ',([0-9][0-9]?)$', '.\1')
         WHEN regexp_full_match({integer_part}, '[+-]?[0-9]{{1,3}}(,[0-9]{{3}})*')
         THEN replace({integer_part}, ',', '') || {fractional_part} ELSE {stripped} END"""
    return cast_decimal_sql(normalized, scale=scale)


_HAS_CAST_LOSS = " OR ".join(
    f"({name} IS NOT NULL AND {cast_decimal_sql(replace_markers_sql(name), scale=scale)} IS NULL)"
    for name, scale in [("cartera", 2), ("participacion", 4), ("ranking", 2)]
)

REPAIRED_MEASURES = f"""{WITH_LANDED}, mended AS (
    SELECT DISTINCT *, {_repair_measure_sql("cartera", "[(]p[)]", 2)} AS amount,
           {_repair_measure_sql("participacion", "[(]p[)]|%", 4)} AS part,
           {_repair_measure_sql("ranking", "[(]p[)]", 2)} AS place
    FROM landed WHERE {_HAS_CAST_LOSS}
)
SELECT tipoproducto, report_id, row_no, banco, amount AS monto, part AS participacion,
       place AS ranking, periodo, tipo_entidad,
       list_count([amount, part, place]) = list_count([cartera, participacion, ranking]) AS repaired
FROM mended"""
