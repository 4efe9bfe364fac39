"""DuckDB reference queries that give tests the expected output of the lake jobs and their steps."""

from reportlake.operators.duckdb_sql import (
    CURATED_REPORT,
    FACT_COLUMNS_SQL,
    NO_NULLS,
    REPORT_COLUMNS_SQL,
    TYPED_REPORT,
    WITH_LANDED,
    WITH_ROLES,
    cell_sql,
)

_NAME_AND_MEASURES = f"""
    {cell_sql(1)} AS banco, {cell_sql("label_col")} AS cartera, {cell_sql("label_col + 1")} AS participacion,
    {cell_sql("label_col + 2")} AS ranking"""

_STANDARD_BANDS = """
    SELECT title_row AS band_id, *, 4 AS skip_rows, [2, 5, 8, 11] AS label_cols
    FROM (SELECT sheet, tipoproducto, unnest([2, 19, 24, 28, 34, 74]) AS title_row,
                 unnest([14, 2, 1, 3, 37, last_rows]) AS n_rows
          FROM (VALUES ('9648', 'depositos', 4), ('9649', 'colocaciones', 9))
               forms(sheet, tipoproducto, last_rows))"""


def _with_long_rows(bands_sql: str) -> str:
    return f"""
WITH grid AS (
    SELECT *, row_idx - skip_rows AS grid_row FROM sheet_rows JOIN ({bands_sql}) USING (sheet)
), refused AS (
    SELECT workbook, sheet FROM grid GROUP BY workbook, sheet, band_id, label_cols
    HAVING NOT bool_or(grid_row = 0) OR NOT bool_or(grid_row = title_row)
        OR max(len(cells)) <= list_max(label_cols) + 2
), wide AS (
    SELECT d.*, l.cells AS labels,
           CASE WHEN t.cells IS NOT NULL THEN {cell_sql(1, "t.cells")} END AS tipo_entidad
    FROM grid d
    LEFT JOIN sheet_rows l
           ON l.workbook = d.workbook AND l.sheet = d.sheet AND l.row_idx = d.skip_rows
    LEFT JOIN sheet_rows t
           ON t.workbook = d.workbook AND t.sheet = d.sheet AND t.row_idx = d.skip_rows + title_row
    WHERE grid_row BETWEEN title_row + 1 AND title_row + n_rows
), long AS (
    SELECT *, {_NAME_AND_MEASURES}, {cell_sql("label_col", "labels")} AS periodo,
           (row_number() OVER (PARTITION BY workbook, sheet
                               ORDER BY title_row, label_col, row_idx) - 1)::INT AS row_no
    FROM (SELECT *, unnest(list_distinct(label_cols)) AS label_col FROM wide)
), accepted AS (
    SELECT * FROM long ANTI JOIN refused USING (workbook, sheet)
)"""


_WITH_LONG = _with_long_rows(_STANDARD_BANDS)
_ROW = "workbook, sheet, row_idx"

GRID_ROWS = f"{_WITH_LONG} SELECT DISTINCT {_ROW}, grid_row, cells FROM grid WHERE grid_row >= 0"
SECTION_ROWS = f"""{_WITH_LONG}
SELECT {_ROW}, title_row, cells FROM grid
WHERE grid_row = 0 OR grid_row BETWEEN title_row AND title_row + n_rows"""
ROWS_WITH_LABELS = f"{_WITH_LONG} SELECT {_ROW}, labels FROM wide"
ROWS_WITH_TITLES = f"{_WITH_LONG} SELECT {_ROW}, tipo_entidad FROM wide"
ROWS_PER_PERIOD = f"{_WITH_LONG} SELECT {_ROW}, label_col, periodo FROM long"
PICKED_CELLS = f"""{_WITH_LONG}
SELECT {_ROW}, label_col, banco AS picked_0, cartera AS picked_1, participacion AS picked_2,
       ranking AS picked_3
FROM long"""
NAMED_CELLS = f"""{_WITH_LONG}
SELECT {_ROW}, label_col, banco, cartera, participacion, ranking FROM long"""
STACKED_SECTIONS = (
    f"{_WITH_LONG} SELECT tipoproducto, {REPORT_COLUMNS_SQL} FROM accepted"
)
REPORT_LINE_NUMBERS = f"{_WITH_LONG} SELECT {_ROW}, label_col, row_no FROM accepted"

LONG_DEPOSITS = f"{_WITH_LONG} SELECT workbook, row_no, {REPORT_COLUMNS_SQL} FROM accepted WHERE sheet = '9648'"
LONG_LOANS = f"{_WITH_LONG} SELECT workbook, row_no, {REPORT_COLUMNS_SQL} FROM accepted WHERE sheet = '9649'"
LONG_BY_POSITION = (
    f"{_WITH_LONG} SELECT {_ROW}, label_col, {REPORT_COLUMNS_SQL} FROM accepted"
)
REJECTED_SHEETS = f"{_WITH_LONG} SELECT DISTINCT workbook, sheet FROM refused"
LONG_BY_LAYOUT = f"""{_with_long_rows("FROM report_layouts")}
SELECT workbook, band_id, row_idx, label_col, tipoproducto, {REPORT_COLUMNS_SQL} FROM accepted"""

LONG_BY_TITLES = f"""{WITH_ROLES}, headed AS (
    SELECT i.*, CASE WHEN h.role = 'title' THEN h.name END AS tipo_entidad,
           unnest([2, 5, 8, 11]) AS label_col
    FROM (FROM roles WHERE role = 'institution') i
    ASOF LEFT JOIN (FROM roles WHERE role IN ('title', 'total')) h
         ON i.workbook = h.workbook AND i.sheet = h.sheet AND i.row_idx > h.row_idx
), label_rows AS (
    SELECT workbook, sheet, cells AS labels FROM roles WHERE row_idx = 4
)
SELECT {_ROW}, label_col, {_NAME_AND_MEASURES}, {cell_sql("label_col", "labels")} AS periodo,
       tipo_entidad
FROM headed LEFT JOIN label_rows USING (workbook, sheet)"""

# CTE prefix that parses the delivered lines into records.
WITH_RECORDS = rf"""
WITH split AS (
    SELECT file_path,
           regexp_extract(file_path, '(colocaciones|depositos)\.csv$', 1) AS tipoproducto,
           [nullif(CASE WHEN starts_with(field, '"')
                        THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                        ELSE field END, '')
            FOR field IN regexp_extract_all('|' || line, '\|("(?:[^"]|"")*"?|[^|]*)', 1)] AS fields
    FROM workload_lines WHERE line_no <> 0 AND trim(line, ' ') <> '' AND tipoproducto <> ''
), records AS (
    SELECT tipoproducto, fields[1] AS banco, fields[2] AS cartera, fields[3] AS participacion,
           fields[4] AS ranking, fields[5] AS periodo, fields[6] AS tipo_entidad, file_path
    FROM split
), typed AS (
    SELECT file_path, tipoproducto, {TYPED_REPORT} FROM records
), fact AS (
    SELECT DISTINCT {FACT_COLUMNS_SQL} FROM typed
)"""

_STAR_SIZES = f""", bancos AS (
    SELECT DISTINCT banco, tipo_entidad FROM typed
), periods AS (
    SELECT DISTINCT periodo FROM typed
), sizes(dataset, n_offered, n_complete) AS (
    VALUES ('bancos', (SELECT count(*) FROM bancos),
            (SELECT count(*) FROM bancos WHERE {NO_NULLS})),
           ('periodo', (SELECT count(*) FROM periods),
            (SELECT count(*) FROM periods WHERE {NO_NULLS})),
           ('colocaciones_depositos', (SELECT count(*) FROM fact),
            (SELECT count(*) FROM fact WHERE {NO_NULLS}))
)"""

LANDING_ROWS = f"{WITH_RECORDS} SELECT * EXCLUDE file_path FROM records"
FACT_PUBLISHED_FROM_TEXT = f"{WITH_RECORDS} FROM fact WHERE {NO_NULLS}"

DELIVERY_CONTRIBUTIONS = f"""{WITH_RECORDS}, files AS (
    SELECT DISTINCT file_path, string_split(file_path, '/')[-1] AS name,
           coalesce(array_to_string(string_split(file_path, '/')[:-2], '/'), '') AS delivery
    FROM workload_lines
), deliveries AS (
    SELECT delivery, bool_or(name = 'colocaciones.csv') AS has_loans,
           bool_or(name = 'depositos.csv') AS has_deposits
    FROM files GROUP BY delivery
), loaded AS (
    SELECT delivery, {FACT_COLUMNS_SQL} FROM typed JOIN files USING (file_path) JOIN deliveries USING (delivery)
    WHERE has_loans AND has_deposits AND name = tipoproducto || '.csv'
)
SELECT *, (SELECT count(*) FROM loaded WHERE delivery = d.delivery) AS landed_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM loaded WHERE {NO_NULLS})
        WHERE delivery = d.delivery) AS published_rows
FROM deliveries d"""

DATASETS_AFTER_RESTART = f"""{WITH_RECORDS}{_STAR_SIZES}
SELECT *, (SELECT count(*) FROM records WHERE tipoproducto = dataset) AS n_rows
FROM (VALUES ('LANDING', 'colocaciones', false), ('LANDING', 'depositos', false),
             ('CURATED', 'colocaciones', false), ('CURATED', 'depositos', true))
     early(zone_name, dataset, rewritten)
UNION ALL SELECT 'FUNCTIONAL', dataset, true, n_offered FROM sizes
UNION ALL SELECT 'WAREHOUSE', dataset, true, n_complete FROM sizes"""

LANDED_ROWS = f"{WITH_LANDED} FROM landed"
LANDED_THROUGH_TEXT = f"""{WITH_LANDED}
SELECT nullif(COLUMNS(*), '') FROM (SELECT tipoproducto, {REPORT_COLUMNS_SQL} FROM landed)"""
TRACED_CURATED_ROWS = f"""{WITH_LANDED}
SELECT tipoproducto, report_id, row_no, market_id, received_at, {CURATED_REPORT} FROM landed"""
CURATED_ROWS = f"{WITH_LANDED} SELECT tipoproducto, {CURATED_REPORT} FROM landed"
DISTINCT_CURATED_ROWS = f"{WITH_LANDED} SELECT DISTINCT {CURATED_REPORT} FROM landed"
TYPED_ROWS = f"{WITH_LANDED} FROM typed"
FACT_WITH_DUPLICATES = f"{WITH_LANDED} SELECT {FACT_COLUMNS_SQL} FROM typed"
RANKING_FACT = f"{WITH_LANDED} FROM fact"
LARGEST_FACT_ROWS = f"""{WITH_LANDED}
FROM fact ORDER BY monto DESC NULLS LAST, COLUMNS(*) NULLS FIRST LIMIT 10"""
PUBLISHED_FACT = f"{WITH_LANDED} FROM fact WHERE {NO_NULLS}"
INSTITUTION_DIMENSION = f"{WITH_LANDED} SELECT DISTINCT banco, tipo_entidad FROM landed"
PUBLISHED_INSTITUTIONS = f"FROM ({INSTITUTION_DIMENSION}) WHERE {NO_NULLS}"
PERIOD_DIMENSION = f"{WITH_LANDED} SELECT DISTINCT periodo FROM landed"

LOADED_AND_REJECTED = f"""{WITH_LANDED}{_STAR_SIZES}
SELECT 'tbl_' || dataset AS table_name, n_complete AS rows_loaded,
       n_offered - n_complete AS rows_rejected
FROM sizes"""
LOADED_ROWS = f"SELECT table_name, rows_loaded FROM ({LOADED_AND_REJECTED})"


def _load_attempts(dataset: str, columns: str, total_expr: str) -> str:
    def build_metrics_sql(source: str, condition: str) -> str:
        candidates_sql = f"(SELECT DISTINCT {columns} FROM {source}) WHERE {condition}"
        return f"(SELECT count(*) AS n, ({total_expr})::DECIMAL(20, 2) AS total FROM {candidates_sql})"

    return f"""
    SELECT 'tbl_{dataset}' AS table_name, attempt_no,
           attempt_no IN (1, 4) OR (attempt_no = 3 AND whole.n = clean.n) AS succeeded,
           [early.n, clean.n, whole.n, clean.n][attempt_no] AS rows_offered,
           if(succeeded AND attempt_no > 1, clean.n, early.n) AS rows_held,
           if(succeeded AND attempt_no > 1, clean.total, early.total) AS total_monto
    FROM (VALUES (1), (2), (3), (4)) attempts(attempt_no),
         {build_metrics_sql("typed WHERE received_at < TIMESTAMP '2024-01-01'", NO_NULLS)} early,
         {build_metrics_sql("typed", NO_NULLS)} clean, {build_metrics_sql("typed", "true")} whole"""


TABLES_AFTER_EACH_LOAD = f"""{WITH_LANDED}
{_load_attempts("bancos", "banco, tipo_entidad", "NULL")}
UNION ALL {_load_attempts("periodo", "periodo", "NULL")}
UNION ALL {_load_attempts("colocaciones_depositos", FACT_COLUMNS_SQL, "coalesce(sum(monto), 0)")}"""

REQUIRED_COLUMN_NULLS = f"""{WITH_LANDED}{_STAR_SIZES}, filled AS (
    SELECT 'bancos' AS dataset, count(COLUMNS(*)) FROM bancos
    UNION ALL BY NAME SELECT 'periodo' AS dataset, count(COLUMNS(*)) FROM periods
    UNION ALL BY NAME SELECT 'colocaciones_depositos' AS dataset, count(COLUMNS(*)) FROM fact
)
SELECT 'tbl_' || dataset AS table_name, column_name, n_offered AS n_rows,
       n_offered - n_filled AS n_nulls
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE dataset) INTO NAME column_name VALUE n_filled)
JOIN sizes USING (dataset)"""
STRICT_PUBLISH_CHECKS = (
    f"SELECT *, max(n_nulls) OVER () = 0 AS published FROM ({REQUIRED_COLUMN_NULLS})"
)

_QUARTERS = ", ".join(
    f"max({measure}) FILTER (month(period_month) = {3 * quarter}) AS {measure}_q{quarter}"
    for quarter in (1, 2, 3, 4)
    for measure in ("monto", "ranking")
)
WIDE_RANKINGS = f"""{WITH_LANDED}
SELECT tipoproducto, market_id, banco, year(period_month)::INT AS period_year, {_QUARTERS}
FROM figures WHERE month(period_month) IN (3, 6, 9, 12) GROUP BY ALL"""
