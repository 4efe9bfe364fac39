"""DuckDB SQL reference implementation of the data rules, used by tests to verify the Spark jobs.

Each package has a module like this one. The SQL is written to be easy to verify, runs on a single
machine and shares no code with the jobs. It expects each input table as a view of the same name.
"""


def is_numeric_sql(expr: str) -> str:
    """Return a SQL predicate that checks whether a string expression is numeric."""
    return rf"regexp_full_match({expr}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"


def replace_markers_sql(expr: str) -> str:
    """Return SQL that replaces the ``- - -`` markers in a string expression with 0."""
    return f"replace({expr}, '- - -', '0')"


def cast_decimal_sql(expr: str, precision: int = 10, scale: int = 2) -> str:
    """Return SQL that casts text to decimal, via a wider type to round before checking overflow."""
    wide_cast = f"TRY_CAST(trim({expr}, ' ') AS DECIMAL(38, 20))"
    target_cast = (
        f"TRY_CAST(round({wide_cast}, {scale}) AS DECIMAL({precision}, {scale}))"
    )
    return f"CASE WHEN {is_numeric_sql(expr)} THEN {target_cast} END"


def cell_sql(index: str | int, cells_col: str = "cells") -> str:
    """Return SQL for the text of the cell at a zero-based index."""
    return f"coalesce({cells_col}[{index} + 1], '')"


REPORT_COLUMNS_SQL = "banco, cartera, participacion, ranking, periodo, tipo_entidad"
FACT_COLUMNS_SQL = "banco, monto, participacion, ranking, periodo, tipoproducto"
NO_NULLS = "COLUMNS(*) IS NOT NULL"

CURATED_REPORT = f"""
    banco, {replace_markers_sql("cartera")} AS cartera, {replace_markers_sql("participacion")} AS participacion,
    {replace_markers_sql("ranking")} AS ranking, periodo, tipo_entidad"""

TYPED_REPORT = f"""
    banco, {cast_decimal_sql(replace_markers_sql("cartera"))} AS monto,
    {cast_decimal_sql(replace_markers_sql("participacion"), scale=4)} AS participacion,
    {cast_decimal_sql(replace_markers_sql("ranking"))} AS ranking, periodo, tipo_entidad"""

PERIOD_DATE = r"""
    CASE WHEN regexp_full_match(periodo, '[0-9]{5}\.0')
         THEN DATE '1899-12-30' + TRY_CAST(periodo[:5] AS INT)
         WHEN regexp_full_match(periodo, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND periodo[7:] <> '0000'
         THEN try_strptime(periodo, '%d/%m/%Y')::DATE END"""

# Query prefix with a CTE for each processing stage of the landed rows.
WITH_LANDED = f"""
WITH RECURSIVE landed AS (
    SELECT 'colocaciones' AS tipoproducto, * FROM colocaciones
    UNION ALL SELECT 'depositos', * FROM depositos
), typed AS (
    SELECT tipoproducto, report_id, row_no, market_id, received_at, {TYPED_REPORT} FROM landed
), fact AS (
    SELECT DISTINCT {FACT_COLUMNS_SQL} FROM typed
), dated AS (
    SELECT *, date_trunc('month', {PERIOD_DATE})::DATE AS period_month
    FROM typed WHERE period_month IS NOT NULL
), latest AS (
    SELECT * FROM dated WHERE banco IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tipoproducto, market_id, banco, period_month
                               ORDER BY received_at DESC, report_id DESC, row_no DESC) = 1
), figures AS (
    SELECT * FROM latest WHERE monto IS NOT NULL
), active AS (
    SELECT * FROM figures WHERE monto > 0
)"""

# Query prefix with a CTE that assigns a role to each row of the standard sheets.
WITH_ROLES = f"""
WITH roles AS (
    SELECT *, {cell_sql(1)} AS name,
           CASE WHEN row_idx < 6 THEN NULL
                WHEN starts_with(name, 'TOTAL') THEN 'total'
                WHEN len([text FOR text IN cells[3:14] IF text <> '']) > 0 THEN 'institution'
                WHEN name <> '' THEN 'title' ELSE 'blank' END AS role
    FROM sheet_rows WHERE sheet IN ('9648', '9649')
)"""
