"""DuckDB reference queries for testing incremental loads and history tables."""

from reportlake.operators.duckdb_sql import FACT_COLUMNS_SQL, WITH_LANDED

_FIGURE_KEY = "tipoproducto, market_id, banco, period_month"

FACT_BY_LOAD_YEAR = f"""{WITH_LANDED}
SELECT {FACT_COLUMNS_SQL}, min(year(received_at))::INT AS load_year FROM typed GROUP BY ALL"""

LATEST_FIGURES = f"""{WITH_LANDED}
SELECT {_FIGURE_KEY}, monto, participacion, ranking, tipo_entidad, report_id, received_at FROM latest"""

LATEST_REPORT_ROWS = f"""{WITH_LANDED}
SELECT DISTINCT tipoproducto, report_id, row_no, market_id, period_month, banco, monto,
       participacion, ranking, tipo_entidad
FROM dated
QUALIFY report_id = first(report_id) OVER (PARTITION BY tipoproducto, market_id, period_month
                                           ORDER BY received_at DESC, report_id DESC)"""

RETAINED_HISTORY = f"""{WITH_LANDED}, retired AS (
    SELECT tipoproducto, own.report_id, own.row_no FROM dated own JOIN dated later USING ({_FIGURE_KEY})
    WHERE later.received_at < TIMESTAMP '2024-01-01'
      AND (later.received_at, later.report_id, later.row_no)
          > (own.received_at, own.report_id, own.row_no)
)
SELECT DISTINCT * FROM landed ANTI JOIN retired USING (tipoproducto, report_id, row_no)"""

_VERSION_WINDOW = f"WINDOW in_time AS (PARTITION BY {_FIGURE_KEY} ORDER BY received_at, report_id, row_no)"

BALANCE_VERSIONS = f"""{WITH_LANDED}, starts AS (
    SELECT * FROM (SELECT DISTINCT * FROM dated WHERE banco IS NOT NULL) {_VERSION_WINDOW}
    QUALIFY row_number() OVER in_time = 1 OR monto IS DISTINCT FROM lag(monto) OVER in_time
)
SELECT {_FIGURE_KEY}, (row_number() OVER in_time)::INT AS version_no, monto, report_id,
       received_at AS valid_from, lead(received_at) OVER in_time AS valid_to,
       monto - lag(monto) OVER in_time AS revision
FROM starts {_VERSION_WINDOW}"""

TYPE_HISTORY = f"""{WITH_LANDED}, monthly AS (
    SELECT banco, period_month, upper(trim(tipo_entidad, ' ')) AS title
    FROM (SELECT DISTINCT * FROM dated WHERE banco IS NOT NULL AND tipo_entidad IS NOT NULL)
    GROUP BY banco, period_month, title
    QUALIFY row_number() OVER (PARTITION BY banco, period_month ORDER BY count(*) DESC, title) = 1
), spells AS (
    SELECT banco, period_month AS valid_from, lead(period_month) OVER months AS valid_to, title
    FROM (FROM monthly QUALIFY title IS DISTINCT FROM
                               lag(title) OVER (PARTITION BY banco ORDER BY period_month))
    WINDOW months AS (PARTITION BY banco ORDER BY period_month)
)
SELECT banco, valid_from, valid_to, spells.title AS tipo_entidad, count(*) AS n_months
FROM spells JOIN monthly USING (banco)
WHERE period_month >= valid_from AND (valid_to IS NULL OR period_month < valid_to) GROUP BY ALL"""

CHANGES_SINCE_2024 = f"""{WITH_LANDED}, earlier AS (
    SELECT * FROM dated WHERE banco IS NOT NULL AND received_at < TIMESTAMP '2024-01-01'
    QUALIFY row_number() OVER (PARTITION BY {_FIGURE_KEY}
                               ORDER BY received_at DESC, report_id DESC, row_no DESC) = 1
)
SELECT {_FIGURE_KEY},
       CASE WHEN e.monto IS NULL THEN 'added' WHEN f.monto IS NULL THEN 'withdrawn'
            ELSE 'changed' END AS change_kind,
       e.monto AS old_monto, f.monto AS new_monto
FROM earlier e FULL JOIN figures f USING ({_FIGURE_KEY}) WHERE e.monto IS DISTINCT FROM f.monto"""
