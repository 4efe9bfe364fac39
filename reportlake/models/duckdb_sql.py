"""DuckDB reference queries for tests: the rows that each model scores, without predictions."""

from reportlake.operators.duckdb_sql import WITH_LANDED

FORECAST_CASES = f"""{WITH_LANDED}, ahead AS (
    SELECT tipoproducto, market_id, banco,
           (period_month + to_months(unnest([1, 2, 3])))::DATE AS period_month,
           monto AS origin_monto
    FROM active WHERE active.period_month = (SELECT max(period_month) - to_months(3) FROM figures)
)
SELECT ahead.*, monto AS actual_monto
FROM ahead LEFT JOIN figures USING (tipoproducto, market_id, banco, period_month)"""

EXIT_CASES = f"""{WITH_LANDED}, loans AS (
    SELECT *, date_diff('month', period_month, max(period_month) OVER ()) AS age
    FROM figures WHERE tipoproducto = 'colocaciones'
)
SELECT market_id, banco,
       (SELECT NOT bool_or(last.banco = origin.banco AND last.monto > 0)
        FROM loans last WHERE last.age = 0 AND last.market_id = origin.market_id) AS exited
FROM loans origin WHERE age = 6 AND monto > 0"""

NEW_INSTITUTIONS = f"""{WITH_LANDED}, types AS (
    SELECT banco, upper(trim(tipo_entidad, ' ')) AS actual_type
    FROM landed WHERE tipo_entidad IS NOT NULL GROUP BY banco, actual_type
    QUALIFY row_number() OVER (PARTITION BY banco ORDER BY count(*) DESC, actual_type) = 1
)
SELECT banco, actual_type FROM landed LEFT JOIN types USING (banco) WHERE banco IS NOT NULL
GROUP BY ALL HAVING min(received_at) >= TIMESTAMP '2024-01-01'"""

SIZE_FEATURES = f"""{WITH_LANDED}
SELECT banco, ln(1 + coalesce(avg(monto) FILTER (tipoproducto = 'colocaciones'), 0)) AS log_loans,
       ln(1 + coalesce(avg(monto) FILTER (tipoproducto = 'depositos'), 0)) AS log_deposits,
       ln(count(DISTINCT market_id)) AS log_markets
FROM active GROUP BY banco"""

DISCONTINUED_NAMES = f"""{WITH_LANDED}, notices AS (
    SELECT banco, kind AS notice_kind, sucesor AS notice_name
    FROM institution_changes WHERE effective_on >= DATE '2024-01-01'
    QUALIFY row_number() OVER (PARTITION BY banco ORDER BY effective_on DESC, change_id DESC) = 1
)
FROM (SELECT banco, max(period_month) AS last_month FROM active GROUP BY banco)
LEFT JOIN notices USING (banco) WHERE last_month < (SELECT max(period_month) FROM active)"""
