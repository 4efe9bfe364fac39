"""DuckDB reference queries for testing the streaming jobs' output once all input is processed."""

from reportlake.operators.duckdb_sql import (
    CURATED_REPORT,
    REPORT_COLUMNS_SQL,
    WITH_LANDED,
)
from reportlake.plans.duckdb_sql import WITH_RECORDS

CURATED_RECORDS = f"{WITH_RECORDS} SELECT tipoproducto, {CURATED_REPORT} FROM records"

MARKET_TOTALS = f"""{WITH_LANDED}
SELECT tipoproducto, market_id, period_month, count(*) AS n_institutions,
       sum(monto)::DECIMAL(20, 2) AS total_monto
FROM figures GROUP BY ALL"""

DAILY_INTAKE = f"""{WITH_LANDED}
SELECT tipoproducto, received_at::DATE AS received_on, count(*) AS n_rows,
       count(DISTINCT report_id) AS n_reports,
       count(*) FILTER (contains(concat_ws('|', cartera, participacion, ranking), '- - -'))
           AS n_marker_rows,
       count(*) FILTER (list_count([{REPORT_COLUMNS_SQL}]) < 6) AS n_incomplete_rows
FROM landed GROUP BY ALL"""

REPORT_STATUS = """
SELECT report_id, loans_at, deposits_at,
       CASE WHEN loans_at IS NULL THEN 'awaiting_loans'
            WHEN deposits_at IS NULL THEN 'awaiting_deposits' ELSE 'complete' END AS status,
       CASE WHEN status = 'complete' THEN greatest(loans_at, deposits_at) END AS completed_at
FROM (SELECT report_id, min(received_at) AS loans_at FROM colocaciones GROUP BY ALL)
FULL JOIN (SELECT report_id, min(received_at) AS deposits_at FROM depositos GROUP BY ALL)
     USING (report_id)"""
