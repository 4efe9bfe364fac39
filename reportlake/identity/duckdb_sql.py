"""DuckDB reference queries for testing name and period label resolution."""

from reportlake.operators.duckdb_sql import PERIOD_DATE, WITH_LANDED

TYPE_CONFLICTS = f"""{WITH_LANDED}, types AS (
    SELECT banco, list_sort(list(DISTINCT tipo_entidad)) AS entity_types
    FROM landed WHERE tipo_entidad IS NOT NULL GROUP BY banco
)
SELECT banco, entity_types, count(*) AS fact_rows,
       count(*) * (len(entity_types) - 1) AS surplus_rows
FROM types JOIN fact USING (banco) WHERE len(entity_types) > 1 GROUP BY banco, entity_types"""

_WITH_NAMES = rf"""{WITH_LANDED}, names AS (
    SELECT banco,
           regexp_replace(regexp_replace(translate(lower(banco), 'áéíóúüñ', 'aeiouun'),
                                         '\([0-9]+\)', '', 'g'),
                          '[^\pL0-9]', '', 'g') AS name_key,
           count(*) AS n_rows
    FROM landed WHERE banco IS NOT NULL GROUP BY banco
)"""

NAME_VARIANTS = f"""{_WITH_NAMES}
SELECT *, first(banco) OVER (PARTITION BY name_key ORDER BY n_rows DESC, banco) AS preferred_banco,
       count(*) OVER (PARTITION BY name_key) AS n_spellings
FROM names"""

# CTEs to append to a WITH clause. They resolve each name to the end of its successor chain.
FINAL_NAMES_CTES = """, notices AS (
    SELECT * FROM institution_changes
    WHERE banco IS NOT NULL AND effective_on IS NOT NULL AND sucesor IS DISTINCT FROM banco
    QUALIFY row_number() OVER (PARTITION BY banco ORDER BY effective_on DESC, change_id DESC) = 1
), walks AS (
    SELECT banco AS start, 1 AS steps, banco, sucesor, effective_on, change_id FROM notices
    UNION ALL
    SELECT start, steps + 1, n.banco, n.sucesor, n.effective_on, n.change_id
    FROM walks w JOIN notices n
      ON n.banco = w.sucesor AND (n.effective_on, n.change_id) > (w.effective_on, w.change_id)
), final_names AS (
    SELECT start AS banco, coalesce(sucesor, walks.banco) AS final_banco,
           steps - (sucesor IS NULL)::INT AS hops, sucesor IS NULL AS closed,
           effective_on AS last_change_on
    FROM walks QUALIFY steps = max(steps) OVER (PARTITION BY start)
)"""

FINAL_NAMES = f"{WITH_LANDED}{FINAL_NAMES_CTES} FROM final_names"

LABEL_CALENDAR = f"""{WITH_LANDED}, labels AS (
    SELECT DISTINCT periodo, {PERIOD_DATE} AS day FROM landed WHERE periodo IS NOT NULL
)
SELECT periodo,
       CASE WHEN day IS NULL THEN 'undated' WHEN contains(periodo, '/') THEN 'typed'
            ELSE 'serial' END AS label_form,
       day AS period_date, date_trunc('month', day)::DATE AS period_month,
       year(day)::INT AS period_year, quarter(day)::INT AS period_quarter,
       CASE WHEN day IS NOT NULL THEN dense_rank() OVER (ORDER BY day NULLS LAST)::INT END
           AS period_no
FROM labels"""
