"""DuckDB reference queries that give the expected results of the analytics reports in tests."""

from reportlake.identity.duckdb_sql import FINAL_NAMES_CTES
from reportlake.operators.duckdb_sql import NO_NULLS, WITH_LANDED

_SERIES_KEY = "tipoproducto, market_id, banco"
_MARKET_MONTH_KEY = "tipoproducto, market_id, period_month"
_TOTAL_BALANCE_EXPR = "sum(monto)::DECIMAL(20, 2) AS total_monto"


def _series_join_condition(alias: str, month_offset: int | str) -> str:
    """Build a condition joining ``alias`` to ``f``'s series, ``month_offset`` months later."""
    return f"""{alias}.tipoproducto = f.tipoproducto AND {alias}.market_id = f.market_id
        AND {alias}.banco = f.banco
        AND {alias}.period_month = f.period_month + to_months({month_offset})"""


TOTALS_BY_TYPE = f"""{WITH_LANDED}, main_types AS (
    SELECT banco, tipo_entidad FROM landed WHERE tipo_entidad IS NOT NULL
    GROUP BY banco, tipo_entidad
    QUALIFY row_number() OVER (PARTITION BY banco ORDER BY count(*) DESC, tipo_entidad) = 1
)
SELECT tipoproducto, periodo, tipo_entidad, count(*) AS n_rows,
       count(DISTINCT banco) AS n_institutions, {_TOTAL_BALANCE_EXPR}
FROM (FROM fact WHERE {NO_NULLS}) LEFT JOIN main_types USING (banco) GROUP BY ALL"""

REGION_AND_TYPE_TOTALS = f"""{WITH_LANDED}
SELECT tipoproducto, period_month,
       ['region_type', 'region', 'type', 'all'][grouping(region_name, tipo_entidad) + 1] AS grain,
       region_name, tipo_entidad, {_TOTAL_BALANCE_EXPR}, count(DISTINCT banco) AS n_institutions,
       count(DISTINCT market_id) AS n_markets
FROM figures LEFT JOIN markets USING (market_id)
GROUP BY tipoproducto, period_month, CUBE (region_name, tipo_entidad)"""

LOANS_VS_DEPOSITS = f"""{WITH_LANDED}
SELECT banco, period_month,
       sum(monto) FILTER (tipoproducto = 'colocaciones')::DECIMAL(20, 2) AS loans,
       sum(monto) FILTER (tipoproducto = 'depositos')::DECIMAL(20, 2) AS deposits,
       CASE WHEN deposits > 0 THEN loans::DOUBLE / deposits::DOUBLE END AS ratio,
       (coalesce(loans, 0) - coalesce(deposits, 0))::DECIMAL(21, 2) AS funding_gap
FROM figures GROUP BY banco, period_month"""

NATIONAL_RANKING = f"""{WITH_LANDED}, totals AS (
    SELECT tipoproducto, period_month, banco, {_TOTAL_BALANCE_EXPR}, count(*) AS n_markets
    FROM active GROUP BY ALL
)
SELECT *, (100 * total_monto)::DOUBLE / (sum(total_monto) OVER league)::DOUBLE AS share_pct,
       rank() OVER (league ORDER BY total_monto DESC) AS national_rank
FROM totals WINDOW league AS (PARTITION BY tipoproducto, period_month)"""

PRO_FORMA_RANKING = f"""{WITH_LANDED}{FINAL_NAMES_CTES}, totals AS (
    SELECT tipoproducto, period_month, coalesce(n.final_banco, banco) AS final_banco, {_TOTAL_BALANCE_EXPR},
           count(DISTINCT banco) AS n_names
    FROM active LEFT JOIN final_names n USING (banco) GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY tipoproducto, period_month ORDER BY total_monto DESC)
              AS national_rank
FROM totals"""

REGIONAL_LEADERS = f"""{WITH_LANDED}, totals AS (
    SELECT tipoproducto, period_month, region_name, banco, {_TOTAL_BALANCE_EXPR}
    FROM active LEFT JOIN markets USING (market_id) GROUP BY ALL
)
SELECT tipoproducto, period_month, region_name, (row_number() OVER region)::INT AS place, banco,
       total_monto, (first(total_monto) OVER region - total_monto)::DECIMAL(21, 2) AS gap_to_leader
FROM totals
WINDOW region AS (PARTITION BY tipoproducto, period_month, region_name
                  ORDER BY total_monto DESC, banco)
QUALIFY place <= 10"""

_WITH_SHARES = f"""{WITH_LANDED}, shares AS (
    SELECT *, (100 * monto)::DOUBLE / (sum(monto) OVER market)::DOUBLE AS pct,
           (100 * monto)::HUGEINT AS cents
    FROM active WINDOW market AS (PARTITION BY {_MARKET_MONTH_KEY})
), concentration AS (
    SELECT {_MARKET_MONTH_KEY}, count(*) AS n_institutions, {_TOTAL_BALANCE_EXPR},
           sum(cents * cents)::TEXT::DOUBLE / pow(sum(cents), 2) * 10000 AS hhi,
           max(pct) AS top1_share,
           list_sum(max(cents, 3))::DOUBLE / sum(monto)::DOUBLE AS top3_share
    FROM shares GROUP BY ALL
)"""

CONCENTRATION = f"{_WITH_SHARES} FROM concentration"

MERGER_EFFECTS = f"""{_WITH_SHARES}
SELECT change_id, tipoproducto, market_id, t.pct AS target_share, b.pct AS buyer_share,
       hhi AS hhi_before, 2 * t.pct * b.pct AS hhi_increase
FROM institution_changes n
JOIN shares t
  ON t.banco = n.banco AND t.period_month = date_trunc('month', effective_on) - to_months(1)
JOIN shares b USING ({_MARKET_MONTH_KEY})
JOIN concentration USING ({_MARKET_MONTH_KEY})
WHERE kind = 'merger' AND n.banco <> sucesor AND b.banco = sucesor"""

TURNOVER = f"""{WITH_LANDED}, sides AS (
    SELECT {_SERIES_KEY}, period_month, monto, true AS is_now FROM figures
    UNION ALL SELECT {_SERIES_KEY}, (period_month + to_months(1))::DATE, monto, false FROM figures
), compared AS (
    SELECT {_SERIES_KEY}, period_month, bool_or(is_now) AS has_now, bool_or(NOT is_now) AS has_before,
           coalesce(max(monto) FILTER (is_now), 0) AS now,
           coalesce(max(monto) FILTER (NOT is_now), 0) AS earlier
    FROM sides GROUP BY ALL
)
SELECT {_MARKET_MONTH_KEY}, count(*) FILTER (now > 0 AND earlier <= 0) AS n_entered,
       coalesce(sum(now) FILTER (now > 0 AND earlier <= 0), 0)::DECIMAL(20, 2) AS entered_monto,
       count(*) FILTER (now <= 0 AND earlier > 0) AS n_left,
       coalesce(sum(earlier) FILTER (now <= 0 AND earlier > 0), 0)::DECIMAL(20, 2) AS left_monto,
       count(*) FILTER (now > 0 AND earlier > 0) AS n_stayed,
       coalesce(sum(now - earlier) FILTER (now > 0 AND earlier > 0), 0)::DECIMAL(21, 2)
           AS stayed_change
FROM compared GROUP BY {_MARKET_MONTH_KEY} HAVING bool_or(has_now) AND bool_or(has_before)"""

LEADERSHIP_STREAKS = f"""{WITH_LANDED}, leaders AS (
    SELECT {_MARKET_MONTH_KEY}, first(banco ORDER BY monto DESC, banco) AS banco
    FROM active GROUP BY ALL
), runs AS (
    SELECT f.*, max(CASE WHEN p.banco IS NULL THEN f.period_month END)
                OVER (PARTITION BY f.tipoproducto, f.market_id ORDER BY f.period_month)
                AS first_month
    FROM leaders f LEFT JOIN leaders p ON {_series_join_condition("p", -1)}
)
SELECT tipoproducto, market_id, first_month, max(period_month) AS last_month, banco,
       count(*) AS n_months
FROM runs GROUP BY ALL"""

PEER_BENCHMARKS = f"""{WITH_LANDED}
SELECT {_SERIES_KEY}, period_month, tipo_entidad, monto, count(*) OVER peers AS n_peers,
       median((100 * monto)::DOUBLE) OVER peers / 100 AS peer_median,
       100 * count(*) OVER (peers ORDER BY monto) / n_peers AS peer_percentile
FROM active WHERE tipo_entidad IS NOT NULL
WINDOW peers AS (PARTITION BY tipoproducto, period_month, tipo_entidad)"""

TOP_COMPETITORS = f"""{WITH_LANDED}, compared AS (
    SELECT f.tipoproducto, f.market_id, f.banco, f.period_month, f.monto,
           count(r.banco) AS n_rivals,
           first(r.banco ORDER BY r.monto DESC, r.banco) AS leading_rival,
           f.monto::DOUBLE / max(r.monto)::DOUBLE AS relative_share
    FROM active f LEFT JOIN active r
         ON r.tipoproducto = f.tipoproducto AND r.market_id = f.market_id
        AND r.period_month = f.period_month AND r.banco <> f.banco
    GROUP BY 1, 2, 3, 4, 5
)
SELECT *, count(*) OVER own AS n_markets, (sum(n_rivals) OVER own)::BIGINT AS rival_encounters
FROM compared WINDOW own AS (PARTITION BY tipoproducto, banco, period_month)"""

COMPETITOR_OVERLAP = f"""{WITH_LANDED}, footprints AS (
    SELECT *, count(*) OVER (PARTITION BY tipoproducto, period_year, banco) AS size
    FROM (SELECT DISTINCT {_SERIES_KEY}, year(period_month)::INT AS period_year FROM active)
)
SELECT tipoproducto, period_year, a.banco AS banco_a, b.banco AS banco_b,
       count(*) AS shared_markets, count(*) / (a.size + b.size - count(*)) AS overlap_ratio
FROM footprints a JOIN footprints b USING (tipoproducto, period_year, market_id)
WHERE a.banco < b.banco GROUP BY 1, 2, 3, 4, a.size, b.size"""

_FIGURE_COLUMNS = "f.tipoproducto, f.market_id, f.banco, f.period_month, f.monto"

GROWTH = f"""{WITH_LANDED}
SELECT {_FIGURE_COLUMNS}, (f.monto - m.monto)::DOUBLE / m.monto AS month_growth,
       (f.monto - d.monto)::DOUBLE / d.monto AS ytd_growth,
       (f.monto - y.monto)::DOUBLE / y.monto AS year_growth
FROM figures f
LEFT JOIN active m ON {_series_join_condition("m", -1)}
LEFT JOIN active d ON {_series_join_condition("d", "-month(f.period_month)")}
LEFT JOIN active y ON {_series_join_condition("y", -12)}"""

DEPOSIT_RUNOFFS = f"""{WITH_LANDED}, peaks AS (
    SELECT market_id, banco, f.period_month, f.monto, max(p.monto) AS peak_monto,
           last(p.period_month ORDER BY p.monto, p.period_month) AS peak_month
    FROM active f JOIN active p USING ({_SERIES_KEY})
    WHERE tipoproducto = 'depositos'
      AND date_diff('month', p.period_month, f.period_month) BETWEEN 1 AND 6
    GROUP BY ALL
)
SELECT *, (peak_monto - monto)::DOUBLE / peak_monto AS drawdown
FROM peaks WHERE 5 * monto <= 4 * peak_monto"""

SPIKES = f"""{WITH_LANDED}
SELECT {_FIGURE_COLUMNS}, p.monto AS previous_monto, n.monto AS next_monto,
       CASE WHEN f.monto >= 5 * greatest(p.monto, n.monto) THEN 'spike'
            WHEN 5 * f.monto <= least(p.monto, n.monto) THEN 'dip' END AS direction,
       f.monto / ((p.monto + n.monto) / 2) AS factor
FROM active f JOIN active p ON {_series_join_condition("p", -1)} JOIN active n ON {_series_join_condition("n", 1)}
WHERE direction IS NOT NULL"""

MONTHLY_PANEL = f"""{WITH_LANDED}, months AS (
    SELECT {_SERIES_KEY},
           unnest(generate_series(min(period_month), max(period_month), to_months(1)))::DATE
               AS period_month
    FROM figures GROUP BY {_SERIES_KEY}
)
SELECT {_SERIES_KEY}, m.period_month, monto,
       date_diff('month', f.period_month, m.period_month)::INT AS months_stale,
       (sum(100 * monto) OVER recent)::DOUBLE / (100 * count(*) OVER recent) AS average_12m
FROM months m ASOF JOIN figures f USING ({_SERIES_KEY}, period_month)
WINDOW recent AS (PARTITION BY {_SERIES_KEY} ORDER BY m.period_month ROWS 11 PRECEDING)"""

LARGEST_RANK_CHANGES = f"""{WITH_LANDED}, ranked AS (
    SELECT *, rank() OVER (PARTITION BY {_MARKET_MONTH_KEY} ORDER BY monto DESC)::INT AS market_rank
    FROM active
), moves AS (
    SELECT f.*, p.market_rank AS previous_rank, p.market_rank - f.market_rank AS places_gained,
           CASE WHEN places_gained > 0 THEN 'up' ELSE 'down' END AS direction
    FROM ranked f JOIN ranked p ON {_series_join_condition("p", -12)} WHERE places_gained <> 0
)
SELECT tipoproducto, period_month, direction,
       row_number() OVER (PARTITION BY tipoproducto, period_month, direction
                          ORDER BY abs(places_gained) DESC, market_id, banco)::INT AS place,
       market_id, banco, previous_rank, market_rank, places_gained
FROM moves QUALIFY place <= 20"""

TIER_TRANSITIONS = f"""{WITH_LANDED}, tiers AS (
    SELECT *, CASE WHEN ranking > 10 THEN 'rest' WHEN ranking > 3 THEN 'top10'
                   WHEN ranking > 1 THEN 'top3' WHEN ranking > 0 THEN 'leader'
                   ELSE 'unranked' END AS tier
    FROM figures
), moves AS (
    SELECT f.tipoproducto, f.tier AS from_tier, coalesce(n.tier, 'absent') AS to_tier,
           count(*) AS n_moves
    FROM tiers f LEFT JOIN tiers n ON {_series_join_condition("n", 12)}
    WHERE EXISTS (FROM figures m WHERE m.tipoproducto = f.tipoproducto AND m.market_id = f.market_id
                                   AND m.period_month = f.period_month + to_months(12))
    GROUP BY ALL
)
SELECT *, n_moves / sum(n_moves) OVER (PARTITION BY tipoproducto, from_tier) AS probability
FROM moves"""
