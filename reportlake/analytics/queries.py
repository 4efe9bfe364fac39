"""Entry points that run the analytics reports on a directory of input tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reportlake.analytics import (
    estimates,
    league,
    markets,
    peers,
    ranks,
    totals,
    trends,
)
from reportlake.identity.successors import resolve_final_names
from reportlake.operators.figures import MARKET_KEYS, get_latest_figures
from reportlake.operators.required import complete_rows
from reportlake.operators.skew import has_large_group
from reportlake.operators.star import ranking_fact, replace_markers
from reportlake.schemas import DEPOSITS
from reportlake.sources.tables import read_landed, read_table


def _figures(spark: SparkSession, tables: str) -> DataFrame:
    return get_latest_figures(read_landed(spark, tables))


def _run_market_report(report: Callable, spark: SparkSession, tables: str) -> DataFrame:
    """Run a report that ranks within markets, setting ``large_markets`` if any market is large."""
    landed = read_landed(spark, tables)
    has_large_market = has_large_group(landed, MARKET_KEYS)
    return report(
        get_latest_figures(landed, has_large_market), large_markets=has_large_market
    )


def star_totals_by_type(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate the balances of publishable fact rows by institution type, period and product."""
    landed = read_landed(spark, tables)
    return totals.aggregate_by_type(
        complete_rows(ranking_fact(replace_markers(landed))), landed
    )


def balance_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate the latest balances by region and type, with subtotals and a system-wide total."""
    market_dim = read_table(spark, tables, "markets")
    return totals.aggregate_by_region_and_type(_figures(spark, tables), market_dim)


def loan_to_deposit_ratio(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each institution's monthly loan-to-deposit ratio and funding gap."""
    return totals.compare_loans_to_deposits(_figures(spark, tables))


def national_league_table(spark: SparkSession, tables: str) -> DataFrame:
    """Rank institutions across all markets for each product and month."""
    return league.rank_nationally(_figures(spark, tables))


def pro_forma_league_table(spark: SparkSession, tables: str) -> DataFrame:
    """Restate the national ranking with all renames and mergers applied retroactively."""
    final_names = resolve_final_names(read_table(spark, tables, "institution_changes"))
    return league.rank_pro_forma(_figures(spark, tables), final_names)


def top_institutions_by_region(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten largest institutions per region, product and month."""
    return league.get_regional_leaders(
        _figures(spark, tables), read_table(spark, tables, "markets")
    )


def market_concentration(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each market's Herfindahl index (HHI) and its top-1 and top-3 shares."""
    return _run_market_report(markets.concentration, spark, tables)


def merger_concentration_effect(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each merger's HHI increase in the markets where both parties operated."""
    changes = read_table(spark, tables, "institution_changes")
    return markets.compute_merger_effects(_figures(spark, tables), changes)


def entries_and_exits(spark: SparkSession, tables: str) -> DataFrame:
    """Break down each market's month-over-month change into entries, exits and incumbents."""
    return markets.compute_turnover(_figures(spark, tables))


def leader_streaks(spark: SparkSession, tables: str) -> DataFrame:
    """Return each market's leadership streaks with their first and last months."""
    return markets.find_leadership_streaks(_figures(spark, tables))


def peer_benchmarks(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark each balance against institutions of the same type."""
    return peers.compute_peer_benchmarks(_figures(spark, tables))


def leading_rivals(spark: SparkSession, tables: str) -> DataFrame:
    """Return each institution's top competitor per market and competitor count across markets."""
    return peers.find_top_competitors(_figures(spark, tables))


def competitor_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Find pairs of institutions that share markets and measure their overlap."""
    return peers.compute_competitor_overlap(_figures(spark, tables))


def balance_growth(spark: SparkSession, tables: str) -> DataFrame:
    """Compute month-over-month, year-to-date and year-over-year growth for each balance."""
    return trends.growth(_figures(spark, tables))


def deposit_runoff_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Return deposit balances that are at least 20% below their six-month peak."""
    deposits = read_landed(spark, tables, [DEPOSITS])
    return trends.detect_runoffs(get_latest_figures(deposits)).drop("tipoproducto")


def balance_spikes(spark: SparkSession, tables: str) -> DataFrame:
    """Detect one-month spikes and dips that are likely to be data errors."""
    return trends.detect_spikes(_figures(spark, tables))


def monthly_balance_panel(spark: SparkSession, tables: str) -> DataFrame:
    """Build forward-filled monthly balance series with a 12-month rolling average."""
    return trends.build_monthly_panel(_figures(spark, tables))


def rank_movers(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 20 largest year-over-year rank changes per product, month and direction."""
    return _run_market_report(ranks.biggest_moves, spark, tables)


def rank_transitions(spark: SparkSession, tables: str) -> DataFrame:
    """Compute year-over-year transition probabilities between rank tiers."""
    return ranks.compute_tier_transitions(_figures(spark, tables))


def approx_institution_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate distinct reporting institutions per product and period, per product, and overall."""
    return estimates.estimate_institution_counts(read_landed(spark, tables))


def approx_balance_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate balance quantiles per product and institution type."""
    return estimates.estimate_balance_quantiles(read_landed(spark, tables))
