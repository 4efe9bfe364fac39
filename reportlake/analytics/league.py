"""National and regional rankings aggregated from the local markets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reportlake.functions.measures import percent, total
from reportlake.operators.figures import filter_active
from reportlake.operators.grouping import attach, top_per_group
from reportlake.operators.ordered import with_rank
from reportlake.storage.scratch import materialize

_RANKING_KEY = ("tipoproducto", "period_month")


def _aggregate_national_totals(figures: DataFrame) -> DataFrame:
    return (
        filter_active(figures)
        .groupBy(*_RANKING_KEY, "banco")
        .agg(total("monto").alias("total_monto"), F.count("*").alias("n_markets"))
    )


def rank_nationally(figures: DataFrame) -> DataFrame:
    """Compute each institution's national balance, share and rank per product and month."""
    totals = materialize(_aggregate_national_totals(figures), "league")
    # Only one row per product and month, so this is small enough to broadcast.
    system_totals = totals.groupBy(*_RANKING_KEY).agg(
        F.sum("total_monto").alias("system_monto")
    )
    ranked = with_rank(totals, _RANKING_KEY, "total_monto", "national_rank")
    share = percent(F.col("total_monto"), F.col("system_monto"))
    return attach(ranked, F.broadcast(system_totals), _RANKING_KEY).select(
        *_RANKING_KEY,
        "banco",
        "total_monto",
        "n_markets",
        share.alias("share_pct"),
        "national_rank"
    )


def rank_pro_forma(figures: DataFrame, final_names: DataFrame) -> DataFrame:
    """Compute the national ranking with institutions consolidated under their final names."""
    name_mapping = final_names.select("banco", "final_banco")
    consolidated = (
        _aggregate_national_totals(figures)
        .join(name_mapping, "banco", "left")
        .groupBy(*_RANKING_KEY, F.coalesce("final_banco", "banco").alias("final_banco"))
        .agg(total("total_monto").alias("total_monto"), F.count("*").alias("n_names"))
    )
    return with_rank(
        materialize(consolidated, "league"),
        _RANKING_KEY,
        "total_monto",
        "national_rank",
    )


def with_region(figures: DataFrame, markets: DataFrame) -> DataFrame:
    """Add each figure's ``region_name``, null if its market or the market's region is unknown."""
    return figures.join(markets.select("market_id", "region_name"), "market_id", "left")


def get_regional_leaders(
    figures: DataFrame, markets: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top ``count`` institutions by balance per product, month and region.

    Each row includes the gap to the regional leader's balance.
    """
    region_keys = [*_RANKING_KEY, "region_name"]
    totals = (
        with_region(filter_active(figures), markets)
        .groupBy(*region_keys, "banco")
        .agg(total("monto").alias("total_monto"))
    )
    leaders = top_per_group(
        totals, region_keys, [F.desc("total_monto"), "banco"], count
    )
    gap = F.max("total_monto").over(Window.partitionBy(*region_keys)) - F.col(
        "total_monto"
    )
    return leaders.select(
        *region_keys, "place", "banco", "total_monto", gap.alias("gap_to_leader")
    )
