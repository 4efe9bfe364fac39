"""Year-over-year changes in institutions' market ranks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reportlake.operators.figures import (
    MARKET_KEYS,
    MARKET_MONTH_KEYS,
    SERIES_KEYS,
    filter_active,
    value_at_month_offset,
)
from reportlake.operators.grouping import top_per_group
from reportlake.operators.ordered import with_rank
from reportlake.storage.scratch import materialize


def biggest_moves(
    figures: DataFrame, count: int = 20, large_markets: bool = True
) -> DataFrame:
    """Return the ``count`` largest year-over-year rank changes per product, month and direction.

    Institutions are ranked by balance. Pass ``large_markets=False`` when markets are known to be
    small, to rank each with a single window.
    """
    balances = filter_active(figures).select(*MARKET_MONTH_KEYS, "banco", "monto")
    if large_markets:
        balances = materialize(balances, "balances")
    ranked = with_rank(
        balances, MARKET_MONTH_KEYS, "monto", "rank", large_groups=large_markets
    )
    rank = F.col("rank").cast("int")
    places_gained = F.col("places_gained")
    rank_changes = (
        ranked.withColumns(
            {
                "market_rank": rank,
                "previous_rank": value_at_month_offset(rank, -12, SERIES_KEYS),
            }
        )
        .withColumn("places_gained", F.col("previous_rank") - F.col("market_rank"))
        .filter(places_gained != 0)
        .withColumn("direction", F.when(places_gained > 0, "up").otherwise("down"))
    )
    group_keys = ["tipoproducto", "period_month", "direction"]
    return top_per_group(
        rank_changes, group_keys, [-F.abs(places_gained), "market_id", "banco"], count
    ).select(
        *group_keys,
        "place",
        "market_id",
        "banco",
        "previous_rank",
        "market_rank",
        "places_gained"
    )


def compute_tier_transitions(figures: DataFrame) -> DataFrame:
    """Compute year-over-year transition counts and probabilities between reported rank tiers.

    An institution with no figure a year later transitions to ``absent``. A figure is included only
    if its market reported a year later, so a missing report is not counted as an exit.
    """
    ranking = F.col("ranking")
    tier = (
        F.when(ranking.isNull() | (ranking <= 0), "unranked")
        .when(ranking <= 1, "leader")
        .when(ranking <= 3, "top3")
        .when(ranking <= 10, "top10")
        .otherwise("rest")
    )
    next_year_tier = F.coalesce(
        value_at_month_offset(tier, 12, SERIES_KEYS), F.lit("absent")
    )
    transitions = (
        figures.withColumns({"from_tier": tier, "to_tier": next_year_tier})
        .groupBy(*MARKET_MONTH_KEYS, "from_tier", "to_tier")
        .count()
        .withColumn(
            "reported_later", value_at_month_offset(F.lit(True), 12, MARKET_KEYS)
        )
        .filter("reported_later")
        .groupBy("tipoproducto", "from_tier", "to_tier")
        .agg(F.sum("count").alias("n_moves"))
    )
    from_tier_total = F.sum("n_moves").over(
        Window.partitionBy("tipoproducto", "from_tier")
    )
    return transitions.withColumn("probability", F.col("n_moves") / from_tier_total)
