"""Local market structure reports: concentration, mergers, turnover and leadership."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reportlake.functions.measures import percent, ratio, total
from reportlake.functions.periods import month_number
from reportlake.operators.figures import (
    MARKET_KEYS,
    MARKET_MONTH_KEYS,
    SERIES_KEYS,
    filter_active,
    value_at_month_offset,
)
from reportlake.operators.grouping import attach, first_per_group, top_per_group
from reportlake.storage.scratch import materialize


def _market_aggregates() -> list[Column]:
    """Build the count, total and Herfindahl index (HHI, 0 to 10,000) aggregates for a market."""
    # Integer cents keep both sums exact, so the index doesn't depend on row order.
    cents = (F.col("monto") * 100).cast("decimal(10,0)")
    sum_of_squares = F.sum(cents * cents)
    total_cents = F.sum(cents).cast("double")
    return [
        F.count("*").alias("n_institutions"),
        total("monto").alias("total_monto"),
        (ratio(sum_of_squares, total_cents * total_cents) * 10_000).alias("hhi"),
    ]


def concentration(figures: DataFrame, large_markets: bool = True) -> DataFrame:
    """Compute the HHI and the top-1 and top-3 shares per product, market and month.

    Pass ``large_markets=False`` when markets are known to be small, to rank all rows in one pass.
    """
    group_keys = ["tipoproducto", "market_id", "period_month"]
    balances = filter_active(figures)
    top_n_sums = [
        F.sum(F.when(F.col("place") <= n, F.col("monto"))).alias(f"top{n}")
        for n in (1, 3)
    ]
    if large_markets:
        top_balances = top_per_group(balances, MARKET_MONTH_KEYS, [F.desc("monto")], 3)
        market_stats = balances.groupBy(*group_keys).agg(*_market_aggregates())
        metrics = market_stats.join(
            top_balances.groupBy(*group_keys).agg(*top_n_sums), group_keys
        )
    else:
        row_number = F.row_number().over(
            Window.partitionBy(*MARKET_MONTH_KEYS).orderBy(F.desc("monto"))
        )
        metrics = (
            balances.withColumn("place", row_number)
            .groupBy(*group_keys)
            .agg(*_market_aggregates(), *top_n_sums)
        )
    shares = {
        f"{name}_share": percent(F.col(name), F.col("total_monto"))
        for name in ("top1", "top3")
    }
    return metrics.withColumns(shares).drop("top1", "top3")


def _key_mergers_by_smaller_party(balances: DataFrame, changes: DataFrame) -> DataFrame:
    """Key dated mergers by the party in fewer markets (``banco``); ``other`` is the counterparty.

    Joining on the smaller party first avoids fanning out to one row per market and merger for a
    bank that operates in every market and is involved in many mergers.
    """
    mergers = changes.filter(
        (F.col("kind") == "merger") & (F.col("banco") != F.col("sucesor"))
    )
    parties = mergers.select(
        "change_id",
        F.col("banco").alias("target"),
        F.add_months(F.trunc("effective_on", "month"), -1).alias("period_month"),
        F.explode(F.array("banco", "sucesor")).alias("banco"),
    )
    market_counts = balances.groupBy("banco", "period_month").count()
    sort_key = F.struct("count", "banco")
    return (
        parties.join(market_counts, ["banco", "period_month"])
        .groupBy("change_id", "target", "period_month")
        .agg(
            F.min_by("banco", sort_key).alias("banco"),
            F.max_by("banco", sort_key).alias("other"),
        )
        .filter(F.col("banco") != F.col("other"))
    )


def compute_merger_effects(figures: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute each merger's HHI increase in the markets where both parties operated."""
    balances = materialize(
        filter_active(figures).select(*MARKET_MONTH_KEYS, "banco", "monto"), "balances"
    )
    market_stats = balances.groupBy(*MARKET_MONTH_KEYS).agg(*_market_aggregates())
    counterparty_balances = balances.withColumnsRenamed(
        {"banco": "other", "monto": "other_monto"}
    )
    overlaps = (
        _key_mergers_by_smaller_party(balances, changes)
        .join(balances, ["banco", "period_month"])
        .join(counterparty_balances, [*MARKET_MONTH_KEYS, "other"])
    )
    party_share, counterparty_share = (
        percent(F.col(name), F.col("total_monto")) for name in ("monto", "other_monto")
    )
    is_target = F.col("banco") == F.col("target")
    return attach(overlaps, market_stats, MARKET_MONTH_KEYS).select(
        "change_id",
        "tipoproducto",
        "market_id",
        F.when(is_target, party_share)
        .otherwise(counterparty_share)
        .alias("target_share"),
        F.when(is_target, counterparty_share)
        .otherwise(party_share)
        .alias("buyer_share"),
        F.col("hhi").alias("hhi_before"),
        (2 * party_share * counterparty_share).alias("hhi_increase"),
    )


def compute_turnover(figures: DataFrame) -> DataFrame:
    """Break down each market's month-over-month change into entries, exits and incumbents.

    Institutions that exited may have no row in the current month, so exits are derived as the
    previous month's active institutions minus the remaining incumbents.
    """
    current_balance = F.when(F.col("monto") > 0, F.col("monto"))
    previous_balance = F.col("before")
    is_entrant = current_balance.isNotNull() & previous_balance.isNull()
    is_incumbent = current_balance.isNotNull() & previous_balance.isNotNull()
    monthly_stats = (
        figures.withColumn(
            "before", value_at_month_offset(current_balance, -1, SERIES_KEYS)
        )
        .groupBy(*MARKET_MONTH_KEYS)
        .agg(
            F.struct(
                F.count(current_balance).alias("n"),
                total(current_balance).alias("monto"),
            ).alias("active"),
            F.count_if(is_entrant).alias("n_entered"),
            total(F.when(is_entrant, current_balance)).alias("entered_monto"),
            F.count_if(is_incumbent).alias("n_stayed"),
            total(F.when(is_incumbent, current_balance)).alias("stayed_now"),
            total(F.when(is_incumbent, previous_balance)).alias("stayed_before"),
        )
        .withColumn(
            "was_active", value_at_month_offset(F.col("active"), -1, MARKET_KEYS)
        )
    )
    exited_balance = F.col("was_active.monto") - F.col("stayed_before")
    return monthly_stats.filter(F.col("was_active").isNotNull()).select(
        "tipoproducto",
        "market_id",
        "period_month",
        "n_entered",
        "entered_monto",
        (F.col("was_active.n") - F.col("n_stayed")).alias("n_left"),
        exited_balance.cast("decimal(20,2)").alias("left_monto"),
        "n_stayed",
        (F.col("stayed_now") - F.col("stayed_before")).alias("stayed_change"),
    )


def find_leadership_streaks(figures: DataFrame) -> DataFrame:
    """Find runs of consecutive months in which one institution had a market's largest balance."""
    leaders = first_per_group(
        filter_active(figures), MARKET_MONTH_KEYS, [F.desc("monto"), "banco"]
    )
    # Gaps and islands: month number minus row number is constant within a run and identifies it.
    row_number = F.row_number().over(
        Window.partitionBy(*SERIES_KEYS).orderBy("period_month")
    )
    return (
        leaders.withColumn("run", month_number("period_month") - row_number)
        .groupBy(*SERIES_KEYS, "run")
        .agg(
            F.min("period_month").alias("first_month"),
            F.max("period_month").alias("last_month"),
            F.count("*").alias("n_months"),
        )
        .select(
            "tipoproducto",
            "market_id",
            "first_month",
            "last_month",
            "banco",
            "n_months",
        )
    )
