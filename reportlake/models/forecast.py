"""Forecast balances from per-product seasonality and per-series trend.

Log growth is rounded to integer basis points. The low cardinality makes exact percentiles cheap,
and integer values make sums independent of row order.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reportlake.functions.measures import ratio
from reportlake.operators.figures import (
    SERIES_KEYS,
    filter_active,
    months_before_latest,
    value_at_month_offset,
)
from reportlake.storage.scratch import materialize

_BASIS_POINTS = 10_000
_SEASON_KEYS = ["tipoproducto", "month_of_year"]
# Winsorize growth at these per-season percentiles, since outliers are mostly unit errors.
_LOW, _HIGH = 0.02, 0.98
# Shrink each trend by adding this many zero-trend months, to avoid overfitting short histories.
_PRIOR_MONTHS = 2


def _monthly_growth(history_df: DataFrame) -> DataFrame:
    monto = F.col("monto")
    lagged_df = history_df.withColumn(
        "before", value_at_month_offset(monto, -1, SERIES_KEYS)
    )
    growth_bps = F.rint(F.log(ratio(monto, F.col("before"))) * _BASIS_POINTS).cast(
        "int"
    )
    return lagged_df.withColumns(
        {"growth": growth_bps, "month_of_year": F.month("period_month")}
    )


def forecast(figures_df: DataFrame, origin: str | None, months: int = 3) -> DataFrame:
    """Forecast ``months`` ahead for each series active at ``origin``, ignoring later data."""
    month = F.col("period_month")
    origin_date = F.lit(origin).cast("date")
    history_df = _monthly_growth(filter_active(figures_df).filter(month <= origin_date))
    percentiles = F.percentile("growth", [_LOW, 0.5, _HIGH])
    seasonality_df = history_df.groupBy(*_SEASON_KEYS).agg(
        *(
            F.round(percentiles[i]).alias(name)
            for i, name in enumerate(("low", "usual", "high"))
        )
    )
    # Safe to broadcast: at most twelve rows per product, regardless of input size.
    seasonality_df = F.broadcast(materialize(seasonality_df, "seasons"))

    growth = F.col("growth")
    winsorized = F.when(growth.isNotNull(), F.least(F.greatest(growth, "low"), "high"))
    trends_df = (
        history_df.join(seasonality_df, _SEASON_KEYS)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.max(F.when(month == origin_date, F.col("monto"))).alias("origin_monto"),
            (
                F.sum(winsorized - F.col("usual")) / (F.count(growth) + _PRIOR_MONTHS)
            ).alias("trend"),
        )
        .filter(F.col("origin_monto").isNotNull())
    )

    target_month = F.explode(
        F.array(*(F.add_months(origin_date, i) for i in range(1, months + 1)))
    )
    growth_bps = F.zeroifnull("usual") + F.zeroifnull("trend")
    cumulative_growth = (
        F.sum(growth_bps).over(Window.partitionBy(*SERIES_KEYS).orderBy(month))
        / _BASIS_POINTS
    )
    return (
        trends_df.withColumn("period_month", target_month)
        .withColumn("month_of_year", F.month(month))
        .join(seasonality_df, _SEASON_KEYS, "left")
        .withColumn("forecast", F.exp(cumulative_growth) * F.col("origin_monto"))
        .select(*SERIES_KEYS, month, "origin_monto", "forecast")
    )


def backtest(figures_df: DataFrame, months: int = 3) -> DataFrame:
    """Hold out the last ``months``, forecast them from earlier data, and join the actuals."""
    join_keys = ["tipoproducto", "market_id", "banco", "period_month"]
    balances_df = materialize(figures_df.select(*join_keys, "monto"), "balances")
    forecast_df = forecast(
        balances_df, months_before_latest(balances_df, months), months
    )
    joined_df = forecast_df.join(
        balances_df.withColumnRenamed("monto", "actual_monto"), join_keys, "left"
    )
    return joined_df.select(*join_keys, "origin_monto", "actual_monto", "forecast")
