"""Time series analysis of monthly balances per institution and market."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportlake.functions.measures import ratio
from reportlake.functions.periods import month_number
from reportlake.operators.figures import (
    SERIES_KEYS,
    filter_active,
    value_at_month_offset,
    month_window,
)

_FIGURE_COLUMNS = ("tipoproducto", "market_id", "banco", "period_month", "monto")


def growth(figures: DataFrame) -> DataFrame:
    """Compute month-over-month, year-to-date and year-over-year growth for each balance.

    A growth rate is null if its exact baseline month has no positive balance; gaps are not filled.
    """
    balance = F.col("monto")
    # The preceding 12 months always contain exactly one December, that of the previous year.
    trailing_window = month_window(SERIES_KEYS).rangeBetween(-12, -1)
    baselines = {
        "month_growth": value_at_month_offset(balance, -1, SERIES_KEYS),
        "ytd_growth": F.max(F.when(F.month("period_month") == 12, balance)).over(
            trailing_window
        ),
        "year_growth": value_at_month_offset(balance, -12, SERIES_KEYS),
    }
    growth_rates = [
        ratio(balance - F.col(name), F.col(name)).alias(name) for name in baselines
    ]
    return figures.withColumns(baselines).select(*_FIGURE_COLUMNS, *growth_rates)


def detect_runoffs(
    figures: DataFrame, min_drawdown: Decimal = Decimal("0.2"), lookback_months: int = 6
) -> DataFrame:
    """Return positive balances that are at least ``min_drawdown`` below their trailing peak.

    The peak is taken over the preceding ``lookback_months`` months.
    """
    peak_candidate = F.struct(
        F.col("monto").alias("peak_monto"), F.col("period_month").alias("peak_month")
    )
    peak = F.max(peak_candidate).over(
        month_window(SERIES_KEYS).rangeBetween(-lookback_months, -1)
    )
    balance = F.col("monto")
    peak_balance = F.col("peak.peak_monto")
    return (
        filter_active(figures)
        .withColumn("peak", peak)
        .filter(balance <= peak_balance * (1 - min_drawdown))
        .select(
            *_FIGURE_COLUMNS,
            "peak.*",
            ratio(peak_balance - balance, peak_balance).alias("drawdown"),
        )
    )


def detect_spikes(figures: DataFrame, min_factor: int = 5) -> DataFrame:
    """Return balances at least ``min_factor`` times above or below both adjacent months.

    These outliers are likely to be unit errors.
    """
    balance = F.col("monto")
    previous_balance = F.col("previous_monto")
    next_balance = F.col("next_monto")
    with_adjacent_months = filter_active(figures).select(
        *_FIGURE_COLUMNS,
        value_at_month_offset(balance, -1, SERIES_KEYS).alias("previous_monto"),
        value_at_month_offset(balance, 1, SERIES_KEYS).alias("next_monto"),
    )
    is_spike = (balance >= previous_balance * min_factor) & (
        balance >= next_balance * min_factor
    )
    is_dip = (balance * min_factor <= previous_balance) & (
        balance * min_factor <= next_balance
    )
    return with_adjacent_months.filter(is_spike | is_dip).withColumns(
        {
            "direction": F.when(is_spike, "spike").otherwise("dip"),
            "factor": ratio(balance * 2, previous_balance + next_balance),
        }
    )


def build_monthly_panel(figures: DataFrame) -> DataFrame:
    """Expand each series to one row per month and add a 12-month rolling average.

    Missing months between a series' first and last figure are forward-filled, and ``months_stale``
    is the number of months since the last reported balance.
    """
    month_index = month_number("period_month")
    series_window = month_window(SERIES_KEYS)
    months_until_next = F.coalesce(
        F.lead(month_index).over(series_window) - month_index, F.lit(1)
    )
    filled = (
        figures.select(*_FIGURE_COLUMNS, months_until_next.alias("lasts_for"))
        .withColumn(
            "months_stale", F.explode(F.sequence(F.lit(0), F.col("lasts_for") - 1))
        )
        .withColumn("period_month", F.add_months("period_month", F.col("months_stale")))
    )
    # Summing integer cents is exact and much faster than summing high-precision decimals.
    cents = (F.col("monto") * 100).cast("long")
    rolling_window = series_window.rowsBetween(-11, 0)
    rolling_average = F.sum(cents).over(rolling_window) / (
        F.count("*").over(rolling_window) * 100
    )
    return filled.select(
        *_FIGURE_COLUMNS, "months_stale", rolling_average.alias("average_12m")
    )
