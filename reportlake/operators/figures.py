"""Select the latest reported figure for each institution, market, product and month.

Reports overlap by a month and can be corrected or resent, so the same balance is ingested many
times. All analysis starts from figures deduplicated to their latest version.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reportlake.functions.periods import month_number, period_month
from reportlake.operators.grouping import first_per_group
from reportlake.operators.skew import has_large_group
from reportlake.operators.star import typed_rows

# Keys start with the market because Spark sorts fastest on a high-cardinality first column.
MARKET_KEYS = ("market_id", "tipoproducto")
MARKET_MONTH_KEYS = ("market_id", "period_month", "tipoproducto")
SERIES_KEYS = ("market_id", "banco", "tipoproducto")
FIGURE_KEYS = (*MARKET_MONTH_KEYS, "banco")

RECENCY_COLUMNS = ("received_at", "report_id", "row_no")


def _with_month(landed_df: DataFrame) -> DataFrame:
    dated_df = landed_df.withColumn("period_month", period_month(F.col("periodo")))
    return dated_df.filter(F.col("period_month").isNotNull())


def dated_rows(landed_df: DataFrame) -> DataFrame:
    """Return typed rows with ``period_month``, dropping rows whose period label is not a date."""
    return typed_rows(_with_month(landed_df))


def figure_versions(landed_df: DataFrame) -> DataFrame:
    """Return all versions of every figure: the dated rows with a non-null institution."""
    return dated_rows(landed_df).filter(F.col("banco").isNotNull())


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return the entire latest row for each figure, even if its measures could not be parsed."""
    return first_per_group(
        versions, FIGURE_KEYS, [F.desc(column) for column in RECENCY_COLUMNS]
    )


def repartition_versions(rows: DataFrame, n_partitions: int) -> DataFrame:
    """Repartition by market, which compresses best, or by figure key if any market is large."""
    return rows.repartition(
        n_partitions,
        *(FIGURE_KEYS if has_large_group(rows, MARKET_KEYS) else MARKET_KEYS)
    )


def get_latest_figures(
    landed_df: DataFrame, large_markets: bool | None = None
) -> DataFrame:
    """Return each figure's latest version, dropping figures whose latest balance is unparseable.

    If no market is large, rows are repartitioned by market once, so downstream grouping by market
    or series needs no further shuffle. Otherwise each step shuffles on its own finer-grained key.
    If ``large_markets`` is None, skew is detected from a sample of the market ids.
    """
    if large_markets is None:
        large_markets = has_large_group(landed_df, MARKET_KEYS)
    rows = _with_month(landed_df).filter(F.col("banco").isNotNull())
    if not large_markets:
        rows = rows.repartition(*MARKET_KEYS)
    return latest_versions(typed_rows(rows)).filter(F.col("monto").isNotNull())


def filter_active(figures: DataFrame) -> DataFrame:
    """Return the figures with a positive balance."""
    return figures.filter(F.col("monto") > 0)


def months_before_latest(figures: DataFrame, months: int) -> str | None:
    """Return the ISO date ``months`` before the latest month, or None if there are no figures."""
    return figures.agg(
        F.add_months(F.max("period_month"), -months).cast("string")
    ).first()[0]


def month_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window ordered by calendar month, so that range frames are measured in months.

    With one row per key and month, partition size is bounded by the number of months regardless
    of data volume.
    """
    return Window.partitionBy(*keys).orderBy(month_number("period_month"))


def value_at_month_offset(value: Column, offset: int, keys: Sequence[str]) -> Column:
    """Return the value ``offset`` calendar months later (earlier if negative); null if absent."""
    return F.first(value).over(month_window(keys).rangeBetween(offset, offset))
