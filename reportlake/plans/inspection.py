"""Tools for exploring the reports: SQL over temp views, previews and a wide-format export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportlake.operators.figures import SERIES_KEYS
from reportlake.plans.zones import Datasets
from reportlake.schemas import REPORT_COLUMNS
from reportlake.sources.delimited import read_delimited, write_delimited
from reportlake.sources.tables import literal_table
from reportlake.storage.lake import EXPORT, Lake

_PREVIEW_SCHEMA = "stage string, tipoproducto string, preview_no int, " + ", ".join(
    f"{name} string" for name in REPORT_COLUMNS
)
_QUARTER_ENDS = {1: 3, 2: 6, 3: 9, 4: 12}


def query_reports(
    spark: SparkSession, curated_dfs: Datasets, statement: str
) -> DataFrame:
    """Register each product's curated rows as the temp view ``tb_<product>`` and run ``statement``.

    Names are case-insensitive under Spark's default configuration.
    """
    for product, df in curated_dfs.items():
        df.createOrReplaceTempView(f"tb_{product}")
    return spark.sql(statement)


def preview_stage(
    spark: SparkSession, stage: str, product_dfs: Datasets, num_rows: int
) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows per product, numbered from 1.

    Rows are fetched eagerly with ``take``, which stops scanning files once it has enough. A
    ``limit`` inside a query plan would launch a task for every input split.
    """
    preview_rows = [
        (stage, product, preview_no, *row)
        for product, df in product_dfs.items()
        for preview_no, row in enumerate(
            df.select(*REPORT_COLUMNS).take(num_rows), start=1
        )
    ]
    return literal_table(spark, preview_rows, _PREVIEW_SCHEMA)


def wide_rankings(figures_df: DataFrame) -> DataFrame:
    """Pivot quarter-end balances and ranks into one row per series and year."""
    month = F.month("period_month")
    aggregates = {
        f"{measure}_q{quarter}": F.max(F.when(month == end_month, F.col(measure)))
        for quarter, end_month in _QUARTER_ENDS.items()
        for measure in ("monto", "ranking")
    }
    return (
        figures_df.filter(month.isin(*_QUARTER_ENDS.values()))
        .groupBy(*SERIES_KEYS, F.year("period_month").alias("period_year"))
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .select("tipoproducto", "market_id", "banco", "period_year", *aggregates)
    )


def export_wide(figures_df: DataFrame, lake: Lake) -> DataFrame:
    """Overwrite the lake's text export, partitioned by product and year, and read it back."""
    wide_df = wide_rankings(figures_df)
    path = lake.path(EXPORT, "wide_rankings")
    write_delimited(wide_df, path, partition_by=["tipoproducto", "period_year"])
    # Institution names are never null in the input, so a null read back was an empty string.
    return read_delimited(lake.spark, path, wide_df.schema).fillna({"banco": ""})
