"""Current-state tables that merge in corrections and late-arriving reports.

The tables are merge-on-read: a merge writes only its own batch, and versions are resolved on read
and during compaction. Recency comes from the rows themselves, so batches can arrive out of order or
be replayed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reportlake.operators.figures import (
    MARKET_MONTH_KEYS,
    dated_rows,
    figure_versions,
    latest_versions,
)
from reportlake.operators.grouping import with_group_aggregates
from reportlake.operators.skew import apply_by_group_size
from reportlake.storage.batch_tables import BATCH_COLUMN, MergeTable

_RANKINGS_SCHEMA = (
    "tipoproducto string, market_id bigint, banco string, period_month date, monto decimal(10,2), "
    "participacion decimal(10,4), ranking decimal(10,2), tipo_entidad string, report_id bigint, "
    "received_at timestamp_ntz, row_no int"
)


def figures_table(
    spark: SparkSession, path: str, partition_by: str | None = None
) -> MergeTable:
    """Return a table of the latest version of each figure, for :func:`upsert_figures`."""
    return MergeTable(
        spark, path, StructType.fromDDL(_RANKINGS_SCHEMA), latest_versions, partition_by
    )


def upsert_figures(table: MergeTable, landed: DataFrame) -> None:
    """Insert new figures and update superseded ones."""
    table.merge(figure_versions(landed))


def _filter_to_latest_report(rows: DataFrame, large: bool) -> DataFrame:
    aggregates = {"newest": F.max_by("report_id", F.struct("received_at", "report_id"))}
    annotated = with_group_aggregates(
        rows, MARKET_MONTH_KEYS, aggregates, large_groups=large
    )
    return (
        annotated.filter(F.col("report_id") == F.col("newest"))
        .drop("newest")
        .distinct()
    )


def _get_latest_report_rows(rows: DataFrame) -> DataFrame:
    return apply_by_group_size(
        rows.drop(BATCH_COLUMN), MARKET_MONTH_KEYS, _filter_to_latest_report
    )


def slices_table(spark: SparkSession, path: str) -> MergeTable:
    """Return a table of the latest report per product, market and month.

    Update it with :func:`replace_slices`.
    """
    return MergeTable(
        spark, path, StructType.fromDDL(_RANKINGS_SCHEMA), _get_latest_report_rows
    )


def replace_slices(table: MergeTable, reports: DataFrame) -> None:
    """Replace all rows for each product, market and month with those of its latest report.

    Unlike an upsert, this removes institutions that a correction no longer lists. The batch must
    contain complete reports.
    """
    table.merge(dated_rows(reports))
