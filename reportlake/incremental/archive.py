"""Archive of landed rows, with a retention policy that removes superseded versions."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reportlake.functions.periods import local_time, period_month
from reportlake.operators.figures import (
    FIGURE_KEYS,
    RECENCY_COLUMNS,
    repartition_versions,
)
from reportlake.operators.grouping import with_group_aggregates
from reportlake.operators.skew import apply_by_group_size, task_count
from reportlake.sources.tables import TABLE_SCHEMAS
from reportlake.storage.batch_tables import BATCH_COLUMN, MergeTable


def archive_table(spark: SparkSession, path: str) -> MergeTable:
    """Return the archive table, which deduplicates the landed rows appended for both products."""
    schema = StructType.fromDDL(f"tipoproducto string, {TABLE_SCHEMAS['colocaciones']}")
    return MergeTable(spark, path, schema, lambda df: df.drop(BATCH_COLUMN).distinct())


def apply_retention(landed: DataFrame, horizon: datetime.datetime) -> DataFrame:
    """Deduplicate rows and drop versions that were superseded before ``horizon``.

    Point-in-time results from the horizon onward are unchanged. Rows without a name or a valid
    period date are unversioned and always retained.
    """
    df = landed.withColumn("period_month", period_month(F.col("periodo")))
    is_versioned = F.col("banco").isNotNull() & F.col("period_month").isNotNull()
    recency = F.struct(*RECENCY_COLUMNS)
    latest_at_horizon = {
        "known": F.max(F.when(F.col("received_at") < local_time(horizon), recency))
    }
    is_retained = ~is_versioned | F.col("known").isNull() | (recency >= F.col("known"))

    def prune_versions(versions: DataFrame, large: bool) -> DataFrame:
        # Duplicates share a figure key, so deduplication reuses this shuffle.
        versions = (
            versions if large else repartition_versions(versions, task_count(landed))
        )
        annotated = with_group_aggregates(
            versions.distinct(), FIGURE_KEYS, latest_at_horizon, large_groups=large
        )
        return annotated.filter(is_retained).select(*landed.columns)

    return apply_by_group_size(df, FIGURE_KEYS, prune_versions)


def compact_archive(table: MergeTable, horizon: datetime.datetime) -> None:
    """Apply retention and compact the archive's batches into files of bounded size."""
    table.rewrite(lambda df: apply_retention(df.drop(BATCH_COLUMN), horizon))
