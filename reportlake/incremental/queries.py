"""Incremental load and history queries over a folder of input tables.

Each load starts with an empty table in scratch storage and processes the entire backlog.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportlake.incremental import archive, batches, current, history
from reportlake.incremental.star import IncrementalStarSchema
from reportlake.schemas import FACT, FACT_COLUMNS
from reportlake.sources.tables import read_landed
from reportlake.storage.batch_tables import BATCH_COLUMN
from reportlake.storage.lake import FUNCTIONAL, Lake
from reportlake.storage.scratch import new_scratch_path

LAST_PUBLICATION = datetime.datetime(2024, 1, 1)


def incremental_star_load(spark: SparkSession, tables: str) -> DataFrame:
    """Load the star schema by arrival year and return each fact row with its load year."""
    star = IncrementalStarSchema(spark, new_scratch_path(spark, "star"))
    star.load(batches.split_by_arrival_year(read_landed(spark, tables)))
    return star.read(FACT).select(
        *FACT_COLUMNS, F.col(BATCH_COLUMN).cast("int").alias("load_year")
    )


def upsert_current_rankings(
    spark: SparkSession, tables: str, n_batches: int = 3
) -> DataFrame:
    """Upsert reports in batches and return the latest row for each figure."""
    table = current.figures_table(spark, new_scratch_path(spark, "rankings"))
    for batch in batches.split_by_arrival(read_landed(spark, tables), n_batches):
        current.upsert_figures(table, batch)
    return table.read().drop("row_no")


def replace_restated_periods(
    spark: SparkSession, tables: str, n_batches: int = 3
) -> DataFrame:
    """Load reports in batches and return the latest report's rows per product, market and month."""
    table = current.slices_table(spark, new_scratch_path(spark, "rankings"))
    for batch in batches.split_by_report(read_landed(spark, tables), n_batches):
        current.replace_slices(table, batch)
    id_columns = [
        "tipoproducto",
        "report_id",
        "row_no",
        "market_id",
        "period_month",
        "banco",
    ]
    return table.read().select(
        *id_columns, "monto", "participacion", "ranking", "tipo_entidad"
    )


def compact_report_history(
    spark: SparkSession,
    tables: str,
    horizon: datetime.datetime = LAST_PUBLICATION,
    n_batches: int = 3,
) -> DataFrame:
    """Archive and compact landed rows, dropping versions superseded before ``horizon``."""
    table = archive.archive_table(spark, new_scratch_path(spark, "archive"))
    for batch_id, batch in enumerate(
        batches.split_by_arrival(read_landed(spark, tables), n_batches)
    ):
        table.append(batch_id, batch, rebalance=False)
    archive.compact_archive(table, horizon)
    return table.read()


def restatement_history(spark: SparkSession, tables: str) -> DataFrame:
    """Write and return the version history of each balance."""
    versions = history.build_balance_versions(read_landed(spark, tables))
    return Lake.scratch(spark).write(FUNCTIONAL, "balance_history", versions)


def institution_type_history(spark: SparkSession, tables: str) -> DataFrame:
    """Write and return each name's entity types with their validity intervals."""
    intervals = history.build_type_history(read_landed(spark, tables))
    return Lake.scratch(spark).write(FUNCTIONAL, "institution_history", intervals)


def publication_change_set(
    spark: SparkSession, tables: str, cut_off: datetime.datetime = LAST_PUBLICATION
) -> DataFrame:
    """Return the differences between the current figures and the snapshot as of ``cut_off``."""
    return history.get_changes_since(read_landed(spark, tables), cut_off)
