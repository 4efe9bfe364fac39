"""Queries that resolve names, successors and period labels from a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from reportlake.identity import names, periods, successors
from reportlake.sources.tables import read_landed, read_table


def institution_type_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Find duplicate names in the institution dimension and the join fan-out they would cause."""
    return names.find_type_conflicts(read_landed(spark, tables))


def institution_name_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Pick a canonical spelling for names that differ only in case, accents, spacing or marks."""
    return names.find_name_variants(read_landed(spark, tables))


def cluster_institution_names(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster institution names that are linked by single-character typos."""
    return names.cluster_names(read_landed(spark, tables))


def resolve_successors(spark: SparkSession, tables: str) -> DataFrame:
    """Resolve each renamed, merged or closed institution to its final name."""
    return successors.resolve_final_names(
        read_table(spark, tables, "institution_changes")
    )


def period_calendar(spark: SparkSession, tables: str) -> DataFrame:
    """Return the date, month, quarter, year and sort order of each period label."""
    return periods.build_label_calendar(read_landed(spark, tables))
