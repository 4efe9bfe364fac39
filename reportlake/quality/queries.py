"""Entry points that run the data quality checks on a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from reportlake.plans.extraction import inspect_workbooks, workbook_statuses
from reportlake.quality import (
    deliveries,
    lines,
    measures,
    printed,
    repairs,
    sampling,
    sheets,
)
from reportlake.sources.tables import read_landed, read_table
from reportlake.storage.lake import QUARANTINE, Lake


def validate_workbooks(spark: SparkSession, tables: str) -> DataFrame:
    """Report whether each delivered workbook can be extracted, and the reason if it cannot."""
    inspected_df = inspect_workbooks(read_table(spark, tables, "workbook_files"))
    return workbook_statuses(inspected_df).drop("problem")


def detect_layout_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Flag sheets whose sections have moved, which breaks position-based extraction."""
    return sheets.measure_layout_drift(read_table(spark, tables, "sheet_rows"))


def extraction_disagreements(spark: SparkSession, tables: str) -> DataFrame:
    """Return long-format rows that differ between position-based and title-based extraction."""
    return sheets.find_extraction_differences(read_table(spark, tables, "sheet_rows"))


def reconcile_section_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each total reported in a sheet with the sum of the rows it covers."""
    return sheets.section_totals(read_table(spark, tables, "sheet_rows"))


def quarantine_malformed_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine and return delivered lines that are not valid six-field records."""
    malformed_df = lines.find_malformed_lines(
        read_table(spark, tables, "workload_lines")
    )
    return Lake.scratch(spark).write(QUARANTINE, "malformed_lines", malformed_df)


def profile_measures(spark: SparkSession, tables: str) -> DataFrame:
    """Count landed measures that are null, placeholders, numeric, overflowing or unparseable."""
    return measures.measure_profile(read_landed(spark, tables))


def quarantine_cast_losses(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine and return each measure lost or altered by casting, with its report and row."""
    losses_df = measures.find_cast_losses(read_landed(spark, tables))
    return Lake.scratch(spark).write(QUARANTINE, "cast_losses", losses_df)


def repair_measures(spark: SparkSession, tables: str) -> DataFrame:
    """Store and return rows that fail casting, repaired where only the number format is wrong."""
    return repairs.repair_measures(read_landed(spark, tables), Lake.scratch(spark))


def star_orphans(spark: SparkSession, tables: str) -> DataFrame:
    """Return published fact rows with no match in the published institution dimension."""
    return measures.find_orphaned_fact_rows(read_landed(spark, tables))


def reconcile_zone_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Where rows and amounts go between landing and the warehouse, per product and period."""
    return measures.zone_counts(read_landed(spark, tables))


def audit_reported_shares(spark: SparkSession, tables: str) -> DataFrame:
    """Return reported market shares that are inconsistent with the report's own balances."""
    return printed.find_share_mismatches(read_landed(spark, tables))


def audit_reported_ranks(spark: SparkSession, tables: str) -> DataFrame:
    """Return reported ranks that are inconsistent with the report's own balances."""
    return printed.find_rank_mismatches(read_landed(spark, tables))


def resent_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Return reports that were redelivered unchanged under a new id."""
    return deliveries.find_duplicate_files(read_landed(spark, tables))


def duplicate_workbooks(spark: SparkSession, tables: str) -> DataFrame:
    """Return workbooks whose report sheet duplicates an earlier one, with the first delivery."""
    return deliveries.find_duplicate_workbooks(
        read_table(spark, tables, "workbook_files")
    )


def reporting_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ranges of months that a market has not reported for a product."""
    markets_df = read_table(spark, tables, "markets")
    return deliveries.find_missing_months(read_landed(spark, tables), markets_df)


def delivery_delays(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize the days between period end and report arrival for each market."""
    return deliveries.arrival_delays(read_landed(spark, tables))


def audit_sample(spark: SparkSession, tables: str) -> DataFrame:
    """Return a deterministic 1% sample of landed rows, stratified by product and institution type."""
    return sampling.stratified_sample(read_landed(spark, tables))
