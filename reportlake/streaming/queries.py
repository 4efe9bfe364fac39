"""Queries that run the streaming jobs on all available data in a folder of input tables.

Each call starts from empty state in scratch space and returns the job's final output.
"""

from pyspark.sql import DataFrame, SparkSession

from reportlake.operators.star import stack_products
from reportlake.schemas import PRODUCTS, REPORT_SCHEMA
from reportlake.sources.delimited import parse_lines
from reportlake.sources.tables import stream_landed, stream_table
from reportlake.storage.lake import CURATED, Lake
from reportlake.storage.scratch import new_scratch_path
from reportlake.streaming.ingest import WorkbookExtraction, start_zone_streams
from reportlake.streaming.monitoring import DailyIntake, ReportPairing
from reportlake.streaming.rankings import MarketTotals, StarRefresh


def stream_workbook_extraction(spark: SparkSession, tables: str) -> DataFrame:
    """Extract long-format rows from all workbooks in the input stream."""
    job = WorkbookExtraction(spark, new_scratch_path(spark, "extraction"))
    return job.catch_up(stream_table(spark, tables, "workbook_files"))


def stream_workload_to_curated(spark: SparkSession, tables: str) -> DataFrame:
    """Stream workload lines through LANDING into CURATED and return the curated rows."""
    lake = Lake.scratch(spark)
    lines = stream_table(spark, tables, "workload_lines")
    for query in start_zone_streams(
        {name: parse_lines(lines, name) for name in PRODUCTS}, lake
    ):
        query.awaitTermination()
    return stack_products(
        {name: lake.read(CURATED, name, REPORT_SCHEMA) for name in PRODUCTS}
    )


def stream_star_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Build the published fact table from streamed landed rows, excluding duplicates and nulls."""
    return StarRefresh(spark, new_scratch_path(spark, "star")).catch_up(
        stream_landed(spark, tables)
    )


def stream_market_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Incrementally compute totals per product, market and month."""
    job = MarketTotals(spark, new_scratch_path(spark, "totals"))
    return job.catch_up(stream_landed(spark, tables))


def stream_daily_intake(spark: SparkSession, tables: str) -> DataFrame:
    """Incrementally count the rows and reports received each day."""
    job = DailyIntake(spark, new_scratch_path(spark, "intake"))
    return job.catch_up(stream_landed(spark, tables))


def stream_report_pairing(spark: SparkSession, tables: str) -> DataFrame:
    """Track the status of each report: complete, or awaiting one of its two files."""
    job = ReportPairing(spark, new_scratch_path(spark, "pairing"))
    return job.catch_up(stream_landed(spark, tables))
