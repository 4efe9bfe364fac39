"""Entry points that run the lake jobs on a directory of input tables.

Each call uses a new lake and warehouse in scratch space and returns the data it wrote there.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportlake.functions.periods import local_time
from reportlake.incremental.queries import LAST_PUBLICATION
from reportlake.layouts import DEPOSITS_LAYOUT, LOANS_LAYOUT
from reportlake.operators.figures import get_latest_figures
from reportlake.operators.outline import reshape_by_titles
from reportlake.operators.star import (
    build_star,
    institution_dimension,
    period_dimension,
    replace_markers,
    stack_products,
)
from reportlake.plans import (
    deliveries,
    extraction,
    inspection,
    lineage,
    publishing,
    recovery,
    runs,
    zones,
)
from reportlake.schemas import FACT, INSTITUTIONS, PERIODS, PRODUCTS
from reportlake.sources.delimited import LINE_END
from reportlake.sources.tables import read_landed, read_products, read_table
from reportlake.storage.lake import FUNCTIONAL, Lake
from reportlake.storage.warehouse import Warehouse

BOTH_REPORTS = "SELECT * FROM tb_colocaciones UNION SELECT * FROM tb_depositos"

# A new lake has no existing data to overwrite, so a missing product is safe to allow.
_RESTORED_TEXT_OPTIONS = {"line_end": LINE_END, "allow_missing": True}


def _lake_with_text(spark: SparkSession, tables: str) -> Lake:
    lake = Lake.scratch(spark)
    zones.restore_workload(read_table(spark, tables, "workload_lines"), lake)
    return lake


def _lake_with_extracts(spark: SparkSession, tables: str) -> Lake:
    lake = Lake.scratch(spark)
    workbooks_df = read_table(spark, tables, "workbook_files")
    extraction.extract_workbooks(workbooks_df, lake, allow_missing=True)
    return lake


def _lake_with_star(spark: SparkSession, tables: str) -> Lake:
    lake = Lake.scratch(spark)
    zones.build_functional_zone(lake, zones.curated_rows(read_products(spark, tables)))
    return lake


def _published_fact(lake: Lake) -> DataFrame:
    warehouse = Warehouse.scratch(lake.spark)
    runs.run_lake(
        lake.spark,
        lake.root,
        lake.source,
        warehouse.schema,
        warehouse_location=warehouse.location,
        **_RESTORED_TEXT_OPTIONS,
    )
    return warehouse.read(FACT)


def scan_workbooks(spark: SparkSession, tables: str) -> DataFrame:
    """Return every row of every sheet in the delivered workbooks, with cells as strings."""
    return extraction.scan_sheets(
        read_table(spark, tables, "workbook_files"), Lake.scratch(spark)
    )


def extract_deposits(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the deposits sheets in long format, one row per institution and period."""
    sheet_rows_df = read_table(spark, tables, "sheet_rows")
    return extraction.extract_report(
        sheet_rows_df, DEPOSITS_LAYOUT, Lake.scratch(spark)
    )


def extract_loans(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the loans sheets in long format, one row per institution and period."""
    sheet_rows_df = read_table(spark, tables, "sheet_rows")
    return extraction.extract_report(sheet_rows_df, LOANS_LAYOUT, Lake.scratch(spark))


def extract_by_layout(spark: SparkSession, tables: str) -> DataFrame:
    """Extract long-format rows using the layouts table, so a new report layout needs no code change."""
    sheet_rows_df = read_table(spark, tables, "sheet_rows")
    bands_df = read_table(spark, tables, "report_layouts")
    return extraction.extract_with_layouts(sheet_rows_df, bands_df, Lake.scratch(spark))


def extract_by_titles(spark: SparkSession, tables: str) -> DataFrame:
    """Extract long-format rows by locating section titles, which also works when rows have shifted."""
    return reshape_by_titles(read_table(spark, tables, "sheet_rows"))


def zone_workload(spark: SparkSession, tables: str) -> DataFrame:
    """Return the WORKLOAD text extracted from the delivered workbooks."""
    return stack_products(zones.read_workloads(_lake_with_extracts(spark, tables)))


def zone_landing(spark: SparkSession, tables: str) -> DataFrame:
    """Build the LANDING zone by reading the delivered text with the declared schema."""
    return stack_products(
        zones.build_landing_zone(
            _lake_with_text(spark, tables), **_RESTORED_TEXT_OPTIONS
        )
    )


def zone_curated(spark: SparkSession, tables: str) -> DataFrame:
    """Build the CURATED zone by replacing the no-data placeholder in the landed rows."""
    return stack_products(
        zones.build_curated_zone(Lake.scratch(spark), read_products(spark, tables))
    )


def fact_rankings(spark: SparkSession, tables: str) -> DataFrame:
    """Write the fact and both dimensions to the FUNCTIONAL zone and return the fact."""
    return publishing.read_star(_lake_with_star(spark, tables))[FACT]


def dim_institution(spark: SparkSession, tables: str) -> DataFrame:
    """Write and return the institution dimension of distinct name and type pairs."""
    dimension_df = institution_dimension(read_landed(spark, tables))
    return Lake.scratch(spark).write(FUNCTIONAL, INSTITUTIONS, dimension_df)


def dim_period(spark: SparkSession, tables: str) -> DataFrame:
    """Write and return the period dimension of distinct period labels."""
    dimension_df = period_dimension(read_landed(spark, tables))
    return Lake.scratch(spark).write(FUNCTIONAL, PERIODS, dimension_df)


def publish_star(spark: SparkSession, tables: str) -> DataFrame:
    """Load the star into the warehouse, and count each table's loaded and rejected rows."""
    return publishing.publish(_lake_with_star(spark, tables), Warehouse.scratch(spark))


def publish_star_strict(spark: SparkSession, tables: str) -> DataFrame:
    """Load the star schema only if no required column has nulls, and return the nine null checks."""
    return publishing.publish_if_complete(
        _lake_with_star(spark, tables), Warehouse.scratch(spark)
    )


def lake_to_warehouse(spark: SparkSession, tables: str) -> DataFrame:
    """Run the pipeline end to end from delivered text and return the published fact table."""
    return _published_fact(_lake_with_text(spark, tables))


def workbooks_to_warehouse(spark: SparkSession, tables: str) -> DataFrame:
    """Run the pipeline end to end from delivered workbooks and return the published fact table."""
    return _published_fact(_lake_with_extracts(spark, tables))


def resume_stopped_run(spark: SparkSession, tables: str) -> DataFrame:
    """Resume a run interrupted in the CURATED zone and report which datasets are reused or rewritten."""
    lake = _lake_with_text(spark, tables)
    return recovery.run_recovery_drill(
        lake, Warehouse.scratch(spark), **_RESTORED_TEXT_OPTIONS
    )


def recover_failed_loads(
    spark: SparkSession, tables: str, cut_off: datetime.datetime = LAST_PUBLICATION
) -> DataFrame:
    """Report table state after a successful load, an interrupted load, a load with nulls and a retry."""
    before_cutoff_df = read_landed(spark, tables).filter(
        F.col("received_at") < local_time(cut_off)
    )
    previous_star_dfs = Lake.scratch(spark).write_all(
        FUNCTIONAL, build_star(replace_markers(before_cutoff_df))
    )
    star_dfs = publishing.read_star(_lake_with_star(spark, tables))
    return recovery.run_failed_load_drill(
        previous_star_dfs, star_dfs, Warehouse.scratch(spark)
    )


def load_complete_deliveries(spark: SparkSession, tables: str) -> DataFrame:
    """What each delivery gives the warehouse when only those with both reports are loaded."""
    lines_df = read_table(spark, tables, "workload_lines")
    lake = Lake.scratch(spark)
    warehouse = Warehouse.scratch(spark)
    warehouse.create_tables()
    checks_df = deliveries.load_complete(lines_df, lake, warehouse)
    rejected_df = deliveries.filter_lines_by_delivery(
        lines_df, checks_df.filter(~F.col("complete"))
    )
    deliveries.load_complete(rejected_df, lake, warehouse)
    return deliveries.count_rows_per_delivery(lines_df, checks_df, warehouse.read(FACT))


def trace_fact_lineage(spark: SparkSession, tables: str) -> DataFrame:
    """Write and return the source cell and publication outcome of every extracted row."""
    return lineage.write_fact_lineage(
        read_table(spark, tables, "workbook_files"), Lake.scratch(spark)
    )


def sql_over_views(
    spark: SparkSession, tables: str, statement: str = BOTH_REPORTS
) -> DataFrame:
    """Run SQL over the curated reports. The default query returns the distinct rows of both."""
    curated_dfs = zones.curated_rows(read_products(spark, tables))
    return inspection.query_reports(spark, curated_dfs, statement)


def preview_stages(spark: SparkSession, tables: str) -> DataFrame:
    """Return ten landed and five curated rows per product for manual inspection."""
    landed_dfs = read_products(spark, tables)
    return inspection.preview_stage(spark, "landing", landed_dfs, 10).unionByName(
        inspection.preview_stage(spark, "curated", zones.curated_rows(landed_dfs), 5)
    )


def export_wide_rankings(spark: SparkSession, tables: str) -> DataFrame:
    """Export quarter-end balances and ranks for spreadsheet users, one row per series and year."""
    figures_df = get_latest_figures(read_landed(spark, tables))
    return inspection.export_wide(figures_df, Lake.scratch(spark))
