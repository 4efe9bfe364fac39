"""Individual pipeline steps, run on a folder of input tables.

Use these to inspect intermediate results when a published figure looks wrong. They call the same
operators as the jobs and are listed in pipeline order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportlake.execution import run_concurrently
from reportlake.layouts import STANDARD_LAYOUTS, build_layout_table
from reportlake.operators import reshape, star
from reportlake.operators.required import complete_rows
from reportlake.plans import publishing, zones
from reportlake.schemas import (
    FACT,
    FACT_COLUMNS,
    INSTITUTIONS,
    LOANS,
    PRODUCTS,
    REPORT_COLUMNS,
    STAR_SCHEMAS,
)
from reportlake.sources.delimited import LINE_END, write_report
from reportlake.sources.tables import read_landed, read_products, read_table
from reportlake.sources.workbooks import decode_workbooks
from reportlake.storage.lake import FUNCTIONAL, LANDING, WORKLOAD, Lake
from reportlake.storage.warehouse import Warehouse

_ROW_KEYS = ("workbook", "sheet", "row_idx")


def _rows_and_bands(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables, "sheet_rows"), build_layout_table(
        spark, STANDARD_LAYOUTS
    )


def _institution_rows(spark: SparkSession, tables: str) -> DataFrame:
    return reshape.institution_rows(*_rows_and_bands(spark, tables))


def _long_rows(spark: SparkSession, tables: str) -> DataFrame:
    rows_df, bands_df = _rows_and_bands(spark, tables)
    return reshape.reshape(
        rows_df, bands_df, reshape.find_rejected_sheets(rows_df, bands_df)
    )


def _read_curated(spark: SparkSession, tables: str) -> DataFrame:
    return star.replace_markers(read_landed(spark, tables))


def cells_to_text(spark: SparkSession, tables: str) -> DataFrame:
    """Return the position and decoded text of every non-empty workbook cell."""
    rows_df = decode_workbooks(read_table(spark, tables, "workbook_files"))
    cells_df = rows_df.select(
        *_ROW_KEYS, F.posexplode("cells").alias("col_idx", "text")
    )
    return cells_df.filter(F.col("text") != "")


def skip_preamble(spark: SparkSession, tables: str) -> DataFrame:
    """Drop the rows above each standard sheet's label row and renumber the rest from 0."""
    rows_df, bands_df = _rows_and_bands(spark, tables)
    preambles_df = bands_df.select("sheet", "skip_rows").distinct()
    return reshape.skip_preamble(rows_df, preambles_df).select(
        *_ROW_KEYS, "grid_row", "cells"
    )


def slice_sections(spark: SparkSession, tables: str) -> DataFrame:
    """Return the label row, title row and institution rows for each section."""
    sections_df = reshape.slice_sections(
        reshape.skip_preamble(*_rows_and_bands(spark, tables))
    )
    return sections_df.select(*_ROW_KEYS, "title_row", "cells")


def attach_period(spark: SparkSession, tables: str) -> DataFrame:
    """Attach the sheet's label row cells to each institution row, or null if there are none."""
    return _institution_rows(spark, tables).select(*_ROW_KEYS, "labels")


def attach_section_title(spark: SparkSession, tables: str) -> DataFrame:
    """Attach the section title to each institution row, or null if the title row is missing."""
    return _institution_rows(spark, tables).select(*_ROW_KEYS, "tipo_entidad")


def unpivot_periods(spark: SparkSession, tables: str) -> DataFrame:
    """Unpivot each institution row into one row per period, with the period's start column."""
    long_df = reshape.unpivot_periods(_institution_rows(spark, tables))
    return long_df.select(*_ROW_KEYS, "label_col", "periodo")


def select_positional(spark: SparkSession, tables: str) -> DataFrame:
    """Select the four cells for each row and period by position, before they are renamed."""
    long_df = reshape.select_by_position(
        reshape.unpivot_periods(_institution_rows(spark, tables))
    )
    return long_df.select(*_ROW_KEYS, "label_col", *reshape.PICKED_COLUMNS)


def rename_positional(spark: SparkSession, tables: str) -> DataFrame:
    """Rename the four positional columns to the institution and its three measures."""
    return reshape.name_by_position(select_positional(spark, tables))


def union_all_sections(spark: SparkSession, tables: str) -> DataFrame:
    """Union all periods and sections of the accepted sheets in long format, keeping duplicates."""
    return _long_rows(spark, tables).select("tipoproducto", *REPORT_COLUMNS)


def report_order(spark: SparkSession, tables: str) -> DataFrame:
    """Return the line number of each row and period in its output report."""
    long_df = reshape.with_report_order(_long_rows(spark, tables))
    return long_df.select(*_ROW_KEYS, "label_col", "row_no")


def sink_delimited(spark: SparkSession, tables: str) -> DataFrame:
    """Round-trip the landed reports through WORKLOAD text. Only empty strings become null."""
    lake = Lake.scratch(spark)
    landed = read_products(spark, tables)
    run_concurrently(
        spark,
        lambda product: write_report(landed[product], lake.path(WORKLOAD, product)),
        landed,
    )
    return star.stack_products(
        {product: zones.read_workload(lake, product) for product in landed}
    )


def scan_delimited(spark: SparkSession, tables: str) -> DataFrame:
    """Return the delivered text parsed with the declared schema, before it is stored."""
    lake = Lake.scratch(spark)
    zones.restore_workload(read_table(spark, tables, "workload_lines"), lake)
    workloads = zones.read_workloads(lake, LINE_END)
    return star.stack_products(workloads)


def sink_parquet_overwrite(spark: SparkSession, tables: str) -> DataFrame:
    """Write each report's first row to LANDING, overwrite with all rows, and return the result."""
    lake = Lake.scratch(spark)
    landed = read_products(spark, tables)
    first_rows = {
        product: df.filter(F.col("row_no") == 0) for product, df in landed.items()
    }
    lake.write_all(LANDING, first_rows)
    return star.stack_products(lake.write_all(LANDING, landed))


def scan_parquet(spark: SparkSession, tables: str) -> DataFrame:
    """Read the landed rows of both products as stored."""
    return read_landed(spark, tables)


def replace_sentinel(spark: SparkSession, tables: str) -> DataFrame:
    """Replace placeholder markers in the landed rows, preserving report and row lineage."""
    return _read_curated(spark, tables)


def cast_measures(spark: SparkSession, tables: str) -> DataFrame:
    """Cast the measures of the curated rows to decimals."""
    return star.cast_measures(_read_curated(spark, tables))


def project_tag_product(spark: SparkSession, tables: str) -> DataFrame:
    """Select the fact columns from the typed rows, before deduplication."""
    return cast_measures(spark, tables).select(*FACT_COLUMNS)


def union_distinct_typed(spark: SparkSession, tables: str) -> DataFrame:
    """Build the fact table without storing it. Rows are deduplicated only within a product."""
    return star.ranking_fact(_read_curated(spark, tables))


def union_distinct_curated(spark: SparkSession, tables: str) -> DataFrame:
    """Return the curated rows used to build the dimensions, deduplicated across both reports."""
    return _read_curated(spark, tables).select(*REPORT_COLUMNS).distinct()


def preview(spark: SparkSession, tables: str, count: int = 10) -> DataFrame:
    """Return the top ``count`` fact rows by balance, breaking ties deterministically."""
    return (
        union_distinct_typed(spark, tables)
        .orderBy(F.desc("monto"), *FACT_COLUMNS)
        .limit(count)
    )


def scan_parquet_glob(spark: SparkSession, tables: str) -> DataFrame:
    """Write the fact table to FUNCTIONAL and read back all Parquet part files, as a load does."""
    lake = Lake.scratch(spark)
    lake.write(FUNCTIONAL, FACT, union_distinct_typed(spark, tables))
    return lake.read_parts(FUNCTIONAL, FACT, STAR_SCHEMAS[FACT])


def check_required(spark: SparkSession, tables: str) -> DataFrame:
    """Count nulls in each required star schema column, without storing or publishing anything."""
    return publishing.star_null_counts(star.build_star(_read_curated(spark, tables)))


def table_create(spark: SparkSession, tables: str) -> DataFrame:
    """Return the loaded institution table after rerunning table creation, which is idempotent."""
    warehouse = Warehouse.scratch(spark)
    warehouse.create_tables()
    warehouse.load(
        INSTITUTIONS,
        complete_rows(star.institution_dimension(_read_curated(spark, tables))),
    )
    warehouse.create_tables()
    return warehouse.read(INSTITUTIONS)


def table_truncate_load(spark: SparkSession, tables: str) -> DataFrame:
    """Load the fact table with loans, then with both products. Each load overwrites all rows."""
    warehouse = Warehouse.scratch(spark)
    fact_df = complete_rows(scan_parquet_glob(spark, tables))
    warehouse.create_tables()
    warehouse.load(FACT, fact_df.filter(F.col("tipoproducto") == LOANS))
    warehouse.load(FACT, fact_df)
    return warehouse.read(FACT)


def load_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Return the row count of each warehouse table after publishing."""
    lake = Lake.scratch(spark)
    zones.build_functional_zone(lake, zones.curated_rows(read_products(spark, tables)))
    return publishing.publish(lake, Warehouse.scratch(spark)).select(
        "table_name", "rows_loaded"
    )
