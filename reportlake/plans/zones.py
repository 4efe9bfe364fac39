"""Zone-to-zone jobs. Each overwrites its output and returns the stored datasets by name."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from reportlake.execution import run_concurrently
from reportlake.operators.star import build_star, replace_markers, stack_products
from reportlake.schemas import PRODUCTS, REPORT_COLUMNS, REPORT_SCHEMA
from reportlake.sources.delimited import (
    has_deliveries,
    read_delimited,
    read_deliveries,
    write_lines,
)
from reportlake.storage import files
from reportlake.storage.lake import CURATED, FUNCTIONAL, LANDING, WORKLOAD, Lake

Datasets = Mapping[str, DataFrame]


def restore_workload(lines_df: DataFrame, lake: Lake) -> None:
    """Restore deliveries archived as a table of lines to text files in WORKLOAD."""
    folder = f"{lake.zone_path(WORKLOAD)}/restored"
    run_concurrently(
        lake.spark, lambda product: write_lines(lines_df, folder, product), PRODUCTS
    )


def read_workload(lake: Lake, product: str, line_end: str | None = None) -> DataFrame:
    """Read a product's WORKLOAD text: the union of delivered files and any extraction output."""
    delivered_df = read_deliveries(
        lake.spark, lake.zone_path(WORKLOAD), product, line_end
    )
    extracted_path = lake.path(WORKLOAD, product)
    if not files.exists(lake.spark, extracted_path):
        return delivered_df
    return delivered_df.unionByName(
        read_delimited(lake.spark, extracted_path, REPORT_SCHEMA)
    )


def read_workloads(lake: Lake, line_end: str | None = None) -> Datasets:
    """Read the WORKLOAD text of all products, listing their files concurrently."""
    return run_concurrently(
        lake.spark, partial(read_workload, lake, line_end=line_end), PRODUCTS
    )


def _has_workload(lake: Lake, product: str) -> bool:
    """Return whether the product has an extracted row or a delivered file, even if header-only."""
    spark = lake.spark
    extracted_path = lake.path(WORKLOAD, product)
    if files.exists(spark, extracted_path) and read_delimited(
        spark, extracted_path, REPORT_SCHEMA
    ).take(1):
        return True
    zone_path = lake.zone_path(WORKLOAD)
    return files.exists(spark, zone_path) and has_deliveries(spark, zone_path, product)


def build_landing_zone(
    lake: Lake, line_end: str | None = None, *, allow_missing: bool = False
) -> Datasets:
    """Build LANDING from WORKLOAD by writing the same six string columns as Parquet.

    Unless ``allow_missing`` is set, a product with no files raises ``FileNotFoundError`` before
    anything is overwritten, so a missing or misnamed file cannot empty the zones and tables.
    """
    if not allow_missing and (
        missing := [product for product in PRODUCTS if not _has_workload(lake, product)]
    ):
        raise FileNotFoundError(
            f"{lake.zone_path(WORKLOAD)} has no file of {' or '.join(missing)}"
        )
    return lake.write_all(LANDING, read_workloads(lake, line_end))


def curated_rows(landed: Datasets) -> Datasets:
    """Select each product's six report columns and replace placeholder markers."""
    return {
        product: replace_markers(df.select(*REPORT_COLUMNS))
        for product, df in landed.items()
    }


def build_curated_zone(lake: Lake, landed: Datasets) -> Datasets:
    """Build CURATED from LANDING by replacing placeholder markers. All columns remain strings."""
    return lake.write_all(CURATED, curated_rows(landed))


def build_functional_zone(lake: Lake, curated: Datasets) -> Datasets:
    """Build FUNCTIONAL from CURATED: the fact table and both dimensions, keeping rows with nulls."""
    return lake.write_all(FUNCTIONAL, build_star(stack_products(curated)))
