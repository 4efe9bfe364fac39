"""Entry points for end-to-end pipeline runs.

Pass a ``run_id`` to make a run resumable: restarting with the same id reuses completed datasets
and rebuilds the rest. A new id, or no id, rebuilds everything.

If either product has no input files, the run fails before overwriting anything. Pass
``allow_missing`` to publish that product as empty instead.
"""

from pyspark.sql import DataFrame, SparkSession

from reportlake.plans.extraction import extract_workbooks
from reportlake.plans.publishing import publish, publish_if_complete
from reportlake.plans.zones import (
    build_curated_zone,
    build_landing_zone,
    build_functional_zone,
)
from reportlake.sources.workbooks import read_workbook_folder
from reportlake.storage.lake import Lake
from reportlake.storage.warehouse import Warehouse


def load_warehouse(
    lake: Lake,
    warehouse: Warehouse,
    *,
    strict: bool = False,
    line_end: str | None = None,
    allow_missing: bool = False,
) -> DataFrame:
    """Take WORKLOAD text through all zones into the warehouse; return the publishing report."""
    build_functional_zone(
        lake,
        build_curated_zone(
            lake, build_landing_zone(lake, line_end, allow_missing=allow_missing)
        ),
    )
    return publish_if_complete(lake, warehouse) if strict else publish(lake, warehouse)


def run_extraction(
    spark: SparkSession,
    workbook_folder: str,
    lake_root: str,
    source: str,
    *,
    run_id: str | None = None,
    allow_missing: bool = False,
) -> DataFrame:
    """Extract a folder of workbooks into WORKLOAD and return the rejected workbooks."""
    workbooks_df = read_workbook_folder(spark, workbook_folder)
    lake = Lake(spark, lake_root, source, run_id)
    return extract_workbooks(workbooks_df, lake, allow_missing=allow_missing)


def run_lake(
    spark: SparkSession,
    lake_root: str,
    source: str,
    warehouse_schema: str,
    *,
    warehouse_location: str | None = None,
    run_id: str | None = None,
    strict: bool = False,
    line_end: str | None = None,
    allow_missing: bool = False,
) -> DataFrame:
    """Publish a source's WORKLOAD text and return loaded and rejected row counts per table.

    With ``strict``, a null in a required column blocks publishing, and the check results are
    returned.
    """
    lake = Lake(spark, lake_root, source, run_id)
    warehouse = Warehouse(spark, warehouse_schema, warehouse_location)
    return load_warehouse(
        lake, warehouse, strict=strict, line_end=line_end, allow_missing=allow_missing
    )


def run_all(
    spark: SparkSession,
    workbook_folder: str,
    lake_root: str,
    source: str,
    warehouse_schema: str,
    *,
    run_id: str | None = None,
    allow_missing: bool = False,
    **options,
) -> DataFrame:
    """Extract and publish a folder of workbooks. ``options`` are passed to :func:`run_lake`."""
    shared_options = {"run_id": run_id, "allow_missing": allow_missing}
    run_extraction(spark, workbook_folder, lake_root, source, **shared_options)
    return run_lake(
        spark, lake_root, source, warehouse_schema, **shared_options, **options
    )
