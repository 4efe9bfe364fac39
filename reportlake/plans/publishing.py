"""Publishing: from the FUNCTIONAL zone to the warehouse tables.

Plain Parquet tables have no transaction that spans them. So all three datasets are checked and
written before any table changes, and loads read only stored FUNCTIONAL files, from which they can
be repeated.
"""

import logging
from concurrent.futures import Future
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportlake.execution import meanwhile, run_concurrently
from reportlake.operators.grouping import union_all
from reportlake.operators.required import complete_rows, incomplete_rows, null_counts
from reportlake.plans.zones import Datasets
from reportlake.schemas import STAR_SCHEMAS
from reportlake.sources.tables import literal_table
from reportlake.storage.lake import FUNCTIONAL, QUARANTINE, WAREHOUSE, Lake
from reportlake.storage.warehouse import Warehouse, table_name

logger = logging.getLogger(__name__)

_AUDIT_SCHEMA = "table_name string, rows_loaded bigint, rows_rejected bigint"
_PUBLISH_CHECKS_SCHEMA = "table_name string, column_name string, n_rows bigint, n_nulls bigint, published boolean"


def read_star(lake: Lake) -> Datasets:
    """Read the star schema from all Parquet files of each FUNCTIONAL dataset."""
    return {
        name: lake.read_parts(FUNCTIONAL, name, STAR_SCHEMAS[name])
        for name in STAR_SCHEMAS
    }


def star_null_counts(star_dfs: Datasets) -> DataFrame:
    """Return the row and null counts for each required column of each table."""
    return union_all(
        null_counts(df).select(F.lit(table_name(name)).alias("table_name"), "*")
        for name, df in star_dfs.items()
    )


def _stage_and_swap_tables(
    lake: Lake, warehouse: Warehouse, star_dfs: Datasets, after: Future | None = None
) -> None:
    """Stage the new data, wait for ``after`` to succeed if given, then swap the data into the tables."""
    warehouse.create_tables()
    pending_dfs = {
        name: star_dfs[name]
        for name in STAR_SCHEMAS
        if not lake.is_complete(WAREHOUSE, name)
    }
    with warehouse.staged(pending_dfs) as staging_dirs:
        if after:
            after.result()
        for name, staging_dir in staging_dirs.items():
            lake.once(WAREHOUSE, name, partial(warehouse.switch, name, staging_dir))


def publish(lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Quarantine rows containing nulls, load the rest, and return both counts per table."""
    star_dfs = read_star(lake)
    incomplete_dfs = {name: incomplete_rows(star_dfs[name]) for name in star_dfs}
    with meanwhile(
        lake.spark, partial(lake.write_all, QUARANTINE, incomplete_dfs)
    ) as quarantine_future:
        _stage_and_swap_tables(
            lake,
            warehouse,
            {name: complete_rows(star_dfs[name]) for name in star_dfs},
            after=quarantine_future,
        )
    rejected_dfs = quarantine_future.result()

    def audit_table(name: str) -> tuple[str, int, int]:
        audit_row = (
            table_name(name),
            warehouse.read(name).count(),
            rejected_dfs[name].count(),
        )
        logger.info("%s: %d rows loaded, %d rejected", *audit_row)
        return audit_row

    return literal_table(
        lake.spark,
        list(run_concurrently(lake.spark, audit_table, star_dfs).values()),
        _AUDIT_SCHEMA,
    )


def publish_if_complete(lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Load all three tables, or none if any required column has nulls, and return the check results."""
    star_dfs = read_star(lake)
    checks = star_null_counts(star_dfs).collect()
    failed_columns = [
        f"{check.table_name}.{check.column_name}" for check in checks if check.n_nulls
    ]
    if failed_columns:
        logger.error(
            "Nothing was published, because of nulls in %s", ", ".join(failed_columns)
        )
    else:
        _stage_and_swap_tables(lake, warehouse, star_dfs)
    return literal_table(
        lake.spark,
        [(*check, not failed_columns) for check in checks],
        _PUBLISH_CHECKS_SCHEMA,
    )
