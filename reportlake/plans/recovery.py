"""Recovery drills: inject failures into runs and loads, and report what is preserved or rewritten.

Run them on a new cluster or file system before relying on resumable runs there.
"""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportlake.execution import run_concurrently
from reportlake.functions.measures import total
from reportlake.operators.required import complete_rows
from reportlake.plans.runs import load_warehouse
from reportlake.plans.zones import Datasets
from reportlake.schemas import DEPOSITS, FACT, PRODUCTS, REPORT_SCHEMA, STAR_SCHEMAS
from reportlake.sources.tables import literal_table
from reportlake.storage.lake import CURATED, FUNCTIONAL, LANDING, WAREHOUSE, Lake
from reportlake.storage.warehouse import Warehouse, table_name

logger = logging.getLogger(__name__)

_RUN_ID = "recovery-drill"
_FAILURE_POINT = (CURATED, DEPOSITS)
_DATASETS = [
    *((zone, product) for zone in (LANDING, CURATED) for product in PRODUCTS),
    *((zone, name) for zone in (FUNCTIONAL, WAREHOUSE) for name in STAR_SCHEMAS),
]
_OUTCOME_SCHEMA = "zone_name string, dataset string, rewritten boolean, n_rows bigint"
_ATTEMPTS_SCHEMA = (
    "table_name string, attempt_no int, succeeded boolean, rows_offered bigint, rows_held bigint, "
    "total_monto decimal(20,2)"
)


class _InjectedFailure(Exception):
    """Raised to abort the drill's first run."""


class _FaultInjectingLake(Lake):
    """A lake that fails after a partial write of one dataset, leaving files that appear valid."""

    def write(self, zone: str, dataset: str, df: DataFrame) -> DataFrame:
        if (zone, dataset) != _FAILURE_POINT:
            return super().write(zone, dataset, df)
        df.filter(F.hash(*df.columns) < 0).write.parquet(self.path(zone, dataset))
        raise _InjectedFailure(f"stopped while writing {zone}/{dataset}")


def run_recovery_drill(lake: Lake, warehouse: Warehouse, **options) -> DataFrame:
    """Fail a run mid-write, resume it, and return one row per dataset.

    The lake must contain only WORKLOAD text. ``rewritten`` indicates whether the resumed run wrote
    the dataset, and ``n_rows`` is its final row count. The two runs share no state other than the
    stored files. ``options`` are passed to :func:`load_warehouse`.
    """
    lake_args = (lake.spark, lake.root, lake.source, _RUN_ID)
    try:
        load_warehouse(_FaultInjectingLake(*lake_args), warehouse, **options)
    except _InjectedFailure as exc:
        logger.info("Recovery drill: %s", exc)
    resumed_lake = Lake(*lake_args)
    load_warehouse(resumed_lake, warehouse, **options)

    def get_outcome(dataset_key: tuple[str, str]) -> tuple[str, str, bool, int]:
        zone, name = dataset_key
        schema = STAR_SCHEMAS.get(name, REPORT_SCHEMA)
        df = (
            warehouse.read(name)
            if zone == WAREHOUSE
            else resumed_lake.read(zone, name, schema)
        )
        return zone, name, dataset_key in resumed_lake.written, df.count()

    outcomes = run_concurrently(lake.spark, get_outcome, _DATASETS)
    return literal_table(lake.spark, list(outcomes.values()), _OUTCOME_SCHEMA)


def _append_failing_row(df: DataFrame) -> DataFrame:
    """Append a row that raises when evaluated, so that the last task of a write fails."""
    failure = F.raise_error(F.lit("load broken off by the drill"))
    columns = (failure.cast(field.dataType).alias(field.name) for field in df.schema)
    return df.unionByName(df.sparkSession.range(1, numPartitions=1).select(*columns))


def run_failed_load_drill(
    previous_star: Datasets, star: Datasets, warehouse: Warehouse
) -> DataFrame:
    """Attempt four loads of each table and return the table's state after each attempt.

    The inputs are, in order: the valid rows of ``previous_star``; the valid rows of ``star`` with
    an injected failure; all of ``star``, including nulls; and its valid rows again.
    """
    warehouse.create_tables()

    def try_load(name: str, df: DataFrame) -> bool:
        try:
            warehouse.load(name, df)
        except (PySparkException, Py4JJavaError):
            logger.info("Load drill: a load of %s failed", table_name(name))
            return False
        return True

    def run_attempts(name: str) -> list[tuple]:
        valid_df, outcomes = complete_rows(star[name]), []
        total_amount = total("monto") if name == FACT else F.lit(None)
        for attempt_no, df in enumerate(
            [complete_rows(previous_star[name]), valid_df, star[name], valid_df], 1
        ):
            succeeded = try_load(
                name, _append_failing_row(df) if attempt_no == 2 else df
            )
            table_stats = warehouse.read(name).agg(F.count("*"), total_amount).first()
            outcomes.append(
                (table_name(name), attempt_no, succeeded, df.count(), *table_stats)
            )
        return outcomes

    results = run_concurrently(warehouse.spark, run_attempts, STAR_SCHEMAS).values()
    return literal_table(
        warehouse.spark, [row for rows in results for row in rows], _ATTEMPTS_SCHEMA
    )
