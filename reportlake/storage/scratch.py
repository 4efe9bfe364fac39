"""Scratch folders for intermediate results, on storage that survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession

SCRATCH_CONFIG_KEY = "spark.checkpoint.dir"


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(SCRATCH_CONFIG_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SCRATCH_CONFIG_KEY} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reportlake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the session's checkpoint directory."""
    return f"{_scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``rows`` and read them back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` in scratch space to truncate lineage and give Spark size statistics."""
    return write_parquet(rows, new_scratch_path(rows.sparkSession, purpose))


def iterate_until_converged(
    start: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    find_unconverged: Callable[[DataFrame], DataFrame],
    purpose: str,
) -> DataFrame:
    """Apply ``step`` until ``find_unconverged`` returns no rows.

    Each state is checkpointed to Parquet, so query plans stay small and executor loss costs at most
    one iteration. Writes alternate between two folders, so storage doesn't grow with iterations.
    """
    folders = cycle([new_scratch_path(start.sparkSession, purpose) for _ in range(2)])
    state = write_parquet(start, next(folders))
    while not find_unconverged(state).isEmpty():
        state = write_parquet(step(state), next(folders))
    return state
