"""Execution helpers for concurrent actions, caching and Arrow batch sizing."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_SMALL_BATCH_BYTES = 2 << 20


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to about 2 MB, unless the session already sets a limit.

    By default, wide rows fill 64 MB batches, and each Python worker holds two of them. Spark reads
    the limit at execution time, not when a query is built, so the setting is not restored. It does
    not affect results.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, _SMALL_BATCH_BYTES)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run independent Spark actions concurrently so straggler tasks don't leave the cluster idle.

    All actions finish before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


@contextmanager
def meanwhile(
    spark: SparkSession, action: Callable[[], Result]
) -> Iterator[Future[Result]]:
    """Run a Spark action in a background thread. On exit, wait for it and raise if it failed."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(action))
        yield future
    future.result()


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across writes and unpersist on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
