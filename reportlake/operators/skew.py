"""Skew detection and plan selection based on group size.

Markets, reports and sheets are nearly always small, so a single shuffle with plain window functions
is usually the cheapest plan. That is not guaranteed, so jobs first estimate group sizes from a small
sample of their keys and use a plan that splits skewed groups if needed. Both plans return the same rows.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportlake.storage.scratch import materialize

GROUP_LIMIT_SETTING = "spark.reportlake.maxGroupRows"

_DEFAULT_GROUP_LIMIT = 1_000_000
_MIN_SAFE_WINDOW_ROWS = 5_000
_SAMPLES_PER_SAFE_WINDOW = 10
_MAX_SKEWED_KEYS = 1_000
_FEWEST_TASK_ROWS = 20_000
_MOST_TASK_ROWS = 500_000


def _group_limit(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(GROUP_LIMIT_SETTING, str(_DEFAULT_GROUP_LIMIT)))


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def task_count(df: DataFrame) -> int:
    """Return a partition count that lets each task sort in memory. Triggers a count of ``df``."""
    row_count = df.count()
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        row_count // _MOST_TASK_ROWS + 1, min(cores, row_count // _FEWEST_TASK_ROWS)
    )


def safe_window_size(df: DataFrame) -> int:
    """Return a row count that is always safe for a single window partition."""
    return min(_MIN_SAFE_WINDOW_ROWS, _group_limit(df))


def _find_skewed_key_hashes(
    df: DataFrame, keys: Sequence[str], max_keys: int
) -> list[int]:
    """Return key hashes of groups that exceed the limit or half an average shuffle partition."""
    safe_size = safe_window_size(df)
    fraction = min(1.0, _SAMPLES_PER_SAFE_WINDOW / safe_size)
    sample_df = (
        df.select(*keys).sample(fraction, seed=0).select(F.xxhash64(*keys).alias("key"))
    )
    # The rollup's grand total sorts first, so one query returns the total and the largest groups.
    sizes_df = sample_df.rollup("key").agg((F.count("*") / fraction).alias("size"))
    top_groups = sizes_df.orderBy(F.desc("size"), "key").take(1 + max_keys)
    if not top_groups:
        return []
    threshold = max(
        safe_size,
        min(top_groups[0].size / shuffle_partitions(df) / 2, _group_limit(df)),
    )
    return [group.key for group in top_groups[1:] if group.size > threshold]


def has_large_group(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any group is too large for a single task."""
    return bool(_find_skewed_key_hashes(df, keys, 1))


def apply_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, bool], DataFrame],
) -> DataFrame:
    """Apply ``transform(df, is_skewed)`` to normal and skewed groups separately and union the results.

    If there are too many skewed keys to list, all rows are treated as skewed.
    """
    skewed_hashes = _find_skewed_key_hashes(df, keys, _MAX_SKEWED_KEYS + 1)
    if not skewed_hashes or len(skewed_hashes) > _MAX_SKEWED_KEYS:
        return transform(df, bool(skewed_hashes))
    is_skewed = F.xxhash64(*keys).isin(skewed_hashes)
    # Materialize the skewed groups separately so they use all cores instead of sharing them in a union.
    skewed_df = materialize(transform(df.filter(is_skewed), True), "large-groups")
    return transform(df.filter(~is_skewed), False).unionByName(skewed_df)
