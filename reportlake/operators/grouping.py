"""Per-group operations that tolerate data skew."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``place``.

    Spark applies the limit in every input partition before the shuffle (a partial window group
    limit), so no task receives a whole group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(F.col("place") <= limit)


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group according to ``order_by``."""
    return top_per_group(rows, keys, order_by, 1).drop("place")


def mode_per_group(rows: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return each group's most frequent non-null value of ``column``, or the smallest on a tie."""
    counts = rows.filter(F.col(column).isNotNull()).groupBy(*keys, column).count()
    return first_per_group(counts, keys, [F.desc("count"), column]).drop("count")


def attach(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join per-group values back onto rows using null-safe key equality.

    Use this instead of a window over the whole group. Each side of a null-safe join gets its own
    shuffle, which lets adaptive query execution split a skewed key across many tasks, or broadcast
    ``lookup`` when runtime statistics show that it is small.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    aggs: Mapping[str, Column],
    *,
    large_groups: bool = True,
) -> DataFrame:
    """Add group-level aggregates to each row.

    Pass ``large_groups=False`` when every group is known to be small: a single window is cheaper.
    """
    if not large_groups:
        window = Window.partitionBy(*keys)
        return rows.withColumns(
            {name: expr.over(window) for name, expr in aggs.items()}
        )
    aggregated_df = rows.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )
    return attach(rows, aggregated_df, keys)
