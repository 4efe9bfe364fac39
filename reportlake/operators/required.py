"""Not-null validation for published columns.

Spark accepts ``NOT NULL`` on a Parquet table but does not enforce it, so the constraint is checked
on the data before loading.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def any_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when any of the columns is null."""
    return reduce(or_, (F.col(name).isNull() for name in columns))


def complete_rows(rows: DataFrame) -> DataFrame:
    """Return the rows with no null values. Empty strings do not count as null."""
    return rows.filter(~any_null(rows.columns))


def incomplete_rows(rows: DataFrame) -> DataFrame:
    """Return the rows with at least one null value."""
    return rows.filter(any_null(rows.columns))


def null_counts(rows: DataFrame) -> DataFrame:
    """Compute ``n_rows`` and ``n_nulls`` for each ``column_name`` in a single pass."""
    counts = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("n_rows"),
            F.count_if(F.col(name).isNull()).alias("n_nulls"),
        )
        for name in rows.columns
    ]
    return rows.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))
