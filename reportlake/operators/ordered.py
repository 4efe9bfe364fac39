"""Running aggregates and ranks over ordered groups of any size.

A window sends a whole group to one task. To avoid that, a large group is split into *bands*:
contiguous ranges of its sort order, numbered in the column :data:`BAND`. Each window then covers
one band, and values from preceding bands come from a table with one summary row per band.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reportlake.operators.grouping import attach
from reportlake.operators.skew import apply_by_group_size, safe_window_size
from reportlake.storage.scratch import materialize

BAND = "_band"

_AMOUNT_BANDS_PER_LOG_UNIT = 32


def with_number_bands(rows: DataFrame, index_col: str) -> DataFrame:
    """Split groups into bands by bucketing a row index column."""
    return rows.withColumn(BAND, F.floor(F.col(index_col) / safe_window_size(rows)))


def with_range_bands(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Split groups into evenly sized bands, regardless of the distribution of ``order_by`` values.

    The result is materialized so that all readers and retried tasks see the same band boundaries.
    """
    indexed_df = rows.orderBy(*keys, *order_by).withColumn(
        BAND, F.monotonically_increasing_id()
    )
    return materialize(with_number_bands(indexed_df, BAND), "bands")


def _preceding_rows_window(
    partition_keys: Sequence[str], order_by: Sequence[str], descending: bool
) -> WindowSpec:
    direction = F.desc if descending else F.asc
    window = Window.partitionBy(*partition_keys).orderBy(*map(direction, order_by))
    return window.rowsBetween(Window.unboundedPreceding, -1)


def look_back(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    sums: Mapping[str, Column] | None = None,
    lasts: Mapping[str, Column] | None = None,
    descending: bool = False,
) -> DataFrame:
    """Add running aggregates over the preceding rows in each group, excluding the current row.

    ``sums`` total an expression over those rows, or 0 if there are none; ``lasts`` take its last
    non-null value. Keys must not be null, and ``order_by`` must be unique within a group. If the
    input has a :data:`BAND` column, it is processed band by band.
    """
    sums, lasts = sums or {}, lasts or {}
    is_banded = BAND in rows.columns
    partition_keys = [*keys, BAND] if is_banded else keys
    window = _preceding_rows_window(partition_keys, order_by, descending)
    window_exprs = {
        name: F.zeroifnull(F.sum(expr).over(window)) for name, expr in sums.items()
    }
    window_exprs |= {
        name: F.last(expr, ignorenulls=True).over(window)
        for name, expr in lasts.items()
    }
    if not is_banded:
        return rows.withColumns(window_exprs)

    carry_cols = {name: f"_carried_{name}" for name in window_exprs}
    last_by = F.min_by if descending else F.max_by
    band_summaries = rows.groupBy(*partition_keys).agg(
        *(F.sum(expr).alias(name) for name, expr in sums.items()),
        *(
            last_by(expr, F.when(expr.isNotNull(), F.struct(*order_by))).alias(name)
            for name, expr in lasts.items()
        ),
    )
    preceding_bands = _preceding_rows_window(keys, [BAND], descending)
    carry_df = band_summaries.select(
        *partition_keys,
        *(
            F.zeroifnull(F.sum(name).over(preceding_bands)).alias(carry_cols[name])
            for name in sums
        ),
        *(
            F.last(name, ignorenulls=True).over(preceding_bands).alias(carry_cols[name])
            for name in lasts
        ),
    )
    combined_exprs = {
        name: window_exprs[name] + F.col(carry_cols[name]) for name in sums
    }
    combined_exprs |= {
        name: F.coalesce(window_exprs[name], F.col(carry_cols[name])) for name in lasts
    }
    return (
        rows.join(carry_df, partition_keys)
        .withColumns(combined_exprs)
        .drop(*carry_cols.values())
    )


def _with_count_above(
    counts: DataFrame, keys: Sequence[str], level_col: str, output_col: str
) -> DataFrame:
    """For each group and level, sum ``count`` over the group's higher levels."""
    count_above = F.sum("count").over(
        _preceding_rows_window(keys, [level_col], descending=True)
    )
    return counts.select(*keys, level_col, F.zeroifnull(count_above).alias(output_col))


def with_rank(
    rows: DataFrame,
    keys: Sequence[str],
    amount_col: str,
    rank_col: str,
    *,
    large_groups: bool = True,
) -> DataFrame:
    """Add each row's rank in its group by descending amount. Ties share a rank, as in SQL ``RANK``.

    Groups are split into log-scale bands about 3% wide, which suits amounts that span orders of
    magnitude. A row's rank is its rank in its band plus the number of rows in higher bands. A band
    that is still too large, because many amounts are equal or close, is ranked by its distinct
    amounts, which are split again into evenly sized bands. ``rows`` is scanned several times, so
    materialize it first if it is expensive to compute.

    Pass ``large_groups=False`` when every group is known to be small: a single window is cheaper.
    """
    if not large_groups:
        window = Window.partitionBy(*keys).orderBy(F.desc(amount_col))
        return rows.withColumn(rank_col, F.rank().over(window).cast("long"))

    value = F.col(amount_col).cast("double")
    band_keys = ["_magnitude", *keys]
    log_scale = F.signum(value) * F.log1p(F.abs(value))
    banded_df = rows.withColumn(
        "_magnitude", F.floor(log_scale * _AMOUNT_BANDS_PER_LOG_UNIT)
    )

    def rank_in_band(df: DataFrame, is_large: bool) -> DataFrame:
        if not is_large:
            return with_rank(df, band_keys, amount_col, rank_col, large_groups=False)
        # Wrap the keys in a struct so that keys containing nulls still compare equal.
        counts = df.groupBy(F.struct(*band_keys).alias("_key"), amount_col).count()
        banded_counts = with_range_bands(counts, ["_key"], [amount_col])
        running_counts = look_back(
            banded_counts,
            ["_key"],
            [amount_col],
            sums={rank_col: F.col("count")},
            descending=True,
        )
        ranks = running_counts.select(
            "_key.*", amount_col, (F.col(rank_col) + 1).alias(rank_col)
        )
        return attach(df, ranks, [*band_keys, amount_col])

    rank_offsets = _with_count_above(
        banded_df.groupBy(*band_keys).count(), keys, "_magnitude", "_higher"
    )
    ranked_df = attach(
        apply_by_group_size(banded_df, band_keys, rank_in_band),
        materialize(rank_offsets, "bands"),
        band_keys,
    )
    return ranked_df.withColumn(rank_col, F.col(rank_col) + F.col("_higher")).drop(
        "_magnitude", "_higher"
    )
