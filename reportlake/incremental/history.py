"""SCD Type 2 history of balances and institution types, and changes between snapshots."""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reportlake.functions.names import type_key
from reportlake.functions.periods import local_time
from reportlake.operators.figures import (
    FIGURE_KEYS,
    RECENCY_COLUMNS,
    SERIES_KEYS,
    figure_versions,
)
from reportlake.operators.grouping import mode_per_group
from reportlake.operators.ordered import look_back, with_range_bands
from reportlake.operators.skew import apply_by_group_size
from reportlake.storage.scratch import materialize

_FIGURE_COLUMNS = ("tipoproducto", "market_id", "banco", "period_month")


def _compute_versions(landed: DataFrame, large: bool) -> DataFrame:
    df = figure_versions(landed).select(*FIGURE_KEYS, *RECENCY_COLUMNS, "monto")
    if large:
        df = with_range_bands(df.distinct(), FIGURE_KEYS, RECENCY_COLUMNS)
    # Wrap in a struct to distinguish a null (unparseable) balance from "no previous row".
    balance = F.struct("monto")
    with_previous = look_back(
        df, FIGURE_KEYS, RECENCY_COLUMNS, lasts={"before": balance}
    )
    changes = with_previous.filter(~balance.eqNullSafe(F.col("before")))
    if large:
        changes = materialize(changes, "versions")
    numbered = look_back(
        changes, FIGURE_KEYS, RECENCY_COLUMNS, sums={"n_before": F.lit(1)}
    )
    with_valid_to = look_back(
        numbered,
        FIGURE_KEYS,
        RECENCY_COLUMNS,
        lasts={"valid_to": F.col("received_at")},
        descending=True,
    )
    return with_valid_to.select(
        *_FIGURE_COLUMNS,
        (F.col("n_before") + 1).cast("int").alias("version_no"),
        "monto",
        "report_id",
        F.col("received_at").alias("valid_from"),
        "valid_to",
        (F.col("monto") - F.col("before.monto")).alias("revision"),
    )


def build_balance_versions(landed: DataFrame) -> DataFrame:
    """Return every version of each balance with its validity interval and revision amount.

    Unchanged balances and duplicate rows do not create a new version.
    """
    return apply_by_group_size(landed, SERIES_KEYS, _compute_versions)


def build_type_history(landed: DataFrame) -> DataFrame:
    """Build validity intervals from each name's most frequent entity type per month."""
    df = (
        figure_versions(landed)
        .withColumn("tipo_entidad", type_key(F.col("tipo_entidad")))
        .select(
            "tipoproducto",
            "report_id",
            "row_no",
            "banco",
            "period_month",
            "tipo_entidad",
        )
        .distinct()
    )
    monthly_types = mode_per_group(df, ["period_month", "banco"], "tipo_entidad")
    month_window = Window.partitionBy("banco").orderBy("period_month")
    changed = ~F.col("tipo_entidad").eqNullSafe(
        F.lag("tipo_entidad").over(month_window)
    )
    intervals = (
        monthly_types.withColumn("changed", changed)
        .withColumn("spell", F.count_if("changed").over(month_window))
        .groupBy("banco", "spell", "tipo_entidad")
        .agg(F.min("period_month").alias("valid_from"), F.count("*").alias("n_months"))
    )
    valid_to = F.lead("valid_from").over(
        Window.partitionBy("banco").orderBy("valid_from")
    )
    return intervals.select(
        "banco", "valid_from", valid_to.alias("valid_to"), "tipo_entidad", "n_months"
    )


def get_changes_since(landed: DataFrame, cut_off: datetime.datetime) -> DataFrame:
    """Return the figures added, changed or withdrawn by rows received at or after ``cut_off``.

    Both snapshots are computed in one aggregation, so the rows are read and shuffled once.
    """
    recency = F.struct(*RECENCY_COLUMNS)
    before_cut_off = F.col("received_at") < local_time(cut_off)
    snapshots = (
        figure_versions(landed)
        .groupBy(*FIGURE_KEYS)
        .agg(
            F.max_by("monto", F.when(before_cut_off, recency)).alias("old_monto"),
            F.max_by("monto", recency).alias("new_monto"),
        )
    )
    old, new = F.col("old_monto"), F.col("new_monto")
    kind = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "withdrawn")
        .otherwise("changed")
    )
    return snapshots.filter(~old.eqNullSafe(new)).select(
        *_FIGURE_COLUMNS, kind.alias("change_kind"), old, new
    )
