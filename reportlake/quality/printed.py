"""Validate reported shares and ranks against the balances in the same report.

A *ranking* is one period of one product's report. If an institution appears more than once in a
ranking, only its first row is used.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportlake.functions.measures import percent
from reportlake.operators.grouping import first_per_group, with_group_aggregates
from reportlake.operators.ordered import with_rank
from reportlake.operators.skew import apply_by_group_size
from reportlake.operators.star import typed_rows
from reportlake.storage.scratch import materialize

_RANKING_KEYS = ("report_id", "periodo", "tipoproducto")
_ENTRY_COLUMNS = ("tipoproducto", "report_id", "row_no", "periodo", "banco", "monto")


def _checkable_entries(
    df: DataFrame, large_groups: bool, reported_column: str
) -> DataFrame:
    """Return the entries of rankings whose balances all parse, with each ranking's ``total``."""
    typed_df = typed_rows(
        df if large_groups else df.repartition(*_RANKING_KEYS)
    ).select(*_ENTRY_COLUMNS, reported_column)
    entries_df = first_per_group(typed_df, [*_RANKING_KEYS, "banco"], ["row_no"])
    aggregates = {
        "readable": F.every(F.col("monto").isNotNull()),
        "total": F.sum("monto"),
    }
    if large_groups:
        entries_df = materialize(entries_df, "entries")
    return with_group_aggregates(
        entries_df, _RANKING_KEYS, aggregates, large_groups=large_groups
    ).filter("readable")


def find_share_mismatches(
    landed_df: DataFrame, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Return entries whose reported share is off by more than ``tolerance`` percentage points."""
    monto, total = F.col("monto"), F.col("total")
    # Multiply both sides by the total to avoid division and keep the comparison exact.
    exceeds_tolerance = (
        F.abs(F.col("participacion") * total - monto * 100) > total * tolerance
    )

    def check_shares(df: DataFrame, large_groups: bool) -> DataFrame:
        entries_df = _checkable_entries(df, large_groups, "participacion")
        return entries_df.filter((total > 0) & exceeds_tolerance).select(
            *_ENTRY_COLUMNS,
            "participacion",
            percent(monto, total).alias("computed_share")
        )

    return apply_by_group_size(
        landed_df.filter(F.col("periodo").isNotNull()), _RANKING_KEYS, check_shares
    )


def find_rank_mismatches(landed_df: DataFrame) -> DataFrame:
    """Return entries with a positive balance whose reported rank differs from the computed rank."""

    def check_ranks(df: DataFrame, large_groups: bool) -> DataFrame:
        entries_df = _checkable_entries(df, large_groups, "ranking").filter(
            F.col("monto") > 0
        )
        if large_groups:
            entries_df = materialize(
                entries_df.select(*_ENTRY_COLUMNS, "ranking"), "entries"
            )
        ranked_df = with_rank(
            entries_df,
            _RANKING_KEYS,
            "monto",
            "computed_rank",
            large_groups=large_groups,
        )
        return ranked_df.filter(F.col("ranking") != F.col("computed_rank")).select(
            *_ENTRY_COLUMNS, "ranking", F.col("computed_rank").cast("int")
        )

    return apply_by_group_size(
        landed_df.filter(F.col("periodo").isNotNull()), _RANKING_KEYS, check_ranks
    )
