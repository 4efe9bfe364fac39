"""Deterministic sampling of landed rows for manual checks against the source reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reportlake.operators.grouping import attach
from reportlake.schemas import REPORT_COLUMNS
from reportlake.storage.scratch import materialize

_STRATUM_KEYS = ("tipoproducto", "tipo_entidad")
_ROW_KEYS = ("tipoproducto", "report_id", "row_no")
_BAND_BITS = 14


def stratified_sample(
    landed_df: DataFrame, one_in: int = 100, seed: int = 0
) -> DataFrame:
    """Sample exactly ``ceil(n / one_in)`` of the n distinct rows per product and institution type.

    The rows with the lowest seeded hash of their key are selected. Rows are bucketed by the hash's
    leading bits, and the bucket counts show which buckets contain sampled rows. Only those buckets
    are shuffled with all their columns and sorted, each independently.
    """
    hashed_df = landed_df.withColumn(
        "lot", F.xxhash64(*_ROW_KEYS, F.lit(seed))
    ).withColumn("band", F.shiftright("lot", 64 - _BAND_BITS))
    bucket_keys = [*_STRATUM_KEYS, "band"]
    counts_df = (
        hashed_df.select(*bucket_keys, "report_id", "row_no")
        .distinct()
        .groupBy(*bucket_keys)
        .count()
    )
    stratum_window = Window.partitionBy(*_STRATUM_KEYS)
    buckets_df = counts_df.select(
        *bucket_keys,
        F.sum("count").over(stratum_window).alias("stratum_rows"),
        (F.sum("count").over(stratum_window.orderBy("band")) - F.col("count")).alias(
            "drawn_before"
        ),
    )
    stratum_rows = F.col("stratum_rows")
    selected_buckets_df = materialize(
        buckets_df.filter(F.col("drawn_before") * one_in < stratum_rows), "lots"
    )

    bucket_rank = (
        F.row_number().over(Window.partitionBy(*bucket_keys).orderBy("lot", *_ROW_KEYS))
        - 1
    )
    ranked_df = (
        attach(hashed_df, selected_buckets_df, bucket_keys)
        .distinct()
        .withColumn("in_band", bucket_rank)
    )
    return ranked_df.filter(
        (F.col("drawn_before") + F.col("in_band")) * one_in < stratum_rows
    ).select(*_ROW_KEYS, "received_at", *REPORT_COLUMNS, "stratum_rows")
