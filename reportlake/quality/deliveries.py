"""Checks on market deliveries: duplicate reports, missing months and arrival delays."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reportlake.functions.periods import period_date, period_month
from reportlake.layouts import STANDARD_LAYOUTS
from reportlake.operators.grouping import with_group_aggregates
from reportlake.plans.extraction import by_file_name
from reportlake.schemas import PRODUCTS, REPORT_COLUMNS
from reportlake.sources.workbooks import decode_sheets
from reportlake.storage.scratch import materialize

_FILE_KEYS = ("tipoproducto", "report_id")
_CONTENT_COLUMNS = ("row_no", "market_id", *REPORT_COLUMNS)
_DIGEST_PARTS = 4


def _row_digest(columns: Sequence[str]) -> Column:
    """Return a row's SHA-256 digest. Values are length-prefixed so the encoding is unambiguous."""
    values = [F.col(name).cast("string") for name in columns]
    parts = [
        part
        for value in values
        for part in (F.coalesce(F.octet_length(value), F.lit(-1)), value)
    ]
    return F.unhex(F.sha2(F.concat_ws(":", *parts), 256))


def _file_fingerprints(landed_df: DataFrame) -> DataFrame:
    """Compute a 256-bit fingerprint per file by XORing the hashes of its distinct rows.

    XOR is order-independent and supports partial aggregation, so a file's rows never need to be
    collected into one partition.
    """
    digest = _row_digest(_CONTENT_COLUMNS).alias("digest")
    digests_df = landed_df.groupBy(*_FILE_KEYS, digest).agg(
        F.min("received_at").alias("received_at")
    )
    hash_parts = [
        F.bit_xor(F.xxhash64(F.lit(salt), "digest")) for salt in range(_DIGEST_PARTS)
    ]
    return digests_df.groupBy(*_FILE_KEYS).agg(
        F.array(*hash_parts).alias("fingerprint"),
        F.count("*").alias("n_rows"),
        F.min("received_at").alias("received_at"),
    )


def find_duplicate_files(landed_df: DataFrame) -> DataFrame:
    """Return row-for-row duplicates of an earlier file of the product, with the original's id."""
    aggregates = {
        "original_report_id": F.min_by(
            "report_id", F.struct("received_at", "report_id")
        )
    }
    fingerprints_df = materialize(_file_fingerprints(landed_df), "fingerprints")
    files_df = with_group_aggregates(
        fingerprints_df, ["fingerprint", "tipoproducto"], aggregates
    )
    return files_df.filter(F.col("report_id") != F.col("original_report_id")).select(
        *_FILE_KEYS, "received_at", "original_report_id", "n_rows"
    )


def find_duplicate_workbooks(workbooks_df: DataFrame) -> DataFrame:
    """Return workbooks whose report sheet duplicates an earlier one, with the first delivery.

    Sheets are compared by a SHA-256 digest of their non-empty cells. It is computed in the same
    stage that decodes them, so no cell data is shuffled.
    """
    sheet = by_file_name(STANDARD_LAYOUTS, lambda layout: layout.sheet)
    non_empty_rows = F.filter("rows", lambda row: F.array_size(row.runs) > 0)
    content = F.transform(non_empty_rows, lambda row: row.dropFields("next_idx"))
    digests_df = (
        decode_sheets(workbooks_df.filter(sheet.isNotNull()), F.array(sheet))
        .filter(F.array_size(non_empty_rows) > 0)
        .select(
            "workbook",
            by_file_name(STANDARD_LAYOUTS, lambda layout: layout.product).alias(
                "tipoproducto"
            ),
            "received_at",
            F.unhex(F.sha2(F.to_json(content), 256)).alias("digest"),
        )
    )
    aggregates = {"first": F.min(F.struct("received_at", "workbook"))}
    with_first_df = with_group_aggregates(
        materialize(digests_df, "digests"), ["digest", "tipoproducto"], aggregates
    )
    return with_first_df.filter(F.col("workbook") != F.col("first.workbook")).select(
        "workbook",
        "tipoproducto",
        "received_at",
        F.col("first.workbook").alias("first_workbook"),
        F.col("first.received_at").alias("first_received_at"),
    )


def find_missing_months(landed_df: DataFrame, markets_df: DataFrame) -> DataFrame:
    """Return each range of consecutive months in which a market has no rows for a product.

    The expected months are those reported by any market. They are collected into one sorted array,
    whose size is bounded by the calendar. Gaps are found between a market's successive reported
    months, and a sentinel after the last expected month closes any trailing gap.
    """
    periods_df = landed_df.select("market_id", "tipoproducto", "periodo").distinct()
    months_df = periods_df.withColumn("month", period_month(F.col("periodo"))).drop(
        "periodo"
    )
    coverage_df = materialize(months_df.filter(F.col("month").isNotNull()), "coverage")
    expected_months = coverage_df.agg(F.array_sort(F.collect_set("month"))).scalar()

    partition_keys = ["market_id", "tipoproducto"]
    reported_df = coverage_df.join(markets_df, "market_id", "left_semi").select(
        *partition_keys,
        F.array_position(expected_months, F.col("month")).cast("int").alias("at"),
    )
    sentinels_df = markets_df.withColumn(
        "tipoproducto", F.explode(F.lit(list(PRODUCTS)))
    ).select(*partition_keys, (F.size(expected_months) + 1).alias("at"))
    previous_position = F.lag("at", default=0).over(
        Window.partitionBy(*partition_keys).orderBy("at")
    )
    positions_df = reported_df.unionByName(sentinels_df).withColumn(
        "previous", previous_position
    )
    n_months = F.col("at") - F.col("previous") - 1
    return positions_df.filter(n_months > 0).select(
        *partition_keys,
        F.element_at(expected_months, F.col("previous") + 1).alias("first_month"),
        F.element_at(expected_months, F.col("at") - 1).alias("last_month"),
        n_months.cast("long").alias("n_months"),
    )


def arrival_delays(landed_df: DataFrame) -> DataFrame:
    """Summarize days from a report's last period to its first arrival, per product and market."""
    group_keys = ["tipoproducto", "market_id"]
    files_df = (
        landed_df.withColumn("day", period_date(F.col("periodo")))
        .filter(F.col("day").isNotNull())
        .groupBy(*group_keys, "report_id")
        .agg(
            F.max("day").alias("closing_day"),
            F.min("received_at").cast("date").alias("arrival"),
        )
    )
    reports_df = files_df.groupBy(*group_keys, "closing_day").agg(
        F.count("*").alias("editions"),
        F.datediff(F.min("arrival"), "closing_day").alias("delay"),
    )
    return reports_df.groupBy(*group_keys).agg(
        F.count("*").alias("n_reports"),
        F.sum("editions").alias("n_editions"),
        F.median("delay").alias("median_delay"),
        F.max("delay").alias("max_delay"),
    )
