"""Streaming jobs that monitor ingestion: daily volumes and reports still missing a file."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reportlake.functions.measures import PLACEHOLDER
from reportlake.operators.required import any_null
from reportlake.schemas import DEPOSITS, LOANS, MEASURES, REPORT_COLUMNS
from reportlake.storage.batch_tables import AppendTable, MergeTable, keep_latest_batch
from reportlake.streaming.base import StreamJob

_DAY_KEYS = ("received_month", "tipoproducto", "received_on")
_DAY_KEYS_SCHEMA = "received_month date, tipoproducto string, received_on date"
_QUALITY_COUNTS_SCHEMA = "n_marker_rows bigint, n_incomplete_rows bigint"
_RECEIPTS_SCHEMA = (
    f"{_DAY_KEYS_SCHEMA}, report_id bigint, n_rows bigint, {_QUALITY_COUNTS_SCHEMA}"
)
_DAILY_INTAKE_SCHEMA = (
    f"{_DAY_KEYS_SCHEMA}, n_rows bigint, n_reports bigint, {_QUALITY_COUNTS_SCHEMA}"
)
_REPORT_STATUS_SCHEMA = (
    "report_id bigint, loans_at timestamp_ntz, deposits_at timestamp_ntz, "
    "status string, completed_at timestamp_ntz"
)


class DailyIntake(StreamJob):
    """Counts received rows, reports, placeholder rows and incomplete rows per product and day.

    A report may span micro-batches, so daily counts are not additive. Each batch logs its counts
    per report, and the affected days are recomputed from that log.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        log_schema = StructType.fromDDL(_RECEIPTS_SCHEMA)
        daily_schema = StructType.fromDDL(_DAILY_INTAKE_SCHEMA)
        self._receipts = AppendTable(
            spark, f"{path}/receipts", log_schema, "received_month"
        )
        self._days = MergeTable(
            spark, f"{path}/days", daily_schema, keep_latest_batch(_DAY_KEYS)
        )

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        day = F.col("received_at").cast("date")
        has_placeholder = reduce(
            or_, (F.col(name).contains(PLACEHOLDER) for name in MEASURES)
        )
        return (
            batch_df.withColumns(
                {"received_on": day, "received_month": F.trunc(day, "month")}
            )
            .groupBy(*_DAY_KEYS, "report_id")
            .agg(
                F.count("*").alias("n_rows"),
                F.count_if(has_placeholder).alias("n_marker_rows"),
                F.count_if(any_null(REPORT_COLUMNS)).alias("n_incomplete_rows"),
            )
        )

    def store(self, prepared_df: DataFrame, batch_id: int) -> None:
        self._receipts.append(batch_id, prepared_df)
        report_counts = self._receipts.read_matching(prepared_df.select(*_DAY_KEYS))
        sums = [
            F.sum(name).alias(name)
            for name in ("n_rows", "n_marker_rows", "n_incomplete_rows")
        ]
        n_reports = F.count_distinct("report_id").alias("n_reports")
        self._days.append(
            batch_id, report_counts.groupBy(*_DAY_KEYS).agg(n_reports, *sums)
        )

    def read(self) -> DataFrame:
        return self._days.read().drop("received_month")


def _aggregate_report_status(arrivals: DataFrame) -> DataFrame:
    loans_at = F.min("loans_at")
    deposits_at = F.min("deposits_at")
    is_complete = loans_at.isNotNull() & deposits_at.isNotNull()
    pending_status = F.when(loans_at.isNull(), "awaiting_loans").otherwise(
        "awaiting_deposits"
    )
    return arrivals.groupBy("report_id").agg(
        loans_at.alias("loans_at"),
        deposits_at.alias("deposits_at"),
        F.when(is_complete, "complete").otherwise(pending_status).alias("status"),
        F.when(is_complete, F.greatest(loans_at, deposits_at)).alias("completed_at"),
    )


class ReportPairing(StreamJob):
    """Tracks the first arrival of each report's two files and whether the report is complete."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = StructType.fromDDL(_REPORT_STATUS_SCHEMA)
        self._reports = MergeTable(
            spark, f"{path}/reports", schema, _aggregate_report_status
        )

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        product = F.col("tipoproducto")
        received_at = F.col("received_at")
        return _aggregate_report_status(
            batch_df.select(
                "report_id",
                F.when(product == LOANS, received_at).alias("loans_at"),
                F.when(product == DEPOSITS, received_at).alias("deposits_at"),
            )
        )

    def store(self, prepared_df: DataFrame, batch_id: int) -> None:
        self._reports.append(batch_id, prepared_df)

    def read(self) -> DataFrame:
        return self._reports.read()
