"""Streaming jobs that update the published star schema and market totals from landed rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reportlake.execution import persisted, run_concurrently
from reportlake.functions.measures import total
from reportlake.incremental.star import IncrementalStarSchema
from reportlake.operators.figures import (
    FIGURE_KEYS,
    MARKET_MONTH_KEYS,
    figure_versions,
    repartition_versions,
    latest_versions,
)
from reportlake.operators.required import complete_rows, incomplete_rows
from reportlake.operators.skew import apply_by_group_size, task_count
from reportlake.operators.star import typed_rows
from reportlake.schemas import FACT, REPORT_COLUMNS
from reportlake.storage.batch_tables import BATCH_COLUMN, MergeTable, keep_latest_batch
from reportlake.streaming.base import StreamJob

_BALANCES_SCHEMA = (
    "tipoproducto string, market_id bigint, banco string, period_month date, monto decimal(10,2), "
    "report_id bigint, received_at timestamp_ntz, row_no int"
)
_TOTALS_SCHEMA = (
    "tipoproducto string, market_id bigint, period_month date, n_institutions bigint, "
    "total_monto decimal(20,2)"
)


class StarRefresh(StreamJob):
    """Appends new rows to the ``published`` star schema; rows with nulls go to ``quarantine``."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.published = IncrementalStarSchema(spark, f"{path}/published")
        self.quarantine = IncrementalStarSchema(spark, f"{path}/quarantine")

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        return typed_rows(batch_df.select("tipoproducto", *REPORT_COLUMNS))

    def store(self, prepared_df: DataFrame, batch_id: int) -> None:
        filters = {self.published: complete_rows, self.quarantine: incomplete_rows}
        run_concurrently(
            self.spark,
            lambda star: star.add(batch_id, prepared_df, filters[star]),
            filters,
        )

    def read(self) -> DataFrame:
        return self.published.read(FACT).drop(BATCH_COLUMN)


class MarketTotals(StreamJob):
    """Maintains totals per product, market and month. Corrections replace earlier versions."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = StructType.fromDDL(_BALANCES_SCHEMA)
        self._figures = MergeTable(
            spark, f"{path}/figures", schema, latest_versions, "period_month"
        )
        schema = StructType.fromDDL(_TOTALS_SCHEMA)
        self._totals = MergeTable(
            spark, f"{path}/totals", schema, keep_latest_batch(MARKET_MONTH_KEYS)
        )

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        def keep_latest(df: DataFrame, is_large: bool) -> DataFrame:
            return latest_versions(
                df if is_large else repartition_versions(df, task_count(batch_df))
            )

        balances = figure_versions(batch_df).select(*self._figures.schema.names)
        return apply_by_group_size(balances, FIGURE_KEYS, keep_latest)

    def store(self, prepared_df: DataFrame, batch_id: int) -> None:
        is_first_batch = not self._figures.batches()
        self._figures.append(batch_id, prepared_df)
        # If all of a market's balances are retracted, a count of 0 tombstones its previous total.
        aggregates = F.count("monto").alias("n_institutions"), total("monto").alias(
            "total_monto"
        )
        if is_first_batch:
            self._totals.append(
                batch_id, prepared_df.groupBy(*MARKET_MONTH_KEYS).agg(*aggregates)
            )
            return
        with persisted(
            prepared_df.select(*MARKET_MONTH_KEYS).distinct()
        ) as affected_keys:
            by_market_month = self._figures.read_matching(affected_keys).groupBy(
                *MARKET_MONTH_KEYS
            )
            self._totals.append(batch_id, by_market_month.agg(*aggregates))

    def read(self) -> DataFrame:
        return self._totals.read().filter(F.col("n_institutions") > 0)
