"""Incrementally loaded star schema whose contents always match a full rebuild."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from reportlake.execution import run_concurrently
from reportlake.functions.periods import period_month
from reportlake.operators.star import typed_rows
from reportlake.schemas import FACT, STAR_SCHEMAS
from reportlake.storage.batch_tables import AppendTable

_MONTH_COLUMN = "period_month"


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn(_MONTH_COLUMN, period_month(F.col("periodo")))


class IncrementalStarSchema:
    """The fact table and both dimension tables stored under ``path``.

    The fact table is partitioned by month, so finding a batch's new rows scans only the months
    present in the batch rather than the full history.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._tables = {
            name: AppendTable(spark, f"{path}/{name}", schema)
            for name, schema in STAR_SCHEMAS.items()
        }
        fact_schema = StructType(
            [*STAR_SCHEMAS[FACT], StructField(_MONTH_COLUMN, DateType())]
        )
        self._tables[FACT] = AppendTable(
            spark, f"{path}/{FACT}", fact_schema, _MONTH_COLUMN
        )

    def read(self, dataset: str) -> DataFrame:
        """Read a dataset, including the ``batch`` that inserted each row."""
        return self._tables[dataset].read().drop(_MONTH_COLUMN)

    def loaded_batches(self) -> set[int]:
        """Return the IDs of the batches fully loaded into all three datasets."""
        return set.intersection(
            *(set(table.batches()) for table in self._tables.values())
        )

    def add(
        self,
        batch: int,
        df: DataFrame,
        row_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append new typed rows to each dataset, skipping datasets that already have this batch.

        ``row_filter`` is applied after ``df`` is projected to each dataset's columns.
        """

        def append_to_table(name: str) -> None:
            table = self._tables[name]
            table_df = df.select(*STAR_SCHEMAS[name].names)
            if row_filter:
                table_df = row_filter(table_df)
            table.append_new(batch, _with_month(table_df) if name == FACT else table_df)

        run_concurrently(self._spark, append_to_table, self._tables)

    def load(self, batches: Mapping[int, DataFrame]) -> None:
        """Load batches of landed rows in batch ID order, skipping those already fully loaded."""
        for batch in sorted(batches.keys() - self.loaded_batches()):
            self.add(batch, typed_rows(batches[batch]))
