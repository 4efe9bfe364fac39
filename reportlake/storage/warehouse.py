"""The warehouse: the three typed star schema tables, registered in the Spark catalog.

Each load writes to a new folder and then updates the table's location, so the previous data stays
readable during a load and after a failed one.
"""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from typing import Self
from urllib.parse import unquote

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from reportlake.execution import run_concurrently
from reportlake.schemas import STAR_SCHEMAS
from reportlake.storage import files
from reportlake.storage.scratch import new_scratch_path

_NEVER_LOADED = "empty"


def table_name(dataset: str) -> str:
    """Return the warehouse table name for a star schema dataset."""
    return f"tbl_{dataset}"


def _require_not_null(dataset: str, column: StructField) -> Column:
    null_error = F.raise_error(
        F.lit(f"{table_name(dataset)}.{column.name} must not be null")
    )
    return F.coalesce(F.col(column.name).cast(column.dataType), null_error).alias(
        column.name
    )


class Warehouse:
    """A catalog schema. ``location`` sets its storage path if it has to be created."""

    def __init__(self, spark: SparkSession, schema: str, location: str | None = None):
        self.spark = spark
        self.schema = schema
        self.location = location
        self._loads: dict[str, files.CommittedFolders] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Return a new, empty warehouse in the session's scratch space."""
        return cls(
            spark,
            f"reportlake_{uuid.uuid4().hex}",
            new_scratch_path(spark, "warehouse"),
        )

    def create_tables(self) -> None:
        """Create the schema and the three tables if they do not exist.

        A table missing from the catalog is restored from its latest committed load.
        """
        statement = "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:schema)"
        if self.location:
            statement += " LOCATION :location"
        self.spark.sql(statement, {"schema": self.schema, "location": self.location})
        for dataset, schema in STAR_SCHEMAS.items():
            loads = self._loads_of(dataset)
            location = max(loads.committed(), default=f"{loads.parent}/{_NEVER_LOADED}")
            files.make_folder(self.spark, location)
            columns = ", ".join(
                f"{column.name} {column.dataType.simpleString()} NOT NULL"
                for column in schema
            )
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:table) ({columns}) "
                "USING parquet LOCATION :location",
                {"table": self._table(dataset), "location": location},
            )

    def load(self, dataset: str, df: DataFrame) -> None:
        """Atomically overwrite a table. Columns are matched by name, and nulls raise an error."""
        with self.staged({dataset: df}) as folders:
            self.switch(dataset, folders[dataset])

    @contextmanager
    def staged(self, datasets: Mapping[str, DataFrame]) -> Iterator[dict[str, str]]:
        """Stage several datasets concurrently and yield their folders for :meth:`switch`."""

        def new_staging_folder(dataset: str) -> str:
            loads = self._loads_of(dataset)
            version = 1 + max(
                (int(path.split("-")[-2]) for path in loads.committed()), default=0
            )
            return stack.enter_context(
                loads.new(f"load-{version:08}-{uuid.uuid4().hex}")
            )

        def write_dataset(dataset: str) -> None:
            columns = (
                _require_not_null(dataset, column) for column in STAR_SCHEMAS[dataset]
            )
            datasets[dataset].select(*columns).write.parquet(folders[dataset])

        with ExitStack() as stack:
            folders = {dataset: new_staging_folder(dataset) for dataset in datasets}
            run_concurrently(self.spark, write_dataset, datasets)
            yield folders

    def switch(self, dataset: str, folder: str) -> None:
        """Commit a staged folder and set it as the table's location."""
        loads = self._loads_of(dataset)
        loads.commit(folder)
        try:
            self.spark.sql(
                "ALTER TABLE IDENTIFIER(:table) SET LOCATION :location",
                {"table": self._table(dataset), "location": folder},
            )
        except PySparkException:
            # Roll back, or a table later lost from the catalog would be restored from this load.
            loads.retire(folder)
            raise

    def read(self, dataset: str) -> DataFrame:
        """Read a dataset's warehouse table."""
        return self.spark.table(self._table(dataset))

    def superseded_folders(self, dataset: str) -> list[str]:
        """Return previous load folders, for a retention job to delete once no reader needs them."""
        return self._loads_of(dataset).committed()[:-1]

    def _loads_of(self, dataset: str) -> files.CommittedFolders:
        if not self._loads:
            root = unquote(self.spark.catalog.getDatabase(self.schema).locationUri)
            self._loads = {
                name: files.CommittedFolders(
                    self.spark, f"{root}/{table_name(name)}", "load-*"
                )
                for name in STAR_SCHEMAS
            }
        return self._loads[dataset]

    def _table(self, dataset: str) -> str:
        return f"{self.schema}.{table_name(dataset)}"
