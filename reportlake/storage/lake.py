"""The data lake: datasets at ``<root>/datalake/<ZONE>/<source>/<dataset>``."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Self
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reportlake.execution import run_concurrently
from reportlake.storage import files
from reportlake.storage.scratch import new_scratch_path

logger = logging.getLogger(__name__)

# Zones in pipeline order, followed by the zones for rejected records and exports.
WORKLOAD = "WORKLOAD"
LANDING = "LANDING"
CURATED = "CURATED"
FUNCTIONAL = "FUNCTIONAL"
WAREHOUSE = "WAREHOUSE"
QUARANTINE = "QUARANTINE"
EXPORT = "EXPORT"


@dataclass
class Lake:
    """Reads and writes one source's datasets in a data lake.

    With a ``run_id``, every completed write is recorded, and a later ``Lake`` with the same ID
    skips it. The completion marker is a file inside the dataset, so overwriting the data also
    removes the marker. ``written`` lists the (zone, dataset) pairs that this instance wrote.
    """

    spark: SparkSession
    root: str
    source: str
    run_id: str | None = None
    written: list[tuple[str, str]] = field(default_factory=list, init=False)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Return a new, empty lake in the session's scratch space."""
        return cls(spark, new_scratch_path(spark, "lake"), "reports")

    def zone_path(self, zone: str) -> str:
        """Return the base path of this source's datasets in a zone."""
        return f"{self.root}/datalake/{zone}/{self.source}"

    def path(self, zone: str, dataset: str) -> str:
        """Return the path of a dataset."""
        return f"{self.zone_path(zone)}/{dataset}"

    def read(self, zone: str, dataset: str, schema: StructType) -> DataFrame:
        """Read a Parquet dataset."""
        return self.spark.read.schema(schema).parquet(self.path(zone, dataset))

    def read_parts(self, zone: str, dataset: str, schema: StructType) -> DataFrame:
        """Read a dataset's ``*.parquet`` files, ignoring any other files in its folder."""
        reader = self.spark.read.schema(schema)
        return reader.parquet(self.path(zone, dataset), pathGlobFilter="*.parquet")

    def write(self, zone: str, dataset: str, df: DataFrame) -> DataFrame:
        """Overwrite a Parquet dataset and read it back."""
        writer = df.write.mode("overwrite")
        self.once(zone, dataset, lambda: writer.parquet(self.path(zone, dataset)))
        return self.read(zone, dataset, df.schema)

    def write_all(
        self, zone: str, datasets: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Overwrite several datasets in a zone concurrently and read them back."""
        return run_concurrently(
            self.spark, lambda name: self.write(zone, name, datasets[name]), datasets
        )

    def is_complete(self, zone: str, dataset: str) -> bool:
        """Return whether the dataset has a completion marker for this run."""
        return bool(self.run_id) and files.exists(
            self.spark, self._record(zone, dataset)
        )

    def once(self, zone: str, dataset: str, write_fn: Callable[[], None]) -> None:
        """Call ``write_fn`` unless this run has already written the dataset."""
        if self.is_complete(zone, dataset):
            logger.info(
                "%s/%s is complete in run %s; keeping it", zone, dataset, self.run_id
            )
            return
        write_fn()
        if self.run_id:
            files.touch(self.spark, self._record(zone, dataset))
        self.written.append((zone, dataset))

    def _record(self, zone: str, dataset: str) -> str:
        # A warehouse table has no lake folder, so its marker is stored with its source dataset.
        folder = self.path(FUNCTIONAL if zone == WAREHOUSE else zone, dataset)
        return f"{folder}/_{zone}_COMPLETE.{quote(self.run_id, safe='')}"
