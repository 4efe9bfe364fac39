"""Streaming ingestion: workbooks to long-format rows, and text lines to LANDING and CURATED."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reportlake.plans.extraction import (
    inspect_workbooks,
    long_reports,
    refused_workbooks,
)
from reportlake.plans.zones import Datasets, curated_rows
from reportlake.schemas import REPORT_SCHEMA
from reportlake.sources.listing import Folder
from reportlake.sources.workbooks import list_workbooks, read_listed_workbooks
from reportlake.storage.batch_tables import BATCH_COLUMN, AppendTable
from reportlake.storage.lake import CURATED, LANDING, Lake
from reportlake.streaming.base import StreamJob, stream_writer

_ORIGIN_SCHEMA = (
    "workbook string, row_no int, received_at timestamp_ntz, tipoproducto string"
)
_REJECTED_SCHEMA = "workbook string, status string, problem string"
_SEEN_FILES_SCHEMA = "path string, length bigint, modified timestamp"


class WorkbookExtraction(StreamJob):
    """Appends long-format rows from new workbooks and records rejected workbooks in ``refused``."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        long_schema = StructType([*StructType.fromDDL(_ORIGIN_SCHEMA), *REPORT_SCHEMA])
        self._rows = AppendTable(spark, f"{path}/rows", long_schema)
        self.refused = AppendTable(
            spark, f"{path}/refused", StructType.fromDDL(_REJECTED_SCHEMA)
        )

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        return inspect_workbooks(batch_df)

    def store(self, prepared_df: DataFrame, batch_id: int) -> None:
        self.refused.append(batch_id, refused_workbooks(prepared_df))
        self._rows.append(batch_id, long_reports(prepared_df))

    def read(self) -> DataFrame:
        return self._rows.read().drop(BATCH_COLUMN)


class FolderWatch(WorkbookExtraction):
    """Polls a folder and extracts each new workbook exactly once. Empty files are also reported.

    Seen files are tracked in a table, so neither they nor the folder listing are collected to the
    driver. A batch's files are recorded before they are read, so a retry processes the same files.
    """

    def __init__(self, spark: SparkSession, path: str, folder: str):
        super().__init__(spark, path)
        self._folder = Folder(spark, folder)
        self._seen = AppendTable(
            spark, f"{path}/seen", StructType.fromDDL(_SEEN_FILES_SCHEMA)
        )

    def poll(self) -> None:
        """Retry any interrupted batch, then ingest new files."""
        last_batch_id = max(self._seen.batches(), default=-1)
        if last_batch_id > max(self._rows.batches(), default=-1):
            self._extract(last_batch_id)
        new_files = list_workbooks(self._folder).join(
            self._seen.read(), "path", "left_anti"
        )
        if not new_files.isEmpty():
            self._seen.append(last_batch_id + 1, new_files)
            self._extract(last_batch_id + 1)

    def _extract(self, batch_id: int) -> None:
        batch_files = self._seen.read().filter(F.col(BATCH_COLUMN) == batch_id)
        self.process(read_listed_workbooks(self._folder, batch_files), batch_id)


def start_zone_streams(
    sources: Datasets, lake: Lake, every: str | None = None
) -> list[StreamingQuery]:
    """Append each product's stream of report rows to LANDING and then CURATED, exactly once.

    ``sources`` comes from ``parse_lines`` or ``stream_deliveries``. Each dataset is a file sink
    with its own checkpoint. Don't share ``lake.source`` with batch runs, which overwrite datasets.
    """

    def start_queries(zone: str, streams: Datasets) -> list[StreamingQuery]:
        return [
            stream_writer(df, lake.path(zone, f"_checkpoints/{product}"), every)
            .format("parquet")
            .start(lake.path(zone, product))
            for product, df in streams.items()
        ]

    landing_queries = start_queries(LANDING, sources)
    if not every:
        # An availableNow query only sees data present at startup, so LANDING must finish first.
        for query in landing_queries:
            query.awaitTermination()
    reader = lake.spark.readStream.schema(REPORT_SCHEMA)
    landing_streams = {
        product: reader.parquet(lake.path(LANDING, product)) for product in sources
    }
    return landing_queries + start_queries(CURATED, curated_rows(landing_streams))
