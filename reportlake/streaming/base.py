"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reportlake.execution import persisted


def stream_writer(
    df: DataFrame, checkpoint_dir: str, every: str | None
) -> DataStreamWriter:
    """Return a writer triggered at an interval (e.g. ``"5 minutes"``), or else ``availableNow``."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return df.writeStream.option("checkpointLocation", checkpoint_dir).trigger(
        **trigger
    )


class StreamJob(ABC):
    """A ``foreachBatch`` job that stores its tables and checkpoint under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @abstractmethod
    def prepare(self, batch_df: DataFrame) -> DataFrame:
        """Transform a micro-batch into the input for :meth:`store`. The result is computed once."""

    @abstractmethod
    def store(self, prepared_df: DataFrame, batch_id: int) -> None:
        """Update the tables. After a failure, this is retried with the same batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Prepare and store one micro-batch."""
        with persisted(self.prepare(batch_df)) as prepared_df:
            self.store(prepared_df, batch_id)

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start from the checkpoint. Without ``every``, stop after processing available data."""
        writer = stream_writer(stream, f"{self.path}/_checkpoint", every)
        return writer.foreachBatch(self.process).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream).awaitTermination()
        return self.read()
