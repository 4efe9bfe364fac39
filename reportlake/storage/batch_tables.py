"""Incrementally updated Parquet tables that stay readable when a batch fails.

Data is never overwritten. Each batch is written to its own folder, a *segment*, which becomes
visible only once it contains a commit marker. Whenever eight segments of one generation
accumulate, they are compacted into one segment of the next generation. The segment count and the
write amplification therefore grow logarithmically with the number of batches.

A table supports one writer at a time, and batch IDs must be increasing. Its partition column, if
any, must have low cardinality, such as calendar months.
"""

import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from reportlake.execution import persisted
from reportlake.operators.grouping import attach, first_per_group
from reportlake.storage import files

MergeRule = Callable[[DataFrame], DataFrame]

BATCH_COLUMN = "batch"

_SEGMENT_COLUMN = "piece"
_SEGMENTS_PER_MERGE = 8
_MAX_FILE_ROWS = 5_000_000


class _Segment(NamedTuple):
    first: int
    last: int
    generation: int
    folder: str


def keep_latest_batch(keys: Sequence[str]) -> MergeRule:
    """Return a merge rule that keeps the row from the latest batch for each key."""
    return lambda df: first_per_group(df, keys, [F.desc(BATCH_COLUMN)])


class AppendTable:
    """A table that appends each batch exactly once, based on its batch ID."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._partitioning = [partition_by] if partition_by else []
        self._folders = files.CommittedFolders(spark, path, f"{_SEGMENT_COLUMN}=*")

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return [
            batch_id
            for seg in self._pieces()
            for batch_id in range(seg.first, seg.last + 1)
        ]

    def read(self) -> DataFrame:
        """Return all rows, each with the ID of the ``batch`` that added it."""
        return self._current(self._scan(self._pieces()))

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows that match ``keys_df``, using all of its columns as join keys.

        ``keys_df`` must include the partition column and should be persisted: it is materialized
        here, so Spark knows its size and, if it is small, can broadcast it to avoid a shuffle.
        """
        df = self._scan(self._pieces())
        for name in self._partitioning:
            column = F.col(name).cast("string")
            values = [
                row[0]
                for row in keys_df.select(name).distinct().select(column).collect()
            ]
            predicate = column.isin([value for value in values if value is not None])
            df = df.filter(predicate | column.isNull() if None in values else predicate)
        if not self._partitioning:
            keys_df.count()
        return self._current(attach(df, keys_df, keys_df.columns, "left_semi"))

    def append(self, batch_id: int, df: DataFrame, *, rebalance: bool = True) -> None:
        """Append a batch unless it has already been committed.

        With ``rebalance=False`` there is no shuffle, and files follow the partitioning of ``df``.
        """
        if not any(
            segment.first <= batch_id <= segment.last for segment in self._pieces()
        ):
            self._write(
                batch_id,
                batch_id,
                0,
                df.withColumn(BATCH_COLUMN, F.lit(batch_id)),
                rebalance,
            )
        while (
            len(latest_segments := self._pieces()[-_SEGMENTS_PER_MERGE:])
            == _SEGMENTS_PER_MERGE
        ):
            if latest_segments[0].generation > latest_segments[-1].generation:
                break
            self._merge(latest_segments, self._current)

    def append_new(self, batch_id: int, df: DataFrame) -> None:
        """Deduplicate ``df`` and append the rows that are not already in the table."""
        incoming = df.select(*self.schema.names).distinct()
        if not self._pieces():
            return self.append(batch_id, incoming)
        with persisted(incoming):
            existing = self.read_matching(incoming)
            return self.append(
                batch_id, attach(incoming, existing, incoming.columns, "left_anti")
            )

    def compact(self, rule: MergeRule = lambda df: df) -> None:
        """Compact all segments into one, keeping only the rows returned by ``rule``."""
        if segments := self._pieces():
            self._merge(segments, lambda df: rule(self._current(df)))

    def rewrite(self, rule: MergeRule) -> None:
        """Like :meth:`compact`, but with no shuffles other than those in ``rule``.

        ``rule`` takes the raw stored rows and returns those to keep, partitioned for writing.
        """
        if segments := self._pieces():
            self._merge(segments, rule, rebalance=False)

    def superseded_folders(self) -> list[str]:
        """Return the folders that new readers don't need, for a retention job to delete.

        A table instance deletes superseded segments only if it wrote them itself.
        """
        return sorted(
            set(self._folders.all()) - {segment.folder for segment in self._pieces()}
        )

    def _current(self, df: DataFrame) -> DataFrame:
        return df

    def _pieces(self) -> list[_Segment]:
        """Return the committed segments that have not been superseded, oldest first."""
        committed = [
            _Segment(*map(int, folder.rsplit("=", 1)[1].split("_")[:3]), folder)
            for folder in self._folders.committed()
        ]
        active: list[_Segment] = []
        for segment in sorted(
            committed, key=lambda segment: (segment.first, -segment.generation)
        ):
            if not active or segment.first > active[-1].last:
                active.append(segment)
        return active

    def _scan(self, segments: Sequence[_Segment]) -> DataFrame:
        schema = StructType([*self.schema, StructField(BATCH_COLUMN, LongType())])
        if not segments:
            return self.spark.createDataFrame([], schema).filter(F.lit(False))
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(segment.folder for segment in segments)).select(
            *schema.names
        )

    def _write(
        self,
        first_batch: int,
        last_batch: int,
        generation: int,
        df: DataFrame,
        rebalance: bool,
    ) -> None:
        batch_col = (
            F.col(BATCH_COLUMN) if BATCH_COLUMN in df.columns else F.lit(last_batch)
        )
        output = df.select(
            *self.schema.names, batch_col.cast("long").alias(BATCH_COLUMN)
        )
        # Rebalancing avoids small files within each partition and splits skewed partitions.
        writer = (
            output.hint("rebalance", *self._partitioning) if rebalance else output
        ).write
        writer = writer.partitionBy(*self._partitioning).option(
            "maxRecordsPerFile", _MAX_FILE_ROWS
        )
        name = f"{_SEGMENT_COLUMN}={first_batch}_{last_batch}_{generation}_{uuid.uuid4().hex}"
        with self._folders.new(name) as folder:
            writer.parquet(folder)
            self._folders.commit(folder)

    def _merge(
        self, segments: Sequence[_Segment], rule: MergeRule, rebalance: bool = True
    ) -> None:
        generation = 1 + max(segment.generation for segment in segments)
        merged_df = rule(self._scan(segments))
        self._write(
            segments[0].first, segments[-1].last, generation, merged_df, rebalance
        )
        for segment in segments:
            self._folders.retire(segment.folder)


class MergeTable(AppendTable):
    """A merge-on-read table whose batches store only changes, combined by ``merge_rule``.

    ``merge_rule`` takes the stored rows with their ``batch`` column and returns the current rows.
    It must be idempotent, since compacted segments retain only its output.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        merge_rule: MergeRule,
        partition_by: str | None = None,
    ):
        super().__init__(spark, path, schema, partition_by)
        self._resolve = merge_rule

    def read(self) -> DataFrame:
        """Return the current rows, skipping the merge rule if the table is fully compacted."""
        df = self._scan(segments := self._pieces())
        is_compacted = len(segments) == 1 and segments[0].generation > 0
        return df.drop(BATCH_COLUMN) if is_compacted else self._current(df)

    def merge(self, df: DataFrame) -> None:
        """Apply the merge rule to ``df`` alone and append the result as the next batch."""
        batch_id = max((segment.last for segment in self._pieces()), default=-1) + 1
        incoming = df.select(*self.schema.names, F.lit(batch_id).alias(BATCH_COLUMN))
        self.append(batch_id, self._current(incoming))

    def _current(self, df: DataFrame) -> DataFrame:
        return self._resolve(df).select(*self.schema.names)
