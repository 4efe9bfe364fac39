"""Distributed file listing and reading on the executors.

Spark's built-in file sources hold the whole listing on the driver, and skip empty files and
folders whose names start with ``_`` or ``.``. This module lists a directory tree breadth-first
into a table, using Arrow file systems: local or mounted paths, S3, GCS, Azure and HDFS.
"""

import os
import sys
from collections.abc import Iterable, Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportlake.operators.grouping import union_all
from reportlake.sources.tables import literal_table
from reportlake.storage.scratch import new_scratch_path, write_parquet

_ENTRY_SCHEMA = "path string, is_folder boolean, length bigint, modified timestamp"
_FOLDERS_PER_TASK = 64
_BYTES_PER_TASK = 64 << 20


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path or URI to its file system and the folder's path within it."""
    scheme = urlsplit(folder).scheme
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), os.path.abspath(folder.removeprefix("file:"))
    return fs.FileSystem.from_uri(folder)


def _is_folder(entry: fs.FileInfo) -> bool:
    return entry.type == fs.FileType.Directory


class Folder:
    """A directory tree accessible to all executors. File paths are prefixed with its location."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        is_uri = urlsplit(location).scheme
        self._location = location.rstrip("/") if is_uri else os.path.abspath(location)
        self._listings = new_scratch_path(spark, "listing")

    def list_files(self) -> DataFrame:
        """List each file's ``path``, ``length`` and ``modified`` time.

        The result is only valid until the next call.
        """
        location = self._location

        def list_folders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, root = _file_system(location)
            for folder in (
                path for batch in batches for path in batch["path"].to_pylist()
            ):
                infos = filesystem.get_file_info(
                    fs.FileSelector(root + folder.removeprefix(location))
                )
                columns = {
                    "path": pa.array(
                        [f"{folder}/{info.base_name}" for info in infos], pa.string()
                    ),
                    "is_folder": pa.array(
                        [_is_folder(info) for info in infos], pa.bool_()
                    ),
                    "length": pa.array([info.size for info in infos], pa.int64()),
                    "modified": pa.array(
                        [info.mtime for info in infos], pa.timestamp("us", "UTC")
                    ),
                }
                yield pa.record_batch(columns)

        filesystem, root = _file_system(location)
        if not _is_folder(filesystem.get_file_info(root)):
            raise FileNotFoundError(f"{location} is not a folder")
        folders_df = literal_table(self._spark, [(location,)], "path string")
        level_dfs = []
        while n_folders := folders_df.count():
            repartitioned_df = folders_df.repartition(
                -(-n_folders // _FOLDERS_PER_TASK), "path"
            )
            entries_df = repartitioned_df.mapInArrow(list_folders, _ENTRY_SCHEMA)
            level_dfs.append(
                write_parquet(entries_df, f"{self._listings}/{len(level_dfs)}")
            )
            folders_df = level_dfs[-1].filter("is_folder").select("path")
        return (
            union_all(level_dfs).filter(F.col("length").isNotNull()).drop("is_folder")
        )

    def with_content(self, files_df: DataFrame) -> DataFrame:
        """Read the listed files into a binary ``content`` column, in roughly equal-sized tasks."""
        location = self._location

        def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, root = _file_system(location)
            for batch in batches:
                for idx, path in enumerate(batch["path"].to_pylist()):
                    with filesystem.open_input_file(
                        root + path.removeprefix(location)
                    ) as file:
                        yield batch.slice(idx, 1).append_column(
                            "content", pa.array([file.read()])
                        )

        n_bytes = files_df.agg(F.zeroifnull(F.sum("length"))).first()[0]
        n_tasks = max(
            self._spark.sparkContext.defaultParallelism, n_bytes // _BYTES_PER_TASK
        )
        schema = f"{files_df.schema.toDDL()}, content binary"
        return files_df.repartition(n_tasks, "path").mapInArrow(read_files, schema)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
