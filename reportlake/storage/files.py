"""Marker file and listing utilities for any Hadoop file system available to the session."""

from collections.abc import Iterator
from contextlib import contextmanager
from posixpath import basename, dirname

from pyspark.sql import SparkSession

_COMMITTED = "_COMMITTED"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    fs_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        fs_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        fs_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, fs_path = _resolve_hadoop_path(spark, path)
    return fs.exists(fs_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, fs_path = _resolve_hadoop_path(spark, path)
    fs.create(fs_path).close()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    fs, fs_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(fs_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, fs_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(fs_path) or []]


class CommittedFolders:
    """Manages the folders in ``parent`` that match ``pattern``, using commit marker files.

    An instance only ever deletes folders that it created.
    """

    def __init__(self, spark: SparkSession, parent: str, pattern: str):
        self.parent = parent
        self._spark = spark
        self._pattern = f"{parent}/{pattern}"
        self._made: dict[str, str] = {}

    def all(self) -> list[str]:
        """Return all folders, committed or not, sorted by name."""
        return sorted(glob(self._spark, self._pattern))

    def committed(self) -> list[str]:
        """Return the committed folders, sorted by name."""
        return sorted(map(dirname, glob(self._spark, f"{self._pattern}/{_COMMITTED}")))

    @contextmanager
    def new(self, name: str) -> Iterator[str]:
        """Yield a new folder path, deleting the folder on failure before :meth:`commit`."""
        folder = f"{self.parent}/{name}"
        if exists(self._spark, folder):
            raise FileExistsError(folder)
        self._made[name] = folder
        try:
            yield folder
        except Exception:
            if not exists(self._spark, f"{folder}/{_COMMITTED}"):
                self.retire(folder)
            raise

    def commit(self, folder: str) -> None:
        """Write the commit marker to a folder."""
        touch(self._spark, f"{folder}/{_COMMITTED}")

    def retire(self, folder: str) -> None:
        """Delete a folder only if this instance created it."""
        if owned_folder := self._made.pop(basename(folder), None):
            fs, fs_path = _resolve_hadoop_path(self._spark, owned_folder)
            fs.delete(fs_path, True)
