"""Path utilities for the cluster's shared file system."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache, cached_property

from pyspark.sql import SparkSession

from tidemill.session import is_local

CHECKPOINT_DIR = "spark.checkpoint.dir"


class Location:
    """A file or directory on any Hadoop-compatible file system available to the session."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Location({self.path!r})"

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _handle(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including scheme and authority."""
        return self._file_system.makeQualified(self._handle).toUri().toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._handle)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._handle)

    def names(self) -> list[str]:
        """Return the directory's entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._handle)
        ]

    def usage(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes of this path."""
        summary = self._file_system.getContentSummary(self._handle)
        return summary.getFileCount(), summary.getLength()

    def row_groups(self) -> int:
        """Return this Parquet file's row group count, which limits its scan parallelism."""
        reader_class = self._java("org.apache.parquet.hadoop.ParquetFileReader")
        reader = reader_class.open(self._file_system.getConf(), self._handle)
        try:
            return reader.getRowGroups().size()
        finally:
            reader.close()

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._handle)

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists() or not self._file_system.rename(
            self._handle, target._handle
        ):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def read_text(self) -> str:
        stream = self._file_system.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._file_system.create(self._handle, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class AtomicPublisher:
    """Publishes entries to a directory atomically.

    Like Spark's own checkpoints, this relies on atomic renames. A publisher can delete only the
    entries it wrote, so other contents of the directory are never affected.
    """

    def __init__(self, folder: Location) -> None:
        self._folder = folder
        self._published: set[str] = set()

    @contextmanager
    def draft(self) -> Iterator[Location]:
        """Yield a unique hidden staging path, and clean it up on exit."""
        staging_path = self._folder / f"_draft-{uuid.uuid4().hex}"
        try:
            yield staging_path
        finally:
            self._remove(staging_path)

    @contextmanager
    def publish(self, name: str) -> Iterator[Location]:
        """Yield a staging path from `draft`, and rename it to ``name`` if the block succeeds."""
        with self.draft() as staging_path:
            yield staging_path
            staging_path.move_to(self._folder / name)
        self._published.add(name)

    def withdraw(self, name: str) -> None:
        """Delete an entry, or a path inside one, if this publisher created it."""
        if name.partition("/")[0] in self._published:
            self._remove(self._folder / name)
            self._published.discard(name)

    @staticmethod
    def _remove(entry: Location) -> None:
        entry._file_system.delete(entry._handle, True)


def scratch_folder(spark: SparkSession, name: str) -> Location:
    """Return a new folder for one run, under the shared folder in ``spark.checkpoint.dir``."""
    base_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not is_local(spark):
            raise ValueError(
                f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
            )
        base_dir = _local_temp_folder()
    return Location(spark, base_dir) / f"{name}-{uuid.uuid4().hex[:12]}"


def create_scratch_folder(spark: SparkSession, name: str) -> Location:
    """Create a scratch directory for intermediate tables that is deleted on application exit."""
    folder = scratch_folder(spark, name)
    folder.make_folder()
    folder._file_system.deleteOnExit(folder._handle)
    return folder


@cache
def _local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="tidemill-")
