"""Parquet sources for recorded streams and static tables."""

from __future__ import annotations

import math
import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tidemill.operators.frames import union_all
from tidemill.session import cores
from tidemill.sources import layouts
from tidemill.sources.lines import UNLIMITED_FILE_AGE_OPTIONS
from tidemill.storage import Location

# Schema of each dataset in a data directory, stored as <name>.parquet (a file or a directory).
SCHEMAS = {
    "socket_lines": layouts.LINE_SCHEMA,
    "regression_lines": layouts.LINE_SCHEMA,
    "cluster_test_lines": layouts.LINE_SCHEMA,
    "app_log_lines": layouts.FILE_LINE_SCHEMA,
    "cluster_train_lines": layouts.FILE_LINE_SCHEMA,
    "topic_messages": layouts.MESSAGE_SCHEMA,
    "sensor_messages": layouts.MESSAGE_SCHEMA,
    "broker_deliveries": layouts.DELIVERY_SCHEMA,
    "elevator_events": layouts.EVENT_SCHEMA,
    "initial_counts": layouts.WORD_TOTAL_SCHEMA,
    "initial_centers": layouts.CENTER_SCHEMA,
    "documents": layouts.DOCUMENT_SCHEMA,
    "embeddings": layouts.EMBEDDING_SCHEMA,
}

# Typical Parquet row group size, and the smallest file split that Spark assigns to a task.
_ROW_GROUP_BYTES = 128 << 20
_MIN_SPLIT_BYTES = 4 << 20
# Approximate compressed input size that justifies a separate parsing task.
_PARSING_TASK_BYTES = 256 << 10
_ROWS_PER_RUN = 256


@dataclass(frozen=True)
class Recording:
    """A Parquet dataset with an explicit schema and no guaranteed row order."""

    location: Location
    layout: str

    def table(self) -> DataFrame:
        """Read the full dataset as a static DataFrame."""
        return self._spread(self.files())

    def files(self, *paths: str) -> DataFrame:
        """Read the given files, or all files by default, without repartitioning."""
        return self.location.spark.read.schema(self.layout).parquet(
            *paths or [self.location.path]
        )

    def stream(self, max_bytes_per_trigger: int | None = None) -> DataFrame:
        """Read the files as a stream, including those that arrive later."""
        path = self.location.path
        pattern = _to_glob_pattern([path]) if self.location.is_file() else path
        return self._stream(pattern, max_bytes_per_trigger)

    def stream_of(
        self,
        paths: Sequence[str],
        staging_dir: Location,
        max_bytes_per_trigger: int | None = None,
    ) -> DataFrame:
        """Stream the given files plus any rows copied to ``staging_dir``, which need not exist."""
        patterns = (
            _to_glob_pattern(paths or [f"{staging_dir.path}/none"]),
            f"{staging_dir.path}/*.parquet",
        )
        return union_all(
            self._stream(pattern, max_bytes_per_trigger) for pattern in patterns
        )

    def _stream(self, pattern: str, max_bytes_per_trigger: int | None) -> DataFrame:
        reader = self.location.spark.readStream.schema(self.layout).options(
            **UNLIMITED_FILE_AGE_OPTIONS
        )
        if max_bytes_per_trigger:
            reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
        return self._spread(reader.parquet(pattern))

    def _spread(self, df: DataFrame) -> DataFrame:
        """Repartition when the scan has so few splits that most cores would idle during parsing.

        Consecutive rows stay together in chunks, since they tend to share a batch and so benefit
        from partial aggregation.
        """
        num_files, size_bytes = self.location.usage()
        num_partitions = min(
            cores(self.location.spark), math.ceil(size_bytes / _PARSING_TASK_BYTES)
        )
        if num_partitions <= 1:
            return df
        if self.location.is_file():
            num_splits = min(
                self.location.row_groups(), math.ceil(size_bytes / _MIN_SPLIT_BYTES)
            )
        else:
            num_splits = max(num_files, size_bytes // _ROW_GROUP_BYTES)
        if 2 * num_splits > num_partitions:
            return df
        chunk_id = expr(f"_metadata.row_index div {_ROWS_PER_RUN}")
        return df.repartitionById(
            num_partitions, (chunk_id % num_partitions).cast("int")
        )


def _to_glob_pattern(paths: Sequence[str]) -> str:
    """Build a glob matching the paths, since the file source accepts only directories and globs."""
    prefix_len = os.path.commonprefix(paths).rfind("/") + 1
    return f"{paths[0][:prefix_len]}{{{','.join(path[prefix_len:] for path in paths)}}}"


def recording(spark: SparkSession, data_dir: str, name: str) -> Recording:
    """Return the named dataset in ``data_dir``, with its schema from `SCHEMAS`."""
    return Recording(Location(spark, data_dir) / f"{name}.parquet", SCHEMAS[name])
