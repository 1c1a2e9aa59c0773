"""Spark session creation and configuration for streaming jobs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_MIN_CLUSTER_CORES = 100

_STREAM_DEFAULTS = {
    # No job emits on a timer, so state eviction can wait for the next trigger with input.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # Keep state off-heap and upload only the changelog on each trigger.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Data cached within a trigger is too short-lived to be worth compressing.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Let AQE coalesce cached partitions so that small triggers write fewer files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Output is committed by a directory rename, so _SUCCESS markers are unnecessary.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    # A stream runs in a cloned session, which would otherwise start its own Python workers.
    "spark.sql.artifact.isolation.enabled": "false",
    # The JVM does not JIT-compile larger methods, so skip whole-stage codegen above this size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# On a local disk Hadoop forks a process for each file it creates, and its newer API also forks for
# each rename. Local mode therefore uses the older FileSystem API and disables checksum files.
# RocksDB cannot upload snapshots with these settings, so they only apply to stateless queries.
_LOCAL_MODE_DEFAULTS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}


def build_session(
    app_name: str = "tidemill",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session in the UTC time zone. ``master`` defaults to spark-submit's."""
    builder = SparkSession.builder.appName(app_name).config(
        map={
            "spark.sql.session.timeZone": "UTC",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Capturing the call site of every expression slows down planning on each trigger.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(conf or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def cores(spark: SparkSession) -> int:
    """Return the expected number of concurrent tasks, based on ``spark.default.parallelism``.

    When unset, that value only counts the executors registered so far, so a minimum is applied
    on clusters.
    """
    parallelism = spark.sparkContext.defaultParallelism
    return parallelism if is_local(spark) else max(parallelism, _MIN_CLUSTER_CORES)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def get_stream_defaults(
    spark: SparkSession, checkpoint_uri: str, stateful: bool
) -> dict[str, str]:
    """Return the default streaming settings that are not already set on the session."""
    defaults = {**_STREAM_DEFAULTS, SHUFFLE_PARTITIONS: str(cores(spark))}
    if not is_local(spark):
        # The partition count cannot change once checkpointed, so leave room to scale out.
        defaults[SHUFFLE_PARTITIONS] = str(2 * cores(spark))
    elif checkpoint_uri.startswith("file:") and not stateful:
        defaults |= _LOCAL_MODE_DEFAULTS
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit.

    A stream started inside the block keeps the overrides, because it runs in a cloned session.
    """
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
