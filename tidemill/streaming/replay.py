"""Replays recorded streams through a job at maximum cluster throughput."""

from __future__ import annotations

import json
import math
import re
from bisect import bisect_right
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unix_seconds, when

from tidemill.operators.frames import union_all
from tidemill.session import cores
from tidemill.sources.recordings import Recording
from tidemill.storage import Location, AtomicPublisher
from tidemill.streaming.job import StreamJob

# Session config for the bytes of recorded files read per trigger. It limits how much data a
# trigger caches and how much must be reprocessed after a failure.
BYTES_PER_TRIGGER = "spark.tidemill.bytesPerTrigger"
_DEFAULT_BYTES_PER_CORE = 256 << 20
_SLICE_FILES_PER_CORE = 4
_SLICES, _PLAN = "slices", "plan.json"
_GLOB_SYNTAX = re.compile(r"[\\{}\[\]*?,]")


def get_max_bytes_per_trigger(spark: SparkSession) -> int:
    """Return the maximum input size per trigger, in bytes."""
    return int(
        spark.conf.get(BYTES_PER_TRIGGER, None)
        or cores(spark) * _DEFAULT_BYTES_PER_CORE
    )


def triggers_needed(job: StreamJob, size: int) -> int:
    return (
        1
        if job.condenses_input
        else max(1, math.ceil(size / get_max_bytes_per_trigger(job.spark)))
    )


def replay(job: StreamJob, *recordings: Recording, restarts: int = 0) -> DataFrame:
    """Stream recordings through a job to completion and return its result.

    If the job requires time-ordered input and the files do not fit in one trigger, the input is
    split into time slices at batch boundaries. Files within a single slice are read in place. Only
    files that span a boundary are copied, partitioned by slice, and each partition is deleted once
    committed. The job stops after each slice and restarts from its checkpoint for the next.
    ``restarts`` requests that many restarts, provided there are enough batches. To resume an
    interrupted replay, call this function again with the same job folder.
    """
    total_bytes = sum(source.location.usage()[1] for source in recordings)
    num_triggers = triggers_needed(job, total_bytes)
    num_slices = max(restarts + 1, num_triggers if job.needs_time_order else 1)
    max_bytes = (
        math.ceil(total_bytes / num_triggers) if num_triggers > num_slices else None
    )
    job.gets_whole_batches = job.needs_time_order

    slices_dir = job.folder / _SLICES
    publisher = AtomicPublisher(job.folder)
    if num_slices > 1 and not job.checkpoint.exists() and not slices_dir.exists():
        boundaries = _compute_batch_boundaries(
            recordings, num_slices, job.batch_seconds
        )
        with publisher.publish(_SLICES) as staging_dir:
            plan = [
                _assign_files_to_slices(source, boundaries, staging_dir / str(i))
                for i, source in enumerate(recordings)
            ]
            (staging_dir / _PLAN).write_text(json.dumps(plan))
    if not slices_dir.exists():
        job.drain(*(source.stream(max_bytes) for source in recordings))
        return job.result()

    for slice_index, in_place_files in enumerate(
        zip(*json.loads((slices_dir / _PLAN).read_text()))
    ):
        partition_paths = [
            f"{_SLICES}/{i}/slice={slice_index}" for i in range(len(recordings))
        ]
        job.drain(
            *(
                source.stream_of(files, job.folder / partition_path, max_bytes)
                for source, files, partition_path in zip(
                    recordings, in_place_files, partition_paths
                )
            )
        )
        for partition_path in partition_paths:
            publisher.withdraw(partition_path)
    return job.result()


def _compute_batch_boundaries(
    recordings: Sequence[Recording], num_slices: int, batch_seconds: int
) -> list[int]:
    """Return batch boundaries, in epoch seconds, that split the rows into roughly equal slices."""
    second = unix_seconds("received_at").alias("second")
    arrivals_df = union_all(source.files().select(second) for source in recordings)
    probabilities = [i / num_slices for i in range(num_slices + 1)]
    quantiles = arrivals_df.approxQuantile("second", probabilities, 0.1 / num_slices)
    first_start, *inner_starts, last_start = [
        int(q) // batch_seconds * batch_seconds for q in quantiles
    ] or (0, 0)
    boundaries = {max(start, first_start + batch_seconds) for start in inner_starts}
    return sorted(boundary for boundary in boundaries if boundary <= last_start)


def _assign_files_to_slices(
    source: Recording, boundaries: list[int], output_dir: Location
) -> list[list[str]]:
    """Return the files each slice can read in place, and copy the rest to ``slice=<index>``."""
    second = unix_seconds("received_at")
    time_ranges_df = (
        source.files().groupBy("_metadata.file_path").agg(F.min(second), F.max(second))
    )
    in_place_files = [[] for _ in range(len(boundaries) + 1)]
    files_to_copy = []
    for uri, *time_range in time_ranges_df.collect():
        first_slice, last_slice = (
            bisect_right(boundaries, timestamp or 0) for timestamp in time_range
        )
        path = unquote(uri)
        # The file source takes its paths as a glob pattern, which cannot express every file name.
        can_read_in_place = first_slice == last_slice and not _GLOB_SYNTAX.search(path)
        (in_place_files[first_slice] if can_read_in_place else files_to_copy).append(
            path
        )
    if files_to_copy:
        df = source.files(
            *(_GLOB_SYNTAX.sub(r"\\\g<0>", path) for path in files_to_copy)
        )
        # With unsorted rows, every task writes a file to every slice, so limit the task count.
        df = df.coalesce(_SLICE_FILES_PER_CORE * cores(output_dir.spark))
        sliced_df = df.withColumn("slice", _find_slice_index(second, boundaries))
        sliced_df.write.partitionBy("slice").parquet(output_dir.path)
    return in_place_files


def _find_slice_index(second: Column, boundaries: list[int], offset: int = 0) -> Column:
    """Build a binary search expression that counts the boundaries at or before ``second``."""
    if not boundaries:
        return lit(offset)
    mid = len(boundaries) // 2
    right_branch = _find_slice_index(second, boundaries[mid + 1 :], offset + mid + 1)
    return when(second >= boundaries[mid], right_branch).otherwise(
        _find_slice_index(second, boundaries[:mid], offset)
    )
