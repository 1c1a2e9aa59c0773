"""Test helpers for running queries, injecting faults and comparing results."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udf
from pyspark.sql.types import StructType

from tests.odd_rows import at, write_table
from tidemill import Location
from tidemill.operators import frames
from tidemill.plans.catalog import Query
from tidemill.session import cores
from tidemill.sources.recordings import Recording, recording
from tidemill.streaming import batched, replay
from tidemill.streaming.job import StreamJob


def collect_rows(frame: DataFrame) -> list[tuple]:
    return [tuple(row.values()) for row in frame.toArrow().to_pylist()]


class Outcomes:
    """Runs queries concurrently, each in its own Spark session.

    On small inputs query planning dominates the runtime, so serial runs leave cores idle.
    """

    def __init__(
        self, spark: SparkSession, queries: Sequence[Query], data_dir: str
    ) -> None:
        def run_query(query: Query) -> tuple[StructType, list[tuple]]:
            result = query(spark.newSession(), data_dir)
            return result.schema, collect_rows(result)

        self.data_dir = data_dir
        with ThreadPoolExecutor(max(1, cores(spark) * 3 // 4)) as pool:
            self._runs = {query: pool.submit(run_query, query) for query in queries}

    def of(self, query: Query) -> tuple[StructType, list[tuple]]:
        """Return the schema and rows of a query, or re-raise its exception."""
        return self._runs[query].result()


def run_duckdb_sql(statement: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run DuckDB SQL against a data directory and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match in any order: floats within 1e-9, all other values exactly."""
    actual_rows = _sort_rows(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual
    )
    expected_rows = _sort_rows(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert _close(left, right), f"{str(left)[:400]} != {str(right)[:400]}"
    assert len(actual_rows) == len(expected_rows)


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def normalize(value):
        if isinstance(value, datetime) and value.tzinfo:
            return value.astimezone(UTC).replace(tzinfo=None)
        return value

    def sort_key(row: tuple):
        floats = [value for value in row if isinstance(value, float)]
        return [repr(value) for value in row if not isinstance(value, float)], floats

    return sorted((tuple(map(normalize, row)) for row in rows), key=sort_key)


def _close(left, right) -> bool:
    if isinstance(left, (tuple, list)) and isinstance(right, (tuple, list)):
        return len(left) == len(right) and all(map(_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


@contextmanager
def rough_conditions() -> Iterator[None]:
    """Split replays across multiple triggers and delete each run's last checkpoint commit.

    Spark then reruns that micro-batch, as it does after a crash between output and commit.
    Small-input fast paths are disabled.
    """
    original_drain = StreamJob.drain

    def drain_and_rerun_last_batch(job: StreamJob, *streams: DataFrame) -> None:
        original_drain(job, *streams)
        if delete_last_commit(job):
            original_drain(job, *streams)

    with (
        patch.object(StreamJob, "drain", drain_and_rerun_last_batch),
        patch.object(replay, "triggers_needed", return_value=2),
        patch.object(frames, "FEW_ROWS", 0),
    ):
        yield


@contextmanager
def one_file_per_trigger() -> Iterator[None]:
    """Read one file per trigger like a live source, with no guarantee of complete batches."""
    original_stream = Recording.stream
    always_false = property(lambda job: False, lambda job, value: None)
    with (
        patch.object(
            Recording, "stream", lambda source, limit=None: original_stream(source, 1)
        ),
        patch.object(StreamJob, "gets_whole_batches", always_false),
    ):
        yield


@contextmanager
def failing_executors(spark: SparkSession) -> Iterator[None]:
    """Fail the first attempt of every task that reads input, and evict all cached blocks."""
    jsc = spark.sparkContext._jsc
    make_batches = batched.Batches

    def fail_first_attempt() -> bool:
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")
        return True

    def inject_read_failure(source: Recording, df: DataFrame) -> DataFrame:
        return df.filter(udf(fail_first_attempt, "boolean")())

    def evict_cache_and_make_batches(*args) -> batched.Batches:
        for rdd_id in list(jsc.getPersistentRDDs()):
            jsc.env().blockManager().master().removeRdd(rdd_id, True)
        return make_batches(*args)

    with (
        patch.object(Recording, "_spread", inject_read_failure),
        patch.object(batched, "Batches", evict_cache_and_make_batches),
    ):
        yield


def delete_last_commit(job: StreamJob) -> bool:
    commits_dir = Path(job.checkpoint.path) / "commits"
    last_commit = max(
        commits_dir.glob("[0-9]*"), key=lambda path: int(path.name), default=None
    )
    if last_commit is not None:
        last_commit.unlink()
        (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)
    return last_commit is not None


class StreamFeeder:
    """A recorded stream that tests populate one file at a time."""

    def __init__(self, spark: SparkSession, data_dir: Path, name: str) -> None:
        self._data_dir = data_dir
        self._name = name
        self.recording = recording(spark, str(data_dir), name)

    def land(self, *rows: tuple) -> None:
        write_table(self._data_dir, self._name, list(rows))

    def feed(self, job: StreamJob, *rows: tuple) -> None:
        """Write the rows, if any, as one file, then run the job on all available input."""
        if rows:
            self.land(*rows)
        job.drain(self.recording.stream())


def line(seconds: float, text: str | None, sender: str = "term") -> tuple:
    """Build a row for the socket stream."""
    return int(seconds * 1000), at(seconds), sender, text


def read_all_files(folder: Location) -> dict[str, bytes]:
    paths = (path for path in Path(folder.path).rglob("part-*") if path.is_file())
    return {str(path.relative_to(folder.path)): path.read_bytes() for path in paths}


def plan_of(frame: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        frame.explain("formatted")
    return output.getvalue()
