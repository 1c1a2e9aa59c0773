"""File-based tables with exactly-once streaming writes.

Spark assigns each trigger a sequential ID (its *epoch*) and, after a failure, replays the last
trigger with the same input. Each table stores a trigger's output in a directory named after its
epoch. The directory is published atomically, so replayed writes are skipped, and state read with
``before=epoch`` is the same on every attempt. A table supports only one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from functools import cached_property
from typing import Any, NamedTuple, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tidemill.storage import Location, AtomicPublisher

# The epoch of a table's initial data, written before the first trigger.
INITIAL_EPOCH = -1
# Session setting: epoch directories per compaction of an append-only table; 0 disables compaction.
FOLDERS_PER_COMPACTION = "spark.tidemill.foldersPerCompaction"
_DEFAULT_FOLDERS_PER_COMPACTION = 1024
# Hides a compacted directory until its inputs are deleted. After a crash it is read in their place.
_MERGED_PREFIX = "_merged_"


class RowSink(Protocol):
    """A sink that writes each trigger's rows exactly once."""

    def write(self, df: DataFrame, epoch: int) -> None: ...

    def read(self) -> DataFrame: ...


class _EpochFolder:
    """A directory with one entry per epoch."""

    def __init__(self, folder: Location) -> None:
        self.folder = folder
        self._publisher = AtomicPublisher(folder)

    def has(self, epoch: int) -> bool:
        """Return whether the current trigger's epoch is already committed."""
        return _is_replayed_epoch(
            self.folder, epoch, self._epochs[-1] if self._epochs else None
        )

    @cached_property
    def _epochs(self) -> list[int]:
        """Committed epochs, cached by the writer to avoid a directory listing on every trigger."""
        return self.list_epochs()

    def list_epochs(self) -> list[int]:
        entries = (name.partition("=") for name in self.folder.names())
        return sorted(int(epoch) for prefix, _, epoch in entries if prefix == "epoch")

    def release(self, before: int) -> None:
        """Delete entries older than epoch ``before``, but only those this writer created."""
        self._keep_newest(sum(epoch >= before for epoch in self._epochs))

    def _newest(self, before: int | None) -> int | None:
        if before is None:
            return max(self.list_epochs(), default=None)
        return next((epoch for epoch in reversed(self._epochs) if epoch < before), None)

    def _keep_newest(self, count: int) -> None:
        while len(self._epochs) > count:
            self._publisher.withdraw(f"epoch={self._epochs.pop(0)}")


class EpochTable(_EpochFolder):
    """An append-only table, which any Spark reader can load as partitioned by ``epoch``.

    A long-running writer compacts its older directories into the last of them. Concurrent readers
    can briefly miss those rows during the swap, and a streaming reader would reprocess them, so
    set `FOLDERS_PER_COMPACTION` to 0 for a table that is used as a streaming source.
    """

    def __init__(
        self, folder: Location, schema: str | StructType, format: str = "parquet"
    ) -> None:
        super().__init__(folder)
        self.schema = _to_struct_type(schema)
        self.format = format
        self._unmerged: list[int] = []

    def exists(self) -> bool:
        return bool(self._epochs)

    def create(self, df: DataFrame) -> None:
        """Create the table with initial rows. Does nothing if it already exists."""
        if not self.exists():
            self.write(df, INITIAL_EPOCH)

    def write(self, df: DataFrame, epoch: int) -> None:
        self.write_parts([df], epoch)

    def write_parts(self, dfs: Iterable[DataFrame], epoch: int) -> None:
        """Write one or more DataFrames sequentially and publish them atomically as one epoch."""
        if self.has(epoch):
            return
        self._compact()
        with self._publisher.publish(f"epoch={epoch}") as staging_dir:
            for df in dfs:
                df.to(self.schema).write.format(self.format).mode("append").save(
                    staging_dir.path
                )
        self._epochs.append(epoch)
        self._unmerged.append(epoch)

    def read(self, before: int | None = None) -> DataFrame:
        """Return all rows, or only those from epochs earlier than ``before``."""
        dirs_by_epoch = {epoch: f"epoch={epoch}" for epoch in self.list_epochs()}
        for epoch_range in _list_epoch_ranges(self.folder, _MERGED_PREFIX):
            dirs_by_epoch = {
                e: name
                for e, name in dirs_by_epoch.items()
                if not epoch_range.first <= e <= epoch_range.last
            }
            dirs_by_epoch[epoch_range.last] = _MERGED_PREFIX + epoch_range.name
        dir_names = [
            name
            for epoch, name in dirs_by_epoch.items()
            if before is None or epoch < before
        ]
        return _load(self.folder, self.schema, dir_names, self.format)

    def stream(self) -> DataFrame:
        """Read the table as a streaming source for a downstream job."""
        reader = self.folder.spark.readStream.option("recursiveFileLookup", True)
        self.folder.make_folder()
        return reader.load(self.folder.path, self.format, self.schema)

    def at(self, *epochs: int | None) -> DataFrame:
        """Return the rows of the given committed epochs, ignoring any ``None``."""
        dir_names = [f"epoch={epoch}" for epoch in epochs if epoch is not None]
        return _load(self.folder, self.schema, dir_names, self.format)

    def latest(self, before: int | None = None) -> DataFrame:
        """Return the rows of the latest epoch, or of the latest one earlier than ``before``."""
        return self.at(self._newest(before))

    def _keep_newest(self, count: int) -> None:
        super()._keep_newest(count)
        self._unmerged.clear()

    def _compact(self) -> None:
        """Compact this writer's directories except the latest, which a replayed trigger reads."""
        default = str(_DEFAULT_FOLDERS_PER_COMPACTION)
        threshold = int(self.folder.spark.conf.get(FOLDERS_PER_COMPACTION, default))
        if not 0 < threshold < len(self._unmerged):
            return
        old_epochs, self._unmerged = self._unmerged[:-1], self._unmerged[-1:]
        dir_names = [f"epoch={epoch}" for epoch in old_epochs]
        compacted_name = (
            _MERGED_PREFIX + _EpochRange(old_epochs[0], old_epochs[-1]).name
        )
        with self._publisher.publish(compacted_name) as staging_dir:
            _load(self.folder, self.schema, dir_names, self.format).write.save(
                staging_dir.path, self.format
            )
        for name in dir_names:
            self._publisher.withdraw(name)
        (self.folder / compacted_name).move_to(self.folder / dir_names[-1])
        self._epochs = self.list_epochs()


class SnapshotTable(EpochTable):
    """A table that is fully replaced on every write, for state of bounded size."""

    # Retain one snapshot for a replayed trigger to start from, plus extras for in-flight readers.
    _KEPT = 8

    def write_parts(self, dfs: Iterable[DataFrame], epoch: int) -> None:
        super().write_parts(dfs, epoch)
        self._keep_newest(self._KEPT)

    def read(self, before: int | None = None) -> DataFrame:
        return self.latest(before)


class RowBuffer(_EpochFolder):
    """Buffers rows of any schema for a later trigger."""

    def write(self, df: DataFrame, epoch: int) -> None:
        if not self.has(epoch):
            with self._publisher.publish(f"epoch={epoch}") as staging_dir:
                df.write.parquet(staging_dir.path)
            self._epochs.append(epoch)

    def read(self, epochs: Iterable[int]) -> DataFrame:
        paths = ((self.folder / f"epoch={epoch}").path for epoch in epochs)
        return self.folder.spark.read.parquet(*paths)


def write_snapshot(
    df: DataFrame, folder: Location, schema: str | None = None, format: str = "parquet"
) -> DataFrame:
    """Write a batch result as the directory's current snapshot and return it as read back.

    The previous snapshot stays visible until the new one is complete. It is then renamed so that
    Spark's readers skip it, and retained for manual rollback or cleanup.
    """
    table = EpochTable(folder, schema or df.schema, format)
    previous_epochs = table.list_epochs()
    epoch = max(previous_epochs, default=INITIAL_EPOCH) + 1
    table.write(df, epoch)
    for previous_epoch in previous_epochs:
        (folder / f"epoch={previous_epoch}").move_to(
            folder / f"_replaced-{previous_epoch}"
        )
    return table.at(epoch)


class TriggerMetadata(_EpochFolder):
    """Small JSON metadata persisted from one trigger to the next."""

    def save(self, values: dict[str, Any], epoch: int) -> None:
        if self.has(epoch):
            return
        with self._publisher.publish(f"epoch={epoch}") as staging_file:
            staging_file.write_text(json.dumps(values))
        self._epochs.append(epoch)
        self._keep_newest(2)

    def load(self, before: int | None = None) -> dict[str, Any]:
        epoch = self._newest(before)
        return (
            {}
            if epoch is None
            else json.loads((self.folder / f"epoch={epoch}").read_text())
        )


class _EpochRange(NamedTuple):
    """The inclusive range of epochs stored in one `MergeTable` directory."""

    first: int
    last: int

    @property
    def name(self) -> str:
        return f"epochs_{self.first}_{self.last}"


class MergeTable:
    """A merge-on-read table with one row per key.

    ``reducers`` are aggregates that combine the rows of a key into one with the same schema, such
    as ``sum("n").alias("n")``. Each trigger writes only its changes, and the reducers are applied
    on read. Recent directories are compacted once too many accumulate, so the cost of a trigger
    scales with its input rather than with the size of the table.
    """

    _MAX_FOLDERS = 16

    def __init__(
        self,
        folder: Location,
        schema: str | StructType,
        keys: Sequence[str],
        reducers: Sequence[Column],
    ) -> None:
        self.folder = folder
        self.schema = _to_struct_type(schema)
        self.keys = list(keys)
        self.reducers = reducers
        self._publisher = AtomicPublisher(folder)
        self._folded: list[_EpochRange] = []

    def reduce(self, df: DataFrame) -> DataFrame:
        """Aggregate a DataFrame with the table's schema to one row per key."""
        return df.groupBy(*self.keys).agg(*self.reducers)

    def create(self, df: DataFrame) -> None:
        """Create the table with initial rows, one per key. Does nothing if it already exists."""
        if not self._spans():
            self._store(df, _EpochRange(INITIAL_EPOCH, INITIAL_EPOCH))

    def has(self, epoch: int) -> bool:
        """Return whether the current trigger's epoch is already committed."""
        epoch_ranges = self._spans()
        return _is_replayed_epoch(
            self.folder, epoch, epoch_ranges[-1].last if epoch_ranges else None
        )

    def last_epoch(self) -> int:
        """Return the latest committed epoch, or `INITIAL_EPOCH` if there is none."""
        return max((r.last for r in self._spans()), default=INITIAL_EPOCH)

    def write(self, df: DataFrame, epoch: int) -> None:
        """Merge in a trigger's changes, which must have at most one row per key."""
        if not self.has(epoch):
            self._fold_recent()
            self._store(df, _EpochRange(epoch, epoch))

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to epochs below ``before`` or keys in ``matching``."""
        epoch_ranges = [r for r in self._spans() if before is None or r.last < before]
        df = _load(self.folder, self.schema, [r.name for r in epoch_ranges])
        if matching is not None:
            df = df.join(matching.select(*self.keys).distinct(), self.keys, "left_semi")
        return self.reduce(df).to(self.schema) if len(epoch_ranges) > 1 else df

    def _store(self, df: DataFrame, epoch_range: _EpochRange) -> None:
        with self._publisher.publish(epoch_range.name) as staging_dir:
            df.to(self.schema).write.parquet(staging_dir.path)

    def _spans(self) -> list[_EpochRange]:
        """List the active epoch ranges, oldest first, excluding those superseded by compaction."""
        active_ranges: list[_EpochRange] = []
        for epoch_range in sorted(
            _list_epoch_ranges(self.folder), key=lambda r: (r.first, -r.last)
        ):
            if not active_ranges or epoch_range.last > active_ranges[-1].last:
                active_ranges.append(epoch_range)
        return active_ranges

    def _fold_recent(self) -> None:
        older = self._spans()
        if len(older) < self._MAX_FOLDERS:
            return
        older, recent = older[:-2], older[-2:]
        # Rewrite an older directory only once the newer ones cover at least as many epochs.
        while (
            older
            and older[-1].last - older[-1].first <= recent[-1].last - recent[0].first
        ):
            recent.insert(0, older.pop())
        df = _load(self.folder, self.schema, [r.name for r in recent])
        self._store(self.reduce(df), _EpochRange(recent[0].first, recent[-1].last))
        # Superseded directories are deleted one compaction later, to let in-flight readers finish.
        for epoch_range in self._folded:
            self._publisher.withdraw(epoch_range.name)
        self._folded = recent


def _list_epoch_ranges(folder: Location, prefix: str = "") -> list[_EpochRange]:
    name_parts = (
        name.split("_")
        for name in folder.names()
        if name.startswith(f"{prefix}epochs_")
    )
    return [_EpochRange(int(first), int(last)) for *_, first, last in name_parts]


def _to_struct_type(schema: str | StructType) -> StructType:
    return (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )


def _load(
    folder: Location,
    schema: StructType,
    dir_names: Sequence[str],
    format: str = "parquet",
) -> DataFrame:
    df = folder.spark.read.load(
        [(folder / name).path for name in dir_names], format, schema
    )
    # A constant false filter lets Spark optimize away joins and unions with the empty relation.
    return df if dir_names else df.filter(lit(False))


def _is_replayed_epoch(folder: Location, epoch: int, latest_epoch: int | None) -> bool:
    if latest_epoch is not None and epoch < latest_epoch:
        raise ValueError(
            f"{folder.path} holds epoch {latest_epoch} but the stream is at epoch {epoch}: "
            "the output does not belong to this checkpoint"
        )
    return epoch == latest_epoch
