"""Tests for the idempotent table sinks and their storage folders."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, raise_error

from tests.helpers import assert_same_rows, read_all_files
from tidemill import scratch_folder
from tidemill.operators.frames import create_small_df, sums
from tidemill.session import settings
from tidemill.sinks.tables import (
    FOLDERS_PER_COMPACTION,
    TriggerMetadata,
    EpochTable,
    MergeTable,
    SnapshotTable,
    write_snapshot,
)
from tidemill.storage import AtomicPublisher

SCHEMA = "word string, total bigint"


@pytest.fixture
def counts(spark):
    return lambda **totals: create_small_df(spark, totals.items(), SCHEMA)


def make_merge_table(folder) -> MergeTable:
    return MergeTable(folder, SCHEMA, ["word"], sums("total"))


@pytest.fixture(params=["epoch", "snapshot", "merge"])
def open_table(request, folder):
    return {
        "epoch": lambda: EpochTable(folder, SCHEMA),
        "snapshot": lambda: SnapshotTable(folder, SCHEMA),
        "merge": lambda: make_merge_table(folder),
    }[request.param]


def test_compacts_only_epochs_from_current_run(spark, folder, counts):
    EpochTable(folder, SCHEMA).write(counts(a=0), 0)
    table = EpochTable(folder, SCHEMA)
    with settings(spark, {FOLDERS_PER_COMPACTION: "3"}):
        for epoch in range(1, 10):
            table.write(counts(a=epoch), epoch)
    assert table.list_epochs() == [0, 3, 6, 7, 8, 9]
    for df in (table.read(), spark.read.parquet(folder.path).drop("epoch")):
        assert_same_rows(df, [("a", epoch) for epoch in range(10)])
    assert_same_rows(table.latest(before=8), [("a", 7)])


def test_crash_during_compaction_does_not_lose_or_duplicate_rows(
    spark, folder, counts, monkeypatch
):
    def withdraw_then_fail(publisher, name, original_withdraw=AtomicPublisher.withdraw):
        original_withdraw(publisher, name)
        raise OSError("power cut")

    table = EpochTable(folder, SCHEMA)
    monkeypatch.setattr(AtomicPublisher, "withdraw", withdraw_then_fail)
    with settings(spark, {FOLDERS_PER_COMPACTION: "3"}), pytest.raises(
        OSError, match="power cut"
    ):
        for epoch in range(5):
            table.write(counts(a=epoch), epoch)
    (table := EpochTable(folder, SCHEMA)).write(counts(a=4), 4)
    assert_same_rows(table.read(), [("a", epoch) for epoch in range(5)])


def test_epoch_write_is_idempotent_after_restart(open_table, folder, counts):
    open_table().write(counts(a=1), 0)
    files_before = read_all_files(folder)
    open_table().write(counts(a=1), 0)
    assert read_all_files(folder) == files_before
    assert_same_rows(open_table().read(), [("a", 1)])
    assert_same_rows(open_table().read(before=0), [])


def test_failed_write_leaves_no_partial_output(open_table, folder, counts):
    table = open_table()
    table.write(counts(a=1), 0)
    with pytest.raises(Exception, match="disk full"):
        table.write(counts(b=1).filter(raise_error(lit("disk full")).isNull()), 1)
    assert_same_rows(table.read(), [("a", 1)])
    assert len(folder.names()) == 1
    table.write(counts(b=2), 1)
    assert_same_rows(table.read().filter("word = 'b'"), [("b", 2)])


def test_rejects_output_from_another_checkpoint(open_table, counts):
    open_table().write(counts(a=1), 5)
    with pytest.raises(ValueError, match="does not belong to this checkpoint"):
        open_table().write(counts(a=1), 0)


def test_initial_rows_are_written_only_once(open_table, counts):
    open_table().create(counts(a=1))
    open_table().create(counts(a=100))
    assert_same_rows(open_table().read(), [("a", 1)])


def test_merge_table_compaction_preserves_rows(folder, counts, monkeypatch):
    monkeypatch.setattr(MergeTable, "_MAX_FOLDERS", 4)
    table = make_merge_table(folder)
    table.create(counts(every=100))
    for epoch in range(20):
        table.write(counts(every=1, **{f"only{epoch}": 1}), epoch)

    assert len(folder.names()) <= 8
    reopened = make_merge_table(folder)
    assert_same_rows(
        reopened.read(), [("every", 120), *((f"only{n}", 1) for n in range(20))]
    )
    assert_same_rows(
        reopened.read(before=19, matching=counts(every=0)), [("every", 119)]
    )


def test_retention_removes_only_snapshots_from_current_run(folder, counts, monkeypatch):
    monkeypatch.setattr(SnapshotTable, "_KEPT", 2)
    SnapshotTable(folder, SCHEMA).write(counts(a=0), 0)
    Path(folder.path, "notes.txt").write_text("put here by hand")
    table = SnapshotTable(folder, SCHEMA)
    for epoch in range(1, 5):
        table.write(counts(a=epoch), epoch)
    assert sorted(folder.names()) == ["epoch=0", "epoch=3", "epoch=4", "notes.txt"]
    assert_same_rows(table.read(before=4), [("a", 3)])


def test_write_snapshot_overwrites_previous_result_for_all_readers(
    spark, folder, counts
):
    for total in (1, 2, 3):
        assert_same_rows(write_snapshot(counts(a=total), folder), [("a", total)])
    assert_same_rows(spark.read.parquet(folder.path).drop("epoch"), [("a", 3)])


def test_trigger_metadata_restores_prior_state_for_replayed_trigger(folder):
    metadata = TriggerMetadata(folder)
    assert metadata.load(before=0) == {}
    for epoch in (0, 3, 4):
        metadata.save({"seen": epoch}, epoch)
    assert TriggerMetadata(folder).load(before=4) == {"seen": 3}
    assert TriggerMetadata(folder).load() == {"seen": 4}


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first, second = (scratch_folder(spark, "run").path for _ in range(2))
    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "run")
