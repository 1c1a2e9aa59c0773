"""Offline tests for the streaming sources. Hosts and credentials are fake."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql.types import StructType

from tests.helpers import assert_same_rows, delete_last_commit, collect_rows
from tests.odd_rows import at
from tidemill.operators.centers import ClusterModel, OnlineUpdateRule
from tidemill.operators.frames import create_small_df
from tidemill.plans.clustering.online import ClusterTrainer
from tidemill.plans.logs.ingest import LogQuarantine, index_log_directory
from tidemill.plans.words.custom import BatchAction
from tidemill.plans.words.per_batch import WordCountFiles, WordRows
from tidemill.session import settings
from tidemill.sources import layouts
from tidemill.sources.kafka import KafkaTopics, to_events, to_messages
from tidemill.sources.lines import stream_directory_lines, socket_lines


def assert_schema(schema: StructType, expected_ddl: str) -> None:
    assert schema.simpleString() == StructType.fromDDL(expected_ddl).simpleString()


def test_kafka_options():
    topics = KafkaTopics(
        "k:9092", ["chat", "notes"], "team", 4, {"startingOffsets": "earliest"}
    )
    assert topics.reader_options() == {
        "kafka.bootstrap.servers": "k:9092",
        "subscribe": "chat,notes",
        "kafka.group.id": "team",
        "minPartitions": "4",
        "maxOffsetsPerTrigger": "10000000",
        "startingOffsets": "earliest",
    }
    assert len(KafkaTopics("k:9092", ["chat"]).reader_options()) == 3
    with pytest.raises(ValueError, match="at least one topic"):
        KafkaTopics("k:9092", [])


def test_kafka_records_match_declared_schemas(spark):
    kafka_schema = (
        "key binary, value binary, topic string, partition int, offset bigint"
    )
    records = create_small_df(
        spark, [(b"k", b"\xff", "t", 0, 5), (None, None, "t", 1, 5)], kafka_schema
    )
    messages = to_messages(records)
    assert_schema(messages.schema, layouts.MESSAGE_SCHEMA)
    assert_schema(to_events(messages).schema, layouts.EVENT_SCHEMA)
    expected = [(5, "t", 0, "k", b"\xff"), (5, "t", 1, None, None)]
    assert collect_rows(messages.drop("received_at")) == expected
    assert to_events(messages).select("record_id").distinct().count() == 2


def test_socket_lines_match_declared_schema(spark):
    lines_df = socket_lines(spark, [("one.invalid", 9999), ("two.invalid", 9999)])
    assert_schema(lines_df.schema, layouts.LINE_SCHEMA)


def test_directory_lines_are_numbered_in_file_order(spark, folder, tmp_path):
    input_dir = tmp_path / "logs"
    input_dir.mkdir()
    large_lines = [str(n) if n % 400 < 100 else "" for n in range(1000)]
    (input_dir / "large.log").write_text("\n".join(large_lines) + "\n")
    (input_dir / "small.log").write_bytes(b"a\r\n\xffb\nc")
    job = BatchAction(folder, lambda batches: batches.rows, layouts.FILE_LINE_SCHEMA)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        job.drain(stream_directory_lines(spark, str(input_dir)))

    lines_by_file = {}
    for file_id, line_no, _, text in sorted(collect_rows(job.result())):
        lines_by_file.setdefault(file_id, {})[line_no] = text
    small_file, large_file = sorted(lines_by_file.values(), key=len)
    assert small_file == {1: "a", 2: "�b", 3: "c"}
    assert large_file == dict(enumerate(large_lines, start=1))


def test_reads_late_arriving_file_with_old_mtime(spark, folder, tmp_path):
    input_dir = tmp_path / "texts"
    input_dir.mkdir()
    for word, mtime in (("new", time.time()), ("ancient", 86_400)):
        (input_dir / word).write_text(word)
        os.utime(input_dir / word, (mtime, mtime))
        (job := WordRows(folder)).drain(stream_directory_lines(spark, str(input_dir)))
    assert_same_rows(job.result().select("name"), [("new",), ("ancient",)])


def test_replayed_trigger_preserves_arrival_time(spark, folder, tmp_path):
    input_dir = tmp_path / "texts"
    input_dir.mkdir()
    (input_dir / "a.txt").write_text("a")
    (job := WordCountFiles(folder)).drain(stream_directory_lines(spark, str(input_dir)))
    original_rows = collect_rows(job.result())
    delete_last_commit(job)
    time.sleep(1)
    WordCountFiles(folder).drain(stream_directory_lines(spark, str(input_dir)))
    assert collect_rows(job.result()) == original_rows


@pytest.mark.parametrize("bytes_per_trigger", [None, 1])
def test_model_trained_from_directory_is_independent_of_trigger_size(
    spark, folder, tmp_path, bytes_per_trigger
):
    input_dir = tmp_path / "vectors"
    input_dir.mkdir()
    for value, seconds in ((0, 0.1), (8, 1.1), (12, 1.6), (20, 2.1)):
        (input_dir / str(value)).write_text(f"0,{value}\nno vector\n")
        os.utime(input_dir / str(value), (0, at(seconds).timestamp()))
    job = ClusterTrainer(folder, ClusterModel.at([[0.0]]), OnlineUpdateRule(decay=0.5))
    job.drain(stream_directory_lines(spark, str(input_dir), bytes_per_trigger))
    expected_versions = [(at(0), [0.0]), (at(1), [8.0]), (at(2), [30 / 2.25])]
    assert_same_rows(job.history().select("batch_start", "center"), expected_versions)
    assert_same_rows(job.quarantine.read().select("line_id"), [(2,)] * 4)


@pytest.mark.parametrize("split_bytes", ["1000", "128m"])
def test_document_ids_are_independent_of_file_splits(
    spark, folder, tmp_path, split_bytes
):
    input_dir = tmp_path / "logs"
    input_dir.mkdir()
    lines = (
        f"2024-02-29 15:58:00,215 WARN {n}: slow" if n % 7 else "?"
        for n in range(1, 301)
    )
    (input_dir / "a.log").write_text("\n".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        index = index_log_directory(str(input_dir), folder / "index")
        (job := LogQuarantine(folder / "rest")).drain(
            stream_directory_lines(spark, str(input_dir))
        )
    ids = index.selectExpr("substring_index(doc_id, ':', -1)", "doc.source")
    assert_same_rows(ids, [(str(n), str(n)) for n in range(1, 301) if n % 7])
    assert_same_rows(job.result().select("line_no"), zip(range(7, 301, 7)))
