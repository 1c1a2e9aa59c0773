"""Test the text file sink, JDBC sink (embedded Derby) and index connectors (stubbed with file formats)."""

from __future__ import annotations

import uuid

import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import (
    assert_same_rows,
    read_all_files,
    delete_last_commit,
    line,
    collect_rows,
)
from tests.odd_rows import at
from tidemill.operators.frames import create_small_df
from tidemill.plans.elevators.indexing import LosslessIndexer
from tidemill.plans.logs.ingest import LogIndexer
from tidemill.plans.words.per_batch import WordRows
from tidemill.sinks.index import ConnectorIndex
from tidemill.sinks.jdbc import JdbcTable
from tidemill.sinks.text_files import BatchTextFiles


@pytest.fixture
def url() -> str:
    return f"jdbc:derby:memory:db{uuid.uuid4().hex};create=true"


def test_jdbc_sink_writes_words_exactly_once_and_unchanged(spark, folder, inbox, url):
    source = inbox()
    words = ["", "it's", '"門"\t\\', "x" * 5000, "again", "again"]
    source.feed(
        job := WordRows(folder, JdbcTable(spark, url, "words")),
        line(0, " ".join(words)),
    )
    delete_last_commit(job)
    source.feed(job := WordRows(folder, JdbcTable(spark, url, "words")))
    source.feed(job, line(1, "next"))
    assert_same_rows(job.result(), [(word, "1") for word in [*words, "next"]])
    tables_df = spark.read.jdbc(
        url, "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') t"
    )
    assert_same_rows(tables_df, [("WORDS",), ("WORDS_EPOCHS",), ("WORDS_STAGING",)])
    assert spark.read.jdbc(url, "words_staging").isEmpty()


def test_two_streams_can_share_an_existing_table(spark, folder, inbox, url):
    existing_df = create_small_df(spark, [("1", "before")], "VALUE string, NAME string")
    jdbc_properties = {"createTableColumnTypes": "VALUE VARCHAR(9), NAME VARCHAR(99)"}
    existing_df.write.jdbc(url, "words", properties=jdbc_properties)
    source = inbox()
    source.land(line(0, "a"))
    for name in ("one", "two"):
        source.feed(job := WordRows(folder / name, JdbcTable(spark, url, "words")))
    assert_same_rows(job.result(), [("1", "before"), ("1", "a"), ("1", "a")])


class WithRetriedTasks(JdbcTable):
    """JDBC sink that simulates task retries by duplicating the first `times` inserts."""

    def __init__(self, spark, url: str, times: int) -> None:
        super().__init__(spark, url, "words")
        self.times = times

    def _insert(self, df, table):
        if self.times:
            self.times -= 1
            super()._insert(df, table)
        return super()._insert(df, table)


def test_duplicates_from_task_retries_never_reach_target_table(
    spark, folder, inbox, url
):
    source = inbox()
    with pytest.raises(StreamingQueryException, match="doubled rows"):
        source.feed(
            WordRows(folder, WithRetriedTasks(spark, url, times=99)), line(0, "a")
        )
    source.feed(job := WordRows(folder, JdbcTable(spark, url, "words")))
    assert_same_rows(job.result(), [("a", "1")])


def test_jdbc_sink_recovers_from_single_task_retry(spark, folder, inbox, url):
    inbox().feed(
        job := WordRows(folder, WithRetriedTasks(spark, url, times=1)), line(0, "a a")
    )
    assert_same_rows(job.result(), [("a", "1"), ("a", "1")])


def test_connector_receives_document_id_and_fields(spark, folder, inbox):
    index = ConnectorIndex(spark, "orc", {"path": (folder / "remote").path})
    entry = "2024-02-29 15:58:00,215 WARN app.Router: lane slow"
    inbox("app_log_lines").feed(job := LogIndexer(folder, index), (7, 3, at(0), entry))
    assert collect_rows(job.result()) == [
        ("7:3", entry, "2024-02-29", "15:58:00", "WARN", "app.Router")
    ]


def test_connector_receives_raw_json_as_document(spark, folder, inbox):
    index_path = (folder / "remote").path
    job = LosslessIndexer(folder, ConnectorIndex(spark, "text", {"path": index_path}))
    inbox("elevator_events").feed(job, (1, at(0), None, b'{"liftId":"a","floor":3} '))
    expected = {
        "liftId": "a",
        "floor": 3,
        "createTime": "2024-02-29T15:58:10Z",
        "doc_id": "1",
    }
    assert spark.read.json(index_path).first().asDict() == expected


def test_text_sink_splits_only_large_batches_and_preserves_byte_order_marks(
    spark, folder
):
    rows = [(at(0), "plain"), *((at(1), f"\ufeff{n}") for n in range(300))]
    sink = BatchTextFiles(folder, lines_per_file=100)
    sink.write(
        create_small_df(spark, rows, "batch_start timestamp, line string"),
        batch_count=2,
    )
    assert_same_rows(sink.read(), rows)
    contents = list(read_all_files(folder).values())
    assert len(contents) == 4 and b"plain\n" in contents
