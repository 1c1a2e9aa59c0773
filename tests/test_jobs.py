"""Tests for job state, side outputs, displays and failure handling.

Each step creates a new job instance on the same folder to simulate an application restart. All
lines and messages are synthetic.
"""

from __future__ import annotations

import io
import json
import os
import threading
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import coalesce, col, count

from tests.helpers import (
    assert_same_rows,
    read_all_files,
    delete_last_commit,
    line,
    collect_rows,
)
from tests.odd_rows import at, format_device_time, sensor_line
from tidemill.operators.frames import create_small_df
from tidemill.operators.windows import SlidingWindows
from tidemill.plans.brokers.deliveries import RedeliveryFilter, SubscriptionRouter
from tidemill.plans.brokers.inputs import EnvelopeArchive
from tidemill.plans.brokers.previews import DeliveryPreview
from tidemill.plans.elevators.audit import AuditedIndexer
from tidemill.plans.elevators.histories import FaultEpisodes
from tidemill.plans.elevators.indexing import OverwritingIndexer
from tidemill.plans.elevators.monitors import EventCounts
from tidemill.plans.logs.ingest import FileIngestAudit, LogIndexer, LogQuarantine
from tidemill.plans.sensors.ingest import SensorIndexer, SensorQuarantine
from tidemill.plans.sensors.summaries import LateReadings
from tidemill.plans.words.cumulative import (
    CheckpointedWordTotals,
    ExpiringWordCounts,
    RunningWordCount,
)
from tidemill.plans.words.custom import (
    BatchAction,
    RowAction,
    StatefulMapping,
    WindowAggregates,
    WindowReduce,
)
from tidemill.plans.words.estimates import FrequentWords
from tidemill.plans.words.minutes import MinuteWordTotals
from tidemill.plans.words.per_batch import (
    LineCounts,
    SqlPerBatch,
    SqlReport,
    WordCountFiles,
    WordRows,
)
from tidemill.plans.words.sliding import SlidingWordCounts
from tidemill.session import settings
from tidemill.sinks.display import ConsoleDisplay, ExecutorLogDisplay
from tidemill.sources.layouts import WORD_TOTAL_SCHEMA
from tidemill.sources.recordings import recording
from tidemill.streaming.keyed_state import KeyedState, wrap_record_function
from tidemill.streaming.replay import BYTES_PER_TRIGGER, replay

LOG_ENTRY = "2024-02-29 15:58:00,215 WARN app.Router: lane slow"


def make_delivery(
    delivery_id: int, seconds: float, route="stat", message_id=None, transport="amqp"
) -> tuple:
    return delivery_id, at(seconds), transport, route, message_id, False, b"ping"


def make_sensor_message(offset: int, arrival_seconds: float, clock: float) -> tuple:
    return (
        offset,
        "status",
        0,
        at(arrival_seconds),
        "node",
        sensor_line(format_device_time(clock)),
    )


def read_stored_documents(job) -> list[dict]:
    content = b"".join(read_all_files(job.index.folder).values())
    return [json.loads(json_line)["doc"] for json_line in content.splitlines()]


def test_running_count_emits_every_occurrence_and_survives_restart(folder, inbox):
    lines = inbox()
    lines.feed(RunningWordCount(folder), line(0, "hello world hello x"))
    lines.feed(job := RunningWordCount(folder), line(1, "hello x y"))
    first = [("hello", 2), ("hello", 3), ("world", 2), ("x", 1)]
    second = [("hello", 4), ("x", 2), ("y", 1)]
    assert_same_rows(
        job.result(), [(at(0), *r) for r in first] + [(at(1), *r) for r in second]
    )


def test_crash_between_output_writes_causes_no_loss_or_duplicates(folder, inbox):
    lines = inbox()
    failing_job = RunningWordCount(folder)
    lines.feed(failing_job, line(0, "x"))
    failing_job.updates.write = lambda rows, epoch: 1 / 0
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        lines.feed(failing_job, line(1, "x x"), line(2, None))
    lines.feed(job := RunningWordCount(folder), line(2.5, "x"))
    assert_same_rows(job.result().select("total"), [(1,), (2,), (3,), (4,)])


def test_interrupted_replay_resumes(spark, folder, odd_dir):
    source = recording(spark, odd_dir, "socket_lines")

    def pass_through_or_fail(batches):
        if batches.epoch == failing_epoch:
            raise OSError("power cut")
        return batches.rows

    with settings(spark, {BYTES_PER_TRIGGER: str(source.location.usage()[1] // 4)}):
        failing_epoch = 1
        with pytest.raises(StreamingQueryException, match="power cut"):
            replay(BatchAction(folder, pass_through_or_fail, "line_id bigint"), source)
        failing_epoch = None
        result_df = replay(
            job := BatchAction(folder, pass_through_or_fail, "line_id bigint"), source
        )
    assert len(job.output.folder.names()) > 2
    assert_same_rows(result_df, collect_rows(source.table().select("line_id")))


def test_replay_copies_only_files_spanning_trigger_boundary_and_cleans_up(
    spark, folder, inbox
):
    lines, copied_ids = inbox(), set()
    for seconds in ([3.1], [0.1], [0.6], [1.1, 2.5], [2.1]):
        lines.land(*(line(second, "a") for second in seconds))

    def track_copies_and_count(batches):
        for path in Path(folder.path).glob("slices/*/*/*.parquet"):
            copied_ids.update(pq.read_table(path)["line_id"].to_pylist())
        return batches.rows.groupBy("batch_start").count()

    job = BatchAction(
        folder, track_copies_and_count, "batch_start timestamp, count bigint"
    )
    with settings(spark, {BYTES_PER_TRIGGER: "200"}):
        counts_df = replay(job, lines.recording)
    assert_same_rows(counts_df, [(at(0), 2), (at(1), 1), (at(2), 2), (at(3), 1)])
    assert job.output.list_epochs() == [0, 1, 2, 3]
    assert copied_ids == {1100, 2500}
    assert not read_all_files(folder / "slices")


def test_replay_restarts_when_rows_are_skewed_to_first_batch(folder, inbox):
    lines, job = inbox(), LineCounts(folder)
    lines.land(*(line(second, "a") for second in [0] * 7 + [1] * 2 + [2]))
    counts_df = replay(job, lines.recording, restarts=1)
    assert_same_rows(counts_df, [(at(0), "a", 7), (at(1), "a", 2), (at(2), "a", 1)])
    assert job.output.list_epochs() == [0, 1]


@pytest.mark.parametrize("bytes_per_trigger", [None, 1])
def test_batch_split_across_triggers_is_processed_as_one(
    folder, inbox, bytes_per_trigger
):
    lines, job = inbox(), LineCounts(folder)
    for seconds in (0.1, 0.3, 0.6, 1.1, 2.1, 3.1):
        lines.land(line(seconds, "a"))
        time.sleep(0.01)
    job.drain(lines.recording.stream(bytes_per_trigger))
    assert_same_rows(
        job.result(), [(at(n), "a", total) for n, total in enumerate((3, 1, 1, 1))]
    )


def test_row_for_closed_batch_goes_to_side_output_with_original_batch_time(
    spark, folder, inbox
):
    lines = inbox()
    lines.feed(LineCounts(folder), line(5.2, "a"))
    lines.feed(job := LineCounts(folder), line(5.7, "a"), line(1, "b"), line(6, "a"))
    assert_same_rows(job.result(), [(at(5), "a", 1), (at(6), "a", 1)])
    late_df = spark.read.parquet((folder / "after_closing").path)
    assert_same_rows(
        late_df.select("batch_start", "line"), [(at(5), "a"), (at(1), "b")]
    )


def test_late_log_line_is_indexed_under_original_batch(folder, inbox):
    lines = inbox("app_log_lines")
    lines.feed(LogIndexer(folder), (1, 1, at(9), LOG_ENTRY))
    lines.feed(job := LogIndexer(folder), (2, 1, at(1), LOG_ENTRY))
    assert_same_rows(
        job.result().select("file_id", "batch_start"), [(1, at(9)), (2, at(0))]
    )


def test_crash_while_closing_last_batch_causes_no_loss_or_duplicates(folder, inbox):
    lines = inbox()
    failing_job = RunningWordCount(folder)
    failing_job.display.emit = lambda texts, epoch: 1 / 0
    with pytest.raises(ZeroDivisionError):
        lines.feed(failing_job, line(0, "x x"))
    lines.feed(job := RunningWordCount(folder), line(1, "x"), line(2, "x"))
    totals_df = job.result().select("batch_start", "total")
    assert_same_rows(totals_df, [(at(0), 1), (at(0), 2), (at(1), 3), (at(2), 4)])


def test_restart_with_different_window_config_is_rejected(folder, inbox):
    lines = inbox()
    lines.feed(SlidingWordCounts(folder, SlidingWindows(4, 2)), line(0, "a"))
    with pytest.raises(ValueError, match="was started with .*'window_seconds': 4"):
        lines.feed(SlidingWordCounts(folder, SlidingWindows(6, 2)), line(2, "a"))


def test_live_run_processes_files_as_they_arrive(folder, inbox):
    lines, job = inbox(), LineCounts(folder)
    lines.land(line(0, "a"))
    query = job.start(lines.recording.stream())
    try:
        query.processAllAvailable()
        lines.land(line(1, "b"))
        query.processAllAvailable()
    finally:
        query.stop()
    job.caught_up(until=at(1.9).timestamp())
    assert_same_rows(job.result(), [(at(0), "a", 1)])
    job.caught_up(until=at(2).timestamp())
    assert_same_rows(job.result(), [(at(0), "a", 1), (at(1), "b", 1)])


def test_job_leaves_spark_session_unchanged(spark, folder, inbox):
    original_conf = spark.conf.getAll
    inbox("elevator_events").feed(
        OverwritingIndexer(folder), (1, at(0), None, b'{"a":1,"b":2}')
    )
    assert spark.conf.getAll == original_conf
    assert not spark.streams.active
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_initial_counts_are_loaded_only_on_first_start(spark, folder, inbox):
    lines = inbox()
    initial_df = create_small_df(spark, [("a", 10), ("idle", 7)], WORD_TOTAL_SCHEMA)
    job = CheckpointedWordTotals(folder, initial_df)
    assert_same_rows(job.result(), [("a", 0, 10), ("idle", 0, 7)])
    lines.feed(job, line(0, "a b"))
    lines.feed(job := CheckpointedWordTotals(folder, initial_df), line(1, "a"))
    assert_same_rows(job.result(), [("a", 2, 12), ("b", 1, 1), ("idle", 0, 7)])


def test_expired_words_are_evicted_from_state(folder, inbox):
    lines = inbox()
    lines.feed(ExpiringWordCounts(folder), line(0, "old old"), line(1, "kept"))
    lines.feed(job := ExpiringWordCounts(folder), line(61, None))
    assert_same_rows(job.live.read().select("word"), [("kept",)])
    assert_same_rows(job.expired.read().select("word", "total"), [("old", 2)])


def test_windows_are_written_once_and_only_open_panes_are_retained(folder, inbox):
    lines = inbox()
    for seconds in (0, 2, 4, 20):
        lines.feed(
            job := SlidingWordCounts(folder, SlidingWindows(4, 2)), line(seconds, "a")
        )
    closed = [
        (at(-2), "a", 1),
        (at(0), "a", 2),
        (at(2), "a", 2),
        (at(4), "a", 1),
        (at(18), "a", 1),
    ]
    assert_same_rows(job.closed.read(), closed)
    assert_same_rows(job.result(), [*closed, (at(20), "a", 1)])
    assert job.open_panes.read().count() == 1


def test_frequent_words_state_is_bounded(folder, inbox):
    lines = inbox()
    for second in range(3):
        rare_words = " ".join(f"w{second}-{n}" for n in range(300))
        job = FrequentWords(folder, share=0.1)
        lines.feed(job, line(second, "top " * 40 + "middling " * 20 + rare_words))
        # At about 20 bytes per counter, this limit is too small to hold even one trigger's words.
        assert len(job.summary.read().first().summary.sketch) < 200 * 20
    assert_same_rows(job.result(), [("top", 120, 1080)])


def test_empty_batches_between_triggers_are_reported(folder, inbox):
    events = inbox("elevator_events")
    events.feed(EventCounts(folder), (1, at(3), None, None))
    events.feed(job := EventCounts(folder), (2, at(25), None, None))
    assert_same_rows(
        job.result().drop("report"), [(at(0), 1), (at(10), 0), (at(20), 1)]
    )


@pytest.mark.parametrize(
    "statement, expected",
    [
        ("SELECT count(DISTINCT word) AS n FROM words;", [(0, 2), (1, 1), (2, 0)]),
        (
            "SELECT * FROM words ORDER BY word DESC LIMIT 1 -- last",
            [(0, "b"), (1, "{c}")],
        ),
        (
            "WITH w AS (SELECT * FROM words) SELECT * FROM w WHERE word LIKE '{%}'",
            [(1, "{c}")],
        ),
        ("SELECT max(length(line)) FROM lines", [(0, 5), (1, 3), (2, 1)]),
        ("SELECT count(*) * 0.5D FROM lines", [(0, 0.5), (1, 0.5), (2, 0.5)]),
    ],
)
def test_sql_is_evaluated_per_batch(folder, inbox, statement, expected):
    job = SqlPerBatch(folder, statement)
    inbox().feed(job, line(0, "a b a"), line(1, "{c}"), line(2, " "))
    assert_same_rows(job.result(), [(at(second), value) for second, value in expected])


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT word, count(*) / (SELECT count(*) FROM words) FROM words GROUP BY word",
        "SELECT word FROM words WHERE word IN (SELECT line FROM lines)",
        "SELECT word, count(*) FROM words GROUP BY ROLLUP(word)",
        "SELECT word, sender FROM words LEFT JOIN lines ON word = line",
        "SELECT word FROM words EXCEPT SELECT line FROM lines",
        "SELECT word, rank() OVER (ORDER BY word) FROM words",
        "SELECT count(*) FROM words HAVING count(*) <> 1",
        "SELECT DISTINCT word FROM words ORDER BY word LIMIT 1 OFFSET 1",
        "SELECT explode(split(line, ' ')) FROM lines",
        "SELECT count(*) FROM words UNION ALL SELECT count(*) + 10 FROM lines UNION ALL SELECT 99",
        "SELECT count(*) FROM words JOIN lines ON word = line",
        "SELECT line, n FROM lines, (SELECT count(*) AS n FROM words)",
        "SELECT max(n) FROM (SELECT count(*) AS n FROM words)",
    ],
)
def test_sql_report_matches_querying_each_batch_in_isolation(
    spark, folder, inbox, statement
):
    batches = {0: ["a b a", "b"], 1: ["a"], 2: [], 3: [" "]}
    expected = []
    isolated_spark = spark.newSession()
    for second, texts in batches.items():
        lines_df = create_small_df(
            isolated_spark,
            [("term", text) for text in texts],
            "sender string, line string",
        )
        lines_df.createOrReplaceTempView("lines")
        words_df = create_small_df(
            isolated_spark, zip(" ".join(texts).split()), "word string"
        )
        words_df.createOrReplaceTempView("words")
        expected += [
            (at(second), *row) for row in isolated_spark.sql(statement).collect()
        ]
    rows = (line(second, text) for second, texts in batches.items() for text in texts)
    inbox().feed(job := SqlReport(folder, statement), *rows)
    assert_same_rows(job.result(), expected)


def test_counts_are_displayed_under_batch_time_header(folder, inbox):
    stdout, lines = io.StringIO(), inbox()
    lines.feed(
        SqlPerBatch(folder, display=ConsoleDisplay(stdout)),
        line(2, "c"),
        line(0, "b a b"),
    )
    expected = [
        *[
            "--- 2024-02-29T15:58:00Z ---",
            '{"word":"a","total":1}',
            '{"word":"b","total":2}',
        ],
        "--- 2024-02-29T15:58:01Z ---",
        *["--- 2024-02-29T15:58:02Z ---", '{"word":"c","total":1}'],
    ]
    assert stdout.getvalue().splitlines() == expected
    lines.feed(job := SqlPerBatch(folder / "unattended"))
    assert_same_rows(job.display.files.read(), zip(expected))


def test_idle_batches_are_displayed_when_elapsed_and_still_accept_rows(folder, inbox):
    stdout, lines = io.StringIO(), inbox()
    lines.feed(job := SqlPerBatch(folder, display=ConsoleDisplay(stdout)), line(0, "a"))
    for second in (1.5, 2.2, 2.9, 4):
        job.caught_up(until=at(second).timestamp())
    lines.feed(job, line(3, "b"), line(5, "c"))
    format_header = "--- 2024-02-29T15:58:0{}Z ---".format
    format_count = '{{"word":"{}","total":1}}'.format
    assert stdout.getvalue().splitlines() == [
        *[format_header(0), format_count("a")],
        *map(format_header, (1, 2, 3)),
        *[
            format_header(3),
            format_count("b"),
            format_header(4),
            format_header(5),
            format_count("c"),
        ],
    ]
    assert_same_rows(job.result(), [(at(0), "a", 1), (at(3), "b", 1), (at(5), "c", 1)])


def test_live_run_reports_idle_batches_when_input_pauses(folder, inbox):
    lines = inbox()
    job = SqlPerBatch(folder)
    idle_event = threading.Event()
    lines.land(line(0, "a"))
    job.idle = lambda starts: idle_event.set()
    (timeout_timer := threading.Timer(60, idle_event.set)).start()
    job.run(lines.recording.stream(), stopping=idle_event)
    assert timeout_timer.is_alive()
    timeout_timer.cancel()


def test_console_displays_counts_windows_and_event_reports(folder, inbox):
    stdout, lines = io.StringIO(), inbox()
    console = ConsoleDisplay(stdout)
    header = "--- 2024-02-29T15:58:00Z ---"
    lines.feed(LineCounts(folder / "lines", console), line(0, "a a"))
    lines.feed(SlidingWordCounts(folder / "windows", SlidingWindows(1, 1), console))
    inbox("elevator_events").feed(
        EventCounts(folder / "events", console), (1, at(0), None, None)
    )
    assert stdout.getvalue().splitlines() == [
        *[header, '{"line":"a a","total":1}'],
        *[header, '{"word":"a","total":2}'],
        *[header, "Received 1 events."],
    ]


def test_truncated_preview_ends_with_ellipsis(folder, inbox):
    stdout = io.StringIO()
    job = DeliveryPreview(folder, "mqtt", "plant/+", ConsoleDisplay(stdout))
    deliveries = (
        make_delivery(n, 0, f"plant/{n}", transport="mqtt") for n in range(11)
    )
    inbox("broker_deliveries").feed(job, *deliveries)
    assert stdout.getvalue().splitlines()[-2:] == [
        '{"delivery_id":9,"value":"ping"}',
        "...",
    ]


def test_reprocessed_batch_overwrites_only_its_own_partition(folder, inbox):
    lines, job = inbox(), WordCountFiles(folder)
    for row in (line(0, "a a"), line(1, '"b"')):
        lines.land(row)
        replay(job, lines.recording)
    before = read_all_files(job.files.folder)
    delete_last_commit(job)
    replay(WordCountFiles(folder), lines.recording)
    after = read_all_files(job.files.folder)
    assert sorted(
        (Path(name).parent.name, content) for name, content in after.items()
    ) == [
        ("batch=20240229T155800Z", b"a\t2\n"),
        ("batch=20240229T155801Z", b'"b"\t1\n'),
    ]
    assert len(before.keys() & after.keys()) == 1


def test_batches_without_words_write_nothing(folder, inbox):
    inbox().feed(job := WordRows(folder), line(0, None), line(1, "  "))
    assert not job.target.folder.exists()


def test_index_is_created_on_first_document(folder, inbox):
    lines = inbox("app_log_lines")
    lines.feed(job := LogIndexer(folder), (1, 1, at(0), "\tat app.Worker.run(line 86)"))
    assert not job.index.folder.exists()
    lines.feed(job := LogIndexer(folder), (2, 1, at(3), f"noise {LOG_ENTRY}"))
    assert read_stored_documents(job) == [
        dict(
            message=LOG_ENTRY,
            date="2024-02-29",
            time="15:58:00",
            logtype="WARN",
            source="app.Router",
        )
    ]
    assert_same_rows(
        job.quarantine.read(), [(1, 1, "no_match", "\tat app.Worker.run(line 86)")]
    )


def test_valid_input_creates_no_quarantine(folder, inbox):
    inbox("app_log_lines").feed(job := LogIndexer(folder), (1, 1, at(0), LOG_ENTRY))
    assert not job.quarantine.folder.exists()
    assert_same_rows(job.quarantine.read(), [])


def test_sensor_indexer_writes_json_numbers_and_quarantines_invalid_bytes(
    folder, inbox
):
    # The invalid payload is synthetic.
    invalid_message = (2, "status", 0, at(0), None, b"\xff")
    inbox("sensor_messages").feed(
        job := SensorIndexer(folder), make_sensor_message(1, 0, 0), invalid_message
    )
    assert read_stored_documents(job) == [
        dict(
            temp=20,
            humidity=50,
            cpu=10,
            memory=30,
            disk=40,
            time="2024-02-29T15:58:00Z",
        )
    ]
    assert_same_rows(job.quarantine.read(), [("status", 0, 2, "encoding", b"\xff")])


def test_displayed_stored_and_reprocessed_documents_have_same_timestamp(folder, inbox):
    stdout = io.StringIO()
    events = inbox("elevator_events")
    job = OverwritingIndexer(folder, display=ConsoleDisplay(stdout))
    events.feed(job, (1, at(3), None, b'{"a":1,"b":2}'), (2, at(4), None, b'{"a":1}'))
    delete_last_commit(job)
    events.feed(job := OverwritingIndexer(folder, display=ConsoleDisplay(stdout)))
    document = '{"a":1,"createTime":"2024-02-29T15:58:10Z"}'
    assert stdout.getvalue().splitlines()[1::2] == [document, document]
    assert read_stored_documents(job) == [document]
    assert_same_rows(
        job.quarantine.read().select("reason", "payload"), [("no_comma", b'{"a":1}')]
    )


def test_audit_reports_documents_not_logged_by_action(folder, inbox):
    job = AuditedIndexer(folder, action=lambda doc: None if "E2" in doc else f"> {doc}")
    payloads = [b'{"liftId":"a",\n"x":1}', b'{"liftId":"a","fault":"E2","x":1}']
    inbox("elevator_events").feed(
        job, *((n, at(n), None, body) for n, body in enumerate(payloads))
    )
    entry = '> {"liftId":"a","createTime":"2024-02-29T15:58:10Z"}'
    assert_same_rows(job.result(), [("2024-02-29T15:58:10Z", "a", 1, len(entry), 2, 1)])


def test_fault_episode_is_evicted_from_state_when_cleared(folder, inbox):
    def make_event(event_id: int, seconds: float, fault: str | None) -> tuple:
        return (
            event_id,
            at(seconds),
            None,
            json.dumps({"liftId": "a", "fault": fault}).encode(),
        )

    events = inbox("elevator_events")
    events.feed(
        job := FaultEpisodes(folder), make_event(1, 0, None), make_event(2, 1, "E2")
    )
    assert_same_rows(job.open.read(), [(2, "a", at(1), "E2", 1, None)])
    events.feed(
        job := FaultEpisodes(folder), make_event(3, 500, ""), make_event(4, 900, None)
    )
    assert_same_rows(job.open.read(), [])
    assert_same_rows(job.cleared.read(), [(2, "a", at(1), "E2", 2, at(900))])


def test_batch_outputs_are_deleted_only_after_compaction(folder, inbox):
    lines = inbox()
    failing_job = MinuteWordTotals(folder)
    failing_job.minutes.write = lambda rows, epoch: 1 / 0
    with pytest.raises(ZeroDivisionError):
        lines.feed(failing_job, line(0, "a a"), line(1, "a"))
    pending_epochs = failing_job.counts.list_epochs()
    assert len(pending_epochs) == 2
    for second in (2, 3):
        lines.feed(job := MinuteWordTotals(folder), line(second, "a"))
        job.merge()
    assert_same_rows(job.result(), [(at(0), "a", 5, 4, 2)])
    assert job.counts.list_epochs() == pending_epochs


def test_strict_log_validation_fails_only_on_missing_source(folder, inbox):
    lines = inbox("app_log_lines")
    lines.feed(
        LogQuarantine(folder, strict=True),
        (1, 1, at(0), LOG_ENTRY),
        (1, 2, at(0), "no match"),
    )
    with pytest.raises(StreamingQueryException, match="log line without source"):
        lines.feed(
            LogQuarantine(folder, strict=True),
            (2, 1, at(3), LOG_ENTRY.replace("r:", "r")),
        )


def test_strict_sensor_validation_identifies_invalid_message(folder, inbox):
    messages = inbox("sensor_messages")
    messages.feed(SensorQuarantine(folder, strict=True), make_sensor_message(1, 0, 0))
    with pytest.raises(StreamingQueryException, match=r"\(missing\) at status/0/2"):
        messages.feed(
            SensorQuarantine(folder, strict=True), (2, "status", 0, at(1), None, None)
        )


def test_ingest_audit_without_new_files_is_noop(folder, inbox):
    lines = inbox("app_log_lines")
    lines.feed(FileIngestAudit(folder), (1, 1, at(0), LOG_ENTRY))
    before = read_all_files(folder)
    lines.feed(FileIngestAudit(folder))
    assert read_all_files(folder) == before


def test_watermark_survives_restart_and_late_readings_are_retained(folder, inbox):
    messages = inbox("sensor_messages")
    messages.feed(
        LateReadings(folder),
        make_sensor_message(1, 100, clock=100),
        make_sensor_message(2, 100, clock=0),
    )
    messages.feed(LateReadings(folder), make_sensor_message(3, 101, clock=40))
    messages.feed(job := LateReadings(folder), make_sensor_message(4, 102, clock=39))
    assert_same_rows(job.late.read().select("msg_offset", "watermark"), [(4, at(40))])


@pytest.mark.parametrize("pause", [1, 7, 100_000, 900_000])
def test_watermark_handles_gaps_duplicates_and_malformed_messages(folder, inbox, pause):
    messages = inbox("sensor_messages")
    job = LateReadings(folder)
    messages.land(
        make_sensor_message(1, 0, clock=100),
        # A batch with no valid readings. The invalid payloads are synthetic.
        *(
            (n, "status", 0, at(pause), None, payload)
            for n, payload in enumerate([None, b"", b"\xff"], 2)
        ),
        *[make_sensor_message(5, 2 * pause, clock=39)] * 2,
        (6, "status", 0, at(2 * pause), None, sensor_line(format_device_time(40))),
        # Two payloads with the same offset, and a reading with a null arrival time (so no batch).
        *(make_sensor_message(7, 2 * pause, clock) for clock in (41, 200)),
        (8, "status", 0, None, "node", sensor_line(format_device_time(999))),
        (9, None, None, at(3 * pause), None, sensor_line(format_device_time(139))),
    )
    expected = [
        ("status", at(0), 2, 1, 20.0),
        ("status", at(60), 1, 0, 20.0),
        ("status", at(180), 1, 0, 20.0),
        (None, at(120), 0, 1, None),
    ]
    assert_same_rows(replay(job, messages.recording), expected)
    assert_same_rows(
        job.late.read().select("msg_offset", "watermark"), [(5, at(40)), (9, at(140))]
    )
    assert job.newest.load() == {"second": at(200).timestamp()}


def test_redeliveries_are_deduplicated_across_restarts(folder, inbox):
    deliveries = inbox("broker_deliveries")
    deliveries.feed(RedeliveryFilter(folder), make_delivery(1, 0, message_id=7))
    deliveries.feed(RedeliveryFilter(folder), make_delivery(2, 1))
    job = RedeliveryFilter(folder)
    deliveries.feed(
        job,
        make_delivery(3, 9e6, message_id=7),
        make_delivery(4, 9e6, "other", message_id=7),
    )
    assert_same_rows(job.result().select("delivery_id"), [(1,), (2,), (4,)])


def test_routed_output_is_partitioned_by_subscription(folder, inbox):
    job = SubscriptionRouter(folder, ["a/+", "#", "unused"])
    inbox("broker_deliveries").feed(job, make_delivery(1, 0, "a/b", transport="mqtt"))
    assert len({Path(name).parent for name in read_all_files(job.output)}) == 2
    routed_df = job.result().select("subscription", "payload")
    assert_same_rows(routed_df, [("a/+", b"ping"), ("#", b"ping")])


def test_every_payload_can_be_restored_from_archive(spark, folder, odd_dir):
    job = EnvelopeArchive(folder)
    sources = [recording(spark, odd_dir, name) for name in job.origins]
    restored_payload = coalesce(col("value").cast("binary"), "invalid_bytes")
    payloads = [
        row
        for source in sources
        for row in collect_rows(source.table().select("payload"))
    ]
    assert_same_rows(replay(job, *sources).select(restored_payload), payloads)


def test_python_reducer_aggregates_windows_across_triggers(folder, inbox):
    def concat_and_sort(left: str, right: str) -> str:
        return "".join(sorted(left + right))

    lines = inbox()
    options = {"groups": ["sender"], "windows": SlidingWindows(4, 2)}
    lines.feed(
        WindowReduce(folder, concat_and_sort, **options),
        line(0, "c"),
        line(1, "a"),
        line(1.5, None),
    )
    lines.feed(
        job := WindowReduce(folder, concat_and_sort, **options),
        line(2, "b"),
        line(3, "", None),
    )
    term_sender_rows = [
        (at(-2), "term", "ac"),
        (at(0), "term", "abc"),
        (at(2), "term", "b"),
    ]
    assert_same_rows(
        job.result(), [*term_sender_rows, (at(0), None, ""), (at(2), None, "")]
    )


def test_ordered_reducer_concatenates_window_lines_in_arrival_order(
    spark, folder, inbox
):
    rows = [(n, at(n // 10 / 10), "term", str(n)) for n in range(400)]
    job = WindowReduce(
        folder, "{},{}".format, windows=SlidingWindows(4, 2), ties_by=["line_id"]
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        inbox().feed(job, *rows[::-2], *rows[::2])
    ids_by_window = {-2: range(200), 0: range(400), 2: range(200, 400)}
    assert_same_rows(
        job.result(),
        [(at(s), ",".join(map(str, ids_by_window[s]))) for s in ids_by_window],
    )


def test_window_aggregates_include_arbitrarily_late_rows(folder, inbox):
    lines = inbox()
    agg_args = (["sender"], [count("*").alias("n")], SlidingWindows(2, 2))
    for row in (line(0, "a"), line(5000, "b"), line(9000, "c"), line(1, "late")):
        lines.feed(job := WindowAggregates(folder, *agg_args), row)
    assert_same_rows(
        job.result().drop("sender"), [(at(0), 2), (at(5000), 1), (at(9000), 1)]
    )


def test_row_action_runs_on_executors(folder, inbox, tmp_path):
    def record_pid(row) -> None:
        (tmp_path / f"{row.line}.seen").write_text(str(os.getpid()))

    inbox().feed(job := RowAction(folder, record_pid), line(0, "a"), line(1, "b"))
    pid_by_line = {path.stem: int(path.read_text()) for path in tmp_path.glob("*.seen")}
    assert sorted(pid_by_line) == ["a", "b"] and os.getpid() not in pid_by_line.values()
    assert_same_rows(job.result(), [(2,)])


def test_executor_log_receives_all_rows_without_truncation(folder, inbox, tmp_path):
    def append_log(text: str) -> None:
        with open(tmp_path / "log", "a") as log:
            log.write(f"{text}\n")

    inbox().feed(
        LineCounts(folder, ExecutorLogDisplay(append_log)),
        *(line(0, str(n)) for n in range(30)),
    )
    expected = {f'2024-02-29T15:58:00Z {{"line":"{n}","total":1}}' for n in range(30)}
    assert set((tmp_path / "log").read_text().splitlines()) == expected


def make_line_counter(**options) -> KeyedState:
    def update_count(record, state):
        if record.line == "bye":
            return None, None
        total = (state[0] if state else 0) + 1
        return (record.line, total), (total,)

    schemas = "total bigint", "line string, total bigint"
    return KeyedState("sender", wrap_record_function(update_count), *schemas, **options)


def test_state_function_uses_initial_state_and_can_remove_state(spark, folder, inbox):
    lines = inbox()
    mapping = make_line_counter(order_by="line_id")
    initial_df = create_small_df(spark, [("old", 2**60)], "sender string, total bigint")
    lines.feed(
        StatefulMapping(folder, mapping, initial_df),
        line(2, "b"),
        line(1, "a"),
        line(3, "c", "old"),
    )
    lines.feed(
        StatefulMapping(folder, mapping, initial_df),
        line(4, "bye"),
        line(5, "d", "old"),
    )
    lines.feed(job := StatefulMapping(folder, mapping, initial_df), line(6, "e"))
    expected = [("a", 1), ("b", 2), ("c", 2**60 + 1), ("d", 2**60 + 2), ("e", 1)]
    assert_same_rows(job.result(), expected)


@pytest.mark.parametrize("cut", [2, 3], ids=["two triggers", "one trigger"])
def test_initial_state_is_not_reapplied_to_removed_key(spark, folder, inbox, cut):
    lines = inbox()
    rows = [line(0, "a"), line(1, "bye"), line(2, "b")]
    initial_df = create_small_df(spark, [("term", 100)], "sender string, total bigint")
    for chunk in (rows[:cut], rows[cut:]):
        lines.feed(
            job := StatefulMapping(
                folder, make_line_counter(order_by="line_id"), initial_df
            ),
            *chunk,
        )
    assert_same_rows(job.result(), [("a", 101), ("b", 1)])


def test_state_expires_for_idle_keys(folder, inbox):
    lines = inbox()
    job = StatefulMapping(folder, make_line_counter(idle_seconds=0.01))
    for row in (line(0, "a"), line(1, "b", "other"), line(2, "c")):
        lines.feed(job, row)
        time.sleep(0.02)
    assert_same_rows(job.result(), [("a", 1), ("b", 1), ("c", 1)])
