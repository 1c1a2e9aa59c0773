"""Tests for the command-line interface."""

from __future__ import annotations

import os
import signal

import pytest

from tests.helpers import assert_same_rows, line, collect_rows
from tests.odd_rows import at
from tidemill.cli import main, run
from tidemill.cli.commands import COMMANDS, StreamingCommand
from tidemill.plans.logs.ingest import LogIndexer
from tidemill.plans.words.cumulative import RunningWordCount
from tidemill.session import settings
from tidemill.sinks.display import ConsoleDisplay
from tidemill.sources import layouts

STREAMING_COMMANDS = [
    name for name, command in COMMANDS.items() if isinstance(command, StreamingCommand)
]


def required_flags(name: str, data_dir: str) -> list[str]:
    return {
        "mqtt-topic-preview": ["--topic", "plant/#"],
        "queue-preview": ["--queue", "stat"],
        "mqtt-filter-routing": ["--filters", "plant/#"],
        "regression-step-sweep": ["--step-sizes", "0.1"],
        "sensor-cross-topic-scoring": ["--training-topic", "status-east"],
        "sensor-regression-all-features": [
            "--history",
            f"{data_dir}/sensor_messages.parquet",
        ],
        "sensor-load-profiles": ["--centers", f"{data_dir}/initial_centers.parquet"],
    }.get(name, [])


@pytest.mark.parametrize("name", COMMANDS)
def test_command_requires_source(name, capsys):
    with pytest.raises(SystemExit, match="2"):
        main([name, "--folder", "unused", *required_flags(name, "unused")])
    assert "arguments are required: --" in capsys.readouterr().err


@pytest.mark.parametrize(
    "command_line, complaint",
    [
        ("topic-word-count --brokers k:9092", "required: --topics"),
        ("topic-word-count --brokers k:9092 --topics a,", "empty name"),
        ("sql-word-count --socket 9999", "expected HOST:PORT"),
        (
            "sql-word-count --socket h:1 --batch-seconds 0",
            "not a positive whole number",
        ),
        (
            "queue-preview --host h --queue stat",
            "required: --username, --password-file",
        ),
        ("kmeans-train-and-score --socket h:1", "required: --directory"),
        ("broker-redelivery-dedup --broker tcp://h", "required: --topic"),
    ],
)
def test_invalid_arguments_report_specific_error(command_line, complaint, capsys):
    with pytest.raises(SystemExit):
        main([*command_line.split(), "--folder", "unused"])
    assert complaint in capsys.readouterr().err


@pytest.mark.parametrize("name", STREAMING_COMMANDS)
def test_command_flags_build_valid_streaming_plan(
    spark, name, folder, odd_dir, monkeypatch
):
    def plan_only(job, *recordings):
        with settings(job.spark, job.required_settings):
            assert job.transform(
                *(source.stream() for source in recordings)
            ).isStreaming
        return spark.range(0)

    monkeypatch.setattr(run, "replay", plan_only)
    main(
        [
            name,
            "--folder",
            folder.path,
            "--replay",
            odd_dir,
            *required_flags(name, odd_dir),
        ]
    )


@pytest.mark.parametrize(
    "name", [name for name in COMMANDS if name not in STREAMING_COMMANDS]
)
def test_batch_command_runs_on_stored_table(spark, name, folder, odd_dir, tmp_path):
    table_by_schema = {
        layouts.DOCUMENT_SCHEMA: "documents",
        layouts.EMBEDDING_SCHEMA: "embeddings",
        layouts.FILE_LINE_SCHEMA: (
            "app_log_lines" if name.startswith("log-") else "cluster_train_lines"
        ),
        layouts.LINE_SCHEMA: "regression_lines",
        layouts.MESSAGE_SCHEMA: "sensor_messages",
    }
    command = COMMANDS[name]
    output_path = str(tmp_path / "result")
    if command.layout in table_by_schema:
        input_path = f"{odd_dir}/{table_by_schema[command.layout]}.parquet"
    else:
        main(["regression-train", "--replay", odd_dir, "--folder", folder.path])
        input_path = (folder / "model").path
    folder_args = ["--folder", folder.path] if command.keeps_outputs else []
    main([name, "--input", input_path, "--output", output_path, *folder_args])
    assert not spark.read.parquet(output_path).isEmpty()


def test_looks_up_word_counts_in_stored_sketch(spark, folder, inbox, tmp_path):
    inbox("topic_messages").land((1, "chat", 0, at(0), None, b"to be or not to be"))
    job_args = ["approx-word-lookup", "--folder", folder.path]
    output_path = str(tmp_path / "estimates")
    main([*job_args, "--replay", str(tmp_path / "data")])
    main([*job_args, "--result", "--ask", "be", "never", "--output", output_path])
    assert_same_rows(spark.read.parquet(output_path), [("be", 2, 6), ("never", 0, 6)])


def test_watched_directory_is_indexed_incrementally(spark, folder, tmp_path, capsys):
    log_dir = tmp_path / "logs"
    log_dir.mkdir()
    for source in ("first", "second"):
        (log_dir / f"{source}.log").write_text(
            f"2024-02-29 15:58:00,215 WARN {source}: slow\n"
        )
        main(
            [
                "log-directory-index",
                f"--directory={log_dir}",
                "--folder",
                folder.path,
                "--drain",
            ]
        )
    assert_same_rows(
        LogIndexer(folder).result().select("doc.source"), [("first",), ("second",)]
    )
    assert capsys.readouterr().out.count('"logtype":"WARN"') == 2


def test_live_job_stops_gracefully_on_sigint(spark, folder, tmp_path, monkeypatch):
    log_dir = tmp_path / "logs"
    log_dir.mkdir()
    (log_dir / "a.log").write_text("2024-02-29 15:58:00,215 WARN first: slow\n")
    monkeypatch.setattr(
        ConsoleDisplay, "emit", lambda *_: os.kill(os.getpid(), signal.SIGINT)
    )
    job_args = [
        "log-directory-index",
        f"--directory={log_dir}",
        "--folder",
        folder.path,
    ]
    main(job_args)
    assert not spark.streams.active
    main([*job_args, "--drain", "--show", "files"])
    assert_same_rows(LogIndexer(folder).result().select("doc.source"), [("first",)])


def test_topic_preview_uses_installed_connector(spark, folder, inbox, capsys):
    deliveries = inbox("broker_deliveries")
    deliveries.land((1, at(0), "mqtt", "plant/a", None, False, b"ping"))
    input_path = deliveries.recording.location.path
    connector_args = ["--connector=parquet", f"--connector-option=path={input_path}"]
    subscription_args = ["--broker=tcp://broker.invalid", "--topic=plant/#"]
    main(
        [
            "mqtt-topic-preview",
            *subscription_args,
            *connector_args,
            "--folder",
            folder.path,
            "--drain",
        ]
    )
    assert '{"delivery_id":1,"value":"ping"}' in capsys.readouterr().out


def test_job_result_is_readable_without_source(spark, folder, inbox, tmp_path):
    inbox().land(line(0, "a a"))
    job_args = [
        "sliding-word-counts",
        "--folder",
        folder.path,
        "--window-seconds",
        "10",
    ]
    main([*job_args, "--replay", str(tmp_path / "data")])
    main([*job_args, "--result", "--output", str(tmp_path / "counts")])
    counts_df = spark.read.parquet(str(tmp_path / "counts"))
    assert_same_rows(counts_df, [(at(-5), "a", 2), (at(0), "a", 2)])


def test_backfill_initializes_running_count(spark, folder, inbox, odd_dir, tmp_path):
    documents_path = f"{odd_dir}/documents.parquet"
    for _ in range(2):
        main(
            [
                "document-word-backfill",
                "--input",
                documents_path,
                "--folder",
                str(tmp_path / "fill"),
            ]
        )
    inbox().land(line(0, "world"))
    source_args = [
        "--replay",
        str(tmp_path / "data"),
        "--initial",
        str(tmp_path / "fill/totals"),
    ]
    main(["stateful-word-count", *source_args, "--folder", folder.path])
    assert collect_rows(RunningWordCount(folder).result().drop("batch_start")) == [
        ("world", 2)
    ]


def test_batch_interval_clusters_and_dimensions_are_passed_to_job(
    spark, folder, odd_dir
):
    kmeans_args = ["--batch-seconds", "60", "--clusters", "3", "--dimensions", "8"]
    main(
        [
            "kmeans-train-and-score",
            "--replay",
            odd_dir,
            "--folder",
            folder.path,
            *kmeans_args,
        ]
    )
    versions_df = spark.read.parquet((folder / "model").path).filter(
        "batch_start IS NOT NULL"
    )
    expected = [(at(60 * minute), 3) for minute in (0, 1, 2, 5, 6)]
    assert_same_rows(versions_df.groupBy("batch_start").count(), expected)


def test_query_command_writes_result(spark, odd_dir, tmp_path):
    main(
        [
            "query",
            "log_term_counts",
            "--data",
            odd_dir,
            "--output",
            str(tmp_path / "terms"),
        ]
    )
    assert (
        spark.read.parquet(str(tmp_path / "terms")).filter("word = 'slow'").count() == 4
    )
