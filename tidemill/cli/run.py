"""CLI argument parsing and command dispatch."""

from __future__ import annotations

import logging
import signal
import threading
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidemill.cli.commands import COMMANDS, BatchCommand, StreamingCommand
from tidemill.cli.inputs import StreamInput, Kafka, positive
from tidemill.plans.catalog import all_queries
from tidemill.session import build_session
from tidemill.sources.recordings import Recording, recording
from tidemill.storage import Location
from tidemill.streaming.job import StreamJob
from tidemill.streaming.replay import replay


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tidemill").setLevel(logging.INFO)
    args.run(args)


def parse_args(argv: Sequence[str] | None) -> Namespace:
    """Parse CLI arguments, exiting with a usage message if required source flags are missing."""
    parser = ArgumentParser(
        prog="tidemill", description="Micro-batch analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_subcommand(name: str, doc: str) -> ArgumentParser:
        # Resolve conflicts because inputs of the same type share flags, such as --brokers.
        subparser = subparsers.add_parser(
            name,
            help=doc.partition("\n")[0],
            description=doc,
            conflict_handler="resolve",
        )
        subparser.set_defaults(refuse=subparser.error, sources=lambda args: [])
        return subparser

    for name, command in COMMANDS.items():
        configure = (
            _configure_streaming_parser
            if isinstance(command, StreamingCommand)
            else _configure_batch_parser
        )
        configure(add_subcommand(name, command.job.__doc__), command)
    _configure_query_parser(
        add_subcommand("query", "Run a query over a folder of recorded streams.")
    )

    args = parser.parse_args(argv)
    missing_flags = dict.fromkeys(
        flag for source in args.sources(args) for flag in source.missing(args)
    )
    if missing_flags:
        args.refuse(f"the following arguments are required: {', '.join(missing_flags)}")
    return args


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _add_job_flags(
    parser: ArgumentParser, command: StreamingCommand | BatchCommand
) -> None:
    if isinstance(command, StreamingCommand) or command.keeps_outputs:
        parser.add_argument(
            "--folder", required=True, help="shared folder for state and outputs"
        )
    for option in command.options:
        option.add_flags(parser)


def _build_job_kwargs(
    command: StreamingCommand | BatchCommand, args: Namespace, spark: SparkSession
) -> dict:
    option_kwargs = (option.arguments(args, spark) for option in command.options)
    return {name: value for kwargs in option_kwargs for name, value in kwargs.items()}


def _configure_streaming_parser(
    parser: ArgumentParser, command: StreamingCommand
) -> None:
    for source in command.inputs:
        source.add_flags(parser)
    _add_job_flags(parser, command)
    parser.add_argument(
        "--replay", metavar="DATA_DIR", help="read recordings, not live sources"
    )
    parser.add_argument(
        "--drain", action="store_true", help="stop once the present input is done"
    )
    parser.add_argument(
        "--result", action="store_true", help="only read back the result so far"
    )
    _add_output_flag(parser)
    if command.job.any_batch_length:
        parser.add_argument(
            "--batch-seconds", type=positive, default=command.job.batch_seconds
        )

    def get_live_sources(args: Namespace) -> Sequence[StreamInput]:
        return [] if args.replay or args.result else command.inputs

    parser.set_defaults(run=partial(_run_streaming, command), sources=get_live_sources)


def _run_streaming(command: StreamingCommand, args: Namespace) -> None:
    spark = _get_or_create_session()
    job = command.job(
        Location(spark, args.folder), **_build_job_kwargs(command, args, spark)
    )
    if job.any_batch_length:
        job.batch_seconds = args.batch_seconds
    if args.result:
        _write_or_show(job.result(), args.output)
    elif args.replay:
        recordings = (
            recording(spark, args.replay, source.recording) for source in command.inputs
        )
        _write_or_show(replay(job, *recordings), args.output)
    else:
        _run_live(job, command.inputs, args)


def _run_live(job: StreamJob, inputs: Sequence[StreamInput], args: Namespace) -> None:
    """Run a job on live sources until it is stopped, fails or finishes draining."""
    # Kafka rows use the trigger time as their arrival time, so each trigger is one complete batch.
    job.gets_whole_batches = all(isinstance(source, Kafka) for source in inputs)
    stop_event = threading.Event()
    with _on_interrupt(stop_event.set):
        streams = [source.stream(job.spark, args) for source in inputs]
        job.run(*streams, until_drained=args.drain, stopping=stop_event)


@contextmanager
def _on_interrupt(stop: Callable[[], None]) -> Iterator[None]:
    """Handle SIGINT and SIGTERM by calling ``stop`` instead of interrupting the block."""
    with ExitStack() as stack:
        for signum in (signal.SIGINT, signal.SIGTERM):
            stack.callback(
                signal.signal, signum, signal.signal(signum, lambda *_: stop())
            )
        yield


def _configure_batch_parser(parser: ArgumentParser, command: BatchCommand) -> None:
    parser.add_argument(
        "--input", required=True, metavar="PATH", help=f"table of {command.layout}"
    )
    _add_job_flags(parser, command)
    _add_output_flag(parser)

    def run_batch(args: Namespace) -> None:
        spark = _get_or_create_session()
        input_df = Recording(Location(spark, args.input), command.layout).table()
        job_kwargs = _build_job_kwargs(command, args, spark)
        if command.keeps_outputs:
            job_kwargs["folder"] = Location(spark, args.folder)
        _write_or_show(command.job(input_df, **job_kwargs), args.output)

    parser.set_defaults(run=run_batch)


def _configure_query_parser(parser: ArgumentParser) -> None:
    queries = all_queries()
    parser.add_argument(
        "name", choices=queries, metavar="NAME", help=", ".join(queries)
    )
    parser.add_argument("--data", required=True, metavar="DATA_DIR")
    _add_output_flag(parser)
    parser.set_defaults(
        run=lambda args: _write_or_show(
            queries[args.name](_get_or_create_session(), args.data), args.output
        )
    )


def _add_output_flag(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", metavar="PATH", help="new folder for the result, else shown"
    )


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=80)
