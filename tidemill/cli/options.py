"""Job configuration flags and their conversion to job keyword arguments."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from pkgutil import resolve_name
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tidemill.cli.inputs import KEY_VALUE_FLAG_KWARGS, comma_list, positive, secret
from tidemill.operators.centers import ClusterModel, OnlineUpdateRule
from tidemill.operators.descent import GradientDescent
from tidemill.operators.frames import create_small_df
from tidemill.operators.kmeans import load_center_set
from tidemill.operators.sensors import LOAD_MEASURES
from tidemill.operators.windows import SlidingWindows
from tidemill.plans.clustering import online
from tidemill.plans.regression import points
from tidemill.plans.words.per_batch import WORD_COUNT_SQL
from tidemill.sinks.display import ConsoleDisplay, ExecutorLogDisplay, FileDisplay
from tidemill.sinks.index import ConnectorIndex
from tidemill.sinks.jdbc import JdbcTable
from tidemill.sources.layouts import CENTER_SCHEMA, MESSAGE_SCHEMA, WORD_TOTAL_SCHEMA
from tidemill.sources.recordings import Recording
from tidemill.storage import Location


@dataclass(frozen=True)
class Option:
    """A group of CLI flags and a function that converts their values to keyword arguments."""

    flags: Mapping[str, Mapping[str, Any]]
    arguments: Callable[[Namespace, SparkSession], dict[str, Any]]

    def add_flags(self, parser: ArgumentParser) -> None:
        for name, flag_kwargs in self.flags.items():
            parser.add_argument(f"--{name.replace('_', '-')}", **flag_kwargs)


def option(**flags: Mapping[str, Any]) -> Callable[[Callable], Option]:
    return lambda build_kwargs: Option(flags, build_kwargs)


def passthrough_option(**flags: Mapping[str, Any]) -> Option:
    """Create an option that passes each flag to the job as a keyword argument of the same name."""
    return Option(
        flags, lambda args, spark: {name: getattr(args, name) for name in flags}
    )


def _read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return Recording(Location(spark, path), schema).table()


statement = passthrough_option(
    statement=dict(default=WORD_COUNT_SQL, help="SQL on the tables words and lines")
)
action = passthrough_option(
    action=dict(
        type=resolve_name,
        metavar="MODULE:FUNCTION",
        help="makes a document's log entry",
    )
)
reducer = passthrough_option(
    reducer=dict(
        type=resolve_name, metavar="MODULE:FUNCTION", help="joins two trips, in order"
    )
)
strict = passthrough_option(strict=dict(action="store_true", help="stop at a bad row"))
filters = passthrough_option(
    filters=dict(type=comma_list, required=True, help="MQTT filters, as A,B,...")
)
training_topic = passthrough_option(training_topic=dict(required=True))
step_sizes = passthrough_option(step_sizes=dict(type=float, nargs="+", required=True))
point_dimensions = passthrough_option(
    dimensions=dict(type=positive, default=points.DIMENSIONS)
)
vector_dimensions = passthrough_option(
    dimensions=dict(type=positive, default=online.DIMENSIONS)
)
embedding_clusters = passthrough_option(
    clusters=dict(type=positive, default=10), dimensions=dict(type=positive, default=64)
)
legacy = passthrough_option(
    legacy_last_zero=dict(action="store_true", help="set the last feature to 0")
)
predict_first = passthrough_option(
    predict_first=dict(
        action="store_true", help="predict each batch before learning from it"
    )
)
show_predictions = passthrough_option(
    show_predictions=dict(
        action="store_true", help="show labels and predictions beside the error"
    )
)
idle = passthrough_option(
    idle_seconds=dict(type=positive, default=60, help="absence that expires a word")
)
silence_threshold = passthrough_option(
    silent_seconds=dict(type=positive, default=120, help="longest normal pause")
)
lateness_limit = passthrough_option(
    limit_seconds=dict(type=positive, default=60, help="greatest lateness")
)
share = passthrough_option(
    share=dict(type=float, default=0.001, help="least share of a frequent word")
)


@option(
    window_seconds=dict(type=positive, default=SlidingWindows.length),
    slide_seconds=dict(type=positive, default=SlidingWindows.slide),
)
def windows(args: Namespace, spark: SparkSession) -> dict:
    return {"windows": SlidingWindows(args.window_seconds, args.slide_seconds)}


@option()
def topics(args: Namespace, spark: SparkSession) -> dict:
    return {"topics": args.topics}


@option(topic=dict(required=True, help="MQTT topic or filter"))
def mqtt_route(args: Namespace, spark: SparkSession) -> dict:
    return {"transport": "mqtt", "route": args.topic}


@option(queue=dict(required=True, help="AMQP queue"))
def amqp_route(args: Namespace, spark: SparkSession) -> dict:
    return {"transport": "amqp", "route": args.queue}


@option(
    show=dict(
        choices=["console", "files", "executors"],
        help="where to show each batch (default: the console, unless replaying)",
    )
)
def display(args: Namespace, spark: SparkSession) -> dict:
    if args.show == "files":
        return {"display": FileDisplay(Location(spark, args.folder) / "shown")}
    if args.show == "executors":
        return {"display": ExecutorLogDisplay()}
    return {"display": ConsoleDisplay()} if args.show or not args.replay else {}


@option(
    initial=dict(metavar="PATH", help="Parquet table of word and total to start from")
)
def initial_counts(args: Namespace, spark: SparkSession) -> dict:
    return (
        {"initial": _read_table(spark, args.initial, WORD_TOTAL_SCHEMA)}
        if args.initial
        else {}
    )


@option(
    ask=dict(
        nargs="+", metavar="WORD", help="estimate these words from the stored summary"
    )
)
def asked_words(args: Namespace, spark: SparkSession) -> dict:
    return (
        {"asked": create_small_df(spark, zip(args.ask), "word string")}
        if args.ask
        else {}
    )


@option(
    history=dict(metavar="PATH", required=True, help="recorded messages to scale by")
)
def history(args: Namespace, spark: SparkSession) -> dict:
    return {"history": _read_table(spark, args.history, MESSAGE_SCHEMA)}


@option(
    jdbc_url=dict(
        help="the database; without it, a table in the job's folder stands in"
    ),
    jdbc_table=dict(default="words"),
    jdbc_connections=dict(
        type=positive, default=8, help="how many tasks insert at once"
    ),
    jdbc_user={},
    jdbc_password_file=dict(type=secret, help="file that holds the password"),
    jdbc_option=KEY_VALUE_FLAG_KWARGS,
)
def database(args: Namespace, spark: SparkSession) -> dict:
    if not args.jdbc_url:
        return {}
    raw_options = {
        "user": args.jdbc_user,
        "password": args.jdbc_password_file,
        **dict(args.jdbc_option),
    }
    options = {key: value for key, value in raw_options.items() if value is not None}
    target = JdbcTable(
        spark, args.jdbc_url, args.jdbc_table, options, args.jdbc_connections
    )
    return {"target": target}


@option(
    index_format=dict(
        help="an installed Spark connector; without it, a folder stands in"
    ),
    index_option=KEY_VALUE_FLAG_KWARGS,
)
def index(args: Namespace, spark: SparkSession) -> dict:
    if not args.index_format:
        return {}
    return {"index": ConnectorIndex(spark, args.index_format, dict(args.index_option))}


@option(
    step_size=dict(type=float, default=GradientDescent.step_size),
    max_steps=dict(type=positive, default=GradientDescent.max_steps),
)
def descent(args: Namespace, spark: SparkSession) -> dict:
    return {"descent": GradientDescent(args.step_size, args.max_steps)}


@option(
    clusters=dict(
        type=positive, default=5, help="how many random centres to start from"
    ),
    dimensions=dict(type=positive, default=online.DIMENSIONS),
    seed=dict(type=int, default=0),
    centers=dict(metavar="PATH", help="Parquet table of centres to start from instead"),
    center_set=dict(default=online.MAIN_MODEL),
)
def starting_centers(args: Namespace, spark: SparkSession) -> dict:
    if not args.centers:
        return {"start": ClusterModel.random(args.clusters, args.dimensions, args.seed)}
    centers_df = _read_table(spark, args.centers, CENTER_SCHEMA)
    return {"start": load_center_set(centers_df, args.center_set, args.dimensions)}


@option(
    centers=dict(
        metavar="PATH", required=True, help="what sensor-load-clusters has stored"
    )
)
def load_profiles(args: Namespace, spark: SparkSession) -> dict:
    centers_df = _read_table(spark, args.centers, CENTER_SCHEMA)
    return {
        "profiles": load_center_set(centers_df, online.MAIN_MODEL, len(LOAD_MEASURES))
    }


@option(
    decay=dict(type=float, default=1.0, help="weight that the past keeps at each batch")
)
def decay(args: Namespace, spark: SparkSession) -> dict:
    return {"rule": OnlineUpdateRule(args.decay)}
