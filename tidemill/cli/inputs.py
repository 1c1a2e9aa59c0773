"""CLI flags and stream readers for each type of live source."""

from __future__ import annotations

from abc import ABC, abstractmethod
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tidemill.sources.brokers import read_delivery_stream
from tidemill.sources.kafka import KafkaTopics
from tidemill.sources.layouts import EVENT_SCHEMA
from tidemill.sources.lines import stream_directory_lines, socket_lines
from tidemill.sources.recordings import SCHEMAS
from tidemill.streaming.replay import get_max_bytes_per_trigger


def comma_list(text: str) -> list[str]:
    items = text.split(",")
    if not all(items):
        raise ArgumentTypeError(f"empty name in {text!r}")
    return items


def positive(text: str) -> int:
    if not text.isdecimal() or not int(text):
        raise ArgumentTypeError(f"{text!r} is not a positive whole number")
    return int(text)


def key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError("expected KEY=VALUE")
    return key, value


KEY_VALUE_FLAG_KWARGS = dict(
    type=key_value, action="append", default=[], metavar="KEY=VALUE"
)


def secret(path: str) -> str:
    """Read a password from a file to keep it out of process listings."""
    try:
        return Path(path).read_text().rstrip("\r\n")
    except OSError as error:
        raise ArgumentTypeError(str(error)) from error


def _parse_host_and_port(text: str) -> tuple[str, int]:
    host, _, port = text.rpartition(":")
    if not host:
        raise ArgumentTypeError("expected HOST:PORT")
    return host, positive(port)


def _get_missing_flags(args: Namespace, *flags: str) -> list[str]:
    return [flag for flag in flags if _get_flag_value(args, flag) is None]


def _get_flag_value(args: Namespace, flag: str):
    return getattr(args, flag.removeprefix("--").replace("-", "_"), None)


@dataclass(frozen=True)
class StreamInput(ABC):
    """An input stream of a job. ``recording`` names the dataset to read in replay mode."""

    recording: str

    @abstractmethod
    def add_flags(self, parser: ArgumentParser) -> None: ...

    @abstractmethod
    def missing(self, args: Namespace) -> list[str]:
        """Return the flags required for a live run that were not provided."""

    @abstractmethod
    def stream(self, spark: SparkSession, args: Namespace) -> DataFrame: ...


@dataclass(frozen=True)
class Kafka(StreamInput):
    topics_flag: str = "--topics"

    def add_flags(self, parser: ArgumentParser) -> None:
        parser.add_argument("--brokers", help="Kafka brokers, as HOST:PORT,...")
        parser.add_argument(
            self.topics_flag, type=comma_list, help="Kafka topics, as NAME,..."
        )
        parser.add_argument("--group", help="Kafka consumer group")
        parser.add_argument(
            "--parallelism", type=positive, help="least number of reading tasks"
        )
        parser.add_argument("--kafka-option", **KEY_VALUE_FLAG_KWARGS)

    def missing(self, args: Namespace) -> list[str]:
        return _get_missing_flags(args, "--brokers", self.topics_flag)

    def stream(self, spark: SparkSession, args: Namespace) -> DataFrame:
        # Sources in the same job need separate consumer groups to avoid interfering with each other.
        group_id = args.group
        if group_id and self.topics_flag != Kafka.topics_flag:
            group_id = f"{group_id}-{self.recording}"
        topic_names = _get_flag_value(args, self.topics_flag)
        topics = KafkaTopics(
            args.brokers,
            topic_names,
            group_id,
            args.parallelism,
            dict(args.kafka_option),
        )
        return (
            topics.events(spark)
            if SCHEMAS[self.recording] == EVENT_SCHEMA
            else topics.messages(spark)
        )


class DirectoryInput(StreamInput):
    def add_flags(self, parser: ArgumentParser) -> None:
        parser.add_argument("--directory", help="directory in which text files land")

    def missing(self, args: Namespace) -> list[str]:
        return _get_missing_flags(args, "--directory")

    def stream(self, spark: SparkSession, args: Namespace) -> DataFrame:
        return stream_directory_lines(
            spark, args.directory, get_max_bytes_per_trigger(spark)
        )


class SocketInput(StreamInput):
    def add_flags(self, parser: ArgumentParser) -> None:
        parser.add_argument(
            "--socket",
            type=_parse_host_and_port,
            action="append",
            metavar="HOST:PORT",
            help="a socket to read lines from; repeat the flag to unite several",
        )

    def missing(self, args: Namespace) -> list[str]:
        return _get_missing_flags(args, "--socket")

    def stream(self, spark: SparkSession, args: Namespace) -> DataFrame:
        return socket_lines(spark, args.socket)


@dataclass(frozen=True)
class BrokerInput(StreamInput):
    """An MQTT topic or AMQP queue. If both transports are allowed, ``--queue`` selects AMQP."""

    transports: tuple[str, ...] = ("mqtt", "amqp")

    def add_flags(self, parser: ArgumentParser) -> None:
        if "mqtt" in self.transports:
            parser.add_argument(
                "--broker", help="MQTT broker, as tcp://HOST:PORT or ssl://..."
            )
            parser.add_argument("--topic", help="MQTT topic or filter")
        if "amqp" in self.transports:
            parser.add_argument("--host", help="AMQP broker, as HOST or HOST:PORT")
            parser.add_argument("--queue", help="AMQP queue")
        parser.add_argument("--username")
        parser.add_argument(
            "--password-file", type=secret, help="file that holds the password"
        )
        parser.add_argument(
            "--connector", help="the installed Spark source, if not mqtt or amqp"
        )
        parser.add_argument("--connector-option", **KEY_VALUE_FLAG_KWARGS)

    def missing(self, args: Namespace) -> list[str]:
        if self._uses_queue(args):
            return _get_missing_flags(
                args, "--host", "--queue", "--username", "--password-file"
            )
        return _get_missing_flags(args, "--broker", "--topic")

    def stream(self, spark: SparkSession, args: Namespace) -> DataFrame:
        if self._uses_queue(args):
            transport = "amqp"
            address = {"host": args.host, "queue": args.queue}
        else:
            transport = "mqtt"
            address = {"broker": args.broker, "topic": args.topic}
        credentials = {"username": args.username, "password": args.password_file}
        options = {**address, **credentials, **dict(args.connector_option)}
        return read_delivery_stream(spark, args.connector or transport, options)

    def _uses_queue(self, args: Namespace) -> bool:
        return (
            "mqtt" not in self.transports
            or _get_flag_value(args, "--queue") is not None
        )
