"""Add ingestion timestamps to elevator events and index them."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_union,
    col,
    count_if,
    explode,
    isnotnull,
    isnull,
    json_object_keys,
    lit,
    map_keys,
    size,
    when,
)

from tidemill.functions.json_values import (
    json_fields,
    json_type,
    overwrite_last_field,
    set_field,
)
from tidemill.functions.text import payload_text
from tidemill.functions.times import add_seconds, format_utc
from tidemill.operators.frames import sums
from tidemill.operators.messages import decode
from tidemill.operators.records import (
    JSON_SETTINGS,
    parse_json_events,
    parse_json_records,
)
from tidemill.sources.layouts import EVENT_SCHEMA
from tidemill.sources.recordings import recording
from tidemill.storage import scratch_folder
from tidemill.streaming.indexing import IndexJob
from tidemill.streaming.job import UpsertJob
from tidemill.streaming.replay import replay
from tidemill.streaming.screening import keep_if_rejected

BATCH_SECONDS = 10
TIME_FIELD = "createTime"


class _TimestampingIndexer(IndexJob):
    """Base indexer that timestamps each event with its batch end time.

    The timestamp is derived from the stream rather than the wall clock, so it is consistent
    across sinks and when a trigger is retried.
    """

    batch_seconds = BATCH_SECONDS
    required_settings = JSON_SETTINGS
    identity = ("record_id",)
    quarantine_schema = f"{EVENT_SCHEMA}, reason string"

    @abstractmethod
    def check(self, decoded: DataFrame) -> DataFrame:
        """Add a rejection ``reason`` column, which is null if ``text`` can be timestamped."""

    @abstractmethod
    def stamp(self, text: Column, timestamp: Column) -> Column:
        """Write the timestamp into text that has passed validation."""

    def transform(self, events: DataFrame) -> DataFrame:
        validated = self.check(events.withColumn("text", payload_text(col("payload"))))
        reason = when(isnull("text"), "no_text").otherwise(col("reason"))
        return validated.withColumn("reason", reason).withColumn(
            "payload", keep_if_rejected("payload")
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        batch_end = add_seconds("batch_start", self.batch_seconds)
        return df.withColumn("create_time", format_utc(batch_end))

    def document(self) -> Column:
        return self.stamp(col("text"), col("create_time"))


class OverwritingIndexer(_TimestampingIndexer):
    """Indexes events after overwriting their last field with the ingestion time.

    Elevators send an unreliable device timestamp as the last field. It is replaced without being
    parsed, which also repairs events truncated in that field, but drops any other field sent last.
    """

    index_schema = "record_id bigint, create_time string, doc string"

    def stamp(self, text: Column, timestamp: Column) -> Column:
        return overwrite_last_field(text, TIME_FIELD, timestamp)

    def check(self, decoded: DataFrame) -> DataFrame:
        # JSON validity does not depend on the timestamp value, so an empty placeholder is enough.
        candidates = decoded.withColumn("trial", self.stamp(col("text"), lit("")))
        reason = when(isnull("trial"), "no_comma").when(isnull("record"), "not_json")
        return (
            parse_json_records(candidates, "trial")
            .withColumn("reason", reason)
            .drop("trial", "record")
        )


def elevator_record_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the elevator events with their last field overwritten, and return the index."""
    job = OverwritingIndexer(scratch_folder(spark, "elevator_record_index"))
    return replay(job, recording(spark, data_dir, "elevator_events")).drop("doc_id")


class LosslessIndexer(_TimestampingIndexer):
    """Indexes JSON events with ``createTime`` set to ingestion time, preserving other fields."""

    index_schema = "record_id bigint, create_time string, field_count int, doc string"

    def stamp(self, text: Column, timestamp: Column) -> Column:
        return set_field(text, TIME_FIELD, timestamp)

    def check(self, decoded: DataFrame) -> DataFrame:
        field_names = array_union(
            map_keys(json_fields(col("record"))), lit([TIME_FIELD])
        )
        new_columns = {
            "reason": when(isnull("record"), "not_json"),
            "field_count": size(field_names),
        }
        return (
            parse_json_records(decoded, "text").withColumns(new_columns).drop("record")
        )


def elevator_lossless_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timestamp and index the elevator records without dropping fields, and return the index."""
    job = LosslessIndexer(scratch_folder(spark, "elevator_lossless_stamp"))
    return replay(job, recording(spark, data_dir, "elevator_events")).drop("doc_id")


class OverwriteLosses(UpsertJob):
    """Counts, per field, the records from which `OverwritingIndexer` would drop that field.

    This shows whether producers follow the field order that the overwrite relies on, or whether a
    stream needs the `LosslessIndexer`.
    """

    batch_seconds = BATCH_SECONDS
    required_settings = JSON_SETTINGS
    schema = "field string, records bigint, first_record_id bigint, last_seen timestamp"
    keys = ("field",)

    def transform(self, events: DataFrame) -> DataFrame:
        overwritten_text = overwrite_last_field(col("text"), TIME_FIELD, lit(""))
        decoded = decode(events, "text").withColumn("stamped", overwritten_text)
        dropped_fields = array_except(
            json_object_keys("text"), json_object_keys("stamped")
        )
        # Key extraction is lenient but cheap, so only the few candidate rows need strict parsing.
        candidates = decoded.withColumn("field", explode(dropped_fields))
        for column_name in ("text", "stamped"):
            candidates = (
                parse_json_records(candidates, column_name)
                .filter(isnotnull("record"))
                .drop("record")
            )
        return candidates.select(
            "field",
            lit(1).alias("records"),
            col("record_id").alias("first_record_id"),
            col("received_at").alias("last_seen"),
        )

    def reducers(self) -> list[Column]:
        return [
            *sums("records"),
            F.min("first_record_id").alias("first_record_id"),
            F.max("last_seen").alias("last_seen"),
        ]


def elevator_overwrite_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields dropped by overwriting, with a sample record ID for each."""
    job = OverwriteLosses(scratch_folder(spark, "elevator_overwrite_losses"))
    return replay(job, recording(spark, data_dir, "elevator_events"))


class FieldCatalog(UpsertJob):
    """Lists the top-level fields of JSON events and the value types observed for each.

    An index with dynamic mapping infers a field's type from its first value and rejects later
    documents with a different type. Fields with multiple types are flagged as a ``conflict``.
    """

    batch_seconds = BATCH_SECONDS
    required_settings = JSON_SETTINGS
    schema = "field string, kind string, n bigint, first_seen timestamp"
    keys = ("field", "kind")

    def transform(self, events: DataFrame) -> DataFrame:
        fields = parse_json_events(events).select(
            "received_at", explode(json_fields(col("record"))).alias("field", "value")
        )
        return fields.select(
            "field",
            json_type(col("value")).alias("kind"),
            lit(1).alias("n"),
            col("received_at").alias("first_seen"),
        )

    def reducers(self) -> list[Column]:
        return [*sums("n"), F.min("first_seen").alias("first_seen")]

    def result(self) -> DataFrame:
        type_count = count_if(col("kind") != "null").over(Window.partitionBy("field"))
        return self.table.read().withColumn("conflict", type_count > 1)


def elevator_index_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover the fields of the elevator records and their type conflicts."""
    job = FieldCatalog(scratch_folder(spark, "elevator_index_fields"))
    return replay(job, recording(spark, data_dir, "elevator_events"))
