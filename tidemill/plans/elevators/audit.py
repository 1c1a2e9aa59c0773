"""Reconcile logged elevator documents against the index."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    instr,
    isnotnull,
    isnull,
    lit,
    octet_length,
    struct,
    substr,
    to_json,
    udf,
    zeroifnull,
)

from tidemill.functions.json_values import string_field
from tidemill.operators.records import parse_json_records
from tidemill.plans.elevators.indexing import TIME_FIELD, OverwritingIndexer
from tidemill.session import settings
from tidemill.sinks.display import Display
from tidemill.sinks.index import JsonLinesIndex
from tidemill.sinks.tables import EpochTable, RowSink, write_snapshot
from tidemill.sources.recordings import recording
from tidemill.storage import Location, scratch_folder
from tidemill.streaming.batched import Batches
from tidemill.streaming.replay import replay

LOG_ENTRY_TEMPLATE = "Data : {}"


class AuditedIndexer(OverwritingIndexer):
    """Indexes timestamped events, logs them on executors, and reconciles the log with the index.

    ``action`` is called for each document, and again on task retries. Its return value is stored
    once as the log entry, which must end with the document. Returning ``None`` logs nothing.
    """

    def __init__(
        self,
        folder: Location,
        index: RowSink | None = None,
        display: Display | None = None,
        action: Callable[[str], str | None] | None = None,
    ) -> None:
        super().__init__(folder, index or JsonLinesIndex(folder / "index"), display)
        self.action = action or LOG_ENTRY_TEMPLATE.format
        self.log = EpochTable(folder / "log", "entry string")

    def use(self, accepted: Batches) -> None:
        action, write_index = self.action, super().use
        entry = udf(lambda document: action(document), "string", useArrow=True)(
            self.document()
        )
        self.together(
            lambda: write_index(accepted),
            lambda: self.log.write(
                accepted.rows.select(entry.alias("entry")), accepted.epoch
            ),
        )

    def result(self) -> DataFrame:
        """Count log entries and indexed documents by document timestamp and elevator."""
        entries = self.log.read().filter(isnotnull("entry"))
        logged_df = entries.select(
            substr("entry", instr("entry", "{")).alias("doc"),
            octet_length("entry").alias("entry_bytes"),
        )
        indexed_df = self.index.read()
        if len(indexed_df.columns) > 1:
            indexed_df = indexed_df.select(to_json(struct("*")))
        combined_df = logged_df.unionByName(
            indexed_df.toDF("doc"), allowMissingColumns=True
        )

        record = col("record")
        is_indexed = isnull("entry_bytes")
        lift_id = coalesce(string_field(record, "liftId"), lit(""))
        with settings(self.spark, self.required_settings):
            groups = parse_json_records(combined_df, "doc").groupBy(
                string_field(record, TIME_FIELD).alias("create_time"),
                lift_id.alias("lift_id"),
            )
            audit_df = groups.agg(
                count("entry_bytes").alias("logged"),
                zeroifnull(F.sum("entry_bytes")).alias("logged_bytes"),
                count_if(is_indexed).alias("indexed"),
                count_if(is_indexed & string_field(record, "fault").isNotNull()).alias(
                    "faults"
                ),
            )
            return write_snapshot(audit_df, self.folder / "audit")


def elevator_index_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log and index timestamped elevator events, and count both outputs per batch and elevator."""
    job = AuditedIndexer(scratch_folder(spark, "elevator_index_audit"))
    return replay(job, recording(spark, data_dir, "elevator_events"))
