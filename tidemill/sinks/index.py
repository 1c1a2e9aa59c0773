"""Search index sinks for JSON documents.

An index accepts rows with a ``doc_id`` and a ``doc``, which is a struct or a JSON string. IDs are
derived from the row's position in its source, so resending a document never creates a duplicate.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    regexp_replace,
    struct,
    substr,
    to_json,
    translate,
)
from pyspark.sql.types import StringType

from tidemill.sinks.tables import EpochTable
from tidemill.storage import Location


def to_json_text(df: DataFrame, document: Column) -> Column:
    """Serialize the document column to JSON, unless it is already a string."""
    return document if _is_text(df, document) else to_json(document)


def _is_text(df: DataFrame, document: Column) -> bool:
    return isinstance(df.select(document).schema[0].dataType, StringType)


def _with_doc_ids(df: DataFrame) -> DataFrame:
    """Add ``doc_id`` to each document, returning flattened columns or single-line JSON."""
    if not _is_text(df, col("doc")):
        return df.select("doc_id", "doc.*")
    # Line breaks in valid JSON are only whitespace, so they are safe to replace.
    json_prefix = regexp_replace(translate("doc", "\r\n", "  "), r"\}\s*\z", ",")
    doc_id_suffix = substr(to_json(struct("doc_id")), lit(2))
    return df.select(concat(json_prefix, doc_id_suffix).alias("doc"))


class FolderIndex(EpochTable):
    """An index stored as JSON Lines in a directory, which is created with the first document."""

    def __init__(self, folder: Location, schema: str) -> None:
        super().__init__(folder, f"doc_id string, {schema}", format="json")


class JsonLinesIndex(EpochTable):
    """Writes JSON string documents to a directory exactly as a `ConnectorIndex` would send them."""

    def __init__(self, folder: Location) -> None:
        super().__init__(folder, "doc string", format="text")

    def write(self, df: DataFrame, epoch: int) -> None:
        super().write(_with_doc_ids(df), epoch)


class ConnectorIndex:
    """An index backed by an installed Spark connector, which must be set to upsert by ``doc_id``.

    Structs are flattened into columns. JSON strings are sent as a single column with ``doc_id``
    embedded as an extra field, so the connector must also be configured to accept JSON input.
    """

    def __init__(
        self, spark: SparkSession, format: str, options: Mapping[str, str]
    ) -> None:
        self.spark = spark
        self.format = format
        self.options = dict(options)

    def write(self, df: DataFrame, epoch: int) -> None:
        _with_doc_ids(df).write.format(self.format).options(**self.options).mode(
            "append"
        ).save()

    def read(self) -> DataFrame:
        return self.spark.read.format(self.format).options(**self.options).load()
