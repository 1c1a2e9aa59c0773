"""Schemas and readers for the tables in a corpus directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemill.sources.recordings import Recording
from tidemill.storage import Location

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PAGES_SCHEMA = "page_id bigint, url string, html string"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Recording(
        Location(spark, data_dir) / "documents.parquet", DOCUMENTS_SCHEMA
    ).table()


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return Recording(Location(spark, data_dir) / "pages.parquet", PAGES_SCHEMA).table()
