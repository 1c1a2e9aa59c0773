"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage reads the previous stage's full output and fits any statistics on those rows alone.
All stages but the last preserve their input columns, regardless of column names. Texts are never
truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemill.llm import tables
from tidemill.llm.exact_dedup import deduplicate_exact
from tidemill.llm.frames import materialize
from tidemill.llm.mixing import assign_cyclic_weights, plan_mix
from tidemill.llm.quality import drop_low_quality_documents, fit_language_profiles
from tidemill.llm.queries import SOURCE_WEIGHTS, tokenise_documents
from tidemill.llm.simhash import deduplicate_by_simhash


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or match no language profile.

    Null and empty texts are dropped. Duplicate rows are all kept or all dropped, and nulls in
    other columns are allowed.
    """
    return drop_low_quality_documents(docs, fit_language_profiles(docs))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping the document with the largest id.

    Null text is treated as empty, null ids rank last, and identical rows collapse to one.
    """
    return deduplicate_exact(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each connected component of SimHash matches.

    Texts with no words form one group, null ids rank last, and identical rows collapse to one.
    """
    return deduplicate_by_simhash(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, emitting a document each time it is sampled.

    A null source counts as its own source, and texts with no words are dropped. Duplicate rows
    and null ids get no special handling.
    """
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).documents()


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token ids, with a digest of the decoded text for round-trip validation.

    Emits one row per input row, including duplicates. Null or empty text yields no token ids.
    """
    return tokenise_documents(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the documents in `sf_dir`, writing each output to shared Parquet storage."""
    docs = tables.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
