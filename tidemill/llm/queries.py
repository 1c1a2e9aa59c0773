"""Queries that apply each operator to a corpus directory with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    crc32,
    inline,
    lit,
    log2,
    octet_length,
    regexp_count,
    sha2,
    struct,
)

from tidemill.llm import tables
from tidemill.llm.bpe import TreeCodec, decode_ids, encode_texts
from tidemill.llm.exact_dedup import mark_exact_duplicates
from tidemill.llm.language_id import identify_languages, sample_references
from tidemill.llm.language_model import score_texts, train_language_model
from tidemill.llm.mixing import assign_cyclic_weights, plan_mix
from tidemill.llm.quality import assess_quality, fit_language_profiles
from tidemill.llm.sharding import assign_shards
from tidemill.llm.simhash import group_near_duplicates
from tidemill.llm.texts import utf8
from tidemill.llm.url_filter import ALLOW, BLOCK, RULES_SCHEMA, apply_url_rules
from tidemill.llm.warc import index_pages, read_archives, write_archives
from tidemill.storage import create_scratch_folder

URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)
SOURCE_WEIGHTS = (1, 2, 3)
SHARDS = 8
VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `URL_RULES` to each page's URL, allowing URLs that match no rule."""
    rules_array = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules = spark.range(1, numPartitions=1).select(
        inline(rules_array.cast(f"array<struct<{RULES_SCHEMA}>>"))
    )
    return apply_url_rules(tables.pages(spark, data_dir), rules).drop("url")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess each document's quality against language profiles fitted on the full corpus."""
    docs = tables.documents(spark, data_dir)
    return assess_quality(docs, fit_language_profiles(docs)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "reference_lang",
        "class_distance",
        "word_distance",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on six of seven folds."""
    docs = tables.documents(spark, data_dir)
    is_held_out = _fold(7) == 2
    model = train_language_model(docs.filter(~is_held_out))
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to `SHARDS` shards of roughly equal byte size.

    All dimensions are derived from the text, so identical texts share a shard unless that would
    skew the shard sizes.
    """
    text = utf8("text")
    size = (octet_length(text) + 1).cast("bigint")
    line_count = coalesce(regexp_count("text", lit("\n")), lit(0)) + 1
    metadata = tables.documents(spark, data_dir).select(
        "doc_id",
        size.alias("size"),
        crc32(text).alias("text_crc32"),
        log2(size).alias("log_size"),
        log2(size / line_count).alias("log_line_length"),
    )
    dimensions = ["log_size", "log_line_length", "text_crc32"]
    return assign_shards(metadata, "size", dimensions, shards=SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and mark which one to keep in each group."""
    return mark_exact_duplicates(tables.documents(spark, data_dir))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with `VOCABULARY` and return digests of both results."""
    return tokenise_documents(tables.documents(spark, data_dir)).drop("ids")


def tokenise_documents(docs: DataFrame) -> DataFrame:
    """Return each row's token ``ids``, token count, and digests of the ids and decoded text."""
    codec = TreeCodec.load(VOCABULARY)
    return decode_ids(encode_texts(docs.select("doc_id", "text"), codec), codec).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a `SOURCE_WEIGHTS` mix."""
    docs = tables.documents(spark, data_dir)
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).usage()


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives with payload deduplication, then read back and index them."""
    archive_dir = create_scratch_folder(spark, "pages") / "archives"
    write_archives(tables.pages(spark, data_dir), archive_dir)
    return index_pages(read_archives(archive_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using reference texts sampled from four of five folds."""
    docs = tables.documents(spark, data_dir)
    is_held_out = _fold(5) == 0
    predictions = identify_languages(docs, sample_references(docs.filter(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return group_near_duplicates(tables.documents(spark, data_dir))


def _fold(num_folds: int) -> Column:
    """Assign a fold by hashing ``doc_id``. Null ids map to -1, so they are never held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds, lit(-1))
