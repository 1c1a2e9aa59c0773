"""Score texts with a log-bilinear language model trained on the whole corpus.

Each text is tokenised into ASCII-lowercased words plus an end-of-text token. The network predicts
the most frequent tokens and a single id shared by all rare words. That id's probability is split
across every rare word in the corpus and one unseen word using add-one smoothing, so the model is a
proper distribution for any vocabulary size.

Training uses iterative parameter mixing. In each cycle, tasks train model replicas on their own
partitions of the corpus, and Spark averages the updates. Every text is used exactly once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from tidemill.llm.frames import materialize
from tidemill.llm.log_bilinear import LogBilinear
from tidemill.llm.texts import limit_python_batches, apply_arrow_udf, utf8

_RARE_WORD_ID = 0
_MIN_TRAINERS = 2
_MAX_LISTED_WORD_BYTES = 128
_COUNT_BATCH_BYTES = 32 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and distributed training settings.

    ``listed_words`` caps the word counts broadcast to tasks; the rest are looked up with a shuffle
    join. Each trainer outputs a full copy of the model, so parallelism is capped at
    ``most_trainers``. Beyond that, a larger corpus means more tokens per trainer.
    """

    modelled_words: int = 16383
    listed_words: int = 1 << 18
    dimensions: int = 16
    context: int = 4
    cycles: int = 4
    tokens_per_task: int = 2_000_000
    most_trainers: int = 16_384
    rate: float = 0.2
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.modelled_words <= min(self.listed_words, (1 << 16) - 2):
            raise ValueError(
                "the modelled words must be listed, and their ids must fit 16 bits"
            )

    def trainers(self, num_tokens: int) -> int:
        """Return the number of parallel training tasks for a corpus of ``num_tokens`` tokens."""
        num_tasks = math.ceil(num_tokens / self.cycles / self.tokens_per_task)
        return min(max(_MIN_TRAINERS, num_tasks), self.most_trainers)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its corpus statistics.

    ``counts`` has ``(word, n)`` for all training tokens; ``listed`` holds the most frequent ones.
    """

    counts: DataFrame
    tokens: int
    distinct: int
    listed: dict[bytes, int]
    network: LogBilinear
    parameters: np.ndarray


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on the full text of every row, including duplicates. Null text is treated as empty.

    A hash of the id and text determines each row's cycle, task and order, independent of input
    partitioning. With empty input, the model assigns all probability to the unseen word.
    """
    counts = materialize(_count_tokens(docs), "token-counts")
    num_tokens, num_distinct = counts.agg(
        coalesce(F.sum("n"), lit(0)), F.count("*")
    ).first()
    top_words = _collect_top_words(counts, config.listed_words)
    vocab_counts = [n for n in top_words.values() if n > 1][: config.modelled_words]
    frequencies = np.array(
        [num_tokens - sum(vocab_counts) + 1, *vocab_counts], np.float64
    )
    network = LogBilinear(frequencies, config.dimensions, config.context)

    vocabulary = _build_vocabulary(top_words, network)

    def encode(texts: pa.Array) -> pa.Array:
        words, offsets = _tokenise(texts)
        ids = np.split(_ids(words, vocabulary).astype("<u2"), offsets[1:-1])
        return pa.array([text_ids.tobytes() for text_ids in ids], pa.binary())

    shuffle_key = xxhash64(lit(config.seed), "doc_id", "text")
    token_ids = apply_arrow_udf(docs.sparkSession, encode, "binary", utf8("text"))
    encoded_df = materialize(
        docs.select(shuffle_key.alias("draw"), token_ids.alias("ids")), "token-ids"
    )
    num_trainers = config.trainers(num_tokens)
    parameters = network.initial_parameters(config.seed)
    for cycle in range(config.cycles):
        cycle_df = encoded_df.filter(pmod("draw", lit(config.cycles)) == cycle)
        cycle_df = (
            cycle_df.repartition(num_trainers, "draw")
            .sortWithinPartitions("draw")
            .select("ids")
        )
        learning_rate = config.rate / math.sqrt(cycle + 1)
        parameters += _compute_mean_update(
            cycle_df, network, parameters, learning_rate, [config.seed, cycle]
        )
    return LanguageModel(
        counts, num_tokens, num_distinct, top_words, network, parameters
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id, n_tokens, n_known, base_score, score, perplexity`` for every row.

    ``score`` is the model's log10 probability of the full, untruncated text, and ``base_score`` is
    the same under a unigram model with add-one smoothing. ``n_known`` counts the tokens seen in
    training. A null or empty text has only the end-of-text token. Duplicate rows and null ids are
    scored normally, other columns are ignored, and empty input gives empty output.
    """
    network = model.network
    partial_scores = _score_with_network(docs, model)
    # Frequent words are broadcast, which keeps hot keys out of this join. Spark's skew handling
    # splits any hot key that is too long for the broadcast list.
    unlisted_stats = (
        partial_scores.select("serial", explode("unlisted").alias("word"))
        .join(model.counts.hint("merge"), "word")
        .groupBy("serial")
        .agg(
            F.count("*").alias("more_known"),
            F.sum(log10(col("n") + 1)).alias("more_logs"),
        )
    )
    modelled_tokens = sum(list(model.listed.values())[: network.start - 1])
    smoothed_total = model.tokens + model.distinct + 1
    rare_total = smoothed_total - modelled_tokens - (network.start - 1)
    unlisted_log_sum = coalesce("more_logs", lit(0.0))
    base_score = (
        col("logs") + unlisted_log_sum - col("n_tokens") * math.log10(smoothed_total)
    )
    rare_score = (
        col("rare_logs") + unlisted_log_sum - col("n_rare") * math.log10(rare_total)
    )
    score = col("network_score") + rare_score
    return partial_scores.join(unlisted_stats, "serial", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_listed") + coalesce("more_known", lit(0))).alias("n_known"),
        base_score.alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / col("n_tokens")).alias("perplexity"),
    )


def _tokenise(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all tokens and the offsets that delimit each text.

    The end-of-text token is the empty string, produced by appending a space before splitting.
    """
    padded = pc.binary_join_element_wise(texts.cast(pa.string(), safe=False), "", " ")
    tokens = pc.ascii_split_whitespace(
        pc.ascii_lower(pc.ascii_ltrim_whitespace(padded))
    )
    return tokens.values.cast(pa.binary()), tokens.offsets.to_numpy()


def _build_vocabulary(top_words: dict[bytes, int], network: LogBilinear) -> pa.Array:
    return pa.array(list(islice(top_words, network.start - 1)), pa.binary())


def _ids(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Map words to 1-based vocabulary ids. Out-of-vocabulary words get `_RARE_WORD_ID`."""
    return pc.add(pc.index_in(words, vocabulary), 1).fill_null(_RARE_WORD_ID).to_numpy()


def _count_tokens(docs: DataFrame) -> DataFrame:
    """Return ``(word, n)``. Tasks pre-aggregate bounded buffers, and Spark sums the results."""
    limit_python_batches(docs.sparkSession)

    def count_buffer(buffer: list[pa.Array]) -> pa.RecordBatch:
        counts = pa.chunked_array(buffer, pa.binary()).value_counts()
        return pa.record_batch(counts.flatten(), ["word", "n"])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            words, _ = _tokenise(batch["text"])
            buffer.append(words)
            buffered_bytes += words.nbytes
            if buffered_bytes >= _COUNT_BATCH_BYTES:
                yield count_buffer(buffer)
                buffer, buffered_bytes = [], 0
        yield count_buffer(buffer)

    partial_counts = docs.select(utf8("text").alias("text")).mapInArrow(
        count_partition, "word binary, n bigint"
    )
    return partial_counts.groupBy("word").agg(F.sum("n").alias("n"))


def _collect_top_words(counts: DataFrame, limit: int) -> dict[bytes, int]:
    """Collect the top short words by descending count, applying a count cutoff before the sort."""
    short_words = counts.filter(octet_length("word") <= _MAX_LISTED_WORD_BYTES)
    log2_histogram = short_words.groupBy(length(F.bin("n")) - 1).count().collect()
    num_words, min_count = 0, 0
    for exponent, count in sorted(log2_histogram, reverse=True):
        if num_words < limit:
            num_words = num_words + count
            min_count = 1 << exponent
    top_words = (
        short_words.filter(col("n") >= min_count)
        .orderBy(desc("n"), "word")
        .limit(limit)
        .toArrow()
    )
    return dict(zip(top_words["word"].to_pylist(), top_words["n"].to_pylist()))


def _compute_mean_update(
    cycle_df: DataFrame,
    network: LogBilinear,
    parameters: np.ndarray,
    learning_rate: float,
    seed: list[int],
) -> np.ndarray:
    """Train one replica per partition and return the mean update, weighted by token count."""
    dim_cols = [f"x{index}" for index in range(network.dimensions)]

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (
            [np.frombuffer(ids, "<u2") for ids in b["ids"].to_pylist()] for b in batches
        )
        replica = parameters.copy()
        task_seed = [*seed, TaskContext.get().partitionId()]
        if num_tokens := network.train(
            replica, map(network.stream, texts), learning_rate, task_seed
        ):
            columns = [
                np.arange(len(replica)),
                np.full(len(replica), float(num_tokens)),
                *(replica - parameters).T,
            ]
            yield pa.record_batch(columns, ["row", "seen", *dim_cols])

    schema = ", ".join(["row bigint", "seen double", *(f"{c} float" for c in dim_cols)])
    means = [(F.sum(col(c) * col("seen")) / F.sum("seen")).alias(c) for c in dim_cols]
    averaged = (
        cycle_df.mapInArrow(train_partition, schema)
        .groupBy("row")
        .agg(*means)
        .toArrow()
    )
    update = np.zeros_like(parameters)
    update[averaged["row"].to_numpy()] = np.column_stack(
        [averaged[c].to_numpy() for c in dim_cols]
    )
    return update


def _score_with_network(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the score components that need no shuffle.

    ``logs`` sums log10(count + 1) over the words in ``model.listed``, and ``rare_logs`` over those
    of them that are outside the network's vocabulary.
    """
    network = model.network
    parameters = model.parameters
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(model.listed)
    vocabulary = _build_vocabulary(model.listed, network)
    vocab_counts = np.array([0, *islice(model.listed.values(), len(vocabulary))])

    def score_batch(texts: pa.Array) -> pa.Array:
        words, offsets = _tokenise(texts)
        ids = _ids(words, vocabulary)
        counts = vocab_counts[ids]
        is_rare = ids == _RARE_WORD_ID
        rare_words = words.filter(is_rare).to_numpy(zero_copy_only=False)
        counts[is_rare] = np.fromiter(
            map(broadcast_counts.value.get, rare_words, repeat(0)), np.int64
        )
        log_counts = np.log10(counts + 1)
        unlisted_idx = np.flatnonzero(counts == 0)
        stream = network.stream(np.split(ids, offsets[1:-1]))
        log_probs = network.log_probabilities(parameters, stream)[
            stream != network.start
        ]
        per_token = {
            "n_listed": counts > 0,
            "n_rare": is_rare,
            "logs": log_counts,
            "rare_logs": log_counts * is_rare,
            "network_score": log_probs / math.log(10),
        }
        per_text = {
            "n_tokens": np.diff(offsets).astype(np.int64),
            **{
                name: np.add.reduceat(values, offsets[:-1])
                for name, values in per_token.items()
            },
            "unlisted": pa.ListArray.from_arrays(
                unlisted_idx.searchsorted(offsets), words.take(unlisted_idx)
            ),
        }
        return pa.record_batch(per_text).to_struct_array()

    schema = (
        "n_tokens bigint, n_listed bigint, n_rare bigint, "
        "logs double, rare_logs double, network_score double, unlisted array<binary>"
    )
    sums = apply_arrow_udf(docs.sparkSession, score_batch, schema, utf8("text"))
    scored_df = docs.select("doc_id", sums.alias("sums")).select("doc_id", "sums.*")
    return materialize(
        scored_df.withColumn("serial", monotonically_increasing_id()), "partial-scores"
    )
