import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    document,
    documents,
    lower,
    make_edge_case_rows,
    with_conflicting_columns,
    words,
)
from tidemill.llm.language_model import (
    TrainingConfig,
    score_texts,
    train_language_model,
)
from tidemill.llm.log_bilinear import LogBilinear, compute_nce_gradients

# Small vocabulary limits, so some words are modelled, some only listed, and the rest shuffle-joined.
SMALL_TRAINING_CONFIG = TrainingConfig(modelled_words=40, listed_words=60, cycles=2)


def generate_sequential_text(seed, length=300):
    """Generate synthetic text in which most words are predictable from the previous word."""
    rng = random.Random(seed)
    word_id = seed
    text_words = []
    for _ in range(length):
        word_id = (word_id + 1 if rng.random() < 0.9 else rng.randrange(30)) % 30
        text_words.append(
            f"N{word_id}" if rng.random() < 0.97 else f"rare{rng.randrange(500)}"
        )
    return " ".join(text_words)


TRAINING_ROWS = [
    document(n, generate_sequential_text(n)) for n in range(600)
] + make_edge_case_rows()


def tokens(text):
    return [*words(lower(text)), ""]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        with_conflicting_columns(documents(spark, TRAINING_ROWS)), SMALL_TRAINING_CONFIG
    )


def test_probabilities_sum_to_one_and_initially_match_unigram_distribution():
    counts = 1000 / np.arange(1, 201)
    network = LogBilinear(counts, dimensions=8, context=3)
    stream = network.stream(
        [np.array([5, 150, last_token]) for last_token in range(200)]
    )
    initial_params = network.initial_parameters(0)
    assert np.exp(
        network.log_probabilities(initial_params, stream)[5::6]
    ) == pytest.approx(counts / counts.sum(), rel=1e-4)
    random_params = (
        np.random.default_rng(0).normal(0, 0.7, initial_params.shape).astype(np.float32)
    )
    probabilities = np.exp(network.log_probabilities(random_params, stream)[5::6])
    assert probabilities.sum() == pytest.approx(1, rel=1e-4)


def test_contrastive_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    predicted = rng.normal(size=(4, 3))
    vectors = rng.normal(size=(5, 3))
    target_ids = np.array([0, 1, 1, 4])
    noise_ids = np.array([[1, 2, 2], [0, 3, 4]])

    def objective(predicted, vectors):
        odds = np.exp(predicted @ vectors.T) / 3
        rows = np.arange(4)
        noise_terms = -np.log1p(odds[rows[:, None], noise_ids.repeat(2, axis=0)])
        return noise_terms.sum() - np.log1p(1 / odds[rows, target_ids]).sum()

    predicted_grads, vector_ids, vector_grads = compute_nce_gradients(
        predicted, vectors, target_ids, noise_ids
    )
    predicted_delta = 1e-6 * rng.normal(size=(4, 3))
    vector_delta = 1e-6 * rng.normal(size=(5, 3))
    objective_delta = objective(
        predicted + predicted_delta, vectors + vector_delta
    ) - objective(predicted, vectors)
    assert objective_delta == pytest.approx(
        (predicted_grads * predicted_delta).sum()
        + (vector_grads * vector_delta[vector_ids]).sum(),
        rel=1e-3,
    )


def test_edge_case_scores_match_per_token_sum(spark, model):
    counts = Counter(token for row in TRAINING_ROWS for token in tokens(row[1]))
    word_ids = {
        word.decode(): word_id
        for word_id, word in enumerate(list(model.listed)[:40], 1)
    }
    rare_weight = sum(n + 1 for word, n in counts.items() if word not in word_ids) + 1
    total_weight = counts.total() + len(counts) + 1
    assert (model.tokens, model.distinct) == (counts.total(), len(counts))

    rows = [*make_edge_case_rows(), *TRAINING_ROWS[:5], document(7, "never seen N1 N2")]
    expected = []
    for doc_id, text, *_ in rows:
        doc_tokens = tokens(text)
        stream = model.network.stream(
            [np.array([word_ids.get(token, 0) for token in doc_tokens])]
        )
        score = model.network.log_probabilities(
            model.parameters, stream
        ).sum() / math.log(10)
        score += sum(
            math.log10((counts[t] + 1) / rare_weight)
            for t in doc_tokens
            if t not in word_ids
        )
        base_score = sum(
            math.log10((counts[token] + 1) / total_weight) for token in doc_tokens
        )
        expected.append(
            (
                str(doc_id),
                len(doc_tokens),
                sum(t in counts for t in doc_tokens),
                base_score,
                score,
            )
        )
    scored = score_texts(
        with_conflicting_columns(documents(spark, rows)), model
    ).collect()
    scored = [(str(row.doc_id), *row[1:5]) for row in scored]
    for actual_row, expected_row in zip(sorted(scored), sorted(expected), strict=True):
        assert actual_row[:3] == expected_row[:3]
        assert actual_row[3] == pytest.approx(expected_row[3], rel=1e-9)
        assert actual_row[4] == pytest.approx(expected_row[4], rel=1e-5)


def test_tokenizer_splits_only_on_ascii_whitespace_and_lowercases_only_ascii(spark):
    # The invalid UTF-8 bytes are synthetic test data.
    texts = [bytes([65, byte, 66, 32, byte]) for byte in range(256)]
    texts += [b"", b" \t\n", b"\n a  b \r\n", "\xc9\xa0\x85\u2003\xc9".encode()]
    raw_df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text binary")
    docs_df = raw_df.selectExpr("doc_id", "string(text) AS text")
    trained_model = train_language_model(docs_df, SMALL_TRAINING_CONFIG)
    expected = [[*text.lower().split(), b""] for text in texts]
    assert dict(trained_model.counts.collect()) == Counter(
        token for doc_tokens in expected for token in doc_tokens
    )
    scored = score_texts(docs_df, trained_model).orderBy("doc_id").collect()
    assert [(row.n_tokens, row.n_known) for row in scored] == [
        (len(t), len(t)) for t in expected
    ]


def test_model_learns_word_order(spark, model):
    fluent_text = generate_sequential_text(9001, 2000)
    shuffled_text = " ".join(random.Random(0).sample(fluent_text.split(), 2000))
    docs_df = documents(spark, [document(1, fluent_text), document(2, shuffled_text)])
    fluent_row, shuffled_row = score_texts(docs_df, model).orderBy("doc_id").collect()
    assert fluent_row.base_score == pytest.approx(shuffled_row.base_score)
    assert fluent_row.score > 0.6 * fluent_row.base_score
    assert shuffled_row.perplexity > 5 * fluent_row.perplexity


def test_training_is_independent_of_partitioning(spark, model):
    retrained_model = train_language_model(
        documents(spark, TRAINING_ROWS[::-1], 7), SMALL_TRAINING_CONFIG
    )
    assert retrained_model.listed == model.listed
    assert np.allclose(retrained_model.parameters, model.parameters, atol=1e-4)


def test_model_replica_count_is_capped_for_large_corpora():
    corpus_sizes = [0, 80_000_000, 10**12, 10**14]
    assert list(map(TrainingConfig().trainers, corpus_sizes)) == [2, 10, 16_384, 16_384]


@pytest.mark.parametrize("rows", [[], [document(1, None)]])
def test_trains_on_corpus_without_words(spark, rows):
    trained_model = train_language_model(documents(spark, rows), SMALL_TRAINING_CONFIG)
    (scored,) = score_texts(
        documents(spark, [document(1, "a b")]), trained_model
    ).collect()
    assert (scored.n_tokens, scored.n_known) == (3, len(rows))
    assert scored.score == pytest.approx(scored.base_score)
    assert score_texts(documents(spark, []), trained_model).collect() == []
