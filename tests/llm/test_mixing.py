from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import lit, xxhash64

from tests.llm.corpus import (
    to_multiset,
    document,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
    words,
)
from tidemill.llm.mixing import assign_cyclic_weights, plan_mix
from tidemill.operators.frames import create_small_df

SOURCES = ["hot"] * 12 + ["middle"] * 4 + [None] * 3 + ["tiny"]
ROWS = [
    document(n, "word " * (1 + n * 7 % 30), source=SOURCES[n % 20]) for n in range(600)
]
WEIGHTS = {"hot": 1.0, "middle": 2.0, "tiny": 3.0, None: 1.0}


def weights(spark, source_weights):
    return create_small_df(
        spark, source_weights.items(), "source string, weight double"
    )


def count_words_by_source(rows):
    totals = Counter()
    for row in rows:
        totals[row[3]] += len(words(row[1]))
    return totals


def expected_three_epoch_mix(rows, target):
    """Repeat a source's rows for three epochs.

    At the row that would exceed the target, rows that fit the remaining budget are moved first.
    """
    queue, remaining = [], target
    for _ in range(3):
        epoch = list(rows)
        for index, row in enumerate(rows):
            if 0 <= remaining < len(words(row.text)):
                epoch[index:] = sorted(
                    rows[index:],
                    key=lambda candidate: len(words(candidate.text)) > remaining,
                )
            remaining -= len(words(row.text))
        queue += epoch
    return queue


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    sources = ["src2", "src10", "Z", "", None, "😀", "￿"]
    docs_df = documents(
        spark, [document(1, "x", source=source) for source in sources * 2]
    )
    expected = {"": 1, "Z": 2, "src10": 3, "src2": 1, "￿": 2, "😀": 3, None: 1}
    assert dict(assign_cyclic_weights(docs_df, (1, 2, 3)).collect()) == expected


def test_mix_matches_sequential_weighted_fair_queuing(spark, either_join):
    docs_df = documents(spark, ROWS)
    source_sizes = count_words_by_source(ROWS)
    budget = source_sizes.total()
    targets = {
        source: (budget - 3 * source_sizes["tiny"]) / 4 * weight
        for source, weight in WEIGHTS.items()
    }
    targets["tiny"] = 3 * source_sizes["tiny"]

    shuffled = docs_df.orderBy(xxhash64(lit(0), "doc_id", "text")).collect()
    candidates = []
    for source, target in targets.items():
        queue = expected_three_epoch_mix(
            [row for row in shuffled if row.source == source], target
        )
        running_totals = accumulate(len(words(row.text)) for row in queue)
        candidates += [
            (total / target, source or "", tuple(row))
            for total, row in zip(running_totals, queue)
        ]
    expected, used_budget = [], 0
    for *_, row in sorted(candidates):
        if used_budget + len(words(row[1])) / 2 > budget:
            break
        expected.append(row)
        used_budget += len(words(row[1]))

    mix = plan_mix(docs_df, weights(spark, WEIGHTS))
    assert list(map(tuple, mix.documents().collect())) == expected
    repeat_counts = Counter(row[0] for row in expected)
    for row in mix.usage().collect():
        assert (row.taken, row.source_size) == (
            repeat_counts[row.doc_id] * row.size,
            source_sizes[row.source],
        )
        assert row.target == pytest.approx(targets[row.source])
    for fraction in (0.25, 1):
        word_counts = count_words_by_source(expected[: int(fraction * len(expected))])
        assert all(
            abs(word_counts[source] - targets[source] * word_counts.total() / budget)
            < 60
            for source in targets
        )


@pytest.mark.parametrize("seed", [0, 1])
def test_document_exceeding_target_does_not_block_its_source(spark, seed):
    rows = [document(n, "word " * 10, source="ab"[n % 2]) for n in range(200)]
    docs_df = documents(spark, [*rows, document(200, "word " * 2000, source="a")])
    mix = plan_mix(docs_df, weights(spark, {"a": 1.0, "b": 1.0}), share=0.5, seed=seed)
    assert dict(mix.usage().groupBy("source").sum("taken").collect()) == {
        "a": 1000,
        "b": 1000,
    }


def test_mix_depends_on_seed_but_not_on_partitioning(spark):
    def compute_usage(rows, num_partitions, seed):
        docs_df = documents(spark, rows, num_partitions)
        return to_multiset(
            plan_mix(docs_df, weights(spark, WEIGHTS), share=0.5, seed=seed).usage()
        )

    assert (
        compute_usage(ROWS, 1, 0)
        == compute_usage(ROWS[::-1], 5, 0)
        != compute_usage(ROWS, 1, 1)
    )


def test_handles_edge_case_rows_and_budget_exceeding_weighted_sources(spark):
    rows = [*make_edge_case_rows(), document(1, "no weight", source="left out")]
    docs_df = with_conflicting_columns(documents(spark, rows))
    mix = plan_mix(
        docs_df, weights(spark, {"s0": 1.0, None: 5.0, "absent": 9.0}), 4, max_epochs=2
    )
    mixed_df = mix.documents()
    assert mixed_df.columns == docs_df.columns
    assert to_multiset(mixed_df) == to_multiset(
        [(*row, *docs_df.columns[5:]) for row in rows[:-1] if words(row[1])] * 2
    )
    assert to_multiset(mix.usage().select("doc_id", "size")) == to_multiset(
        (r[0], len(words(r[1]))) for r in rows
    )


@pytest.mark.parametrize("rows", [[], [document(1, None), document(2, " ")]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    docs_df = documents(spark, rows)
    mix = plan_mix(docs_df, assign_cyclic_weights(docs_df, (1, 2, 3)))
    assert mix.documents().collect() == []
    assert to_multiset(mix.usage().select("target", "taken")) == to_multiset(
        [(0.0, 0)] * len(rows)
    )
