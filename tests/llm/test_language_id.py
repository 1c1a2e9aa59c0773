import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    SYLLABLES,
    to_multiset,
    make_clean_rows,
    document,
    documents,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from tidemill.llm import language_id
from tidemill.llm.language_id import identify_languages, sample_references
from tidemill.llm.suffix_automaton import Lanes, build_transition_tables

LABELLED_ROWS = make_clean_rows(150) + make_edge_case_rows()


@pytest.fixture(scope="module")
def references(spark):
    return sample_references(
        with_conflicting_columns(documents(spark, LABELLED_ROWS)), excerpts=40
    )


def count_greedy_phrases(reference, text):
    phrase_count, start = 0, 0
    for end in range(1, len(text) + 1):
        if end == 1 or text[start:end] not in reference:
            phrase_count, start = phrase_count + 1, end - 1
    return phrase_count


@settings(max_examples=600, deadline=None, database=None)
@given(
    st.text("abc", min_size=1, max_size=40).map(str.encode),
    st.lists(st.text("abcd", max_size=40).map(str.encode), min_size=1, max_size=4),
    st.sampled_from([1, 2, 5, 8, 64]),
)
def test_phrase_counts_match_greedy_search_for_any_lane_length(
    reference, texts, lane_length
):
    counts = Lanes(texts, lane_length).count_phrases(
        *build_transition_tables(reference)
    )
    assert counts.tolist() == [count_greedy_phrases(reference, text) for text in texts]


def test_count_phrases_handles_cross_lane_matches_and_parses_that_never_synchronize():
    reference = generate_prose("north", 400, 1).encode() + b" xxx"
    texts = [reference, b"x" * 5000, b"", generate_prose("north", 900, 2).encode()]
    counts = Lanes(texts).count_phrases(*build_transition_tables(reference))
    assert counts.tolist() == [1, 1667, 0, count_greedy_phrases(reference, texts[-1])]


def test_identifies_language_of_unseen_documents_from_full_text_only(spark, references):
    samples = [
        (lang, generate_prose(lang, 6 + n, 5000 + n))
        for lang in SYLLABLES
        for n in range(30)
    ]
    samples += [
        (
            "south",
            generate_prose("north", 3000, 1) + " " + generate_prose("south", 9000, 2),
        )
    ]
    samples += [("east", "!! ".join(generate_prose("east", 20, 3).upper().split()))]
    rows = [document(doc_id, text, "north") for doc_id, (_, text) in enumerate(samples)]
    predictions = identify_languages(documents(spark, rows), references).collect()
    assert all(
        row.lang_pred == samples[row.doc_id][0] and 0.9 < row.score <= 1
        for row in predictions
    )


def test_preserves_edge_case_rows_and_marks_texts_without_letters_undetermined(
    spark, references
):
    rows = [*make_edge_case_rows(), document(1, "½ ² Ⅷ ́ _")]
    docs_df = with_conflicting_columns(documents(spark, rows))
    predictions_df = identify_languages(docs_df, references)
    assert predictions_df.columns == docs_df.columns
    actual = predictions_df.collect()
    assert to_multiset(row[:5] for row in actual) == to_multiset(rows)
    for row in actual:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_reference_sample_is_bounded_and_ignores_order_and_duplicates(
    spark, references
):
    reordered_df = documents(spark, LABELLED_ROWS[::-1] + LABELLED_ROWS[:3] * 50, 7)
    assert sample_references(reordered_df, excerpts=40) == references
    assert all(
        len(reference.decode()) <= 40 * 97 + 1 for reference in references.values()
    )


def test_handles_ties_and_empty_inputs_and_rejects_oversized_models(
    spark, references, monkeypatch
):
    single_doc_df = documents(spark, [document(1, "ab")])
    assert identify_languages(single_doc_df, {"b": b" ab ", "a": b" ab "}).first()[
        -2:
    ] == ("a", 0.5)
    assert sample_references(documents(spark, [])) == {}
    assert identify_languages(single_doc_df, {}).first()[-2:] == ("und", 0)
    assert identify_languages(documents(spark, []), references).collect() == []
    monkeypatch.setattr(language_id, "MAX_MODEL_BYTES", 1000)
    with pytest.raises(ValueError, match="too large"):
        identify_languages(single_doc_df, references)
