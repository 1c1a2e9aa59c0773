"""Test every query against a SQL or brute-force reference on sample, edge-case and empty input."""

from __future__ import annotations

from operator import itemgetter

import pytest

from tests import odd_rows
from tests.checked_results import RESULT_CHECKS
from tests.helpers import (
    Outcomes,
    assert_same_rows,
    failing_executors,
    one_file_per_trigger,
    rough_conditions,
    run_duckdb_sql,
)
from tests.stated_results import EXPECTED_SQL
from tidemill.plans.catalog import all_queries

parametrize_all_queries = pytest.mark.parametrize(
    "query", [*EXPECTED_SQL, *RESULT_CHECKS], ids=lambda query: query.__name__
)

# With one file per trigger, two streams drift apart and the slower stream's rows arrive too late.
_TWO_TIMELINE_QUERIES = {
    "kmeans_train_and_score",
    "legacy_kmeans_scoring",
    "kmeans_farthest_points",
}
parametrize_single_timeline_queries = pytest.mark.parametrize(
    "query",
    [
        query
        for name, query in all_queries().items()
        if name not in _TWO_TIMELINE_QUERIES
    ],
    ids=lambda query: query.__name__,
)

# One representative query for each type of state and output.
parametrize_representative_queries = pytest.mark.parametrize(
    "query",
    itemgetter(
        "broker_redelivery_dedup",
        "envelope_archive",
        "kmeans_full_refit",
        "kmeans_train_and_score",
        "multi_source_word_count",
        "sensor_minute_rollup",
        "sensor_status_index",
        "sliding_word_counts",
        "socket_point_regression",
        "stateful_word_count",
        "topic_message_preview",
        "word_count_text_files",
    )(all_queries()),
    ids=lambda query: query.__name__,
)


def run_selected_queries(request, spark, data_dir: str) -> Outcomes:
    """Run the queries of all selected tests that use the requesting fixture."""
    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    return Outcomes(spark, [test.callspec.params["query"] for test in tests], data_dir)


@pytest.fixture(scope="module")
def on_sample(request, spark, sample_dir) -> Outcomes:
    return run_selected_queries(request, spark, sample_dir)


@pytest.fixture(scope="module")
def on_odd_rows(request, spark, odd_dir) -> Outcomes:
    with rough_conditions():
        return run_selected_queries(request, spark, odd_dir)


@pytest.fixture(scope="module")
def on_split_batches(request, spark, tmp_path_factory) -> Outcomes:
    data_dir = odd_rows.write_in_time_order(
        tmp_path_factory.mktemp("split"), **odd_rows.generate_tables()
    )
    with one_file_per_trigger():
        return run_selected_queries(request, spark, data_dir)


@pytest.fixture(scope="module")
def on_failing_executors(request, spark, odd_dir) -> Outcomes:
    with failing_executors(spark):
        return run_selected_queries(request, spark, odd_dir)


@pytest.fixture(scope="module")
def on_no_rows(request, spark, empty_dir) -> Outcomes:
    return run_selected_queries(request, spark, empty_dir)


def verify_query_result(runner: Outcomes, query) -> list[tuple]:
    schema, rows = runner.of(query)
    if query in EXPECTED_SQL:
        columns, expected = run_duckdb_sql(EXPECTED_SQL[query], runner.data_dir)
        assert schema.names == columns
        assert_same_rows(rows, expected)
    else:
        RESULT_CHECKS[query](rows, runner.data_dir)
    return rows


@parametrize_all_queries
def test_sample_streams(on_sample, query):
    assert verify_query_result(on_sample, query)


@parametrize_all_queries
def test_edge_case_rows_with_restarts_and_replayed_triggers(on_odd_rows, query):
    assert verify_query_result(on_odd_rows, query)


@parametrize_representative_queries
def test_recovers_from_task_failures_and_cache_loss(on_failing_executors, query):
    assert verify_query_result(on_failing_executors, query)


@parametrize_all_queries
def test_empty_streams(on_no_rows, query):
    verify_query_result(on_no_rows, query)


def test_every_query_has_a_result_check():
    assert set(all_queries().values()) == {*EXPECTED_SQL, *RESULT_CHECKS}
