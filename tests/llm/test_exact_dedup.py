import hashlib
import math
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, when

from tests.llm.corpus import (
    to_multiset,
    document,
    documents,
    make_edge_case_rows,
    get_executed_plan,
    with_conflicting_columns,
)
from tidemill.llm.exact_dedup import (
    deduplicate_exact,
    heavy_hitters,
    mark_exact_duplicates,
)
from tidemill.session import settings

ROWS = [
    *(
        document(n, "a third of all rows" if n % 3 == 0 else f"text {n % 350}")
        for n in range(900)
    ),
    document(901, "Text 1"),
    document(902, "text 1 "),
    *[document(None, "never given an id")] * 2,
    *make_edge_case_rows(),
]


def groups():
    """Group `ROWS` by text, ordered by id descending (nulls last) so the retained row is first."""
    by_text = defaultdict(list)
    for row in sorted(ROWS, key=lambda row: math.inf if row[0] is None else -row[0]):
        by_text[row[1] or ""].append(row)
    return by_text


@pytest.mark.parametrize("counters", [8, 4096])
def test_result_is_independent_of_sketch_size(spark, counters):
    docs = with_conflicting_columns(documents(spark, ROWS, 5))
    marked_df = mark_exact_duplicates(docs, counters)
    assert to_multiset(marked_df) == to_multiset(
        (
            row[0],
            rows[0][0],
            len(rows),
            rank == 0,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, rows in groups().items()
        for rank, row in enumerate(rows)
    )
    deduped_df = deduplicate_exact(docs, counters)
    assert deduped_df.columns == docs.columns
    assert to_multiset(deduped_df) == to_multiset(
        (*rows[0], *docs.columns[5:]) for rows in groups().values()
    )
    assert not re.search(
        "Python|Arrow", get_executed_plan(marked_df) + get_executed_plan(deduped_df)
    )


def test_small_sketch_finds_heavy_hitter_with_exact_count(spark):
    digest = (
        when(col("id") % 3 == 0, -1).otherwise(col("id")).cast("string").cast("binary")
    )
    digests_df = (
        spark.range(30_000, numPartitions=6)
        .select(digest, "id")
        .toDF("digest", "claim")
    )
    assert to_multiset(heavy_hitters(digests_df, 16)) == to_multiset(
        [(b"-1", 29_997, 10_000)]
    )


def test_handles_empty_partitions_and_empty_input(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert (
            mark_exact_duplicates(documents(spark, ROWS[:4])).filter("kept").count()
            == 3
        )
    assert mark_exact_duplicates(documents(spark, [])).collect() == []
    assert deduplicate_exact(documents(spark, [])).collect() == []
