from collections import Counter

from pyspark.sql.functions import col, spark_partition_id, when

from tests.llm.corpus import (
    to_multiset,
    make_clean_rows,
    documents,
    make_edge_case_rows,
    get_executed_plan,
    words,
)
from tidemill.llm import frames, texts
from tidemill.operators.frames import create_small_df
from tidemill.session import settings

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_running_total_distributes_skewed_group_and_gives_ties_same_total(spark):
    rows = [
        (("hot", "hot", None, f"g{n % 5}")[n % 4], n // 3, n % 7) for n in range(400)
    ]
    df = create_small_df(spark, rows, "name string, turn int, amount int")
    with settings(spark, NO_COALESCING):
        totals_df = frames.running_total(df, col("amount"), ["turn"], within=["name"])
        actual = totals_df.withColumn("task", spark_partition_id()).collect()

    def sum_amounts(name, predicate):
        return sum(
            amount
            for row_name, turn, amount in rows
            if row_name == name and predicate(turn)
        )

    assert to_multiset(row[:5] for row in actual) == to_multiset(
        (
            name,
            turn,
            amount,
            sum_amounts(name, turn.__ge__),
            sum_amounts(name, turn.__eq__),
        )
        for name, turn, amount in rows
    )
    assert len({row.task for row in actual if row.name == "hot"}) >= 3


def test_large_lookup_table_is_salted_and_not_broadcast(spark):
    skewed_df = spark.range(3000).withColumn(
        "key", when(col("id") < 2000, 0).otherwise(col("id"))
    )
    lookup_df = spark.range(0, 3000, 2).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    with settings(spark, NO_COALESCING):
        joined_df = frames.join_lookup(
            skewed_df, lookup_df, "key", col("id"), table_bytes=1 << 40
        )
        actual = joined_df.withColumn("task", spark_partition_id()).collect()
    assert "Broadcast" not in get_executed_plan(joined_df)
    assert len(actual) == 3000
    assert all(row.value == (None if row.key % 2 else -row.key) for row in actual)
    assert max(Counter(row.task for row in actual).values()) < 700


def test_word_counts_are_exact_when_tasks_emit_many_partial_counts(spark, monkeypatch):
    monkeypatch.setattr(texts, "_WORDS_HELD", 10)
    rows = make_clean_rows(20) + make_edge_case_rows()
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        counts = texts.count_words(
            documents(spark, rows), bytes.split, col("lang")
        ).collect()
    expected = Counter(
        (row[2], word.encode()) for row in rows for word in words(row[1])
    )
    assert {(lang, bytes(word)): n for lang, word, n in counts} == expected
