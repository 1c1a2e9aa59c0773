"""Test the query plan properties that let operators scale with data volume and handle key skew."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    udf,
    when,
)

from tests.helpers import (
    assert_same_rows,
    read_all_files,
    line,
    plan_of,
    collect_rows,
    run_duckdb_sql,
)
from tests.odd_rows import at, format_device_time, sensor_line
from tidemill.operators import folding
from tidemill.operators.batch_sql import BatchSqlQuery
from tidemill.operators.frames import FEW_ROWS, in_order, create_small_df
from tidemill.operators.joins import join_lookup_table
from tidemill.operators.logs import parse_valid_log_entries, multiline_blocks
from tidemill.operators.ranking import top_n_per_batch, top_n_distinct_per_group
from tidemill.operators.running import explode_running_counts, join_versions_as_of
from tidemill.operators.sensors import parse_device_readings
from tidemill.operators.sketches import (
    CountMinSketch,
    FrequentItemsSketch,
    quantile_sketches,
)
from tidemill.plans.brokers.deliveries import RedeliveryFilter
from tidemill.plans.logs.monitors import RunningErrorCounts
from tidemill.plans.logs.sql import MULTILINE_BLOCKS
from tidemill.plans.sensors.sql import AVERAGES_PER_WINDOW
from tidemill.plans.sensors.summaries import LateReadings, SlidingAverages
from tidemill.plans.words.cumulative import RunningWordCount
from tidemill.plans.words.per_batch import WORD_COUNT_SQL, WORD_REPORT_SQL, LineCounts
from tidemill.plans.words.sliding import SenderTranscripts
from tidemill.session import cores, settings
from tidemill.sources.recordings import recording
from tidemill.streaming import replay

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def batched_lines(spark, odd_dir):
    lines_df = recording(spark, odd_dir, "socket_lines").table()
    return lines_df.withColumnRenamed("received_at", "batch_start")


def largest_partition_share(df) -> float:
    sizes = [size for _, size in collect_rows(df.groupBy(spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


def count_last_shuffle_rows(df) -> int:
    """Execute a non-branching plan and return the number of rows written by its last shuffle."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    node = df._jdf.queryExecution().executedPlan()
    while node.nodeName() != "Exchange":
        node = node.children().head()
    return node.metrics().apply("shuffleRecordsWritten").value()


def combine_single_key_windows(job, pane: tuple, duration_seconds: int):
    """Repeat `pane` once per slide over `duration_seconds` and combine into the job's sliding windows."""
    rows = (
        (at(second), *pane) for second in range(0, duration_seconds, job.windows.slide)
    )
    panes_df = create_small_df(
        job.spark, rows, f"batch_start timestamp, {job.pane_schema}"
    )
    return job._combine(panes_df, lit(True))


def test_filters_are_pushed_down_without_reparsing(spark, odd_dir):
    messages_df = recording(spark, odd_dir, "sensor_messages").table()
    plan = plan_of(
        parse_device_readings(messages_df)
        .filter("topic = 'status-east'")
        .select("temp")
    )
    assert "EqualTo(topic,status-east)" in plan and "IsNotNull(msg_key)" in plan
    assert "ReadSchema: struct<topic:string,msg_key:string,payload:binary>" in plan
    assert len(re.findall(r"(?i)is_?valid", plan)) == 1


def test_log_regex_is_evaluated_once(spark, odd_dir):
    errors_df = parse_valid_log_entries(
        recording(spark, odd_dir, "app_log_lines").table()
    ).filter("logtype = 'X'")
    assert plan_of(errors_df).count("regexp_extract") == 1


def test_multiline_blocks_scan_and_parse_once(spark, odd_dir):
    blocks_df = multiline_blocks(recording(spark, odd_dir, "app_log_lines").table())
    blocks_df.collect()
    final_plan = plan_of(blocks_df).partition("== Initial Plan ==")[0]
    assert (final_plan.count("Scan parquet"), final_plan.count("ReusedExchange")) == (
        1,
        1,
    )


@pytest.mark.parametrize(
    "job, name",
    [
        (RunningWordCount, "socket_lines"),
        (RunningErrorCounts, "app_log_lines"),
        (RedeliveryFilter, "broker_deliveries"),
    ],
)
def test_stateful_jobs_read_their_source_once(spark, folder, odd_dir, job, name):
    source = recording(spark, odd_dir, name)
    query = job(folder).start(source.stream(), until_drained=True)
    query.awaitTermination()
    assert (
        sum(progress.numInputRows for progress in query.recentProgress)
        == source.table().count()
    )


@pytest.mark.parametrize("last", [9, 900_000], ids=["one stretch", "many stretches"])
def test_readings_are_scanned_once_for_watermarks_and_once_per_output(
    spark, folder, inbox, last
):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_row() -> bool:
        rows_scanned.add(1)
        return True

    class ScanCountingJob(LateReadings):
        def handle(self, batches):
            instrumented_df = batches.rows.filter(
                udf(count_row, "boolean").asNondeterministic()()
            )
            super().handle(replace(batches, rows=instrumented_df))

    # The messages are synthetic.
    arrival_seconds = (0, 1, last)
    payload = sensor_line(format_device_time(0))
    source = inbox("sensor_messages")
    source.land(
        *(
            (second, "status", 0, at(second), "node", payload)
            for second in arrival_seconds
        )
    )
    rollup_df = replay.replay(ScanCountingJob(folder), source.recording)
    assert_same_rows(rollup_df, [("status", at(0), 3, 0, 20.0)])
    assert rows_scanned.value == 3 * len(arrival_seconds)


def test_sensor_windows_limit_pane_replication_and_split_hot_key(folder):
    windows_df = combine_single_key_windows(
        SlidingAverages(folder), ("hot", 1, *[20.0] * 5), 86_400
    )
    assert count_last_shuffle_rows(windows_df) == pytest.approx(86_400 / 5, rel=0.05)
    assert largest_partition_share(windows_df) < 0.25


def test_task_count_scales_with_sensor_pane_count(folder, inbox, monkeypatch):
    monkeypatch.setattr("tidemill.operators.windows._WINDOWS_PER_TASK", 100)
    # The messages are synthetic.
    source = inbox("sensor_messages")
    payload = sensor_line(format_device_time(0))
    source.land(*((n, "status", 0, at(0), f"node-{n}", payload) for n in range(400)))
    assert (
        replay.replay(job := SlidingAverages(folder), source.recording).count()
        == 400 * 6
    )
    assert len(read_all_files(job.closed.folder)) == 400 * 6 // 100


def test_text_panes_are_partitioned_into_short_time_blocks(folder):
    assert (
        largest_partition_share(
            combine_single_key_windows(SenderTranscripts(folder), ("hot", 1, "a"), 900)
        )
        < 0.5
    )


@pytest.mark.parametrize("restarts", [0, 1])
def test_averages_are_independent_of_time_block_boundaries(folder, inbox, restarts):
    # The messages are synthetic, and the last three payloads are intentionally corrupt.
    payloads = [sensor_line(format_device_time(0), temp=n, disk=-n) for n in range(8)]
    payloads += [None, b"", b"\xff"]
    devices = ["node", "NODE", "", None]
    rows = [
        (n, "status", 0, at(n), devices[n % 4], payloads[n % 11]) for n in range(2500)
    ]
    duplicate_offset_rows = [(*row[:-1], payloads[0]) for row in rows[::13]]
    source = inbox("sensor_messages")
    source.land(*rows, *rows[::7], *duplicate_offset_rows)
    averages_df = replay.replay(
        SlidingAverages(folder), source.recording, restarts=restarts
    )
    data_dir = Path(source.recording.location.path).parent
    assert_same_rows(averages_df, run_duckdb_sql(AVERAGES_PER_WINDOW, data_dir)[1])


def test_sketches_do_not_shuffle_word_column(spark):
    words_df = spark.range(1000, numPartitions=4).selectExpr("string(id) AS word")
    sketch = FrequentItemsSketch(0.1)
    increments_df = CountMinSketch().increments(words_df, "word")
    merged_df = sketch.merged(sketch.summaries(words_df, "word"))
    for summary_df in (
        merged_df,
        increments_df.groupBy("hash_no", "cell").sum("total"),
    ):
        exchange_inputs = re.findall(r"\) Exchange\nInput .*", plan_of(summary_df))
        assert exchange_inputs and "word#" not in "".join(exchange_inputs)


def test_top_n_applies_partial_limit_before_shuffle(batched_lines):
    assert "row_number(), 11, Partial" in plan_of(
        top_n_per_batch(batched_lines, ["line_id"], 10)
    )


def test_top_n_distinct_deduplicates_after_partial_limit(spark):
    offset = when(col("id") % 3 == 0, 1).otherwise(col("id"))
    df = spark.range(30000, numPartitions=8).select(
        (col("id") >= 0).alias("batch"), offset
    )
    top_df = top_n_distinct_per_group(
        df.toDF("batch", "offset"), ["batch"], ["offset"], 3
    )
    assert re.search(r"dense_rank\(\S+\), 3, Partial", plan_of(top_df))
    assert_same_rows(top_df.select("offset", "place"), [(1, 1), (2, 2), (4, 3)])


def test_quantiles_stay_accurate_after_two_stage_merge(spark):
    df = spark.range(2_000_000, numPartitions=50).selectExpr(
        "id % 2 AS topic", "id / 2e6 AS x"
    )
    sketches_df = quantile_sketches(df, "topic", ["x"])
    probabilities = [0.5, 0.95, 0.99]
    assert plan_of(sketches_df).count("hashpartitioning") == 2
    actual = collect_rows(
        sketches_df.select(kll_sketch_get_quantile_double("x", lit(probabilities)))
    )
    assert actual == [(pytest.approx(probabilities, abs=0.002),)] * 2


@pytest.mark.parametrize("count", [FEW_ROWS, FEW_ROWS + 2])
def test_rows_are_collected_in_order_without_truncation(spark, count):
    df = spark.range(count, 0, -1, numPartitions=4)
    assert [row.id for row in in_order(df, "id")] == list(range(1, count + 1))


@pytest.mark.parametrize("batch_count", [10, 10**9])
@pytest.mark.parametrize(
    "text", [WORD_COUNT_SQL, WORD_REPORT_SQL], ids=["count", "report"]
)
def test_per_batch_sql_runs_as_single_grouped_plan(
    spark, batched_lines, text, batch_count
):
    batches_df = batched_lines.select("batch_start").distinct()
    (plan,) = map(
        plan_of,
        BatchSqlQuery(spark, text).answers(batched_lines, batches_df, batch_count),
    )
    assert "partial_count" in plan
    assert "NestedLoop" not in plan and "Cartesian" not in plan


@pytest.mark.parametrize("at_most, broadcast", [(2, True), (10**9, False)])
def test_lookup_join_spreads_hot_key_across_partitions(spark, at_most, broadcast):
    skewed_df = spark.range(20000, numPartitions=8).withColumn(
        "key", (col("id") % 10 > 0).cast("int")
    )
    lookup_df = create_small_df(
        spark, [(0, "rare"), (1, "hot")], "key int, name string"
    )
    joined_df = join_lookup_table(skewed_df, lookup_df, "key", at_most)
    assert ("Broadcast" in plan_of(joined_df)) == broadcast
    assert_same_rows(
        joined_df.groupBy("name").count(), [("rare", 2000), ("hot", 18000)]
    )
    with settings(spark, NO_COALESCING):
        assert largest_partition_share(joined_df) < 0.25


@pytest.mark.parametrize("groups_in_memory", [3, 1000])
def test_reduce_by_key_handles_skewed_keys(spark, monkeypatch, groups_in_memory):
    monkeypatch.setattr(folding, "_GROUPS_IN_MEMORY", groups_in_memory)
    skewed_df = spark.range(50_000, numPartitions=2).selectExpr(
        "if(id % 3 = 0, 0, id % 50) key", "id"
    )
    reduced_df = folding.reduce_by_key(
        skewed_df, ["key"], "id", lambda left, right: left + right
    )
    assert_same_rows(reduced_df, collect_rows(skewed_df.groupBy("key").sum("id")))


def test_running_counts_spread_hot_key_across_partitions(spark):
    schema = "batch_start timestamp, word string, n bigint, total bigint"
    totals_df = explode_running_counts(
        create_small_df(spark, [(at(0), "hot", 2_000_000, 2_000_005)], schema), "word"
    )
    assert largest_partition_share(totals_df) < 0.25
    stats_df = totals_df.agg(
        F.min("total"), F.max("total"), F.count("*"), F.sum("total")
    )
    assert collect_rows(stats_df) == [
        (6, 2_000_005, 2_000_000, sum(range(6, 2_000_006)))
    ]


def test_slicing_unordered_files_does_not_inflate_file_count(
    spark, folder, inbox, monkeypatch
):
    monkeypatch.setattr(replay, "cores", lambda spark: 1)
    monkeypatch.setattr(
        replay.AtomicPublisher, "withdraw", lambda publisher, name: None
    )
    source = inbox()
    for _ in range(12):
        source.land(line(0, "early"), line(9, "late"), line(9, "late"))
    with settings(spark, {"spark.sql.files.minPartitionNum": "12"}):
        counts_df = replay.replay(LineCounts(folder), source.recording, restarts=1)
    assert_same_rows(counts_df, [(at(0), "early", 12), (at(9), "late", 24)])
    files_per_slice = Counter(
        Path(name).parent for name in read_all_files(folder / "slices")
    )
    assert list(files_per_slice.values()) == [4, 4]


def test_single_file_is_repartitioned_evenly_and_keeps_filter_pushdown(spark, inbox):
    source = inbox()
    source.land(*(line(n / 1000, str(n)) for n in range(80_000)))
    df = source.recording.table().filter("sender = 'term'").select("line")
    assert "EqualTo(sender,term)" in plan_of(df)
    assert df.distinct().count() == 80_000
    assert largest_partition_share(df) < 1.1 / min(4, cores(spark))


@pytest.mark.parametrize("chunk_lines", [1, 7, 100])
def test_multiline_blocks_are_independent_of_chunk_boundaries(
    spark, odd_dir, chunk_lines
):
    blocks_df = multiline_blocks(
        recording(spark, odd_dir, "app_log_lines").table(), chunk_lines
    )
    assert_same_rows(blocks_df, run_duckdb_sql(MULTILINE_BLOCKS, odd_dir)[1])


@pytest.mark.parametrize(
    "last", [60_000, 900_000], ids=["one stretch", "many stretches"]
)
def test_as_of_join_forward_fills_versions_across_time_gaps(spark, last):
    def make_batches_df(*seconds):
        return create_small_df(spark, zip(map(at, seconds)), "batch_start timestamp")

    batch_starts = range(int(at(0).timestamp()), int(at(last + 2).timestamp()))
    batches_df = make_batches_df(0, 5, 5, 6, last // 2, last, last + 1)
    joined_df = join_versions_as_of(batches_df, make_batches_df(5, last), batch_starts)
    expected = {
        0: None,
        5: at(5),
        6: at(5),
        last // 2: at(5),
        last: at(last),
        last + 1: at(last),
    }
    assert_same_rows(
        joined_df.withColumn("version", col("version.batch_start")),
        [(at(second), version) for second, version in expected.items()],
    )
