import math
import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import lit, octet_length

from tests.llm.corpus import (
    to_multiset,
    make_clean_rows,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tidemill.llm.sharding import assign_shards, write_shards
from tidemill.operators.frames import create_small_df

SCHEMA = "id bigint, bytes bigint, x double, y double"


def points(count):
    rng = random.Random(4)
    return [
        (n, rng.randint(1, 99), rng.random(), rng.gauss(0, 50)) for n in range(count)
    ]


def group_by_shard(assigned_df):
    shards = defaultdict(list)
    for row in assigned_df.collect():
        shards[row.shard].append(row)
    assert all(
        sorted(r.slot for r in rows) == list(range(len(rows)))
        for rows in shards.values()
    )
    return shards


def compute_expected_shards(
    rows, first_shard, num_shards, start_offset, shard_bytes, axis_ranges
):
    """Split the rows recursively in plain Python and return a mapping from row ID to shard."""
    if num_shards == 1:
        return {row[0]: first_shard for row in rows}
    axis = max((2, 3), key=lambda axis: width(rows, axis) / axis_ranges[axis])
    num_left_shards = 2 ** math.ceil(math.log2(num_shards / 2))
    left = []
    right = []
    offset = start_offset
    for row in sorted(rows, key=lambda row: row[axis]):
        (
            right
            if offset + row[1] / 2 > (first_shard + num_left_shards) * shard_bytes
            else left
        ).append(row)
        offset += row[1]
    split_offset = start_offset + sum(row[1] for row in left)
    return {
        **compute_expected_shards(
            left, first_shard, num_left_shards, start_offset, shard_bytes, axis_ranges
        ),
        **compute_expected_shards(
            right,
            first_shard + num_left_shards,
            num_shards - num_left_shards,
            split_offset,
            shard_bytes,
            axis_ranges,
        ),
    }


def width(rows, axis):
    return max(row[axis] for row in rows) - min(row[axis] for row in rows)


def test_shards_match_kd_tree_split_at_weighted_medians(spark):
    rows = points(600)
    total_bytes = sum(row[1] for row in rows)
    df = create_small_df(spark, rows, SCHEMA).repartition(4)
    shards = group_by_shard(
        assign_shards(df, "bytes", ["x", "y"], target_bytes=total_bytes // 6 + 1)
    )

    expected = compute_expected_shards(
        rows, 0, 6, 0, total_bytes / 6, {axis: width(rows, axis) for axis in (2, 3)}
    )
    assert {
        row.id: shard for shard, shard_rows in shards.items() for row in shard_rows
    } == expected
    assert all(
        abs(sum(row.bytes for row in shard_rows) - total_bytes / 6) < 100
        for shard_rows in shards.values()
    )
    for a, b in combinations((shards[shard] for shard in range(6)), 2):
        assert any(
            max(row[axis] for row in a) < min(row[axis] for row in b) for axis in "xy"
        )


def test_splits_only_hot_key_across_shards(spark, either_join):
    rows = [(n, 10, float(n % 100), 1.0) for n in range(400)] + [
        (7, 10, 50.5, 1.0)
    ] * 400
    df = with_conflicting_columns(create_small_df(spark, rows, SCHEMA))
    shards = group_by_shard(assign_shards(df, "bytes", ["x", "y"], shards=4))
    assert all(abs(len(shard_rows) - 200) <= 4 for shard_rows in shards.values())
    key_shard_pairs = {
        (row.x, shard)
        for shard, shard_rows in shards.items()
        for row in shard_rows
        if row.x != 50.5
    }
    assert len(key_shard_pairs) == 100
    assert shards[0][0].weight == "weight"


def test_handles_nulls_infinities_and_fewer_rows_than_shards(spark):
    rows = [(None, None, None, None), (1, -5, math.nan, math.inf)]
    rows += [(2, 9, 1.0, None), (3, 9, 2.0, None)]
    for input_rows in (rows, rows[:1], []):
        assigned_df = assign_shards(
            create_small_df(spark, input_rows, SCHEMA), "bytes", ["x", "y"], shards=2
        )
        shard_by_id = {
            row.id: shard
            for shard, shard_rows in group_by_shard(assigned_df).items()
            for row in shard_rows
        }
        assert shard_by_id == {row[0]: int(row[0] == 3) for row in input_rows}
    with pytest.raises(ValueError, match="either"):
        assign_shards(create_small_df(spark, rows, SCHEMA), "bytes", ["x"])


def test_written_shards_contain_all_documents_clustered_by_string_column(
    spark, tmp_path
):
    rows = make_clean_rows(60) + [
        row for row in make_edge_case_rows() if len(row[1] or "") < 5000
    ]
    docs_df = documents(spark, rows)
    metadata_df = docs_df.select("doc_id", "lang", octet_length("text").alias("bytes"))
    assigned_df = assign_shards(metadata_df, "bytes", ["lang"], shards=2, tolerance=2)
    assert assigned_df.select("lang", "shard").distinct().count() == 4
    write_shards(docs_df, assigned_df, ["doc_id"], str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert to_multiset(written_df.select(*docs_df.columns)) == to_multiset(rows)
    assert sorted(path.name for path in tmp_path.glob("shards/shard=*")) == [
        "shard=0",
        "shard=1",
    ]


def test_handles_dotted_names_case_collisions_and_null_type_columns(spark):
    df = create_small_df(spark, points(40), SCHEMA).toDF(
        "id", "size.bytes", "at.x", "ID"
    )
    df = df.select("*", lit(None).alias("nothing"))
    assigned_df = assign_shards(df, "size.bytes", ["at.x"], shards=2)
    assert assigned_df.columns == [*df.columns, "shard", "slot"]
    shards = group_by_shard(assigned_df)
    assert to_multiset(row[:5] for row in shards[0] + shards[1]) == to_multiset(df)
    assert max(row["at.x"] for row in shards[0]) < min(row["at.x"] for row in shards[1])
