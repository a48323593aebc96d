"""Test shard ordering, size balance and contiguous slot numbering."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tests.checking import sort_rows, rows_of
from tests.llm.made_up import with_clashing_columns
from tests.made_up import create_df
from tillhouse.llm import queries
from tillhouse.llm.sharding import RANGES_PER_SHARD, assign_shards, write_shards

RECORD_SCHEMA = "name string, id bigint, size bigint"


def assign_test_shards(df, num_shards: int):
    return assign_shards(
        df, num_shards, key=col("name"), tiebreak=col("id"), size=col("size")
    )


def assert_balanced_and_contiguous(rows, num_shards: int) -> None:
    shard_sizes, row_counts = Counter(), Counter()
    for row in sorted(rows, key=lambda row: row.slot):
        assert row.slot == row_counts[row.shard]
        row_counts[row.shard] += 1
        shard_sizes[row.shard] += row.size
    mean_size = shard_sizes.total() / num_shards
    max_row_size = max(row.size for row in rows)
    assert set(shard_sizes) == set(range(num_shards))
    assert all(
        abs(size - mean_size) <= max_row_size + 2 * mean_size / RANGES_PER_SHARD
        for size in shard_sizes.values()
    )


def test_hot_keys_and_heavily_duplicated_rows_are_split_across_shards(spark):
    rng = random.Random(1)
    rows = [
        (f"k{rng.randrange(5000)}", i, rng.choice([1, 10, 100])) for i in range(9000)
    ]
    rows += [("k3", i, 40) for i in range(9000)] + [(None, None, 40)] * 9000
    result = sorted(
        assign_test_shards(create_df(spark, rows, RECORD_SCHEMA), 12).collect(),
        key=lambda row: (row.shard, row.slot),
    )
    assert_balanced_and_contiguous(result, 12)
    assert [row[:2] for row in result] == sort_rows(row[:2] for row in rows)


def test_sharding_ignores_input_partitioning_and_colocates_unskewed_keys(spark):
    df = create_df(spark, [(f"é{i // 3}", i, 10) for i in range(30_000)], RECORD_SCHEMA)
    first, second = (
        rows_of(
            assign_test_shards(df.repartition(num_partitions), 5),
            "name",
            "shard",
            "id",
            "slot",
        )
        for num_partitions in (2, 7)
    )
    assert first == second
    assert len({row[:2] for row in first}) == 10_000


def test_small_input_leaves_shards_empty_and_preserves_other_columns(spark):
    df = with_clashing_columns(
        create_df(spark, [("a", 1, None), ("b", 2, -5)], RECORD_SCHEMA)
    ).withColumn("slot", lit("old"))
    sharded_df = assign_test_shards(df, 24)
    assert rows_of(sharded_df, "name", "shard", "slot", "range") == [
        ("a", 0, 0, "extra"),
        ("b", 0, 1, "extra"),
    ]
    assert set(sharded_df.columns) == {*df.columns, "shard"}


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError):
        assign_test_shards(create_df(spark, [], RECORD_SCHEMA), 0)


def test_corpus_shards_are_written_in_slot_order(
    spark, corpus, corpus_in_duckdb, tmp_path, many_tasks
):
    sharded_df = queries.document_shards(spark, corpus)
    assert_balanced_and_contiguous(sharded_df.collect(), queries.NUM_SHARDS)
    expected_sizes = corpus_in_duckdb.sql(
        "SELECT doc_id, strlen(text) + 8 FROM documents ORDER BY 1"
    ).fetchall()
    assert rows_of(sharded_df, "doc_id", "size") == expected_sizes

    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard in range(queries.NUM_SHARDS):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots and slots == list(range(len(slots)))
