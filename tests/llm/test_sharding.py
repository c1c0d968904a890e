"""Test histogram sort against a single-node sort."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from pagetide.llm.plans import shard_manifest
from pagetide.llm.sharding import find_splitters, assign_shards, write_shards
from tests.llm.support import (
    assert_colliding_columns_preserved,
    documents,
    edge_case_rows,
    generate_text,
    run_sql,
    with_colliding_columns,
)
from tests.support import to_multiset, executed_plan


def assert_contiguous_slots(rows):
    counts = Counter(row.shard for row in rows)
    expected_slots = [
        (shard, slot) for shard, count in counts.items() for slot in range(count)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == sorted(expected_slots)


def test_splitters_are_optimal_with_zero_tolerance(spark):
    rng = np.random.default_rng(0)
    keys = np.concatenate(
        [rng.integers(0, 300, 900), rng.integers(-(2**63), 2**63 - 2, 900)]
    )
    sizes = rng.integers(1, 1000, len(keys))
    weights_df = spark.createDataFrame(
        zip(keys.tolist(), sizes.tolist()), "key long, size long"
    )
    targets = np.arange(1, 10) * sizes.sum() / 10

    splitters = find_splitters(weights_df.coalesce(3), targets, np.zeros(9))
    prefix_sums = np.array([sizes[keys < key].sum() for key in keys])
    for target, key, rows_below in zip(
        targets, splitters.keys, splitters.rows_below, strict=True
    ):
        assert abs(sizes[keys < key].sum() - target) == abs(prefix_sums - target).min()
        assert rows_below == (keys < key).sum()


def test_sample_corpus_shards_are_complete_and_balanced(spark, sample_dir):
    rows = shard_manifest(spark, sample_dir).collect()
    texts = run_sql(sample_dir, "SELECT doc_id, encode(text) FROM documents")
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes") for doc_id, text in texts
    ]
    assert to_multiset(row[:4] for row in rows) == to_multiset(expected)
    assert_contiguous_slots(rows)
    sizes = np.bincount([row.shard for row in rows], [row.size for row in rows])
    assert len(sizes) == 16
    assert abs(sizes - sizes.mean()).max() <= max(row.size for row in rows)


def test_splits_only_large_duplicate_groups_across_shards(spark):
    texts = [
        generate_text(0, 10) if n % 2 else generate_text(n % 500, 10)
        for n in range(3000)
    ]
    rows = assign_shards(documents(spark, texts), 5, tolerance=0.01).collect()
    sizes = np.bincount(
        [row.shard for row in rows], [len(row.text.encode()) + 1 for row in rows]
    )
    assert abs(sizes / sizes.mean() - 1).max() <= 0.02
    shards_per_text = Counter(
        text for text, _ in {(row.text, row.shard) for row in rows}
    )
    assert [text for text, num_shards in shards_per_text.items() if num_shards > 1] == [
        generate_text(0, 10)
    ]
    assert_contiguous_slots(rows)


def test_rows_are_shuffled_once_and_written_in_key_order(spark, tmp_path):
    sharded_df = assign_shards(
        spark.range(900), 3, key=-col("id"), size=lit(1), tolerance=0
    )
    assert to_multiset(sharded_df) == to_multiset(
        (899 - n, n // 300, n % 300) for n in range(900)
    )
    assert executed_plan(sharded_df).count("- Exchange") == 1

    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    assert [n for file in files for n in pq.read_table(file)["slot"].to_pylist()] == [
        *range(300)
    ]


@pytest.mark.parametrize("shards", [1, 40])
def test_assigns_shard_and_slot_to_every_edge_case_row(spark, shards):
    rows = assign_shards(
        with_colliding_columns(documents(spark, edge_case_rows())), shards
    ).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(edge_case_rows())
    assert all(0 <= row.shard < shards for row in rows)
    assert_contiguous_slots(rows)
    assert_colliding_columns_preserved(rows)


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), 4).collect() == []
