"""Tests comparing skew-safe operators with simple, single-task reference implementations."""

import itertools
import random

import pytest
from pyspark.sql.functions import lit, repeat, spark_partition_id

from pagetide.operators import joins
from pagetide.operators.graphs import connected_components, resolve_link_chains
from pagetide.operators.ordered import (
    quantile_chunk_id,
    with_previous_row,
    with_running_total,
)
from pagetide.session import temporary_settings
from tests.support import to_multiset, executed_plan

NO_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where half the rows have key 0 and some have a null key."""
    return spark.range(8000).selectExpr(
        "id", "nullif(if(id % 2 = 0, 0, id % 500), 7) AS key"
    )


@pytest.fixture
def lookup(spark):
    return spark.range(300).selectExpr("id AS key", "-id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("join", [joins.lookup_join, joins.salted_join])
def test_skew_safe_joins_match_builtin_join(facts, lookup, how, join):
    assert to_multiset(join(facts, lookup, ["key"], how)) == to_multiset(
        facts.join(lookup, "key", how)
    )


def test_lookup_join_broadcasts_by_byte_size_not_row_count(
    spark, facts, lookup, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100_000)
    wide_lookup_df = lookup.withColumn("text", repeat(lit("é"), 200))
    with temporary_settings(spark, NO_BROADCAST):
        assert "Broadcast" in executed_plan(joins.lookup_join(facts, lookup, ["key"]))
        assert "Broadcast" not in executed_plan(
            joins.lookup_join(facts, wide_lookup_df, ["key"])
        )


def test_lookup_join_spreads_hot_key_when_too_large_to_broadcast(spark, facts, lookup):
    with temporary_settings(spark, NO_BROADCAST):
        joined_df = joins.lookup_join(
            facts, lookup, ["key"], "left", joins.BROADCAST_BYTES + 1
        )
        assert "Broadcast" not in executed_plan(joined_df)
        rows_per_partition = to_multiset(joined_df.select(spark_partition_id()))
    assert max(rows_per_partition.values()) < 0.2 * rows_per_partition.total()


def test_salted_join_spreads_duplicate_rows_across_partitions(spark, lookup):
    duplicates_df = spark.range(8000, numPartitions=32).selectExpr("id DIV 8000 AS key")
    with temporary_settings(spark, NO_BROADCAST):
        rows_per_partition = to_multiset(
            joins.salted_join(duplicates_df, lookup, ["key"]).select(
                spark_partition_id()
            )
        )
    assert rows_per_partition.total() == 8000
    assert max(rows_per_partition.values()) < 0.3 * rows_per_partition.total()


def test_prefilter_keeps_all_matches_and_is_skipped_above_broadcast_threshold(
    facts, lookup
):
    filtered_df = joins.prefilter_by_keys(facts, lookup, ["key"], 300)
    assert to_multiset(filtered_df.select("id")) == to_multiset(
        facts.join(lookup, "key").select("id")
    )
    oversized_key_count = joins.BROADCAST_BYTES // joins.FIELD_BYTES + 1
    assert joins.prefilter_by_keys(facts, lookup, ["key"], oversized_key_count) is facts


def test_lag_and_running_total_carry_across_chunk_boundaries(spark):
    rng = random.Random(3)
    group_sizes = {"a": 200, "b": 1, None: 9}
    positions_by_key = {
        key: sorted(rng.sample(range(-500, 500), size))
        for key, size in group_sizes.items()
    }
    df = spark.createDataFrame(
        [
            (key, position)
            for key, positions in positions_by_key.items()
            for position in positions
        ],
        "key string, position long",
    )
    chunk_id = quantile_chunk_id(df, "position")
    assert 16 <= df.select(chunk_id).distinct().count() <= 64

    lagged_df = with_previous_row(df, ["key"], "position", chunk_id, ["position"])
    assert to_multiset(
        lagged_df.select("key", "position", "previous.position")
    ) == to_multiset(
        (key, position, previous)
        for key, positions in positions_by_key.items()
        for previous, position in itertools.pairwise([None, *positions])
    )
    totals_df = with_running_total(df, ["key"], "position", chunk_id, "position")
    assert to_multiset(
        totals_df.select("key", "position", "running_total", "grand_total")
    ) == to_multiset(
        (key, position, total, sum(positions))
        for key, positions in positions_by_key.items()
        for position, total in zip(positions, itertools.accumulate(positions))
    )


def test_quantile_chunks_are_balanced_for_skewed_positions(spark):
    df = spark.range(20_000).selectExpr(
        "if(id < 5, id * 1000000000000000000, id) AS position"
    )
    assert (
        max(to_multiset(df.select(quantile_chunk_id(df, "position"))).values()) < 1000
    )


def test_resolve_link_chains_handles_long_chains_and_cycles(spark):
    chain = {node: node + 1 for node in range(300)}
    cycles = {400: 400, 500: 501, 501: 502, 502: 503, 503: 501, 600: 601, 601: 600}
    links_df = spark.createDataFrame(
        {**chain, **cycles}.items(), "node long, target long"
    )
    paths_df = resolve_link_chains(links_df.withColumn("ended", lit(False)))
    resolved_df = paths_df.filter("ended").select("node", "target", "hops")
    assert to_multiset(resolved_df) == to_multiset(
        (node, 300, 300 - node) for node in chain
    )
    assert to_multiset(paths_df.filter("NOT ended").select("node")) == to_multiset(
        (node,) for node in cycles
    )


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_connected_components_handles_random_chain_star_and_self_loops(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    chain_nodes = random.Random(5).sample(range(60), 60)
    star_edges = [(199, leaf) for leaf in range(100, 199)]
    edges = [*itertools.pairwise(chain_nodes), *star_edges, (7, 7), (300, 300)]
    components_df = connected_components(
        spark.createDataFrame(edges * 2, "a long, b long")
    )
    assert to_multiset(components_df) == to_multiset(
        [
            *((node, 0) for node in range(1, 60)),
            *((node, 100) for node in range(101, 200)),
        ]
    )
