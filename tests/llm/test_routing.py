"""Test that all cross-component edges are found with low shuffle volume."""

from fractions import Fraction

import pytest

from pagetide.llm import routing
from pagetide.operators import joins
from tests.llm.support import (
    replace_words,
    generate_text,
    build_shingles,
    similar_pairs,
)
from tests.support import to_multiset, rows_shuffled


def build_links(spark, texts):
    """Find edges among (ID, text) pairs, using one component per ID and one cell per text."""
    sets_df = spark.createDataFrame(
        [
            (node, text, len(build_shingles(text)), block)
            for block, (node, text) in enumerate(texts)
        ],
        "node long, text string, size long, block long",
    ).selectExpr("*", "node AS label", "node AS rank")
    return routing.find_cross_component_edges(
        sets_df, Fraction(3, 4), 5, every_link=True
    ).filter("a < b")


def test_sets_just_below_threshold_shuffle_shingles_less_than_twice(spark):
    texts = [
        (seed, replace_words(generate_text(seed // 2, 200), seed, 4))
        for seed in range(60)
    ]
    # Add a matching pair. With no edges, Spark would prune stages from the plan being measured.
    texts += [
        (60, generate_text(60, 200)),
        (61, replace_words(generate_text(60, 200), 0, 1)),
    ]
    num_shingles = sum(len(build_shingles(text)) for _, text in texts)
    assert (
        num_shingles
        <= rows_shuffled(lambda: build_links(spark, texts))
        < 1.6 * num_shingles
    )


@pytest.mark.parametrize("hot_keys", [0, 10, 500])
def test_finds_all_edges_with_hot_shingles_and_duplicate_ids(
    spark, monkeypatch, hot_keys
):
    monkeypatch.setattr(joins, "SAMPLED_SHARE", 1.0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 5)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", hot_keys)
    texts = [
        (seed, replace_words(generate_text(0, 100), seed, seed % 4))
        for seed in range(20)
    ]
    # ID 20 has two texts of the same size, each with its own near-duplicate.
    texts += [
        (20, generate_text(1, 80)),
        (20, generate_text(2, 80)),
        (23, "one"),
        (24, "one"),
    ]
    texts += [
        (21, replace_words(generate_text(1, 80), 0, 1)),
        (22, replace_words(generate_text(2, 80), 0, 1)),
    ]
    pairs = similar_pairs(
        {index: build_shingles(text) for index, (_, text) in enumerate(texts)}
    )
    expected = to_multiset(
        (texts[a][0], texts[b][0], jaccard) for (a, b), jaccard in pairs.items()
    )
    assert to_multiset(build_links(spark, texts)) == expected


def test_adds_hot_shingle_stats_without_shuffling_postings(spark):
    postings_df = spark.range(0, 20_000, numPartitions=4).selectExpr(
        "least(id, 3) DIV 3 AS shingle",
        "id % 2 AS cell",
        "id AS rank",
        "id + 10 AS size",
    )
    stats_df = routing._with_shingle_stats(postings_df).select(
        "shingle", "top", "least", "cells"
    )
    assert to_multiset(stats_df) == {(0, 2, 10, 2): 3, (1, 19_999, 13, 2): 19_997}
    assert rows_shuffled(lambda: routing._with_shingle_stats(postings_df)) < 100
