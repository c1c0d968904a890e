"""Exact set similarity join across connected components, without an all-pairs comparison.

Input DataFrames have a ``node``, its ``text``, the ``size`` of its shingle set, its current
component ``label``, and a blocking key, ``block``, that similar sets tend to share.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    dense_rank,
    desc,
    explode,
    floor,
    greatest,
    log2,
    row_number,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from pagetide.llm.count_tree import meets_jaccard_threshold
from pagetide.llm.linking import (
    EDGE_SCHEMA,
    assign_cells,
    find_similarity_edges,
    with_shingles,
)
from pagetide.llm.tallies import count_shared_tokens
from pagetide.llm.tasks import map_batches, iter_text_slices
from pagetide.llm.words import TokenizedTexts
from pagetide.operators.joins import hot_key_condition, lookup_join, prefilter_by_keys
from pagetide.session import checkpoint, checkpoint_with_metrics


def filter_cross_component_candidates(
    sets: DataFrame, threshold: Fraction, shingle_words: int
) -> DataFrame:
    """Keep sets whose component shares enough shingles with others to reach ``threshold``."""

    def emit_shingle_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in iter_text_slices(batches):
            shingles, bounds = TokenizedTexts.of(batch["text"]).shingle_sets(
                shingle_words
            )
            yield shingles, np.repeat(batch["label"].to_numpy(), np.diff(bounds)), 0

    shingle_count = sets.agg(F.sum("size")).first()[0] or 0
    counts = count_shared_tokens(
        sets.select("label", "text"), emit_shingle_labels, shingle_count
    )
    joined = lookup_join(
        sets, counts.select(col("owner").alias("label"), "shared"), ["label"]
    )
    shared = col("shared")
    return joined.filter(
        meets_jaccard_threshold(threshold, shared, col("size"), shared)
    ).drop("shared")


def with_component_rank(sets: DataFrame) -> DataFrame:
    """Add a ``rank`` that orders components by approximate size, breaking ties by label hash."""
    rank = shiftleft(floor(log2("count")), 56) + shiftrightunsigned(
        xxhash64("label"), 8
    )
    ranks = sets.groupBy("label").count().select("label", rank.alias("rank"))
    return lookup_join(sets, ranks, ["label"])


def find_cross_component_edges(
    sets: DataFrame, threshold: Fraction, shingle_words: int, every_link: bool = False
) -> DataFrame:
    """Find similarity edges between sets with different labels, preserving full connectivity.

    Each set is indexed in one cell and probes the cells that may contain a match with a higher
    ``rank``, so members of the largest component are never replicated. Cells are selected by
    prefix filtering: the shingles a set shares with higher-ranked sets are numbered by descending
    cell frequency. If the last one shared with a match is at position ``n``, their overlap is at
    most ``n``. A set therefore probes only with rare shingles, whose position is a large enough
    overlap for the smallest set that contains them.
    """
    members = checkpoint(assign_cells(sets, keep_lone=True))
    numeric_cols = ["node", "label", "rank", "size", "cell"]
    shingled = map_batches(
        members.select(*numeric_cols, "text"),
        lambda batches: (
            with_shingles(batch, shingle_words) for batch in iter_text_slices(batches)
        ),
        ", ".join([*(f"{name} long" for name in numeric_cols), "shingles array<long>"]),
    )
    postings = checkpoint(shingled).select(
        *numeric_cols, explode("shingles").alias("shingle")
    )

    # Sets with the same node and size are numbered together, which can only add candidates.
    frequency_window = Window.partitionBy("node", "size").orderBy(
        desc("cells"), "shingle"
    )
    max_overlap = col("number")
    can_match = meets_jaccard_threshold(
        threshold, max_overlap, col("size"), greatest("least", max_overlap)
    )
    prefix_postings, metrics = checkpoint_with_metrics(
        _with_shingle_stats(postings)
        .filter("top > rank")
        .withColumn("number", row_number().over(frequency_window).cast("long"))
        .filter(can_match)
        .select("node", "label", "rank", "size", "number", "shingle")
    )
    inverted_index = (
        prefilter_by_keys(postings, prefix_postings, ["shingle"], metrics["count"])
        .groupBy("shingle", "cell")
        .agg(F.max("rank").alias("top"), F.min("size").alias("least"))
    )
    probes, metrics = checkpoint_with_metrics(
        prefix_postings.join(inverted_index, "shingle")
        .filter((col("top") > col("rank")) & can_match)
        .select("cell", "node", "label")
        .distinct()
    )
    if not metrics["count"]:
        return sets.sparkSession.createDataFrame([], EDGE_SCHEMA)
    return find_similarity_edges(
        members, members, threshold, shingle_words, probes, every_link
    )


def _with_shingle_stats(postings: DataFrame) -> DataFrame:
    """Add each shingle's max rank (``top``), min set size (``least``) and cell count (``cells``).

    Most shingles occur in very few sets, so an aggregate table would be nearly as large as the
    postings. A window computes the statistics in one shuffle. Only hot keys, which would cause
    skew, are aggregated and joined back, so their postings are not shuffled.
    """
    aggregates = {"top": F.max("rank"), "least": F.min("size")}
    shingle_window = Window.partitionBy("shingle")

    def with_window_stats(df: DataFrame) -> DataFrame:
        ranked = df.withColumn(
            "cells", dense_rank().over(shingle_window.orderBy("cell"))
        )
        stats = {**aggregates, "cells": F.max("cells")}
        return ranked.withColumns(
            {name: agg.over(shingle_window) for name, agg in stats.items()}
        )

    is_hot = hot_key_condition(postings, ["shingle"])
    if is_hot is None:
        return with_window_stats(postings)
    hot_postings = postings.filter(is_hot)
    hot_stats = hot_postings.groupBy("shingle").agg(
        *(agg.alias(name) for name, agg in aggregates.items()),
        count_distinct("cell").alias("cells"),
    )
    return with_window_stats(postings.filter(~is_hot)).unionByName(
        lookup_join(hot_postings, hot_stats, ["shingle"])
    )
