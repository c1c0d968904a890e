"""An exact Jaccard self-join on word shingles, using R-trees over count vectors.

A single tree over the corpus would not fit in one task, so the index has one tree per cell:

1. Documents with identical shingle sets are deduplicated. Documents with too many unique shingles
   cannot have a match and are pruned, which eliminates most of the corpus.
2. The rest are assigned to cells by MinHash blocking keys, and each cell's tree is self-joined.
   This connects almost all near-duplicate clusters at linear cost, regardless of their size.
3. The remaining cross-component edges are found exactly: each document probes every tree in which
   one of its rarest shingles occurs outside its own component.

Within a tree, the sum of element-wise minima bounds the overlap, and unpruned pairs are verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from pagetide.llm.components import find_connected_components, with_component_root
from pagetide.llm.count_tree import meets_jaccard_threshold
from pagetide.llm.documents import (
    checkpoint_selected_texts,
    text_hash,
    select_text_columns,
    join_findings,
)
from pagetide.llm.linking import (
    assign_cells,
    threshold_to_fraction,
    find_similarity_edges,
)
from pagetide.llm.routing import (
    find_cross_component_edges,
    filter_cross_component_candidates,
    with_component_rank,
)
from pagetide.llm.tallies import count_shared_tokens
from pagetide.llm.tasks import to_list_array, map_batches, iter_text_slices
from pagetide.llm.words import (
    TokenizedTexts,
    counts_to_bounds,
    group_sums,
    compute_minhashes,
    mix64,
)
from pagetide.operators.joins import lookup_join
from pagetide.session import checkpoint, checkpoint_with_metrics

SHINGLE_WORDS = 5
THRESHOLD = 0.75
# Initial number of cells per document. More would leave less work for the exact step.
NUM_BLOCKING_KEYS = 3


def jaccard_components(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the lowest id in the component.

    Text is split on ASCII whitespace, and A to Z are lowercased. A document's set contains its
    distinct shingles, or its whole word sequence if that is shorter than one shingle. Two documents
    are connected if their Jaccard similarity is at least ``threshold``.

    Null or blank texts have an empty set and no edges. Rows with a null id are not matched and get
    a null component. Rows that share an id each get an output row and are treated as connected.
    """
    return _compute_components(
        docs, threshold_to_fraction(threshold), shingle_words
    ).select("doc_id", col("size").alias("n_shingles"), "component_id")


def drop_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep the row with the lowest id in each component of ``jaccard_components``.

    Ties are broken by the lowest text hash. Rows with a null id are always kept.
    """
    members = checkpoint(
        _compute_components(docs, threshold_to_fraction(threshold), shingle_words)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id", "text_hash", "component_id")
        .agg(count("*").alias("rows"))
    )
    duplicate_ids = (
        members.groupBy("doc_id")
        .agg(F.min("text_hash").alias("least_hash"), F.sum("rows").alias("rows"))
        .filter("rows > 1")
        .drop("rows")
    )
    should_drop = (col("doc_id") != col("component_id")) | (
        col("text_hash") > col("least_hash")
    )
    duplicates = lookup_join(members, duplicate_ids, ["doc_id"], "left").filter(
        should_drop | (col("rows") > 1)
    )
    flagged, drop_col = join_findings(docs, duplicates, should_drop)
    deduplicated = flagged.filter(isnull(drop_col))
    if not duplicates.filter(~should_drop).isEmpty():
        deduplicated = deduplicated.union(
            flagged.filter(~col(drop_col)).dropDuplicates(["doc_id"])
        )
    return deduplicated.drop(drop_col)


def jaccard_pairs(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets and a document-to-representative mapping.

    Pairs (``a`` < ``b``, ``jaccard``) connect representatives, the lowest id with each shingle set.
    The second DataFrame maps each ``doc_id`` to its ``representative``. The number of pairs is
    quadratic in cluster size, so prefer ``jaccard_components`` if you only need the clusters.
    """
    exact_threshold = threshold_to_fraction(threshold)
    members, sets = _find_candidate_sets(docs, exact_threshold, shingle_words)
    singletons = sets.selectExpr(
        "*", "node AS label", "node AS rank", "homes[0] AS block"
    )
    pairs = find_cross_component_edges(
        singletons, exact_threshold, shingle_words, every_link=True
    ).filter("a < b")
    return pairs, members.select("doc_id", col("node").alias("representative"))


def _compute_components(
    docs: DataFrame, threshold: Fraction, shingle_words: int
) -> DataFrame:
    members, sets = _find_candidate_sets(docs, threshold, shingle_words)
    cells = assign_cells(sets.select("node", "size", explode("homes").alias("block")))
    cell_edges = find_similarity_edges(
        sets, cells.withColumn("label", col("node")), threshold, shingle_words
    )
    roots = find_connected_components(
        cell_edges.select("a", "b").union(_build_same_id_edges(members))
    )

    labelled = with_component_root(
        sets.withColumn("block", col("homes")[0]), roots, "node", "label"
    )
    candidates = checkpoint(
        filter_cross_component_candidates(labelled, threshold, shingle_words)
    )
    merged = find_connected_components(
        find_cross_component_edges(
            with_component_rank(candidates), threshold, shingle_words
        )
    )
    return with_component_root(
        with_component_root(members, roots, "node", "label"),
        merged,
        "label",
        "component_id",
    )


def _find_candidate_sets(
    docs: DataFrame, threshold: Fraction, shingle_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``node``, and the ``text`` and blocking keys (``homes``) of candidates.

    A set is pruned once more than ``1 - threshold`` of its shingles are known to be unique. For a
    typical document, sampling twice that fraction of the hash space is enough to establish this.
    """
    texts = select_text_columns(docs)
    sample_cutoff = np.uint64(min(256, int(512 * (1 - threshold)) + 1))

    def is_sampled(shingles: np.ndarray) -> np.ndarray:
        return shingles & np.uint64(255) < sample_cutoff

    def compute_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in iter_text_slices(batches):
            shingles, bounds = TokenizedTexts.of(batch["text"]).shingle_sets(
                shingle_words
            )
            blocking_keys = mix64(
                compute_minhashes(shingles, np.unique(bounds), NUM_BLOCKING_KEYS)
            )
            yield {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "size": np.diff(bounds),
                "looked_up": group_sums(is_sampled(shingles), bounds),
                "digest": [
                    xxhash.xxh3_128_digest(shingles[a:b]) for a, b in pairwise(bounds)
                ],
                "homes": to_list_array(
                    blocking_keys.ravel(),
                    counts_to_bounds(np.diff(bounds) > 0) * NUM_BLOCKING_KEYS,
                ),
            }

    def sample_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in iter_text_slices(batches):
            shingles, bounds = TokenizedTexts.of(batch["text"]).shingle_sets(
                shingle_words
            )
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(bounds))
            mask = is_sampled(shingles)
            yield shingles[mask], doc_ids[mask], 0

    signatures, metrics = checkpoint_with_metrics(
        map_batches(
            texts.withColumn("text_hash", text_hash()),
            compute_signatures,
            "doc_id long, text_hash long, size long, looked_up long, digest binary, "
            "homes array<long>",
        ),
        looked_up=F.sum("looked_up"),
    )
    is_eligible = isnotnull("doc_id") & (col("size") > 0)
    duplicate_sets = (
        signatures.filter(is_eligible)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        .filter("first_id < last_id")
        .drop("last_id")
    )
    members = lookup_join(signatures, duplicate_sets, ["digest"], "left").withColumn(
        "node", coalesce(when(is_eligible, col("first_id")), "doc_id")
    )

    texts_with_id = texts.filter("doc_id IS NOT NULL")
    shared_counts = count_shared_tokens(
        texts_with_id, sample_shingles, metrics["looked_up"] or 0
    )
    max_overlap = col("size") - col("looked_up") + coalesce("shared", lit(0))
    candidates = (
        members.filter(is_eligible & (col("node") == col("doc_id")))
        .join(shared_counts, col("doc_id") == col("owner"), "left")
        .filter(
            meets_jaccard_threshold(threshold, max_overlap, col("size"), max_overlap)
        )
        .groupBy("doc_id", "text_hash", "size", "homes")
        .agg(count("*").alias("rows"))
    )
    return members, checkpoint_selected_texts(
        texts_with_id, candidates
    ).withColumnRenamed("doc_id", "node")


def _build_same_id_edges(members: DataFrame) -> DataFrame:
    """Build edges between the nodes of different texts that share a ``doc_id``."""
    ambiguous_ids = (
        members.groupBy("doc_id")
        .agg(F.min("node").alias("b"), F.max("node").alias("last"))
        .filter("b < last")
    )
    return lookup_join(members, ambiguous_ids, ["doc_id"]).select(
        col("node").alias("a"), "b"
    )
