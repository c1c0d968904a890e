"""Jaccard similarity verification of candidate sets in cells of bounded size.

A *block* holds the sets that share a blocking key and may cover a large part of the corpus. It is
split into *cells* that fit in one task. Sets already known to be connected are not compared again,
so a cluster of near duplicates costs about one comparison per member.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from pagetide.llm.count_tree import CountTree, meets_jaccard_threshold
from pagetide.llm.tasks import (
    to_list_array,
    from_list_array,
    map_batches,
    iter_sorted_groups,
    iter_text_slices,
)
from pagetide.llm.words import TokenizedTexts
from pagetide.operators.joins import lookup_join
from pagetide.session import shuffle_partitions

# Upper bounds on the average number of sets, shingles and probes per cell.
CELL_SETS = 256
SHINGLES_PER_CELL = 2**20
PROBES_PER_CELL = 256
EDGES_PER_BATCH = 10_000
EDGE_SCHEMA = "a long, b long, jaccard double"


def threshold_to_fraction(threshold: float) -> Fraction:
    """Convert a similarity threshold to a fraction, removing floating-point error."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10**6)


def assign_cells(memberships: DataFrame, keep_lone: bool = False) -> DataFrame:
    """Add a ``cell`` and the block's ``slices`` to each membership (``block``, ``node``, ``size``).

    Unless ``keep_lone`` is set, singleton blocks are dropped and single-cell blocks with identical
    members are deduplicated.
    """
    by_count = count("*") / CELL_SETS
    by_size = F.sum("size") / SHINGLES_PER_CELL
    blocks = memberships.groupBy("block").agg(
        ceil(greatest(by_count, by_size)).alias("slices"),
        count("*").alias("members"),
        F.sum(xxhash64("node").cast("decimal(20,0)")).alias("roster"),
    )
    if not keep_lone:
        # Keep all multi-cell blocks: each is split differently, so it connects the others' cells.
        blocks = (
            blocks.filter("members > 1")
            .groupBy("roster", "slices", when(col("slices") > 1, col("block")))
            .agg(F.min("block").alias("block"))
        )
    joined = lookup_join(memberships, blocks.select("block", "slices"), ["block"])
    slice_id = pmod(xxhash64("block", "node"), "slices")
    return joined.withColumn("cell", xxhash64("block", slice_id))


def find_similarity_edges(
    texts: DataFrame,
    members: DataFrame,
    threshold: Fraction,
    shingle_words: int,
    probes: DataFrame | None = None,
    every_link: bool = False,
) -> DataFrame:
    """Return edges (``a``, ``b``, ``jaccard``) between the labels of similar sets.

    ``texts`` holds the ``text`` of each ``node``, which has half the shuffle size of its shingles.
    ``members`` and ``probes`` assign nodes to cells (``cell``, ``node``, ``label``). Each cell's
    probes are compared with its members; if ``probes`` is None, the members are compared with each
    other. Nodes with the same label are treated as connected. Only edges that connect separate
    components are returned, unless ``every_link`` is set.
    """
    columns = "cell", "node", "label"
    assignments = members.select(*columns, lit(False).alias("visits"))
    if not (is_self_join := probes is None):
        assignments = _with_probes(
            assignments, probes.select(*columns, lit(True).alias("visits"))
        )

    def iter_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        shingled = (
            with_shingles(batch, shingle_words) for batch in iter_text_slices(batches)
        )
        for _, rows in iter_sorted_groups(shingled, "cell"):
            cell = None
            for is_probe, side_batches in iter_sorted_groups(rows, "visits"):
                if not is_probe:
                    cell = _CellIndex(
                        list(_iter_labelled_sets(side_batches)), threshold, every_link
                    )
                    yield from cell.link_members() if is_self_join else ()
                elif cell is not None:
                    for label, shingles in _iter_labelled_sets(side_batches):
                        yield from cell.link(label, shingles)

    def iter_edge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
        edges = iter_edges(batches)
        while edge_batch := list(islice(edges, EDGES_PER_BATCH)):
            yield edge_batch

    joined = lookup_join(texts.select("node", "text"), assignments, ["node"])
    partitioned = joined.repartition(shuffle_partitions(texts.sparkSession), "cell")
    sorted_rows = partitioned.sortWithinPartitions("cell", "visits", "node")
    return map_batches(sorted_rows, iter_edge_batches, EDGE_SCHEMA)


def with_shingles(batch: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Replace each ``text`` with its sorted, distinct ``shingles``."""
    shingles = to_list_array(*TokenizedTexts.of(batch["text"]).shingle_sets(width))
    return batch.append_column("shingles", shingles).drop_columns("text")


def _with_probes(members: DataFrame, probes: DataFrame) -> DataFrame:
    """Keep the cells that have probes, replicating members once per ``PROBES_PER_CELL`` probes."""
    replica_counts = probes.groupBy("cell").agg(
        ceil(count("*") / PROBES_PER_CELL).alias("copies")
    )
    probe_replica = array(pmod(xxhash64("node"), "copies"))
    replica_ids = when(col("visits"), probe_replica).otherwise(
        sequence(lit(0), col("copies") - 1)
    )
    return (
        lookup_join(members.union(probes), replica_counts, ["cell"])
        .withColumn("copy", explode(replica_ids))
        .withColumn("cell", xxhash64("cell", "copy"))
        .drop("copies", "copy")
    )


def _iter_labelled_sets(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        shingles, bounds = from_list_array(batch["shingles"])
        for label, (start, end) in zip(
            batch["label"].to_pylist(), pairwise(bounds), strict=True
        ):
            yield label, shingles[start:end]


class _CellIndex:
    """A tree index over a cell's members that also tracks their connected components."""

    def __init__(
        self,
        members: list[tuple[int, np.ndarray]],
        threshold: Fraction,
        every_link: bool,
    ) -> None:
        self._labels, self._sets = zip(*members, strict=True)
        self._threshold = threshold
        self._every_link = every_link
        self._tree = CountTree(self._sets)
        self._groups = np.array(self._labels)

    def link_members(self) -> Iterator[dict]:
        for member_idx in range(len(self._sets) - 1):
            yield from self.link(
                self._labels[member_idx], self._sets[member_idx], member_idx
            )

    def link(
        self, label: int, shingles: np.ndarray, member_idx: int | None = None
    ) -> Iterator[dict]:
        """Yield edges from a set to similar members, only those after ``member_idx`` if given."""
        component = label if member_idx is None else self._groups[member_idx]
        candidate_mask = self._groups != component
        candidate_mask[: member_idx or 0] = False
        if not candidate_mask.any():
            return
        for other_idx in self._tree.search(shingles, self._threshold, candidate_mask):
            if not self._every_link and self._groups[other_idx] == component:
                continue
            other_shingles = self._sets[other_idx]
            nearest = other_shingles.take(
                np.searchsorted(other_shingles, shingles), mode="clip"
            )
            overlap = int(np.count_nonzero(nearest == shingles))
            if meets_jaccard_threshold(
                self._threshold, overlap, len(shingles), len(other_shingles)
            ):
                if not self._every_link:
                    self._groups[self._groups == self._groups[other_idx]] = component
                jaccard = overlap / (len(shingles) + len(other_shingles) - overlap)
                yield {"a": label, "b": self._labels[other_idx], "jaccard": jaccard}
