"""An R-tree over token count vectors for set similarity search."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import numpy as np

FANOUT = 16


def meets_jaccard_threshold(threshold: Fraction, overlap, size, other_size):
    """Check whether the Jaccard similarity is at least ``threshold``, using exact arithmetic."""
    return overlap * threshold.denominator >= threshold.numerator * (
        size + other_size - overlap
    )


class CountTree:
    """Indexes non-empty sets of token hashes as count vectors.

    Tokens are hashed into buckets, and a set's vector holds its token count per bucket. Two sets
    share at most the smaller count in each bucket, so the sum of element-wise minima is an upper
    bound on their overlap. Substituting a bounding box's upper corner for one vector gives a bound
    for every set in that box.
    """

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        sizes = np.array([len(tokens) for tokens in sets])
        # With fewer buckets than tokens, unrelated sets have similar counts and nothing is pruned.
        self._groups = 2 ** int(1.5 * sizes.mean()).bit_length()
        points = np.stack([self._point(tokens) for tokens in sets])
        self._order = _bulk_load_order(points, np.arange(len(sets)))
        # Each level stores the upper corner and minimum set size of each bounding box.
        self._levels = [(points[self._order], sizes[self._order])]
        while len(self._levels[0][1]) > FANOUT:
            corners, min_sizes = self._levels[0]
            offsets = np.arange(0, len(min_sizes), FANOUT)
            parents = np.maximum.reduceat(corners, offsets), np.minimum.reduceat(
                min_sizes, offsets
            )
            self._levels.insert(0, parents)

    def search(
        self, tokens: np.ndarray, threshold: Fraction, mask: np.ndarray
    ) -> np.ndarray:
        """Return indices of the sets selected by ``mask`` that may be similar to ``tokens``.

        There are no false negatives: every selected set that meets ``threshold`` is included.
        """
        point = self._point(tokens)

        def prune_nodes(level: int, nodes: np.ndarray) -> np.ndarray:
            corners, min_sizes = self._levels[level]
            bound = (
                np.minimum(corners[nodes], point)
                .sum(axis=1, dtype=np.uint32)
                .astype(np.int64)
            )
            return nodes[
                meets_jaccard_threshold(
                    threshold, bound, len(tokens), np.maximum(min_sizes[nodes], bound)
                )
            ]

        nodes = np.arange(len(self._levels[0][1]))
        for level in range(len(self._levels) - 1):
            children = (
                prune_nodes(level, nodes)[:, None] * FANOUT + np.arange(FANOUT)
            ).ravel()
            nodes = children[children < len(self._levels[level + 1][1])]
        return self._order[prune_nodes(-1, nodes[mask[self._order[nodes]]])]

    def _point(self, tokens: np.ndarray) -> np.ndarray:
        buckets = (tokens & np.uint64(self._groups - 1)).view(np.int64)
        counts = np.bincount(buckets, minlength=self._groups)
        return counts.astype(np.min_scalar_type(counts.max()))


def _bulk_load_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order points so neighbours share a bounding box, by bisecting the highest-variance axis."""
    if len(indices) <= FANOUT:
        return indices
    axis = points[indices].var(axis=0, dtype=np.float32).argmax()
    indices = indices[np.argsort(points[indices, axis], kind="stable")]
    middle = -(-len(indices) // (2 * FANOUT)) * FANOUT
    return np.concatenate(
        [_bulk_load_order(points, half) for half in np.split(indices, [middle])]
    )
