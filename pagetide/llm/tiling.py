"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from pagetide.llm.words import RollingHash, counts_to_bounds

INITIAL_SEARCH_LENGTH = 16


class Tile(NamedTuple):
    """A match of length ``words``, starting at the given word offsets in the item and document."""

    item_word: int
    doc_word: int
    words: int


class _MarkedSequence:
    """A sequence of word hashes, some of which are marked as tiled."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        self.marked = np.zeros(len(words), bool)
        self._rolling = RollingHash(words)

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and hashes of the windows that contain no marked word."""
        cumulative_marks = counts_to_bounds(self.marked)
        starts = np.flatnonzero(cumulative_marks[length:] == cumulative_marks[:-length])
        return starts, self._rolling.of(starts, length)

    def free_word_before(self, start: int) -> int | None:
        return (
            None if start == 0 or self.marked[start - 1] else int(self.words[start - 1])
        )


def greedy_string_tiling(
    item: np.ndarray, doc: np.ndarray, min_match: int
) -> list[Tile]:
    """Tile two sequences of word hashes by repeatedly taking the longest remaining match.

    Tiles don't overlap in either sequence, may occur in any order, and span at least ``min_match``
    words. Ties are broken by the lowest offset in the item, then in the document.
    """
    item_seq = _MarkedSequence(item)
    doc_seq = _MarkedSequence(doc)
    tiles = []
    search_length = max(INITIAL_SEARCH_LENGTH, min_match)
    while not item_seq.marked.all():
        heap = list(_iter_maximal_matches(item_seq, doc_seq, search_length))
        heapq.heapify(heap)
        while heap and not item_seq.marked.all():
            neg_length, i, j = heapq.heappop(heap)
            length = -neg_length
            occluded = item_seq.marked[i : i + length] | doc_seq.marked[j : j + length]
            if not occluded.any():
                item_seq.marked[i : i + length] = doc_seq.marked[j : j + length] = True
                tiles.append(Tile(i, j, length))
                continue
            edges = np.flatnonzero(
                np.diff(occluded, prepend=True, append=True)
            ).tolist()
            for start, end in zip(edges[0::2], edges[1::2], strict=True):
                if end - start >= search_length:
                    heapq.heappush(heap, (start - end, i + start, j + start))
        if search_length == min_match:
            break
        search_length = max(search_length // 2, min_match)
    return sorted(tiles)


def _iter_maximal_matches(
    item_seq: _MarkedSequence, doc_seq: _MarkedSequence, search_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the maximal unmarked matches of at least ``search_length`` words.

    Each match is ``(-length, item_start, doc_start)``. Windows are indexed by hash and preceding
    word, so those in the middle of a match are skipped in bulk, even if a text repeats one word.
    """
    item_starts, item_hashes = item_seq.free_windows(search_length)
    doc_starts, doc_hashes = doc_seq.free_windows(search_length)
    is_shared = np.isin(doc_hashes, item_hashes)
    doc_index = defaultdict(lambda: defaultdict(list))
    for j, key in zip(
        doc_starts[is_shared].tolist(), doc_hashes[is_shared].tolist(), strict=True
    ):
        doc_index[key][doc_seq.free_word_before(j)].append(j)

    for i, key in zip(item_starts.tolist(), item_hashes.tolist(), strict=True):
        for prev_word, starts in doc_index.get(key, {}).items():
            if prev_word is not None and prev_word == item_seq.free_word_before(i):
                continue
            for j in starts:
                max_length = min(len(item_seq.words) - i, len(doc_seq.words) - j)
                item_slice = slice(i, i + max_length)
                doc_slice = slice(j, j + max_length)
                stop_mask = item_seq.words[item_slice] != doc_seq.words[doc_slice]
                stop_mask |= item_seq.marked[item_slice] | doc_seq.marked[doc_slice]
                length = int(stop_mask.argmax()) if stop_mask.any() else max_length
                if length >= search_length:
                    yield -length, i, j
