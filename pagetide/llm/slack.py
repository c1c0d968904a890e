"""Bin packing by minimum bin slack (Gupta and Ho, 1999), on a histogram of lengths."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple


class PackingPattern(NamedTuple):
    """A layout shared by ``repeats`` bins, with ``counts[length]`` items of each length per bin."""

    counts: dict[int, int]
    repeats: int

    @property
    def filled(self) -> int:
        """The total length of the items in one bin."""
        return sum(length * count for length, count in self.counts.items())


def plan_packing_with_splits(
    histogram: Mapping[int, int], capacity: int, max_padding: float
) -> tuple[list[PackingPattern], dict[int, list[int]]]:
    """Return minimum-slack packing patterns and the chunk sizes for each length that was split.

    Nothing is split if the padding fraction is at most ``max_padding``, allowing for one extra bin.
    Otherwise, items in underfilled bins have a prefix of 1/2, 1/4, etc. of the capacity split off.
    These prefixes pack together into full bins, and the short remainders fill the gaps.
    """
    prefix_sizes = [capacity >> shift for shift in range(capacity.bit_length())]
    total_length = sum(length * count for length, count in histogram.items())
    min_fill = (1 - max_padding) * capacity
    splits = {length: [length] for length in histogram}
    chunk_counts = Counter(histogram)
    while True:
        patterns = find_minimum_slack_patterns(chunk_counts, capacity)
        underfilled_lengths = {
            length
            for pattern in patterns
            if pattern.filled < min_fill
            for length in pattern.counts
        }
        lengths_to_split = underfilled_lengths.difference(prefix_sizes)
        if (
            not lengths_to_split
            or (sum(pattern.repeats for pattern in patterns) - 1) * min_fill
            <= total_length
        ):
            return patterns, {
                length: chunks for length, chunks in splits.items() if len(chunks) > 1
            }
        for length, chunks in splits.items():
            if (remainder := chunks[-1]) in lengths_to_split:
                prefix_size = next(size for size in prefix_sizes if size < remainder)
                chunks[-1:] = prefix_size, remainder - prefix_size
                chunk_counts[remainder] -= histogram[length]
                chunk_counts[prefix_size] += histogram[length]
                chunk_counts[remainder - prefix_size] += histogram[length]


def find_minimum_slack_patterns(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Pack ``histogram[length]`` items of each length, from 1 to ``capacity``, into bins.

    Each bin takes the longest remaining item, then the items that minimize its slack. The pattern
    is repeated while enough items remain, so the running time depends only on the capacity.
    """
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"Lengths must be between 1 and {capacity}")
    remaining = {
        length: n for length, n in sorted(histogram.items(), reverse=True) if n
    }
    patterns = []
    while remaining:
        longest = next(iter(remaining))
        available = {**remaining, longest: remaining[longest] - 1}
        counts = Counter([longest]) + solve_bounded_subset_sum(
            available, capacity - longest
        )
        repeats = min(remaining[length] // count for length, count in counts.items())
        for length, count in counts.items():
            remaining[length] -= count * repeats
            if not remaining[length]:
                del remaining[length]
        patterns.append(
            PackingPattern(dict(sorted(counts.items(), reverse=True)), repeats)
        )
    return patterns


def solve_bounded_subset_sum(available: Mapping[int, int], capacity: int) -> Counter:
    """Choose counts of the available lengths to maximize their sum without exceeding ``capacity``.

    Uses bitset dynamic programming: bit ``s`` of ``reachable`` is set if some subset sums to ``s``.
    Items of each length are added in groups of 1, 2, 4, etc. (binary splitting), which can form any
    count. Lengths are tried in the given order until an exact fit is found, so listing long ones
    first saves the short ones for small gaps.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, count in available.items():
        remaining = min(count, capacity // length)
        group_size = 1
        while remaining:
            group_size = min(group_size, remaining)
            history.append((length, group_size, reachable))
            reachable = (reachable | reachable << length * group_size) & capacity_mask
            remaining = remaining - group_size
            group_size = 2 * group_size
        if reachable >> capacity:
            break

    selected = Counter()
    total = reachable.bit_length() - 1
    for length, group_size, prev_reachable in reversed(history):
        if not prev_reachable >> total & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected
