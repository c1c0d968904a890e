"""Vectorized tokenization and 64-bit hashing of words and n-grams for a batch of texts.

Operators compare these hashes instead of the words. The collision probability for two different
sequences is about one in 2**64.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SPACE = ord(" ")
# Byte translation tables that map word delimiters to spaces.
KEEP_CASE = bytes.maketrans(b"\t\n\v\f\r", b" " * 5)
FOLD_CASE = KEEP_CASE.lower()
DROP_PUNCTUATION = FOLD_CASE.translate(
    bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))
)

# The odd multipliers of the SplitMix64 generator.
_BASE = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
# Words up to this length are hashed in vectorized 8-byte blocks; longer words individually.
_SHORT_WORD_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    mixed = (values ^ (values >> np.uint64(30))) * np.uint64(_FIRST_MIX)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(_SECOND_MIX)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count."""
    bounds = counts_to_bounds(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def group_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum integer or boolean values per group. Groups may be empty."""
    return np.diff(counts_to_bounds(values)[bounds])


def distinct_per_group(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of each group in ascending order, and their new bounds."""
    values = values.copy()
    for start, end in pairwise(bounds.tolist()):
        values[start:end].sort()
    is_new = np.ones(len(values) + 1, bool)
    is_new[1:-1] = values[1:] != values[:-1]
    is_new[bounds] = True
    return values[is_new[:-1]], counts_to_bounds(is_new)[bounds]


def compute_minhashes(
    values: np.ndarray, bounds: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return a MinHash signature row of ``num_hashes`` values per group. No group may be empty."""
    multipliers = mix64(np.arange(1, num_hashes + 1, dtype=np.uint64)) | np.uint64(1)
    minima = [
        np.minimum.reduceat(values * multiplier, bounds[:-1])
        for multiplier in multipliers
    ]
    return np.stack(minima, axis=1)


class RollingHash:
    """Karp-Rabin rolling hash that hashes any span of a sequence in constant time."""

    def __init__(self, values: np.ndarray) -> None:
        powers = np.cumprod(np.full(len(values), _BASE, np.uint64))
        self._inverses = np.cumprod(
            np.full(len(values), pow(_BASE, -1, 2**64), np.uint64)
        )
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(values * powers)]
        )

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Hash the spans with the given starts and lengths."""
        return mix64(
            (self._sums[starts + lengths] - self._sums[starts]) * self._inverses[starts]
        )

    def windows(self, length: int) -> np.ndarray:
        """Hash every sliding window of the given length."""
        sums = self._sums[length:] - self._sums[:-length]
        return mix64(sums * self._inverses[: len(sums)])


def concat_utf8(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate texts as newline-terminated UTF-8 and return the bytes and text offsets."""
    binary = pa.large_binary()
    lines = pc.binary_join_element_wise(
        texts.cast(binary).fill_null(b""),
        pa.scalar(b"", binary),
        pa.scalar(b"\n", binary),
    )
    bounds = counts_to_bounds(pc.binary_length(lines).to_numpy())
    return lines.buffers()[2][: bounds[-1]].to_pybytes(), bounds


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash ``data[start:end]`` for each start and end."""
    blocks = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)
    lengths = ends - starts
    first_block = blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(first_block + lengths.view(np.uint64) * np.uint64(_BASE))
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        next_block = (
            blocks[starts[pending] + offset] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ next_block)
        pending = pending[remaining > 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]])
    return hashes


@dataclass
class TokenizedTexts:
    """A batch of tokenized texts. Text ``i`` has the word indices ``bounds[i]:bounds[i + 1]``.

    The words' ``starts`` and ``ends`` and the texts' ``origins`` are byte offsets, valid in both
    the ``raw`` buffer and the normalized ``folded`` buffer.
    """

    raw: bytes
    folded: bytes
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation: bytes = FOLD_CASE) -> TokenizedTexts:
        """Normalize texts with ``translation`` and split on spaces. A null text has no words."""
        raw, origins = concat_utf8(texts)
        folded = raw.translate(translation)
        edges = np.flatnonzero(
            np.diff(np.frombuffer(folded, np.uint8) != SPACE, prepend=False)
        )
        starts = edges[0::2].copy()
        ends = edges[1::2].copy()
        return cls(raw, folded, origins, starts, ends, np.searchsorted(starts, origins))

    @cached_property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word."""
        return hash_spans(self.folded, self.starts, self.ends)

    @cached_property
    def rolling(self) -> RollingHash:
        """The rolling hash for word n-grams."""
        return RollingHash(self.hashes)

    @cached_property
    def line_bounds(self) -> np.ndarray:
        """Word offsets like ``bounds``, but per line across all texts."""
        newlines = np.flatnonzero(np.frombuffer(self.raw, np.uint8) == ord("\n"))
        return np.concatenate([[0], np.searchsorted(self.starts, newlines)])

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def window_starts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every n-gram of ``width`` words, and the count per text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return ranges(self.bounds[:-1], counts), counts

    def shingle_sets(
        self,
        width: int,
        span_starts: np.ndarray | None = None,
        lengths: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct shingles of each text, or of the given spans, with bounds.

        A span of fewer than ``width`` words yields a single shingle; an empty span yields none.
        """
        if span_starts is None:
            span_starts = self.bounds[:-1]
            lengths = self.counts
        counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
        widths = np.repeat(np.minimum(lengths, width), counts)
        shingles = self.rolling.of(ranges(span_starts, counts), widths)
        return distinct_per_group(shingles, counts_to_bounds(counts))
