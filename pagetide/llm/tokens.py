"""Encode text as token ids using the ``tokenizers`` library."""

from __future__ import annotations

import string
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from pagetide.llm.words import KEEP_CASE, TokenizedTexts, counts_to_bounds, ranges

TOKEN = np.dtype("<u4")
# Together, these cap a worker's word cache at 32 MB, or 48 MB if ids need more than 16 bits.
CACHE_SLOTS = 2**20
CACHE_TOKENS = 2**23
WORDS_PER_CALL = 256
# Punctuation that ends a clause.
PUNCTUATION = ".,;:!?"
# Sample text used to detect whether a tokenizer is sensitive to whitespace.
_PROBE_TEXT = " It's  a\ttest,\r\n\nof 12 3 wörds . ́x\v\fΟΔΟΣ <|endoftext|> end "
_IS_PUNCTUATION = np.isin(np.arange(256), list(PUNCTUATION.encode()))
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))


class CachingEncoder:
    """Caching wrapper that returns the same ids as the tokenizer, without adding special tokens.

    If the tokenizer drops whitespace, a word's ids don't depend on its context. They are then
    cached, and most of a corpus is encoded by array lookups. If it also splits off trailing
    punctuation, "word." reuses the cache entries for "word" and ".".
    """

    def __init__(
        self, definition: str, slots: int = CACHE_SLOTS, room: int = CACHE_TOKENS
    ) -> None:
        self._definition = definition
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        punctuated = [
            word + punct for word in ("a", "Mr", "it's", "etc") for punct in PUNCTUATION
        ]
        probe = TokenizedTexts.of(
            pa.array([" ".join([_PROBE_TEXT, *punctuated, *added_tokens])]), KEEP_CASE
        )
        self.drops_white_space = self._agrees_on(probe)
        self.parts_marks = self._agrees_on(_split_trailing_punctuation(probe))

        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True
        self._keys = np.zeros(slots, np.uint64)
        self._starts = np.zeros(slots, np.uint32)
        self._counts = np.zeros(slots, np.uint32)
        self._pool = np.empty(room, np.min_scalar_type(len(self._ends_word) - 1))
        self._room, self._used = room, 0

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def unload(self) -> None:
        """Release the tokenizer until it is needed again, keeping the word cache."""
        vars(self).pop("_tokenizer", None)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's bounds. Nulls are treated as empty."""
        if self.drops_white_space:
            words = TokenizedTexts.of(texts, KEEP_CASE)
            return self._encode_by_word(
                _split_trailing_punctuation(words) if self.parts_marks else words
            )
        encode = self._tokenizer.encode
        id_lists = [
            encode(text or "", add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain(*id_lists), TOKEN), counts_to_bounds(
            [len(ids) for ids in id_lists]
        )

    def _agrees_on(self, words: TokenizedTexts) -> bool:
        """Check whether encoding a text word by word gives the same ids as encoding it whole."""
        expected_ids = self._tokenizer.encode(
            words.raw.decode(), add_special_tokens=False
        ).ids
        return (
            expected_ids
            == self._encode_apart(_decode_words(words, slice(None)))[0].tolist()
        )

    def _encode_by_word(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        if self._used >= self._room:
            self._keys[:], self._used = 0, 0
        slots = (words.hashes & np.uint64(len(self._keys) - 1)).view(np.int64)
        starts = self._starts[slots].astype(np.int64)
        counts = self._counts[slots].astype(np.int64)

        misses = np.flatnonzero(self._keys[slots] != words.hashes)
        _, first_indices, inverse = np.unique(
            words.hashes[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[first_indices]
        new_starts, new_counts = self._learn(_decode_words(words, unique_misses))
        starts[misses], counts[misses] = new_starts[inverse], new_counts[inverse]

        # If several new words collide on a slot, cache only one of them.
        to_cache = unique_misses[np.unique(slots[unique_misses], return_index=True)[1]]
        self._keys[slots[to_cache]] = words.hashes[to_cache]
        self._starts[slots[to_cache]], self._counts[slots[to_cache]] = (
            starts[to_cache],
            counts[to_cache],
        )
        return (
            self._pool[ranges(starts, counts)].astype(TOKEN),
            counts_to_bounds(counts)[words.bounds],
        )

    def _learn(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words into the pool and return each word's start offset and token count."""
        use_fast_path = (
            np.fromiter(map(str.isalpha, words), bool) & self._ends_word.any()
        )
        fast_indices = np.flatnonzero(use_fast_path)
        slow_indices = np.flatnonzero(~use_fast_path)
        ids, (starts, counts) = [np.zeros(0, TOKEN)], np.zeros(
            (2, len(words)), np.int64
        )
        for indices, encode in (
            (fast_indices, self._encode_letters),
            (slow_indices, self._encode_apart),
        ):
            for offset in range(0, len(indices), WORDS_PER_CALL):
                batch = indices[offset : offset + WORDS_PER_CALL]
                batch_ids, counts[batch] = encode([words[i] for i in batch.tolist()])
                ids.append(batch_ids)
        order = np.concatenate([fast_indices, slow_indices])
        starts[order] = (
            self._store(np.concatenate(ids)) + counts_to_bounds(counts[order])[:-1]
        )
        return starts, counts

    def _store(self, ids: np.ndarray) -> int:
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._pool):
            self._pool = np.concatenate(
                [self._pool[:start], ids.astype(self._pool.dtype)]
            )
        else:
            self._pool[start : self._used] = ids
        return start

    def _encode_apart(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode each word independently and return the ids and per-word token counts."""
        encoded = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        word_ids = np.array(encoded.word_ids, np.int64)
        return np.array(encoded.ids, TOKEN), np.bincount(word_ids, minlength=len(words))

    def _encode_letters(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode alphabetic words as a single text, which is twice as fast as ``_encode_apart``.

        Every word has at least one end-of-word token, so those tokens give the word boundaries.
        Falls back to ``_encode_apart`` if any word has more than one.
        """
        [encoded] = self._tokenizer.encode_batch_fast(
            [" ".join(words)], add_special_tokens=False
        )
        ids = np.array(encoded.ids, TOKEN)
        ends = np.flatnonzero(self._ends_word[ids])
        if len(ends) != len(words):
            return self._encode_apart(words)
        return ids, np.diff(ends, prepend=-1)


def _decode_words(words: TokenizedTexts, indices: np.ndarray | slice) -> list[str]:
    spans = zip(
        words.starts[indices].tolist(), words.ends[indices].tolist(), strict=True
    )
    return [words.raw[start:end].decode(errors="replace") for start, end in spans]


def _split_trailing_punctuation(words: TokenizedTexts) -> TokenizedTexts:
    """Split a trailing punctuation mark into its own word if it follows an ASCII letter."""
    raw = np.frombuffer(words.raw, np.uint8)
    last_offsets = words.ends - 1
    punctuated = np.flatnonzero(
        _IS_PUNCTUATION[raw[last_offsets]] & _IS_LETTER[raw[last_offsets - 1]]
    )
    starts = np.insert(words.starts, punctuated + 1, last_offsets[punctuated])
    ends = np.insert(words.ends, punctuated, last_offsets[punctuated])
    return replace(
        words, starts=starts, ends=ends, bounds=np.searchsorted(starts, words.origins)
    )


@contextmanager
def encoder_for(definition: str) -> Iterator[CachingEncoder]:
    """Yield the per-process encoder for a tokenizer's JSON, so later tasks reuse its word cache.

    Workers outlive their tasks, so the tokenizer is unloaded on exit and only the cache is kept.
    """
    encoder = _get_cached_encoder(definition)
    try:
        yield encoder
    finally:
        encoder.unload()


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str) -> CachingEncoder:
    return CachingEncoder(definition)
