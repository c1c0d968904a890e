"""Test word hashing and shared hash counts against a pure Python reference."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pagetide.llm import tallies
from pagetide.llm.tasks import iter_slice_bounds, iter_sorted_groups
from pagetide.llm.words import TokenizedTexts, mix64
from tests.llm.support import build_shingles, tokenize

TEXT_FRAGMENTS = [
    "a",
    "A",
    "é",
    "É",
    " ",
    " ",
    "\n",
    "\t",
    "\x00",
    "\u00a0",
    "b" * 7,
    "c" * 31,
]
TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)
TEXTS = st.lists(st.none() | TEXT, min_size=1)


@settings(deadline=None, derandomize=True, database=None)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    tokenized = TokenizedTexts.of(pa.array(["left out", *texts], pa.string())[1:])
    words = [word for text in texts for word in tokenize(text)]
    assert tokenized.counts.tolist() == [len(tokenize(text)) for text in texts]
    assert (
        len(set(zip(words, tokenized.hashes)))
        == len(set(words))
        == len(set(tokenized.hashes))
    )


@settings(deadline=None, derandomize=True, database=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    hashes, bounds = TokenizedTexts.of(pa.array(texts, pa.string())).shingle_sets(width)
    hashed_sets = [hashes[start:end].tolist() for start, end in pairwise(bounds)]
    reference_sets = [build_shingles(text, width) for text in texts]
    assert all(shingles == sorted(set(shingles)) for shingles in hashed_sets)
    expected_sizes = [len(a & b) for a in reference_sets for b in reference_sets]
    assert [
        len(set(a) & set(b)) for a in hashed_sets for b in hashed_sets
    ] == expected_sizes


def test_slices_cover_all_texts_without_splitting_any():
    texts = pa.array(["aaaa", None, "bb", "c" * 30, "", "d"])
    assert list(iter_slice_bounds(texts, 5)) == [(0, 3), (3, 4), (4, 6)]
    assert list(iter_slice_bounds(texts[:0])) == []


def test_groups_can_span_batches():
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 1, 2], [2], [2, 3])]
    sizes = {
        key: sum(map(len, slices)) for key, slices in iter_sorted_groups(batches, "key")
    }
    assert sizes == {1: 2, 2: 3, 3: 1}


def test_aggregates_shared_token_counts_and_positions_across_tasks(spark):
    rng = random.Random(1)
    entries = {(0, owner, 63) for owner in range(100)}
    entries |= {(rng.randrange(20_000), rng.randrange(300), 1) for _ in range(9_000)}
    # The first task sees token -1 repeated for one owner; only the last task sees a second owner.
    entries = [(-1, 0, 2), (-1, 0, 3), (-1, 0, 3), *entries, (-1, 1, 4)]
    tokens_df = spark.createDataFrame(entries, "token long, owner long, place long")

    def extract_tokens(batches):
        for tokens, owners, positions in (
            map(np.asarray, batch.columns) for batch in batches
        ):
            yield mix64(tokens.view(np.uint64)), owners, positions

    owner_counts = Counter(token for token, _ in {entry[:2] for entry in entries})
    expected = defaultdict(list)
    for token, owner, position in set(entries):
        if owner_counts[token] > 1:
            expected[owner].append(1 << position)
    rows = tallies.count_shared_tokens(
        tokens_df, extract_tokens, len(entries)
    ).collect()
    assert {row.owner: (row.shared, row.places % 2**64) for row in rows} == {
        owner: (len(bits), sum(set(bits))) for owner, bits in expected.items()
    }
