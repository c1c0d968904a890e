"""Test encoding against the reference tokenizer, and sequence packing with exact round trips."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pagetide.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack_documents,
    assign_chunks_to_sequences,
)
from pagetide.llm.plans import TOKENIZER_NAME, packing_manifest
from pagetide.llm.slack import (
    solve_bounded_subset_sum,
    find_minimum_slack_patterns,
    plan_packing_with_splits,
)
from pagetide.llm.tokens import TOKEN, CachingEncoder
from tests.llm.support import (
    assert_colliding_columns_preserved,
    documents,
    edge_case_rows,
    generate_text,
    run_sql,
    with_colliding_columns,
)
from tests.support import to_multiset

HISTOGRAMS = st.dictionaries(st.integers(1, 40), st.integers(0, 5), max_size=5)


@pytest.fixture(scope="module")
def tokenizer_file():
    return str(Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_NAME)


@pytest.fixture(scope="module")
def ids_of(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def validate_sequence_lengths(chunks):
    """Assert that sequence IDs and chunk offsets are contiguous, and return sequence lengths."""
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    assert sorted(lengths) == list(range(len(lengths)))
    return list(lengths.values())


@pytest.mark.parametrize(
    "name, by_word", [(TOKENIZER_NAME, True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_tokenizer_with_small_cache(name, by_word):
    tokenizer_json = (Path(os.environ["TOKENIZER_DIR"]) / name).read_text(
        encoding="utf-8"
    )
    encoder = CachingEncoder(tokenizer_json, slots=16, room=200)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    fragments = [
        *"aAéΣİ1.!' \n\t\x1c\x85\u00a0\u0301\x00😀",
        "'s",
        "the ",
        "<|endoftext|>",
        "b" * 40,
    ]
    rng = random.Random(0)
    assert encoder.drops_white_space == by_word
    for _ in range(60):
        texts = [
            None,
            *("".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(5)),
        ]
        ids, bounds = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(bounds)] == expected


def test_encoder_handles_trailing_punctuation_and_word_splitting_characters(
    tokenizer_file, ids_of
):
    encoder = CachingEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    stems = [
        "",
        "a",
        "It's",
        "x'",
        "İstanbul",
        "ΟΔΟΣ",
        "ǰ",
        "क़लम",
        "中文",
        "a1",
        "<|endoftext|>",
    ]
    suffixes = ["", *".,;:!?", "..", "?!", ".a", ".\u0301", ";\u00a0"]
    texts = [" ".join(stem + suffix for stem in stems) for suffix in suffixes]
    ids, bounds = encoder.encode(pa.array(texts))
    assert encoder.parts_marks
    assert [[*ids[start:end].tolist(), 1] for start, end in pairwise(bounds)] == list(
        map(ids_of, texts)
    )


def test_encoder_handles_cached_and_new_words_after_unload(tokenizer_file, ids_of):
    encoder = CachingEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    for text in (generate_text(1, 50), generate_text(1, 100)):
        ids, _ = encoder.encode(pa.array([text]))
        assert ids.tobytes() == np.array(ids_of(text)[:-1], TOKEN).tobytes()
        encoder.unload()


@settings(deadline=None, derandomize=True, database=None)
@given(HISTOGRAMS, st.integers(0, 60))
def test_bounded_subset_sum_is_optimal(available, capacity):
    selected = solve_bounded_subset_sum(available, capacity)
    subsets = product(
        *(range(0, length * n + 1, length) for length, n in available.items())
    )
    assert sum(selected.elements()) == max(
        sum(subset) for subset in subsets if sum(subset) <= capacity
    )
    assert selected <= Counter(available)


def test_plan_for_billions_of_chunks_is_compact_and_assigns_each_once():
    rng = random.Random(0)
    histogram = {
        length: rng.randrange(10**10 // (100 + length)) for length in range(1, 2049)
    }
    patterns = find_minimum_slack_patterns(histogram, 2048)
    assigned = Counter()
    for counts, repeats in patterns:
        assert sum(Counter(counts).elements()) <= 2048
        assigned.update({length: count * repeats for length, count in counts.items()})
    total_tokens = sum(length * count for length, count in histogram.items())
    assert assigned == Counter(histogram)
    assert len(patterns) < 3 * 2048
    assert total_tokens / (2048 * sum(repeats for _, repeats in patterns)) > 0.999


@settings(deadline=None, derandomize=True, database=None)
@given(st.dictionaries(st.integers(1, 256), st.integers(1, 10**6), max_size=6))
def test_splits_keep_padding_within_limit(histogram):
    patterns, splits = plan_packing_with_splits(histogram, 256, 0.01)
    expected, assigned = Counter(), Counter()
    for length, count in histogram.items():
        assert sum(splits.get(length, [length])) == length
        for part in splits.get(length, [length]):
            expected[part] += count
    for pattern in patterns:
        assert pattern.filled <= 256
        assigned.update(
            {part: count * pattern.repeats for part, count in pattern.counts.items()}
        )
    assert assigned == expected
    total_tokens = sum(length * count for length, count in histogram.items())
    assert (
        sum(pattern.repeats for pattern in patterns) - 1
    ) * 256 * 0.99 <= total_tokens


def test_splits_only_lengths_that_cause_excess_padding():
    assert plan_packing_with_splits({1100: 1000, 1500: 70, 548: 70}, 2048, 0.01)[1] == {
        1100: [1024, 76]
    }
    assert plan_packing_with_splits({1100: 1000}, 2048, 0.5)[1] == {}
    assert plan_packing_with_splits({1100: 1}, 2048, 0.01)[1] == {}


def test_packs_duplicates_just_over_half_capacity_with_low_padding(
    spark, tokenizer_file, ids_of
):
    duplicate_text = " ".join(str(number % 10) for number in range(70))
    rows = [*enumerate([duplicate_text] * 600, 1000), *edge_case_rows()[:-2]]
    packed_df = pack_documents(
        with_colliding_columns(documents(spark, rows)), tokenizer_file, 128
    )
    sequences = assemble_sequences(packed_df, 128).collect()
    unpacked = to_multiset(
        (chunk.doc_id, chunk.start + position, token)
        for sequence in sequences
        for ids in [np.frombuffer(sequence.token_ids, TOKEN).tolist()]
        for chunk in sequence.pieces
        for position, token in enumerate(ids[chunk.offset :][: chunk.length])
    )
    assert unpacked == to_multiset(
        (doc_id, *entry) for doc_id, text in rows for entry in enumerate(ids_of(text))
    )
    assert unpacked.total() / (128 * (len(sequences) - 1)) >= 0.99


def test_packs_entire_sample_corpus_with_low_padding(spark, sample_dir, ids_of):
    chunks = packing_manifest(spark, sample_dir).collect()
    expected = [
        (
            doc_id,
            start,
            len(chunk_tokens),
            zlib.crc32(np.array(chunk_tokens, TOKEN).tobytes()),
            len(ids),
        )
        for doc_id, text in run_sql(sample_dir, "SELECT doc_id, text FROM documents")
        for ids in [ids_of(text)]
        for start in range(0, len(ids), 2048)
        for chunk_tokens in [ids[start : start + 2048]]
    ]
    assert to_multiset(chunk[:5] for chunk in chunks) == to_multiset(expected)
    lengths = validate_sequence_lengths(chunks)
    assert max(lengths) == 2048
    assert sum(lengths) / (2048 * len(lengths)) > 0.995


def test_edge_case_rows_round_trip_through_sequences(spark, tokenizer_file, ids_of):
    chunks_df = tokenize_and_chunk(
        with_colliding_columns(documents(spark, edge_case_rows())), tokenizer_file, 500
    )
    unpacked = []
    for sequence in assemble_sequences(
        assign_chunks_to_sequences(chunks_df, 500), 500, pad_id=70_000
    ).collect():
        ids = np.frombuffer(sequence.token_ids, TOKEN).tolist()
        assert ids[sequence.length :] == [70_000] * (500 - sequence.length)
        unpacked += [
            (chunk.doc_id, chunk.start, ids[chunk.offset :][: chunk.length])
            for chunk in sequence.pieces
        ]
    assert to_multiset(unpacked) == to_multiset(
        (doc_id, start, ids[start : start + 500])
        for doc_id, text in edge_case_rows()
        for ids in [ids_of(text)]
        for start in range(0, len(ids), 500)
    )


def test_assigns_skewed_lengths_without_overlap_and_preserves_columns(spark):
    length_expr = "CASE WHEN id % 3 = 0 THEN 1 + id % 64 ELSE 7 END AS length"
    chunks_df = spark.range(3000).selectExpr(
        "id DIV 2 AS doc_id", "0L AS start", length_expr
    )
    packed_rows = assign_chunks_to_sequences(
        with_colliding_columns(chunks_df), 64
    ).collect()
    assert to_multiset(row[:3] for row in packed_rows) == to_multiset(chunks_df)
    assert max(validate_sequence_lengths(packed_rows)) == 64
    assert_colliding_columns_preserved(packed_rows)


def test_sequence_with_power_of_two_length_is_not_padded(spark, tokenizer_file):
    packed_df = assign_chunks_to_sequences(
        tokenize_and_chunk(documents(spark, ["a b c"]), tokenizer_file)
    )
    assert len(assemble_sequences(packed_df).first().token_ids) == 4 * TOKEN.itemsize


def test_empty_input_returns_no_sequences(spark, tokenizer_file):
    packed_df = assign_chunks_to_sequences(
        tokenize_and_chunk(documents(spark, []), tokenizer_file)
    )
    assert assemble_sequences(packed_df).collect() == []
    assert pack_documents(documents(spark, []), tokenizer_file).collect() == []


def test_rejects_chunk_exceeding_capacity(spark, tokenizer_file):
    with pytest.raises(ValueError, match="between 1 and 8"):
        assign_chunks_to_sequences(
            tokenize_and_chunk(
                documents(spark, [generate_text(1, 20)]), tokenizer_file
            ),
            8,
        )
