"""Tests for greedy string tiling and benchmark contamination detection."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pagetide.llm import decontamination
from pagetide.llm.decontamination import find_benchmark_matches, drop_contaminated
from pagetide.llm.plans import benchmark_leaks
from pagetide.llm.tiling import greedy_string_tiling
from pagetide.llm.words import mix64
from tests.llm.support import (
    assert_colliding_columns_preserved,
    documents,
    edge_case_rows,
    generate_text,
    run_sql,
    with_colliding_columns,
)
from tests.support import to_multiset


def tiles_by_brute_force(item, doc, min_match):
    item, doc, tiles = list(item), list(doc), []

    def match_length(i, j):
        pairs = zip([*item[i:], None], [*doc[j:], None])
        return next(
            n for n, (left, right) in enumerate(pairs) if left is None or left != right
        )

    while True:
        starts = [
            (i, j) for i, a in enumerate(item) for j, b in enumerate(doc) if a == b
        ]
        neg_length, i, j = min(
            [(0, 0, 0), *((-match_length(i, j), i, j) for i, j in starts)]
        )
        if (size := -neg_length) < min_match:
            return sorted(tiles)
        item[i : i + size] = doc[j : j + size] = [None] * size
        tiles.append((i, j, size))


def hash_words(words):
    return mix64(np.array(words, np.uint64) + np.uint64(1))


def items(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(
    st.lists(st.integers(0, 2), max_size=50),
    st.lists(st.tuples(st.integers(0, 50), st.integers(0, 30)), max_size=5),
    st.integers(1, 5),
)
def test_tiling_matches_brute_force(item, spans, min_match):
    doc = [word for start, length in spans for word in item[start : start + length]]
    expected = tiles_by_brute_force(item, doc, min_match)
    assert (
        greedy_string_tiling(hash_words(item), hash_words(doc), min_match) == expected
    )


def test_repeated_word_produces_single_tile():
    assert greedy_string_tiling(hash_words([7] * 500), hash_words([7] * 20_000), 4) == [
        (0, 0, 500)
    ]


def test_matches_reordered_and_reformatted_items_but_not_short_quotes(spark):
    words = generate_text(1, 24).split()
    first, second, third = (" ".join(words[start : start + 8]) for start in (0, 8, 16))
    docs = [
        f"{third} and {first} or {second}",
        f"“{first.upper()}”,\n{second.replace(' ', '; ')}!",
        f"{first} so {first} so {first}",
        " ".join(words[:12]),
        " ".join(words[:11]),
        " ".join(reversed(words)),
    ]
    assert to_multiset(
        find_benchmark_matches(
            documents(spark, docs), items(spark, [generate_text(1, 24)])
        )
    ) == to_multiset(
        [
            (0, 0, 1.0, [(0, 9, 8), (8, 18, 8), (16, 0, 8)]),
            (1, 0, 2 / 3, [(0, 0, 16)]),
            (3, 0, 0.5, [(0, 0, 12)]),
        ]
    )


def test_finds_all_matches_with_templates_saturated_filter_and_shuffle_joins(
    spark, monkeypatch
):
    monkeypatch.setattr("pagetide.llm.bloom.MAX_BLOCKS", 1)
    monkeypatch.setattr(decontamination, "ITEM_WORDS_PER_ROW", 100)
    monkeypatch.setattr("pagetide.llm.documents.BROADCAST_BYTES", 0)
    monkeypatch.setattr("pagetide.operators.joins.BROADCAST_BYTES", 0)
    rng = random.Random(0)
    benchmark = [
        f"{generate_text(0, 8)} {generate_text(n, n)}".split() for n in range(1, 25)
    ]
    docs = [
        [
            word
            for item in rng.sample(benchmark, 2)
            for word in item[rng.randint(0, 9) :][:14]
        ]
        for _ in range(40)
    ]
    expected = [
        (doc_id, item_id, coverage, tiles)
        for doc_id, doc in enumerate(docs)
        for item_id, item in enumerate(benchmark)
        for tiles in [tiles_by_brute_force(item, doc, 4)]
        if (coverage := sum(tile[2] for tile in tiles) / len(item)) >= 0.5
    ]
    tables = documents(spark, map(" ".join, docs)), items(
        spark, map(" ".join, benchmark)
    )
    assert to_multiset(find_benchmark_matches(*tables)) == to_multiset(expected)


def test_sample_corpus_leaks_match_substring_search(spark, sample_dir):
    query = "SELECT doc_id, item_id FROM documents d, benchmark b WHERE contains(d.text, b.text)"
    actual = benchmark_leaks(spark, sample_dir).select("doc_id", "item_id")
    assert to_multiset(actual) == to_multiset(run_sql(sample_dir, query))


def test_edge_case_rows_are_dropped_only_if_their_text_is_contaminated(spark):
    suffix = " ".join(generate_text(905, 200_000).split()[-20:])
    benchmark = [
        (None, generate_text(901, 9)),
        (1, generate_text(903, 9)),
        (1, suffix),
        (1, suffix),
        None,
        "",
        "one",
    ]
    docs = with_colliding_columns(documents(spark, edge_case_rows()))
    clean_rows = drop_contaminated(
        docs, with_colliding_columns(items(spark, benchmark))
    ).collect()
    contaminated = {
        generate_text(901, 60),
        generate_text(903, 60),
        generate_text(905, 200_000),
    }
    assert to_multiset(row[:2] for row in clean_rows) == to_multiset(
        row for row in edge_case_rows() if row[1] not in contaminated
    )
    assert_colliding_columns_preserved(clean_rows)


@pytest.mark.parametrize(
    ("docs", "bench"), [([], [generate_text(1, 9)]), ([generate_text(1, 9)], [])]
)
def test_empty_input_returns_no_matches(spark, docs, bench):
    assert (
        find_benchmark_matches(documents(spark, docs), items(spark, bench)).collect()
        == []
    )


def test_phrase_from_long_template_produces_no_candidate_pairs(spark, monkeypatch):
    candidate_dfs = []
    find_candidates = decontamination._promising_pairs

    def spy(*args):
        candidate_dfs.append(find_candidates(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr(decontamination, "_promising_pairs", spy)
    template = generate_text(0, 19).split()
    benchmark = [" ".join([*template, generate_text(n, 21)]) for n in range(1, 31)]
    # This phrase extends into item-specific words, so it would qualify if the full template counted.
    boundary_phrase = " ".join(benchmark[0].split()[16:22])
    docs = [" ".join(template[:6]), boundary_phrase, benchmark[7]]
    matches = find_benchmark_matches(documents(spark, docs), items(spark, benchmark))
    assert to_multiset(matches.select("doc_id", "item_id")) == to_multiset([(2, 7)])
    assert [row.doc_id for row in candidate_dfs[0].collect()] == [2]
