"""Tests for the shingle Jaccard similarity join against brute-force pairwise comparison."""

import random
from fractions import Fraction

import numpy as np
import pytest

from pagetide.llm import linking
from pagetide.llm.count_tree import CountTree
from pagetide.llm.definitions import NEAR_DUPLICATE_COMPONENTS_SQL
from pagetide.llm.jaccard import drop_near_duplicates, jaccard_components, jaccard_pairs
from pagetide.llm.plans import near_duplicate_components
from pagetide.llm.words import mix64
from tests.llm.support import (
    assert_colliding_columns_preserved,
    documents,
    replace_words,
    component_roots,
    edge_case_rows,
    generate_text,
    run_sql,
    build_shingles,
    similar_pairs,
    with_colliding_columns,
)
from tests.support import to_multiset


@pytest.fixture(scope="module")
def texts():
    """Return borderline near-duplicates, a long chain of them, a shared passage and short texts."""
    base = generate_text(1, 120)
    chain = generate_text(2, 500).split()
    passage = generate_text(3, 40)
    corpus = [replace_words(base, seed, seed % 5) for seed in range(90)]
    corpus += [" ".join(chain[start : start + 74]) for start in range(0, 400, 10)]
    corpus += [
        f"{passage} {generate_text(seed, seed % 30)}" for seed in range(100, 160)
    ]
    corpus += [
        replace_words(generate_text(seed // 2, 70), seed, 1) for seed in range(400, 460)
    ]
    corpus += [
        "a b",
        "A\tb\n",
        "a b c",
        "É b",
        "é b",
        "x " * 9,
        "x " * 5,
        "x " * 4,
        "",
        None,
    ]
    random.Random(0).shuffle(corpus)
    return corpus


def components_by_brute_force(texts, threshold=0.75, width=5):
    sets = {doc_id: build_shingles(text, width) for doc_id, text in enumerate(texts)}
    roots = component_roots(sets, similar_pairs(sets, threshold))
    return to_multiset((doc_id, len(sets[doc_id]), roots[doc_id]) for doc_id in sets)


def test_components_match_brute_force(spark, texts):
    assert to_multiset(
        jaccard_components(documents(spark, texts))
    ) == components_by_brute_force(texts)


def test_components_match_brute_force_with_small_cells_and_shuffle_joins(
    spark, texts, monkeypatch
):
    monkeypatch.setattr(linking, "CELL_SETS", 2)
    monkeypatch.setattr("pagetide.llm.documents.BROADCAST_BYTES", 0)
    monkeypatch.setattr("pagetide.operators.joins.BROADCAST_BYTES", 0)
    actual = jaccard_components(documents(spark, texts), threshold=0.8, shingle_words=3)
    assert to_multiset(actual) == components_by_brute_force(texts, 0.8, 3)


def test_returns_all_similar_pairs_of_representatives(spark, texts):
    pairs, members = jaccard_pairs(documents(spark, texts))
    sets = [build_shingles(text) for text in texts]
    representatives = {
        i: sets.index(shingles) if shingles else i for i, shingles in enumerate(sets)
    }
    expected = similar_pairs(
        {doc_id: sets[doc_id] for doc_id in representatives.values()}
    )
    assert dict(members.collect()) == representatives
    assert to_multiset(pairs) == to_multiset(
        (*pair, jaccard) for pair, jaccard in expected.items()
    )
    assert 0.75 in expected.values()


def test_sample_corpus_components_match_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, NEAR_DUPLICATE_COMPONENTS_SQL)
    assert to_multiset(near_duplicate_components(spark, sample_dir)) == to_multiset(
        expected
    )


def test_assigns_expected_components_to_edge_case_rows(spark):
    duplicates = [
        (1, generate_text(904, 60)),
        (2, generate_text(901, 60)),
        (3, replace_words(generate_text(905, 200_000), 0, 99)),
    ]
    actual = jaccard_components(
        with_colliding_columns(documents(spark, edge_case_rows() + duplicates))
    )
    assert to_multiset(actual) == to_multiset(
        [
            *[(None, 56, None), (None, 0, None), (2, 56, 2)],
            *[
                (900, 0, 900),
                (901, 0, 901),
                (902, 0, 902),
                (903, 56, 903),
                (903, 56, 903),
            ],
            *[
                (904, 56, 1),
                (904, 56, 1),
                (1, 56, 1),
                (905, 199_996, 3),
                (3, 199_996, 3),
            ],
            *[(-(2**63), 1, -(2**63)), (2**63 - 1, 1, 2**63 - 1), (906, 1, 906)],
        ]
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        *edge_case_rows(),
        (1, generate_text(1, 90)),
        (2, replace_words(generate_text(1, 90), 0, 1)),
        (3, generate_text(1, 90)),
    ]
    deduplicated = drop_near_duplicates(
        with_colliding_columns(documents(spark, rows))
    ).collect()
    expected_ids = [None, None, 1, *range(900, 907), -(2**63), 2**63 - 1]
    assert to_multiset((row.doc_id,) for row in deduplicated) == to_multiset(
        (doc_id,) for doc_id in expected_ids
    )
    assert_colliding_columns_preserved(deduplicated)


def test_empty_input_returns_no_components(spark):
    assert jaccard_components(documents(spark, [])).collect() == []


def test_count_tree_finds_all_similar_pairs_with_few_false_positives():
    rng = np.random.default_rng(0)
    starts = rng.integers(0, 6000, 600)
    sizes = rng.integers(1, 400, 600)
    sets = [
        np.sort(mix64(np.arange(a, a + n, dtype=np.uint64)))
        for a, n in zip(starts, sizes)
    ]
    tree = CountTree(sets)
    mask = np.ones(len(sets), bool)
    candidates = {
        (a, b)
        for a, query in enumerate(sets)
        for b in tree.search(query, Fraction(3, 4), mask)
    }
    true_pairs = similar_pairs(
        {n: set(range(a, a + sizes[n])) for n, a in enumerate(starts)}
    )
    assert true_pairs and set(true_pairs) <= candidates
    assert len(candidates) < 2 * (len(sets) + 2 * len(true_pairs))


def test_near_duplicate_group_is_linked_by_spanning_tree():
    sets = [
        np.sort(mix64(np.array([*range(50), 100 + n], np.uint64))) for n in range(200)
    ]
    cell = linking._CellIndex(list(enumerate(sets)), Fraction(3, 4), every_link=False)
    assert len(list(cell.link_members())) == 199


@pytest.mark.parametrize("threshold", [0, 1.5])
def test_rejects_out_of_range_threshold(spark, threshold):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_components(documents(spark, []), threshold)
