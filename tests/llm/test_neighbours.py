"""Tests for Hilbert curve nearest-neighbour search, measuring recall against brute force."""

from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from pagetide.llm import neighbours
from pagetide.llm.hilbert import hilbert_index
from pagetide.llm.neighbours import CurveSearchConfig, find_nearest_neighbours
from pagetide.llm.plans import embedding_neighbours
from tests.llm.support import run_sql, with_colliding_columns
from tests.support import to_multiset


def make_vectors_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>").coalesce(
        3
    )


def search_every_twentieth(spark, vectors, **settings):
    df = make_vectors_df(spark, list(enumerate(vectors.tolist())))
    return find_nearest_neighbours(
        df, df.filter("vec_id % 20 = 0"), search=CurveSearchConfig(**settings)
    )


def validate_and_compute_recall(result, vectors):
    """Validate the ranks, scores and ordering of each query's results, and return recall@20."""
    vectors = vectors.astype(np.float32).astype(float)
    rows_by_query = defaultdict(list)
    hits = []
    for row in sorted(result.collect()):
        rows_by_query[row.query_id].append(row)
    assert list(rows_by_query) == list(range(0, len(vectors), 20))
    for query_id, rows in rows_by_query.items():
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ]
        assert [row.rank for row in rows] == list(range(1, 21))
        assert [row.score for row in rows] == [scores[row.vec_id] for row in rows]
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        hits += [row.vec_id in ranked_ids[:20] for row in rows]
    return np.mean(hits)


@pytest.mark.parametrize(("axes", "bits"), [(1, 3), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    indices = hilbert_index(cells, bits)
    assert sorted(indices) == list(range(len(cells)))
    assert (abs(np.diff(cells[indices.argsort()], axis=0)).sum(axis=1) == 1).all()


def test_recall_on_sample_embeddings(spark, large_dir):
    rows = run_sql(large_dir, "SELECT embedding FROM embeddings ORDER BY vec_id")
    assert (
        validate_and_compute_recall(
            embedding_neighbours(spark, large_dir), np.array(rows)[:, 0]
        )
        >= 0.9
    )


def test_clustered_vectors_need_only_narrow_windows(spark, monkeypatch):
    rng = np.random.default_rng(0)
    search_radii = []
    find_min_radius = neighbours._least_reach
    vectors = rng.normal(size=(150, 32))[rng.integers(150, size=6000)]
    vectors += 0.1 * rng.normal(size=vectors.shape)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)

    def spy(*args):
        search_radii.append(find_min_radius(*args))
        return search_radii[-1]

    monkeypatch.setattr(neighbours, "_least_reach", spy)
    assert (
        validate_and_compute_recall(
            search_every_twentieth(spark, vectors, range_rows=64), vectors
        )
        >= 0.9
    )
    assert search_radii[0] <= 2


def test_recall_with_varying_norms_duplicates_and_split_ranges(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(4000, 16)) * rng.lognormal(sigma=0.4, size=(4000, 1))
    vectors[::3] = 2 * vectors[0]
    result = search_every_twentieth(
        spark, vectors, range_rows=50, sampled_keys=600, tile_bytes=6400
    )
    assert validate_and_compute_recall(result, vectors) >= 0.9


def test_tile_size_does_not_affect_results(spark):
    vectors = np.random.default_rng(2).normal(size=(2000, 16))
    split_ranges, few_ranges, many_ranges = (
        to_multiset(
            search_every_twentieth(spark, vectors, tile_bytes=tile_rows * 16 * 8)
        )
        for tile_rows in (25, 200, 10**6)
    )
    assert split_ranges == few_ranges == many_ranges


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [nan, 1.0], [inf, 1.0]]
    rows = [
        (3, [1.0, 1.0]),
        (2, [1.0, -1.0]),
        (2, [1.0, -1.0]),
        (1, [1.0]),
        (None, [9.0, 9.0]),
    ]
    rows += [(4, [-2.0, 0.0]), (4, [-3.0, 0.0]), *enumerate(invalid_vectors, 10)]
    vectors = with_colliding_columns(make_vectors_df(spark, rows))
    assert to_multiset(
        find_nearest_neighbours(vectors, vectors.filter("vec_id NOT IN (3, 4)"))
    ) == to_multiset(
        [
            *[(1, 1, 2, 1.0), (1, 2, 3, 1.0), (1, 3, 4, -2.0)],
            *[(2, 1, 1, 1.0), (2, 2, 3, 0.0), (2, 3, 4, -2.0)],
        ]
    )


def test_empty_input_returns_no_neighbours(spark):
    single_df = make_vectors_df(spark, [(1, [1.0])])
    empty_df = make_vectors_df(spark, [])
    for vectors, queries in [
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ]:
        result = find_nearest_neighbours(vectors, queries)
        assert (result.columns, result.collect()) == (
            ["query_id", "rank", "vec_id", "score"],
            [],
        )
