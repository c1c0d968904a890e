"""Approximate nearest neighbour search by inner product, using shifted space-filling curves.

Each of several Hilbert curves orders all vectors and is partitioned into equal-sized ranges. A
query probes a window of ranges around its own position on each curve. The candidates are merged and
reranked by the exact inner product.

The required window width depends on the data, so it is calibrated: a sample of queries is answered
by brute force, and the smallest width that meets the target recall on that sample is used.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_set,
    dense_rank,
    desc,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from pagetide.llm.hilbert import AXES, BITS_PER_AXIS, HilbertCurves
from pagetide.llm.sampling import bounded_sample
from pagetide.llm.tasks import map_batches, iter_sorted_groups
from pagetide.llm.words import ranges
from pagetide.operators.joins import lookup_join
from pagetide.operators.ranking import top_per_group
from pagetide.session import checkpoint_with_metrics, shuffle_partitions

SCORES_PER_MATMUL = 2**22
_TIEBREAK_BITS = 63 - AXES * BITS_PER_AXIS


@dataclass(frozen=True)
class CurveSearchConfig:
    """Search settings. The sample sizes bound all data collected to the driver."""

    curves: int = 4
    recall: float = 0.96
    # Target vectors per range, and minimum ranges per curve if there are enough vectors.
    range_rows: int = 4096
    min_ranges: int = 32
    # Approximate limit on the bytes of vectors held by a task. Does not affect results.
    tile_bytes: int = 2**26
    # Sample sizes for scaling the grids, choosing range boundaries and calibrating the windows.
    sampled_vectors: int = 2048
    sampled_keys: int = 2**20
    sampled_queries: int = 256
    seed: int = 0


@dataclass(frozen=True)
class _CurveIndex:
    """The Hilbert curves and the range boundary keys of each."""

    curves: HilbertCurves
    dimensions: int
    borders: np.ndarray | None = None

    def keys(self, batch: pa.RecordBatch, is_query: bool = False) -> np.ndarray:
        """Return curve keys with a hash tiebreaker, so that a dense grid cell can be split too."""
        curve_keys = self.curves.keys(
            _to_matrix(batch["embedding"], self.dimensions), is_query
        )
        return (
            curve_keys << _TIEBREAK_BITS
            | (batch["hash"].to_numpy() & (2**_TIEBREAK_BITS - 1))[:, None]
        )

    def ranges_of(self, batch: pa.RecordBatch, is_query: bool = False) -> np.ndarray:
        pairs = zip(self.borders, self.keys(batch, is_query).T, strict=True)
        return np.column_stack(
            [np.searchsorted(bounds, keys, side="right") for bounds, keys in pairs]
        )


@dataclass(frozen=True)
class _Tiling:
    """A grouping of each curve's ranges into tiles that fit in one task.

    A tile covers ``span`` consecutive ranges, or one of the ``slices`` of an oversized range.
    """

    ranges: int
    span: int
    slices: int

    @classmethod
    def fit(
        cls, index: _CurveIndex, num_rows: int, tile_bytes: int, num_tasks: int
    ) -> _Tiling:
        """Make tiles as large as memory allows while leaving one for each of ``num_tasks`` tasks."""
        num_curves = len(index.borders)
        num_ranges = index.borders.shape[1] + 1
        max_rows = max(1, tile_bytes // (8 * index.dimensions))
        span = max(
            1,
            min(
                max_rows * num_ranges // num_rows, num_curves * num_ranges // num_tasks
            ),
        )
        return cls(num_ranges, span, slices=-(-num_rows // (max_rows * num_ranges)))

    def first_tile(self, range_ids: np.ndarray) -> np.ndarray:
        """Map range ids (one column per curve) to their tile, or to the first slice if split."""
        curve_offsets = np.arange(range_ids.shape[1]) * -(-self.ranges // self.span)
        return (
            curve_offsets + range_ids.clip(0, self.ranges - 1) // self.span
        ) * self.slices


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    search: CurveSearchConfig = CurveSearchConfig(),
) -> DataFrame:
    """Return ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` for each query's top ``k``.

    Both tables have ``vec_id`` and ``embedding``. The score is the inner product in double
    precision, and ties go to the lower id. A query's own id is excluded from its results.

    A row is ignored if its id is null, or its vector is null, zero or has a null or non-finite
    component. Short vectors are zero-padded. Duplicate rows count once, and an id with several
    vectors is ranked by the highest score found.
    """
    points, point_metrics = checkpoint_with_metrics(
        _deduplicate_vectors(_filter_valid_vectors(vectors), k + 1),
        dimensions=F.max(F.size("embedding")),
        squared_radius=F.max(_squared_norm()),
    )
    valid_queries = _filter_valid_vectors(queries)
    distinct_queries, query_metrics = checkpoint_with_metrics(
        valid_queries.drop("vec_id").distinct()
    )
    if not point_metrics["count"] or not query_metrics["count"]:
        schema = "query_id long, rank int, vec_id long, score double"
        return vectors.sparkSession.createDataFrame([], schema)

    index = vectors.sparkSession.sparkContext.broadcast(
        _fit_index(points, point_metrics, k + 1, search)
    )
    query_sample = bounded_sample(
        distinct_queries, col("hash"), search.sampled_queries, query_metrics["count"]
    )
    reach = _least_reach(points, query_sample, index, k + 1, search.recall)
    num_tasks = shuffle_partitions(vectors.sparkSession)
    tiling = _Tiling.fit(
        index.value, point_metrics["count"], search.tile_bytes, num_tasks
    )
    matches = _top_k_per_query(
        _search_windows(points, distinct_queries, index, reach, tiling, k + 1), k + 1
    )

    match_lists = matches.groupBy("hash").agg(
        collect_set(struct("ids", "score")).alias("found")
    )
    candidates = (
        lookup_join(
            valid_queries.select(col("vec_id").alias("query_id"), "hash"),
            match_lists,
            ["hash"],
        )
        .select("query_id", inline("found"))
        .select("query_id", explode("ids").alias("vec_id"), "score")
        .filter("vec_id != query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    ranked = top_per_group(candidates, ["query_id"], [desc("score"), "vec_id"], k)
    return ranked.select("query_id", col("place").alias("rank"), "vec_id", "score")


def _squared_norm():
    return aggregate("embedding", lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows with an id and a finite, nonzero norm, which rules out null or non-finite values."""
    is_valid = isnotnull("vec_id") & _squared_norm().between(
        5e-324, np.finfo(float).max
    )
    return vectors.filter(is_valid).select(
        col("vec_id").cast("long"), "embedding", xxhash64("embedding").alias("hash")
    )


def _deduplicate_vectors(vectors: DataFrame, most: int) -> DataFrame:
    """Deduplicate vectors, keeping the ``most`` lowest ``ids`` of each; no other can win a tie."""
    id_window = Window.partitionBy("hash").orderBy("vec_id")
    return (
        vectors.withColumn("place", dense_rank().over(id_window))
        .filter(col("place") <= most)
        .groupBy("hash", "embedding")
        .agg(sort_array(collect_set("vec_id")).alias("ids"))
    )


def _fit_index(
    points: DataFrame, found: dict, min_rows: int, search: CurveSearchConfig
) -> _CurveIndex:
    """Fit the curves and partition them into ranges of at least ``min_rows`` vectors."""

    def sample_points(size: int) -> DataFrame:
        return bounded_sample(points, xxhash64("hash"), size, found["count"])

    vector_sample = (
        sample_points(search.sampled_vectors).toArrow()["embedding"].combine_chunks()
    )
    radius = found["squared_radius"] ** 0.5
    dimensions = found["dimensions"]
    curves = HilbertCurves.fit(
        _to_matrix(vector_sample, dimensions), radius, search.curves, search.seed
    )

    def compute_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            yield {"keys": list(_CurveIndex(curves, dimensions).keys(batch))}

    key_sample = map_batches(
        sample_points(search.sampled_keys), compute_keys, "keys array<long>"
    ).toArrow()
    keys = (
        key_sample["keys"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, search.curves)
    )
    target_ranges = max(search.min_ranges, -(-found["count"] // search.range_rows))
    num_ranges = max(1, min(target_ranges, len(keys) // max(min_rows, 32)))
    return _CurveIndex(
        curves,
        dimensions,
        np.sort(keys.T)[:, np.arange(1, num_ranges) * len(keys) // num_ranges],
    )


def _least_reach(
    points: DataFrame, trial: DataFrame, index: Broadcast, k: int, recall: float
) -> int:
    """Return the smallest window radius, in ranges, that meets ``recall`` on the ``trial`` queries."""
    query_batch = trial.toArrow().combine_chunks().to_batches()[0]
    queries_bc = points.sparkSession.sparkContext.broadcast(query_batch)

    def search_brute_force(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            query_ranges = index.value.ranges_of(queries_bc.value, True)
            point_ranges = index.value.ranges_of(batch)
            for query_idx, point_idx, match in _Scorer(
                batch, index.value.dimensions
            ).best(queries_bc.value, k):
                yield match | {
                    "distance": np.abs(
                        query_ranges[query_idx] - point_ranges[point_idx]
                    ).min(axis=1)
                }

    schema = "hash long, ids array<long>, score double, distance long"
    ground_truth = (
        _top_k_per_query(map_batches(points, search_brute_force, schema), k)
        .select("distance")
        .toArrow()
    )
    return int(
        np.quantile(ground_truth["distance"].to_numpy(), recall, method="higher")
    )


def _search_windows(
    points: DataFrame,
    queries: DataFrame,
    index: Broadcast,
    reach: int,
    tiling: _Tiling,
    k: int,
) -> DataFrame:
    """Return each query's top ``k`` points in every tile that its windows overlap.

    A tile's points are held in memory and its queries are streamed. A query is shuffled to a tile
    once, however many of the tile's ranges are in its window, and is scored against only those.
    """

    def assign_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            is_query = "ids" not in batch.schema.names
            range_ids = index.value.ranges_of(batch, is_query)
            if is_query:
                first_tiles = tiling.first_tile(range_ids - reach)
                last_tiles = tiling.first_tile(range_ids + reach) + tiling.slices - 1
            else:
                slice_ids = (batch["hash"].to_numpy() >> _TIEBREAK_BITS) % tiling.slices
                first_tiles = last_tiles = (
                    tiling.first_tile(range_ids) + slice_ids[:, None]
                )
            rows = batch.take(np.repeat(np.arange(len(batch)), range_ids.shape[1]))
            yield {
                "first": first_tiles.ravel(),
                "last": last_tiles.ravel(),
                "home": range_ids.ravel(),
                "hash": rows["hash"],
                "embedding": rows["embedding"],
                "ids": pa.nulls(len(rows)) if is_query else rows["ids"],
            }

    def score_tile(rows: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        sides = iter_sorted_groups(rows, "is_query")
        has_only_queries, point_batches = next(sides)
        if has_only_queries:
            return
        tile_points = pa.concat_batches(list(point_batches))
        scorer = _Scorer(tile_points, index.value.dimensions)
        point_ranges = tile_points["home"].to_numpy()
        for range_id, query_batches in iter_sorted_groups(
            (batch for _, side in sides for batch in side), "home"
        ):
            start, end = np.searchsorted(
                point_ranges, [range_id - reach, range_id + reach + 1]
            )
            for query_batch in query_batches if start < end else ():
                yield from (
                    match for _, _, match in scorer.best(query_batch, k, start, end)
                )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for _, rows in iter_sorted_groups(batches, "tile"):
            yield from score_tile(rows)

    def with_tile_bounds(df: DataFrame) -> DataFrame:
        vector_type = df.schema["embedding"].dataType.simpleString()
        schema = f"first long, last long, home long, hash long, embedding {vector_type}, ids array<long>"
        return map_batches(df, assign_tiles, schema)

    tiles = (
        with_tile_bounds(points)
        .union(with_tile_bounds(queries))
        .withColumns(
            {"tile": explode(sequence("first", "last")), "is_query": isnull("ids")}
        )
        .drop("first", "last")
        .repartitionByRange(shuffle_partitions(points.sparkSession), "tile")
        .sortWithinPartitions("tile", "is_query", "home")
    )
    return map_batches(
        tiles, score_partition, "hash long, ids array<long>, score double"
    )


def _top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    """Keep each query's top ``k`` points. Spark also applies this limit before the shuffle."""
    score_window = Window.partitionBy("hash").orderBy(desc("score"), col("ids")[0])
    return matches.withColumn("place", dense_rank().over(score_window)).filter(
        col("place") <= k
    )


def _to_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """Return vectors as rows of doubles, zero-padded or truncated to ``dimensions``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    padded = np.zeros((len(vectors), max(dimensions, lengths.max())))
    padded.put(
        ranges(np.arange(len(vectors)) * padded.shape[1], lengths), vectors.flatten()
    )
    return padded[:, :dimensions]


class _Scorer:
    """Scores queries against a batch of points by exact inner product."""

    def __init__(self, points: pa.RecordBatch, dimensions: int) -> None:
        self._ids = points["ids"]
        self._lowest_ids = pc.list_element(self._ids, 0).to_numpy()
        self._columns = _to_matrix(points["embedding"], dimensions).T.copy()
        self._radius = np.linalg.norm(self._columns, axis=0).max()

    def best(
        self, queries: pa.RecordBatch, k: int, first: int = 0, end: int | None = None
    ) -> Iterator[tuple]:
        """Yield (query indices, point indices, matches) for each query's top ``k`` in ``first:end``.

        A matrix product selects the candidates. Its rounding depends on the matrix shapes, so their
        scores are then recomputed in component order, which gives the same result in any tile.
        """
        window = self._columns[:, first:end]
        dimensions, num_points = window.shape
        batch_size = max(1, SCORES_PER_MATMUL // num_points)
        for start in range(0, len(queries), batch_size):
            query_matrix = _to_matrix(
                queries["embedding"][start : start + batch_size], dimensions
            )
            approx_scores = query_matrix @ window
            tolerance = 1e-12 * self._radius * np.linalg.norm(query_matrix, axis=1)
            cutoffs = (
                np.partition(approx_scores, -min(k, num_points), axis=1)[
                    :, -min(k, num_points)
                ]
                - tolerance
            )
            query_idx, point_idx = np.nonzero(approx_scores >= cutoffs[:, None])
            point_idx = first + point_idx
            scores = np.zeros(len(query_idx))
            for query_values, point_values in zip(
                query_matrix.T, self._columns, strict=True
            ):
                scores += query_values[query_idx] * point_values[point_idx]
            order = np.lexsort((self._lowest_ids[point_idx], -scores, query_idx))
            top_k_idx = order[
                np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
            ]
            query_idx = start + query_idx[top_k_idx]
            point_idx = point_idx[top_k_idx]
            hashes = queries["hash"].take(query_idx)
            ids = self._ids.take(point_idx)
            yield query_idx, point_idx, {
                "hash": hashes,
                "ids": ids,
                "score": scores[top_k_idx],
            }
