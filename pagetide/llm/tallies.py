"""Find hashes that occur in multiple documents, at a scale of about one hash per word.

Shuffling one Spark row per hash would take several times the corpus size. Instead, each task
pre-aggregates its entries map-side, which leaves one entry per hash regardless of frequency, and
shuffles them as one serialized block per bucket, a hash range small enough for one task.

A large corpus has so many buckets that a block would hold a single entry. Its entries are therefore
shuffled in stages: first to any bucket in the right coarse range, then to their final bucket.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or

from pagetide.llm.tasks import (
    iter_array_chunks,
    repartition_by_index,
    map_batches,
    iter_sorted_groups,
)
from pagetide.session import shuffle_partitions

# Number of entries a task sorts at once, both before and after the shuffle.
CHUNK_ENTRIES = 2**20
MIN_BUCKETS = 64
# Maximum number of shuffle blocks per chunk. Two stages are then enough for 2**44 entries.
FAN_OUT = 2**12

_TOKEN_MASK = np.uint64(2**64 - 2**16)
_POSTING_DTYPE = np.dtype(
    [("token", "<u8"), ("owner", "<i8"), ("place", "u1"), ("is_shared", "?")]
)
_SHARED_COUNT_DTYPE = np.dtype([("owner", "<i8"), ("shared", "<i8"), ("places", "<i8")])
_SHUFFLE_BLOCK_SCHEMA = "bucket long, entries binary, found binary"

ExtractFn = Callable[[Iterator[pa.RecordBatch]], Iterable]


def records(dtype: np.dtype, *columns: np.ndarray) -> np.ndarray:
    """Build a structured array from column arrays."""
    result = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns, strict=True):
        result[name] = column
    return result


def find_token_runs(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values in a sorted array."""
    starts = np.flatnonzero(np.concatenate([[True], tokens[1:] != tokens[:-1]]))
    return starts, np.diff(starts, append=len(tokens))


def reduce_by_token(
    df: DataFrame,
    extract_fn: ExtractFn,
    reduce_fn: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
    entry_dtype: np.dtype,
    result_dtype: np.dtype,
    max_entries: int,
) -> DataFrame:
    """Group entries by ``token``, reduce each group, and return the results.

    ``extract_fn`` turns batches of ``df`` into ``entry_dtype`` arrays, with at most ``max_entries``
    records in total. ``reduce_fn`` takes entries sorted by token. It returns those that still need
    merging with other tasks' entries, in the same order, and its ``result_dtype`` records, whose
    fields must be integers.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    buckets_per_partition = math.ceil(
        max(MIN_BUCKETS, max_entries / CHUNK_ENTRIES) / num_partitions
    )
    num_buckets = buckets_per_partition * num_partitions
    # Number of buckets that one block's entries may span at each shuffle stage.
    spans = [1]
    while spans[0] * FAN_OUT < num_buckets:
        spans.insert(0, spans[0] * FAN_OUT)

    def sort_and_reduce(arrays: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        entries = np.concatenate(arrays)
        return reduce_fn(entries.take(np.argsort(entries["token"])))

    def reduce_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for _, bucket_batches in iter_sorted_groups(batches, "bucket"):
            buffered, result_arrays, num_buffered = [], [], 0
            for block in (
                block for batch in bucket_batches for block in batch.to_pylist()
            ):
                buffered.append(_deserialize_entries(block["entries"], entry_dtype))
                result_arrays.append(_deserialize_entries(block["found"], result_dtype))
                num_buffered += len(buffered[-1])
                if num_buffered > 2 * CHUNK_ENTRIES:
                    pending, results = sort_and_reduce(buffered)
                    buffered, num_buffered = [pending], 0
                    result_arrays.append(results)
            pending, results = sort_and_reduce(buffered)
            yield pending, np.concatenate([*result_arrays, results])

    def map_side_combine(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for chunk in iter_array_chunks(extract_fn(batches), CHUNK_ENTRIES):
            yield _build_shuffle_blocks(*sort_and_reduce(chunk), num_buckets, spans[0])

    def reduce_intermediate(
        span: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[dict]:
        for pending, results in reduce_buckets(batches):
            yield _build_shuffle_blocks(pending, results, num_buckets, span)

    def reduce_final(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for _, results in reduce_buckets(batches):
            yield {name: results[name].astype(np.int64) for name in result_dtype.names}

    blocks_df = map_batches(df, map_side_combine, _SHUFFLE_BLOCK_SCHEMA)
    for span in spans[1:]:
        # Sort by every column so that a retried task rebuilds the same blocks deterministically.
        shuffled_df = repartition_by_index(blocks_df, "bucket", "entries", "found")
        blocks_df = map_batches(
            shuffled_df, partial(reduce_intermediate, span), _SHUFFLE_BLOCK_SCHEMA
        )
    schema = ", ".join(f"{name} long" for name in result_dtype.names)
    return map_batches(repartition_by_index(blocks_df, "bucket"), reduce_final, schema)


def count_shared_tokens(
    df: DataFrame, extract_fn: ExtractFn, token_count: int
) -> DataFrame:
    """For each ``owner``, count the distinct tokens that another owner also has, as ``shared``.

    ``extract_fn`` turns batches of ``df`` into three arrays: tokens, owners, and positions from
    0 to 63. The ``places`` output column is a bitmask of the positions with a shared token.

    Tokens are compared by their high 48 bits. A token that an owner has in several tasks may be
    counted once per task, so counts are upper bounds. Owners with no shared tokens are omitted.
    """

    def extract_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for tokens, owners, positions in extract_fn(batches):
            yield records(
                _POSTING_DTYPE, tokens & _TOKEN_MASK, owners, positions, False
            )

    counts_df = reduce_by_token(
        df,
        extract_postings,
        _reduce_postings,
        _POSTING_DTYPE,
        _SHARED_COUNT_DTYPE,
        token_count,
    )
    return counts_df.groupBy("owner").agg(
        F.sum("shared").alias("shared"), bit_or("places").alias("places")
    )


def _reduce_postings(holdings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Collapse each shared token to one flagged posting and count the shared tokens per owner."""
    holdings = _deduplicate_postings(holdings)
    starts, lengths = find_token_runs(holdings["token"])
    owners = holdings["owner"]
    was_shared = holdings["is_shared"]
    has_other_owner = owners != np.repeat(owners[starts], lengths)
    is_shared = np.repeat(
        np.logical_or.reduceat(has_other_owner | was_shared, starts), lengths
    )
    newly_shared = holdings[is_shared & ~was_shared]

    holdings["is_shared"], keep_mask = is_shared, ~is_shared
    keep_mask[starts] = True
    unique_owners, inverse, counts = np.unique(
        newly_shared["owner"], return_inverse=True, return_counts=True
    )
    position_masks = np.zeros(len(unique_owners), np.int64)
    np.bitwise_or.at(
        position_masks, inverse, 1 << newly_shared["place"].astype(np.int64)
    )
    return holdings[keep_mask], records(
        _SHARED_COUNT_DTYPE, unique_owners, counts, position_masks
    )


def _deduplicate_postings(holdings: np.ndarray) -> np.ndarray:
    """Drop duplicate postings. The input must be sorted by token."""
    _, lengths = find_token_runs(holdings["token"])
    candidates = np.flatnonzero(np.repeat(lengths > 1, lengths))
    fields = [holdings[name][candidates] for name in reversed(_POSTING_DTYPE.names)]
    order = np.lexsort(fields)
    is_duplicate = np.logical_and.reduce(
        [field[order[1:]] == field[order[:-1]] for field in fields]
    )
    return np.delete(holdings, candidates[order[1:][is_duplicate]])


def _build_shuffle_blocks(
    pending: np.ndarray, found: np.ndarray, num_buckets: int, span: int
) -> dict:
    """Serialize sorted entries into one block per range of ``span`` buckets.

    The results in ``found`` are split evenly across the blocks. Each block is routed to one bucket
    in its range, chosen by a hash of all the entries.
    """
    final_buckets = (pending["token"] // np.uint64(2**64 // num_buckets + 1)).astype(
        np.int64
    )
    starts, _ = find_token_runs(final_buckets // span)
    base_buckets = final_buckets[starts] // span * span
    salt = xxhash.xxh3_64_intdigest(pending.view(np.uint8)) >> 1
    return {
        "bucket": base_buckets + salt % np.minimum(span, num_buckets - base_buckets),
        "entries": [_serialize_entries(part) for part in np.split(pending, starts[1:])],
        "found": [
            _serialize_entries(part) for part in np.array_split(found, len(starts))
        ],
    }


def _serialize_entries(entries: np.ndarray) -> bytes:
    """Serialize records in byte-transposed order (byte stream split), which compresses far better."""
    return entries.view(np.uint8).reshape(-1, entries.itemsize).T.tobytes()


def _deserialize_entries(data: bytes, dtype: np.dtype) -> np.ndarray:
    byte_planes = np.frombuffer(data, np.uint8).reshape(dtype.itemsize, -1)
    return np.frombuffer(byte_planes.T.tobytes(), dtype)
