"""Range-partition rows into shards of equal byte size using histogram sort.

Each pass counts the exact bytes below each candidate boundary (probe) across all partitions, then
refines the probes towards the target sizes (Kale and Krishnan, 1993). These passes read only keys
and sizes. The full rows are shuffled once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from pagetide.llm.documents import unique_column_name
from pagetide.llm.tasks import make_arrow_udf, create_integer_df
from pagetide.session import checkpoint_with_metrics, shuffle_partitions

TOLERANCE = 0.001
# Shards are sorted in partitions of about this size, so a few large shards still use every core.
PART_BYTES = 256 * 2**20
PART_TOLERANCE = 0.1
# These limit the size of the splitters and the histogram, which are collected to the driver.
MAX_PARTS = 2**19
PROBES_PER_PASS = 2**20
MAX_PROBES_PER_SPLITTER = 64
_ID_BITS = 20


def text_size() -> Column:
    """Return the UTF-8 byte length of ``text`` plus a newline. Null text counts as empty."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + 1


def content_key() -> Column:
    """Return a sort key that orders documents pseudorandomly but keeps identical texts adjacent.

    The low bits come from ``doc_id``, so a group of duplicates can be split to balance shards.
    """
    text_bits = shiftleft(xxhash64("text"), _ID_BITS)
    return text_bits + shiftrightunsigned(xxhash64("doc_id"), 64 - _ID_BITS)


@dataclass(frozen=True)
class Splitters:
    """The lower-bound key of each partition after the first, and the row count below each key."""

    keys: np.ndarray
    rows_below: np.ndarray


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: Column | None = None,
    size: Column | None = None,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its consecutive index within the shard in key order.

    Both are zero-based. ``key`` is a 64-bit integer and ``size`` a positive integer, defaulting to
    ``content_key`` and ``text_size``. Null keys sort first, and null sizes count as 1. Each
    boundary is within ``tolerance`` of its target, as a fraction of the shard size, unless rows
    with the same key span the target. Those rows are never split, so the boundary moves to the
    nearer end of the group. Shards may be empty.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    spark = df.sparkSession
    key = coalesce((content_key() if key is None else key).cast("long"), lit(-(2**63)))
    # Reserve the maximum int64 value as an exclusive upper bound for all keys.
    key = least(key, lit(2**63 - 2))
    size = greatest((text_size() if size is None else size).cast("long"), lit(1))
    key_sizes, metrics = checkpoint_with_metrics(
        df.select(key.alias("key"), size.alias("size")), total=F.sum("size")
    )
    total_bytes = metrics["total"] or 0
    target_parts = min(
        max(shuffle_partitions(spark), total_bytes // PART_BYTES), MAX_PARTS
    )
    parts_per_shard = -(-target_parts // num_shards)
    num_parts = num_shards * parts_per_shard
    boundary_ids = np.arange(1, num_parts)
    tolerances = np.where(
        boundary_ids % parts_per_shard,
        PART_TOLERANCE,
        min(tolerance * parts_per_shard, 0.4),
    )
    splitters = find_splitters(
        key_sizes,
        boundary_ids * (total_bytes / num_parts),
        tolerances * (total_bytes / num_parts),
    )

    sort_col, part_col, offset_col = (
        unique_column_name(df, name) for name in ("order", "part", "before")
    )
    global_offsets = np.concatenate([[0], splitters.rows_below])
    slot_offsets = global_offsets - np.repeat(
        global_offsets[::parts_per_shard], parts_per_shard
    )
    offsets_df = create_integer_df(
        spark, list(enumerate(slot_offsets.tolist())), [part_col, offset_col]
    )
    row_number = F.row_number().over(Window.partitionBy(part_col).orderBy(sort_col))
    return (
        df.withColumn(sort_col, key)
        .withColumn(part_col, _bucketize(spark, splitters.keys, col(sort_col)))
        .repartitionById(num_parts, part_col)
        .join(broadcast(offsets_df), part_col)
        .withColumn("shard", floor(col(part_col) / parts_per_shard).cast("int"))
        .withColumn("slot", col(offset_col) + row_number - 1)
        .drop(sort_col, part_col, offset_col)
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the output of ``assign_shards`` as Parquet partitioned by shard, without a shuffle."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def find_splitters(
    key_sizes: DataFrame, targets: np.ndarray, tolerances: np.ndarray
) -> Splitters:
    """Find splitter keys at which the cumulative ``size`` is within tolerance of each target.

    Each pass builds a histogram with the probes as bucket boundaries. Unresolved targets get new
    probes, evenly spaced between the minimum and maximum key of the bucket they fall into.
    """
    keys, rows_below = np.zeros((2, len(targets)), np.int64)
    pending = np.arange(len(targets))
    probes = np.zeros(0, np.int64)
    while len(pending):
        min_keys, max_keys, sizes, counts = _collect_key_histogram(key_sizes, probes)
        if not len(sizes):
            break
        cumulative_bytes = np.cumsum(sizes)
        cumulative_rows = np.cumsum(counts)
        buckets = np.searchsorted(cumulative_bytes, targets[pending], side="right")
        overshoot = cumulative_bytes[buckets] - targets[pending]
        undershoot = sizes[buckets] - overshoot
        keys[pending] = np.where(
            undershoot <= overshoot, min_keys[buckets], max_keys[buckets] + 1
        )
        rows_below[pending] = cumulative_rows[buckets] - np.where(
            undershoot <= overshoot, counts[buckets], 0
        )

        needs_split = (np.minimum(undershoot, overshoot) > tolerances[pending]) & (
            min_keys[buckets] < max_keys[buckets]
        )
        pending = pending[needs_split]
        split_buckets, target_counts = np.unique(
            buckets[needs_split], return_counts=True
        )
        probes_per_target = min(
            max(PROBES_PER_PASS // max(len(pending), 1), 2), MAX_PROBES_PER_SPLITTER
        )
        probes = _subdivide_ranges(
            min_keys[split_buckets],
            max_keys[split_buckets] + 1,
            target_counts * probes_per_target,
        )
    return Splitters(np.maximum.accumulate(keys), rows_below)


def _subdivide_ranges(
    lows: np.ndarray, highs: np.ndarray, steps: np.ndarray
) -> np.ndarray:
    """Split each range into equal steps, using Python integers as a range may exceed 63 bits."""
    ranges = zip(lows.tolist(), highs.tolist(), steps.tolist(), strict=True)
    boundaries = [
        low + (high - low) * i // n for low, high, n in ranges for i in range(n + 1)
    ]
    return np.unique(np.array(boundaries, np.int64))


def _bucketize(spark: SparkSession, boundaries: np.ndarray, key: Column) -> Column:
    """Return the bucket index of ``key``: the number of sorted ``boundaries`` at or below it."""
    broadcast_boundaries = spark.sparkContext.broadcast(boundaries)

    def find_buckets(keys):
        return np.searchsorted(
            broadcast_boundaries.value, keys.to_numpy(), side="right"
        ).astype(np.int32)

    return make_arrow_udf(spark, find_buckets, "int")(key)


def _collect_key_histogram(
    key_sizes: DataFrame, probes: np.ndarray
) -> list[np.ndarray]:
    """Return the min key, max key, bytes and row count of each non-empty bucket, in key order."""
    histogram = (
        key_sizes.withColumn(
            "interval", _bucketize(key_sizes.sparkSession, probes, col("key"))
        )
        .groupBy("interval")
        .agg(F.min("key").alias("least"), F.max("key"), F.sum("size"), count("*"))
        .drop("interval")
    )
    return [
        column.to_numpy() for column in histogram.toArrow().sort_by("least").columns
    ]
