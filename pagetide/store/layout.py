"""Partition layout of keyed tables and distribution of rows across write tasks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, pmod, xxhash64

from pagetide.operators.joins import hot_key_condition, lookup_join
from pagetide.operators.periods import DAY_COLUMN, HOUR_COLUMN, PERIOD_COLUMNS
from pagetide.session import checkpoint_with_metrics, shuffle_partitions
from pagetide.tables import TableSpec

BUCKET_COLUMN = "bucket"
NUM_BUCKETS = 16
SLICE_COLUMN = "_slice"
# Minimum target slice size when splitting a day across tasks, to avoid small files.
MIN_SLICE_ROWS = 100_000


def layout_columns(spec: TableSpec) -> dict[str, Column]:
    """Return the derived layout columns. The first is the partition column."""
    if spec.by_day:
        return {
            name: to_period(spec.key[0]) for name, to_period in PERIOD_COLUMNS.items()
        }
    # Spark's shuffle uses the same hash, so each task writes to few buckets after merging by key.
    typed_keys = (
        col(name).cast(spec.schema[name].dataType)
        for name in spec.key[: spec.looked_up_by]
    )
    return {BUCKET_COLUMN: pmod(F.hash(*typed_keys), lit(NUM_BUCKETS))}


def repartition_by_day_slice(
    df: DataFrame,
    spec: TableSpec,
    merge_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Shuffle ``df`` once into evenly sized slices of each day's hours, then apply ``merge_fn``.

    This keeps the file count per day low and spreads skewed hours across slices by key hash. A hot
    key's versions would fill an entire slice, so they go through the regular shuffle in
    ``merge_fn`` instead, which pre-aggregates them on the map side.
    """
    hourly_counts, metrics = checkpoint_with_metrics(
        df.groupBy(DAY_COLUMN, HOUR_COLUMN).count(),
        total=F.sum("count"),
        busiest=F.max("count"),
    )
    total_rows = metrics["total"] or 0
    rows_per_slice = max(
        MIN_SLICE_ROWS, total_rows // (4 * shuffle_partitions(df.sparkSession))
    )
    sliced_df, partition_cols = df, [DAY_COLUMN]
    if total_rows > rows_per_slice:
        running_total = F.sum("count").over(
            Window.partitionBy(DAY_COLUMN).orderBy(HOUR_COLUMN)
        )
        hour_ranges = hourly_counts.select(
            HOUR_COLUMN, col("count").alias("_rows"), running_total.alias("_through")
        )
        row_offset = col("_through") - 1 - pmod(xxhash64(*spec.key), "_rows")
        joined_df = lookup_join(
            df, hour_ranges, [HOUR_COLUMN], lookup_bytes=metrics["bytes"]
        )
        sliced_df = joined_df.select(
            *df.columns, floor(row_offset / rows_per_slice).alias(SLICE_COLUMN)
        )
        partition_cols.append(SLICE_COLUMN)

    if merge_fn is None:
        return sliced_df.repartition(*partition_cols)
    is_hot = (
        hot_key_condition(df, spec.key)
        if (metrics["busiest"] or 0) > rows_per_slice
        else None
    )
    if is_hot is None:
        return merge_fn(sliced_df.repartition(*partition_cols))
    return merge_fn(sliced_df.filter(~is_hot).repartition(*partition_cols)).union(
        merge_fn(sliced_df.filter(is_hot))
    )
