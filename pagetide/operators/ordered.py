"""Order-dependent operators that avoid sorting all rows of a key in a single task.

Each takes a ``chunk_id`` expression that is non-decreasing in the sort order, such as a timestamp
truncated to the hour. Rows are sorted only within their chunk, and one summary row per chunk
propagates the result across chunk boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    get,
    isnotnull,
    isnull,
    lag,
    last,
    lit,
    struct,
    when,
)

from pagetide.functions.times import MINUTE, minutes_floor
from pagetide.session import shuffle_partitions

CHUNKS_PER_PARTITION = 4


def quantile_chunk_id(
    df: DataFrame, order_col: str, min_chunks: int | None = None
) -> Column:
    """Bucket the numeric ``order_col`` by quantile into strictly more than ``min_chunks`` chunks.

    Defaults to a few chunks per shuffle partition. Chunks are roughly equal in size regardless of
    the distribution. Each row is assigned its chunk by a binary search of the boundaries.
    """
    depth = (
        min_chunks or CHUNKS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    ).bit_length()
    quantiles = [i / 2**depth for i in range(1, 2**depth)]
    boundaries = lit(
        df.approxQuantile(order_col, quantiles, relativeError=quantiles[0] / 2)
    )

    def advance_search(chunk_id: Column, step: Column) -> Column:
        in_upper_half = col(order_col) >= get(boundaries, chunk_id + step - 1)
        return when(in_upper_half, chunk_id + step).otherwise(chunk_id)

    return aggregate(
        lit([2**level for level in reversed(range(depth))]), lit(0), advance_search
    )


def with_previous_row(
    df: DataFrame,
    key_cols: Sequence[str],
    order_col: str,
    chunk_id: Column,
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``previous``: a struct of the prior row's ``value_cols``, null for a key's first row."""
    values = struct(*value_cols)
    chunk_window = Window.partitionBy(*key_cols, "_chunk").orderBy(order_col)
    full_frame = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    key_window = Window.partitionBy(*key_cols).orderBy("_chunk")

    # Pin the partition count: one key's rows compress so well that AQE would coalesce the chunks.
    num_partitions = shuffle_partitions(df.sparkSession)
    chunked = df.withColumn("_chunk", chunk_id).repartition(
        num_partitions, *key_cols, "_chunk"
    )
    lagged = chunked.withColumns(
        {
            "previous": lag(values).over(chunk_window),
            "_last": last(values).over(full_frame),
        }
    )
    first_rows = lagged.filter(isnull("previous")).withColumn(
        "previous", lag("_last").over(key_window)
    )
    return (
        lagged.filter(isnotnull("previous"))
        .unionByName(first_rows)
        .drop("_chunk", "_last")
    )


def with_running_total(
    df: DataFrame,
    key_cols: Sequence[str],
    order_col: str,
    chunk_id: Column,
    value_col: str,
) -> DataFrame:
    """Add the inclusive ``running_total`` of ``value_col`` and its ``grand_total`` per key.

    Null keys form their own group. ``df`` is read twice, so checkpoint it if it is expensive.
    """
    chunked = df.withColumns({"_key": struct(*key_cols), "_chunk": chunk_id})
    key_window = Window.partitionBy("_key")
    chunk_offsets = (
        chunked.groupBy("_key", "_chunk")
        .agg(F.sum(value_col).alias("_sum"))
        .select(
            "_key",
            "_chunk",
            (F.sum("_sum").over(key_window.orderBy("_chunk")) - col("_sum")).alias(
                "_carry"
            ),
            F.sum("_sum").over(key_window).alias("grand_total"),
        )
    )
    chunk_window = Window.partitionBy("_key", "_chunk").orderBy(order_col)
    return (
        chunked.join(chunk_offsets, ["_key", "_chunk"])
        .withColumn(
            "running_total", col("_carry") + F.sum(value_col).over(chunk_window)
        )
        .drop("_key", "_chunk", "_carry")
    )


def with_running_aggregates(
    df: DataFrame,
    key_cols: Sequence[str],
    order_col: str,
    chunk_id: Column,
    **agg_funcs: Callable,
) -> DataFrame:
    """Replace each column in ``agg_funcs`` with its running ``F.sum``, ``F.min`` or ``F.max``.

    Each chunk starts with a seed row that aggregates all preceding chunks. ``order_col`` must not
    be null. ``df`` is read twice, so checkpoint it if it is expensive.
    """

    def aggregate_over(window: WindowSpec) -> dict[str, Column]:
        return {
            name: agg_func(name).over(window) for name, agg_func in agg_funcs.items()
        }

    chunked = df.withColumn("_chunk", chunk_id)
    preceding = (
        Window.partitionBy(*key_cols)
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        chunked.groupBy(*key_cols, "_chunk")
        .agg(*(agg_func(name).alias(name) for name, agg_func in agg_funcs.items()))
        .withColumns(aggregate_over(preceding))
    )
    return (
        chunked.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            aggregate_over(Window.partitionBy(*key_cols, "_chunk").orderBy(order_col))
        )
        .filter(isnotnull(order_col))
        .drop("_chunk")
    )


def aggregate_into_spans(
    df: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    gap: timedelta,
    *agg_exprs: Column,
) -> DataFrame:
    """Pre-aggregate rows into spans (``first_at``, ``last_at``) no longer than ``gap``.

    Returns one row per key and ``gap``-sized time bucket, regardless of the event count, so no
    span can contain a longer period of inactivity. ``gap`` must be at least one minute.
    """
    return (
        df.groupBy(*key_cols, minutes_floor(time_col, gap // MINUTE).alias("_slot"))
        .agg(
            F.min(time_col).alias("first_at"),
            F.max(time_col).alias("last_at"),
            *agg_exprs,
        )
        .drop("_slot")
    )


def with_run_number(
    spans: DataFrame, key_cols: Sequence[str], gap: timedelta
) -> DataFrame:
    """Add a 1-based ``run_number`` per key, shared by spans that overlap or lie within ``gap``."""
    key_window = Window.partitionBy(*key_cols).orderBy("first_at", "last_at")
    prev_max_end = F.max("last_at").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_run = when(col("first_at") <= prev_max_end + lit(gap), 0).otherwise(1)
    return (
        spans.withColumn("_opens", is_new_run)
        .withColumn("run_number", F.sum("_opens").over(key_window))
        .drop("_opens")
    )
