"""Streaming deduplication with no limit on how late a duplicate can arrive.

Streaming ``dropDuplicates`` shuffles every duplicate to the task that owns its key, so a single
heavily duplicated event could stall the job. Partial aggregation reduces duplicates within each
task first. The state tracks the first and latest batch containing each key, and a key is new
exactly when the two are equal. These aggregations require the update output mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, equal_null, when

from pagetide.operators.latest import filled


def deduplicate_stream(events: DataFrame, *columns: str) -> DataFrame:
    """Emit each combination of ``columns`` when first seen, skipping any that contain a null."""
    return (
        with_batch_start(events.filter(filled(*columns)))
        .groupBy(*columns)
        .agg(is_first_seen_in_batch().alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def with_batch_start(events: DataFrame) -> DataFrame:
    """Add the micro-batch start time as ``_batch``. The value is stable across retries."""
    return events.withColumn("_batch", current_timestamp())


def is_first_seen_in_batch(among: Column | None = None) -> Column:
    """Return an aggregate expression that is true if the group's first row is in this batch.

    If ``among`` is given, check the first row that matches that condition instead.
    """
    batch_ts = col("_batch")
    return equal_null(
        F.min(batch_ts if among is None else when(among, batch_ts)), F.max(batch_ts)
    )
