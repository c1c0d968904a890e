"""Last-write-wins deduplication."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull, max_by, struct


def filled(*columns: str) -> Column:
    """True where all ``columns`` are non-null. Unlike ``dropna``, it is pushed down to Parquet."""
    return reduce(lambda left, right: left & right, map(isnotnull, columns))


def latest_per_key(
    events: DataFrame, key_cols: Sequence[str], value_cols: Sequence[Column | str]
) -> DataFrame:
    """Return ``value_cols`` from the event with the highest ``seq`` for each key.

    Rows with a null in any key column are dropped. All values come from the same event, including
    nulls. Partial aggregation means that a hot key shuffles only one row per task.
    """
    return (
        events.filter(filled(*key_cols))
        .select(*key_cols, "seq", struct(*value_cols).alias("latest"))
        .groupBy(*key_cols)
        .agg(max_by("latest", "seq").alias("latest"))
        .select(*key_cols, "latest.*")
    )


def current_pages(creations: DataFrame, *value_cols: Column | str) -> DataFrame:
    """Return one row per page, ``(domain, page_id)``, with ``value_cols`` from its latest event.

    Expressions are evaluated before the shuffle, so pass derived values to reduce shuffle size,
    such as a comment's length instead of its text.
    """
    # page_id comes first because it resolves nearly every comparison in the aggregation's sort.
    return latest_per_key(creations, ["page_id", "domain"], value_cols)
