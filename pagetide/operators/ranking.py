"""Top-k ranking per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

TOP_CREATORS = 20


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their 1-based rank in ``place``.

    Spark applies the limit in every task before the shuffle (``WindowGroupLimit``, for limits up
    to 1000), so a large group is never shuffled in full to a single task.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn("place", rank).filter(col("place") <= limit)


def top_creators(
    counts: DataFrame, *group_cols: str, limit: int = TOP_CREATORS
) -> DataFrame:
    """Return each group's top users by ``created_pages``, breaking ties by lowest ``user_id``."""
    return top_per_group(counts, group_cols, [desc("created_pages"), "user_id"], limit)
