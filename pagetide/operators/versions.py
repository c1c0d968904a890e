"""Upsert implemented as an aggregation that merges all versions of a key into its current row."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

MIN_SEQ = -(2**63)


def merge_versions(
    versions: DataFrame,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
    add_up: bool = False,
) -> DataFrame:
    """Return one row per key, with its ``outcome``: inserted, updated or unchanged.

    Each version has a ``write`` number, which is 0 for the existing row, and an optional ``seq``.
    All values, including nulls, come from the version with the highest ``seq``; if ``seq`` is null
    or tied, the latest write wins. With ``add_up``, ``value_cols`` are summed instead.

    Existing and incoming rows are merged in one shuffle, without a join. Partial aggregation means
    that a hot key shuffles only one row per task.
    """
    # A scalar ordering key allows hash aggregation and is enough when ties can't affect values.
    precedence = coalesce("seq", col("write") + MIN_SEQ)
    if value_cols and not add_up:
        precedence = struct("seq", "write")
    merged = {
        name: F.sum(name) if add_up else max_by(name, precedence) for name in value_cols
    }
    matches_stored = (
        equal_null(expr, min_by(name, "write")) for name, expr in merged.items()
    )
    outcome = (
        when(F.min("write") > 0, "inserted")
        .when(reduce(and_, matches_stored, lit(True)), "unchanged")
        .otherwise("updated")
    )
    return versions.groupBy(*key_cols).agg(
        *(expr.alias(name) for name, expr in merged.items()),
        F.max("seq").alias("seq"),
        max_by("write", precedence).alias("write"),
        outcome.alias("outcome"),
    )
