"""Bounded-size sampling for fitting models and indexes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import shiftrightunsigned

from pagetide.session import checkpoint


def bounded_sample(
    df: DataFrame, row_hash: Column, max_rows: int, row_count: int | None = None
) -> DataFrame:
    """Sample up to ``max_rows`` rows by their 64-bit ``row_hash``, or return all rows if they fit.

    Rows are filtered within each partition, so the final sort sees about ``max_rows`` of them for
    any partition count. If ``row_count`` is not given, the input is checkpointed and counted.
    """
    if row_count is None:
        df = checkpoint(df)
        row_count = df.count()
    if row_count <= max_rows:
        return df
    sample_key = shiftrightunsigned(row_hash, 1)
    return (
        df.filter(sample_key < 2**63 * max_rows // row_count)
        .orderBy(sample_key)
        .limit(max_rows)
    )
