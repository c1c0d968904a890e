"""Union multiple DataFrames into one labelled result."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_with_labels(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union ``dfs`` by name, prepending each one's key as ``label_col``; missing columns are null."""
    labelled = (
        df.select(lit(label).alias(label_col), "*") for label, df in dfs.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), labelled
    )
