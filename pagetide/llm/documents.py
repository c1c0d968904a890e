"""Helpers for selecting text from a documents table and joining findings back to its rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, make_valid_utf8, struct, xxhash64

from pagetide.llm.bloom import USEFUL_VALUES, BloomFilter
from pagetide.llm.tasks import make_arrow_udf
from pagetide.operators.joins import BROADCAST_BYTES
from pagetide.session import checkpoint, checkpoint_with_metrics


def sanitize_utf8(column: str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 with U+FFFD so Python can decode it."""
    return make_valid_utf8(col(column).cast("string"))


def select_text_columns(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_columns`` to avoid column name conflicts."""
    aliased = (column.alias(name) for name, column in extra_columns.items())
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return docs.select(doc_id, sanitize_utf8("text").alias("text"), *aliased)


def text_hash() -> Column:
    """Return a hash of ``text``, used to distinguish rows that share a ``doc_id``."""
    return xxhash64(sanitize_utf8("text"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores so it doesn't collide with any column of ``df``."""
    existing = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing:
        name = f"_{name}"
    return name


def join_by_id(
    docs: DataFrame,
    right: DataFrame,
    ids: Column,
    on: Column | list[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``docs`` to ``right``, whose document ids are given by ``ids``, minimizing the shuffle.

    ``right`` is broadcast if it is small enough. Otherwise a Bloom filter on its ids keeps most
    unmatched documents out of the shuffle. If it has too many rows for the filter, this falls back
    to a regular join. ``how`` must be inner, left or anti.
    """
    right, metrics = checkpoint_with_metrics(right)
    if metrics["bytes"] <= BROADCAST_BYTES:
        return docs.join(broadcast(right), on, how)
    if metrics["count"] > USEFUL_VALUES:
        return docs.join(right, on, how)
    id_filter = BloomFilter(right.select(xxhash64(ids)), metrics["count"])
    might_contain_udf = make_arrow_udf(docs.sparkSession, id_filter.may_hold, "boolean")
    may_match = might_contain_udf(xxhash64(col("doc_id").cast("long")))
    joined = docs.filter(may_match).join(right, on, how)
    if how == "inner":
        return joined
    return joined.unionByName(docs.filter(~may_match), allowMissingColumns=True)


def join_findings(
    docs: DataFrame, findings: DataFrame, finding: Column, how: str = "left"
) -> tuple[DataFrame, str]:
    """Join the ``finding`` column to ``docs`` on ``doc_id`` and ``text_hash``.

    The join is null-safe. Returns the joined DataFrame and the name of the new column.
    """
    key_col = unique_column_name(docs, "key")
    finding_col = unique_column_name(docs, "finding")
    keyed = findings.select(
        struct("doc_id", "text_hash").alias(key_col), finding.alias(finding_col)
    )
    doc_key = struct(
        col("doc_id").cast("long").alias("doc_id"), text_hash().alias("text_hash")
    )
    return (
        join_by_id(
            docs, keyed, col(key_col)["doc_id"], doc_key == col(key_col), how
        ).drop(key_col),
        finding_col,
    )


def checkpoint_selected_texts(texts: DataFrame, selected: DataFrame) -> DataFrame:
    """Add ``text`` to ``selected`` (``doc_id``, ``text_hash``, ``rows``) and checkpoint the result.

    The result is deduplicated. ``rows`` counts the occurrences of the text under that id, so only
    rows with duplicates need to be shuffled.
    """
    hashed = texts.withColumn("text_hash", text_hash())
    joined, metrics = checkpoint_with_metrics(
        join_by_id(hashed, selected, col("doc_id"), ["doc_id", "text_hash"]),
        most=F.max("rows"),
    )
    if (metrics["most"] or 1) > 1:
        joined = checkpoint(
            joined.filter("rows = 1").union(joined.filter("rows > 1").distinct())
        )
    return joined.drop("rows")
