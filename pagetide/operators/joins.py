"""Skew-resistant joins and size-aware broadcast joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from pagetide.functions.sizes import FIELD_BYTES
from pagetide.session import checkpoint_with_metrics, shuffle_partitions

BROADCAST_BYTES = 32 * 2**20
SAMPLED_SHARE = 0.01
HOT_KEY_ROWS = 2_000
# Any key beyond this limit has under 1/500 of the rows.
MAX_HOT_KEYS = 500
# Salts are hash-partitioned, so an even distribution needs several per partition.
SALTS_PER_PARTITION = 16
MAX_SALTS = 4096


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    lookup_bytes: int | None = None,
    fact_rows: int | None = None,
) -> DataFrame:
    """Join ``facts`` to ``lookup``, choosing the join strategy from the lookup's size.

    The lookup is checkpointed and measured unless ``lookup_bytes`` is given. A small lookup (the
    usual case) is broadcast to avoid shuffling the facts; a large one uses ``salted_join``.
    """
    if lookup_bytes is None:
        lookup, metrics = checkpoint_with_metrics(lookup)
        lookup_bytes = metrics["bytes"]
    if lookup_bytes <= BROADCAST_BYTES:
        return facts.join(broadcast(lookup), list(on), how)
    return salted_join(facts, lookup, on, how, fact_rows)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    fact_rows: int | None = None,
) -> DataFrame:
    """Join potentially skewed ``facts`` to a large ``lookup`` with few rows per key.

    Hot keys are salted across all partitions, and only their lookup rows are replicated. AQE skew
    handling is not enough: it does not apply when the lookup is aggregated on the join key. If
    ``fact_rows`` is given and small, the lookup is prefiltered by key before the shuffle.

    The salt is a hash of the row and its source partition id, so even duplicate rows are spread
    out and task retries are deterministic. Join keys must have the same types on both sides.
    ``how`` must be inner, left, semi or anti.
    """
    if fact_rows is not None:
        lookup = prefilter_by_keys(lookup, facts, on, fact_rows)
    is_hot = hot_key_condition(facts, on)
    if is_hot is None:
        return facts.join(lookup, list(on), how)

    num_salts = min(
        SALTS_PER_PARTITION * shuffle_partitions(facts.sparkSession), MAX_SALTS
    )
    salt = when(
        is_hot, pmod(F.hash("*", spark_partition_id()), lit(num_salts))
    ).otherwise(0)
    salts = sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0))
    return (
        facts.withColumn("_salt", salt)
        .join(lookup.withColumn("_salt", explode(salts)), [*on, "_salt"], how)
        .drop("_salt")
    )


def hot_key_condition(df: DataFrame, key: Sequence[str]) -> Column | None:
    """Return a predicate that matches the hot keys of ``df``, or ``None`` if there are none.

    Hot keys are detected by sampling, which affects only partitioning, never results.
    """
    key_hash = xxhash64(*key)
    counts = (
        df.select(key_hash.alias("key"))
        .sample(SAMPLED_SHARE, seed=0)
        .groupBy("key")
        .count()
    )
    frequent_keys = counts.filter(col("count") >= HOT_KEY_ROWS * SAMPLED_SHARE)
    hot_keys = frequent_keys.orderBy(desc("count")).take(MAX_HOT_KEYS)
    return key_hash.isin([row.key for row in hot_keys]) if hot_keys else None


def prefilter_by_keys(
    table: DataFrame, keys_df: DataFrame, on: Sequence[str], num_key_rows: int
) -> DataFrame:
    """Return a superset of the rows of a large ``table`` whose key is in ``keys_df``.

    If ``num_key_rows`` is small, broadcast key hashes filter the table without shuffling it.
    Otherwise the whole table is returned. Either way, exact matching is left to the caller's join
    or aggregation.
    """
    return split_by_keys(table, keys_df, on, num_key_rows)[0]


def split_by_keys(
    table: DataFrame, keys_df: DataFrame, on: Sequence[str], num_key_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``table`` into candidate matches (see ``prefilter_by_keys``) and all other rows."""
    if num_key_rows * FIELD_BYTES > BROADCAST_BYTES:
        return table, table.limit(0)
    key_hashes = broadcast(keys_df.select(xxhash64(*on).alias("_wanted")))
    is_match = xxhash64(*on) == col("_wanted")
    return table.join(key_hashes, is_match, "semi"), table.join(
        key_hashes, is_match, "anti"
    )
