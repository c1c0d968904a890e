"""Approximate analytics using bounded-size sketches and samples."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    dense_rank,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    sequence,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
)

from pagetide.functions.times import hour_floor, seconds_between
from pagetide.operators.latest import filled
from pagetide.operators.windows import WINDOW_COLUMNS, explode_sliding_windows
from pagetide.schemas import BYTES, LONG, TIME, record
from pagetide.session import checkpoint_with_metrics, shuffle_partitions
from pagetide.tables import TableSpec

# Log2 of the sketch sizes. The standard errors are about 0.6% (HLL) and 0.8% (theta).
HLL_BITS = 15
THETA_BITS = 14
LAG_QUANTILES = {"p50_lag": 0.5, "p95_lag": 0.95, "p99_lag": 0.99}
DOMAINS_PER_BLOCK = 32
SKETCH_MERGE_BUCKETS = 64

HOURLY_USERS = TableSpec(
    "hourly_users", record(hour=TIME, row_count=LONG, users=BYTES), key=("hour",)
)


def hourly_user_sketches(user_time_table: DataFrame) -> DataFrame:
    """Build ``HOURLY_USERS``: a row count and a HyperLogLog sketch of user ids for each hour."""
    return user_time_table.groupBy(hour_floor("rev_timestamp").alias("hour")).agg(
        count("*").alias("row_count"),
        hll_sketch_agg("user_id", HLL_BITS).alias("users"),
    )


def active_users(sketches: DataFrame, window_hours: int = 6) -> DataFrame:
    """Estimate distinct users per sliding window by merging hourly sketches."""
    return (
        explode_sliding_windows(sketches, "hour", window_hours)
        .groupBy(*WINDOW_COLUMNS)
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
        )
    )


def arrival_lag(creations: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate per-domain quantiles of the lag from page creation to arrival, in seconds."""
    lag = seconds_between(col("rev_timestamp"), col("arrived_at")).cast("double")
    quantiles = percentile_approx(
        "lag", list(LAG_QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        creations.filter(filled("domain", "rev_timestamp"))
        .select("seq", "domain", lag.alias("lag"))
        .distinct()
        .groupBy("domain")
        .agg(
            count("*").alias("deliveries"),
            *(quantiles[index].alias(name) for index, name in enumerate(LAG_QUANTILES)),
            F.max("lag").alias("max_lag"),
        )
    )


def heavy_creators(
    user_table: DataFrame, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find every user with at least ``share`` of all pages, and none below ``share - error``.

    Frequent-item sketches are built in one scan and merged in two stages, so raw user ids are not
    shuffled. A sketch that tracks m items has an error below 3 / m of the total count.
    """
    max_tracked = lit(math.ceil(6 / error))
    top_k = lit(math.ceil(1 / (share - error)))
    merged_sketch = call_function("approx_top_k_combine", "sketch", max_tracked)
    return (
        user_table.select(
            "user_id", (spark_partition_id() % SKETCH_MERGE_BUCKETS).alias("merger")
        )
        .groupBy("merger")
        .agg(
            call_function("approx_top_k_accumulate", "user_id", max_tracked).alias(
                "sketch"
            ),
            count("*").alias("pages"),
        )
        .groupBy(lit(True).alias("has_rows"))
        .agg(merged_sketch.alias("sketch"), F.sum("pages").alias("total_pages"))
        .select(
            inline(call_function("approx_top_k_estimate", "sketch", top_k)),
            "total_pages",
        )
        .toDF("user_id", "approx_pages", "total_pages")
        .filter(col("approx_pages") >= (share - error / 2) * col("total_pages"))
    )


def shared_creators(creations: DataFrame) -> DataFrame:
    """Estimate the union and intersection sizes of the creator sets for each pair of domains.

    Events are aggregated to one theta sketch per domain before the self-join. The domain-by-domain
    matrix is partitioned into tiles, so a task only compares two small blocks of sketches at a
    time.
    """
    sketches, metrics = checkpoint_with_metrics(
        creations.filter(filled("domain", "user_id"))
        .groupBy("domain")
        .agg(theta_sketch_agg("user_id", THETA_BITS).alias("users"))
    )
    num_partitions = shuffle_partitions(creations.sparkSession)
    num_blocks = math.ceil(
        max(metrics["count"] / DOMAINS_PER_BLOCK, math.sqrt(num_partitions))
    )
    tile_id = col("row") * num_blocks + col("column")

    def replicate_to_tiles(side: str, hash_axis: str, replica_axis: str) -> DataFrame:
        replicated = sketches.select(
            col("domain").alias(f"domain_{side}"),
            col("users").alias(f"users_{side}"),
            pmod(F.hash("domain"), lit(num_blocks)).alias(hash_axis),
            explode(sequence(lit(0), lit(num_blocks - 1))).alias(replica_axis),
        )
        return replicated.withColumn("tile", tile_id).repartitionById(
            num_partitions, "tile"
        )

    union_sketch = theta_union("users_a", "users_b", THETA_BITS)
    intersection_sketch = theta_intersection("users_a", "users_b")
    return (
        replicate_to_tiles("a", "row", "column")
        .join(replicate_to_tiles("b", "column", "row").hint("merge"), "tile")
        .filter(col("domain_a") < col("domain_b"))
        .select(
            "domain_a",
            "domain_b",
            theta_sketch_estimate(union_sketch).alias("approx_either"),
            theta_sketch_estimate(intersection_sketch).alias("approx_both"),
        )
    )


def spot_check_sample(
    domain_table: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` pages per domain, weighted by the inverse sampling fraction.

    The lowest seeded hashes are selected, so the sample is independent of row order and retries.
    """
    domain_window = Window.partitionBy("domain")
    hash_window = domain_window.orderBy(
        xxhash64(lit(seed), "domain", "page_id"), "page_id"
    )
    sample = (
        domain_table.select(
            "domain", "page_id", dense_rank().over(hash_window).alias("draw")
        )
        .filter(col("draw") <= sample_size)
        .distinct()
        .withColumn("drawn", count("*").over(domain_window))
    )
    totals = domain_table.groupBy("domain").agg(count("*").alias("domain_pages"))
    weight = (col("domain_pages") / col("drawn")).alias("weight")
    return sample.join(totals, "domain").select(
        "domain", "page_id", "domain_pages", weight
    )
