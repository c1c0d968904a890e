"""Cluster creators into segments by page-creation behaviour."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    count,
    count_distinct,
    count_if,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
)

from pagetide.operators.latest import current_pages, filled
from pagetide.session import checkpoint_with_metrics


def creator_habits(creations_df: DataFrame) -> DataFrame:
    """Return page count, domain count, mean page size and redirect share per registered creator."""
    page_size = when(F.col("rev_len") >= 0, F.col("rev_len"))
    return (
        current_pages(creations_df, "user_id", "rev_len", "page_is_redirect")
        .filter(filled("user_id"))
        .groupBy("user_id")
        .agg(
            count("*").alias("created_pages"),
            count_distinct("domain").cast("int").alias("domain_count"),
            coalesce(avg(page_size), lit(0.0)).alias("mean_bytes"),
            (count_if("page_is_redirect") / count("*")).alias("redirect_share"),
        )
    )


def creator_segments(
    creations_df: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Add a ``segment`` column to ``creator_habits`` using k-means on its standardised features."""
    stats_df, metrics = checkpoint_with_metrics(creator_habits(creations_df))
    if not metrics["count"]:
        return stats_df.withColumn("segment", lit(0))

    features = [
        *map(log1p, ["created_pages", "domain_count", "mean_bytes"]),
        F.col("redirect_share"),
    ]
    scaling_stats = stats_df.agg(
        *(
            struct(avg(col), stddev_pop(col), F.min(col) < F.max(col))
            for col in features
        )
    ).first()
    scaled_features = [
        (col - mean) / stddev if has_variance else lit(0.0)
        for col, (mean, stddev, has_variance) in zip(
            features, scaling_stats, strict=True
        )
    ]
    features_df = stats_df.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    estimator = KMeans(
        k=num_segments, seed=seed, tol=0.01, maxIter=40, predictionCol="segment"
    )
    return estimator.fit(features_df).transform(features_df).drop("features")
