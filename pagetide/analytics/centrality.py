"""PageRank on the bipartite graph of creators and domains.

Two optimizations reduce the cost of iterating. Users with the same set of domains (a creator group,
keyed by ``circle``) always have the same score, so each group is scored once and weighted by its
size. The graph is bipartite, so keeping each domain's last two scores lets one pass advance two
iterations.

Each user's collected list has one entry per domain, regardless of page count. A domain's users are
only summed, never collected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lit,
    size,
    sort_array,
)

from pagetide.operators.joins import lookup_join
from pagetide.operators.latest import filled
from pagetide.session import checkpoint, checkpoint_with_metrics, shuffle_partitions


@dataclass(frozen=True)
class _ScoreConfig:
    """Initial node score, damping factor and update rule for PageRank."""

    start: float
    damping: float

    def after(self, contributions: Column) -> Column:
        return (1 - self.damping) * self.start + self.damping * contributions


def creator_domain_rank(
    creations: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return the edge count and PageRank score of each creator and domain. Scores sum to 1."""
    if iterations < 2 or iterations % 2:
        raise ValueError("iterations must be a positive even number")
    users, user_metrics = checkpoint_with_metrics(
        creations.filter(filled("user_id", "domain"))
        .select("user_id", "domain")
        .distinct()
        .groupBy("user_id")
        .agg(sort_array(collect_list("domain")).alias("domains"))
    )
    exploded_domain = explode("domains").alias("domain")
    group_edges = checkpoint(
        users.groupBy("domains")
        .agg(F.min("user_id").alias("circle"), count("*").alias("members"))
        .select("circle", "members", size("domains").alias("degree"), exploded_domain)
    )
    domains, domain_metrics = checkpoint_with_metrics(
        group_edges.groupBy("domain").agg(F.sum("members").alias("edge_count"))
    )
    config = _ScoreConfig(
        1 / max(1, user_metrics["count"] + domain_metrics["count"]), damping
    )
    domains, size_bytes = _iterate_scores(
        group_edges, domains, domain_metrics["bytes"], config, iterations // 2
    )

    user_score = config.after(_sum_domain_contributions("previous_score"))
    user_scores = (
        lookup_join(
            users.select("user_id", exploded_domain),
            domains,
            ["domain"],
            lookup_bytes=size_bytes,
        )
        .groupBy("user_id")
        .agg(count("*").alias("edge_count"), user_score.alias("score"))
    )
    node_scores = user_scores.unionByName(domains, allowMissingColumns=True)
    return node_scores.select("user_id", "domain", "edge_count", "score")


def _iterate_scores(
    group_edges: DataFrame,
    domains: DataFrame,
    size_bytes: int,
    config: _ScoreConfig,
    passes: int,
) -> tuple[DataFrame, int]:
    """Return ``domains`` with scores from the last two iterations, and its size in bytes."""
    group_window = Window.partitionBy("circle")
    domains = domains.withColumn("score", lit(config.start))
    previous_group_score = lit(config.start)
    group_score = config.after(_sum_domain_contributions("score").over(group_window))

    # Cache the edges partitioned by creator group so that only per-domain sums are shuffled.
    edges = group_edges.repartition(
        shuffle_partitions(group_edges.sparkSession), "circle"
    ).persist()
    try:
        for _ in range(passes):
            domains, metrics = checkpoint_with_metrics(
                lookup_join(edges, domains, ["domain"], lookup_bytes=size_bytes)
                .withColumns({"earlier": previous_group_score, "later": group_score})
                .groupBy("domain", "edge_count")
                .agg(
                    config.after(_sum_creator_group_contributions("earlier")).alias(
                        "previous_score"
                    ),
                    config.after(_sum_creator_group_contributions("later")).alias(
                        "score"
                    ),
                )
            )
            size_bytes = metrics["bytes"]
            previous_group_score = config.after(
                _sum_domain_contributions("previous_score").over(group_window)
            )
    finally:
        edges.unpersist()
    return domains, size_bytes


def _sum_domain_contributions(score_col: str) -> Column:
    return F.sum(col(score_col) / col("edge_count"))


def _sum_creator_group_contributions(score_col: str) -> Column:
    return F.sum(col("members") * col(score_col) / col("degree"))
