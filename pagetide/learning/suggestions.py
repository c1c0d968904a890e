"""Recommend new domains to each creator based on the activity of similar creators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    isnull,
    lit,
    sequence,
    struct,
)

from pagetide.functions.times import TimestampLike, time_literal
from pagetide.operators.joins import lookup_join
from pagetide.operators.latest import filled
from pagetide.operators.ranking import top_per_group
from pagetide.session import checkpoint, checkpoint_with_metrics


def suggest_domains(
    creations_df: DataFrame, cutoff: TimestampLike, top_k: int = 3
) -> DataFrame:
    """Recommend ``top_k`` new domains to each creator, based on activity before ``cutoff``.

    A creator's ``niche`` is their least popular, and therefore most informative, domain.
    Co-occurrences are counted only between the niche and the creator's other domains, which is
    linear rather than quadratic in their domain count. Candidates are ranked by co-occurrence
    with the niche, falling back to global popularity.

    A creator with d domains needs only the top d + ``top_k`` entries of those two rankings.
    Joining only these entries avoids a cross join between creators and domains.
    """
    user_domains_df = checkpoint(
        creations_df.filter(filled("user_id", "domain"))
        .filter(col("rev_timestamp") < time_literal(cutoff))
        .select("user_id", "domain")
        .distinct()
    )
    popularity_df, metrics = checkpoint_with_metrics(
        user_domains_df.groupBy("domain").agg(count("*").alias("creators"))
    )
    popularity_bytes = metrics["bytes"]
    user_window = Window.partitionBy("user_id")
    user_niches_df = lookup_join(
        user_domains_df, popularity_df, ["domain"], lookup_bytes=popularity_bytes
    ).select(
        "user_id",
        "domain",
        F.min(struct("creators", "domain")).over(user_window)["domain"].alias("niche"),
        (count("*").over(user_window) + top_k).cast("int").alias("depth"),
    )
    user_niches_df, metrics = checkpoint_with_metrics(
        user_niches_df, depth=F.max("depth")
    )
    rankings_df, metrics = checkpoint_with_metrics(
        _rank_candidate_domains(
            user_niches_df, popularity_df, popularity_bytes, metrics["depth"] or top_k
        )
    )

    lookup_keys_df = (
        user_niches_df.filter(col("domain") == col("niche"))
        .select("user_id", "depth", explode(array("niche", lit(None))).alias("niche"))
        .select(
            "user_id",
            struct("niche").alias("list"),
            explode(sequence(lit(1), "depth")).alias("position"),
        )
    )
    candidates_df = (
        lookup_join(
            lookup_keys_df,
            rankings_df,
            ["list", "position"],
            lookup_bytes=metrics["bytes"],
        )
        .groupBy("user_id", "domain")
        .agg(F.min(struct(isnull("list.niche"), "position")).alias("order"))
        .join(user_domains_df, ["user_id", "domain"], "anti")
    )
    return top_per_group(candidates_df, ["user_id"], ["order"], top_k).select(
        "user_id", "place", "domain"
    )


def _rank_candidate_domains(
    user_niches_df: DataFrame,
    popularity_df: DataFrame,
    popularity_bytes: int,
    max_rank: int,
) -> DataFrame:
    """Rank domains by co-occurrence with each niche. The null niche ranks by popularity alone."""
    edges_df = user_niches_df.filter(col("domain") != col("niche")).select(
        "niche", "domain"
    )
    cooccurrence_df = (
        edges_df.union(edges_df.select("domain", "niche"))
        .groupBy("niche", "domain")
        .count()
    )
    candidates_df = lookup_join(
        cooccurrence_df, popularity_df, ["domain"], lookup_bytes=popularity_bytes
    ).unionByName(popularity_df, allowMissingColumns=True)
    sort_cols = [desc("count"), desc("creators"), "domain"]
    return top_per_group(candidates_df, ["niche"], sort_cols, max_rank).select(
        struct("niche").alias("list"), col("place").alias("position"), "domain"
    )
