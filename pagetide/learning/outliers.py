"""Detect accounts whose page-creation behaviour is an outlier within their domain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    grouping,
    isnotnull,
    lit,
    log1p,
    sqrt,
    struct,
    when,
)

from pagetide.functions.times import minutes_floor
from pagetide.operators.joins import lookup_join
from pagetide.operators.latest import current_pages, filled
from pagetide.operators.ordered import quantile_chunk_id, with_running_total
from pagetide.session import checkpoint

# Prior weight, in accounts, for shrinking each domain's baseline towards the global baseline.
PRIOR_ACCOUNTS = 30
# Pseudocount added to an account's page count to smooth its per-page ratios.
PRIOR_PAGES = 3
# Floor on the standard deviation, so near-constant features do not produce inflated z-scores.
MIN_DEVIATION = 0.1


def unusual_creators(creations_df: DataFrame, min_score: float = 3.0) -> DataFrame:
    """Rank all outlier accounts in each domain and report each one's most anomalous feature.

    Each feature is converted to a z-score against the domain baseline, with negative values
    clipped to zero. ``score`` is their L2 norm. Accounts scoring below ``min_score`` are excluded.
    """
    features = _build_features()
    accounts_df = checkpoint(
        _aggregate_account_stats(creations_df).withColumns(features)
    )
    baselines_df = _compute_domain_baselines(accounts_df, list(features))

    z_scores = {
        name: greatest(
            (col(name) - col(f"{name}_mean")) / col(f"{name}_spread"), lit(0)
        )
        for name in features
    }
    score = sqrt(sum(value * value for value in z_scores.values()))
    top_feature = greatest(
        *(
            struct(value.alias("by"), lit(name).alias("trait"))
            for name, value in z_scores.items()
        )
    )
    outliers_df = checkpoint(
        lookup_join(accounts_df, baselines_df, ["domain"])
        .withColumns({"score": score, "main_trait": top_feature["trait"]})
        .filter(col("score") >= min_score)
        .withColumns({"normality": -col("score"), "one": lit(1)})
        .withColumn("order", struct("normality", "user_id"))
    )
    chunk_id = quantile_chunk_id(outliers_df, "normality")
    return with_running_total(outliers_df, ["domain"], "order", chunk_id, "one").select(
        "domain",
        col("running_total").alias("place"),
        "user_id",
        "score",
        "main_trait",
        "created_pages",
        "peak_minute_pages",
        "flagged_bot",
    )


def _aggregate_account_stats(creations_df: DataFrame) -> DataFrame:
    """Aggregate activity per domain and account from subtotals by minute and by content hash."""
    account_keys = ["domain", "user_id"]
    subtotal_keys = ["minute", "rev_sha1"]
    minute = minutes_floor("rev_timestamp").alias("minute")
    subtotals_df = (
        current_pages(
            creations_df,
            "user_id",
            "user_is_bot",
            "page_is_redirect",
            "rev_len",
            "rev_sha1",
            minute,
        )
        .filter(filled("user_id"))
        .groupingSets(
            [[*account_keys, key] for key in subtotal_keys],
            *account_keys,
            *subtotal_keys,
        )
        .agg(
            (grouping("minute") == 0).alias("by_minute"),
            count("*").alias("pages"),
            count_if("user_is_bot").alias("bot_pages"),
            count_if("page_is_redirect").alias("redirects"),
            count_if(~col("page_is_redirect") & (col("rev_len") < 100)).alias("stubs"),
            F.sum(greatest("rev_len", lit(0))).alias("bytes"),
        )
    )
    page_count = col("pages")

    def sum_minute_subtotals(name: str) -> Column:
        return F.sum(when(col("by_minute"), col(name)))

    return subtotals_df.groupBy(*account_keys).agg(
        sum_minute_subtotals("pages").alias("created_pages"),
        *(
            sum_minute_subtotals(name).alias(name)
            for name in ("redirects", "stubs", "bytes")
        ),
        F.max(when(isnotnull("minute"), page_count).otherwise(0)).alias(
            "peak_minute_pages"
        ),
        F.sum(when(isnotnull("rev_sha1"), page_count - 1).otherwise(0)).alias("copies"),
        (sum_minute_subtotals("bot_pages") > 0).alias("flagged_bot"),
    )


def _build_features() -> dict[str, Column]:
    """Build per-account features for which higher values are more suspicious."""
    smoothed_page_count = col("created_pages") + PRIOR_PAGES
    return {
        "volume": log1p("created_pages"),
        "speed": log1p("peak_minute_pages"),
        "page_size": log1p(col("bytes") / smoothed_page_count),
        "redirect_share": col("redirects") / smoothed_page_count,
        "stub_share": col("stubs") / smoothed_page_count,
        "copied_content": col("copies") / smoothed_page_count,
    }


def _compute_domain_baselines(
    accounts_df: DataFrame, feature_names: list[str]
) -> DataFrame:
    """Compute per-domain feature means and standard deviations, shrunk towards global values."""
    powers = {
        (name, power): F.pow(name, power) for name in feature_names for power in (1, 2)
    }
    global_moments = dict(
        zip(powers, accounts_df.agg(*map(avg, powers.values())).first(), strict=True)
    )

    def estimate_moment(name: str, power: int) -> Column:
        prior = PRIOR_ACCOUNTS * (global_moments[name, power] or 0.0)
        return (F.sum(powers[name, power]) + prior) / (count("*") + PRIOR_ACCOUNTS)

    agg_exprs = []
    for name in feature_names:
        variance = estimate_moment(name, 2) - estimate_moment(name, 1) ** 2
        stddev = sqrt(greatest(variance, lit(MIN_DEVIATION**2)))
        agg_exprs += [
            estimate_moment(name, 1).alias(f"{name}_mean"),
            stddev.alias(f"{name}_spread"),
        ]
    return accounts_df.groupBy("domain").agg(*agg_exprs)
