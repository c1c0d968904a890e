"""Plans for approximate aggregations, sampling and machine learning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagetide.analytics import estimates
from pagetide.functions.times import TimestampLike
from pagetide.learning import bots, forecast, outliers, segments, suggestions
from pagetide.plans import defaults
from pagetide.session import new_folder
from pagetide.sources.files import read_table
from pagetide.store.keyed import KeyedTable


def approx_active_users(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Store hourly sketches and use them to estimate distinct creators per six-hour window.

    Exact distinct counts are not additive across hours, but sketches can be merged. Estimates are
    typically within 1%.
    """
    table = KeyedTable(
        spark, location or new_folder(spark, "sketches"), estimates.HOURLY_USERS
    )
    activity = read_table(spark, data_dir, "user_time_table")
    table.create().upsert(estimates.hourly_user_sketches(activity))
    return estimates.active_users(table.read())


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival lag per domain to decide how long reports should wait for late data.

    Lag is in seconds. The three quantiles are approximate; the count and the maximum are exact.
    """
    return estimates.arrival_lag(read_table(spark, data_dir, "page_creations"))


def approx_heavy_creators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts that created at least 0.5% of all stored pages.

    These are the hot keys of any job that groups by user. Counts come from a sketch, with an error
    below 0.1% of the total.
    """
    return estimates.heavy_creators(read_table(spark, data_dir, "user_table"))


def approx_shared_creators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of creators shared by each pair of domains.

    This shows which communities overlap. Events are aggregated into one sketch per domain before
    the pairwise comparison.
    """
    return estimates.shared_creators(read_table(spark, data_dir, "page_creations"))


def review_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Draw a stratified sample of up to 20 pages per domain for spot checks.

    Sampling is uniform within a domain, and the sample weights sum to the domain's page count. The
    sample is deterministic for a given seed.
    """
    return estimates.spot_check_sample(
        read_table(spark, data_dir, "domain_table"), seed=seed
    )


def bot_scores(
    spark: SparkSession,
    data_dir: str,
    train_before: TimestampLike = defaults.TRAIN_BEFORE,
    model_location: str | None = None,
) -> DataFrame:
    """Train and save the bot classifier, then score newer pages and unlabelled pages.

    The model uses only page features, not the creator's identity, so it also detects bots that lack
    the bot flag.
    """
    model_location = model_location or new_folder(spark, "bot-model")
    train_df, test_df = bots.split_train_test(
        read_table(spark, data_dir, "page_creations"), train_before
    )
    bots.train(train_df, model_location)
    return bots.score(test_df, model_location)


def domain_volume_forecast(
    spark: SparkSession, data_dir: str, day: TimestampLike = defaults.FORECAST_DAY
) -> DataFrame:
    """Return forecast and actual hourly page counts per domain for a day.

    The model is trained only on earlier days, so the residuals reflect both model error and
    anomalous hours.
    """
    return forecast.forecast_day(read_table(spark, data_dir, "page_time_table"), day)


def creator_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster registered creators into five behavioural segments.

    Features are volume, number of domains, page size and share of redirects. One row per creator.
    """
    return segments.creator_segments(read_table(spark, data_dir, "page_creations"))


def domain_suggestions(
    spark: SparkSession,
    data_dir: str,
    train_before: TimestampLike = defaults.TRAIN_BEFORE,
) -> DataFrame:
    """Recommend three new domains to each creator.

    Recommendations are based on co-occurrence with the creator's smallest domain, falling back to
    popular domains.
    """
    return suggestions.suggest_domains(
        read_table(spark, data_dir, "page_creations"), train_before
    )


def unusual_creators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank outlier accounts by their deviation from the domain baseline.

    This helps moderators find spammers and runaway scripts. Every account that is at least three
    deviations from the baseline is listed with its most anomalous feature.
    """
    return outliers.unusual_creators(read_table(spark, data_dir, "page_creations"))
