"""Plans for domain and creator activity analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagetide.analytics import centrality, domains, networks, users
from pagetide.sources.files import read_table, read_tables


def domain_hourly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled hourly time series of page creations per domain.

    Missing hours are filled with 0, so deltas, six-hour totals and running totals can be charted
    directly.
    """
    return domains.hourly_trend(read_table(spark, data_dir, "page_time_table"))


def domain_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly spikes in each domain's page creations relative to the preceding day.

    The threshold is three times the hourly mean, plus three. The bot share distinguishes bulk
    imports from surges in human activity.
    """
    return domains.spikes(read_table(spark, data_dir, "page_time_table"))


def creator_mix_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down pages by creator type (bot, anonymous or registered) per day and domain.

    ``grain`` identifies the aggregation level: day and domain, day, domain or grand total.
    """
    return domains.creator_mix(read_table(spark, data_dir, "page_creations"))


def top_users_per_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each domain's top 20 creators.

    Their share of all the domain's pages shows how much it depends on a few accounts.
    """
    return domains.top_users(read_table(spark, data_dir, "page_creations"))


def page_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile pages per domain and namespace, with exact size percentiles.

    Redirects are counted but excluded from size statistics, as they would lower the percentiles.
    """
    return domains.page_sizes(read_table(spark, data_dir, "page_creations"))


def titles_across_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find article titles that were created in multiple domains.

    These indicate trending topics or spam. Returns one row per title, with the domain and time of
    its first occurrence.
    """
    return domains.shared_titles(read_table(spark, data_dir, "page_creations"))


def account_age_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each domain's page creations by account age.

    Returns one row per domain and age bucket at page creation time: first day, first month, first
    year, older, or unknown.
    """
    return domains.account_ages(read_table(spark, data_dir, "page_creations"))


def user_group_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each domain's pages and creators per user group.

    A page is counted under each of its creator's groups, such as admins or bots, or under null if
    the creator has none.
    """
    return domains.user_groups(read_table(spark, data_dir, "page_creations"))


def user_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each account's username history with validity periods (SCD Type 2).

    Supports point-in-time name lookups in reports. Reverting to an earlier name starts a new period.
    """
    return users.name_history(read_table(spark, data_dir, "user_time_table"))


def top_human_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's top 20 creators, excluding bot-created pages.

    Bots would otherwise dominate. A page is excluded only if ``page_time_table`` flags it.
    """
    return users.top_humans(
        *read_tables(spark, data_dir, "user_time_table", "page_time_table")
    )


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise every registered creator.

    Returns one row per account, with its creation volume, domain count, active days, latest name
    and primary domain.
    """
    return users.profiles(read_table(spark, data_dir, "page_creations"))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's page creations.

    A session ends after more than 30 minutes of inactivity, but can span renames and midnight.
    """
    return users.sessions(read_table(spark, data_dir, "user_time_table"))


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute creator retention for cohorts defined by first-seen date.

    Returns one row per cohort date and day offset, with the share of the cohort that was active
    on that day.
    """
    return users.retention(read_table(spark, data_dir, "user_time_table"))


def unflagged_fast_creators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that create pages at bot-like rates but lack the bot flag.

    The bot report misses these accounts. Returns one row per account that created at least five
    pages within 60 seconds, with its peak minute.
    """
    return users.unflagged_fast_creators(read_table(spark, data_dir, "page_creations"))


def redirect_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every redirect to its final target, detecting cycles and broken links.

    Returns one row per redirect, with a ``status`` of resolved, broken or loop. There is no limit
    on chain length.
    """
    return networks.redirect_targets(read_table(spark, data_dir, "page_creations"))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group account ids that are linked by shared usernames.

    Renames and per-site ids cause reports to count one person several times. Returns one row per
    id, with its group's totals.
    """
    return networks.linked_accounts(read_table(spark, data_dir, "user_time_table"))


def creator_domain_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centrality of each creator and domain, independent of page volume.

    The score is PageRank after 20 iterations on a bipartite graph with one edge per distinct
    creator-domain pair.
    """
    return centrality.creator_domain_rank(read_table(spark, data_dir, "page_creations"))
