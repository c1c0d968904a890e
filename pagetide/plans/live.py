"""Plans that incrementally update live views from streaming sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagetide.operators.decode import decode
from pagetide.session import new_folder
from pagetide.sources.files import read_table, stream_table
from pagetide.streaming.bot_runs import BotRuns
from pagetide.streaming.changes import PageChanges
from pagetide.streaming.closed_hours import ClosedHours
from pagetide.streaming.counts import (
    CREATION_KEY,
    BotWindowCounts,
    DomainHourlyCounts,
    TopUsers,
)
from pagetide.streaming.deliveries import DeliveryDeduplicator
from pagetide.streaming.directory import DomainDirectory


def stream_domain_hourly_counts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Maintain hourly page counts per domain directly from the message log.

    Counts are available without waiting for the hourly job. Redelivered events are deduplicated,
    and late events are still counted.
    """
    view = DomainHourlyCounts(spark, location or new_folder(spark, "hourly-counts"))
    return view.catch_up(
        decode(stream_table(spark, data_dir, "topic_records"), CREATION_KEY)
    )


def stream_bot_window_counts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Maintain bot page counts per domain over sliding six-hour windows.

    One row per window and domain. Redelivered events are deduplicated, and late events are still
    counted.
    """
    view = BotWindowCounts(spark, location or new_folder(spark, "bot-counts"))
    return view.catch_up(stream_table(spark, data_dir, "page_creations"))


def stream_top_users(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Maintain the top 20 creators for each six-hour window.

    Unlike the hourly report, this counts every page that a user created in the same second. Late
    events can change the ranking of an earlier window.
    """
    view = TopUsers(spark, location or new_folder(spark, "top-users"))
    return view.catch_up(stream_table(spark, data_dir, "page_creations"))


def stream_domain_directory(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Maintain the domain list and page counts, starting from the stored domain table.

    One row per domain, including the number of new pages and whether all of its pages are new.
    """
    existing_pages = stream_table(spark, data_dir, "domain_table")
    view = DomainDirectory(
        spark, location or new_folder(spark, "directory"), existing_pages
    )
    return view.catch_up(stream_table(spark, data_dir, "page_creations"))


def stream_bot_runs(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Sessionize each bot's page creations into runs.

    A run is a bot's activity in one domain with no gap longer than five minutes, and roughly
    corresponds to one bot job. A late event may merge two runs.
    """
    view = BotRuns(spark, location or new_folder(spark, "bot-runs"))
    return view.catch_up(stream_table(spark, data_dir, "page_creations"))


def stream_closed_hours(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish each hour's domain counts once, after a one-hour grace period.

    This suits consumers that cannot handle updates. Events that arrive after their window has
    closed are stored separately.
    """
    view = ClosedHours(spark, location or new_folder(spark, "closed-hours"))
    return view.catch_up(stream_table(spark, data_dir, "page_creations"))


def stream_first_deliveries(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Deduplicate the stream, keeping the first delivery of each event.

    The feed has at-least-once delivery. Events are deduplicated by id with no time limit; events
    without an id are always kept.
    """
    view = DeliveryDeduplicator(
        spark, location or new_folder(spark, "first-deliveries")
    )
    return view.catch_up(stream_table(spark, data_dir, "page_creations"))


def stream_page_changes(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Emit a change feed of inserts and title updates for the page table.

    A cache or search index can use this feed to stay in sync with the table. Events that leave the
    current title unchanged are not emitted.
    """
    existing_pages = read_table(spark, data_dir, "page_table")
    view = PageChanges(
        spark, location or new_folder(spark, "page-changes"), existing_pages
    )
    return view.catch_up(stream_table(spark, data_dir, "page_creations"))
