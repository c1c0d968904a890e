"""Read the stored reports for the six hours preceding the latest complete hour.

At 15:37 the latest complete hour is 14:00 to 15:00, so the recent period is 08:00 to 14:00.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pagetide.functions.times import HOUR, TimestampLike, hour_as_of, hour_number_of
from pagetide.operators.windows import WINDOW_COLUMNS
from pagetide.reports.store import (
    DOMAIN_BOT_STATS,
    DOMAIN_STATS,
    REPORT_HOURS,
    USER_STATS,
    ReportStore,
    explode_entries,
)

RECENT_HOURS = 6
SKIPPED_HOURS = 1


def recent_period(as_of: TimestampLike | None = None) -> tuple[datetime, datetime]:
    """Return the inclusive start and exclusive end of the recent period."""
    end = hour_as_of(as_of) - SKIPPED_HOURS * HOUR
    return end - RECENT_HOURS * HOUR, end


def domain_stats(store: ReportStore, as_of: TimestampLike | None = None) -> DataFrame:
    """Return page counts per domain for each recent hour, skipping hours without a report."""
    return _recent_reports(store, DOMAIN_STATS, as_of).select(
        col("start_hour").alias("time_start"),
        col("end_hour").alias("time_end"),
        "statistics",
    )


def bot_stats(store: ReportStore, as_of: TimestampLike | None = None) -> DataFrame:
    """Return bot page counts per domain for the recent period, if the report exists."""
    return _recent_reports(store, DOMAIN_BOT_STATS, as_of).select(
        *WINDOW_COLUMNS, "statistics"
    )


def top_users(store: ReportStore, as_of: TimestampLike | None = None) -> DataFrame:
    """Return the top creators and their page titles for the recent period, if the report exists."""
    entries = explode_entries(_recent_reports(store, USER_STATS, as_of))
    return entries.select(
        *WINDOW_COLUMNS, "user_id", "user_name", "created_pages", "page_titles"
    )


def _recent_reports(
    store: ReportStore, report: str, as_of: TimestampLike | None
) -> DataFrame:
    """Return the reports whose window falls entirely within the recent period."""
    start, end = map(hour_number_of, recent_period(as_of))
    return store.read(report, range(start, end - REPORT_HOURS[report] + 1))
