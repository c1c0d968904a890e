"""Aggregations for the three reports, computed from the two serving tables keyed by time.

Each report covers a window ``[start_hour, end_hour)``. The builders take ``window_ends``, the end
hours of the windows to build, or ``None`` for the full history. Empty windows produce no report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    flatten,
    inline,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from pagetide.functions.times import HOUR, hour_floor
from pagetide.operators.joins import lookup_join
from pagetide.operators.ranking import top_creators
from pagetide.operators.stacking import union_with_labels
from pagetide.operators.windows import (
    WINDOW_COLUMNS,
    WindowEnds,
    filter_by_windows,
    window_totals,
)
from pagetide.session import checkpoint_with_metrics

USER_HOUR_KEY = ["user_id", "hour"]


def domain_statistics(
    pages: DataFrame, hours: int, window_ends: WindowEnds = None
) -> DataFrame:
    """Return one row per window, with an array of page counts per domain, sorted by domain."""
    counts = window_totals(
        pages, "rev_timestamp", "domain", hours, window_ends, pages=lit(1)
    )
    entry = struct("domain", col("pages").cast("int").alias("created_pages"))
    return counts.groupBy(*WINDOW_COLUMNS).agg(
        sort_array(collect_list(entry)).alias("statistics")
    )


def diff_domain_reports(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the counts that differ between two domain report versions, treating missing as 0."""

    def get_page_count(version: str) -> Column:
        pages = when(col("version") == version, col("created_pages")).otherwise(0)
        return F.max(pages).alias(f"{version}_pages")

    return (
        union_with_labels({"old": old, "new": new}, "version")
        .select("version", "start_hour", inline("statistics"))
        .groupBy("start_hour", "domain")
        .agg(get_page_count("old"), get_page_count("new"))
        .filter(col("old_pages") != col("new_pages"))
    )


def top_creator_titles(
    activity: DataFrame, hours: int, window_ends: WindowEnds = None
) -> DataFrame:
    """Return one row per title for each window's top creators, so no task has to collect them."""
    creator_hours, size_bytes = _top_creator_hours(activity, hours, window_ends)
    titles = _hourly_activity(activity, hours, window_ends).filter(
        isnotnull("page_title")
    )
    joined = lookup_join(titles, creator_hours, USER_HOUR_KEY, lookup_bytes=size_bytes)
    return joined.select("start_hour", "user_id", "page_title")


def user_statistics(
    activity: DataFrame, hours: int, window_ends: WindowEnds = None
) -> DataFrame:
    """Return one row per window, listing its top creators by rank with all their sorted titles.

    Each entry uses the user's latest name. Users are ranked first, so only the top creators' titles
    are fetched. Titles are collected and sorted once per hour, then merged for each window.
    """
    creator_hours, size_bytes = _top_creator_hours(activity, hours, window_ends)
    creator_activity = lookup_join(
        _hourly_activity(activity, hours, window_ends),
        creator_hours,
        USER_HOUR_KEY,
        "semi",
        size_bytes,
    )
    hourly = creator_activity.groupBy(*USER_HOUR_KEY).agg(
        F.max(struct("rev_timestamp", "user_text")).alias("latest"),
        sort_array(collect_list("page_title")).alias("titles"),
    )
    entries = (
        hourly.join(creator_hours.hint("shuffle_hash"), USER_HOUR_KEY)
        .groupBy(*WINDOW_COLUMNS, "place", "user_id")
        .agg(
            F.max("created_pages").cast("int").alias("created_pages"),
            F.max("latest")["user_text"].alias("user_name"),
            sort_array(flatten(collect_list("titles"))).alias("page_titles"),
        )
    )
    entry = struct("user_name", "user_id", "created_pages", "page_titles")
    ranked_entries = sort_array(collect_list(struct("place", entry.alias("entry"))))
    return entries.groupBy(*WINDOW_COLUMNS).agg(
        ranked_entries["entry"].alias("statistics")
    )


def _top_creator_hours(
    activity: DataFrame, hours: int, window_ends: WindowEnds
) -> tuple[DataFrame, int]:
    """Return each window's top creators exploded by ``hour``, and their estimated size in bytes."""
    page_count = isnotnull("page_id").cast("int")
    counts = window_totals(
        activity,
        "rev_timestamp",
        "user_id",
        hours,
        window_ends,
        created_pages=page_count,
    )
    creators, metrics = checkpoint_with_metrics(top_creators(counts, *WINDOW_COLUMNS))
    hour_starts = array(
        *(col("start_hour") + lit(offset * HOUR) for offset in range(hours))
    )
    return creators.withColumn("hour", explode(hour_starts)), metrics["bytes"] * hours


def _hourly_activity(
    activity: DataFrame, hours: int, window_ends: WindowEnds
) -> DataFrame:
    filtered = filter_by_windows(activity, "rev_timestamp", hours, window_ends)
    hour = hour_floor("rev_timestamp").alias("hour")
    return filtered.select("user_id", hour, "rev_timestamp", "user_text", "page_title")
