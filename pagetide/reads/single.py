"""Ad-hoc reads that answer one request at a time.

Parameters are passed as literals in a filter on the table's key and never interpolated into SQL,
so they are pushed down to the scan and are safe from injection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull

from pagetide.functions.times import TimestampLike, to_utc
from pagetide.operators.periods import between


def domains(domain_table: DataFrame) -> DataFrame:
    """Return the distinct domains in which pages were created, without normalizing them."""
    return domain_table.select("domain").distinct()


def pages_of_user(user_table: DataFrame, user_id: int) -> DataFrame:
    """Return all pages that a user created."""
    return user_table.filter(col("user_id") == user_id).select(
        "user_id", "page_id", "page_title"
    )


def article_count(domain_table: DataFrame, domain: str) -> DataFrame:
    """Return one row with the domain's ``page_count``, which is 0 for an unknown domain."""
    return domain_table.filter(col("domain") == domain).agg(
        count("*").alias("page_count")
    )


def page(page_table: DataFrame, page_id: int) -> DataFrame:
    """Return the page with the given id, if it exists."""
    return page_table.filter(col("page_id") == page_id).select("page_id", "page_title")


def active_users(
    user_time_table: DataFrame, start: TimestampLike, end: TimestampLike
) -> DataFrame:
    """Count the pages created per user id and name between ``start`` and ``end``, inclusive."""
    return (
        _filter_activity(user_time_table, start, end)
        .groupBy("user_id", "user_text")
        .agg(count("page_id").alias("created_pages_count"))
    )


def activity_moments(
    user_time_table: DataFrame, start: TimestampLike, end: TimestampLike
) -> DataFrame:
    """Return the ``active_users`` counts broken down by timestamp.

    The table is keyed by timestamp, user id and name, so each count is 0 or 1 and needs no shuffle.
    """
    page_count = isnotnull("page_id").cast("long").alias("created_pages_count")
    return _filter_activity(user_time_table, start, end).select(
        "user_id", "user_text", page_count
    )


def _filter_activity(
    user_time_table: DataFrame, start: TimestampLike, end: TimestampLike
) -> DataFrame:
    start_utc = to_utc(start, "start of range")
    end_utc = to_utc(end, "end of range")
    return between(user_time_table, "rev_timestamp", start_utc, end_utc)
