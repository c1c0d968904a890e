"""Plans that answer read requests from the serving tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pagetide.plans import defaults
from pagetide.reads import bulk, catalog, single, staleness
from pagetide.session import new_folder
from pagetide.sources.files import read_table, read_tables
from pagetide.store.keyed import KeyedTable


def list_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the domains in which pages were created.

    Domain names are case- and whitespace-sensitive.
    """
    return single.domains(read_table(spark, data_dir, "domain_table"))


def pages_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pages for each requested user.

    Repeated requests for a user do not produce duplicate pages, and results are not truncated.
    """
    return bulk.pages_of_users(
        *read_tables(spark, data_dir, "read_requests", "user_table")
    )


def article_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page count for each requested domain.

    One row per request. An unknown domain has 0 pages.
    """
    return bulk.article_counts(
        *read_tables(spark, data_dir, "read_requests", "domain_table")
    )


def page_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each requested page by id.

    One row per request with a matching page id.
    """
    return bulk.pages_by_id(
        *read_tables(spark, data_dir, "read_requests", "page_table")
    )


def active_users_in_range(
    spark: SparkSession,
    data_dir: str,
    start: str = defaults.RANGE_START,
    end: str = defaults.RANGE_END,
) -> DataFrame:
    """List the users who created pages in a time range, with their page counts.

    Both bounds are inclusive. One row per user id and name, so a renamed user has multiple rows.
    """
    return single.active_users(
        read_table(spark, data_dir, "user_time_table"), start, end
    )


def user_activity_rows(
    spark: SparkSession,
    data_dir: str,
    start: str = defaults.RANGE_START,
    end: str = defaults.RANGE_END,
) -> DataFrame:
    """List user activity per timestamp within a time range.

    One row per timestamp, user id and name, with a count of 1 if it references a page. The
    timestamp is not returned, so the result can contain duplicate rows.
    """
    return single.activity_moments(
        read_table(spark, data_dir, "user_time_table"), start, end
    )


def range_request_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each time-range request and count the pages created in its range.

    One row per request, with a ``status`` of ok, reversed or unreadable. Only pages created by
    registered users are counted, and both bounds are inclusive.
    """
    return bulk.range_totals(
        *read_tables(spark, data_dir, "read_requests", "user_time_table")
    )


def lookup_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each lookup against the state of the store as of its request time.

    One row per lookup, with the items that were visible and those that existed but had not yet
    arrived. This measures the read staleness caused by ingestion lag.
    """
    tables = read_tables(spark, data_dir, "read_requests", "page_creations")
    return staleness.lookup_staleness(*tables)


def page_catalog(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Combine all five serving tables into a stored catalog with one row per domain and page id.

    Pages that share an id keep their own title and creator where the tables can disambiguate them;
    ``matched_by`` records the match method. A rerun overwrites the catalog.
    """
    location = location or new_folder(spark, "catalog")
    table = KeyedTable(spark, location, catalog.PAGE_CATALOG).create()
    table.replace(catalog.page_catalog(partial(read_table, spark, data_dir)))
    return table.read()
