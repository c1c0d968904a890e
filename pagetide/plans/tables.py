"""Plans that upsert decoded events into copies of the serving tables and compact a write log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pagetide.functions.times import TimestampLike, time_literal
from pagetide.plans import defaults
from pagetide.session import new_folder
from pagetide.sources.files import read_table
from pagetide.store.keyed import KeyedTable
from pagetide.tables import (
    DOMAIN_TABLE,
    PAGE_TABLE,
    PAGE_TIME_TABLE,
    USER_TABLE,
    USER_TIME_TABLE,
    TableSpec,
)


def upsert_domain_table(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert events into the table of pages by domain.

    One row per domain and page in the merged table, with an ``outcome`` of inserted or unchanged.
    """
    return _merge_table(spark, data_dir, DOMAIN_TABLE, location)


def upsert_user_table(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert events into the table of pages by registered user.

    Anonymous creators are excluded. One row per user and page, with the latest title and whether
    the row was inserted, updated or unchanged.
    """
    return _merge_table(spark, data_dir, USER_TABLE, location)


def upsert_user_time_table(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert events into the table of user activity by time.

    One row per timestamp, user id and name, with the latest event's page and the row's ``outcome``.
    Pages that a user created at the same timestamp collapse into one row.
    """
    return _merge_table(spark, data_dir, USER_TIME_TABLE, location)


def upsert_page_table(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert events into the table of pages by id.

    One row per id, with the latest title from any domain and the row's ``outcome``.
    """
    return _merge_table(spark, data_dir, PAGE_TABLE, location)


def upsert_page_time_table(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert events into the table of pages by time.

    One row per timestamp and page, with the latest domain and bot flag and the row's ``outcome``.
    """
    return _merge_table(spark, data_dir, PAGE_TIME_TABLE, location)


def compact_write_log(
    spark: SparkSession, data_dir: str, before: TimestampLike = defaults.COMPACT_BEFORE
) -> DataFrame:
    """Upsert events into the user table and compact those that arrived ``before`` a cutoff.

    Compaction keeps reads cheap without changing their results. One row per key, indicating whether
    its latest version is in the snapshot or still in the write log.
    """
    table = KeyedTable(spark, new_folder(spark, "compaction"), USER_TABLE).create()
    events = read_table(spark, data_dir, "page_creations")
    is_before_cutoff = col("arrived_at") < time_literal(before)
    older_write = table.upsert(events.filter(is_before_cutoff))
    table.upsert(events.filter(~is_before_cutoff))
    table.compact(through=older_write)
    return table.read_with_origin().select(
        "user_id", "page_id", "seq", "page_title", "held_in"
    )


def _merge_table(
    spark: SparkSession, data_dir: str, spec: TableSpec, location: str | None
) -> DataFrame:
    """Merge events into a copy of the table and return each row with its merge outcome."""
    table = KeyedTable(spark, location or new_folder(spark, "merge"), spec).create()
    events = read_table(spark, data_dir, "page_creations")
    return table.merge(events, start_from=read_table(spark, data_dir, spec.name))
