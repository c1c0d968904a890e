"""Routine maintenance for a Parquet-backed store: report refresh and compaction."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from pagetide.functions.times import TimestampLike
from pagetide.reports.jobs import ReportJob
from pagetide.reports.store import ReportStore
from pagetide.session import run_concurrently
from pagetide.store.serving import ServingStore


def settle(
    spark: SparkSession,
    location: str,
    as_of: TimestampLike | None = None,
    days_only: bool = False,
) -> None:
    """Refresh the reports affected by pending writes, then compact those writes into snapshots.

    A day's writes touch every bucket of the tables that are not partitioned by day. ``days_only``
    skips those tables, so the cost scales with the recent days rather than the full history.

    Ingestion can run concurrently: writes made after the start are deferred to the next run.
    Compaction happens last, so an interrupted run leaves the writes pending for a retry.
    """
    serving = ServingStore(spark, location)
    reports = ReportStore(spark, location)
    timestamp_dfs, compactions = [], []
    for table in serving.tables.values():
        pending_df, writes = table.pending()
        if table.spec.by_day:
            timestamp_dfs.append(pending_df.select("rev_timestamp"))
        if writes and (table.spec.by_day or not days_only):
            compactions.append(partial(table.compact, through=writes[-1]))

    ReportJob(reports, serving.read).refresh(
        reduce(DataFrame.union, timestamp_dfs), as_of
    )
    run_concurrently(
        spark, [*compactions, *(table.compact for table in reports.tables.values())]
    )


def superseded_folders(spark: SparkSession, location: str) -> list[str]:
    """List the store directories that new reads no longer use. The library never deletes them."""
    stores = (ServingStore(spark, location), ReportStore(spark, location).create())
    tables = (table for store in stores for table in store.tables.values())
    return [folder for table in tables for folder in table.superseded()]
