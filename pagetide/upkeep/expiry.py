"""Limit the size of a store by archiving expired rows to cold storage."""

from __future__ import annotations

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from pagetide.functions.times import TimestampLike, time_literal
from pagetide.operators.joins import salted_join
from pagetide.schemas import TIME, extend_schema
from pagetide.session import checkpoint_with_metrics, run_concurrently
from pagetide.store.keyed import KeyedTable
from pagetide.store.serving import ServingStore
from pagetide.tables import SERVING_TABLES, MergeRule

# Timestamp lookups for tables without a timestamp: (source tables, join keys), in priority order.
DATE_SOURCES = {
    "domain_table": [(["page_time_table"], ["domain", "page_id"])],
    "page_table": [(["page_time_table", "user_time_table"], ["page_id"])],
    "user_table": [
        (["user_time_table"], ["user_id", "page_id"]),
        (["page_time_table"], ["page_id"]),
    ],
}


def open_cold_tables(spark: SparkSession, location: str) -> dict[str, KeyedTable]:
    """Return the cold storage tables, which use the serving schemas plus a ``dated_at`` column."""
    specs = (
        replace(
            spec,
            schema=extend_schema(spec.schema, dated_at=TIME),
            rule=MergeRule.LATEST_WRITE,
        )
        for spec in SERVING_TABLES
    )
    return {spec.name: KeyedTable(spark, location, spec).create() for spec in specs}


def read_with_dated_at(store: ServingStore, name: str) -> DataFrame:
    """Read a table and add ``dated_at``: the row's timestamp, or the latest known for its page."""
    columns = store.tables[name].spec.schema.names
    df = store.read(name)
    time_cols = [] if name in DATE_SOURCES else ["rev_timestamp"]
    for sources, join_keys in DATE_SOURCES.get(name, []):
        lookups = (
            store.read(source).select(*join_keys, "rev_timestamp") for source in sources
        )
        time_cols.append(f"time_{len(time_cols)}")
        latest = (
            reduce(DataFrame.union, lookups)
            .groupBy(*join_keys)
            .agg(F.max("rev_timestamp"))
        )
        df = salted_join(df, latest.toDF(*join_keys, time_cols[-1]), join_keys, "left")
    return df.select(*columns, coalesce(*time_cols).alias("dated_at"))


def expire(
    spark: SparkSession, cutoff: TimestampLike, location: str, cold_location: str
) -> None:
    """Archive rows dated before ``cutoff`` from all five tables. Undated rows are retained.

    Rows are upserted into the cold table before they are deleted, and the tables that supply the
    timestamps are processed last, so an interrupted run is safe to retry. Stop ingestion while
    this runs.
    """
    store = ServingStore(spark, location)
    cold_tables = open_cold_tables(spark, cold_location)

    def archive_expired_rows(name: str) -> None:
        df = read_with_dated_at(store, name)
        expired, metrics = checkpoint_with_metrics(
            df.filter(df.dated_at < time_literal(cutoff))
        )
        if metrics["count"]:
            cold_tables[name].merge(expired)
            store.tables[name].remove(expired.select(*cold_tables[name].spec.key))

    for table_names in (DATE_SOURCES, store.tables.keys() - DATE_SOURCES):
        run_concurrently(
            spark, [partial(archive_expired_rows, name) for name in table_names]
        )
