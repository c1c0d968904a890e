"""Plans that run maintenance jobs on a new store and return the resulting changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, count, lit, octet_length, when

from pagetide.functions.times import TimestampLike
from pagetide.operators.stacking import union_with_labels
from pagetide.operators.windows import WINDOW_COLUMNS
from pagetide.plans import defaults
from pagetide.reports.jobs import ReportJob
from pagetide.reports.store import USER_STATS, ReportStore, explode_entries
from pagetide.schemas import LONG
from pagetide.session import checkpoint, new_folder, run_concurrently
from pagetide.sources.files import read_table, stream_table
from pagetide.store.folders import ScratchFolder
from pagetide.store.history import EventHistory
from pagetide.store.serving import ServingStore
from pagetide.streaming.ingest import start_ingest
from pagetide.tables import SERVED_COLUMNS
from pagetide.upkeep.erasure import USER_TABLES, erase
from pagetide.upkeep.expiry import open_cold_tables, read_with_dated_at, expire
from pagetide.upkeep.recovery import recover_page_ids
from pagetide.upkeep.settling import settle


def settle_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build reports from a copy of the serving tables, apply late writes, and reconcile the store.

    One row per report entry present before or after reconciliation, with both counts. A report
    whose window is now empty is marked ``withdrawn``. ``title_bytes`` is the total size of a user's
    corrected titles.
    """
    location = new_folder(spark, "settling")
    serving_store = _copy_store(spark, data_dir, location)
    report_store = ReportStore(spark, location)
    ReportJob(report_store, serving_store.read).rebuild()
    before_df = report_store.entries()
    run_concurrently(
        spark, serving_store.upserts(read_table(spark, data_dir, "late_writes"))
    )
    settle(spark, location)

    title_bytes = aggregate(
        "page_titles", lit(0).cast(LONG), lambda acc, title: acc + octet_length(title)
    )
    after_df = report_store.entries(with_titles=True).withColumn(
        "title_bytes", title_bytes
    )
    key_columns = ["report", *WINDOW_COLUMNS, "domain", "user_id"]
    grouped = union_with_labels(
        {"before": before_df, "after": after_df}, "state"
    ).groupBy(*key_columns)
    is_withdrawn = (
        count("new_pages").over(Window.partitionBy("report", "start_hour")) == 0
    )
    return grouped.agg(
        _value_in_state("before", "created_pages").alias("old_pages"),
        _value_in_state("after", "created_pages").alias("new_pages"),
        F.max("title_bytes").alias("title_bytes"),
    ).select(
        *key_columns,
        "old_pages",
        "new_pages",
        is_withdrawn.alias("withdrawn"),
        "title_bytes",
    )


def expire_store(
    spark: SparkSession,
    data_dir: str,
    before: TimestampLike = defaults.EXPIRE_BEFORE,
    location: str | None = None,
) -> DataFrame:
    """Move rows older than ``before`` from a copy of the serving tables to cold storage.

    Tables without a timestamp derive one from the matching page in the other tables. Returns the
    rows of both storage tiers, with the tier in ``held_in``. Columns missing from a row's source
    table are null.
    """
    location = location or new_folder(spark, "expiry")
    warm_location = f"{location}/store"
    cold_location = f"{location}/cold"
    store = _copy_store(spark, data_dir, warm_location)
    expire(spark, before, warm_location, cold_location)
    tiers = {
        "cold": {
            name: table.read()
            for name, table in open_cold_tables(spark, cold_location).items()
        },
        "store": {name: read_with_dated_at(store, name) for name in store.tables},
    }
    df = union_with_labels(
        {
            tier: union_with_labels(tables, "table_name")
            for tier, tables in tiers.items()
        },
        "held_in",
    )
    return df.select("table_name", *SERVED_COLUMNS, "dated_at", "held_in")


def quarantine_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the log, then recover quarantined events whose page id was sent as a string.

    The resulting tables are the same as if the id had been numeric. Returns each row inserted or
    updated by the recovery, with its ``seq``. Columns missing from a row's source table are null.
    """
    location = new_folder(spark, "recovery")
    store = ServingStore(spark, location)
    records = stream_table(spark, data_dir, "topic_records")
    start_ingest(records, store, f"{location}/progress").awaitTermination()
    run_concurrently(spark, [table.compact for table in store.tables.values()])
    recover_page_ids(store)

    tables = {name: table.read_with_origin() for name, table in store.tables.items()}
    changed = union_with_labels(tables, "table_name").filter(
        col("outcome") != "unchanged"
    )
    return changed.select("table_name", *SERVED_COLUMNS, "seq", "outcome")


def erase_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the requested accounts from a copy of the user tables, events and top-user reports.

    One row per dataset (``holder``) and user, and per window for the report, with the user's count
    before and after erasure. Events are retained with their creator removed, and the remaining
    creators move up in the rankings.
    """
    scratch = ScratchFolder(spark, "erasure")
    serving_store = _copy_store(spark, data_dir, scratch.location, *USER_TABLES)
    history = EventHistory(spark, scratch.location)
    report_store = ReportStore(spark, scratch.location)
    history.put(read_table(spark, data_dir, "page_creations"))
    ReportJob(report_store, serving_store.read, [USER_STATS]).rebuild()

    def count_by_user() -> DataFrame:
        tables = {name: serving_store.read(name) for name in USER_TABLES}
        tables["page_creations"] = history.read()
        counts = {name: df.groupBy("user_id").count() for name, df in tables.items()}
        counts[USER_STATS] = explode_entries(report_store.read(USER_STATS)).select(
            "start_hour", "user_id", col("created_pages").alias("count")
        )
        return union_with_labels(counts, "holder")

    before_df = checkpoint(count_by_user())
    for outdated in erase(
        read_table(spark, data_dir, "read_requests"), scratch.location
    ):
        scratch.discard(outdated)
    states = {"before": before_df, "after": count_by_user()}
    grouped = union_with_labels(states, "state").groupBy(
        "holder", "start_hour", "user_id"
    )
    return grouped.agg(
        *(_value_in_state(state, "count").alias(f"count_{state}") for state in states)
    )


def _copy_store(
    spark: SparkSession, data_dir: str, location: str, *names: str
) -> ServingStore:
    store = ServingStore(spark, location).create()
    store.load(
        {name: read_table(spark, data_dir, name) for name in names or store.tables}
    )
    return store


def _value_in_state(state: str, column: str) -> Column:
    return F.max(when(col("state") == state, col(column)))
