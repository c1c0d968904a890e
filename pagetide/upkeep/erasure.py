"""Erasure of user accounts and their personal data from a store."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from pagetide.operators.joins import lookup_join
from pagetide.operators.latest import filled
from pagetide.operators.windows import WINDOW_COLUMNS
from pagetide.reports.jobs import ReportJob
from pagetide.reports.store import USER_STATS, ReportStore, explode_entries
from pagetide.session import checkpoint_with_metrics, run_concurrently
from pagetide.store.history import EventHistory
from pagetide.store.serving import ServingStore
from pagetide.streaming.archive import EventArchive

USER_TABLES = ("user_table", "user_time_table")
PII_COLUMNS = ("user_id", "user_text", "performer")


def erase(
    accounts: DataFrame, location: str, archive_location: str | None = None
) -> list[str]:
    """Erase each ``user_id`` in ``accounts`` from the store and return the paths to delete.

    The users' rows are deleted from both user tables. Their events are anonymized in the store and,
    if given, the daily archive, so a replay doesn't restore the accounts. Reports that listed them
    are rebuilt with the remaining users re-ranked, or removed if no users remain. Only the affected
    date partitions, buckets and files are rewritten, and the operation is idempotent.

    The returned paths are no longer read, but they contain older versions of the rows until the
    caller deletes them. Erasure does not cover the quarantine or the live views.
    """
    spark = accounts.sparkSession
    serving = ServingStore(spark, location)
    history = EventHistory(spark, location)
    reports = ReportStore(spark, location).create()
    user_ids, metrics = checkpoint_with_metrics(
        accounts.filter(filled("user_id"))
        .select(col("user_id").cast("long"))
        .distinct()
    )

    def match_users(df: DataFrame) -> DataFrame:
        return lookup_join(df, user_ids, ["user_id"], "semi", metrics["bytes"])

    def anonymize(events: DataFrame) -> DataFrame:
        erased = user_ids.withColumn("is_erased", lit(True))
        pii_columns = (name for name in PII_COLUMNS if name in events.columns)
        masked = {name: when(isnull("is_erased"), col(name)) for name in pii_columns}
        return lookup_join(
            events, erased, ["user_id"], "left", metrics["bytes"]
        ).withColumns(masked)

    tables = [serving.tables[name] for name in USER_TABLES]
    deletes = [partial(table.remove, user_ids) for table in tables]
    run_concurrently(
        spark, [*deletes, partial(history.edit, match_users(history.read()), anonymize)]
    )

    affected_entries = match_users(
        explode_entries(reports.read(USER_STATS)).select(*WINDOW_COLUMNS, "user_id")
    )
    job = ReportJob(reports, serving.read, [USER_STATS])
    job.correct(lambda report: affected_entries.select(*WINDOW_COLUMNS).distinct())
    reports.tables[USER_STATS].retire_log()
    datasets = [*tables, history, reports.tables[USER_STATS]]
    if archive_location:
        archive = EventArchive(spark, archive_location)
        archive.edit(
            lambda df: match_users(_with_user_id(df)),
            lambda df: anonymize(_with_user_id(df)),
        )
        datasets.append(archive)
    return [path for dataset in datasets for path in dataset.superseded()]


def _with_user_id(archived: DataFrame) -> DataFrame:
    return archived.withColumn("user_id", col("performer.user_id"))
