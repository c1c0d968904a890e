"""Plans that build, store and read reports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pagetide.functions.times import HOUR, TimestampLike, hour_floor, time_literal
from pagetide.operators.latest import filled
from pagetide.operators.periods import before, between
from pagetide.operators.windows import WINDOW_COLUMNS
from pagetide.plans import defaults
from pagetide.reads import bulk
from pagetide.reports import recent
from pagetide.reports.build import diff_domain_reports, top_creator_titles
from pagetide.reports.jobs import ReportJob
from pagetide.reports.store import (
    DOMAIN_BOT_STATS,
    DOMAIN_STATS,
    REPORT_HOURS,
    USER_STATS,
    ReportStore,
    explode_entries,
)
from pagetide.session import new_folder
from pagetide.sources.files import read_table, read_tables, stream_table
from pagetide.store.serving import ServingStore
from pagetide.system import run_all_stages
from pagetide.tables import PAGE_TIME_TABLE


def hourly_reports(
    spark: SparkSession,
    data_dir: str,
    as_of: TimestampLike = defaults.AS_OF,
    location: str | None = None,
) -> DataFrame:
    """Run the hourly job once and return the stored report entries.

    The job computes page counts per domain over one hour, bot page counts per domain over six
    hours, and the top 20 creators with their titles over six hours. All windows end at the last
    hour boundary.
    """
    job = _create_report_job(spark, data_dir, location)
    job.run_hourly(as_of)
    return job.store.entries(with_titles=True)


def scheduled_report_runs(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Execute every successful run in the schedule and return totals for each stored report.

    A second run in the same hour overwrites the first, and hours without a successful run have no
    reports. One row per report, with the run that last wrote it.
    """
    job = _create_report_job(spark, data_dir, location)
    job.run_schedule(read_table(spark, data_dir, "report_runs"))
    return job.store.totals()


def report_backfill(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Backfill reports for skipped or failed runs and return the stored entries.

    Each run covers only its own hour, so later runs never fill these gaps. Existing reports are
    left unchanged.
    """
    job = _create_report_job(spark, data_dir, location)
    job.backfill(read_table(spark, data_dir, "report_runs"))
    return job.store.entries()


def feed_to_reports(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Run the pipeline end to end from the raw feed and return the report entries for every hour.

    Publishing, ingestion and reporting use the same stores as in production. An interrupted run can
    safely be rerun.
    """
    feed = stream_table(spark, data_dir, "feed_records")
    return run_all_stages(
        spark, feed, location or new_folder(spark, "system")
    ).entries()


def report_refresh(
    spark: SparkSession,
    data_dir: str,
    reported_at: TimestampLike = defaults.LAST_REPORT_RUN,
) -> DataFrame:
    """Build reports as of ``reported_at``, upsert late events, and return the corrected counts.

    Only hours affected by late events are rebuilt. One row per hour and domain whose count changed.
    Counts can decrease because a late event can move a page to another domain.
    """
    location = new_folder(spark, "refresh")
    serving_store = ServingStore(spark, location)
    page_time_table = serving_store.tables[PAGE_TIME_TABLE.name].create()
    job = ReportJob(ReportStore(spark, location), serving_store.read, [DOMAIN_STATS])
    events = read_table(spark, data_dir, "page_creations").filter(
        filled(*PAGE_TIME_TABLE.key)
    )
    is_late = col("arrived_at") >= time_literal(reported_at)

    page_time_table.upsert(events.filter(~is_late))
    job.rebuild(reported_at)
    original_reports = job.store.read(DOMAIN_STATS)

    page_time_table.upsert(events.filter(is_late))
    job.refresh(events.filter(is_late), reported_at)
    return diff_domain_reports(original_reports, job.store.read(DOMAIN_STATS))


def domain_stats_all_hours(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Rebuild the pages-per-domain report for every historical hour.

    A single pass replaces thousands of hourly runs. One row per hour that has pages, with a sorted
    list of its domains.
    """
    store = _rebuild_report(spark, data_dir, location, DOMAIN_STATS)
    return store.read(DOMAIN_STATS).select(*WINDOW_COLUMNS, "statistics")


def domain_bot_stats_all_windows(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Rebuild the report of bot pages per domain for every historical six-hour window.

    Windows start on every hour boundary, and a missing bot flag is treated as false. One row per
    window that has bot pages, with a sorted list of its domains.
    """
    store = _rebuild_report(spark, data_dir, location, DOMAIN_BOT_STATS)
    return store.read(DOMAIN_BOT_STATS).select(*WINDOW_COLUMNS, "statistics")


def user_stats_all_windows(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Rebuild the top 20 creators, with their title lists, for every six-hour window.

    One row per window and ranked user. Ties are broken by lowest user id, and titles are sorted.
    """
    store = _rebuild_report(spark, data_dir, location, USER_STATS)
    entries = explode_entries(store.read(USER_STATS))
    return entries.select(
        *WINDOW_COLUMNS, "place", "user_id", "user_name", "created_pages", "page_titles"
    )


def top_user_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all page titles for each window's top creators, one row per title.

    A bot's title list can be too large for one row. This avoids collecting it in a single task.
    """
    return top_creator_titles(
        read_table(spark, data_dir, "user_time_table"), REPORT_HOURS[USER_STATS]
    )


def recent_domain_stats(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = defaults.AS_OF
) -> DataFrame:
    """Read stored hourly page counts per domain for the last six hours, excluding the latest hour.

    One row per hour. Hours with a failed run or no pages are omitted.
    """
    return recent.domain_stats(
        _build_recent_reports(spark, data_dir, DOMAIN_STATS, as_of), as_of
    )


def recent_bot_stats(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = defaults.AS_OF
) -> DataFrame:
    """Read stored bot page counts per domain for the last six hours, excluding the latest hour.

    One row, or none if that period's run failed or found no bot pages.
    """
    return recent.bot_stats(
        _build_recent_reports(spark, data_dir, DOMAIN_BOT_STATS, as_of), as_of
    )


def recent_top_users(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = defaults.AS_OF
) -> DataFrame:
    """Read the stored top 20 creators for the last six hours, excluding the latest hour.

    One row per ranked user, with their titles. The result is empty if that period's run failed.
    """
    return recent.top_users(
        _build_recent_reports(spark, data_dir, USER_STATS, as_of), as_of
    )


def report_request_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries for each recent-report request, as of the request time.

    One row per request and entry, plus one per request and missing report, whose ``status``
    indicates an empty window or a missed run. Titles are included only in the first request for
    each report.
    """
    return bulk.report_entries(*_build_requested_reports(spark, data_dir))


def report_request_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one API-style response row for each recent-report request.

    Each row contains the entries and the number of reports that were served, empty or never built,
    which shows the requests affected by a failed run.
    """
    return bulk.report_answers(*_build_requested_reports(spark, data_dir))


def _build_requested_reports(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, ReportStore]:
    """Return the requests, the runs, and a new store populated by the runs for requested hours."""
    requests, runs = read_tables(spark, data_dir, "read_requests", "report_runs")
    requested_hours = bulk.requested_reports(requests).select("end_hour").distinct()
    job = _create_report_job(spark, data_dir, None)
    job.run_schedule(
        runs.join(
            requested_hours,
            hour_floor("started_at") == requested_hours.end_hour,
            "semi",
        )
    )
    return requests, runs, job.store


def _create_report_job(
    spark: SparkSession, data_dir: str, location: str | None, *reports: str
) -> ReportJob:
    store = ReportStore(spark, location or new_folder(spark, "reports"))
    return ReportJob(
        store, partial(read_table, spark, data_dir), reports or tuple(REPORT_HOURS)
    )


def _rebuild_report(
    spark: SparkSession, data_dir: str, location: str | None, report: str
) -> ReportStore:
    job = _create_report_job(spark, data_dir, location, report)
    job.rebuild()
    return job.store


def _build_recent_reports(
    spark: SparkSession, data_dir: str, report: str, as_of: TimestampLike
) -> ReportStore:
    """Return a new store populated by the runs whose report window is within the recent period."""
    start, end = recent.recent_period(as_of)
    min_started_at = start + REPORT_HOURS[report] * HOUR
    max_started_at = before(end + HOUR)
    job = _create_report_job(spark, data_dir, None, report)
    job.run_schedule(
        between(
            read_table(spark, data_dir, "report_runs"),
            "started_at",
            min_started_at,
            max_started_at,
        )
    )
    return job.store
