"""Bulk reads that answer a table of requests with one join instead of one lookup per request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from pagetide.functions.times import (
    EPOCH,
    HOUR,
    hour_floor,
    parse_request_time,
    seconds_between,
    time_literal,
)
from pagetide.operators.joins import lookup_join, salted_join
from pagetide.operators.ordered import with_running_total
from pagetide.operators.periods import shift_hours_back
from pagetide.operators.stacking import union_with_labels
from pagetide.operators.windows import WINDOW_COLUMNS, get_window_ends
from pagetide.reports.recent import RECENT_HOURS, SKIPPED_HOURS
from pagetide.reports.schedule import reported_hours
from pagetide.reports.store import (
    DOMAIN_BOT_STATS,
    DOMAIN_STATS,
    REPORT_HOURS,
    USER_STATS,
    ReportStore,
    explode_entries,
)
from pagetide.session import checkpoint, checkpoint_with_metrics

# Values of the ``endpoint`` column, which identifies a request's query type.
REPORT_ENDPOINTS = {
    "created_pages_statistics": DOMAIN_STATS,
    "bots_statistics": DOMAIN_BOT_STATS,
    "top_users_statistics": USER_STATS,
}
DOMAINS = "get_domains"
PAGES_BY_USER = "get_pages_created_by_user"
ARTICLE_COUNT = "get_articles_number_for_domain"
PAGE_BY_ID = "get_page_by_id"
ACTIVE_USERS = "get_users_active_in_time_range"

# Each running-total chunk spans at most 2 ** 16 consecutive ticks, or about nine hours.
TICK_CHUNK_BITS = 16


def pages_of_users(requests: DataFrame, user_table: DataFrame) -> DataFrame:
    """Return all pages created by the requested users, deduplicating repeated requests."""
    requested_users = (
        _filter_by_endpoint(requests, PAGES_BY_USER).select("user_id").distinct()
    )
    pages = user_table.select("user_id", "page_id", "page_title")
    return lookup_join(pages, requested_users, ["user_id"], "semi")


def article_counts(requests: DataFrame, domain_table: DataFrame) -> DataFrame:
    """Return the ``page_count`` of each request's domain, or 0 for an unknown domain."""
    count_requests = _filter_by_endpoint(requests, ARTICLE_COUNT).select(
        "request_id", "domain"
    )
    joined = lookup_join(
        count_requests, domain_table.groupBy("domain").count(), ["domain"], "left"
    )
    page_count = coalesce("count", lit(0)).alias("page_count")
    return joined.select("request_id", "domain", page_count)


def pages_by_id(requests: DataFrame, page_table: DataFrame) -> DataFrame:
    """Join each request to its page, dropping requests for unknown page ids."""
    page_requests = _filter_by_endpoint(requests, PAGE_BY_ID).select(
        "request_id", "page_id"
    )
    joined = salted_join(
        page_requests, page_table, ["page_id"], fact_rows=page_requests.count()
    )
    return joined.select("request_id", "page_id", "page_title")


def requested_reports(requests: DataFrame) -> DataFrame:
    """Return one row per ``report`` and window that each request needs, as of its request time."""
    window_hours = _map_values("report", REPORT_HOURS)
    period_start = hour_floor("requested_at") - lit(
        (SKIPPED_HOURS + RECENT_HOURS) * HOUR
    )
    start_hour = period_start + lit(HOUR) * col("later")
    return (
        _filter_by_endpoint(requests, *REPORT_ENDPOINTS)
        .withColumn("report", _map_values("endpoint", REPORT_ENDPOINTS))
        .withColumn("later", explode(sequence(lit(0), RECENT_HOURS - window_hours)))
        .withColumns(
            {
                "start_hour": start_hour,
                "end_hour": start_hour + lit(HOUR) * window_hours,
            }
        )
        .select("request_id", "endpoint", "report", *WINDOW_COLUMNS)
    )


def report_entries(
    requests: DataFrame, runs: DataFrame, store: ReportStore
) -> DataFrame:
    """Return one row per entry and one per missing report for each recent-report request.

    ``status`` is "served" for an entry. For a missing report it is "empty" if ``runs`` has a
    successful run for that hour and "not_run" otherwise. Title lists can be huge, so ``page_titles``
    is set only for the lowest ``request_id`` of each report. Only the requested reports are read.
    """
    report_requests = requested_reports(requests)
    join_keys = ["report", *WINDOW_COLUMNS]
    distinct_reports, metrics = checkpoint_with_metrics(
        report_requests.groupBy("endpoint", *join_keys).agg(
            F.min("request_id").alias("request_id")
        )
    )
    stored = {}
    for report, hours in REPORT_HOURS.items():
        window_ends = get_window_ends(distinct_reports.filter(col("report") == report))
        stored[report] = store.read(report, shift_hours_back(window_ends, [hours]))
    entries = union_with_labels(
        {report: explode_entries(df) for report, df in stored.items()}, "report"
    )
    served = lookup_join(
        entries, distinct_reports, join_keys, lookup_bytes=metrics["bytes"]
    )
    missing = distinct_reports.join(entries, join_keys, "anti").join(
        reported_hours(runs), "end_hour", "left"
    )
    missing_status = when(isnull("run_id"), "not_run").otherwise("empty")
    first_responses = served.withColumn("status", lit("served")).unionByName(
        missing.withColumn("status", missing_status), allowMissingColumns=True
    )

    shared_columns = ["status", "domain", "user_id", "created_pages", "user_name"]
    responses = first_responses.select(
        *join_keys, *shared_columns, col("request_id").alias("first_request")
    )
    repeat_responses = lookup_join(report_requests, responses, join_keys).filter(
        "request_id != first_request"
    )
    columns = ["request_id", "endpoint", *WINDOW_COLUMNS, *shared_columns]
    return first_responses.select(*columns, "page_titles").unionByName(
        repeat_responses.select(*columns), allowMissingColumns=True
    )


def report_answers(
    requests: DataFrame, runs: DataFrame, store: ReportStore
) -> DataFrame:
    """Aggregate ``report_entries`` to one row per request, with report counts by status.

    ``entries`` excludes titles, so its size is bounded by the number of domains. It is collected
    once per endpoint and hour, regardless of the number of requests.
    """
    report_requests = _filter_by_endpoint(requests, *REPORT_ENDPOINTS).select(
        "request_id", "endpoint", hour_floor("requested_at").alias("requested_at")
    )
    join_keys = ["endpoint", "requested_at"]
    distinct_requests = report_requests.groupBy(*join_keys).agg(
        F.min("request_id").alias("request_id")
    )
    status = col("status")
    entry = struct("start_hour", "domain", "user_id", "user_name", "created_pages")
    status_counts = {
        f"reports_{state}": size(collect_set(when(status == state, col("start_hour"))))
        for state in ("served", "empty", "not_run")
    }
    responses = (
        report_entries(distinct_requests, runs, store)
        .groupBy("request_id", "endpoint")
        .agg(
            (F.max("end_hour") + lit(SKIPPED_HOURS * HOUR)).alias("requested_at"),
            *(count.alias(name) for name, count in status_counts.items()),
            sort_array(collect_list(when(status == "served", entry))).alias("entries"),
        )
        .drop("request_id")
    )
    joined = lookup_join(report_requests, responses, join_keys)
    return joined.select("request_id", "endpoint", *status_counts, "entries")


def range_totals(requests: DataFrame, user_time_table: DataFrame) -> DataFrame:
    """Return each range request's ``status`` and its count of pages created by registered users.

    A range's total is the difference of two running totals, so the cost scales with requests plus
    rows. A range join would scale with their product.
    """
    start = col("range_start")
    end = col("range_end")
    bounds = {"before": _time_to_tick(start) - 1, "through": _time_to_tick(end)}
    ranges = _filter_by_endpoint(requests, ACTIVE_USERS).select(
        "request_id",
        parse_request_time(col("start_time")).alias("range_start"),
        parse_request_time(col("end_time")).alias("range_end"),
    )
    ranges = ranges.withColumns(bounds)
    requested_ticks = ranges.select(
        explode(array_compact(array(*bounds))).alias("tick")
    )
    totals, metrics = checkpoint_with_metrics(
        _cumulative_page_counts(requested_ticks, user_time_table)
    )
    for bound in bounds:
        bound_totals = totals.toDF(bound, f"pages_{bound}")
        ranges = lookup_join(ranges, bound_totals, [bound], "left", metrics["bytes"])

    status = (
        when(start <= end, "ok").when(start > end, "reversed").otherwise("unreadable")
    )
    pages_in_range = col("pages_through") - col("pages_before")
    return ranges.select(
        "request_id",
        "range_start",
        "range_end",
        status.alias("status"),
        when(start > end, 0).otherwise(pages_in_range).alias("created_pages"),
    )


def _time_to_tick(timestamp: Column) -> Column:
    """Map a timestamp to an ordered tick: one per whole second and one per interval between them.

    Request bounds are whole seconds, so no finer precision is needed. This caps the timeline at
    two rows per second regardless of the number of pages.
    """
    seconds = seconds_between(time_literal(EPOCH), timestamp)
    return (floor(seconds) + ceil(seconds)).cast("long")


def _cumulative_page_counts(
    requested_ticks: DataFrame, user_time_table: DataFrame
) -> DataFrame:
    """Return the ``running_total`` of pages at each distinct ``tick`` in ``requested_ticks``."""
    pages = user_time_table.filter(isnotnull("page_id")).select(
        _time_to_tick(col("rev_timestamp")).alias("tick"), lit(False).alias("asked")
    )
    timeline = checkpoint(
        pages.union(requested_ticks.withColumn("asked", lit(True)))
        .groupBy("tick")
        .agg(count_if(~col("asked")).alias("pages"), bool_or("asked").alias("asked"))
    )
    chunk_id = shiftright("tick", TICK_CHUNK_BITS)
    totals = with_running_total(timeline, [], "tick", chunk_id, "pages")
    return totals.filter("asked").select("tick", "running_total")


def _filter_by_endpoint(requests: DataFrame, *endpoints: str) -> DataFrame:
    return requests.filter(col("endpoint").isin(*endpoints))


def _map_values(column: str, mapping: dict) -> Column:
    return coalesce(
        *(when(col(column) == key, value) for key, value in mapping.items())
    )
