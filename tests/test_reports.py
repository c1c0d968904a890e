"""Tests for building, storing, refreshing and reading the three reports."""

import pytest

from pagetide.operators import windows
from pagetide.operators.periods import between
from pagetide.plans import reports as plans
from pagetide.reads.bulk import report_answers
from pagetide.reports import recent
from pagetide.reports.jobs import ReportJob
from pagetide.reports.store import DOMAIN_STATS, REPORT_HOURS, USER_STATS, ReportStore
from tests.support import (
    assert_matches_sql_definition,
    at,
    to_multiset,
    data_files,
    executed_plan,
    make_df,
)


class ReportHarness:
    """A report job backed by in-memory serving tables that tests populate incrementally."""

    def __init__(self, spark, location, reports=tuple(REPORT_HOURS)):
        self.rows = {"page_time_table": [], "user_time_table": []}
        self.store = ReportStore(spark, str(location))
        self.job = ReportJob(
            self.store, lambda name: make_df(spark, name, self.rows[name]), reports
        )

    def add(self, created_at, domain="a", user_id=1, name="Ann", title="T", bot=True):
        page_id = len(self.rows["page_time_table"])
        self.rows["page_time_table"].append((at(created_at), domain, page_id, bot))
        self.rows["user_time_table"].append(
            (user_id, name, page_id, at(created_at), title)
        )

    def pages(self, report=DOMAIN_STATS):
        """Return the total pages created in each stored report window, keyed by end hour."""
        totals = self.store.totals().collect()
        return {
            row.end_hour.hour: row.created_pages
            for row in totals
            if row.report == report
        }


def runs(spark, *rows):
    return make_df(
        spark, "report_runs", [(run_id, at(time), code) for run_id, time, code in rows]
    )


def test_windows_are_start_inclusive_and_end_exclusive(spark, tmp_path):
    harness = ReportHarness(spark, tmp_path)
    for time in (
        "08:59:59.999999",
        "09:00",
        "13:59:59",
        "14:00",
        "14:59:59.999999",
        "15:00",
    ):
        harness.add(f"07 {time}")
    harness.add("07 14:30", domain=None, bot=None)
    harness.job.run_hourly("2025-03-07 15:37", run_id=8)

    assert to_multiset(harness.store.totals()) == to_multiset(
        [
            ("domain_stats", at("07 14:00"), at("07 15:00"), 8, 2, 3),
            ("domain_bot_stats", at("07 09:00"), at("07 15:00"), 8, 1, 4),
            ("user_stats", at("07 09:00"), at("07 15:00"), 8, 1, 5),
        ]
    )
    assert harness.store.read(DOMAIN_STATS).first().statistics == [(None, 1), ("a", 2)]


def test_user_stats_break_ties_by_lowest_id_and_use_latest_name(spark, tmp_path):
    harness = ReportHarness(spark, tmp_path, [USER_STATS])
    for user_id in range(22):
        harness.add("07 10:00", user_id=user_id, name="Zoe", title="b")
    for time, title in (("07 11:00", None), ("07 12:00", "b"), ("07 13:00", "B")):
        harness.add(time, user_id=21, name="Ann", title=title)
    harness.job.run_hourly("2025-03-07 14:00")

    entries = harness.store.read(USER_STATS).first().statistics
    assert entries[0] == ("Ann", 21, 4, ["B", "b", "b"])
    assert [entry.user_id for entry in entries[1:]] == list(range(19))


def test_rerun_overwrites_only_its_hour_and_skips_empty_hours(spark, tmp_path):
    harness = ReportHarness(spark, tmp_path, [DOMAIN_STATS])
    for _ in range(2):
        harness.job.rebuild()
        harness.add("07 10:30")
        harness.add("07 11:30")
    harness.job.run_hourly("2025-03-07 12:00")
    harness.job.run_hourly("2025-03-07 13:00")
    assert harness.pages() == {11: 1, 12: 2}


def test_backfill_adds_only_missing_reports_and_is_idempotent(spark, tmp_path):
    harness = ReportHarness(spark, tmp_path, [DOMAIN_STATS])
    for hour in range(10, 16):
        harness.add(f"07 {hour}:30")
    harness.job.run_hourly("2025-03-07 13:00")
    harness.add("07 12:45")
    runs_df = runs(
        spark, (1, "07 11:00:05", 0), (2, "07 12:00", 1), (3, "07 15:59", None)
    )

    harness.job.backfill(runs_df)
    assert harness.pages() == {12: 1, 13: 1, 14: 1, 15: 1}
    files_before = data_files(tmp_path)
    harness.job.backfill(runs_df)
    assert data_files(tmp_path) == files_before


def test_refresh_rewrites_only_affected_windows_and_matches_rebuild(spark, tmp_path):
    refreshed = ReportHarness(spark, tmp_path / "refreshed")
    rebuilt = ReportHarness(spark, tmp_path / "rebuilt")
    rebuilt.rows.update(refreshed.rows)
    refreshed.add("05 12:00")
    refreshed.add("07 12:00")
    refreshed.job.rebuild()
    files_before = data_files(tmp_path)

    refreshed.add("07 10:15", domain="b", user_id=2)
    late_df = make_df(spark, "page_time_table", refreshed.rows["page_time_table"][-1:])
    refreshed.job.refresh(late_df, as_of="2025-03-08")
    assert {file.parent.name for file in data_files(tmp_path) - files_before} == {
        "day=2025-03-07"
    }

    rebuilt.job.rebuild()
    assert to_multiset(refreshed.store.entries(with_titles=True)) == to_multiset(
        rebuilt.store.entries(True)
    )


@pytest.mark.parametrize(
    "plan", ["scheduled_report_runs", "report_backfill", "report_refresh"]
)
def test_reports_match_sql_above_max_listed_hours(
    spark, awkward_dir, monkeypatch, plan
):
    monkeypatch.setattr(windows, "MAX_LISTED_HOURS", 1)
    assert_matches_sql_definition(
        getattr(plans, plan)(spark, awkward_dir), plan, awkward_dir
    )


def test_large_title_lists_are_not_truncated(spark, tmp_path):
    activity_df = spark.range(30_000).selectExpr(
        "1L AS user_id",
        "'Bot' AS user_text",
        "id AS page_id",
        "timestamp_ntz'2025-03-07 08:00' + INTERVAL 0.7 SECONDS * id AS rev_timestamp",
        "string(id) AS page_title",
    )
    job = ReportJob(
        ReportStore(spark, str(tmp_path)), lambda name: activity_df, [USER_STATS]
    )
    job.run_hourly("2025-03-07 14:00")
    (entry,) = spark.read.parquet(str(tmp_path / USER_STATS / "log")).first().statistics
    assert entry.page_titles == sorted(map(str, range(30_000)))


def test_top_user_titles_plan_avoids_collect_list(spark, awkward_dir):
    assert "collect_list" not in executed_plan(
        plans.top_user_titles(spark, awkward_dir)
    )


@pytest.mark.parametrize("as_of", ["2025-03-07 15:00:00", "2025-03-07T16:59:59+01:00"])
def test_recent_period_spans_six_hours_and_excludes_last_complete_hour(as_of):
    assert recent.recent_period(as_of) == (at("07 08:00"), at("07 14:00"))


def test_bulk_responses_match_recent_reads_at_request_time(spark, awkward_dir):
    as_of = at("07 15:37")
    requests_df, runs_df, store = plans._build_requested_reports(spark, awkward_dir)
    hour_requests_df = between(
        requests_df, "requested_at", at("07 15:00"), at("07 15:59")
    )
    responses_df = report_answers(hour_requests_df, runs_df, store)
    responses = dict(responses_df.select("endpoint", "entries").collect())

    readers = {
        "created_pages_statistics": recent.domain_stats,
        "bots_statistics": recent.bot_stats,
    }
    for endpoint, read in readers.items():
        expected = [
            (row[0], *entry) for row in read(store, as_of).collect() for entry in row[2]
        ]
        assert expected and to_multiset(
            (*entry[:2], entry[-1]) for entry in responses[endpoint]
        ) == to_multiset(expected)
    top_users_df = recent.top_users(store, as_of).select(
        "user_id", "user_name", "created_pages"
    )
    assert to_multiset(
        entry[2:] for entry in responses["top_users_statistics"]
    ) == to_multiset(top_users_df)


def test_recent_reads_return_only_reports_for_recent_period(spark, tmp_path):
    harness = ReportHarness(spark, tmp_path)
    for hour in ("07", "08", "11", "13", "14"):
        harness.add(f"07 {hour}:30", title=hour)
    harness.job.rebuild()

    store, as_of = harness.store, "2025-03-07 15:37"
    hourly_rows = recent.domain_stats(store, as_of).collect()
    assert sorted(row.time_start.hour for row in hourly_rows) == [8, 11, 13]
    period = (at("07 08:00"), at("07 14:00"))
    assert to_multiset(recent.bot_stats(store, as_of)) == to_multiset(
        [(*period, [("a", 3)])]
    )
    assert to_multiset(recent.top_users(store, as_of)) == to_multiset(
        [(*period, 1, "Ann", 3, ["08", "11", "13"])]
    )
    assert recent.top_users(store, "2025-03-09").count() == 0
