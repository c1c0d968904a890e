"""Tests that each live view produces the same result regardless of batching and restarts."""

from datetime import timedelta

import pytest

from pagetide.operators import windows
from pagetide.plans import live
from pagetide.sources import files
from pagetide.streaming import in_order, runner
from pagetide.streaming.closed_hours import ClosedHours
from tests.support import (
    assert_matches_sql_definition,
    at,
    to_multiset,
    drop_last_commit,
    write_file,
    write_tables,
)

# View name -> (source table, whether input must be ordered, last table written in a batch).
VIEWS = {
    "stream_domain_hourly_counts": ("topic_records", False, "domain_counts/log"),
    "stream_bot_window_counts": ("page_creations", False, "domain_counts/log"),
    "stream_top_users": ("page_creations", False, "top_users/log"),
    "stream_domain_directory": ("page_creations", False, "directory/log"),
    "stream_bot_runs": ("page_creations", False, "runs/log"),
    "stream_closed_hours": ("page_creations", True, "published/log"),
    "stream_first_deliveries": ("page_creations", True, "passed"),
    "stream_page_changes": ("page_creations", True, "page_table/log"),
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes rows to a view's source and runs the view to process them."""

    def write_and_process(view, rows):
        source = VIEWS[view][0]
        write_file(tmp_path / f"{source}.parquet", source, rows)
        return getattr(live, view)(spark, str(tmp_path), str(tmp_path / "view"))

    return write_and_process


def make_creation(seq, event_time, arrival_time=None, **overrides):
    timestamps = {
        "rev_timestamp": at(f"07 {event_time}"),
        "arrived_at": at(f"07 {arrival_time or event_time}"),
    }
    defaults = {"domain": "a", "user_id": 1, "user_is_bot": True}
    return {"seq": seq, "page_id": seq, **defaults, **timestamps, **overrides}


@pytest.mark.parametrize("view", VIEWS)
def test_result_is_independent_of_batching_restarts_and_compaction(
    deliver, awkward, awkward_dir, tmp_path, monkeypatch, view
):
    monkeypatch.setattr(runner, "BATCHES_PER_COMPACTION", 2)
    source, requires_order, last_output_path = VIEWS[view]
    write_tables(
        tmp_path, domain_table=awkward["domain_table"], page_table=awkward["page_table"]
    )
    rows = (
        sorted(awkward[source], key=lambda row: row["seq"])
        if requires_order
        else awkward[source]
    )
    batch_size = len(rows) // 3

    deliver(view, rows[:batch_size])
    next((tmp_path / "view" / last_output_path).rglob("_SUCCESS")).unlink()
    if requires_order:
        next((tmp_path / "view" / "applied").rglob("range=*")).rmdir()
    drop_last_commit(tmp_path / "view" / "progress")
    deliver(view, rows[batch_size : 2 * batch_size])
    drop_last_commit(tmp_path / "view" / "progress")
    result_df = deliver(view, rows[2 * batch_size - 20 :])

    assert_matches_sql_definition(result_df, view, awkward_dir)


@pytest.mark.parametrize(
    "view", [view for view, (_, requires_order, _) in VIEWS.items() if requires_order]
)
def test_out_of_order_backlog_is_processed_in_ordered_ranges_despite_batch_limit(
    spark, awkward_dir, tmp_path, monkeypatch, view
):
    monkeypatch.setattr(files, "BATCH_BYTES", 1)
    monkeypatch.setattr(in_order, "RANGE_ROWS", 300)
    assert_matches_sql_definition(
        getattr(live, view)(spark, awkward_dir, str(tmp_path)), view, awkward_dir
    )
    assert len(list((tmp_path / "inbox").rglob("_SUCCESS"))) == 3
    assert len(list((tmp_path / VIEWS[view][2]).rglob("_SUCCESS"))) >= 3


@pytest.mark.parametrize("view", ["stream_bot_runs", "stream_first_deliveries"])
def test_recomputed_batch_is_not_treated_as_duplicate(
    spark, deliver, awkward, awkward_dir, monkeypatch, view
):
    """Disable caching so the batch is recomputed against the state, as after executor loss."""
    monkeypatch.setattr(type(spark.range(0)), "persist", lambda df: df)
    rows = sorted(awkward["page_creations"], key=lambda row: row["seq"])
    deliver(view, rows[:600])
    assert_matches_sql_definition(deliver(view, rows[500:]), view, awkward_dir)


def test_late_event_can_merge_bot_runs_or_move_run_start_earlier(deliver):
    def ingest_and_get_runs(*rows):
        runs = deliver("stream_bot_runs", rows).collect()
        return sorted(
            (run.run_start.minute, run.run_end.minute, run.created_pages)
            for run in runs
        )

    first_batch = [
        make_creation(1, "10:10"),
        make_creation(2, "10:20"),
        make_creation(3, "10:25:01"),
    ]
    assert ingest_and_get_runs(*first_batch) == [(10, 10, 1), (20, 20, 1), (25, 25, 1)]
    assert ingest_and_get_runs(
        make_creation(4, "10:15"), make_creation(5, "10:10")
    ) == [(10, 20, 4), (25, 25, 1)]
    assert ingest_and_get_runs(make_creation(6, "10:05"), *first_batch) == [
        (5, 20, 5),
        (25, 25, 1),
    ]


def test_late_event_updates_top_users_of_past_window(deliver):
    deliver(
        "stream_top_users",
        [make_creation(user_id, "01:00", user_id=user_id) for user_id in range(21)],
    )
    top_users_df = deliver(
        "stream_top_users", [make_creation(99, "01:00", "23:00", user_id=20)]
    )
    window_rows = top_users_df.filter("hour(start_hour) = 1").orderBy("place").collect()
    assert [row.user_id for row in window_rows] == [20, *range(19)]
    assert window_rows[0].created_pages == 2


def test_top_users_match_sql_when_batch_exceeds_max_listed_hours(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(windows, "MAX_LISTED_HOURS", 1)
    assert_matches_sql_definition(
        live.stream_top_users(spark, awkward_dir), "stream_top_users", awkward_dir
    )


def test_batch_spanning_many_windows_writes_only_affected_windows(
    spark, deliver, tmp_path
):
    deliver("stream_top_users", [make_creation(0, "06:00")])
    timestamps = [
        at("07 00:00") + timedelta(hours=12 * step) for step in range(-100, 100)
    ]
    events = [
        make_creation(seq, "00:00", rev_timestamp=ts)
        for seq, ts in enumerate(timestamps, 1)
    ]
    assert deliver("stream_top_users", events).count() == 1206
    last_write_dir = max((tmp_path / "view" / "top_users" / "log").glob("*/write=*"))
    assert spark.read.parquet(str(last_write_dir)).count() == 1200


def test_domain_directory_handles_stored_page_read_after_its_event(deliver, tmp_path):
    view = "stream_domain_directory"
    write_tables(tmp_path, domain_table=[])
    events = [make_creation(1, "10:00"), make_creation(2, "10:00")]
    assert to_multiset(deliver(view, events)) == to_multiset([("a", 2, 2, True)])
    write_tables(
        tmp_path,
        domain_table=[{"domain": "a", "page_id": page_id} for page_id in (2, 3)],
    )
    assert to_multiset(deliver(view, events)) == to_multiset([("a", 3, 1, False)])


def test_hourly_window_is_published_on_close_and_not_updated_by_late_events(
    spark, deliver, tmp_path
):
    view = "stream_closed_hours"
    assert (
        deliver(
            view, [make_creation(1, "10:05"), make_creation(2, "10:06", "11:59:59")]
        ).count()
        == 0
    )
    expected = to_multiset([(at("07 10:00"), at("07 12:00"), "a", 2)])
    assert to_multiset(deliver(view, [make_creation(3, "10:07", "12:00")])) == expected
    assert to_multiset(deliver(view, [make_creation(4, "10:08", "11:00")])) == expected
    late_df = ClosedHours(spark, str(tmp_path / "view")).late_rows()
    assert to_multiset(late_df.select("seq")) == to_multiset([(3,), (4,)])
