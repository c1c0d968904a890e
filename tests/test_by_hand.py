"""Edge case tests for analytics and audit plans, with hand-computed expected results."""

from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql.functions import spark_partition_id

from pagetide.analytics.domains import hourly_trend
from pagetide.plans.catalog import PLANS
from pagetide.reads import bulk
from pagetide.sources.files import TABLE_SCHEMAS
from tests.support import at, to_multiset, make_df, topic_record, write_tables

TEN, DAY = at("07 10:00"), date(2025, 3, 7)


@pytest.fixture
def run(spark, tmp_path):
    """Run a plan on tables whose rows are dicts or tuples. Omitted tables are empty."""

    def run_plan(plan, **tables):
        records_by_table = {
            name: [
                row if isinstance(row, dict) else dict(zip(schema.names, row))
                for row in rows
            ]
            for name, schema in TABLE_SCHEMAS.items()
            for rows in [tables.get(name, [])]
        }
        return to_multiset(
            PLANS[plan](spark, write_tables(tmp_path, **records_by_table))
        )

    return run_plan


def make_creations(*overrides):
    """Build one event per override dict, defaulting to a new page by user 1 in domain ``a``."""
    defaults = {"domain": "a", "user_id": 1, "user_text": "Ann", "page_namespace": 0}
    defaults |= {"rev_timestamp": TEN, "arrived_at": TEN}
    return [
        defaults | {"seq": seq, "page_id": seq} | row
        for seq, row in enumerate(overrides)
    ]


def make_timed_event(created, arrived=None, **fields):
    return {
        "rev_timestamp": at(created),
        "arrived_at": at(arrived or created),
        **fields,
    }


def pages_at(time, count, domain="a"):
    return [
        (at(time), domain, page, False)
        for page in range(ord(domain), ord(domain) + count)
    ]


def test_gap_of_exactly_thirty_minutes_continues_session(run):
    times = [at(time) for time in ("07 23:45", "08 00:15", "08 00:45:00.000001")]
    rows = [
        (1, "Ann", 1, times[0]),
        (1, "Anna", None, times[1]),
        (1, "Anna", 2, times[2]),
    ]
    assert run("user_sessions", user_time_table=rows) == to_multiset(
        [(1, 1, times[0], times[1], 1), (1, 2, times[2], times[2], 1)]
    )


def test_spike_must_exceed_threshold_and_have_one_day_of_history(run):
    pages = pages_at("06 10:00", 8) + pages_at("07 10:00", 4)
    pages += pages_at("06 10:59", 7, "b") + pages_at("07 10:30", 4, "b")
    pages += pages_at("07 09:59", 30, "c")
    assert run("domain_spikes", page_time_table=pages) == to_multiset(
        [("b", TEN, 4, 0, 7)]
    )


def test_hourly_trend_fills_gaps_and_uses_six_hour_rolling_window(run):
    pages = pages_at("07 00:30", 2) + pages_at("07 01:00", 1) + pages_at("07 08:59", 4)
    metrics = [(2, None, 2, 2), (1, -1, 3, 3), (0, -1, 3, 3), *[(0, 0, 3, 3)] * 3]
    metrics += [(0, 0, 1, 3), (0, 0, 0, 3), (4, 4, 4, 7)]
    assert run("domain_hourly_trend", page_time_table=pages) == to_multiset(
        ("a", at(f"07 0{hour}:00"), *row) for hour, row in enumerate(metrics)
    )


def test_gap_fill_after_outlier_date_avoids_partition_skew(spark):
    pages = make_df(
        spark, "page_time_table", [(datetime(1925, 3, 7, 10), "a", 1), (TEN, "a", 2)]
    )
    partition_sizes = dict(
        hourly_trend(pages).groupBy(spark_partition_id()).count().collect()
    )
    assert sum(partition_sizes.values()) == 36_525 * 24 + 1
    assert max(partition_sizes.values()) < sum(partition_sizes.values()) / 4


def test_domain_pair_estimates_use_all_partitions(spark, sample_dir):
    pairs = PLANS["approx_shared_creators"](spark, sample_dir)
    assert len(Counter(pairs.select(spark_partition_id()).collect())) == 8


def test_percentiles_use_nearest_rank(run):
    sized = [{"rev_len": size} for size in range(11)]
    sized += [{"rev_len": size, "page_namespace": 1} for size in range(10)]
    others = [{"rev_len": 99, "page_is_redirect": True}, {"page_namespace": None}]
    assert run(
        "page_size_profile", page_creations=make_creations(*sized, *others)
    ) == to_multiset(
        [
            ("a", 0, 12, 1, 55, 5, 9),
            ("a", 1, 10, 0, 45, 4, 8),
            ("a", None, 1, 0, None, None, None),
        ]
    )


def test_rollup_deduplicates_pages_and_counts_distinct_users_across_domains(run):
    events = make_creations(
        {}, {"page_id": 0, "user_is_bot": True}, {"user_id": None}, {"domain": "b"}
    )
    stats_a = (2, 1, 1, 0, 1, 0.5)
    stats_b = (1, 0, 0, 1, 1, 0.0)
    totals = (3, 1, 1, 1, 1, 1 / 3)
    assert run("creator_mix_rollup", page_creations=events) == to_multiset(
        [
            *[("day_domain", DAY, "a", *stats_a), ("day_domain", DAY, "b", *stats_b)],
            *[("domain", None, "a", *stats_a), ("domain", None, "b", *stats_b)],
            *[("day", DAY, None, *totals), ("total", None, None, *totals)],
        ]
    )


def test_domain_share_includes_anonymous_pages_and_rank_breaks_ties_by_lowest_id(run):
    events = make_creations(
        {"user_id": 9}, {"user_id": 2}, {"user_id": None}, {"user_id": None}
    )
    assert run("top_users_per_domain", page_creations=events) == to_multiset(
        [("a", 1, 2, 1, 0.25), ("a", 2, 9, 1, 0.25)]
    )


def test_first_domain_of_title_breaks_ties_by_sort_order(run):
    later = make_timed_event("07 11:00", domain="A")
    overrides = [
        {},
        {"domain": "B"},
        later,
        later,
        {"domain": "c", "page_namespace": 1},
    ]
    events = make_creations(
        *(row | {"page_title": "T"} for row in overrides), {"page_title": "t"}
    )
    assert run("titles_across_domains", page_creations=events) == to_multiset(
        [("T", 3, 4, TEN, at("07 11:00"), "B")]
    )


def test_account_age_band_upper_bound_is_exclusive(run):
    registered = ["2025-03-07T10:00:01Z", "soon", "2025-03-07T11:00:00+01:00"]
    registered += [
        "2025-03-06T10:00:00Z",
        "2025-02-05T10:00:00Z",
        "2024-03-07T10:00:00Z",
    ]
    events = make_creations(
        *({"performer": {"user_registration_dt": time}} for time in registered)
    )
    page_counts = {
        "unknown": 2,
        "first_day": 1,
        "first_month": 1,
        "first_year": 1,
        "older": 1,
    }
    assert run("account_age_activity", page_creations=events) == to_multiset(
        ("a", band, count, 1) for band, count in page_counts.items()
    )


def test_page_is_counted_once_per_user_group(run):
    bot_event = {
        "performer": {"user_groups": ["bot", None, "bot", "Bot"]},
        "user_is_bot": True,
    }
    events = make_creations(
        bot_event, {"performer": {"user_groups": [None]}, "user_id": None}
    )
    assert run("user_group_activity", page_creations=events) == to_multiset(
        [("a", "bot", 1, 1, 1), ("a", "Bot", 1, 1, 1), ("a", None, 1, 0, 0)]
    )


def test_reverting_to_previous_user_name_starts_new_period(run):
    first, last = at("05 10:00"), at("09 10:00")
    rows = [
        (1, "Ann", 1, first),
        (1, "Ann", 2, TEN),
        (1, "Bo", 3, TEN),
        (1, "Ann", 4, last),
    ]
    assert run("user_name_history", user_time_table=rows) == to_multiset(
        [
            (1, 1, "Ann", first, TEN, 2),
            (1, 2, "Bo", TEN, last, 1),
            (1, 3, "Ann", last, None, 1),
        ]
    )


def test_bot_page_requires_bot_flag_with_matching_timestamp(run):
    rows = [(user, "U", user, TEN) for user in (1, 2, 3)]
    flags = [(TEN, "a", 1, True), (TEN, "a", 2, None), (at("07 10:01"), "a", 3, True)]
    assert run(
        "top_human_users", user_time_table=rows, page_time_table=flags
    ) == to_multiset([(DAY, 1, 2, "U", 1), (DAY, 2, 3, "U", 1)])


def test_profile_uses_latest_non_null_name_and_breaks_domain_ties_by_sort_order(run):
    null_name = make_timed_event("08 00:00", user_text=None, domain="B")
    events = make_creations(
        {"user_text": "Zed"}, {"user_text": "Bo"}, null_name, null_name
    )
    assert run("user_profiles", page_creations=events) == to_multiset(
        [(1, "Bo", 4, 2, 2, TEN, at("08 00:00"), False, "B")]
    )


def test_retention_uses_calendar_days_not_elapsed_hours(run):
    activity = [
        (1, "07 23:59"),
        (1, "08 00:00"),
        (1, "08 09:00"),
        (2, "07 00:00"),
        (3, "08 12:00"),
    ]
    rows = [(user, "U", 1, at(time)) for user, time in activity]
    assert run("user_retention", user_time_table=rows) == to_multiset(
        [(DAY, 0, 2, 2, 1.0), (DAY, 1, 1, 2, 0.5), (date(2025, 3, 8), 0, 1, 1, 1.0)]
    )


def test_fast_creator_window_excludes_fifth_page_at_exactly_one_minute(run):
    fifth_pages = [
        make_timed_event("07 10:01:29"),
        make_timed_event("07 10:01:30", user_id=2),
    ]
    fifth_pages.append(make_timed_event("07 10:00:30", user_id=3, user_is_bot=True))
    events = make_creations(
        *(make_timed_event("07 10:00:30", user_id=user) for user in (1, 2, 3) * 4),
        *fifth_pages,
    )
    expected = [(1, 5, at("07 10:00:30"), 5)]
    assert run("unflagged_fast_creators", page_creations=events) == to_multiset(
        expected
    )


def test_redirects_resolve_to_latest_page_or_are_marked_loop_or_broken(run):
    links = {"A": "B", "B": "End", "C": "C", "D": "C", "E": "end"}
    redirects = (
        {
            "page_title": title,
            "page_is_redirect": True,
            "comment": f"Points to [[{target}]]",
        }
        for title, target in links.items()
    )
    events = make_creations(*redirects, {"page_title": "End"}, {"page_title": "End"})
    outcomes = [("resolved", 6, 2), ("resolved", 6, 1), *[("loop", None, None)] * 2]
    assert run("redirect_targets", page_creations=events) == to_multiset(
        ("a", page, *outcome)
        for page, outcome in enumerate([*outcomes, ("broken", None, None)])
    )


def test_accounts_are_linked_transitively_by_shared_names(run):
    names = [(3, "A"), (2, "A"), (2, "B"), (1, "B"), (4, "b")]
    assert run(
        "linked_accounts", user_time_table=[(*pair, 1, TEN) for pair in names]
    ) == to_multiset(
        [(1, 1, 3, 2, 4), (2, 1, 3, 2, 4), (3, 1, 3, 2, 4), (4, 4, 1, 1, 1)]
    )


def test_pagerank_of_star_graph_matches_recurrence(run):
    hub_rank = 1 / 3
    for _ in range(20):
        hub_rank = 0.05 + 0.85 * (1 - hub_rank)
    assert run(
        "creator_domain_rank", page_creations=make_creations({}, {}, {"user_id": 2})
    ) == to_multiset(
        [
            (None, "a", 2, hub_rank),
            (1, None, 1, (1 - hub_rank) / 2),
            (2, None, 1, (1 - hub_rank) / 2),
        ]
    )


def test_offset_gaps_are_detected_per_partition(run):
    records = [topic_record(offset, None) for offset in (5, 6, 9)]
    records.append(topic_record(7, None) | {"msg_partition": 1})
    assert run("topic_offset_gaps", topic_records=records) == to_multiset(
        [("pages", 0, 7, 8, 2, TEN, TEN)]
    )


def test_arrival_gap_is_outage_only_if_pages_were_delayed(run):
    on_time = [
        make_timed_event("07 02:00", "07 02:00:01"),
        make_timed_event("07 04:00", "07 04:00:01"),
    ]
    early = [
        make_timed_event("07 05:00", time, page_id=99)
        for time in ("07 04:00:01", "07 06:00")
    ]
    delayed = [
        make_timed_event(time, "07 07:30")
        for time in ("07 06:01", "07 07:20", "07 07:20:01")
    ]
    assert run(
        "arrival_outages", page_creations=make_creations(*on_time, *early, *delayed)
    ) == to_multiset([(at("07 06:00"), at("07 07:30"), 2)])


def test_sample_data_has_exactly_one_outage(spark, large_dir):
    (outage,) = PLANS["arrival_outages"](spark, large_dir).collect()
    assert 90 <= (outage.next_arrival - outage.last_arrival).seconds / 60 < 100


def test_redelivery_is_counted_in_its_own_hour(run):
    events = make_creations(
        {"meta": {"id": "x"}}, {}, make_timed_event("07 11:00", meta={"id": "x"})
    )
    assert run(
        "repeated_deliveries", page_creations=[*events, events[0]]
    ) == to_multiset([(TEN, 3, 1, 0, 1, 1), (at("07 11:00"), 1, 0, 1, 0, 0)])


def test_only_top_level_fields_of_valid_json_objects_are_profiled(run):
    values = ['{"page_id":null,"x":{"y":1}}', '{"page\\u005fid":"7"}', '{"z":1} junk']
    assert run(
        "payload_field_profile", topic_records=map(topic_record, (1, 2, 3), values)
    ) == to_multiset([(None, "page_id", True, 2, 1, 1), (None, "x", False, 1, 0, 1)])


def test_page_id_collisions_treat_domains_as_case_sensitive(run):
    tables = {"domain_table": [("a", 1), ("A", 1), ("a", 2)], "page_table": [(1, "T")]}
    assert run("page_id_collisions", **tables) == to_multiset([(1, 2, ["A", "a"], "T")])


def test_same_second_losses_require_matching_user_name(run):
    events = make_creations({}, {}, {}, {"user_text": "Bo"}, {"user_id": 2})
    assert run("same_second_losses", page_creations=events) == to_multiset(
        [(1, 4, 2, 2, 3)]
    )


def test_page_arriving_exactly_at_report_start_is_not_missed(run):
    arrivals = [
        make_timed_event("07 10:30", time) for time in ("07 11:05", "07 11:05:01")
    ]
    runs = [(1, at("07 11:00"), 0), (2, at("07 11:05"), 0), (3, at("07 12:00"), 1)]
    events = make_creations(*arrivals, make_timed_event("07 11:00"))
    assert run(
        "late_pages_missed_by_reports", page_creations=events, report_runs=runs
    ) == to_multiset([(TEN, 2, at("07 11:05"), 1), (at("07 11:00"), 1, None, 1)])


def test_consistency_check_reports_each_missing_write_once(run):
    tables = {"page_time_table": [(TEN, "a", 1), (at("08"), "a", 1), (TEN, None, 2)]}
    tables |= {"domain_table": [("A", 1)], "page_table": [(1,)], "user_table": [(7, 3)]}
    assert run("serving_table_consistency", **tables) == to_multiset(
        [
            ("page_time_table", "domain_table", "a", None, 1),
            ("user_table", "page_table", None, 7, 3),
        ]
    )


def test_range_request_bounds_are_inclusive(run):
    ranges = [
        ("2025-03-07T10:00:00Z", "2025-03-08"),
        ("2025-03-08", "2025-03-07"),
        ("x", None),
    ]
    requests = [
        (request_id, TEN, bulk.ACTIVE_USERS, None, None, None, *bounds)
        for request_id, bounds in enumerate(ranges)
    ]
    rows = [(1, "U", 1, at(time)) for time in ("07 10:00", "08 00:00", "08 00:00:00.5")]
    assert run(
        "range_request_totals", read_requests=requests, user_time_table=rows
    ) == to_multiset(
        [
            (0, TEN, at("08"), "ok", 2),
            (1, at("08"), at("07"), "reversed", 0),
            (2, None, None, "unreadable", None),
        ]
    )


def test_lookup_includes_events_arriving_exactly_at_request_time(run):
    events = make_creations(
        make_timed_event("07 09:00", "07 10:00", page_title="Seen"),
        make_timed_event("07 09:00", "07 10:01", page_id=0, page_title="Later"),
        make_timed_event("07 10:00", "07 10:01", domain="b"),
        make_timed_event("07 10:01"),
    )
    requests = [
        (1, TEN, bulk.DOMAINS),
        (2, TEN, bulk.PAGES_BY_USER, 1),
        (3, TEN, bulk.PAGE_BY_ID, None, 0),
        (4, TEN, bulk.ARTICLE_COUNT),
    ]
    expected = [(1, 1, None), (1, 1, None), (1, 0, "Seen"), (0, 0, None)]
    assert run(
        "lookup_staleness", read_requests=requests, page_creations=events
    ) == to_multiset(
        (request[0], request[2], *result) for request, result in zip(requests, expected)
    )


def test_page_catalog_sets_creator_only_when_unambiguous(run):
    tables = {
        "domain_table": [("a", 1), ("b", 1), ("a", 2), ("a", 3)],
        "page_time_table": [(at("06"), "a", 1, True), (TEN, "a", 1, None)],
        "user_time_table": [(7, "Ann", 1, TEN, "Own")],
        "page_table": [(1, "Shared"), (2, "Two"), (3, "Three")],
        "user_table": [(8, 1), (8, 2), (8, 3), (9, 3)],
    }
    assert run("page_catalog", **tables) == to_multiset(
        [
            ("a", 1, TEN, None, 7, "Own", "time"),
            ("b", 1, None, None, None, None, "none"),
            ("a", 2, None, None, 8, "Two", "id"),
            ("a", 3, None, None, None, "Three", "id"),
        ]
    )


def test_report_request_returns_entries_or_empty_or_not_run_status(run):
    users = "top_users_statistics"
    bots = "bots_statistics"
    requests = [("15:37", users), ("15:00", users), ("15:37", bots), ("16:00", users)]
    tables = {
        "read_requests": [
            (n, at(f"07 {time}"), name) for n, (time, name) in enumerate(requests)
        ],
        "report_runs": [(1, at("07 14:59"), 0), (2, at("07 15:00"), 1)],
        "user_time_table": [(7, "Ann", 1, TEN, "T")],
    }
    window = (at("07 08:00"), at("07 14:00"))
    nulls = [None] * 5
    assert run("report_request_entries", **tables) == to_multiset(
        [
            (0, users, *window, "served", None, 7, 1, "Ann", ["T"]),
            (1, users, *window, "served", None, 7, 1, "Ann", None),
            (2, bots, *window, "empty", *nulls),
            (3, users, at("07 09:00"), at("07 15:00"), "not_run", *nulls),
        ]
    )
