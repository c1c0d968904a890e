"""Tests for replayed lookups: results on skewed and edge-case data, and shuffle volume."""

import random
from datetime import timedelta

import pytest

from pagetide.operators import joins
from pagetide.plans.reads import lookup_staleness
from pagetide.reads.bulk import ARTICLE_COUNT, DOMAINS, PAGE_BY_ID, PAGES_BY_USER
from tests.support import (
    assert_matches_sql_definition,
    at,
    to_multiset,
    rows_shuffled,
    write_tables,
)


def at_second(number):
    return None if number is None else at("07 10:00") + timedelta(seconds=number)


def write(seq, created_second, arrived_second, **overrides):
    times = {
        "rev_timestamp": at_second(created_second),
        "arrived_at": at_second(arrived_second),
    }
    return {"seq": seq, "page_id": seq, "domain": "a"} | times | overrides


def make_request(number, endpoint, second, **params):
    return {
        "request_id": number,
        "endpoint": endpoint,
        "requested_at": at_second(second),
    } | params


def test_rows_are_shuffled_at_most_three_times_and_pruned_after_last_request(
    spark, tmp_path
):
    writes = [write(n, 2 * n, 2 * n + 1) for n in range(10_000)]
    requests = [make_request(n, ARTICLE_COUNT, n * 5000, domain="a") for n in range(3)]
    data_dir = write_tables(tmp_path, page_creations=writes, read_requests=requests)
    assert to_multiset(lookup_staleness(spark, data_dir)) == to_multiset(
        (n, ARTICLE_COUNT, n * 2500, 1, None) for n in range(3)
    )
    assert 5000 < rows_shuffled(lambda: lookup_staleness(spark, data_dir)) < 3.2 * 5000


@pytest.mark.parametrize("hot_rows", [joins.HOT_KEY_ROWS, 3])
def test_staleness_matches_sql_with_tied_timestamps(
    spark, tmp_path, monkeypatch, hot_rows
):
    monkeypatch.setattr(joins, "SAMPLED_SHARE", 1.0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", hot_rows)
    rng = random.Random(0)

    def sample_second():
        return rng.choice([100, rng.randrange(300), rng.randrange(300)])

    def sample_keys():
        choices = {"domain": "ab", "user_id": range(3), "page_id": range(200)}
        return {name: rng.choice(values) for name, values in choices.items()}

    writes = [
        write(
            n,
            sample_second(),
            sample_second(),
            page_title=f"Title {n}",
            **sample_keys(),
        )
        for n in range(600)
    ]
    endpoints = [DOMAINS, ARTICLE_COUNT, PAGES_BY_USER, PAGE_BY_ID] * 60
    requests = [
        make_request(n, endpoint, sample_second(), **sample_keys())
        for n, endpoint in enumerate(endpoints)
    ]
    data_dir = write_tables(
        tmp_path, files=3, page_creations=writes, read_requests=requests
    )
    assert_matches_sql_definition(
        lookup_staleness(spark, data_dir), "lookup_staleness", data_dir
    )


def test_handles_nulls_duplicates_and_similar_keys_without_collisions(spark, tmp_path):
    writes = [
        *[write(1, None, 1, domain="", user_id=1, page_title="Old")] * 2,
        write(2, 0, 2, domain=None, page_id=1),
        write(3, 0, 9, domain="1"),
        write(4, None, 9, domain="1"),
        write(5, 0, 0, page_id=None),
    ]
    cases = [
        (make_request(1, DOMAINS, 5), (1, 1, None)),
        (make_request(2, ARTICLE_COUNT, 5, domain=""), (1, 0, None)),
        (make_request(3, ARTICLE_COUNT, 5, domain="1"), (0, 1, None)),
        (make_request(4, PAGES_BY_USER, 5, user_id=1), (1, 0, None)),
        *[(make_request(5, PAGE_BY_ID, 1, page_id=1), (1, 0, "Old"))] * 2,
        (make_request(6, PAGE_BY_ID, 2, page_id=1), (1, 0, None)),
        (make_request(7, ARTICLE_COUNT, 5), (0, 0, None)),
        (make_request(8, PAGES_BY_USER, 5), (0, 0, None)),
        (make_request(9, PAGE_BY_ID, 5), (0, 0, None)),
    ]
    data_dir = write_tables(
        tmp_path, page_creations=writes, read_requests=[r for r, _ in cases]
    )
    assert to_multiset(lookup_staleness(spark, data_dir)) == to_multiset(
        (request["request_id"], request["endpoint"], *expected)
        for request, expected in cases
    )
