"""Tests for the ad-hoc read queries."""

import pytest

from pagetide.reads import single
from pagetide.sources.files import read_table
from tests.support import at, to_multiset, executed_plan, make_df


def test_domain_filter_uses_exact_literal_match(spark):
    domains_df = make_df(
        spark, "domain_table", [("a", 1), ("a", 2), ("A", 1), ("a ", 1), ("it's", 1)]
    )
    expected = {"a": 2, "A": 1, "it's": 1, "%": 0, "x' OR '1'='1": 0}
    assert {
        domain: single.article_count(domains_df, domain).first()[0]
        for domain in expected
    } == expected
    assert single.domains(domains_df).count() == 4


def test_id_lookups_return_matching_rows_or_empty_result(spark):
    user_pages_df = make_df(
        spark, "user_table", [(7, 1, "A"), (7, 2, None), (8, 3, "C")]
    )
    assert to_multiset(single.pages_of_user(user_pages_df, 7)) == to_multiset(
        [(7, 1, "A"), (7, 2, None)]
    )
    assert single.pages_of_user(user_pages_df, 9).count() == 0

    pages_df = make_df(spark, "page_table", [(2**40, "A"), (2, None)])
    assert to_multiset(single.page(pages_df, 2**40)) == to_multiset([(2**40, "A")])
    assert single.page(pages_df, 3).count() == 0


def test_time_range_bounds_are_inclusive(spark):
    activity_df = make_df(
        spark,
        "user_time_table",
        [
            (7, "Ann", 1, at("06 23:59:59.999999"), "before"),
            (7, "Ann", 2, at("07 00:00"), "first"),
            (7, "Ann", 2, at("08 00:00"), "last"),
            (7, "Anna", None, at("07 12:00"), "renamed"),
            (7, "Ann", 3, at("08 00:00:00.000001"), "after"),
        ],
    )
    time_range = ("2025-03-07", "2025-03-08T00:00:00Z")
    assert to_multiset(single.active_users(activity_df, *time_range)) == to_multiset(
        [(7, "Ann", 2), (7, "Anna", 0)]
    )
    assert to_multiset(single.activity_moments(activity_df, *time_range)) == {
        (7, "Ann", 1): 2,
        (7, "Anna", 0): 1,
    }
    assert single.active_users(activity_df, *reversed(time_range)).count() == 0


def test_unparseable_range_bound_raises_before_execution(spark):
    with pytest.raises(ValueError, match="Unreadable end of range 'last week'"):
        single.active_users(
            make_df(spark, "user_time_table", []), "2025-03-07", "last week"
        )


def test_lookup_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = executed_plan(
        single.article_count(read_table(spark, sample_dir, "domain_table"), "a")
    )
    assert "EqualTo(domain,a)" in plan
    assert "ReadSchema: struct<domain:string>" in plan
