"""Tests comparing each plan with its SQL definition on sample, edge-case and empty tables."""

import re
from pathlib import Path

import pytest

from pagetide.operators import joins
from pagetide.plans.catalog import PLANS
from pagetide.plans.definitions import defined_plans, sql_definition
from tests.support import assert_matches_sql_definition, connect_duckdb

PLANS_WITHOUT_SQL = sorted(set(PLANS) - set(defined_plans()))
PLANS_WITH_SKEW_SAFE_JOINS = [
    "arrival_outages",
    "article_count",
    "erase_accounts",
    "expire_store",
    "hourly_reports",
    "late_pages_missed_by_reports",
    "linked_accounts",
    "lookup_staleness",
    "page_by_id",
    "page_catalog",
    "pages_by_user",
    "range_request_totals",
    "redirect_targets",
    "report_request_entries",
    "serving_table_consistency",
    "stream_page_changes",
]


def assert_matches_documented_schema(result_df, plan_name):
    plan_docs = (Path(__file__).parents[1] / "docs" / "plans.md").read_text(
        encoding="utf-8"
    )
    documented_schema = re.search(
        rf"### {plan_name}\n.*?Returns `(.*?)`", plan_docs, re.DOTALL
    )[1]
    assert (
        ", ".join(map(" ".join, result_df.dtypes)).split() == documented_schema.split()
    )


@pytest.mark.parametrize("name", defined_plans())
@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir", "empty_dir"])
def test_plan_matches_sql_definition(spark, request, tables, name):
    data_dir = request.getfixturevalue(tables)
    result_df = PLANS[name](spark, data_dir)
    assert_matches_documented_schema(result_df, name)
    assert_matches_sql_definition(result_df, name, data_dir)


@pytest.mark.parametrize("name", PLANS_WITH_SKEW_SAFE_JOINS)
def test_skew_safe_join_paths_match_sql_definition(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "SAMPLED_SHARE", 1.0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 12)
    assert_matches_sql_definition(PLANS[name](spark, awkward_dir), name, awkward_dir)


@pytest.mark.parametrize("name", defined_plans())
def test_sql_definition_returns_rows_for_edge_case_tables(awkward_dir, name):
    assert connect_duckdb(awkward_dir).sql(sql_definition(name)).fetchall()


@pytest.mark.parametrize("name", PLANS_WITHOUT_SQL)
def test_estimates_and_models_return_no_rows_for_empty_tables(spark, empty_dir, name):
    result_df = PLANS[name](spark, empty_dir)
    assert_matches_documented_schema(result_df, name)
    assert result_df.collect() == []
