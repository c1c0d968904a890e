"""Tests comparing sketches and samples against exact results computed in Python."""

import itertools
import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from pagetide.analytics import estimates
from pagetide.plans import estimates as plans
from tests.support import to_multiset, connect_duckdb, make_df


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_groups(data_dir, query):
    groups = defaultdict(list)
    for key, value in connect_duckdb(data_dir).sql(query).fetchall():
        groups[key].append(value)
    return groups


def test_approx_active_users_are_within_five_percent(spark, data_dir):
    users_by_hour = query_groups(
        data_dir,
        "SELECT date_trunc('hour', rev_timestamp), user_id FROM user_time_table",
    )
    users_by_window = defaultdict(list)
    for (hour, users), offset in itertools.product(users_by_hour.items(), range(6)):
        users_by_window[hour - timedelta(hours=offset)] += users

    rows = plans.approx_active_users(spark, data_dir).collect()
    assert sorted(row.start_hour for row in rows) == sorted(users_by_window)
    for row in rows:
        users = users_by_window[row.start_hour]
        assert (row.end_hour - row.start_hour, row.row_count) == (
            timedelta(hours=6),
            len(users),
        )
        assert row.approx_users == pytest.approx(len(set(users)), rel=0.05, abs=2)


def test_lag_quantiles_are_within_rank_error_bound(spark, data_dir):
    lags = query_groups(
        data_dir,
        """SELECT DISTINCT ON (seq) domain, (epoch_us(arrived_at) - epoch_us(rev_timestamp)) / 1e6
        FROM page_creations WHERE domain IS NOT NULL AND rev_timestamp IS NOT NULL""",
    )
    rows = plans.approx_arrival_lag(spark, data_dir).collect()
    assert sorted(row.domain for row in rows) == sorted(lags)
    for row in rows:
        sorted_lags = sorted(lags[row.domain])
        count = len(lags[row.domain])
        assert (row.deliveries, row.max_lag) == (count, sorted_lags[-1])
        assert row.p50_lag <= row.p95_lag <= row.p99_lag
        for name, quantile in estimates.LAG_QUANTILES.items():
            min_rank = max(1, math.floor((quantile - 0.002) * count))
            max_rank = min(count, math.ceil((quantile + 0.002) * count))
            assert sorted_lags[min_rank - 1] <= row[name] <= sorted_lags[max_rank - 1]


def assert_heavy_creators(rows, counts):
    total = counts.total()
    reported_ids = {row.user_id for row in rows}
    assert {
        user for user, count in counts.items() if count >= 0.005 * total
    } <= reported_ids
    for row in rows:
        assert row.total_pages == total
        assert counts[row.user_id] >= 0.004 * total
        assert abs(row.approx_pages - counts[row.user_id]) <= 0.001 * total


def test_heavy_creators_has_no_false_negatives(spark, data_dir):
    pages = connect_duckdb(data_dir).sql("SELECT user_id FROM user_table").fetchall()
    counts = Counter(user for (user,) in pages)
    assert_heavy_creators(
        plans.approx_heavy_creators(spark, data_dir).collect(), counts
    )


def test_heavy_creators_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    user_id_expr = """CASE WHEN id % 1000 < 333 THEN -1 WHEN id % 1000 < 338 THEN -2
        WHEN id % 1000 < 342 AND id > 1000 THEN -3 ELSE id END AS user_id"""
    pages = spark.range(200_000).selectExpr(user_id_expr)
    counts = Counter(pages.toArrow()["user_id"].to_pylist())
    rows = estimates.heavy_creators(pages).collect()
    assert {row.user_id for row in rows} == {-1, -2}
    assert_heavy_creators(rows, counts)


def assert_shared_creators(rows, creators):
    assert sorted(row[:2] for row in rows) == list(
        itertools.combinations(sorted(creators), 2)
    )
    for row in rows:
        a = creators[row.domain_a]
        b = creators[row.domain_b]
        tolerance = max(2, 0.05 * len(a | b))
        assert abs(row.approx_either - len(a | b)) <= tolerance
        assert abs(row.approx_both - len(a & b)) <= tolerance


def test_shared_creators_covers_all_domain_pairs(spark, data_dir):
    creators = query_groups(
        data_dir,
        """SELECT domain, user_id FROM page_creations
        WHERE domain IS NOT NULL AND user_id IS NOT NULL""",
    )
    rows = plans.approx_shared_creators(spark, data_dir).collect()
    assert_shared_creators(
        rows, {domain: set(users) for domain, users in creators.items()}
    )


def test_shared_creators_stays_accurate_beyond_sketch_capacity(spark):
    id_ranges = {"a": (0, 200_000), "b": (100_000, 300_000), "c": (299_990, 300_010)}
    dfs = [
        spark.range(*bounds).selectExpr(f"'{name}' AS domain", "id AS user_id")
        for name, bounds in id_ranges.items()
    ]
    rows = estimates.shared_creators(dfs[0].union(dfs[1]).union(dfs[2])).collect()
    assert_shared_creators(
        rows, {name: set(range(*bounds)) for name, bounds in id_ranges.items()}
    )


def test_sample_draws_up_to_twenty_distinct_pages_weighted_to_domain_total(
    spark, data_dir
):
    pages_by_domain = query_groups(data_dir, "SELECT domain, page_id FROM domain_table")
    sample = plans.review_sample(spark, data_dir).collect()
    for domain, ids in pages_by_domain.items():
        sampled = [row for row in sample if row.domain == domain]
        assert (
            len(sampled)
            == len({row.page_id for row in sampled} & set(ids))
            == min(20, len(ids))
        )
        assert {row.domain_pages for row in sampled} == {len(ids)}
        assert sum(row.weight for row in sampled) == pytest.approx(len(ids))


def test_sample_is_uniform_and_depends_on_seed_not_partitioning(spark):
    df = spark.range(10_000).selectExpr(
        "string(id % 50) AS domain", "id DIV 50 AS page_id"
    )
    sample = estimates.spot_check_sample(df)
    assert 0.45 < sample.filter("page_id < 100").count() / 1000 < 0.55
    assert to_multiset(estimates.spot_check_sample(df.repartition(3))) == to_multiset(
        sample
    )
    assert to_multiset(estimates.spot_check_sample(df, seed=1)) != to_multiset(sample)


def test_duplicate_row_is_sampled_once(spark):
    df = make_df(spark, "domain_table", [("a", 1), ("a", 1), ("a", 2)])
    sample = estimates.spot_check_sample(df)
    assert to_multiset(sample) == to_multiset([("a", 1, 3, 1.5), ("a", 2, 3, 1.5)])
