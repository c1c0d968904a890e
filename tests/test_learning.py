"""Tests for model quality on held-out data and behaviour on small edge-case inputs."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import groupby

import numpy as np
import pandas as pd
import pytest

from pagetide.learning.forecast import forecast_day
from pagetide.learning.outliers import unusual_creators
from pagetide.learning.segments import creator_segments
from pagetide.plans import estimates as plans
from pagetide.plans.definitions import sql_definition
from pagetide.sources.files import read_table
from tests.support import at, to_multiset, connect_duckdb, make_df, write_tables

PAGES_CTE = f"WITH {sql_definition('parts/pages')}"


def run_sql(data_dir, query):
    return connect_duckdb(data_dir).sql(query).fetchall()


def test_bot_scores_have_high_auc_on_held_out_pages(spark, large_dir):
    scores_pdf = (
        plans.bot_scores(spark, large_dir).where("user_is_bot IS NOT NULL").toPandas()
    )
    bot_ranks = scores_pdf.bot_score.rank()[scores_pdf.user_is_bot]
    n_bot = len(bot_ranks)
    n_human = len(scores_pdf) - len(bot_ranks)
    assert (bot_ranks.sum() - n_bot * (n_bot + 1) / 2) / (n_bot * n_human) > 0.9


def test_bot_scores_have_no_identity_or_label_leakage(
    spark, awkward, awkward_dir, tmp_path
):
    scored_rows = plans.bot_scores(spark, awkward_dir).collect()
    assert to_multiset(row[:3] for row in scored_rows) == to_multiset(
        run_sql(
            awkward_dir,
            f"""{PAGES_CTE} SELECT domain, page_id, user_is_bot FROM pages
            WHERE (rev_timestamp < '2025-03-08' AND user_is_bot IS NOT NULL) IS NOT TRUE""",
        )
    )
    assert all(0 <= row.bot_score <= 1 for row in scored_rows)

    def perturb_event(event):
        is_held_out = event["rev_timestamp"] and event["rev_timestamp"] >= at(
            "08 00:00"
        )
        performer = event["performer"] and {
            **event["performer"],
            "user_groups": ["bot"],
        }
        flipped_label = {"user_is_bot": not event["user_is_bot"]} if is_held_out else {}
        return {
            **event,
            "user_id": 1,
            "user_text": "Bot",
            "performer": performer,
            **flipped_label,
        }

    write_tables(
        tmp_path, page_creations=list(map(perturb_event, awkward["page_creations"]))
    )
    perturbed_scores = {
        row[:2]: row.bot_score
        for row in plans.bot_scores(spark, str(tmp_path)).collect()
    }
    assert perturbed_scores == pytest.approx(
        {row[:2]: row.bot_score for row in scored_rows}, abs=1e-6
    )


@pytest.mark.parametrize("day", [at("07 00:00"), at("08 00:00"), at("09 00:00")])
def test_forecast_beats_previous_day_and_zero_baselines(spark, large_dir, day):
    hourly_counts = Counter(
        run_sql(
            large_dir,
            "SELECT domain, date_trunc('hour', rev_timestamp) FROM page_time_table",
        )
    )
    rows = plans.domain_volume_forecast(spark, large_dir, day).collect()
    known_domains = {
        domain for domain, hour in hourly_counts if domain is not None and hour < day
    }
    hours = [day + timedelta(hours=hour) for hour in range(24)]
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (domain, hour, hourly_counts[domain, hour])
        for domain in known_domains
        for hour in hours
    )

    def sum_squared_errors(predict):
        return sum((row.actual_pages - predict(row)) ** 2 for row in rows)

    naive_sse = sum_squared_errors(
        lambda row: hourly_counts[row.domain, row.start_hour - timedelta(days=1)]
    )
    assert sum_squared_errors(lambda row: row.forecast_pages) < min(
        naive_sse, sum_squared_errors(lambda row: 0)
    )
    assert all(0 <= row.forecast_pages < math.inf for row in rows)


def test_forecast_reproduces_daily_seasonality_without_lookahead(spark):
    history_rows = [
        (at(f"0{day} 02:30"), "a", page_id, None)
        for day in (6, 7, 8)
        for page_id in range(4)
    ]
    target_day_rows = [
        (at("09 00:00"), domain, 1, None) for domain in ("a", "new", None)
    ]
    pages_df = make_df(
        spark,
        "page_time_table",
        [*history_rows, *target_day_rows, (at("10 02:00"), "a", 1, None)],
    )
    rows = forecast_day(pages_df, "2025-03-09").orderBy("start_hour").collect()
    assert [row.forecast_pages for row in rows] == pytest.approx([0, 0, 4] + [0] * 21)
    assert [row.actual_pages for row in rows] == [1] + [0] * 23


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir", "large_dir"])
def test_segmentation_finds_five_compact_clusters(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    segments_df = plans.creator_segments(spark, data_dir)
    assert to_multiset(segments_df.drop("segment")) == to_multiset(
        run_sql(
            data_dir,
            f"""{PAGES_CTE} SELECT user_id, count(*), count(DISTINCT domain),
                coalesce(avg(rev_len) FILTER (rev_len >= 0), 0),
                avg((page_is_redirect IS TRUE)::INT)
            FROM pages WHERE user_id IS NOT NULL GROUP BY user_id""",
        )
    )
    users_pdf = segments_df.toPandas()
    features = np.log1p(users_pdf[["created_pages", "domain_count", "mean_bytes"]])
    features = pd.concat([features, users_pdf.redirect_share], axis=1)
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(users_pdf.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == users_pdf.segment).mean() > 0.95
    assert (
        squared_distances[users_pdf.index, users_pdf.segment].sum()
        < 0.5 * (features.to_numpy() ** 2).sum()
    )


def test_creators_with_identical_features_share_a_segment(spark):
    events = [
        {"seq": user_id, "domain": "a", "page_id": user_id, "user_id": user_id}
        for user_id in range(7)
    ]
    segments_df = creator_segments(make_df(spark, "page_creations", events))
    assert to_multiset(segments_df.drop("user_id")) == {(1, 1, 0.0, 0.0, 0): 7}


class CreatorHistory:
    """Each creator's domains, split into training and held-out sets at the training cutoff."""

    def __init__(self, data_dir):
        self.before = defaultdict(set)
        self.after = defaultdict(set)
        query = (
            "SELECT user_id, domain, rev_timestamp < '2025-03-08' FROM page_creations"
        )
        for row in run_sql(data_dir, query):
            if None not in row:
                (self.before if row[2] else self.after)[row[0]].add(row[1])
        self.creators = Counter(
            domain for domains in self.before.values() for domain in domains
        )

    def best_three(self, user_id, cooccurrences):
        candidates = self.creators.keys() - self.before[user_id]
        return sorted(
            candidates,
            key=lambda domain: (-cooccurrences[domain], -self.creators[domain], domain),
        )[:3]


def collect_suggestions(spark, data_dir):
    suggestions = defaultdict(list)
    for row in plans.domain_suggestions(spark, data_dir).orderBy("place").collect():
        suggestions[row.user_id].append(row.domain)
        assert row.place == len(suggestions[row.user_id])
    return suggestions


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_suggestions_match_brute_force_scoring(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    history = CreatorHistory(data_dir)
    cooccurrences = defaultdict(Counter)
    rarest_by_user = {}
    for user_id, domains in history.before.items():
        rarest = rarest_by_user[user_id] = min(
            domains, key=lambda domain: (history.creators[domain], domain)
        )
        for other in domains - {rarest}:
            cooccurrences[rarest][other] += 1
            cooccurrences[other][rarest] += 1
    expected = {
        user_id: history.best_three(user_id, cooccurrences[rarest])
        for user_id, rarest in rarest_by_user.items()
    }
    assert collect_suggestions(spark, data_dir) == {
        user_id: top_domains for user_id, top_domains in expected.items() if top_domains
    }


def test_suggestion_hit_rate_beats_popularity_baseline(spark, large_dir):
    history = CreatorHistory(large_dir)
    suggestions = collect_suggestions(spark, large_dir)

    def count_hits(suggest):
        return sum(
            not history.after[user_id].isdisjoint(suggest(user_id))
            for user_id in history.before
        )

    assert count_hits(suggestions.get) > 1.2 * count_hits(
        lambda user_id: history.best_three(user_id, Counter())
    )


def test_injected_anomalies_outrank_behaviour_typical_of_a_domain(spark):
    rng = random.Random(2)
    events = []

    def add_events(user_id, page_count, domain="a", span_seconds=500_000, **overrides):
        for _ in range(page_count):
            page_fields = {
                "seq": len(events),
                "page_id": len(events),
                "rev_sha1": str(len(events)),
            }
            timestamp = at("03 00:00") + timedelta(seconds=rng.randrange(span_seconds))
            defaults = {
                "rev_len": rng.randrange(300, 3000),
                "page_is_redirect": rng.random() < 0.1,
            }
            event_fields = {
                "domain": domain,
                "user_id": user_id,
                "rev_timestamp": timestamp,
            }
            events.append({**page_fields, **event_fields, **defaults, **overrides})

    for user_id in range(150):
        add_events(user_id, rng.randrange(1, 12))
        add_events(
            user_id, rng.randrange(1, 12), domain="redirects", page_is_redirect=True
        )
    add_events(900, 40, span_seconds=30)
    add_events(901, 11, rev_sha1="the same advert")
    add_events(902, 11, page_is_redirect=True)
    add_events(
        903, 2, rev_timestamp=None, rev_len=None, rev_sha1=None, page_is_redirect=None
    )
    add_events(None, 40, span_seconds=30)

    ranked_df = unusual_creators(make_df(spark, "page_creations", events))
    assert to_multiset(
        ranked_df.where("place <= 3").select("domain", "user_id", "main_trait")
    ) == to_multiset(
        [
            ("a", 900, "speed"),
            ("a", 901, "copied_content"),
            ("a", 902, "redirect_share"),
        ]
    )


def test_every_account_over_the_threshold_is_ranked(spark, sample_dir):
    creations_df = read_table(spark, sample_dir, "page_creations")
    ranked_rows = unusual_creators(creations_df, min_score=0).collect()
    accounts_query = f"{PAGES_CTE} SELECT DISTINCT domain, user_id FROM pages WHERE user_id IS NOT NULL"
    assert to_multiset((row.domain, row.user_id) for row in ranked_rows) == to_multiset(
        run_sql(sample_dir, accounts_query)
    )
    sorted_rows = sorted(
        ranked_rows, key=lambda row: (row.domain, -row.score, row.user_id)
    )
    for _, domain_rows in groupby(sorted_rows, key=lambda row: row.domain):
        assert all(row.place == rank for rank, row in enumerate(domain_rows, 1))
    assert max(row.place for row in ranked_rows) > 20
