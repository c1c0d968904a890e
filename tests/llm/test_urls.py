"""Test URL rules on hand-written cases and the model on held-out data. All URLs are synthetic."""

import random

import pytest

from pagetide.llm.urls import fit_url_model, judge_urls
from tests.llm.support import (
    assert_colliding_columns_preserved,
    generate_text,
    with_colliding_columns,
)

RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}


def make_urls_df(spark, rows):
    return spark.createDataFrame(rows, "url string, blocked boolean").coalesce(2)


def labelled_urls(seeds):
    """Yield (url, blocked) pairs with unique hosts; 10% have a spam keyword in the host or path."""
    for seed in seeds:
        rng = random.Random(seed)
        site = generate_text(seed, 1)
        page = generate_text(seed + 10**6, 1)
        spam_word = rng.choice(["casino", "cheap-pills", "jackpot"])
        site, page = {0: (f"{site}-{spam_word}", page), 10: (site, spam_word)}.get(
            seed % 20, (site, page)
        )
        yield f"https://{site}.example.org/{page}/{seed}", seed % 10 == 0


@pytest.fixture(scope="module")
def blank_model(spark):
    return fit_url_model(make_urls_df(spark, []))


def test_classifies_unseen_hosts_accurately(spark):
    edge_cases = [(None, False), ("", None), ("no scheme", True), ("no scheme", False)]
    model = fit_url_model(
        make_urls_df(spark, [*labelled_urls(range(2000)), *edge_cases]),
        max_examples=1500,
    )
    rows = judge_urls(
        make_urls_df(spark, list(labelled_urls(range(2000, 3000)))), model
    ).collect()
    for label in (True, False):
        correct = [
            (row.verdict == "block") == label for row in rows if row.blocked == label
        ]
        assert sum(correct) / len(correct) > 0.97


def test_longest_matching_rule_takes_precedence(spark, blank_model):
    long_path = "/" + "x" * 1_200_000
    expected = {
        "http://A.Example.NET/en/P?x=/": (
            "a.example.net",
            "/en/P",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://net/#a": ("net", "/", "net/", "block"),
        "http://a.net?b/": ("a.net", "", None, "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "x://É.org/fr/y://b.net/": ("É.org", "/fr/y://b.net/", "org/fr/", "allow"),
        "://example.com/de/\n": ("example.com", "/de/\n", "example.com/de/", "block"),
        f"http://a{long_path}": ("a", long_path, None, "allow"),
        "a.net/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    urls = [*expected, None]
    pages_df = with_colliding_columns(
        make_urls_df(spark, [(url, None) for url in urls])
    ).selectExpr("*", "1 AS rule")
    rows = judge_urls(pages_df, blank_model, RULES).collect()
    assert [(row.host, row.path, row.rule, row.verdict) for row in rows] == [
        expected[url] for url in urls
    ]
    assert_colliding_columns_preserved(rows)


def test_empty_input_returns_no_rows(spark, blank_model):
    assert judge_urls(make_urls_df(spark, []), blank_model, RULES).collect() == []


def test_rejects_invalid_rule_action(spark, blank_model):
    with pytest.raises(ValueError, match="net/"):
        judge_urls(make_urls_df(spark, []), blank_model, {"net/": "maybe"})
