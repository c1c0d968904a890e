"""Tests for the command-line interface."""

import json

import pytest

from pagetide import cli
from tests.support import at, payload, topic_record, write_file

PAGES = [
    payload(1, bot=True),
    payload(2, page_title=None, rev_timestamp="2025-03-07T13:00:00Z"),
]


@pytest.fixture
def run(spark, capsys, monkeypatch):
    """Run a CLI command in the test Spark session and return the parsed JSON rows from stdout."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def run_command(*args):
        cli.main([str(arg) for arg in args])
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


def test_end_to_end_from_feed_to_all_read_commands(run, tmp_path):
    feed = [
        {"seq": seq, "event": "message", "data": data} for seq, data in enumerate(PAGES)
    ]
    write_file(tmp_path / "feed", "feed_records", feed)
    write_file(
        tmp_path / "runs", "report_runs", [{"run_id": 1, "started_at": at("07 11:00")}]
    )
    log = ("--log", tmp_path / "log")
    store = ("--store", tmp_path / "store")

    run(
        "publish",
        "--feed",
        tmp_path / "feed",
        *log,
        "--progress",
        tmp_path / "published",
    )
    run("ingest", *log, *store, "--progress", tmp_path / "ingested")
    run("report", *store, "--as-of", "2025-03-07 14:00:20")
    run("backfill", *store, "--runs", tmp_path / "runs")
    run("settle", *store, "--as-of", "2025-03-07 09:00")

    def read(*query_args):
        return run("read", *query_args, *store)

    as_of = ("--as-of", "2025-03-07 15:37")
    assert len(read("domain-stats", *as_of)) == 2
    assert read("bot-stats", *as_of)[0]["statistics"] == [
        {"domain": "a.example", "created_pages": 1}
    ]
    assert read("top-users", *as_of)[0]["page_titles"] == ["Title"]
    assert read("domains") == [{"domain": "a.example"}]
    assert len(read("pages-of-user", 7)) == 2
    assert read("article-count", "a.example") == [{"page_count": 2}]
    assert read("page", 2) == [{"page_id": 2, "page_title": None}]
    assert (
        read("active-users", "2025-03-07", "2025-03-08")[0]["created_pages_count"] == 2
    )
    assert len(read("activity-moments", "2025-03-07", "2025-03-08")) == 2


def test_loaded_store_results_match_source_tables(spark, run, awkward_dir, tmp_path):
    run("load", "--data", awkward_dir, "--store", tmp_path / "store")
    run("plan", "list-domains", "--data", awkward_dir, "--output", tmp_path / "domains")
    expected = spark.read.parquet(str(tmp_path / "domains")).collect()
    actual = run("read", "domains", "--store", tmp_path / "store")
    assert sorted(row.domain for row in expected) == sorted(
        row["domain"] for row in actual
    )


def test_sse_feed_is_archived_and_replayed_since_date(run, tmp_path):
    pages = [*PAGES, payload(3, rev_timestamp="2025-03-06T23:59:59Z")]
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed" / "capture.txt").write_text(
        "".join(f"data: {page}\n\n" for page in pages)
    )
    source_store = ("--store", tmp_path / "first")
    replay_store = ("--store", tmp_path / "second")
    archive = ("--archive", tmp_path / "archive")

    run("all-stages", "--feed", tmp_path / "feed", "--sse", *source_store)
    run("archive", "--log", tmp_path / "first" / "messages", *archive)
    run("replay", *archive, *replay_store, "--since", "2025-03-07")
    assert run("read", "article-count", "a.example", *source_store) == [
        {"page_count": 3}
    ]
    assert run("read", "article-count", "a.example", *replay_store) == [
        {"page_count": 2}
    ]


def test_message_log_feeds_live_views_and_plans(run, tmp_path):
    write_file(tmp_path / "log", "topic_records", map(topic_record, [1, 2], PAGES))
    log = ("--log", tmp_path / "log")
    data = ("--data", tmp_path / "data")

    live_rows = run("follow", "bot-runs", *log, "--store", tmp_path / "store")
    run("decode", *log, *data, "--progress", tmp_path / "decoded")
    assert [row["created_pages"] for row in live_rows] == [1]
    assert run("plan", "stream-bot-runs", *data) == live_rows
    assert run("plan", "user-profiles", *data)[0]["created_pages"] == 2


def test_plan_accepts_parameters_as_cli_options(run, awkward_dir):
    command = ("plan", "active-users-in-range", "--data", awkward_dir)
    assert run(*command)
    assert not run(*command, "--start", "2025-03-09")


def test_cql_prints_ddl_for_all_eight_tables(capsys):
    cli.main(["cql", "--keyspace", "pages"])
    assert capsys.readouterr().out.count("CREATE TABLE IF NOT EXISTS pages.") == 8


def test_missing_store_error_includes_path(run, tmp_path):
    with pytest.raises(SystemExit, match="No table has been created at .*nowhere"):
        run("read", "domains", "--store", tmp_path / "nowhere")


def test_invalid_timestamp_raises_usage_error(capsys):
    with pytest.raises(SystemExit):
        cli.main(
            ["read", "active-users", "last week", "2025-03-08", "--store", "unused"]
        )
    assert "Unreadable time 'last week'" in capsys.readouterr().err
