"""Tests for ingestion and reports backed by a Cassandra keyspace."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest
from pyspark import cloudpickle

from pagetide.reports import recent
from pagetide.reports.jobs import ReportJob
from pagetide.reports.store import REPORT_TABLES, ReportStore
from pagetide.session import temporary_settings
from pagetide.sources.files import stream_table
from pagetide.sources.landing import LandingFolder
from pagetide.store.cassandra import Keyspace, create_table_statements
from pagetide.store.serving import ServingStore
from pagetide.streaming.archive import EventArchive
from pagetide.streaming.feed import start_publishing
from pagetide.streaming.ingest import start_ingest
from pagetide.tables import SERVING_TABLES, USER_TABLE
from tests import stand_in_cassandra
from tests.support import assert_matches_sql_definition


@pytest.fixture
def keyspace(spark, tmp_path, monkeypatch):
    # Spark can only resolve a Python data source from threads with an active session.
    activate_session = partial(
        spark._jvm.SparkSession.setActiveSession, spark._jsparkSession
    )
    pool_factory = partial(ThreadPoolExecutor, initializer=activate_session)
    monkeypatch.setattr("pagetide.session.ThreadPoolExecutor", pool_factory)
    cloudpickle.register_pickle_by_value(stand_in_cassandra)
    spark.dataSource.register(stand_in_cassandra.FakeCassandra)
    for spec in SERVING_TABLES + REPORT_TABLES:
        stand_in_cassandra.make_table(tmp_path, "pages", spec)
    with temporary_settings(spark, {"spark.sql.python.filterPushdown.enabled": "true"}):
        yield Keyspace(str(tmp_path), "pages")


def test_cassandra_reports_match_parquet_reports(spark, keyspace, sample_dir, tmp_path):
    log = LandingFolder(str(tmp_path / "log"))
    serving = ServingStore(spark, str(tmp_path / "store"), keyspace)
    reports = ReportStore(spark, str(tmp_path / "store"), keyspace)

    feed = stream_table(spark, sample_dir, "feed_records")
    start_publishing(feed, log, str(tmp_path / "published")).awaitTermination()
    start_ingest(
        log.stream(spark), serving, str(tmp_path / "ingested")
    ).awaitTermination()
    ReportJob(reports, serving.read).rebuild()

    assert_matches_sql_definition(reports.entries(), "feed_to_reports", sample_dir)
    assert [path.name for path in (tmp_path / "store").iterdir()] == ["quarantine"]

    hourly_stats = recent.domain_stats(reports, "2025-03-07 15:37").collect()
    assert sorted(row.time_start.hour for row in hourly_stats) == list(range(8, 14))
    pushdown_filters = (tmp_path / "pages" / "domain_stats" / "filters.txt").read_text()
    assert "In(attribute=('start_hour',)" in pushdown_filters


def test_replay_into_keyspace_is_rejected_to_protect_newer_rows(
    spark, keyspace, tmp_path
):
    with pytest.raises(ValueError, match="could undo newer rows"):
        EventArchive(spark, str(tmp_path)).replay(
            ServingStore(spark, str(tmp_path), keyspace)
        )
    assert not list(tmp_path.rglob("*.rows"))


def test_udt_is_created_before_table_that_references_it():
    assert create_table_statements("pages", [USER_TABLE, REPORT_TABLES[0]]) == [
        "CREATE TABLE IF NOT EXISTS pages.user_table"
        " (user_id bigint, page_id bigint, page_title text, PRIMARY KEY (user_id, page_id))",
        "CREATE TYPE IF NOT EXISTS pages.domain_stats_statistics (domain text, created_pages int)",
        "CREATE TABLE IF NOT EXISTS pages.domain_stats (start_hour timestamp, end_hour timestamp,"
        " statistics frozen<list<frozen<domain_stats_statistics>>>, run_id bigint,"
        " PRIMARY KEY (start_hour))",
    ]
