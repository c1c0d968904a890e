"""Tests for publishing, ingestion and archiving across restarts. Invalid payloads are synthetic."""

import os
from contextlib import nullcontext
from decimal import Decimal

import pytest

from pagetide.operators.stacking import union_with_labels
from pagetide.plans import ingest as plans
from pagetide.plans.reports import feed_to_reports
from pagetide.plans.tables import upsert_user_time_table
from pagetide.schemas import FEED_RECORDS, WIDE_SEQ, extend_schema
from pagetide.sources.files import read_table, stream_folder, stream_table
from pagetide.sources.landing import LandingFolder
from pagetide.store.serving import ServingStore
from pagetide.streaming import runner
from pagetide.streaming.archive import EventArchive
from pagetide.streaming.feed import start_publishing
from pagetide.streaming.ingest import start_ingest
from pagetide.tables import SERVED_COLUMNS
from tests.support import (
    assert_matches_sql_definition,
    to_multiset,
    data_files,
    drop_last_commit,
    payload,
    topic_record,
    write_file,
)


def read_serving_rows(store):
    df = union_with_labels(
        {name: store.read(name) for name in store.tables}, "table_name"
    )
    return df.select("table_name", *SERVED_COLUMNS)


@pytest.fixture
def ingest(spark, tmp_path):
    """Write records to the landing folder, ingest all available data and return the store."""

    def run_ingest(records=()):
        if records:
            write_file(tmp_path / "log", "topic_records", records)
        store = ServingStore(spark, str(tmp_path / "store"))
        stream = LandingFolder(str(tmp_path / "log")).stream(spark)
        start_ingest(stream, store, str(tmp_path / "progress")).awaitTermination()
        return store

    return run_ingest


def test_publishing_resumes_without_data_loss_or_duplicates(spark, tmp_path):
    landing = LandingFolder(str(tmp_path / "log"))

    def publish(*records):
        rows = [dict(zip(["seq", "event", "data"], record)) for record in records]
        write_file(tmp_path / "feed", "feed_records", rows)
        feed = stream_folder(spark, str(tmp_path / "feed"), FEED_RECORDS)
        start_publishing(feed, landing, str(tmp_path / "progress")).awaitTermination()

    publish(
        (1, "message", "é"), (2, "message", ""), (3, "Message", "x"), (4, None, "x")
    )
    drop_last_commit(tmp_path / "progress")
    publish((5, "message", "é"), (6, "message", None), (7, "message", " "))
    published = {row.seq: bytes(row.msg_value) for row in landing.read(spark).collect()}
    assert landing.read(spark).count() == 3
    assert published == {1: b"\xc3\xa9", 5: b"\xc3\xa9", 7: b" "}


def test_incomplete_event_is_written_only_to_tables_where_its_key_is_complete(ingest):
    bad_timestamp = payload(page_id=2, user_id=None, rev_timestamp="unknown").encode()
    values = [payload(user_id=None), bad_timestamp, b"\xff\x00"]
    store = ingest([topic_record(*entry) for entry in enumerate(values)])

    assert {name: store.read(name).count() for name in store.tables} == {
        "domain_table": 2,
        "user_table": 0,
        "user_time_table": 0,
        "page_table": 2,
        "page_time_table": 1,
    }
    quarantined = {
        row.reason: bytes(row.msg_value) for row in store.quarantine.read().collect()
    }
    assert quarantined == {"no_timestamp": bad_timestamp, "malformed": b"\xff\x00"}


def test_query_with_new_checkpoint_is_not_treated_as_replay(spark, ingest, tmp_path):
    store = ingest([topic_record(1, payload(page_id=1))])
    write_file(
        tmp_path / "other", "topic_records", [topic_record(2, payload(page_id=2))]
    )
    stream = LandingFolder(str(tmp_path / "other")).stream(spark)
    start_ingest(stream, store, str(tmp_path / "other-progress")).awaitTermination()
    assert store.read("page_table").count() == 2


def test_new_file_with_old_modification_time_is_ingested(ingest, tmp_path):
    ingest([topic_record(1, payload(page_id=1))])
    processed_files = data_files(tmp_path / "log")
    write_file(tmp_path / "log", "topic_records", [topic_record(2, payload(page_id=2))])
    (new_file,) = data_files(tmp_path / "log") - processed_files
    os.utime(new_file, (10**9, 10**9))
    assert ingest().read("page_table").count() == 2


@pytest.mark.parametrize("table", ["feed_records", "topic_records"])
def test_missing_files_are_ignored_only_for_message_log(spark, tmp_path, table):
    def read_after_expiry(batch_df, batch_id):
        for file in data_files(tmp_path / f"{table}.parquet"):
            file.unlink()
        batch_df.collect()

    write_file(tmp_path / f"{table}.parquet", table, [{"seq": 1}])
    writer = stream_table(spark, str(tmp_path), table).writeStream.foreachBatch(
        read_after_expiry
    )
    with (
        nullcontext()
        if table == "topic_records"
        else pytest.raises(Exception, match="NOT_EXIST")
    ):
        runner.start(writer, str(tmp_path / "progress")).awaitTermination()


def test_store_widens_seq_from_long_to_decimal_without_precision_loss(spark, ingest):
    store = ingest([topic_record(2**62, payload(page_id)) for page_id in (1, 2)])
    pages = store.tables["page_table"]
    pages.compact()
    updates = [(1, "newest", Decimal(10**37 + 1)), (1, "older", Decimal(10**37))]
    pages.upsert(
        spark.createDataFrame(updates, extend_schema(pages.spec.schema, seq=WIDE_SEQ))
    )
    for _ in range(2):
        df = pages.read_with_origin().select("page_id", "page_title", "seq")
        assert to_multiset(df) == to_multiset([updates[0], (2, "Title", 2**62)])
        pages.compact()


def test_running_ingest_picks_up_new_records(spark, tmp_path):
    store = ServingStore(spark, str(tmp_path / "store"))
    write_file(
        tmp_path / "log",
        "topic_records",
        [topic_record(1, payload(page_title="First"))],
    )
    stream = LandingFolder(str(tmp_path / "log")).stream(spark)
    query = start_ingest(
        stream, store, str(tmp_path / "progress"), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        write_file(
            tmp_path / "log",
            "topic_records",
            [topic_record(2, payload(page_title="Next"))],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_multiset(store.read("page_table")) == to_multiset([(1, "Next")])


def test_failed_and_passed_records_reconcile_with_message_log(
    spark, awkward_dir, tmp_path
):
    failed = plans.ingest_quarantine(spark, awkward_dir, str(tmp_path))
    stored = spark.read.parquet(str(tmp_path))
    exprs = ["seq", "hex(msg_value)"]
    log = read_table(spark, awkward_dir, "topic_records")
    assert to_multiset(stored.selectExpr(*exprs)) == to_multiset(log.selectExpr(*exprs))
    assert stored.filter("status = 'passed'").count() == log.count() - failed.count()


def test_archive_writes_nested_events_exactly_once_partitioned_by_utc_date(
    spark, tmp_path
):
    archive = EventArchive(spark, str(tmp_path / "archive"))

    def archive_records(*records):
        write_file(tmp_path / "log", "topic_records", records)
        archive.start(
            LandingFolder(str(tmp_path / "log")).stream(spark)
        ).awaitTermination()

    slots = {"main": {"rev_slot_size": 45}}
    archive_records(
        topic_record(
            1, payload(rev_timestamp="2025-03-08T01:00:00+02:00", rev_slots=slots)
        )
    )
    drop_last_commit(tmp_path / "archive" / "progress")
    archive_records(
        topic_record(2, payload(rev_timestamp=None)),
        topic_record(3, payload(page_id=None)),
    )

    events = archive.read().selectExpr(
        "seq", "string(rev_date)", "rev_slots.main.rev_slot_size"
    )
    assert to_multiset(events) == to_multiset([(1, "2025-03-07", 45), (2, None, None)])
    assert (
        tmp_path / "archive" / "events" / "names_page=true" / "rev_date=2025-03-07"
    ).is_dir()

    store = ServingStore(spark, str(tmp_path / "store"))
    archive.replay(store)
    assert to_multiset(store.read("user_time_table").select("page_id")) == to_multiset(
        [(1,), (None,)]
    )


def test_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    first = upsert_user_time_table(spark, awkward_dir, str(tmp_path))
    second = upsert_user_time_table(spark, awkward_dir, str(tmp_path))
    assert_matches_sql_definition(first, "upsert_user_time_table", awkward_dir)
    assert to_multiset(second) == to_multiset(
        (*row[:-1], "unchanged") for row in first.collect()
    )


def test_pipeline_recovers_after_failure_in_every_stage(spark, awkward_dir, tmp_path):
    feed_to_reports(spark, awkward_dir, str(tmp_path))
    for stage in ("publish", "ingest"):
        drop_last_commit(tmp_path / "progress" / stage)
    for table_name in ("page_time_table", "user_stats"):
        next(tmp_path.glob(f"{table_name}/log/**/_SUCCESS")).unlink()
    entries = feed_to_reports(spark, awkward_dir, str(tmp_path))
    assert_matches_sql_definition(entries, "feed_to_reports", awkward_dir)
