"""Tests for store maintenance: compaction, expiry, recovery and account erasure."""

import shutil
from datetime import datetime
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pagetide.plans.definitions import sql_definition
from pagetide.plans.upkeep import expire_store
from pagetide.reports.jobs import ReportJob
from pagetide.reports.store import ReportStore
from pagetide.session import run_concurrently
from pagetide.sources.landing import LandingFolder
from pagetide.store.folders import ScratchFolder
from pagetide.store.history import EventHistory
from pagetide.store.keyed import KeyedTable
from pagetide.store.serving import ServingStore
from pagetide.streaming.archive import EventArchive
from pagetide.streaming.ingest import start_ingest
from pagetide.upkeep.erasure import erase
from pagetide.upkeep.recovery import recover_page_ids
from pagetide.upkeep.settling import settle, superseded_folders
from tests.support import (
    at,
    to_multiset,
    data_files,
    connect_duckdb,
    make_df,
    payload,
    topic_record,
    write_file,
)


@pytest.fixture
def serving(spark, tmp_path):
    return ServingStore(spark, str(tmp_path / "store")).create()


@pytest.fixture
def create_page(spark, serving):
    seq_counter = count()

    def create(created_at, page_id, bot=True):
        creator = {"user_id": 1, "user_text": "Ann", "user_is_bot": bot}
        page = {"domain": "a", "page_id": page_id, "rev_timestamp": created_at}
        events_df = make_df(
            spark, "page_creations", [{"seq": next(seq_counter), **creator, **page}]
        )
        run_concurrently(spark, serving.upserts(events_df))

    return create


def test_settle_refreshes_reports_and_supersedes_old_folders(
    spark, serving, create_page, tmp_path
):
    location = str(tmp_path / "store")
    create_page(at("06 10:00"), 1)
    create_page(at("07 10:00"), 2)
    settle(spark, location, "2025-03-08")
    create_page(at("07 10:00"), 2, bot=False)
    create_page(at("07 11:30"), 3, bot=False)
    settle(spark, location, "2025-03-08")

    superseded = superseded_folders(spark, location)
    assert any(folder.endswith("day=2025-03-07") for folder in superseded)
    for folder in superseded:
        shutil.rmtree(folder)
    assert superseded_folders(spark, location) == []

    assert all(table.pending()[1] == [] for table in serving.tables.values())
    assert {serving.read(name).count() for name in serving.tables} == {3}
    rebuilt_store = ReportStore(spark, str(tmp_path / "rebuilt"))
    ReportJob(rebuilt_store, serving.read).rebuild()
    assert to_multiset(ReportStore(spark, location).totals()) == to_multiset(
        rebuilt_store.totals()
    )


def test_settle_handles_min_and_max_timestamps(spark, serving, create_page, tmp_path):
    create_page(datetime.min, 1)
    create_page(datetime.max, 2)
    settle(spark, str(tmp_path / "store"), "2025-03-08")
    assert serving.read("page_time_table").count() == 2
    assert ReportStore(spark, str(tmp_path / "store")).totals().count() == 1 + 6 + 6


def test_settle_days_only_skips_open_windows_and_unpartitioned_tables(
    spark, serving, create_page, tmp_path
):
    create_page(at("07 10:00"), 1)
    settle(spark, str(tmp_path / "store"), "2025-03-07 12:59", days_only=True)
    compacted = {
        name for name, table in serving.tables.items() if not table.pending()[1]
    }
    assert compacted == {"page_time_table", "user_time_table"}
    totals_df = ReportStore(spark, str(tmp_path / "store")).totals()
    assert {row.end_hour.hour for row in totals_df.collect()} == {11, 12}


def fail_once(monkeypatch, method_name, table_name):
    """Patch a KeyedTable method to raise OSError on its first call for the given table."""
    original = getattr(KeyedTable, method_name)
    failures = [OSError("made-up outage")]

    def wrapper(self, *args, **kwargs):
        if self.spec.name == table_name and failures:
            raise failures.pop()
        return original(self, *args, **kwargs)

    monkeypatch.setattr(KeyedTable, method_name, wrapper)


@pytest.mark.parametrize("table", ["user_table", "page_time_table"])
def test_expiry_retry_after_partial_failure_does_not_lose_or_duplicate_rows(
    spark, awkward_dir, tmp_path, monkeypatch, table
):
    cutoff = "2025-03-07 12:00"
    fail_once(monkeypatch, "remove", table)
    with pytest.raises(OSError, match="made-up outage"):
        expire_store(spark, awkward_dir, cutoff, str(tmp_path))
    query = sql_definition("expire_store").replace("2025-03-06", cutoff)
    expected = connect_duckdb(awkward_dir).sql(query).fetchall()
    assert len({(row[0], row[-1]) for row in expected}) == 10
    assert to_multiset(
        expire_store(spark, awkward_dir, cutoff, str(tmp_path))
    ) == to_multiset(expected)


def test_recovery_replaces_original_event_without_overwriting_newer_one(
    spark, serving, tmp_path
):
    payloads = [
        payload(page_id="007", page_title="Repaired"),
        payload(page_id=7, user_id=None, page_title="Newer"),
        payload(page_id="8", user_id=None, domain=None),
        payload(page_id="9\n", user_id=None),
    ]
    write_file(tmp_path / "log", "topic_records", map(topic_record, count(), payloads))
    records_df = LandingFolder(str(tmp_path / "log")).stream(spark)
    start_ingest(records_df, serving, str(tmp_path / "progress")).awaitTermination()

    assert recover_page_ids(serving) == 2
    assert to_multiset(serving.read("page_table")) == to_multiset(
        [(7, "Newer"), (8, "Title")]
    )
    assert serving.read("user_time_table").first().page_id == 7
    quarantined_df = serving.quarantined().select("seq", "reason")
    assert to_multiset(quarantined_df) == to_multiset(
        [(2, "no_domain"), (3, "no_page_id")]
    )
    files_before = data_files(tmp_path)
    assert recover_page_ids(serving) == 0
    assert data_files(tmp_path) == files_before


def test_erased_account_is_absent_from_all_files_after_deleting_superseded_folders(
    spark, serving, tmp_path, monkeypatch
):
    location = str(tmp_path / "store")
    history = EventHistory(spark, location)
    report_store = ReportStore(spark, location)
    creations = [
        (1, "Erased", "05 10:00"),
        (1, "Erased", "07 10:00"),
        (2, "Kept", "07 10:00"),
    ]
    rows = [
        (seq, at(time), "a", *user, False, seq, "T", at(time))
        for seq, (*user, time) in enumerate(creations)
    ]
    events_df = make_df(spark, "page_creations", rows)
    history.put(events_df)
    run_concurrently(spark, serving.upserts(events_df))
    ReportJob(report_store, serving.read).rebuild()
    accounts_df = spark.createDataFrame([(1,), (None,)], "user_id int")

    fail_once(monkeypatch, "upsert", "user_stats")
    with pytest.raises(OSError, match="made-up outage"):
        erase(accounts_df, location)
    for folder in erase(accounts_df, location):
        shutil.rmtree(folder)

    files = data_files(location)
    assert not any(
        "Erased" in str(pq.ParquetFile(file).read().to_pylist()) for file in files
    )
    assert to_multiset(history.read().select("user_id")) == {(None,): 2, (2,): 1}
    assert to_multiset(
        report_store.read("user_stats").select("statistics.user_id")
    ) == {((2,),): 6}
    assert erase(accounts_df, location) == []
    assert data_files(location) == files


def test_archive_replay_does_not_restore_erased_accounts(spark, serving, tmp_path):
    creations = [
        (1, "Erased", 5),
        (2, "ErasedLater", 5),
        (3, "Kept", 5),
        (3, "Kept", 6),
    ]
    payloads = [
        payload(
            page_id,
            "a.example",
            user_id,
            name,
            rev_timestamp=f"2025-03-0{day}T10:00:00Z",
        )
        for page_id, (user_id, name, day) in enumerate(creations)
    ]
    write_file(tmp_path / "log", "topic_records", map(topic_record, count(), payloads))
    locations = str(tmp_path / "store"), str(tmp_path / "archive")
    archive = EventArchive(spark, locations[1])
    archive.start(LandingFolder(str(tmp_path / "log")).stream(spark)).awaitTermination()

    (streamed_file,) = erase(spark.createDataFrame([(1,)], "user_id long"), *locations)
    assert "rev_date=2025-03-05" in streamed_file
    Path(streamed_file).unlink()
    for folder in erase(
        spark.createDataFrame([(1,), (2,)], "user_id long"), *locations
    ):
        shutil.rmtree(folder)

    files = [path for path in data_files(locations[1]) if Path(path).is_file()]
    assert len(files) == 2
    assert not any(
        "Erased" in str(pq.ParquetFile(file).read().to_pylist()) for file in files
    )
    assert archive.superseded() == []
    archive.replay(serving)
    assert to_multiset(
        serving.read("user_table").select("user_id", "page_id")
    ) == to_multiset([(3, 2), (3, 3)])
    assert serving.read("page_table").count() == 4


def test_scratch_folder_discard_rejects_paths_outside_its_root(spark, tmp_path):
    scratch = ScratchFolder(spark, "test")
    for path in (str(tmp_path), f"{scratch.location}/../other"):
        with pytest.raises(ValueError, match="not made by this run"):
            scratch.discard(path)


def test_load_deduplicates_rows(spark, tmp_path):
    pages = [("a.example", 1), ("a.example", 1), ("b.example", 1)]
    store = ServingStore(spark, str(tmp_path)).create()
    store.load(
        {"domain_table": spark.createDataFrame(pages, "domain string, page_id long")}
    )
    assert to_multiset(store.read("domain_table")) == to_multiset(pages[1:])
