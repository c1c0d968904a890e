"""Tests for keyed tables and their underlying write log."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import assert_true, col

from pagetide.functions.times import hour_number_of
from pagetide.operators.periods import between, filter_by_hours
from pagetide.schemas import LONG, TEXT, extend_schema, record
from pagetide.store.keyed import KeyedTable
from pagetide.store.log import Write, WriteLog
from pagetide.tables import PAGE_TABLE, PAGE_TIME_TABLE, MergeRule, TableSpec
from tests.support import at, to_multiset, data_files, executed_plan, rows_scanned


def make_table_df(spark, spec, rows):
    """Build a DataFrame with the table's schema plus a trailing ``seq`` column."""
    return spark.createDataFrame(rows, extend_schema(spec.schema, seq=LONG)).coalesce(2)


@pytest.fixture
def pages(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), PAGE_TABLE).create()


@pytest.fixture
def by_time(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), PAGE_TIME_TABLE).create()
    timestamps = [at(f"0{day} 10:00") for day in (5, 6, 7)]
    rows = [
        (ts, "a", page_id, False, 0) for ts in timestamps for page_id in (9, 8, 7, 6)
    ]
    table.load(make_table_df(spark, PAGE_TIME_TABLE, rows))
    return table


def test_upsert_keeps_entire_row_with_highest_seq_regardless_of_write_order(
    spark, pages
):
    pages.load(
        make_table_df(spark, PAGE_TABLE, [(1, "kept", 0), (2, "old", 0), (3, None, 0)])
    )
    pages.upsert(
        make_table_df(
            spark, PAGE_TABLE, [(2, None, 9), (3, None, -5), (None, "keyless", 1)]
        )
    )
    pages.upsert(
        make_table_df(spark, PAGE_TABLE, [(2, "late", 8), (4, "b", -1), (4, "a", -2)])
    )
    assert to_multiset(pages.read_with_origin()) == to_multiset(
        [
            (1, "kept", None, "snapshot", "unchanged"),
            (2, None, 9, "log", "updated"),
            (3, None, -5, "log", "unchanged"),
            (4, "b", -1, "log", "inserted"),
        ]
    )


def test_last_write_wins_without_sequence_column(spark, tmp_path):
    spec = TableSpec("notes", record(id=LONG, note=TEXT), key=("id",))
    table = KeyedTable(spark, str(tmp_path), spec).create()
    table.upsert(make_table_df(spark, spec, [(1, "z", 9), (2, "z", 9)]))
    table.compact()
    table.upsert(make_table_df(spark, spec, [(1, "y", 5)]))
    table.upsert(make_table_df(spark, spec, [(1, "x", 1)]))
    assert to_multiset(table.read()) == to_multiset([(1, "x"), (2, "z")])


def test_sum_rule_accumulates_counts_and_ignores_replayed_batch(spark, tmp_path):
    spec = TableSpec(
        "counts", record(id=LONG, pages=LONG), key=("id",), rule=MergeRule.SUM
    )
    table = KeyedTable(spark, str(tmp_path), spec).create()
    table.upsert(make_table_df(spark, spec, [(1, 5, 0), (2, 1, 0)]), "first")
    table.compact()
    table.upsert(make_table_df(spark, spec, [(1, 5, 0), (2, 1, 0)]), "first")
    table.upsert(make_table_df(spark, spec, [(1, 2, 0), (3, 4, 0)]), "second")
    assert to_multiset(table.read()) == to_multiset([(1, 7), (2, 1), (3, 4)])


def test_merge_materializes_full_table_including_pending_writes(spark, pages):
    existing_df = make_table_df(spark, PAGE_TABLE, [(1, "kept", 0), (2, "old", 0)])
    pages.upsert(make_table_df(spark, PAGE_TABLE, [(3, "newest", 9)]))
    events_df = make_table_df(
        spark, PAGE_TABLE, [(2, None, 2), (3, "older", 8), (None, "keyless", 1)]
    )

    expected = [
        (1, "kept", "unchanged"),
        (2, None, "updated"),
        (3, "newest", "inserted"),
    ]
    assert to_multiset(pages.merge(events_df, start_from=existing_df)) == to_multiset(
        expected
    )
    assert to_multiset(pages.read()) == to_multiset(row[:2] for row in expected)
    assert "Exchange" not in executed_plan(pages.read())


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    writes=st.lists(
        st.tuples(
            st.integers(0, 3), st.sampled_from(["a", "b", None]), st.integers(-50, 50)
        ),
        min_size=6,
        unique_by=lambda write: write[2],
    ),
    compact_after=st.integers(0, 2),
)
def test_table_contents_are_independent_of_batching_replays_and_compaction(
    spark, tmp_path_factory, writes, compact_after
):
    table = KeyedTable(
        spark, str(tmp_path_factory.mktemp("table")), PAGE_TABLE
    ).create()
    for batch_id in (0, 1, 2, 0):
        table.upsert(make_table_df(spark, PAGE_TABLE, writes[batch_id::3]))
        if batch_id == compact_after:
            table.compact()
    latest_titles = {
        page_id: title
        for page_id, title, _ in sorted(writes, key=lambda write: write[2])
    }
    assert to_multiset(table.read()) == to_multiset(latest_titles.items())


def test_labelled_append_is_idempotent_and_atomic(spark, tmp_path):
    log = WriteLog(spark, str(tmp_path), record(id=LONG))
    ids_df = spark.range(4)
    with pytest.raises(Exception, match="disk full"):
        log.append(
            ids_df.filter(assert_true(col("id") < 3, "disk full").isNull()), "batch-1"
        )
    assert log.read().count() == 0
    assert log.append(ids_df, "batch-1") == log.append(ids_df, "batch-1")
    assert to_multiset(log.read()) == to_multiset(ids_df)


def test_log_lists_and_deduplicates_writes_across_segments(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("pagetide.store.log.WRITES_PER_SEGMENT", 2)
    log = WriteLog(spark, str(tmp_path), record(id=LONG))
    for batch_id in (1, 2, 3, 4, 3, 5):
        log.append(spark.range(batch_id, batch_id + 1), f"batch-{batch_id}")
    assert [entry.number for entry in log.writes(after=2)] == [3, 4, 5]
    assert to_multiset(log.read()) == to_multiset(spark.range(1, 6))


def test_replayed_batch_is_deduplicated_after_many_writes(spark, tmp_path):
    log = WriteLog(spark, str(tmp_path), record(id=LONG))
    log.append(spark.range(3), "job-0")
    for write_number in range(2, 302):
        job_name = "job" if write_number < 152 else "other"
        empty_write_dir = (
            tmp_path / Write(write_number, f"{job_name}-{write_number}").folder
        )
        empty_write_dir.mkdir()
        (empty_write_dir / "_SUCCESS").touch()
    log.append(spark.range(3), "job-0")
    log.append(spark.range(3, 4), "job-152")
    assert to_multiset(log.read()) == to_multiset(spark.range(4))


def test_interrupted_compaction_leaves_table_unchanged(spark, pages, tmp_path):
    pages.upsert(
        make_table_df(spark, PAGE_TABLE, [(1, "a", 1), (1, "b", 2), (2, "c", 3)])
    )
    rows_before = to_multiset(pages.read_with_origin())
    pages.compact()
    snapshots_dir = tmp_path / "page_table" / "snapshots"
    for file in (next(snapshots_dir.rglob("_SUCCESS")), max(data_files(snapshots_dir))):
        file.unlink()
    assert to_multiset(pages.read_with_origin()) == rows_before

    pages.compact()
    files_before = data_files(tmp_path)
    pages.compact()
    assert data_files(tmp_path) == files_before
    assert to_multiset(pages.read()) == to_multiset([(1, "b"), (2, "c")])


def test_reads_have_snapshot_isolation(spark, pages):
    pages.upsert(make_table_df(spark, PAGE_TABLE, [(1, "a", 1)]))
    earlier_df = pages.read()
    pages.upsert(make_table_df(spark, PAGE_TABLE, [(1, "b", 2)]))
    pages.compact()
    assert (earlier_df.first().page_title, pages.read().first().page_title) == (
        "a",
        "b",
    )


def test_compaction_rewrites_only_modified_day_partitions(spark, by_time, tmp_path):
    by_time.upsert(
        make_table_df(spark, PAGE_TIME_TABLE, [(at("06 10:00"), "b", 9, True, 1)])
    )
    rows_before = to_multiset(by_time.read())
    files_before = data_files(tmp_path)
    by_time.compact()
    assert {file.parent.name for file in data_files(tmp_path) - files_before} == {
        "day=2025-03-06"
    }
    assert to_multiset(by_time.read()) == rows_before
    assert "Exchange" not in executed_plan(by_time.read())


def test_files_are_sorted_by_key(by_time, tmp_path):
    for file in data_files(tmp_path):
        assert pq.read_table(file)["page_id"].to_pylist() == [6, 7, 8, 9]


def test_time_filters_prune_day_partitions(spark, by_time, tmp_path):
    by_time.upsert(
        make_table_df(spark, PAGE_TIME_TABLE, [(at("06 10:00"), "b", 9, True, 1)])
    )
    for file in tmp_path.rglob("day=2025-03-06/*.parquet"):
        # Corrupt the file so the test fails if this partition is scanned.
        file.write_bytes(b"not Parquet")
    assert (
        between(by_time.read(), "rev_timestamp", at("07 00:00"), at("07 10:00")).count()
        == 4
    )
    hours = [hour_number_of(at("05 10:00")), hour_number_of(at("07 10:00"))]
    assert filter_by_hours(by_time.read(), "rev_timestamp", hours).count() == 8


def test_hour_filter_skips_most_rows_in_day_partition(spark, tmp_path):
    timestamp_expr = (
        "timestamp_ntz'2025-03-07' + INTERVAL 1 SECOND * (id DIV 5) AS rev_timestamp"
    )
    page_exprs = ["'a' AS domain", "id AS page_id", "true AS user_is_bot", "id AS seq"]
    table = KeyedTable(spark, str(tmp_path), PAGE_TIME_TABLE).create()
    table.merge(spark.range(24 * 18_000).selectExpr(timestamp_expr, *page_exprs))
    hour_df = filter_by_hours(
        table.read(), "rev_timestamp", [hour_number_of(at("07 10:00"))]
    )
    assert hour_df.count() == 18_000
    assert rows_scanned(hour_df) < 3 * 18_000


def test_key_predicate_is_pushed_down_to_snapshot_and_log_scans(spark, pages):
    pages.load(make_table_df(spark, PAGE_TABLE, [(1, "a", 0)]))
    pages.upsert(make_table_df(spark, PAGE_TABLE, [(1, "b", 1)]))
    assert (
        executed_plan(pages.read().filter("page_id = 1")).count("EqualTo(page_id,1)")
        == 3
    )


def test_single_row_merge_rewrites_one_partition_with_one_shuffle(
    spark, by_time, tmp_path, monkeypatch
):
    appended_dfs = []
    original_append = WriteLog.append
    files_before = data_files(tmp_path)

    def spy_append(log, df, *args):
        appended_dfs.append(df)
        return original_append(log, df, *args)

    monkeypatch.setattr(WriteLog, "append", spy_append)
    merged_df = by_time.merge(
        make_table_df(spark, PAGE_TIME_TABLE, [(at("06 10:00"), "b", 9, True, 1)])
    )
    assert to_multiset(merged_df.select("outcome")) == {
        ("unchanged",): 11,
        ("updated",): 1,
    }
    assert {file.parent.name for file in data_files(tmp_path) - files_before} == {
        "day=2025-03-06"
    }
    assert executed_plan(appended_dfs[0]).count("Exchange") == 1


def test_sliced_merge_handles_skewed_hour_and_hot_key(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("pagetide.store.layout.MIN_SLICE_ROWS", 100)
    timestamp_expr = (
        "timestamp_ntz'2025-03-07' + INTERVAL 1 HOUR * if(id % 3 = 2, id % 50, 0)"
    )
    page_exprs = [
        "string(id) AS domain",
        "if(id % 3 = 0, 0, id) AS page_id",
        "true AS user_is_bot",
    ]
    events_df = spark.range(30_000).selectExpr(
        f"{timestamp_expr} AS rev_timestamp", *page_exprs, "id AS seq"
    )
    merged_df = (
        KeyedTable(spark, str(tmp_path), PAGE_TIME_TABLE).create().merge(events_df)
    )
    expected_df = events_df.filter("id % 3 > 0 OR id = 29997").select(
        *PAGE_TIME_TABLE.schema.names
    )
    assert to_multiset(merged_df.select(*expected_df.columns)) == to_multiset(
        expected_df
    )


def test_single_row_lookup_and_compaction_touch_only_one_bucket(spark, pages, tmp_path):
    pages.load(
        make_table_df(
            spark, PAGE_TABLE, [(page_id, "old", 0) for page_id in range(200)]
        )
    )
    update_df = make_table_df(spark, PAGE_TABLE, [(7, "new", 1)])
    files_before = data_files(tmp_path)
    assert (
        len({Path(file).parent for file in pages.read_matching(update_df).inputFiles()})
        == 1
    )
    pages.upsert(update_df)
    assert to_multiset(pages.read_matching(update_df)) == to_multiset([(7, "new", 1)])
    assert "LeftAnti" in executed_plan(pages.read())

    pages.compact()
    assert len(data_files(tmp_path / "page_table" / "snapshots") - files_before) == 1
    assert to_multiset(pages.read().select("page_title")) == {
        ("old",): 199,
        ("new",): 1,
    }


def test_deleted_rows_do_not_reappear_when_partition_becomes_empty(spark, by_time):
    by_time.upsert(
        make_table_df(spark, PAGE_TIME_TABLE, [(at("06 10:00"), "b", 1, True, 1)])
    )
    by_time.remove(
        spark.createDataFrame([(at("06 10:00"),)], "rev_timestamp timestamp_ntz")
    )
    assert to_multiset(by_time.read().selectExpr("day(day)")) == {(5,): 4, (7,): 4}


def test_new_table_is_empty_and_missing_path_raises(spark, pages, tmp_path):
    assert pages.read().count() == 0
    with pytest.raises(FileNotFoundError, match="elsewhere"):
        KeyedTable(spark, str(tmp_path / "elsewhere"), PAGE_TABLE).read()


def test_day_partitioning_requires_leading_timestamp_key():
    with pytest.raises(ValueError, match="must begin with a time"):
        TableSpec("pages", PAGE_TIME_TABLE.schema, key=("page_id",), by_day=True)
