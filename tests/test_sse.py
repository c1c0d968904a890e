"""Tests for reading server-sent event (SSE) capture files, using synthetic captures."""

import os
from datetime import timezone

import pytest

from pagetide.session import temporary_settings
from pagetide.sources.files import read_table
from pagetide.sources.sse import position_in_capture, stream_captures
from pagetide.streaming import runner
from pagetide.streaming.feed import extract_feed_messages
from tests.support import at, to_multiset

SAVED_AT = at("09 02:30")
SAVED_AT_EPOCH_SECONDS = int(SAVED_AT.replace(tzinfo=timezone.utc).timestamp())


@pytest.fixture
def read_captures(spark, tmp_path):
    def read(captures, newline="\n"):
        for name, text in captures.items():
            file = tmp_path / "captures" / name
            file.parent.mkdir(parents=True, exist_ok=True)
            file.write_bytes(text.replace("\n", newline).encode())
            os.utime(file, (SAVED_AT_EPOCH_SECONDS, SAVED_AT_EPOCH_SECONDS))
        records_df = stream_captures(spark, str(tmp_path / "captures"), newline)
        writer = records_df.writeStream.option("path", str(tmp_path / "records"))
        runner.start(writer, str(tmp_path / "progress")).awaitTermination()
        return spark.read.parquet(str(tmp_path / "records"))

    return read


@pytest.mark.parametrize("newline", ["\n", "\r\n"])
def test_parses_events_per_sse_spec(read_captures, newline):
    blocks = [
        ":ok",
        'event: message\nid: 1\ndata: {"a":\ndata:  1}',
        "\nid:2\ndata:one\u2028data: line",
        "event: message\nevent: ping\nid: 3\ndata",
        "event: error\nid: 4\nretry: 100",
        "event:\nid: 5\ndatabase: no\n: data: no\ndata: a: b",
    ]
    records_df = read_captures({"feed.txt": "\n\n".join(blocks) + "\n\n"}, newline)
    assert to_multiset(
        records_df.withColumn("seq", position_in_capture(records_df.seq))
    ) == to_multiset(
        [
            (2, SAVED_AT, "message", '{"a":\n 1}'),
            (3, SAVED_AT, "message", "one\u2028data: line"),
            (4, SAVED_AT, "ping", ""),
            (6, SAVED_AT, "message", "a: b"),
        ]
    )


def test_large_file_events_get_unique_seq_in_file_order(spark, read_captures):
    text = "".join(
        f'id: [{{"offset": 5}}]\ndata: {n % 50_000}\n\n' for n in range(100_000)
    )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "100k"}):
        records = sorted(
            read_captures({"feed.txt": text}).select("seq", "data").collect()
        )
    assert len({record.seq for record in records}) == 100_000
    assert [int(record.data) for record in records] == [*range(50_000)] * 2


def test_files_are_ordered_by_path_timestamp_without_interleaving(read_captures):
    names = [
        "z-2025-03-09T01.txt",
        "at=2025-03-09T02/a",
        "2025-03-09T02-15-00",
        "twin-1",
        "twin-2",
    ]
    captures = {name: f"data: {name}\n\n" * 2 for name in names}
    records = sorted(read_captures(captures).collect())
    expected_times = [
        at("09 01:00"),
        at("09 02:00"),
        at("09 02:15"),
        SAVED_AT,
        SAVED_AT,
    ]
    assert [record.received_at for record in records[::2]] == expected_times
    assert [record.data for record in records[::2]] == [
        record.data for record in records[1::2]
    ]


def test_sample_feed_round_trips_through_sse(spark, sample_dir, read_captures):
    def collect_ordered_messages(records_df):
        return [
            row.msg_value for row in sorted(extract_feed_messages(records_df).collect())
        ]

    feed_df = read_table(spark, sample_dir, "feed_records")
    blocks = (
        f"event: {row.event}\ndata: " + row.data.replace("\n", "\ndata: ") + "\n\n"
        for row in sorted(feed_df.dropna().collect())
    )
    assert collect_ordered_messages(
        read_captures({"feed.txt": "".join(blocks)})
    ) == collect_ordered_messages(feed_df)
