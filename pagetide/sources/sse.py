"""Source for the raw feed: server-sent events (SSE) captured to text files.

Any HTTP client can capture the feed. Each file must contain only complete events and be added to
the directory atomically. Files are read in parallel, but a single task streams and numbers each
file's events, so rotate captures hourly, or more often for a high-volume feed.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    lit,
    nullif,
    pmod,
    regexp_extract,
    regexp_extract_all,
    rpad,
    size,
    try_element_at,
    try_to_timestamp,
    xxhash64,
)

from pagetide.functions.order import SEQ_SUFFIX_DIGITS, build_sequence_key
from pagetide.functions.times import to_timestamp_ntz
from pagetide.schemas import LONG, extend_schema
from pagetide.session import shuffle_partitions
from pagetide.sources import files

# Default event type defined by the SSE specification.
DEFAULT_EVENT = "message"
POSITION_DIGITS = 12
# Matches a timestamp like 2025-03-07T15 or 2025-03-07T15-30-00 in a file or parent directory name.
PATH_TIMESTAMP_PATTERN = r".*(\d{4}-\d\d-\d\dT\d\d(?:-\d\d){0,2})[^/]*(?:/[^/]*)?$"
NO_SPLIT_PARTITION_BYTES = 2**40


def stream_captures(
    spark: SparkSession, capture_dir: str, newline: str = "\n"
) -> DataFrame:
    """Stream records from existing and newly arriving capture files under ``capture_dir``.

    ``received_at`` is the UTC timestamp in the file's path, falling back to its modification time.
    ``seq`` orders events by that timestamp, then by position in the file. Files with the same
    timestamp are ordered arbitrarily but deterministically. Blocks without data, such as comments,
    occupy a position but produce no record.
    """
    path = col("_metadata.file_path")
    ts_text = rpad(
        regexp_extract(path, PATH_TIMESTAMP_PATTERN, 1),
        len("2025-03-07T15-30-00"),
        "-00",
    )
    path_ts = try_to_timestamp(concat(ts_text, lit("Z")), lit("yyyy-MM-dd'T'HH-mm-ssX"))
    capture_ts = coalesce(path_ts, "_metadata.file_modification_time")
    reader = _session_without_splits(spark).readStream.options(
        **files.FILE_STREAM_OPTIONS, maxBytesPerTrigger=files.BATCH_BYTES
    )
    blocks = (
        reader.text(capture_dir, lineSep=2 * newline, recursiveFileLookup=True)
        .filter(col("value") != "")
        .select("value", capture_ts.alias("time"), xxhash64(path).alias("file"))
    )
    file_bucket = pmod("file", lit(10 ** (SEQ_SUFFIX_DIGITS - POSITION_DIGITS)))
    events = _with_positions(blocks).select(
        build_sequence_key(
            col("time"), file_bucket, col("position"), POSITION_DIGITS
        ).alias("seq"),
        to_timestamp_ntz("time").alias("received_at"),
        coalesce(nullif(_last_field_value("event"), lit("")), lit(DEFAULT_EVENT)).alias(
            "event"
        ),
        _field_values("data").alias("data"),
    )
    return events.filter(size("data") > 0).withColumn("data", array_join("data", "\n"))


def position_in_capture(seq: Column) -> Column:
    """Return an event's 1-based position among all blocks in its capture file."""
    return pmod(seq, lit(10**POSITION_DIGITS)).cast(LONG)


def _session_without_splits(spark: SparkSession) -> SparkSession:
    """Return a session that never splits a file across tasks. No reader option does this."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", NO_SPLIT_PARTITION_BYTES)
    session.conf.set("spark.sql.files.openCostInBytes", NO_SPLIT_PARTITION_BYTES)
    session.conf.set("spark.sql.files.maxPartitionNum", shuffle_partitions(spark))
    return session


def _with_positions(blocks: DataFrame) -> DataFrame:
    """Number each ``file``'s blocks with a running count, as streams don't support row_number."""

    def add_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offsets = {}
        for batch in batches:
            positions = []
            for group in batch["file"].value_counts().to_pylist():
                offset = offsets.get(group["values"], 0)
                offsets[group["values"]] = offset + group["counts"]
                positions.append(
                    pa.array(range(offset + 1, offset + group["counts"] + 1))
                )
            yield batch.append_column("position", pa.concat_arrays(positions))

    return blocks.mapInArrow(add_positions, extend_schema(blocks.schema, position=LONG))


def _field_values(field: str) -> Column:
    """Return the value of each ``field: value`` line in a block."""
    return regexp_extract_all("value", lit(rf"(?md)^{field}(?:: ?([^\r\n]*))?\r?$"))


def _last_field_value(field: str) -> Column:
    return try_element_at(_field_values(field), lit(-1))
