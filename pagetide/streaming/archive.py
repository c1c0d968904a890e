"""Archive of full decoded events, partitioned by creation date."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, to_date
from pyspark.sql.streaming import StreamingQuery

from pagetide.functions.times import parse_event_time
from pagetide.operators.decode import flat_columns, with_parsed_event
from pagetide.schemas import DATE, EVENT, BOOLEAN, LONG, TEXT, extend_schema
from pagetide.session import run_concurrently
from pagetide.store.folders import Folder
from pagetide.store.log import Snapshots
from pagetide.store.serving import ServingStore
from pagetide.streaming import runner
from pagetide.tables import SERVED_COLUMNS

ARCHIVED_EVENT = extend_schema(EVENT, seq=LONG, names_page=BOOLEAN, rev_date=DATE)


class EventArchive:
    """Stores every event in its original nested schema. Each record is archived exactly once.

    Events without a ``page_id`` go to separate partitions, since only a replay needs them.
    The log is in arrival order, so each task writes only a day or two and no shuffle is needed.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._events = Folder(spark, f"{location}/events")
        self._edited = Snapshots(
            spark,
            f"{location}/edited",
            extend_schema(ARCHIVED_EVENT, file=TEXT),
            ["file"],
        )
        self._progress = f"{location}/progress"

    def start(self, records: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start archiving the ``records`` stream, resuming from the last checkpoint."""
        events = (
            with_parsed_event(records)
            .filter(isnotnull("event"))
            .select("event.*", "seq")
            .withColumn("names_page", isnotnull("page_id"))
            .withColumn("rev_date", to_date(parse_event_time(col("rev_timestamp"))))
        )
        self._events.note_seq_of(events)
        writer = events.writeStream.format("parquet").partitionBy(
            "names_page", "rev_date"
        )
        return runner.start(
            writer.option("path", self._events.location), self._progress, every
        )

    def read(self) -> DataFrame:
        """Return the events with a ``page_id``. Filtering on ``rev_date`` prunes partitions."""
        return self._read_all().filter("names_page").drop("names_page")

    def replay(self, store: ServingStore, since: date | None = None) -> None:
        """Upsert archived events into the serving tables, optionally from creation date ``since``.

        Use this to rebuild a store after the log has expired, or to backfill gaps. Events keep
        their ``seq``, so they don't overwrite newer rows. A keyspace is rejected because it doesn't
        store ``seq``. No JSON is parsed, and each table reads only the columns it needs.
        """
        store.require_seq("A replay")
        archived = self._read_all()
        if since is not None:
            archived = archived.filter(col("rev_date") >= since)
        events = archived.withColumns(flat_columns(SERVED_COLUMNS))
        run_concurrently(self._spark, store.create().upserts(events))

    def summary(self) -> DataFrame:
        """Return the event count, total page bytes and ``seq`` range per day and domain."""
        return (
            self.read()
            .groupBy("rev_date", "meta.domain")
            .agg(
                count("*").alias("event_count"),
                coalesce(F.sum("rev_len"), lit(0)).alias("total_bytes"),
                F.min("seq").alias("first_seq"),
                F.max("seq").alias("last_seq"),
            )
        )

    def edit(
        self,
        select: Callable[[DataFrame], DataFrame],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Apply ``transform`` to every file that contains an event returned by ``select``.

        The streaming sink tracks its own files, so edited copies are stored separately and read
        in place of the originals.
        """
        events = self._read_with_file()
        if partitions := self._edited.parts_holding(select(events)):
            self._edited.append(
                transform(events.filter(_file_partition_filter(partitions)))
            )

    def superseded(self) -> list[str]:
        """List the files and folders that were replaced by an edit but not yet deleted."""
        edited = self._edited.current()
        split_paths = (
            path.split("/")[-3:] for path in self._read_streamed().inputFiles()
        )
        replaced = (
            "/".join(parts) for parts in split_paths if f"file={parts[-1]}" in edited
        )
        stale = (
            f"{self._events.location}/{file}"
            for file in replaced
            if self._events.exists(file)
        )
        return [*stale, *self._edited.superseded()]

    def _read_all(self) -> DataFrame:
        return self._read_with_file().drop("file")

    def _read_with_file(self) -> DataFrame:
        events = self._read_streamed().withColumn("file", col("_metadata.file_name"))
        if not (edited := self._edited.current()):
            return events
        # Spark pushes this filter down to the file listing, so replaced files are safe to delete.
        edited_events = self._edited.read_folders(list(edited.values())).drop("write")
        return events.filter(~_file_partition_filter(edited)).unionByName(edited_events)

    def _read_streamed(self) -> DataFrame:
        schema = self._events.stored_schema(ARCHIVED_EVENT)
        return self._spark.read.schema(schema).parquet(self._events.location)


def _file_partition_filter(partitions: Iterable[str]) -> Column:
    return col("file").isin(
        [partition.removeprefix("file=") for partition in partitions]
    )
