"""Append-only Parquet table with atomic, idempotent writes."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index
from pyspark.sql.types import StructType

from pagetide.schemas import TEXT, extend_schema
from pagetide.store.folders import Folder

logger = logging.getLogger(__name__)

# Group writes into segments so that a long-running stream only has to list the latest ones.
WRITES_PER_SEGMENT = 500


class Write(NamedTuple):
    """A single append, identified by its position in the log and a writer-assigned label."""

    number: int
    label: str

    @property
    def folder(self) -> str:
        """The entry's data directory, relative to the log root."""
        segment = self.number // WRITES_PER_SEGMENT
        return f"segment={segment:07d}/write={self.number:010d}-{self.label}"


class WriteLog:
    """A log with one new directory per write, committed by Spark's ``_SUCCESS`` marker.

    Files are never overwritten or deleted, so an interrupted job cannot affect readers, and each
    DataFrame sees the log as of its creation. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._schema = schema
        self._split_by = list(partition_by)
        self.folder = Folder(spark, location)

    def append(
        self, df: DataFrame, label: str | None = None, partitions: Iterable[str] = ()
    ) -> Write:
        """Append ``df``, using ``label`` as an idempotency key.

        A label is a job name, optionally followed by a hyphen and an increasing batch ID. If the
        job has committed that batch or a later one, the write is skipped and that entry is
        returned. The subdirectories listed in ``partitions`` are created even if they get no rows.
        """
        if label and (existing_entry := self._covering(label)):
            logger.info(
                "Skipped %s, which %s covers", label, self.path(existing_entry.folder)
            )
            return existing_entry
        latest = next(self.attempts(), None)
        entry = Write(latest.number + 1 if latest else 1, label or uuid.uuid4().hex)
        self.folder.note_seq_of(df)
        for partition in partitions:
            self.folder.create(f"{entry.folder}/{partition}")
        (
            df.to(self.folder.stored_schema(self._schema))
            .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .parquet(
                self.path(entry.folder),
                "append" if partitions else "error",
                self._split_by,
            )
        )
        logger.info("Stored %s", self.path(entry.folder))
        return entry

    def attempts(self) -> Iterator[Write]:
        """Yield all entries, including uncommitted ones, newest first."""
        for segment in reversed(self.folder.names("segment=")):
            for name in reversed(self.folder.names("write=", segment)):
                number, _, label = name.removeprefix("write=").partition("-")
                yield Write(int(number), label)

    def writes(self, after: int = 0) -> list[Write]:
        """List committed entries numbered above ``after``, oldest first."""
        newer_entries = takewhile(lambda entry: entry.number > after, self.attempts())
        return sorted(filter(self._is_complete, newer_entries))

    def latest(self) -> Write | None:
        """Return the latest committed entry, if any."""
        return next(filter(self._is_complete, self.attempts()), None)

    def read(self, entries: Sequence[Write] | None = None) -> DataFrame:
        """Read the rows of ``entries``, defaulting to all committed entries."""
        selected = self.writes() if entries is None else entries
        return self.read_folders([entry.folder for entry in selected]).drop("write")

    def read_folders(self, subdirs: Sequence[str]) -> DataFrame:
        """Read the given log subdirectories, with the entry number in the ``write`` column."""
        schema = self.folder.stored_schema(self._schema)
        reader = self._spark.read.schema(extend_schema(schema, write=TEXT))
        if subdirs:
            reader = reader.option("basePath", self.folder.location)
        entry_number = substring_index("write", "-", 1).cast("long").alias("write")
        return reader.parquet(*map(self.path, subdirs)).select(
            *self._schema.names, entry_number
        )

    def parts_of(self, entry: Write) -> dict[str, str]:
        """Return an entry's partition directories, keyed by partition name."""
        names = self.folder.names(f"{self._split_by[0]}=", entry.folder)
        return {name: f"{entry.folder}/{name}" for name in names}

    def path(self, subdir: str) -> str:
        """Return the full path of a log subdirectory."""
        return f"{self.folder.location}/{subdir}"

    def _covering(self, label: str) -> Write | None:
        job, batch_id = _parse_batch_label(label)
        job_entries = (
            entry
            for entry in self.attempts()
            if _parse_batch_label(entry.label)[0] == job
        )
        latest = next(filter(self._is_complete, job_entries), None)
        return (
            latest
            if latest and _parse_batch_label(latest.label)[1] >= batch_id
            else None
        )

    def _is_complete(self, entry: Write) -> bool:
        return self.folder.exists(f"{entry.folder}/_SUCCESS")


class Snapshots(WriteLog):
    """A table partitioned by one column. Each write supersedes the partitions it contains."""

    def current(self, entries: Sequence[Write] | None = None) -> dict[str, str]:
        """Map each partition to its latest directory in ``entries`` (default: all committed)."""
        selected = self.writes() if entries is None else entries
        return {
            name: subdir
            for entry in selected
            for name, subdir in self.parts_of(entry).items()
        }

    def parts_holding(self, df: DataFrame) -> set[str]:
        """Return the names of the partitions that the rows of ``df`` belong to."""
        (column,) = self._split_by
        values = df.select(column).distinct().select(col(column).cast(TEXT)).collect()
        return {f"{column}={value}" for (value,) in values}

    def superseded(self) -> list[str]:
        """List obsolete and failed directories. The latest is retained to continue numbering."""
        committed = self.writes()
        active_dirs, obsolete_dirs = set(self.current(committed).values()), []
        for entry in self.attempts():
            if committed and entry.number < committed[-1].number:
                partition_dirs = list(self.parts_of(entry).values())
                replaced = [
                    subdir for subdir in partition_dirs if subdir not in active_dirs
                ]
                obsolete_dirs += (
                    [entry.folder] if replaced == partition_dirs else replaced
                )
        return [self.path(subdir) for subdir in obsolete_dirs]


def _parse_batch_label(label: str) -> tuple[str, int]:
    job, separator, batch_id = label.rpartition("-")
    return (job, int(batch_id)) if separator and batch_id.isdecimal() else (label, 0)
