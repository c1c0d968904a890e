"""Merge-on-read keyed tables. Plain Parquet has no ``MERGE``, so upserts append to a log."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, call_function, col, lit, when

from pagetide.operators.joins import lookup_join, prefilter_by_keys, split_by_keys
from pagetide.operators.latest import filled
from pagetide.operators.periods import DAY_COLUMN, HOUR_COLUMN, Hours, filter_by_hours
from pagetide.operators.versions import merge_versions
from pagetide.schemas import DATE, INT, LONG, TEXT, extend_schema
from pagetide.session import checkpoint_with_metrics
from pagetide.store.layout import (
    BUCKET_COLUMN,
    NUM_BUCKETS,
    layout_columns,
    repartition_by_day_slice,
)
from pagetide.store.log import Snapshots, Write, WriteLog
from pagetide.tables import MergeRule, TableSpec


class _TableState(NamedTuple):
    """Snapshot directories by partition, the last compacted entry's number, and pending entries."""

    stored: dict[str, str]
    reach: int | None
    pending: list[Write]

    @property
    def end(self) -> int:
        """The number of the latest committed log entry."""
        return self.pending[-1].number if self.pending else self.reach or 0

    def folders(self, parts: Iterable[str]) -> list[str]:
        """Return the snapshot directories for the given partitions, skipping missing ones."""
        return [
            self.stored[partition] for partition in parts if partition in self.stored
        ]


class KeyedTable:
    """A table with one row per key, stored as a snapshot plus a log of subsequent writes.

    The cost of ``upsert`` scales with the batch, not the table, which suits micro-batches.
    ``compact`` merges the log into the snapshot to keep reads cheap and can run concurrently with
    the table's single writer. ``merge`` does both in one pass for bulk writes. The snapshot is
    partitioned by day or bucket, and only affected partitions are rewritten.
    """

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec) -> None:
        self.spec = spec
        period_types = {DAY_COLUMN: DATE, HOUR_COLUMN: LONG}
        self._derived = period_types if spec.by_day else {BUCKET_COLUMN: INT}
        partition_cols = list(self._derived)[:1]
        log_schema = extend_schema(spec.schema, seq=LONG, **self._derived)
        snapshot_schema = extend_schema(log_schema, outcome=TEXT)
        self._log = WriteLog(
            spark,
            f"{root}/{spec.name}/log",
            log_schema,
            partition_cols if spec.by_day else [],
        )
        self._snapshots = Snapshots(
            spark, f"{root}/{spec.name}/snapshots", snapshot_schema, partition_cols
        )

    def create(self) -> KeyedTable:
        """Create the table if it does not exist."""
        self._log.folder.create()
        return self

    def load(self, df: DataFrame) -> None:
        """Initialize the table from ``df``, deduplicated by key, unless a snapshot exists."""
        if self._snapshots.latest() is None:
            self._save(self._oldest_versions(df), reach=0, has_versions=True)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must have one row per key."""
        state = self._state()
        self._save(
            self._storable(df, with_seq=False), state.end, parts=list(state.stored)
        )

    def upsert(self, df: DataFrame, label: str | None = None) -> Write:
        """Upsert ``df``, skipping rows with a null in any key column. Idempotent per ``label``.

        No shuffle is needed: events are in arrival order, so each task writes only a day or two.
        """
        return self._log.append(self._storable(df), label)

    def merge(self, df: DataFrame, start_from: DataFrame | None = None) -> DataFrame:
        """Merge ``df`` into the snapshot and return the table with each key's ``outcome``.

        ``start_from`` initializes the table as ``load`` would, but without a separate write.
        """
        state = self._state()
        versions = self._storable(df).withColumn("write", lit(state.end + 1))
        if state.pending:
            versions = versions.unionByName(self._logged(state.pending))
        if start_from is not None and state.reach is None:
            versions = versions.unionByName(self._oldest_versions(start_from))
        snapshot = self._fold_in(versions, state, state.end)

        columns = [*self.spec.key, *self.spec.values, "outcome"]
        merged_df = self._snapshots.read([snapshot]).select(*columns)
        unaffected_dirs = state.folders(
            state.stored.keys() - self._snapshots.parts_of(snapshot).keys()
        )
        return merged_df.union(
            _with_stored_outcome(self._stored(unaffected_dirs)).select(*columns)
        )

    def compact(self, through: Write | None = None, min_writes: int = 1) -> None:
        """Merge pending entries up to ``through`` into the snapshot, if at least ``min_writes``."""
        state = self._state()
        pending = [
            entry for entry in state.pending if through is None or entry <= through
        ]
        if len(pending) >= min_writes:
            self._fold_in(self._logged(pending), state, pending[-1].number)

    def retire_log(self) -> None:
        """Compact the table so that every log directory containing rows is ``superseded``."""
        latest = self._log.latest()
        if latest is not None and not (latest_df := self._log.read([latest])).isEmpty():
            # The latest log entry is always retained, so append an empty one.
            self._log.append(latest_df.limit(0))
        self.compact()

    def remove(self, deletes_df: DataFrame) -> None:
        """Delete rows that match a row of ``deletes_df`` on all of its columns.

        Afterwards, versions of the deleted rows remain only in ``superseded`` directories.
        """
        self.retire_log()
        state = self._state()
        deletes_df, metrics = checkpoint_with_metrics(deletes_df)

        def join_deletes(partition_dirs: Iterable[str], how: str) -> DataFrame:
            snapshot_df = self._stored(partition_dirs)
            return lookup_join(
                snapshot_df, deletes_df, deletes_df.columns, how, metrics["bytes"]
            )

        if partitions := self._snapshots.parts_holding(
            join_deletes(state.stored.values(), "semi")
        ):
            remaining_df = join_deletes(state.folders(partitions), "anti")
            self._save(_with_stored_outcome(remaining_df), state.end, parts=partitions)

    def read(self) -> DataFrame:
        """Read the table, including ``day`` and ``epoch_hour`` if it is partitioned by day.

        Filters on those columns and on key columns are pushed down to the file scan.
        """
        period_cols = self._derived if self.spec.by_day else ()
        return self._current().select(*self.spec.schema.names, *period_cols)

    def read_at(self, hours: Hours) -> DataFrame:
        """Read the rows for ``hours``. The first key column must be an hour-aligned timestamp."""
        return filter_by_hours(self.read(), self.spec.key[0], hours)

    def read_last_day(self) -> DataFrame:
        """Read the latest partition of a table partitioned by day."""
        state = self._state()
        partitions = [*state.stored, *self._logged_days(state.pending)]
        last_day = max(
            (name.removeprefix(f"{DAY_COLUMN}=") for name in partitions), default=None
        )
        return self.read().filter(col(DAY_COLUMN) == lit(last_day).cast(DATE))

    def read_matching(self, lookup_df: DataFrame) -> DataFrame:
        """Return a superset of a bucketed table's rows matching ``lookup_df``, including ``seq``.

        The scan is pruned to the lookup keys' buckets and min/max range. Non-matching rows are
        dropped before the shuffle unless there are too many distinct keys.
        """
        join_cols = self.spec.key[: self.spec.looked_up_by]
        state = self._state()
        bucket_bit = call_function(
            "shiftleft", lit(1), layout_columns(self.spec)[BUCKET_COLUMN]
        )
        keys_df, metrics = checkpoint_with_metrics(
            lookup_df.select(*join_cols).distinct(),
            bits=bit_or(bucket_bit),
            low=F.min(join_cols[0]),
            high=F.max(join_cols[0]),
        )
        partitions = [
            f"{BUCKET_COLUMN}={n}"
            for n in range(NUM_BUCKETS)
            if (metrics["bits"] or 0) >> n & 1
        ]
        versions = self._stored(state.folders(partitions)).unionByName(
            self._logged(state.pending)
        )
        in_range_df = versions.filter(
            col(join_cols[0]).between(metrics["low"], metrics["high"])
        )
        matched_df = self._fold(
            prefilter_by_keys(in_range_df, keys_df, join_cols, metrics["count"])
        )
        return matched_df.select(*self.spec.schema.names, "seq")

    def read_with_origin(self) -> DataFrame:
        """Read the table with provenance columns.

        These are ``seq``, ``held_in`` (snapshot or log) and ``outcome``, the effect of the logged
        writes on the row's key (inserted, updated or unchanged).
        """
        held_in = when(col("write") > 0, "log").otherwise("snapshot").alias("held_in")
        return self._current().select(
            *self.spec.schema.names, "seq", held_in, "outcome"
        )

    def pending(self) -> tuple[DataFrame, list[Write]]:
        """Return the uncompacted rows and the log entries that contain them."""
        pending = self._state().pending
        return self._log.read(pending), pending

    def superseded(self) -> list[str]:
        """List directories that new reads no longer use, for a retention policy to delete.

        The latest log and snapshot directories are always retained, as numbering resumes from them.
        """
        last_compacted = self._state().reach or 0
        compacted_dirs = [
            entry.folder
            for entry in self._log.attempts()
            if entry.number < last_compacted
        ]
        return sorted(
            [*map(self._log.path, compacted_dirs), *self._snapshots.superseded()]
        )

    def _state(self) -> _TableState:
        if not self._log.folder.exists():
            raise FileNotFoundError(
                f"No table has been created at {self._log.folder.location}"
            )
        snapshots = self._snapshots.writes()
        last_compacted = (
            int(snapshots[-1].label.partition("_")[0]) if snapshots else None
        )
        return _TableState(
            self._snapshots.current(snapshots),
            last_compacted,
            self._log.writes(after=last_compacted or 0),
        )

    def _storable(self, df: DataFrame, with_seq: bool = True) -> DataFrame:
        has_seq = with_seq and self.spec.rule is MergeRule.HIGHEST_SEQ
        seq = col("seq") if has_seq else lit(None).cast(LONG)
        valid_df = df.filter(filled(*self.spec.key)).select(
            *self.spec.schema.names, seq.alias("seq")
        )
        return valid_df.withColumns(layout_columns(self.spec))

    def _oldest_versions(self, df: DataFrame) -> DataFrame:
        return self._storable(df, with_seq=False).withColumn("write", lit(0))

    def _stored(self, partition_dirs: Iterable[str]) -> DataFrame:
        """Read snapshot rows as versions with ``write`` set to 0."""
        snapshot_df = self._snapshots.read_folders(list(partition_dirs))
        return snapshot_df.drop("outcome").withColumn("write", lit(0))

    def _logged(self, entries: Sequence[Write]) -> DataFrame:
        return self._log.read_folders([entry.folder for entry in entries])

    def _logged_days(self, entries: Sequence[Write]) -> set[str]:
        return {day for entry in entries for day in self._log.parts_of(entry)}

    def _fold(self, versions: DataFrame) -> DataFrame:
        """Merge versions per key. Extra columns derive from the key, so are safe to group by."""
        version_cols = {*self.spec.schema.names, "seq", "write"}
        group_cols = [
            *self.spec.key,
            *(name for name in versions.columns if name not in version_cols),
        ]
        return merge_versions(
            versions,
            group_cols,
            self.spec.values,
            add_up=self.spec.rule is MergeRule.SUM,
        )

    def _fold_in(self, versions: DataFrame, state: _TableState, reach: int) -> Write:
        """Merge ``versions`` into the snapshot, rewriting only the affected partitions."""
        if state.stored:
            affected_dirs = state.folders(self._snapshots.parts_holding(versions))
            versions = versions.unionByName(self._stored(affected_dirs))
        return self._save(versions, reach, has_versions=True)

    def _save(
        self,
        df: DataFrame,
        reach: int,
        has_versions: bool = False,
        parts: Collection[str] = (),
    ) -> Write:
        """Write ``df`` to the snapshot, sorted by key to enable data skipping on lookups.

        Overwrites the partitions present in ``df`` plus any listed in ``parts``. ``reach``, the
        last log entry covered, is stored in the label so that it commits atomically with the data.
        """
        if self.spec.by_day:
            df = repartition_by_day_slice(
                df, self.spec, self._fold if has_versions else None
            )
        elif has_versions:
            df = self._fold(df)
        sorted_df = df.sortWithinPartitions(*self._derived, *self.spec.key)
        return self._snapshots.append(sorted_df, f"{reach}_{uuid.uuid4().hex}", parts)

    def _current(self) -> DataFrame:
        """Read the current rows, merging only those that may have multiple versions."""
        state = self._state()
        is_first_write = not state.stored and len(state.pending) == 1
        if not state.pending:
            return _with_stored_outcome(self._stored(state.stored.values()))
        log_df = self._logged(state.pending)
        if is_first_write and self.spec.rule is not MergeRule.HIGHEST_SEQ:
            return _with_stored_outcome(log_df)
        if not state.stored:
            return self._fold(log_df)

        if self.spec.by_day:
            days = self._logged_days(state.pending)
            affected_df = self._stored(state.folders(days))
            unaffected_df = self._stored(state.folders(state.stored.keys() - days))
        else:
            snapshot_df = self._stored(state.stored.values())
            affected_df, unaffected_df = split_by_keys(
                snapshot_df, log_df, self.spec.key, log_df.count()
            )
        return self._fold(affected_df.unionByName(log_df)).unionByName(
            _with_stored_outcome(unaffected_df)
        )


def _with_stored_outcome(versions: DataFrame) -> DataFrame:
    outcome = when(col("write") > 0, "inserted").otherwise("unchanged")
    return versions.withColumn("outcome", outcome)
