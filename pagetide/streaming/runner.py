"""Shared helpers for starting and resuming streaming jobs.

With a trigger interval ``every`` (such as ``"1 minute"``), a job runs indefinitely. Without one,
it processes the available data and stops. Either way, the next run resumes from its checkpoint.
"""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pagetide.session import temporary_settings
from pagetide.store.keyed import KeyedTable
from pagetide.tables import TableSpec

logger = logging.getLogger(__name__)

# State grows with the number of events, so keep it on disk unless the session overrides this.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Spark disables adaptive query execution (AQE) for stateful streams. Batch handlers are
# stateless and need AQE to avoid writing many small files for a small batch.
BATCH_SETTINGS = {"spark.sql.adaptive.enabled": "true"}
BATCHES_PER_COMPACTION = 24


class Batch(NamedTuple):
    """A cached micro-batch and its row count.

    ``label`` is an idempotency key: it is stable across retries and unique across all batches and
    jobs, so writes that use it are applied exactly once.
    """

    rows: DataFrame
    size: int
    label: str


def start(
    writer: DataStreamWriter, progress: str, every: str | None = None
) -> StreamingQuery:
    """Start ``writer`` with ``progress`` as its checkpoint location."""
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    return writer.option("checkpointLocation", progress).trigger(**trigger).start()


def start_foreach_batch(
    stream: DataFrame,
    handler: Callable[[Batch], None],
    progress: str,
    every: str | None = None,
) -> StreamingQuery:
    """Pass the new and updated rows of each non-empty micro-batch to ``handler``."""

    def process_batch(df: DataFrame, batch_id: int) -> None:
        query_id = df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        df.persist()
        try:
            batch = Batch(df, df.count(), f"{query_id}-{batch_id}")
            logger.info("Batch %s has %d rows", batch.label, batch.size)
            if batch.size:
                with temporary_settings(df.sparkSession, BATCH_SETTINGS):
                    handler(batch)
        finally:
            df.unpersist()

    spark = stream.sparkSession
    defaults = {
        key: value
        for key, value in STATE_SETTINGS.items()
        if not spark.conf.get(key, None)
    }
    # A query copies the session config at startup, so it is safe to restore it afterwards.
    with temporary_settings(spark, defaults):
        writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
        return start(writer, progress, every)


class LiveView(ABC):
    """A streaming materialized view. Its tables and checkpoint are stored under ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location
        self._tables: list[KeyedTable] = []

    def start(self, events: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start updating the view from the ``events`` stream."""
        return start_foreach_batch(
            self._prepare(events), self._step, f"{self.location}/progress", every
        )

    def follow(self, events: DataFrame, every: str | None = None) -> None:
        """Process ``events``, blocking until caught up, or indefinitely if ``every`` is set."""
        self.start(events, every).awaitTermination()

    def catch_up(self, events: DataFrame) -> DataFrame:
        """Process the ``events`` that have arrived since the last run and return the result."""
        self.follow(events)
        return self.read()

    def superseded(self) -> list[str]:
        """List the folders that the view no longer reads, for a retention policy to remove."""
        return [folder for table in self._tables for folder in table.superseded()]

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the stored result."""

    @abstractmethod
    def _prepare(self, events: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""

    @abstractmethod
    def _apply(self, batch: Batch) -> None:
        """Write one batch. Must be idempotent, since a partially written batch may be retried."""

    def _table(self, spec: TableSpec) -> KeyedTable:
        self._tables.append(KeyedTable(self.spark, self.location, spec).create())
        return self._tables[-1]

    def _step(self, batch: Batch) -> None:
        self._apply(batch)
        for table in self._tables:
            table.compact(min_writes=BATCHES_PER_COMPACTION)
