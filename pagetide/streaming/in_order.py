"""Live views whose result depends on event order.

Sources split a backlog into batches by file or partition, not by row order. These views therefore
first stage all available rows, in batches of any size. They then range-partition the staged rows
by their own sort key and apply the ranges sequentially. Every step is idempotent.
"""

from __future__ import annotations

import time
from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pagetide.operators.ordered import quantile_chunk_id
from pagetide.schemas import INT, extend_schema
from pagetide.store.folders import Folder
from pagetide.store.log import Write, WriteLog
from pagetide.streaming.runner import Batch, LiveView, start_foreach_batch

# Approximate maximum number of rows per range, to limit reprocessing after a restart.
RANGE_ROWS = 250_000_000


class OrderedView(LiveView):
    """A live view whose batches are applied in ``_position`` order.

    ``collected`` is the output schema of ``_prepare``. A row is late if it arrives after rows with
    a higher position have been applied. Each subclass defines how it handles late rows.
    """

    def __init__(
        self, spark: SparkSession, location: str, collected: StructType
    ) -> None:
        super().__init__(spark, location)
        self._inbox = WriteLog(spark, f"{location}/inbox", collected)
        self._queue = WriteLog(
            spark, f"{location}/queue", extend_schema(collected, range=INT), ["range"]
        )
        self._applied = Folder(spark, f"{location}/applied")

    def start(self, events: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start staging the ``events`` stream. Only ``follow`` applies the staged rows."""

        def stage_batch(batch: Batch) -> None:
            self._inbox.append(batch.rows, batch.label)

        return start_foreach_batch(
            self._prepare(events), stage_batch, f"{self.location}/progress", every
        )

    def follow(self, events: DataFrame, every: str | None = None) -> None:
        self._work_off(self._queue.latest())
        while True:
            self.start(events).awaitTermination()
            self._work_off(self._enqueue())
            if every is None:
                return
            interval = self.spark.range(1).select(expr(f"INTERVAL {every}")).first()[0]
            time.sleep(interval.total_seconds())

    def superseded(self) -> list[str]:
        entry = self._queue.latest() or Write(0, "through-0")
        cutoffs = [
            (self._inbox, _last_covered_write(entry)),
            (self._queue, entry.number),
        ]
        return super().superseded() + [
            log.path(write.folder)
            for log, cutoff in cutoffs
            for write in log.attempts()
            if write.number < cutoff
        ]

    @abstractmethod
    def _position(self) -> Column:
        """Return the numeric sort key for the staged rows."""

    def _backlog(self, collected: DataFrame) -> DataFrame:
        """Return the newly staged rows that should be applied."""
        return collected

    def _enqueue(self) -> Write | None:
        """Split the newly staged rows into ranges and append them to the queue."""
        entry = self._queue.latest()
        pending_writes = self._inbox.writes(
            after=_last_covered_write(entry) if entry else 0
        )
        if not pending_writes:
            return None
        collected = self._inbox.read(pending_writes).withColumn(
            "position", self._position()
        )
        num_splits = collected.count() // RANGE_ROWS
        range_id = (
            quantile_chunk_id(collected, "position", num_splits)
            if num_splits
            else lit(0)
        )
        backlog = self._backlog(collected).withColumn("range", range_id)
        return self._queue.append(backlog, f"through-{pending_writes[-1].number}")

    def _work_off(self, entry: Write | None) -> None:
        if entry is None:
            return
        partitions = self._queue.folder.names("range=", entry.folder)
        for range_id in sorted(
            int(partition.removeprefix("range=")) for partition in partitions
        ):
            folder = f"{entry.folder}/range={range_id}"
            if not self._applied.exists(folder):
                df = self._queue.read_folders([folder]).drop("range", "write")
                self._step(
                    Batch(df, df.count(), f"range-{entry.number}{range_id:010d}")
                )
                self._applied.create(folder)


def _last_covered_write(entry: Write) -> int:
    """Return the number of the last inbox write included in a queue entry."""
    return int(entry.label.removeprefix("through-"))
