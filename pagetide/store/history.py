"""History of full decoded events, persisted in the store to support corrections."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from pagetide.operators.periods import DAY_COLUMN
from pagetide.schemas import DATE, PAGE_CREATIONS, extend_schema
from pagetide.store.log import Snapshots


class EventHistory:
    """``page_creations`` rows, including duplicates, partitioned by arrival ``day``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        schema = extend_schema(PAGE_CREATIONS, **{DAY_COLUMN: DATE})
        self._days = Snapshots(
            spark, f"{location}/page_creations", schema, [DAY_COLUMN]
        )

    def put(self, events: DataFrame) -> None:
        """Write ``events``, overwriting the partitions for their arrival days."""
        self._days.append(events.withColumn(DAY_COLUMN, to_date("arrived_at")))

    def read(self) -> DataFrame:
        """Return all events."""
        return self._read(list(self._days.current().values()))

    def edit(
        self, affected_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``transform`` to the partitions containing ``affected_df`` (rows from ``read``)."""
        partition_dirs = self._days.current()
        if days := self._days.parts_holding(affected_df):
            self.put(transform(self._read([partition_dirs[day] for day in days])))

    def superseded(self) -> list[str]:
        """List obsolete directories that are no longer read."""
        return self._days.superseded()

    def _read(self, partition_dirs: list[str]) -> DataFrame:
        return self._days.read_folders(partition_dirs).drop("write")
