"""A store's five serving tables and its quarantine log."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, struct, when

from pagetide.operators.joins import lookup_join
from pagetide.schemas import BYTES, INT, LONG, TEXT, record
from pagetide.session import run_concurrently
from pagetide.store.cassandra import CassandraTable, Keyspace
from pagetide.store.keyed import KeyedTable
from pagetide.store.log import WriteLog
from pagetide.tables import SERVING_TABLES, TableSpec

VALIDATED_RECORD = record(
    seq=LONG,
    msg_topic=TEXT,
    msg_partition=INT,
    msg_offset=LONG,
    reason=TEXT,
    msg_value=BYTES,
)


def open_tables(
    spark: SparkSession,
    location: str,
    specs: Iterable[TableSpec],
    keyspace: Keyspace | None,
) -> dict[str, KeyedTable | CassandraTable]:
    """Return tables by name, backed by ``keyspace`` if given or else Parquet under ``location``."""
    if keyspace:
        return {spec.name: CassandraTable(spark, keyspace, spec) for spec in specs}
    return {spec.name: KeyedTable(spark, location, spec) for spec in specs}


class ServingStore:
    """The serving tables, plus a quarantine for records that cannot be written to all of them."""

    def __init__(
        self, spark: SparkSession, location: str, keyspace: Keyspace | None = None
    ) -> None:
        self.spark = spark
        self._keyspace = keyspace
        self.tables = open_tables(spark, location, SERVING_TABLES, keyspace)
        self.quarantine = WriteLog(spark, f"{location}/quarantine", VALIDATED_RECORD)
        self.repairs = WriteLog(
            spark, f"{location}/repairs", record(seq=LONG, reason=TEXT)
        )

    def create(self) -> ServingStore:
        """Create any missing tables."""
        for table in self.tables.values():
            table.create()
        return self

    def require_seq(self, job_name: str) -> None:
        """Reject a job that writes old events unless the tables resolve conflicts by ``seq``."""
        if self._keyspace:
            raise ValueError(
                f"{job_name} could undo newer rows in Cassandra, which keeps no seq"
            )

    def load(self, initial_data: Mapping[str, DataFrame]) -> None:
        """Initialize Parquet tables from existing DataFrames, keyed by table name."""
        load_tasks = [
            partial(self.tables[name].load, df) for name, df in initial_data.items()
        ]
        run_concurrently(self.spark, load_tasks)

    def upserts(
        self, events: DataFrame, label: str | None = None
    ) -> list[Callable[[], object]]:
        """Return one callable per table that upserts ``events``, to be run concurrently."""
        return [partial(table.upsert, events, label) for table in self.tables.values()]

    def read(self, name: str) -> DataFrame:
        """Read a serving table."""
        return self.tables[name].read()

    def quarantined(self) -> DataFrame:
        """Return quarantined records that are still invalid, with their current failure reason."""
        repairs = self.repairs.read().select("seq", struct("reason").alias("repair"))
        reason = when(isnull("repair"), col("reason")).otherwise(col("repair.reason"))
        joined_df = lookup_join(self.quarantine.read(), repairs, ["seq"], "left")
        return (
            joined_df.withColumn("reason", reason)
            .filter(isnotnull("reason"))
            .drop("repair")
        )
