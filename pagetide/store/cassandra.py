"""Cassandra-backed keyed tables for services that need millisecond point lookups.

Requires the ``spark-cassandra-connector`` package on the classpath.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_seconds
from pyspark.sql.types import ArrayType, DataType, StructType

from pagetide.functions.times import HOUR, to_timestamp_ltz, to_timestamp_ntz
from pagetide.operators.latest import filled, latest_per_key
from pagetide.operators.periods import Hours, HourTable, filter_by_hours
from pagetide.schemas import BOOLEAN, INT, LONG, TEXT, TIME
from pagetide.tables import MergeRule, TableSpec

CONNECTOR = "org.apache.spark.sql.cassandra"
CQL_TYPES = {
    TEXT: "text",
    INT: "int",
    LONG: "bigint",
    BOOLEAN: "boolean",
    TIME: "timestamp",
}


@dataclass(frozen=True)
class Keyspace:
    """A Cassandra keyspace. ``options`` configure the connector, e.g. security and rate limits."""

    hosts: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)


class CassandraTable:
    """A Cassandra table that is read and written like a ``KeyedTable``.

    Conflicts are resolved by highest ``seq`` within a batch and by last-write-wins across batches.
    Cassandra stores timestamps with millisecond precision.
    """

    def __init__(
        self, spark: SparkSession, keyspace: Keyspace, spec: TableSpec
    ) -> None:
        self.spec = spec
        self._spark = spark
        self._times = [column.name for column in spec.schema if column.dataType == TIME]
        self._options = {
            "spark.cassandra.connection.host": keyspace.hosts,
            "keyspace": keyspace.name,
            "table": spec.name,
            **keyspace.options,
        }

    def create(self) -> CassandraTable:
        """Fail fast if the table is missing. ``create_table_statements`` generates its DDL."""
        self.read()
        return self

    def upsert(self, df: DataFrame, label: str | None = None) -> None:
        """Upsert ``df``, skipping rows with a null in any key column.

        Replaying a batch is idempotent, so ``label`` is unused.
        """
        key_cols = self.spec.key
        value_cols = self.spec.values
        if self.spec.rule is MergeRule.HIGHEST_SEQ:
            df = latest_per_key(df, key_cols, value_cols)
        df = df.filter(filled(*key_cols)).to(self.spec.schema)
        ltz_df = df.withColumns({name: to_timestamp_ltz(name) for name in self._times})
        ltz_df.write.save(format=CONNECTOR, mode="append", **self._options)

    def read(self) -> DataFrame:
        """Read the table, widening IDs that are stored as ``int``."""
        return self._as_declared(self._load())

    def read_at(self, hours: Hours) -> DataFrame:
        """Read the rows for ``hours``. The first key column must be an hour-aligned timestamp.

        The predicate uses the unconverted column, so the connector fetches only those partitions.
        """
        time_col = self.spec.key[0]
        if isinstance(hours, HourTable):
            return filter_by_hours(self.read(), time_col, hours)
        hour_starts = [
            timestamp_seconds(lit(hour * HOUR.seconds)) for hour in sorted(hours)
        ]
        return self._as_declared(self._load().filter(col(time_col).isin(hour_starts)))

    def _load(self) -> DataFrame:
        return self._spark.read.load(format=CONNECTOR, **self._options)

    def _as_declared(self, ltz_df: DataFrame) -> DataFrame:
        ntz_df = ltz_df.withColumns(
            {name: to_timestamp_ntz(name) for name in self._times}
        )
        return ntz_df.to(self.spec.schema)


def create_table_statements(keyspace: str, specs: Iterable[TableSpec]) -> list[str]:
    """Return CQL statements that create any missing tables in an existing keyspace.

    The first key column is the partition key and the rest are clustering columns.
    """
    statements = []

    def to_cql_type(data_type: DataType, udt_name: str) -> str:
        if isinstance(data_type, ArrayType):
            return f"frozen<list<{to_cql_type(data_type.elementType, udt_name)}>>"
        if isinstance(data_type, StructType):
            fields = format_columns(data_type, udt_name)
            statements.append(
                f"CREATE TYPE IF NOT EXISTS {keyspace}.{udt_name} ({fields})"
            )
            return f"frozen<{udt_name}>"
        return CQL_TYPES[data_type]

    def format_columns(schema: StructType, parent_name: str) -> str:
        return ", ".join(
            f"{column.name} {to_cql_type(column.dataType, f'{parent_name}_{column.name}')}"
            for column in schema
        )

    for spec in specs:
        definition = f"{format_columns(spec.schema, spec.name)}, PRIMARY KEY ({', '.join(spec.key)})"
        statements.append(
            f"CREATE TABLE IF NOT EXISTS {keyspace}.{spec.name} ({definition})"
        )
    return statements
