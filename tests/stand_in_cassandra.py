"""A fake Cassandra connector for testing without a cluster. Its "host" is a local directory.

Like the real connector, it uses timezone-aware timestamps, treats appends as upserts and rejects
null keys. It also records the filters that Spark offers for pushdown.
"""

import json
import pickle
import time
from pathlib import Path

from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)


def make_table(host, keyspace, spec):
    """Create an empty table with 32-bit IDs."""
    table_dir = Path(host) / keyspace / spec.name
    table_dir.mkdir(parents=True)
    columns = spec.schema.simpleString().replace("_ntz", "").replace("bigint", "int")
    (table_dir / "table.json").write_text(
        json.dumps({"columns": columns, "key": spec.key})
    )


class FakeCassandra(DataSource):
    @classmethod
    def name(cls):
        return "org.apache.spark.sql.cassandra"

    def schema(self):
        return _FakeTable(self.options).definition["columns"]

    def reader(self, schema):
        return _FakeTable(self.options)

    def writer(self, schema, overwrite):
        assert not overwrite
        assert "timestamp_ntz" not in schema.simpleString()
        return _FakeTable(self.options)


class _FakeTable(DataSourceReader, DataSourceWriter):
    def __init__(self, options):
        host = options["spark.cassandra.connection.host"]
        self.folder = Path(host) / options["keyspace"] / options["table"]
        self.definition = json.loads((self.folder / "table.json").read_text())

    def pushFilters(self, filters):
        (self.folder / "filters.txt").write_text("\n".join(map(repr, filters)))
        return filters

    def write(self, rows):
        rows_by_key = {
            tuple(row[name] for name in self.definition["key"]): row for row in rows
        }
        assert not any(None in key for key in rows_by_key)
        (self.folder / f"{time.time_ns()}.rows").write_bytes(pickle.dumps(rows_by_key))
        return WriterCommitMessage()

    def read(self, partition):
        rows_by_key = {}
        for file in sorted(self.folder.glob("*.rows")):
            rows_by_key |= pickle.loads(file.read_bytes())
        yield from rows_by_key.values()
