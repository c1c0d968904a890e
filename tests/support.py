"""Helpers for writing small tables and comparing results."""

import json
import uuid
from collections import Counter
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from pagetide.plans.definitions import sql_definition
from pagetide.sources.files import TABLE_SCHEMAS


def at(text):
    """Parse a day and time in March 2025, e.g. ``"07 15:37"`` as 2025-03-07 15:37."""
    return datetime.fromisoformat(f"2025-03-{text}")


def write_file(directory, table_name, rows):
    """Write dict rows to a new Parquet file using the table's schema. Missing fields are null."""
    Path(directory).mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))
    temp_file = Path(directory) / "_unfinished"
    pq.write_table(table, temp_file)
    temp_file.rename(temp_file.with_name(f"{uuid.uuid4().hex}.parquet"))


def write_tables(data_dir, files=1, **tables):
    """Write each table to ``data_dir``, splitting its rows round-robin across ``files`` files."""
    for name, rows in tables.items():
        for index in range(files):
            write_file(Path(data_dir) / f"{name}.parquet", name, rows[index::files])
    return str(data_dir)


def make_df(spark, table_name, rows):
    """Create a DataFrame from dicts or tuples using the table's schema."""
    schema = TABLE_SCHEMAS[table_name]
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def payload(
    page_id=1, domain="a.example", user_id=7, user_text="Ann", bot=False, **fields
):
    """Build a JSON payload from valid defaults and the given overrides."""
    performer = {"user_id": user_id, "user_text": user_text, "user_is_bot": bot}
    event = {"meta": {"domain": domain}, "page_id": page_id, "performer": performer}
    defaults = {"page_title": "Title", "rev_timestamp": "2025-03-07T10:00:00Z"}
    return json.dumps(defaults | event | fields)


def topic_record(seq, value):
    """Build a message log record."""
    return {
        "seq": seq,
        "msg_value": value.encode() if isinstance(value, str) else value,
        "msg_topic": "pages",
        "msg_partition": 0,
        "msg_offset": seq,
        "msg_timestamp": at("07 10:00"),
        "msg_timestamp_type": 0,
    }


def connect_duckdb(data_dir):
    """Return an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
    return connection


def plain(value):
    """Make nested values hashable and round floats to ignore summation order differences."""
    if isinstance(value, float):
        return float(f"{value:.9e}")
    if isinstance(value, dict):
        return plain(tuple(value.values()))
    return tuple(map(plain, value)) if isinstance(value, (list, tuple)) else value


def to_multiset(rows):
    """Return the rows of a DataFrame or iterable as a multiset."""
    return Counter(map(plain, rows.collect() if hasattr(rows, "collect") else rows))


def assert_matches_sql_definition(result_df, plan, data_dir):
    """Assert that ``result_df`` has the same columns and rows as the plan's SQL definition."""
    expected = connect_duckdb(data_dir).sql(sql_definition(plan))
    assert result_df.columns == expected.columns
    assert to_multiset(result_df) == to_multiset(expected.fetchall())


def executed_plan(df):
    """Execute ``df`` and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def rows_scanned(df):
    """Execute ``df`` and count the rows output by its scans. The plan must have no shuffle."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(n).metrics().apply("numOutputRows").value()
        for n in range(scans.size())
    )


def rows_shuffled(build_df):
    """Execute the DataFrame from ``build_df`` and count shuffled rows, including in checkpoints."""
    return _sum_shuffle_metric(build_df, "shuffleRecordsWritten")


def bytes_shuffled(build_df):
    """Like ``rows_shuffled``, but return the uncompressed shuffle size in bytes."""
    return _sum_shuffle_metric(build_df, "dataSize")


def _sum_shuffle_metric(build_df, metric):
    def sum_metric(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_metric(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_metric(node.plan())
        children = node.children()
        child_total = sum(sum_metric(children.apply(n)) for n in range(children.size()))
        if node.nodeName() != "Exchange":
            return child_total
        return child_total + node.metrics().apply(metric).value()

    original = DataFrame.checkpoint
    with mock.patch.object(
        DataFrame, "checkpoint", autospec=True, side_effect=original
    ) as spy:
        result_df = build_df()
    result_df.collect()
    dfs = [*(call.args[0] for call in spy.call_args_list), result_df]
    return sum(sum_metric(df._jdf.queryExecution().executedPlan()) for df in dfs)


def data_files(directory):
    """Return all Parquet files under ``directory``, recursively."""
    return set(Path(directory).rglob("*.parquet"))


def drop_last_commit(checkpoint_dir):
    """Delete the latest commit to simulate a crash between writing and committing a micro-batch."""
    commits_dir = Path(checkpoint_dir) / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for file in [
        commits_dir / str(last_batch_id),
        *commits_dir.glob(f"*{last_batch_id}.crc*"),
    ]:
        file.unlink()
