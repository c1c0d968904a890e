"""Decode raw messages into typed events and validate them."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_extract,
    when,
)
from pyspark.sql.types import MapType, StructType

from pagetide.functions.payloads import parse_json_object
from pagetide.functions.times import parse_event_time
from pagetide.schemas import EVENT, LONG, PAGE_CREATIONS, TEXT, prune_schema, record


def _iter_leaf_paths(schema: StructType) -> Iterator[str]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from (
                f"{field.name}.{subpath}"
                for subpath in _iter_leaf_paths(field.dataType)
            )
        else:
            yield field.name


def _column_name(path: str) -> str:
    if path == "$schema":
        return "schema_uri"
    if path.startswith("meta.") and path != "meta.domain":
        return path.replace(".", "_")
    return path.rpartition(".")[2]


# Maps each flattened event column to its field path in the payload.
EVENT_COLUMNS = {_column_name(path): path for path in _iter_leaf_paths(EVENT)}


def with_parsed_event(
    records: DataFrame, schema: StructType | MapType = EVENT
) -> DataFrame:
    """Add ``event``: ``msg_value`` parsed with ``schema``, or null if it is not a JSON object.

    The expression is wrapped in a generator because Catalyst inlines a plain expression into every
    filter it pushes down, which would parse each payload several times.
    """
    return records.withColumn(
        "event", explode(array(parse_json_object(col("msg_value"), schema)))
    )


def decode(
    records: DataFrame, columns: Sequence[str] = tuple(EVENT_COLUMNS)
) -> DataFrame:
    """Return ``seq`` and the requested event columns for every batch or streaming record.

    The parser skips fields that are not requested.
    """
    return _with_event_columns(records, columns).select("seq", *columns)


def decode_creations(records: DataFrame) -> DataFrame:
    """Decode each JSON object in the log into a ``page_creations`` row for downstream analytics."""
    events = with_parsed_event(records).filter(isnotnull("event"))
    nested = events.select("seq", col("msg_timestamp").alias("arrived_at"), "event.*")
    flat_cols = flat_columns(
        [name for name in PAGE_CREATIONS.names if name in EVENT_COLUMNS]
    )
    return nested.withColumns(flat_cols).to(PAGE_CREATIONS)


def decode_and_validate(
    records: DataFrame, columns: Sequence[str] = (), quoted_page_ids: bool = False
) -> DataFrame:
    """Add the requested event columns and ``reason``, the first failed validation check.

    ``reason`` is null if the record is valid for every serving table. Anonymous creators are
    valid. With ``quoted_page_ids``, a string of up to 18 digits is cast to a numeric page id.
    """
    checks = {
        "empty": coalesce(length("msg_value"), lit(0)) == 0,
        "malformed": isnull("event"),
        "no_page_id": isnull("page_id"),
        "no_domain": isnull("domain"),
        "no_timestamp": isnull("rev_timestamp"),
        "no_user_text": isnotnull("user_id") & isnull("user_text"),
    }
    checked_cols = ["page_id", "domain", "rev_timestamp", "user_id", "user_text"]
    first_failure = coalesce(
        *(when(failed, reason) for reason, failed in checks.items())
    )
    decoded = _with_event_columns(records, [*columns, *checked_cols])
    if quoted_page_ids:
        raw_id = parse_json_object(col("msg_value"), record(page_id=TEXT))["page_id"]
        parsed_id = regexp_extract(raw_id, r"\A([0-9]{1,18})\z", 1).try_cast(LONG)
        decoded = decoded.withColumn("page_id", coalesce("page_id", parsed_id))
    return decoded.withColumn("reason", first_failure).drop("event")


def flat_columns(columns: Sequence[str], prefix: str = "") -> dict[str, Column]:
    """Return expressions that extract ``columns`` from the nested event under ``prefix``."""
    exprs = {name: col(prefix + EVENT_COLUMNS[name]) for name in columns}
    if "rev_timestamp" in exprs:
        exprs["rev_timestamp"] = parse_event_time(exprs["rev_timestamp"])
    return exprs


def _with_event_columns(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    schema = prune_schema(EVENT, [EVENT_COLUMNS[name] for name in columns])
    return with_parsed_event(records, schema).withColumns(
        flat_columns(columns, "event.")
    )
