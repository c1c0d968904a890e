"""Explicit schemas for the event payload and the captured tables. Schema inference is never used."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
BYTES = BinaryType()
DATE = DateType()
TIME = TimestampNTZType()
# The type of ``seq`` for sources whose ordering key needs more than 64 bits.
WIDE_SEQ = DecimalType(38, 0)


def record(**fields: DataType) -> StructType:
    """Return a struct of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend_schema(schema: StructType, **fields: DataType) -> StructType:
    """Return ``schema`` with ``fields`` appended."""
    return StructType([*schema, *record(**fields)])


def prune_schema(schema: StructType, paths: Collection[str]) -> StructType:
    """Return ``schema`` pruned to the given dotted ``paths``, such as ``meta.domain``."""
    selected_fields = {}
    for field in schema:
        prefix = f"{field.name}."
        nested_paths = [
            path.removeprefix(prefix) for path in paths if path.startswith(prefix)
        ]
        if field.name in paths:
            selected_fields[field.name] = field.dataType
        elif nested_paths:
            selected_fields[field.name] = prune_schema(field.dataType, nested_paths)
    return record(**selected_fields)


# The wire format of a "page created" event: its JSON field names and their types.
REVISION_SLOT = record(
    rev_slot_content_model=TEXT,
    rev_slot_sha1=TEXT,
    rev_slot_size=INT,
    rev_slot_origin_rev_id=LONG,
)
EVENT = record(
    **{"$schema": TEXT},
    meta=record(
        uri=TEXT,
        request_id=TEXT,
        id=TEXT,
        dt=TEXT,
        domain=TEXT,
        stream=TEXT,
        topic=TEXT,
        partition=INT,
        offset=LONG,
    ),
    database=TEXT,
    page_id=LONG,
    page_title=TEXT,
    page_namespace=INT,
    rev_id=LONG,
    rev_timestamp=TEXT,
    rev_sha1=TEXT,
    rev_minor_edit=BOOLEAN,
    rev_len=INT,
    rev_content_model=TEXT,
    rev_content_format=TEXT,
    performer=record(
        user_text=TEXT,
        user_groups=ArrayType(TEXT),
        user_is_bot=BOOLEAN,
        user_id=LONG,
        user_registration_dt=TEXT,
        user_edit_count=INT,
    ),
    page_is_redirect=BOOLEAN,
    comment=TEXT,
    parsedcomment=TEXT,
    rev_slots=record(main=REVISION_SLOT),
)

FEED_RECORDS = record(seq=LONG, received_at=TIME, event=TEXT, data=TEXT)

TOPIC_RECORDS = record(
    seq=LONG,
    msg_key=BYTES,
    msg_value=BYTES,
    msg_topic=TEXT,
    msg_partition=INT,
    msg_offset=LONG,
    msg_timestamp=TIME,
    msg_timestamp_type=INT,
)

PAGE_CREATIONS = record(
    seq=LONG,
    arrived_at=TIME,
    domain=TEXT,
    user_id=LONG,
    user_text=TEXT,
    user_is_bot=BOOLEAN,
    page_id=LONG,
    page_title=TEXT,
    rev_timestamp=TIME,
    schema_uri=TEXT,
    meta=record(
        uri=TEXT,
        request_id=TEXT,
        id=TEXT,
        dt=TEXT,
        stream=TEXT,
        topic=TEXT,
        partition=INT,
        offset=LONG,
    ),
    database=TEXT,
    page_namespace=INT,
    rev_id=LONG,
    rev_sha1=TEXT,
    rev_minor_edit=BOOLEAN,
    rev_len=INT,
    rev_content_model=TEXT,
    rev_content_format=TEXT,
    performer=record(
        user_groups=ArrayType(TEXT), user_registration_dt=TEXT, user_edit_count=INT
    ),
    page_is_redirect=BOOLEAN,
    comment=TEXT,
    parsedcomment=TEXT,
    rev_slots=record(main=REVISION_SLOT),
)

LATE_WRITES = record(
    seq=LONG,
    arrived_at=TIME,
    domain=TEXT,
    user_id=LONG,
    user_text=TEXT,
    user_is_bot=BOOLEAN,
    page_id=LONG,
    page_title=TEXT,
    rev_timestamp=TIME,
)

READ_REQUESTS = record(
    request_id=LONG,
    requested_at=TIME,
    endpoint=TEXT,
    user_id=LONG,
    page_id=LONG,
    domain=TEXT,
    start_time=TEXT,
    end_time=TEXT,
)

REPORT_RUNS = record(run_id=LONG, started_at=TIME, exit_code=INT)
