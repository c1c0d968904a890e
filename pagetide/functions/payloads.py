"""Strict parsing of JSON payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    size,
    transform,
    try_parse_json,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StructType

from pagetide.schemas import BOOLEAN, TEXT, record

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_object(payload: Column, schema: StructType | MapType) -> Column:
    """Parse UTF-8 bytes or text as ``schema``; return null unless it is one complete JSON object.

    A field with a type mismatch becomes null without affecting the other fields.

    ``from_json`` stops at the first closing brace and would accept ``{...} junk``. The payload is
    therefore wrapped in a single-element array, which must close immediately after it.

    Two cases need a second, strict validation. If the parser flags a corrupt record, it may have
    skipped a syntax error as if it were a type mismatch. If the payload has a closing bracket
    after a closing brace, it may have closed the wrapper array itself; wrapping it in an object
    instead exposes that as a syntax error.
    """
    text = payload.cast("string")
    wrapped_json = concat(lit('{"payload":'), text, lit("}"))
    is_strict_json = (
        try_parse_json(text).isNotNull() & try_parse_json(wrapped_json).isNotNull()
    )
    envelope = from_json(
        concat(lit('{"objects":['), text, lit('],"closed":true}')),
        record(objects=ArrayType(schema), closed=BOOLEAN, complaint=TEXT),
        {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "complaint"},
    )

    def extract_single_object(parsed: Column) -> Column:
        is_valid = (
            parsed["complaint"].isNull() & ~text.rlike(r"\}\s*\]")
        ) | is_strict_json
        is_single_object = parsed["closed"] & (size(parsed["objects"]) == 1)
        return when(is_single_object & is_valid, get(parsed["objects"], 0))

    # Transform a single-element array so the envelope is parsed once, not once per reference.
    return transform(array(envelope), extract_single_object)[0]
