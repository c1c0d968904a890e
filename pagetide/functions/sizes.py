"""In-memory row size estimates, used to decide whether a DataFrame can be broadcast."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

# 8 bytes for the field's slot in the row, plus 8 bytes of hash table overhead.
FIELD_BYTES = 16
VARIABLE_LENGTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)


def estimate_row_bytes(schema: StructType) -> Column:
    """Estimate each row's size in bytes, counting variable-length values at their full length."""
    variable_cols = (
        F.col(field.name)
        for field in schema
        if isinstance(field.dataType, VARIABLE_LENGTH_TYPES)
    )
    byte_lengths = (
        coalesce(octet_length(col.cast("string")), lit(0)) for col in variable_cols
    )
    return sum(byte_lengths, lit(FIELD_BYTES * len(schema)).cast("long"))
