"""Build a ``seq`` ordering key for sources without their own sequence numbers."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import lit, unix_millis

from pagetide.schemas import WIDE_SEQ

# Digits remaining in WIDE_SEQ after the 14-digit epoch-millisecond prefix.
SEQ_SUFFIX_DIGITS = 24


def build_sequence_key(
    timestamp: Column, partition_id: Column, offset: Column, offset_digits: int
) -> Column:
    """Return a numeric key that sorts by ``timestamp`` (in ms), ``partition_id`` and ``offset``.

    ``partition_id`` identifies a source partition or file. No component is truncated: the offset
    uses ``offset_digits`` digits, and the partition ID uses the rest of ``SEQ_SUFFIX_DIGITS``.
    """

    def shift_digits(value: Column, digits: int) -> Column:
        return value.cast(WIDE_SEQ) * lit(Decimal(10**digits))

    suffix = shift_digits(partition_id, offset_digits) + offset
    return (shift_digits(unix_millis(timestamp), SEQ_SUFFIX_DIGITS) + suffix).cast(
        WIDE_SEQ
    )
