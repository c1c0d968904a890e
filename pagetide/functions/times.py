"""Timestamp arithmetic on UTC wall-clock values (``timestamp_ntz``).

``date_trunc``, ``unix_timestamp`` and datetime literals all apply a time zone conversion, which
shifts hours around daylight saving time (DST) transitions. These helpers avoid that conversion,
so their results do not depend on the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    floor,
    hour,
    lit,
    minute,
    right,
    timestamp_micros,
    to_date,
    unix_date,
    unix_micros,
    when,
)

from pagetide.schemas import TIME

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1)

# Accepted timestamp formats for events and for user-entered requests.
EVENT_TIME_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?\z"
)
REQUEST_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\dZ?)?\z"

TimestampLike = datetime | str


def to_utc(moment: TimestampLike, param_name: str = "time") -> datetime:
    """Convert a job parameter to a naive UTC datetime, assuming UTC if it has no offset."""
    if not isinstance(moment, datetime):
        try:
            moment = datetime.fromisoformat(moment)
        except (TypeError, ValueError):
            raise ValueError(
                f"Unreadable {param_name} {moment!r}: expected an ISO 8601 date or date and time, "
                "such as 2025-03-07 or 2025-03-07T15:37:00Z"
            ) from None
    return (
        moment.astimezone(timezone.utc).replace(tzinfo=None)
        if moment.tzinfo
        else moment
    )


def hour_as_of(as_of: TimestampLike | None) -> datetime:
    """Truncate ``as_of`` to the hour in UTC, using the current time if it is None."""
    timestamp = to_utc(
        datetime.now(timezone.utc) if as_of is None else as_of, "as-of time"
    )
    return EPOCH + hour_number_of(timestamp) * HOUR


def hour_number_of(moment: datetime) -> int:
    """Return whole hours since the Unix epoch for a UTC datetime, matching ``hour_number``."""
    return (moment - EPOCH) // HOUR


def time_literal(moment: TimestampLike) -> Column:
    """Return ``moment`` as a UTC ``timestamp_ntz`` literal."""
    return lit(to_utc(moment).isoformat()).cast(TIME)


def hour_floor(time: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return _day_floor(time) + lit(HOUR) * hour(time)


def minutes_floor(time: Column | str, minutes: int = 1) -> Column:
    """Floor a timestamp to a bucket of ``minutes`` minutes, aligned to midnight."""
    minute_of_day = hour(time) * 60 + minute(time)
    return _day_floor(time) + lit(minutes * MINUTE) * floor(minute_of_day / minutes)


def hour_number(time: Column | str) -> Column:
    """Return whole hours since the Unix epoch, for use in range-based window frames."""
    return unix_date(to_date(time)).cast("long") * 24 + hour(time)


def hour_start(epoch_hour: Column | int) -> Column:
    """Convert an ``hour_number`` value to the timestamp at the start of that hour."""
    return time_literal(EPOCH) + lit(HOUR) * epoch_hour


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds, with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def microseconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in whole microseconds."""
    return (seconds_between(start, end) * 1_000_000).cast("long")


def to_timestamp_ntz(timestamp_ltz: Column | str) -> Column:
    """Convert a time-zone-aware ``timestamp`` to a UTC ``timestamp_ntz``."""
    return time_literal(EPOCH) + lit(MICROSECOND) * unix_micros(timestamp_ltz)


def to_timestamp_ltz(time: str) -> Column:
    """Convert a UTC ``timestamp_ntz`` to a time-zone-aware ``timestamp``."""
    return timestamp_micros(microseconds_between(time_literal(EPOCH), col(time)))


def parse_event_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp and convert it to UTC; return null if invalid."""
    suffix = right(text, lit(6))
    has_offset = suffix.startswith("+") | suffix.startswith("-")
    offset = when(has_offset, suffix.try_cast("interval hour to minute"))
    utc_time = text.try_cast(TIME) - offset.otherwise(lit(timedelta(0)))
    return when(text.rlike(EVENT_TIME_PATTERN), utc_time)


def parse_request_time(text: Column) -> Column:
    """Parse a user-entered UTC date or timestamp; return null if invalid."""
    return when(text.rlike(REQUEST_TIME_PATTERN), text.try_cast(TIME))


def _day_floor(time: Column | str) -> Column:
    return to_date(time).cast(TIME)
