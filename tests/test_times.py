"""Tests for timestamp parsing and for arithmetic independent of the session time zone."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col, lit

from pagetide.functions import times
from tests.support import at


def parse_texts(spark, parser, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", parser(col("text"))).collect())


def test_parse_event_time_returns_utc_or_null(spark):
    expected = {
        "2025-03-09T02:30:00Z": at("09 02:30"),
        "2025-03-09T02:30:00": at("09 02:30"),
        "2025-03-09T08:00:00+05:30": at("09 02:30"),
        "2025-03-09T02:00:00-00:30": at("09 02:30"),
        "2025-03-08T23:59:59.25-01:00": at("09 00:59:59.250"),
        "2025-03-07T10:00:00.123456789Z": at("07 10:00:00.123456"),
        **dict.fromkeys(
            ["2025-03-05T25:61:00Z", "2025-02-29T00:00:00Z", "2025-03-07T10:00:60Z"]
        ),
        **dict.fromkeys(["2025-03-07T10:00:00+25:00", "2025-03-07T10:00:00+01:75"]),
        **dict.fromkeys(["2025", "1741341600", "now", "unknown", "", None]),
    }
    assert parse_texts(spark, times.parse_event_time, expected) == expected


def test_parse_request_time_requires_exact_format(spark):
    expected = {
        "2025-03-07": at("07 00:00"),
        "2025-03-09 02:30:00": at("09 02:30"),
        "2025-03-09T02:30:00Z": at("09 02:30"),
        **dict.fromkeys(
            ["2025-03-07 ", "2025-03-07\n", "2025-03-07Z", "2025-3-7", "2025-02-30"]
        ),
        **dict.fromkeys(
            ["2025-03-07 10:00", "2025-03-07 24:00:00", "2025-03-07 10:00:00.5"]
        ),
        **dict.fromkeys(["2025-03-07T10:00:00+01:00", "0000-01-01", "", None]),
    }
    assert parse_texts(spark, times.parse_request_time, expected) == expected


@pytest.mark.parametrize(
    "time", [at("09 02:37:59.999999"), datetime(1969, 12, 31, 23, 37, 59, 5)]
)
def test_timestamp_truncation_ignores_session_time_zone(spark, time):
    time_col = times.time_literal(time)
    hour = time.replace(minute=0, second=0, microsecond=0)
    result_df = spark.range(1).select(
        times.hour_floor(time_col),
        times.minutes_floor(time_col, 5),
        times.hour_number(time_col),
        times.to_timestamp_ntz(lit(time.replace(tzinfo=timezone.utc))),
    )
    epoch_hours = (hour - times.EPOCH) / times.HOUR
    assert tuple(result_df.first()) == (
        hour,
        hour + timedelta(minutes=35),
        epoch_hours,
        time,
    )


def test_time_parameters_are_normalized_to_utc():
    assert times.to_utc("2025-03-07T12:00:00+02:00") == at("07 10:00")
    assert times.hour_as_of("2025-03-07 15:37") == at("07 15:00")
    now = times.to_utc(datetime.now(timezone.utc))
    assert abs(now - times.hour_as_of(None)) < times.HOUR


@pytest.mark.parametrize("text", ["last week", "2025-02-30", "", None])
def test_parse_error_includes_parameter_name(text):
    with pytest.raises(ValueError, match=f"Unreadable start {text!r}"):
        times.to_utc(text, "start")
