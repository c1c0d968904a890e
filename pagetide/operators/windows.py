"""Sliding windows ``[start_hour, end_hour)`` with a duration of ``hours`` and a one-hour slide.

Functions that take ``ends`` process only the windows whose ``end_hour`` is one of those epoch
hours, and read only the hours those windows cover. ``None`` selects all windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, window

from pagetide.functions.times import hour_floor, hour_number
from pagetide.operators.periods import (
    Hours,
    HourTable,
    shift_hours_back,
    filter_by_hours,
)

WINDOW_COLUMNS = ("start_hour", "end_hour")
# Maximum number of hours to inline in a scan filter. Larger sets are joined as a table.
MAX_LISTED_HOURS = 1_000

WindowEnds = Hours | None


def explode_sliding_windows(df: DataFrame, time_col: str, hours: int) -> DataFrame:
    """Emit each row once per window that contains its ``time_col``, adding the window bounds."""
    return (
        df.withColumn("_window", window(time_col, f"{hours} hours", "1 hour"))
        .withColumns(
            {"start_hour": col("_window.start"), "end_hour": col("_window.end")}
        )
        .drop("_window")
    )


def affected_windows(df: DataFrame, time_col: str, hours: int) -> DataFrame:
    """Return the bounds of each window that contains at least one row of ``df``."""
    return (
        explode_sliding_windows(df.select(time_col), time_col, hours)
        .select(*WINDOW_COLUMNS)
        .distinct()
    )


def get_window_ends(windows: DataFrame) -> Hours:
    """Return the end of each window as an epoch hour. ``windows`` must be distinct."""
    ends = windows.select(hour_number("end_hour"))
    rows = ends.take(MAX_LISTED_HOURS + 1)
    return (
        [end for (end,) in rows]
        if len(rows) <= MAX_LISTED_HOURS
        else HourTable.of(ends)
    )


def filter_by_windows(
    df: DataFrame, time_col: str, hours: int, ends: WindowEnds
) -> DataFrame:
    """Keep rows that fall in a window selected by ``ends``."""
    if ends is None:
        return df
    return filter_by_hours(df, time_col, shift_hours_back(ends, range(1, hours + 1)))


def window_totals(
    df: DataFrame,
    time_col: str,
    key: str,
    hours: int,
    ends: WindowEnds = None,
    **measures: Column,
) -> DataFrame:
    """Sum each of ``measures`` per window and ``key``. Null keys form their own group.

    For overlapping windows, rows are pre-aggregated by hour so that only hourly sums are exploded.
    """
    measure_cols = (expr.alias(name) for name, expr in measures.items())
    df = filter_by_windows(df, time_col, hours, ends).select(
        time_col, key, *measure_cols
    )
    sums = [F.sum(name).alias(name) for name in measures]
    if hours > 1 and (ends is None or len(ends) > 1):
        df = df.groupBy(hour_floor(time_col).alias(time_col), key).agg(*sums)
    df = explode_sliding_windows(df, time_col, hours)
    if hours > 1 and ends is not None:
        df = filter_by_hours(df, "end_hour", ends)
    return df.groupBy(*WINDOW_COLUMNS, key).agg(*sums)
