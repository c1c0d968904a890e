"""Time filters with partition pruning by day and predicate pushdown by hour."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, to_date, unix_date

from pagetide.functions.sizes import FIELD_BYTES
from pagetide.functions.times import MICROSECOND, hour_number, hour_start, time_literal
from pagetide.operators.joins import lookup_join
from pagetide.session import checkpoint_with_metrics

DAY_COLUMN = "day"
HOUR_COLUMN = "epoch_hour"
# Columns that a day-partitioned table derives from its timestamp. The day is the partition column.
# The hour exists because Spark's Parquet reader can skip on integers but not on ``timestamp_ntz``.
# Catalyst can't infer bounds on these columns, so the filters add them when the columns exist.
PERIOD_COLUMNS = {DAY_COLUMN: to_date, HOUR_COLUMN: hour_number}


@dataclass(frozen=True)
class HourTable:
    """Distinct epoch hours, stored in the column ``number``, when too many for an IN filter."""

    numbers: DataFrame
    count: int
    first: int
    last: int

    @classmethod
    def of(cls, hours_df: DataFrame) -> HourTable:
        """Deduplicate and checkpoint a single-column DataFrame of epoch hours."""
        hours_df, metrics = checkpoint_with_metrics(
            hours_df.toDF("number").distinct(),
            first=F.min("number"),
            last=F.max("number"),
        )
        return cls(hours_df, metrics["count"], metrics["first"], metrics["last"])

    def __len__(self) -> int:
        return self.count


Hours = Collection[int] | HourTable


def shift_hours_back(hours: Hours, offsets: Collection[int]) -> Hours:
    """Subtract each of ``offsets`` from each of ``hours`` and return the distinct results."""
    if not isinstance(hours, HourTable):
        return {hour - offset for hour in hours for offset in offsets}
    shifted = array(*(col("number") - offset for offset in offsets))
    return HourTable.of(hours.numbers.select(explode(shifted)))


def between(df: DataFrame, time_col: str, start: datetime, end: datetime) -> DataFrame:
    """Keep rows whose ``time_col`` is between ``start`` and ``end``, inclusive."""
    return _filter_time_range(df, time_col, time_literal(start), time_literal(end))


def before(timestamp: datetime) -> datetime:
    """Return ``timestamp`` minus one microsecond, to make a ``between`` range half-open."""
    return timestamp - MICROSECOND


def filter_by_hours(df: DataFrame, time_col: str, hours: Hours) -> DataFrame:
    """Keep rows whose ``time_col`` falls in ``hours``, which must be distinct epoch hours."""
    if not hours:
        return df.filter(lit(False))
    is_table = isinstance(hours, HourTable)
    first, last = (hours.first, hours.last) if is_table else (min(hours), max(hours))
    df = _filter_time_range(
        df, time_col, hour_start(first), hour_start(last + 1) - lit(MICROSECOND)
    )
    if len(hours) == last - first + 1:
        return df
    if is_table:
        keyed_df = df.withColumn("_hour", hour_number(time_col))
        hours_df = hours.numbers.toDF("_hour")
        lookup_bytes = len(hours) * FIELD_BYTES
        return lookup_join(keyed_df, hours_df, ["_hour"], "semi", lookup_bytes).drop(
            "_hour"
        )
    if DAY_COLUMN in df.columns:
        df = df.filter(
            unix_date(DAY_COLUMN).isin(sorted({hour // 24 for hour in hours}))
        )
    return df.filter(hour_number(time_col).isin(sorted(hours)))


def _filter_time_range(
    df: DataFrame, time_col: str, start: Column, end: Column
) -> DataFrame:
    predicate = col(time_col).between(start, end)
    for name, to_period in PERIOD_COLUMNS.items():
        if name in df.columns:
            predicate &= col(name).between(to_period(start), to_period(end))
    return df.filter(predicate)
