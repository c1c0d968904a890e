"""Hourly domain counts that are published once and never revised."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, unix_micros

from pagetide.functions.times import (
    HOUR,
    hour_as_of,
    hour_floor,
    to_timestamp_ltz,
    time_literal,
)
from pagetide.operators.latest import filled
from pagetide.operators.periods import before, between
from pagetide.schemas import LONG, TEXT, TIME, extend_schema, record
from pagetide.session import run_concurrently
from pagetide.store.log import WriteLog
from pagetide.streaming.in_order import OrderedView
from pagetide.streaming.runner import Batch
from pagetide.tables import MergeRule, TableSpec

ON_TIME = TableSpec(
    "on_time",
    record(rev_timestamp=TIME, domain=TEXT, page_id=LONG),
    key=("rev_timestamp", "domain", "page_id"),
    rule=MergeRule.HIGHEST_SEQ,
    by_day=True,
)
PUBLISHED = TableSpec(
    "published",
    record(start_hour=TIME, closed_at=TIME, domain=TEXT, created_pages=LONG),
    key=("start_hour", "domain"),
    by_day=True,
)
ARRIVAL = extend_schema(ON_TIME.schema, seq=LONG, arrived_at=TIME)


class ClosedHours(OrderedView):
    """Finalizes each hour after a ``grace`` period and routes late events to a separate log.

    Lateness is based on each row's own ``arrived_at``, so it is independent of batch boundaries.
    With a watermark, it would depend on the preceding batches.
    """

    def __init__(
        self, spark: SparkSession, location: str, grace: timedelta = HOUR
    ) -> None:
        super().__init__(spark, location, ARRIVAL)
        self._grace = grace
        self._on_time = self._table(ON_TIME)
        self._published = self._table(PUBLISHED)
        self._late = WriteLog(spark, f"{location}/late", ARRIVAL)

    def read(self) -> DataFrame:
        return self._published.read().select(*PUBLISHED.schema.names)

    def late_rows(self) -> DataFrame:
        """Return the events that arrived after their hour had closed."""
        return self._late.read()

    def _prepare(self, events: DataFrame) -> DataFrame:
        return events.filter(filled(*ON_TIME.key)).select(*ARRIVAL.names)

    def _position(self) -> Column:
        return unix_micros(to_timestamp_ltz("arrived_at"))

    def _apply(self, batch: Batch) -> None:
        last_published = (
            self._published.read_last_day().agg(F.max("start_hour")).first()[0]
        )
        open_from = last_published + HOUR if last_published else datetime.min
        latest_arrival = batch.rows.agg(F.max("arrived_at")).first()[0]

        start_hour = hour_floor("rev_timestamp")
        closed_at = start_hour + lit(HOUR + self._grace)
        is_on_time = (col("arrived_at") < closed_at) & (
            start_hour >= time_literal(open_from)
        )
        write_late = partial(
            self._late.append, batch.rows.filter(~is_on_time), batch.label
        )
        write_on_time = partial(
            self._on_time.upsert, batch.rows.filter(is_on_time), batch.label
        )
        run_concurrently(self.spark, [write_late, write_on_time])

        closed_until = before(hour_as_of(latest_arrival - self._grace))
        counts = (
            between(self._on_time.read(), "rev_timestamp", open_from, closed_until)
            .groupBy(
                start_hour.alias("start_hour"), closed_at.alias("closed_at"), "domain"
            )
            .agg(count("*").alias("created_pages"))
        )
        self._published.upsert(counts, batch.label)
