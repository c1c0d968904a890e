"""Streaming versions of the three reports.

Events are deduplicated against keyed state and counts are updated incrementally, so the cost of a
batch depends only on its size. Late events are never dropped, which means that the state (a few
dozen bytes per page creation) is never evicted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pagetide.operators.joins import prefilter_by_keys
from pagetide.operators.periods import shift_hours_back, filter_by_hours
from pagetide.operators.ranking import top_creators
from pagetide.operators.windows import (
    WINDOW_COLUMNS,
    get_window_ends,
    affected_windows,
    window_totals,
)
from pagetide.reports.store import (
    DOMAIN_BOT_STATS,
    DOMAIN_STATS,
    REPORT_HOURS,
    USER_STATS,
)
from pagetide.schemas import INT, LONG, TEXT, TIME, record
from pagetide.session import checkpoint_with_metrics
from pagetide.streaming.runner import Batch, LiveView
from pagetide.streaming.sightings import deduplicate_stream
from pagetide.tables import MergeRule, TableSpec

CREATION_KEY = ("domain", "page_id", "rev_timestamp")

DOMAIN_COUNTS = TableSpec(
    "domain_counts",
    record(start_hour=TIME, end_hour=TIME, domain=TEXT, created_pages=LONG),
    key=(*WINDOW_COLUMNS, "domain"),
    rule=MergeRule.SUM,
    by_day=True,
)
USER_HOURS = TableSpec(
    "user_hours",
    record(start_hour=TIME, user_id=LONG, created_pages=LONG),
    key=("start_hour", "user_id"),
    rule=MergeRule.SUM,
    by_day=True,
)
# A ranking never shrinks, so upserting by rank fully replaces it.
TOP_USERS = TableSpec(
    "top_users",
    record(start_hour=TIME, end_hour=TIME, place=INT, user_id=LONG, created_pages=LONG),
    key=(*WINDOW_COLUMNS, "place"),
    by_day=True,
)


class DomainHourlyCounts(LiveView):
    """Distinct page creations per domain and clock hour."""

    hours = REPORT_HOURS[DOMAIN_STATS]

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        self._counts = self._table(DOMAIN_COUNTS)

    def read(self) -> DataFrame:
        return self._counts.read().select(*DOMAIN_COUNTS.schema.names)

    def _prepare(self, events: DataFrame) -> DataFrame:
        return deduplicate_stream(events, *CREATION_KEY)

    def _apply(self, batch: Batch) -> None:
        self._counts.upsert(
            _count_per_window(batch.rows, "domain", self.hours), batch.label
        )


class BotWindowCounts(DomainHourlyCounts):
    """Distinct page creations by bots per domain and sliding six-hour window."""

    hours = REPORT_HOURS[DOMAIN_BOT_STATS]

    def _prepare(self, events: DataFrame) -> DataFrame:
        return super()._prepare(events.filter("user_is_bot"))


class TopUsers(LiveView):
    """Top 20 creators per sliding six-hour window. Pages created in the same second all count."""

    hours = REPORT_HOURS[USER_STATS]

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        self._user_hours = self._table(USER_HOURS)
        self._lists = self._table(TOP_USERS)

    def read(self) -> DataFrame:
        return self._lists.read().select(*TOP_USERS.schema.names)

    def _prepare(self, events: DataFrame) -> DataFrame:
        return deduplicate_stream(events, "user_id", *CREATION_KEY)

    def _apply(self, batch: Batch) -> None:
        """Update the hourly counts and re-rank the affected windows.

        Counts only increase, so the only candidates are users already ranked or in this batch.
        """
        self._user_hours.upsert(
            _count_per_window(batch.rows, "user_id", 1), batch.label
        )
        hourly = self._user_hours.read().withColumnRenamed("start_hour", "hour")

        ends = get_window_ends(
            affected_windows(batch.rows, "rev_timestamp", self.hours)
        )
        ranked = filter_by_hours(
            self._lists.read(), "start_hour", shift_hours_back(ends, [self.hours])
        )
        candidates, metrics = checkpoint_with_metrics(
            batch.rows.select("user_id").union(ranked.select("user_id")).distinct()
        )
        hourly = prefilter_by_keys(hourly, candidates, ["user_id"], metrics["count"])

        page_count = col("created_pages")
        counts = window_totals(
            hourly, "hour", "user_id", self.hours, ends, created_pages=page_count
        )
        self._lists.upsert(top_creators(counts, *WINDOW_COLUMNS), batch.label)


def _count_per_window(creations: DataFrame, key: str, hours: int) -> DataFrame:
    return window_totals(creations, "rev_timestamp", key, hours, created_pages=lit(1))
