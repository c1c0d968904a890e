"""Change data feed for the page table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    isnotnull,
    isnull,
    lag,
    struct,
    when,
)

from pagetide.operators.joins import hot_key_condition, lookup_join
from pagetide.operators.ordered import quantile_chunk_id, with_previous_row
from pagetide.schemas import LONG, TEXT, extend_schema, record
from pagetide.store.log import WriteLog
from pagetide.streaming.in_order import OrderedView
from pagetide.streaming.runner import Batch
from pagetide.tables import PAGE_TABLE

CHANGE = record(seq=LONG, page_id=LONG, outcome=TEXT, old_title=TEXT, new_title=TEXT)
PAGE_KEY = ["page_id"]


class PageChanges(OrderedView):
    """Emits a change record for each insert or title update to a copy of ``page_table``.

    Events are applied in ``seq`` order. A late event older than the stored row is ignored.
    """

    def __init__(
        self, spark: SparkSession, location: str, page_table: DataFrame
    ) -> None:
        super().__init__(spark, location, extend_schema(PAGE_TABLE.schema, seq=LONG))
        self._changes = WriteLog(spark, f"{location}/changes", CHANGE)
        self._pages = self._table(PAGE_TABLE)
        self._pages.load(page_table)

    def read(self) -> DataFrame:
        return self._changes.read()

    def _prepare(self, events: DataFrame) -> DataFrame:
        return events.filter(isnotnull("page_id")).select(
            "seq", "page_id", "page_title"
        )

    def _position(self) -> Column:
        return col("seq")

    def _apply(self, batch: Batch) -> None:
        """Log the changes before upserting the pages, so a retried batch finds the same changes."""
        stored = self._pages.read_matching(batch.rows).select(
            "page_id",
            col("seq").alias("stored_seq"),
            struct("page_title").alias("stored"),
        )
        old_row = coalesce("previous", "stored")
        changes = (
            _with_previous_titles(batch.rows, stored)
            .filter(old_row.isNull() | ~equal_null(old_row["page_title"], "page_title"))
            .select(
                "seq",
                "page_id",
                when(old_row.isNull(), "inserted")
                .otherwise("updated")
                .alias("outcome"),
                old_row["page_title"].alias("old_title"),
                col("page_title").alias("new_title"),
            )
        )
        self._changes.append(changes, batch.label)
        self._pages.upsert(batch.rows, batch.label)


def _with_previous_titles(events: DataFrame, stored: DataFrame) -> DataFrame:
    """Add the page's ``stored`` title and the ``previous`` event's title to each event."""
    is_hot = hot_key_condition(events, PAGE_KEY)
    if is_hot is None:
        return _previous_titles_by_page(events, stored)
    hot_events = _previous_titles_by_chunk(
        events.filter(is_hot).distinct(), stored.filter(is_hot)
    )
    return _previous_titles_by_page(events.filter(~is_hot), stored).unionByName(
        hot_events
    )


def _previous_titles_by_page(events: DataFrame, stored: DataFrame) -> DataFrame:
    """Add previous titles using a per-page window that shares its shuffle with the join.

    A duplicate event sorts right after the original, so it produces no change record.
    """
    previous = lag(struct("page_title")).over(
        Window.partitionBy(*PAGE_KEY).orderBy("seq")
    )
    return _filter_unapplied_events(events.join(stored, PAGE_KEY, "left")).withColumn(
        "previous", previous
    )


def _previous_titles_by_chunk(events: DataFrame, stored: DataFrame) -> DataFrame:
    """Add previous titles for hot keys, spreading their events across tasks to avoid skew."""
    unapplied = _filter_unapplied_events(lookup_join(events, stored, PAGE_KEY, "left"))
    return with_previous_row(
        unapplied, PAGE_KEY, "seq", quantile_chunk_id(events, "seq"), ["page_title"]
    )


def _filter_unapplied_events(events: DataFrame) -> DataFrame:
    return events.filter(isnull("stored_seq") | (col("seq") > col("stored_seq")))
