"""Live view of domains and their page counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from pagetide.operators.latest import filled
from pagetide.operators.stacking import union_with_labels
from pagetide.schemas import LONG, TEXT, record
from pagetide.streaming.runner import Batch, LiveView
from pagetide.streaming.sightings import is_first_seen_in_batch, with_batch_start
from pagetide.tables import MergeRule, TableSpec

PAGE_KEY = ("domain", "page_id")

DIRECTORY = TableSpec(
    "directory",
    record(domain=TEXT, page_count=LONG, stored_pages=LONG),
    key=("domain",),
    rule=MergeRule.SUM,
)


class DomainDirectory(LiveView):
    """Distinct page count per domain, across ``stored_pages`` and subsequent events.

    ``stored_pages`` is the domain table read as a stream. It is loaded once into the same state as
    the events, so later batches don't need to scan it. A page may arrive from either source first.
    """

    def __init__(
        self, spark: SparkSession, location: str, stored_pages: DataFrame
    ) -> None:
        super().__init__(spark, location)
        self._stored_pages = stored_pages
        self._directory = self._table(DIRECTORY)

    def read(self) -> DataFrame:
        stored_count = col("stored_pages")
        return self._directory.read().select(
            "domain",
            "page_count",
            (col("page_count") - stored_count).alias("new_pages"),
            (stored_count == 0).alias("is_new"),
        )

    def _prepare(self, events: DataFrame) -> DataFrame:
        inputs = {
            "table": self._stored_pages.select(*PAGE_KEY),
            "events": events.select(*PAGE_KEY),
        }
        return (
            with_batch_start(
                union_with_labels(inputs, "side").filter(filled(*PAGE_KEY))
            )
            .groupBy(*PAGE_KEY)
            .agg(
                is_first_seen_in_batch().alias("newly_seen"),
                is_first_seen_in_batch(among=col("side") == "table").alias(
                    "newly_stored"
                ),
            )
            .drop("page_id")
        )

    def _apply(self, batch: Batch) -> None:
        increments = batch.rows.groupBy("domain").agg(
            count_if("newly_seen").alias("page_count"),
            count_if("newly_stored").alias("stored_pages"),
        )
        self._directory.upsert(increments, batch.label)
