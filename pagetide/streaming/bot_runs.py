"""Sessionization of bot page creations into uninterrupted runs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, desc, lit, row_number, when

from pagetide.functions.times import MINUTE
from pagetide.operators.ordered import aggregate_into_spans, with_run_number
from pagetide.schemas import LONG, TEXT, TIME, record
from pagetide.streaming.runner import Batch, LiveView
from pagetide.streaming.sightings import deduplicate_stream
from pagetide.tables import TableSpec

BOT_KEY = ["user_id", "domain"]

# A run that is merged into an earlier one is soft-deleted by setting created_pages to 0.
RUNS = TableSpec(
    "runs",
    record(user_id=LONG, domain=TEXT, first_at=TIME, last_at=TIME, created_pages=LONG),
    key=(*BOT_KEY, "first_at"),
    looked_up_by=len(BOT_KEY),
)


class BotRuns(LiveView):
    """Runs per bot and domain, split at pauses over ``gap``. A late event may merge two runs.

    A session window would need a watermark, which drops late events, and would sort all events of
    the busiest bot in one task. Instead, each batch is pre-aggregated into short spans, which are
    then merged with the stored runs.
    """

    def __init__(
        self, spark: SparkSession, location: str, gap: timedelta = 5 * MINUTE
    ) -> None:
        super().__init__(spark, location)
        self._gap = gap
        self._runs = self._table(RUNS)

    def read(self) -> DataFrame:
        valid_runs = self._runs.read().filter(col("created_pages") > 0)
        return valid_runs.withColumnsRenamed(
            {"first_at": "run_start", "last_at": "run_end"}
        )

    def _prepare(self, events: DataFrame) -> DataFrame:
        return deduplicate_stream(
            events.filter("user_is_bot"), *BOT_KEY, "page_id", "rev_timestamp"
        )

    def _apply(self, batch: Batch) -> None:
        page_count = count("*").alias("created_pages")
        incoming = aggregate_into_spans(
            batch.rows, BOT_KEY, "rev_timestamp", self._gap, page_count
        )
        stored = (
            self._runs.read_matching(batch.rows)
            .filter(col("created_pages") > 0)
            .drop("seq")
        )
        spans = incoming.withColumn("stored", lit(False)).unionByName(
            stored.withColumn("stored", lit(True))
        )

        window = Window.partitionBy(*BOT_KEY, "run_number")
        is_first = row_number().over(window.orderBy("first_at", desc("stored"))) == 1
        merged = with_run_number(spans, BOT_KEY, self._gap).withColumns(
            {
                "last_at": F.max("last_at").over(window),
                "created_pages": when(
                    is_first, F.sum("created_pages").over(window)
                ).otherwise(0),
                "changed": ~bool_and("stored").over(window),
            }
        )
        updates = merged.filter(
            col("changed") & (col("stored") | (col("created_pages") > 0))
        )
        self._runs.upsert(updates, batch.label)
