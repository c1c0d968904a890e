"""Deduplication of an at-least-once event stream into exactly-once output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, isnull, min_by, struct, when

from pagetide.schemas import BOOLEAN, LONG, TEXT, TIME, extend_schema, record
from pagetide.store.log import WriteLog
from pagetide.streaming.in_order import OrderedView
from pagetide.streaming.runner import Batch
from pagetide.streaming.sightings import is_first_seen_in_batch, with_batch_start

DELIVERY = record(
    seq=LONG,
    event_id=TEXT,
    domain=TEXT,
    page_id=LONG,
    page_title=TEXT,
    rev_timestamp=TIME,
)


class DeliveryDeduplicator(OrderedView):
    """Emits the row with the lowest ``seq`` per ``meta.id``, however late its duplicates arrive.

    Events without an ID are deduplicated by ``seq``. Once an ID has been emitted, a late row is
    dropped as a duplicate even if it has a lower ``seq``.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location, extend_schema(DELIVERY, is_new=BOOLEAN))
        self._passed = WriteLog(spark, f"{location}/passed", DELIVERY)

    def read(self) -> DataFrame:
        return self._passed.read()

    def _prepare(self, events: DataFrame) -> DataFrame:
        deliveries = events.withColumn("event_id", col("meta.id")).select(
            *DELIVERY.names
        )
        return _deduplicate_deliveries(
            with_batch_start(deliveries), DELIVERY.names, is_first_seen_in_batch()
        )

    def _position(self) -> Column:
        return col("seq")

    def _backlog(self, collected: DataFrame) -> DataFrame:
        columns = collected.drop("is_new").columns
        return _deduplicate_deliveries(collected, columns, bool_or("is_new")).filter(
            "is_new"
        )

    def _apply(self, batch: Batch) -> None:
        self._passed.append(batch.rows, batch.label)


def _deduplicate_deliveries(
    deliveries: DataFrame, columns: list[str], is_new: Column
) -> DataFrame:
    fallback_key = when(isnull("event_id"), col("seq")).alias("stand_in")
    return (
        deliveries.groupBy("event_id", fallback_key)
        .agg(min_by(struct(*columns), "seq").alias("first"), is_new.alias("is_new"))
        .select("first.*", "is_new")
    )
