"""The ingest job: decode each message once and keep the five serving tables up to date."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, when
from pyspark.sql.streaming import StreamingQuery

from pagetide.operators.decode import decode_and_validate
from pagetide.session import run_concurrently
from pagetide.store.serving import VALIDATED_RECORD, ServingStore
from pagetide.streaming.runner import Batch, start_foreach_batch
from pagetide.tables import SERVED_COLUMNS


def start_ingest(
    records: DataFrame,
    store: ServingStore,
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest the ``records`` stream into ``store``, creating its tables if they don't exist.

    Each event is upserted into every table for which it has a complete key. An event rejected by
    any table is also quarantined with the reason and its raw bytes, so no payload can fail the job.
    """
    store.create()
    return start_foreach_batch(
        decode_for_serving(records), partial(_store_batch, store), checkpoint_dir, every
    )


def decode_for_serving(records: DataFrame) -> DataFrame:
    """Decode the columns the store needs, keeping the raw bytes of invalid records only.

    Catalyst can't prune columns across ``foreachBatch``, so the projection is applied beforehand.
    """
    validated = decode_and_validate(records, SERVED_COLUMNS)
    invalid_payload = when(isnotnull("reason"), col("msg_value"))
    pruned = validated.withColumn("msg_value", invalid_payload)
    return pruned.select(*VALIDATED_RECORD.names, *SERVED_COLUMNS)


def _store_batch(store: ServingStore, batch: Batch) -> None:
    invalid_records = batch.rows.filter(isnotnull("reason"))
    quarantine = partial(store.quarantine.append, invalid_records, batch.label)
    run_concurrently(
        batch.rows.sparkSession, [*store.upserts(batch.rows, batch.label), quarantine]
    )
