"""Recover quarantined events whose page id was sent as a string."""

from __future__ import annotations

from pyspark.sql.functions import col, isnotnull

from pagetide.operators.decode import decode_and_validate
from pagetide.session import checkpoint_with_metrics, run_concurrently
from pagetide.store.serving import ServingStore
from pagetide.tables import SERVED_COLUMNS


def recover_page_ids(store: ServingStore) -> int:
    """Reprocess events whose page id is a string of up to 18 digits, and return their count.

    Each event keeps its ``seq``, so it overwrites its original version but never a newer event. It
    is released from quarantine unless it fails another validation check. Repairs are logged last,
    so an interrupted run is safe to retry.
    """
    store.require_seq("A recovery")
    missing_page_id = store.quarantined().filter(col("reason") == "no_page_id")
    validated = decode_and_validate(
        missing_page_id, SERVED_COLUMNS, quoted_page_ids=True
    )
    repaired, metrics = checkpoint_with_metrics(
        validated.filter(isnotnull("page_id")).select("seq", "reason", *SERVED_COLUMNS)
    )
    if metrics["count"]:
        run_concurrently(store.spark, store.upserts(repaired))
        store.repairs.append(repaired.select("seq", "reason").distinct())
    return metrics["count"]
