"""Recovery drill: verify on a copy of the store that ingestion recovers from a failed write."""

from __future__ import annotations

import math

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from pagetide.schemas import TOPIC_RECORDS
from pagetide.sources.files import stream_folder
from pagetide.store.folders import Folder
from pagetide.store.keyed import KeyedTable
from pagetide.store.log import Write
from pagetide.store.serving import ServingStore
from pagetide.streaming.ingest import start_ingest
from pagetide.tables import PAGE_TABLE

DRILL_BATCHES = 3


class PlannedOutage(RuntimeError):
    """The failure injected by the recovery drill."""


class _FailingPageTable(KeyedTable):
    """Page table that raises ``PlannedOutage`` after ``fail_after`` writes."""

    def __init__(self, spark: SparkSession, root: str, fail_after: int) -> None:
        super().__init__(spark, root, PAGE_TABLE)
        self._good_writes = fail_after

    def upsert(self, df: DataFrame, label: str | None = None) -> Write:
        if self._good_writes == 0:
            raise PlannedOutage(
                f"{self.spec.name} is unreachable for the recovery drill"
            )
        self._good_writes -= 1
        return super().upsert(df, label)


def run_recovery_drill(records: DataFrame, store_location: str, work_dir: str) -> None:
    """Ingest the captured ``records`` in a few batches, injecting a failure and then restarting.

    The failure occurs when a batch has been written to all but one table and later records are
    still unread. The restart runs the regular ingest job, and a second restart must read no rows.
    ``work_dir`` is an unused directory for the input files and the checkpoint.
    """
    spark = records.sparkSession
    input_dir = f"{work_dir}/inbox"
    checkpoint_dir = f"{work_dir}/progress"
    records_per_file = math.ceil(records.count() / DRILL_BATCHES)
    records.write.option("maxRecordsPerFile", records_per_file).parquet(input_dir)
    num_files = len(Folder(spark, input_dir).names("part-"))
    stream = stream_folder(
        spark, input_dir, TOPIC_RECORDS, max(1, num_files // DRILL_BATCHES)
    )

    failing_store = ServingStore(spark, store_location)
    fail_after = 1 if num_files >= DRILL_BATCHES else 0
    failing_store.tables[PAGE_TABLE.name] = _FailingPageTable(
        spark, store_location, fail_after
    )
    try:
        start_ingest(stream, failing_store, checkpoint_dir).awaitTermination()
    except StreamingQueryException as exc:
        if PlannedOutage.__name__ not in str(exc):
            raise

    store = ServingStore(spark, store_location)
    start_ingest(stream, store, checkpoint_dir).awaitTermination()
    idle_query = start_ingest(stream, store, checkpoint_dir)
    idle_query.awaitTermination()
    if any(progress.numInputRows for progress in idle_query.recentProgress):
        raise RuntimeError("The ingest read records again after it had caught up")
