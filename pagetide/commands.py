"""CLI command handlers. The first line of each docstring is used as the command's help text."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from pagetide.functions.times import hour_as_of
from pagetide.operators.decode import decode_creations
from pagetide.reports.jobs import ReportJob
from pagetide.reports.store import ReportStore
from pagetide.schemas import FEED_RECORDS, REPORT_RUNS
from pagetide.sources.files import read_table, stream_folder
from pagetide.sources.kafka import KafkaTopic
from pagetide.sources.landing import LandingFolder
from pagetide.sources.sse import stream_captures
from pagetide.store.cassandra import Keyspace
from pagetide.store.folders import Folder
from pagetide.store.serving import ServingStore
from pagetide.streaming import runner
from pagetide.streaming.archive import EventArchive
from pagetide.streaming.bot_runs import BotRuns
from pagetide.streaming.closed_hours import ClosedHours
from pagetide.streaming.counts import BotWindowCounts, DomainHourlyCounts, TopUsers
from pagetide.streaming.deliveries import DeliveryDeduplicator
from pagetide.streaming.feed import start_publishing
from pagetide.streaming.ingest import start_ingest
from pagetide.system import run_all_stages
from pagetide.upkeep import erasure, expiry, recovery, settling

# Live views whose only input is the event stream.
LIVE_VIEWS = {
    "hourly-counts": DomainHourlyCounts,
    "bot-counts": BotWindowCounts,
    "top-users": TopUsers,
    "bot-runs": BotRuns,
    "closed-hours": ClosedHours,
    "first-deliveries": DeliveryDeduplicator,
}


def publish(spark: SparkSession, given: Namespace) -> None:
    """Publish raw feed messages to the message log."""
    feed_df = _read_feed_stream(spark, given)
    message_log = _open_message_log(given)
    start_publishing(
        feed_df, message_log, given.progress, given.every
    ).awaitTermination()


def ingest(spark: SparkSession, given: Namespace) -> None:
    """Ingest the message log into the five serving tables."""
    records_df = _open_message_log(given).stream(spark)
    store = open_serving_store(spark, given)
    start_ingest(records_df, store, given.progress, given.every).awaitTermination()


def report(spark: SparkSession, given: Namespace) -> None:
    """Write the three reports whose windows end at the latest hour boundary. Run hourly."""
    _build_report_job(spark, given).run_hourly(given.as_of, given.run_id)


def backfill(spark: SparkSession, given: Namespace) -> None:
    """Backfill reports for hours that the run log shows as skipped or failed."""
    _build_report_job(spark, given).backfill(
        spark.read.schema(REPORT_RUNS).parquet(given.runs)
    )


def rebuild(spark: SparkSession, given: Namespace) -> None:
    """Rebuild reports for all completed historical windows."""
    _build_report_job(spark, given).rebuild(hour_as_of(given.as_of))


def all_stages(spark: SparkSession, given: Namespace) -> None:
    """Run the full pipeline once, from the raw feed to reports for all hours."""
    run_all_stages(spark, _read_feed_stream(spark, given), given.store)


def follow(spark: SparkSession, given: Namespace) -> DataFrame:
    """Update a live view from the message log and return it once it has caught up."""
    view = LIVE_VIEWS[given.view](spark, f"{given.store}/views/{given.view}")
    view.follow(decode_creations(_open_message_log(given).stream(spark)), given.every)
    return view.read()


def decode(spark: SparkSession, given: Namespace) -> None:
    """Append decoded events from the message log to page_creations, for use by the plans."""
    events_df = decode_creations(_open_message_log(given).stream(spark))
    table_path = f"{given.data}/page_creations.parquet"
    Folder(spark, table_path).note_seq_of(events_df)
    writer = events_df.writeStream.format("parquet").option("path", table_path)
    runner.start(writer, given.progress, given.every).awaitTermination()


def archive(spark: SparkSession, given: Namespace) -> None:
    """Archive full events from the message log, partitioned by day."""
    records_df = _open_message_log(given).stream(spark)
    EventArchive(spark, given.archive).start(records_df, given.every).awaitTermination()


def replay(spark: SparkSession, given: Namespace) -> None:
    """Replay archived events into the Parquet serving tables."""
    EventArchive(spark, given.archive).replay(
        ServingStore(spark, given.store), given.since
    )


def load(spark: SparkSession, given: Namespace) -> None:
    """Bootstrap a store from Parquet exports of the five serving tables."""
    store = ServingStore(spark, given.store).create()
    store.load({name: read_table(spark, given.data, name) for name in store.tables})


def settle(spark: SparkSession, given: Namespace) -> None:
    """Recompute reports affected by late-arriving events and compact the store."""
    settling.settle(spark, given.store, given.as_of, given.days_only)


def expire(spark: SparkSession, given: Namespace) -> None:
    """Move rows older than the cutoff from the serving tables to cold storage."""
    expiry.expire(spark, given.cut, given.store, given.cold)


def recover(spark: SparkSession, given: Namespace) -> None:
    """Repair quarantined events with string page IDs and write them to the serving tables."""
    recovery.recover_page_ids(ServingStore(spark, given.store))


def erase(spark: SparkSession, given: Namespace) -> None:
    """Erase accounts from a store and list the stale paths that must then be deleted."""
    for path in erasure.erase(
        spark.read.parquet(given.accounts), given.store, given.with_archive
    ):
        print(path)


def superseded(spark: SparkSession, given: Namespace) -> None:
    """List store directories that are no longer read, for cleanup by a retention policy."""
    for folder in settling.superseded_folders(spark, given.store):
        print(folder)


def open_serving_store(spark: SparkSession, given: Namespace) -> ServingStore:
    """Open the serving store specified by the CLI arguments."""
    return ServingStore(spark, given.store, _keyspace(given))


def open_report_store(spark: SparkSession, given: Namespace) -> ReportStore:
    """Open the report store specified by the CLI arguments."""
    return ReportStore(spark, given.store, _keyspace(given))


def _read_feed_stream(spark: SparkSession, given: Namespace) -> DataFrame:
    if given.sse:
        return stream_captures(spark, given.feed)
    return stream_folder(spark, given.feed, FEED_RECORDS)


def _open_message_log(given: Namespace) -> KafkaTopic | LandingFolder:
    return (
        KafkaTopic(given.kafka, given.log) if given.kafka else LandingFolder(given.log)
    )


def _keyspace(given: Namespace) -> Keyspace | None:
    return Keyspace(given.cassandra, given.keyspace) if given.cassandra else None


def _build_report_job(spark: SparkSession, given: Namespace) -> ReportJob:
    return ReportJob(
        open_report_store(spark, given), open_serving_store(spark, given).read
    )
