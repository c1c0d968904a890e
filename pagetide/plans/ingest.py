"""Plans that publish, decode, validate, ingest and archive messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, length, when

from pagetide.operators.decode import decode, decode_and_validate
from pagetide.operators.stacking import union_with_labels
from pagetide.schemas import TEXT, extend_schema
from pagetide.session import new_folder
from pagetide.sources.files import read_table, stream_table
from pagetide.sources.landing import LandingFolder
from pagetide.store.log import WriteLog
from pagetide.store.serving import VALIDATED_RECORD, ServingStore
from pagetide.streaming.archive import EventArchive
from pagetide.streaming.drill import run_recovery_drill
from pagetide.streaming.feed import start_publishing
from pagetide.streaming.ingest import start_ingest
from pagetide.tables import SERVED_COLUMNS


def feed_publish(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish the raw feed's messages to a landing folder and read them back.

    Pings, errors and empty records are filtered out. Payloads are not parsed at this stage, so
    malformed ones reach the quarantine intact. One row per published message.
    """
    location = location or new_folder(spark, "feed")
    landing = LandingFolder(f"{location}/messages")
    feed = stream_table(spark, data_dir, "feed_records")
    start_publishing(feed, landing, f"{location}/progress").awaitTermination()
    return landing.read(spark).select(
        "seq",
        col("msg_value").cast("string").alias("message"),
        length("msg_value").alias("size_bytes"),
    )


def decode_page_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message in the log into a flattened event with all fields.

    One row per record. Missing or mistyped fields are null, and a payload that is not a JSON object
    decodes to all nulls, so malformed input cannot fail a job.
    """
    return decode(read_table(spark, data_dir, "topic_records"))


def ingest_quarantine(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write valid and invalid log records separately in one pass, and return the invalid ones.

    A record is invalid if any serving table cannot accept it. It is stored with its raw bytes and
    the first failure reason so that it can be inspected and replayed.
    """
    location = location or new_folder(spark, "checked")
    log = WriteLog(
        spark, location, extend_schema(VALIDATED_RECORD, status=TEXT), ["status"]
    )
    validated = decode_and_validate(read_table(spark, data_dir, "topic_records"))
    status = when(isnull("reason"), "passed").otherwise("failed")
    write = log.append(validated.withColumn("status", status))
    failed = log.read([write]).filter(col("status") == "failed")
    return failed.select("seq", "msg_partition", "msg_offset", "reason")


def stream_ingest(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Ingest the message log into the five serving tables and return all their rows.

    An event is upserted into every table for which it has a complete key, keeping the highest
    ``seq`` per key. Columns missing from a row's source table are null.
    """
    location = location or new_folder(spark, "ingest")
    store = ServingStore(spark, location)
    records = stream_table(spark, data_dir, "topic_records")
    start_ingest(records, store, f"{location}/progress").awaitTermination()
    return _read_serving_rows(store)


def stream_ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the recovery drill on a copy of the serving tables and count the changed rows.

    Ingestion is stopped partway through writing a batch and then restarted. The result must match
    an uninterrupted run. One row per table.
    """
    location = new_folder(spark, "drill")
    store = ServingStore(spark, location).create()
    store.load({name: read_table(spark, data_dir, name) for name in store.tables})
    run_recovery_drill(
        read_table(spark, data_dir, "topic_records"), location, f"{location}/drill"
    )

    is_inserted = col("outcome") == "inserted"
    counts = {
        name: table.read_with_origin().agg(
            count_if(~is_inserted).alias("rows_before"),
            count_if(is_inserted).alias("rows_inserted"),
            count_if(col("outcome") == "updated").alias("rows_changed"),
            count("*").alias("rows_after"),
        )
        for name, table in store.tables.items()
    }
    return union_with_labels(counts, "table_name")


def archive_events_by_day(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Archive the log's full events, partitioned by day, and summarise the archive.

    The serving tables keep only seven fields; the archive keeps every field for replay and later
    analysis. One row per creation date and domain.
    """
    archive = EventArchive(spark, location or new_folder(spark, "archive"))
    archive.start(stream_table(spark, data_dir, "topic_records")).awaitTermination()
    return archive.summary()


def archive_replay(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Archive the log, rebuild the serving tables from the archive alone, and return their rows.

    This is the recovery path once the log has expired. The result matches direct ingestion.
    """
    location = location or new_folder(spark, "replay")
    archive = EventArchive(spark, f"{location}/archive")
    store = ServingStore(spark, location)
    archive.start(stream_table(spark, data_dir, "topic_records")).awaitTermination()
    archive.replay(store)
    return _read_serving_rows(store)


def _read_serving_rows(store: ServingStore) -> DataFrame:
    df = union_with_labels(
        {name: store.read(name) for name in store.tables}, "table_name"
    )
    return df.select("table_name", *SERVED_COLUMNS)
