"""Publishes the raw event feed to the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from pagetide.sources.kafka import KafkaTopic
from pagetide.sources.landing import LandingFolder
from pagetide.streaming import runner


def extract_feed_messages(feed: DataFrame) -> DataFrame:
    """Drop pings, errors and empty records, and return the rest as unparsed UTF-8 messages."""
    return feed.filter((col("event") == "message") & (col("data") != "")).select(
        "seq",
        col("data").cast("binary").alias("msg_value"),
        col("received_at").alias("msg_timestamp"),
    )


def start_publishing(
    feed: DataFrame,
    sink: KafkaTopic | LandingFolder,
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Publish messages from the ``feed`` stream to ``sink``."""
    return runner.start(sink.writer(extract_feed_messages(feed)), checkpoint_dir, every)
