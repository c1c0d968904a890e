"""End-to-end pipeline, from the raw feed to the stored reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagetide.reports.jobs import ReportJob
from pagetide.reports.store import ReportStore
from pagetide.sources.landing import LandingFolder
from pagetide.store.serving import ServingStore
from pagetide.streaming.feed import start_publishing
from pagetide.streaming.ingest import start_ingest


def run_all_stages(spark: SparkSession, feed: DataFrame, location: str) -> ReportStore:
    """Publish the ``feed`` stream, ingest it and build all hourly reports under ``location``.

    Each stage resumes from a checkpoint or overwrites its output, so a failed run is safe to retry.
    """
    messages = LandingFolder(f"{location}/messages")
    serving = ServingStore(spark, location)
    reports = ReportStore(spark, location)

    start_publishing(feed, messages, f"{location}/progress/publish").awaitTermination()
    start_ingest(
        messages.stream(spark), serving, f"{location}/progress/ingest"
    ).awaitTermination()
    ReportJob(reports, serving.read).rebuild()
    return reports
