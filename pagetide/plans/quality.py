"""Plans that run data quality checks on the message log, events and serving tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pagetide.analytics import quality
from pagetide.sources.files import read_table, read_tables


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing offset ranges in the message log, which ingestion skips.

    One row per offset gap within a partition, with the timestamps of the adjacent records.
    """
    return quality.offset_gaps(read_table(spark, data_dir, "topic_records"))


def arrival_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages during which pages were created but no events arrived.

    Reports for the affected hours undercount. One row per outage longer than 30 minutes, with the
    pages it delayed by at least ten minutes.
    """
    return quality.arrival_outages(read_table(spark, data_dir, "page_creations"))


def repeated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each hour's traffic consists of replays and redeliveries.

    A replay has a duplicate ``seq``; a redelivery is a duplicate event with a new ``seq``. One row
    per arrival hour.
    """
    return quality.repeated_deliveries(read_table(spark, data_dir, "page_creations"))


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by comparing payload fields with the declared schema.

    Decoding ignores undeclared fields, so new fields would otherwise go unnoticed. One row per
    schema version and top-level field.
    """
    return quality.payload_fields(read_table(spark, data_dir, "topic_records"))


def page_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find page ids that occur in more than one domain.

    A lookup by id can return only one of the colliding pages. One row per id, with the title that
    the lookup returns.
    """
    return quality.page_id_collisions(
        *read_tables(spark, data_dir, "domain_table", "page_table")
    )


def same_second_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pages missing from user reports due to key collisions on user and timestamp.

    One row per affected user. Most affected users are bots.
    """
    return quality.same_second_losses(read_table(spark, data_dir, "page_creations"))


def late_pages_missed_by_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pages that arrived too late for their hourly report.

    This shows what a refresh would add. One row per creation hour; if an hour has no successful
    run, all of its pages count as missed.
    """
    creations, runs = read_tables(spark, data_dir, "page_creations", "report_runs")
    return quality.pages_missed_by_reports(creations, runs)


def serving_table_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the writes that are present in one serving table but missing from another.

    The five tables are written independently, so a failure can leave them inconsistent. The result
    is empty if the store is consistent.
    """
    return quality.missing_writes(partial(read_table, spark, data_dir))
