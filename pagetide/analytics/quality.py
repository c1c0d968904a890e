"""Data quality checks for ingestion loss, key collisions, duplicates and drift."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    lit,
    min_by,
    sequence,
    size,
    sort_array,
    to_date,
)
from pyspark.sql.types import MapType

from pagetide.functions.times import HOUR, MINUTE, hour_floor, hour_number
from pagetide.operators.decode import with_parsed_event
from pagetide.operators.joins import lookup_join, salted_join
from pagetide.operators.latest import current_pages, filled
from pagetide.operators.ordered import (
    quantile_chunk_id,
    aggregate_into_spans,
    with_previous_row,
)
from pagetide.operators.stacking import union_with_labels
from pagetide.reports.schedule import reported_hours
from pagetide.schemas import EVENT, TEXT


def offset_gaps(records: DataFrame) -> DataFrame:
    """Return the missing offset ranges between consecutive records in each log partition."""
    partition_cols = ["msg_topic", "msg_partition"]
    position_cols = ["msg_offset", "msg_timestamp"]
    chunk_id = quantile_chunk_id(records, "msg_offset")
    record_pairs = with_previous_row(
        records.select(*partition_cols, *position_cols),
        partition_cols,
        "msg_offset",
        chunk_id,
        position_cols,
    )
    previous_offset = F.col("previous.msg_offset")
    offset = F.col("msg_offset")
    return record_pairs.filter(offset - previous_offset > 1).select(
        *partition_cols,
        (previous_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - previous_offset - 1).alias("missing_records"),
        F.col("previous.msg_timestamp").alias("before_at"),
        F.col("msg_timestamp").alias("after_at"),
    )


def arrival_outages(
    creations: DataFrame,
    max_gap: timedelta = 30 * MINUTE,
    min_delay: timedelta = 10 * MINUTE,
) -> DataFrame:
    """Detect outages: gaps between arrivals that exceed ``max_gap`` and have delayed pages.

    A page is delayed if it was created during the gap, at least ``min_delay`` before its end, and
    first arrived at or after its end. ``delayed_pages`` counts these pages. A gap without delayed
    pages is treated as inactivity, not an outage.
    """
    spans = aggregate_into_spans(creations, [], "arrived_at", max_gap)
    span_pairs = with_previous_row(
        spans, [], "first_at", to_date("first_at"), ["last_at"]
    )
    gap_start = F.col("previous.last_at")
    gap_end = F.col("first_at")
    gap_hours = span_pairs.filter(gap_end > gap_start + lit(max_gap)).select(
        gap_start.alias("last_arrival"),
        gap_end.alias("next_arrival"),
        explode(sequence(hour_number(gap_start), hour_number(gap_end))).alias("hour"),
    )
    created_at = F.col("rev_timestamp")
    key_cols = ["domain", "page_id", "rev_timestamp"]
    events = creations.filter(filled(*key_cols)).select(
        *key_cols, "arrived_at", hour_number(created_at).alias("hour")
    )
    return (
        lookup_join(events, gap_hours, ["hour"])
        .filter(created_at > F.col("last_arrival"))
        .filter(created_at <= F.col("next_arrival") - lit(min_delay))
        .groupBy("last_arrival", "next_arrival", *key_cols)
        .agg(F.min("arrived_at").alias("first_arrival"))
        .filter(F.col("first_arrival") >= F.col("next_arrival"))
        .groupBy("last_arrival", "next_arrival")
        .agg(count_distinct("domain", "page_id").alias("delayed_pages"))
    )


def repeated_deliveries(creations: DataFrame) -> DataFrame:
    """Count replays, redeliveries, deliveries without an id and first deliveries per arrival hour.

    A replay repeats a ``seq``; a redelivery repeats a ``meta.id`` with a new ``seq``.
    """
    events = creations.select(
        "seq", "meta.id", hour_floor("arrived_at").alias("arrival_hour")
    )
    hourly_counts = (
        events.groupBy("arrival_hour", "seq")
        .agg(count("*").alias("copies"), bool_and(isnull("id")).alias("lacks_id"))
        .groupBy("arrival_hour")
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("deliveries"),
            count_if("lacks_id").alias("without_id"),
        )
    )
    first_deliveries = (
        events.filter(filled("id"))
        .groupBy("id")
        .agg(min_by("arrival_hour", "seq").alias("arrival_hour"))
        .groupBy("arrival_hour")
        .count()
    )
    first_delivery_count = coalesce("count", lit(0))
    return hourly_counts.join(first_deliveries, "arrival_hour", "left").select(
        "arrival_hour",
        "row_count",
        (F.col("row_count") - F.col("deliveries")).alias("replayed_rows"),
        (F.col("deliveries") - F.col("without_id") - first_delivery_count).alias(
            "redeliveries"
        ),
        "without_id",
        first_delivery_count.alias("first_deliveries"),
    )


def payload_fields(records: DataFrame) -> DataFrame:
    """Profile top-level payload fields per schema version, flagging those declared in ``EVENT``."""
    fields = with_parsed_event(records, MapType(TEXT, TEXT)).select(
        "seq",
        F.col("event")["$schema"].alias("schema_uri"),
        explode("event").alias("field_name", "value"),
    )
    return fields.groupBy("schema_uri", "field_name").agg(
        F.col("field_name").isin(EVENT.names).alias("declared"),
        count("*").alias("record_count"),
        count_if(isnull("value")).alias("null_count"),
        F.min("seq").alias("first_seq"),
    )


def page_id_collisions(domain_table: DataFrame, page_table: DataFrame) -> DataFrame:
    """Return page ids used in multiple domains, with the title ``page_table`` serves for each."""
    return (
        domain_table.groupBy("page_id")
        .agg(sort_array(collect_set("domain")).alias("domains"))
        .select("page_id", size("domains").alias("domain_count"), "domains")
        .filter(F.col("domain_count") > 1)
        .join(
            page_table.withColumnRenamed("page_title", "served_title"),
            "page_id",
            "left",
        )
    )


def same_second_losses(creations: DataFrame) -> DataFrame:
    """Count each user's pages lost to ``user_time_table`` key collisions on name and timestamp."""
    key_cols = ["user_id", "user_text", "rev_timestamp"]
    return (
        current_pages(creations, *key_cols)
        .filter(filled(*key_cols))
        .groupBy(*key_cols)
        .count()
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("created_pages"),
            count("*").alias("kept_pages"),
            F.sum(F.col("count") - 1).alias("lost_pages"),
            F.max("count").alias("largest_burst"),
        )
        .filter(F.col("lost_pages") > 0)
    )


def pages_missed_by_reports(creations: DataFrame, runs: DataFrame) -> DataFrame:
    """Count each hour's pages, and those missed because they arrived late or no report ran."""
    first_arrivals = (
        creations.filter(filled("rev_timestamp", "page_id"))
        .groupBy("rev_timestamp", "page_id")
        .agg(F.min("arrived_at").alias("arrived_at"))
        .withColumn("start_hour", hour_floor("rev_timestamp"))
    )
    reports = reported_hours(runs).select(
        (F.col("end_hour") - lit(HOUR)).alias("start_hour"),
        F.col("started_at").alias("reported_at"),
    )
    is_missed = isnull("reported_at") | (F.col("arrived_at") > F.col("reported_at"))
    return (
        lookup_join(first_arrivals, reports, ["start_hour"], "left")
        .groupBy("start_hour")
        .agg(
            count("*").alias("created_pages"),
            F.max("reported_at").alias("reported_at"),
            count_if(is_missed).alias("missed_pages"),
        )
    )


def missing_writes(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """List pages present in one serving table but missing from another that should contain them."""

    def read_page_keys(table: str, owner_col: str) -> DataFrame:
        return (
            read_table(table)
            .filter(filled(owner_col, "page_id"))
            .select(owner_col, "page_id")
        )

    def find_missing_keys(
        source_table: str, target_table: str, owner_col: str
    ) -> DataFrame:
        source_keys = read_page_keys(source_table, owner_col).distinct()
        unmatched = source_keys.join(
            read_table(target_table), [owner_col, "page_id"], "anti"
        )
        return unmatched.withColumn("found_in", lit(source_table))

    # Each table is keyed by its owner column and page_id, so no deduplication is needed.
    owner_cols = {"domain_table": "domain", "user_table": "user_id"}
    page_keys = union_with_labels(
        {table: read_page_keys(table, col) for table, col in owner_cols.items()},
        "found_in",
    )
    missing_by_table = {
        "domain_table": find_missing_keys("page_time_table", "domain_table", "domain"),
        "user_table": find_missing_keys("user_time_table", "user_table", "user_id"),
        "page_table": salted_join(
            page_keys, read_table("page_table"), ["page_id"], "anti"
        ),
    }
    return union_with_labels(missing_by_table, "missing_from").select(
        "found_in", "missing_from", "domain", "user_id", "page_id"
    )
