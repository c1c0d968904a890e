"""Lookup staleness: which items were visible at request time and which ingestion lag had delayed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    concat,
    desc,
    inline,
    least,
    lit,
    struct,
    unix_micros,
    when,
)

from pagetide.functions.times import to_timestamp_ltz
from pagetide.operators.joins import hot_key_condition, lookup_join
from pagetide.operators.latest import filled
from pagetide.operators.ordered import quantile_chunk_id, with_running_aggregates
from pagetide.operators.stacking import union_with_labels
from pagetide.reads.bulk import ARTICLE_COUNT, DOMAINS, PAGE_BY_ID, PAGES_BY_USER
from pagetide.schemas import LONG, TEXT
from pagetide.session import checkpoint, checkpoint_with_metrics

# Maps each endpoint to its parameter, if any, and the column whose distinct values are its items.
LOOKUPS = {
    DOMAINS: (None, "domain"),
    ARTICLE_COUNT: ("domain", "page_id"),
    PAGES_BY_USER: ("user_id", "page_id"),
    PAGE_BY_ID: ("page_id", "page_id"),
}
# Sentinel lookup key for a request with a null parameter. It never matches a write.
EMPTY_LOOKUP_KEY = ""
# An item is "known" once it is either pending or seen.
STATES = ("seen", "known")


def lookup_staleness(requests: DataFrame, creations: DataFrame) -> DataFrame:
    """Return each lookup's ``seen_items``, ``pending_items`` and, for page lookups, ``seen_title``.

    An item is seen once a write for it has arrived, and pending if it is created but not yet seen.
    Results are running totals over one timeline of items and requests per lookup key (the
    ``question`` column), so the cost scales with requests plus writes rather than their product.
    """
    endpoint_keys = (
        when(col("endpoint") == name, _lookup_key(name)) for name in LOOKUPS
    )
    lookup_key = coalesce(*endpoint_keys, lit(EMPTY_LOOKUP_KEY))
    lookup_requests = requests.filter(col("endpoint").isin(*LOOKUPS)).select(
        "request_id",
        "endpoint",
        lookup_key.alias("question"),
        _to_epoch_micros("requested_at").alias("tick"),
    )
    requested_keys, metrics = checkpoint_with_metrics(
        lookup_requests.groupBy("question").agg(F.max("tick").alias("last_asked"))
    )

    def filter_relevant_writes(df: DataFrame, time_column: str) -> DataFrame:
        joined = lookup_join(
            df, requested_keys, ["question"], "inner", metrics["bytes"]
        )
        return joined.filter(col(time_column) <= col("last_asked"))

    writes = creations.filter(filled("page_id"))
    arrived_at = _to_epoch_micros("arrived_at")
    created_at = _to_epoch_micros("rev_timestamp")
    item_columns = inline(array_compact(array(*map(_lookup_item_for_write, LOOKUPS))))
    state_times = arrived_at.alias("seen"), least(arrived_at, created_at).alias("known")
    items = (
        filter_relevant_writes(
            writes.select(item_columns, *state_times), time_column="known"
        )
        .groupBy("question", "item_domain", "item_page")
        .agg(*(F.min(state).alias(state) for state in STATES))
    )
    version = struct("seq", "page_title").alias("version")
    titles = writes.select(
        _lookup_key(PAGE_BY_ID).alias("question"), arrived_at.alias("tick"), version
    )
    versions = (
        filter_relevant_writes(titles, time_column="tick")
        .groupBy("question", "tick")
        .agg(F.max("version").alias("version"))
    )
    counts = _count_new_items_by_request(items, lookup_requests)
    timeline = checkpoint(counts.unionByName(versions, allowMissingColumns=True))
    chunk_id = quantile_chunk_id(timeline, "tick")
    running_aggregates = with_running_aggregates(
        timeline, ["question"], "tick", chunk_id, seen=F.sum, known=F.sum, version=F.max
    )
    results = running_aggregates.filter("is_asked").select(
        "question",
        "tick",
        col("seen").alias("seen_items"),
        (col("known") - col("seen")).alias("pending_items"),
        col("version.page_title").alias("seen_title"),
    )
    return lookup_join(lookup_requests, results, ["question", "tick"]).drop(
        "question", "tick"
    )


def _count_new_items_by_request(
    items: DataFrame, lookup_requests: DataFrame
) -> DataFrame:
    """Count the items that become ``seen`` and ``known`` per ``question`` and ``tick``.

    The exact time of a state change between two requests doesn't affect the results, so it is
    counted at the next request in the same time chunk, or at the chunk's end if there is none. This
    reduces two rows per item to one per request (flagged ``is_asked``) plus one per chunk.
    """
    event_sources = {
        "item": items.unpivot("question", list(STATES), "becomes", "tick"),
        "request": lookup_requests.select("question", "tick"),
    }
    deltas = (
        when(col("becomes") == state, 1).otherwise(0).alias(state) for state in STATES
    )
    is_request = (col("mark") == "request").alias("is_asked")
    events = checkpoint(
        union_with_labels(event_sources, "mark").select(
            "question", "tick", *deltas, is_request
        )
    )
    chunk_id = quantile_chunk_id(events, "tick")
    aggregations = [F.sum(state).alias(state) for state in STATES]
    aggregations.append(bool_or("is_asked").alias("is_asked"))

    # Chunking can't split events that share a tick, so pre-aggregate hot keys to avoid skew.
    if (is_hot := hot_key_condition(events, ["question", "tick"])) is not None:
        hot_key_totals = (
            events.filter(is_hot).groupBy("question", "tick").agg(*aggregations)
        )
        events = events.filter(~is_hot).unionByName(hot_key_totals)

    descending_window = Window.partitionBy("question", "chunk").orderBy(desc("tick"))
    next_request_tick = F.min(when(col("is_asked"), col("tick"))).over(
        descending_window
    )
    return (
        events.withColumn("chunk", chunk_id)
        .withColumn(
            "tick", coalesce(next_request_tick, F.max("tick").over(descending_window))
        )
        .groupBy("question", "chunk", "tick")
        .agg(*aggregations)
        .drop("chunk")
    )


def _to_epoch_micros(time_column: str) -> Column:
    return unix_micros(to_timestamp_ltz(time_column))


def _lookup_key(endpoint: str) -> Column:
    """Return a string key of the endpoint's index and parameter, or null if the parameter is null."""
    parameter, _ = LOOKUPS[endpoint]
    prefix = lit(f"{list(LOOKUPS).index(endpoint)}:")
    return concat(prefix, col(parameter).cast(TEXT)) if parameter else prefix


def _lookup_item_for_write(endpoint: str) -> Column:
    """Return a struct of the lookup key and item that a write affects, or null if either is missing."""
    parameter, item_column = LOOKUPS[endpoint]
    lookup_item = struct(
        _lookup_key(endpoint).alias("question"),
        (col(item_column) if item_column == "domain" else lit(None).cast(TEXT)).alias(
            "item_domain"
        ),
        (col(item_column) if item_column == "page_id" else lit(None).cast(LONG)).alias(
            "item_page"
        ),
    )
    return when(filled(parameter or item_column, item_column), lookup_item)
