"""Combine the five serving tables into a single catalog keyed by domain and page id."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    when,
)

from pagetide.operators.joins import salted_join
from pagetide.operators.latest import filled
from pagetide.operators.stacking import union_with_labels
from pagetide.schemas import BOOLEAN, LONG, TEXT, TIME, record
from pagetide.session import checkpoint
from pagetide.tables import TableSpec

PAGE_KEY = ["domain", "page_id"]
PAGE_TIME_KEY = ["page_id", "rev_timestamp"]

PAGE_CATALOG = TableSpec(
    "page_catalog",
    record(
        domain=TEXT,
        page_id=LONG,
        rev_timestamp=TIME,
        user_is_bot=BOOLEAN,
        user_id=LONG,
        page_title=TEXT,
        matched_by=TEXT,
    ),
    key=tuple(PAGE_KEY),
)


def page_catalog(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Return each page's latest timestamp and bot flag, plus its creator and title if unambiguous.

    The creator and title tables have no domain column. ``matched_by`` is "time" if exactly one user
    created that page id at that timestamp, falling back to "id" if no other page shares the id.
    Otherwise the match is ambiguous and ``matched_by`` is "none".
    """
    page_records = read_table("page_time_table").unionByName(
        read_table("domain_table"), allowMissingColumns=True
    )
    pages = checkpoint(
        page_records.filter(filled(*PAGE_KEY))
        .groupBy(*PAGE_KEY)
        .agg(
            F.max("rev_timestamp").alias("rev_timestamp"),
            max_by("user_is_bot", "rev_timestamp").alias("user_is_bot"),
        )
    )
    time_matches = (
        read_table("user_time_table")
        .groupBy(*PAGE_TIME_KEY)
        .agg(count("*").alias("rows"), _match_struct(F.max("user_id"), "time"))
        .filter("rows = 1")
        .drop("rows")
    )

    def has_single_row(table: str) -> Column:
        return count_if(col("table") == table) == 1

    id_sources = {
        "pages": pages.select("page_id"),
        "titles": read_table("page_table").select("page_id", "page_title"),
        "creators": read_table("user_table").select("page_id", "user_id"),
    }
    id_matches = (
        union_with_labels(id_sources, "table")
        .groupBy("page_id")
        .agg(
            has_single_row("pages").alias("is_unique"),
            _match_struct(when(has_single_row("creators"), F.max("user_id")), "id"),
        )
        .filter("is_unique")
    )
    joined = salted_join(pages, id_matches, ["page_id"], "left").join(
        time_matches, PAGE_TIME_KEY, "left"
    )
    resolved = joined.withColumn("match", coalesce("by_time", "by_id"))
    return resolved.select(*pages.columns, "match.*").fillna("none", ["matched_by"])


def _match_struct(user_id: Column, match_type: str) -> Column:
    fields = user_id.alias("user_id"), F.max("page_title").alias("page_title")
    return struct(*fields, lit(match_type).alias("matched_by")).alias(
        f"by_{match_type}"
    )
