"""Creator profiles and activity metrics.

The data is skewed: one bot may account for a third of all rows. No window here spans all of a
user's raw rows; they are first split into short time buckets, or aggregated to one row per bucket.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    equal_null,
    explode,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    to_date,
    when,
)

from pagetide.functions.times import (
    MICROSECOND,
    MINUTE,
    microseconds_between,
    minutes_floor,
)
from pagetide.operators.latest import current_pages, filled
from pagetide.operators.ordered import aggregate_into_spans, with_run_number
from pagetide.operators.ranking import top_creators

TIME_BUCKET_MINUTES = 10


def name_history(user_time_table: DataFrame) -> DataFrame:
    """Return each account's username history (SCD type 2). Reusing a name starts a new period.

    Runs of the same name are found within each time bucket. Bucket summaries then give the number
    of earlier periods, which is used to number the runs and merge them across bucket boundaries.
    """
    bucket_window = Window.partitionBy("user_id", "slot")
    event_window = bucket_window.orderBy("rev_timestamp", "user_text")
    name_runs = (
        user_time_table.withColumn(
            "slot", minutes_floor("rev_timestamp", TIME_BUCKET_MINUTES)
        )
        .withColumn("renamed", col("user_text") != lag("user_text").over(event_window))
        .withColumn("renames", count_if("renamed").over(event_window))
        .groupBy("user_id", "slot", "renames", "user_text")
        .agg(F.min("rev_timestamp").alias("since"), count("*").alias("row_count"))
    )

    user_window = Window.partitionBy("user_id").orderBy("slot")
    continues_period = equal_null("first_name", lag("last_name").over(user_window))
    cumulative_periods = F.sum(col("opens") + col("renames")).over(user_window)
    bucket_summaries = (
        name_runs.groupBy("user_id", "slot")
        .agg(
            min_by("user_text", "renames").alias("first_name"),
            max_by("user_text", "renames").alias("last_name"),
            F.max("renames").alias("renames"),
            F.min("since").alias("since"),
        )
        .withColumn("opens", (~continues_period).cast("int"))
        .select(
            "user_id",
            "slot",
            (cumulative_periods - col("renames")).alias("first_period"),
            lead("since").over(user_window).alias("next_slot_since"),
        )
    )

    valid_to = coalesce(
        lead("since").over(bucket_window.orderBy("renames")), "next_slot_since"
    )
    period_number = (col("first_period") + col("renames")).cast("int")
    return (
        name_runs.join(bucket_summaries, ["user_id", "slot"])
        .withColumns({"until": valid_to, "period_number": period_number})
        .groupBy("user_id", "period_number", "user_text")
        .agg(
            F.min("since").alias("valid_from"),
            max_by("until", "slot").alias("valid_to"),
            F.sum("row_count").alias("row_count"),
        )
    )


def top_humans(user_time_table: DataFrame, page_time_table: DataFrame) -> DataFrame:
    """Return each day's top 20 creators, excluding pages flagged as bot-created."""
    counts = (
        user_time_table.filter(filled("page_id"))
        .join(
            page_time_table.filter("user_is_bot"), ["rev_timestamp", "page_id"], "anti"
        )
        .groupBy(to_date("rev_timestamp").alias("rev_date"), "user_id")
        .agg(F.max("user_text").alias("user_name"), count("*").alias("created_pages"))
    )
    ranked = top_creators(counts, "rev_date")
    return ranked.select("rev_date", "place", "user_id", "user_name", "created_pages")


def profiles(creations: DataFrame) -> DataFrame:
    """Summarise registered creators: page and domain counts, active days, latest name, main domain.

    Each page contributes to two per-user subtotals, by domain and by date. Dates are only counted,
    so date rows have null detail columns. Grouping sets would shuffle those values twice.
    """
    detail_cols = "domain", "user_text", "user_is_bot", "rev_timestamp", "seq"
    name_sort_key = when(
        isnotnull("user_text"), struct("rev_timestamp", "seq", "user_text")
    )
    subtotals = (
        current_pages(
            creations, "user_id", "user_text", "user_is_bot", "rev_timestamp", "seq"
        )
        .filter(filled("user_id", "rev_timestamp"))
        .withColumn("date", explode(array(lit(None), to_date("rev_timestamp"))))
        .withColumns({name: when(isnull("date"), col(name)) for name in detail_cols})
        .groupBy("user_id", "domain", "date")
        .agg(
            count("domain").alias("pages"),
            F.min("rev_timestamp").alias("first_at"),
            F.max("rev_timestamp").alias("last_at"),
            count_if("user_is_bot").alias("bot_pages"),
            F.max(name_sort_key).alias("naming"),
        )
    )
    domain_sort_key = when(isnotnull("domain"), struct(-col("pages"), "domain"))
    return subtotals.groupBy("user_id").agg(
        F.max("naming")["user_text"].alias("latest_name"),
        F.sum("pages").alias("created_pages"),
        count("domain").cast("int").alias("domain_count"),
        count("date").cast("int").alias("active_days"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        (F.max("bot_pages") > 0).alias("ever_bot"),
        F.min(domain_sort_key)["domain"].alias("main_domain"),
    )


def sessions(user_time_table: DataFrame, max_gap: timedelta = 30 * MINUTE) -> DataFrame:
    """Split each user's activity into sessions at inactivity gaps longer than ``max_gap``."""
    page_count = count("page_id").alias("pages")
    spans = aggregate_into_spans(
        user_time_table, ["user_id"], "rev_timestamp", max_gap, page_count
    )
    return (
        with_run_number(spans, ["user_id"], max_gap)
        .groupBy("user_id", col("run_number").cast("int").alias("session_number"))
        .agg(
            F.min("first_at").alias("session_start"),
            F.max("last_at").alias("session_end"),
            F.sum("pages").alias("created_pages"),
        )
    )


def retention(user_time_table: DataFrame) -> DataFrame:
    """Return daily creator retention, with cohorts defined by first active date."""
    return (
        user_time_table.select("user_id", to_date("rev_timestamp").alias("date"))
        .distinct()
        .withColumn("cohort_date", F.min("date").over(Window.partitionBy("user_id")))
        .groupBy("cohort_date", datediff("date", "cohort_date").alias("days_later"))
        .agg(count("*").alias("active_users"))
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_date")),
        )
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )


def unflagged_fast_creators(creations: DataFrame, min_pages: int = 5) -> DataFrame:
    """Return accounts without the bot flag that created at least ``min_pages`` within 60 seconds.

    Each time bucket is processed independently and includes a copy of the next one's first minute.
    """
    event_time = col("rev_timestamp")
    event_bucket = minutes_floor(event_time, TIME_BUCKET_MINUTES)
    buckets = array(
        event_bucket, minutes_floor(event_time - lit(MINUTE), TIME_BUCKET_MINUTES)
    )
    timestamp_counts = (
        current_pages(creations, "user_id", "user_is_bot", "rev_timestamp")
        .filter(filled("user_id", "rev_timestamp"))
        .groupBy("user_id", "rev_timestamp")
        .agg(count("*").alias("pages"), count_if("user_is_bot").alias("bot_pages"))
        .withColumn("slot", explode(array_distinct(buckets)))
        .withColumn("microsecond", microseconds_between(col("slot"), event_time))
    )

    def count_pages_before(offset: timedelta) -> Column:
        """Sum pages over a growing frame in one pass; a sliding frame is recomputed for each row."""
        bucket_window = Window.partitionBy("user_id", "slot").orderBy("microsecond")
        frame = bucket_window.rangeBetween(
            Window.unboundedPreceding, offset // MICROSECOND - 1
        )
        return coalesce(F.sum("pages").over(frame), lit(0))

    return (
        timestamp_counts.withColumn(
            "burst", count_pages_before(MINUTE) - count_pages_before(timedelta(0))
        )
        .filter(col("slot") == event_bucket)
        .groupBy("user_id")
        .agg(
            F.max("burst").alias("peak_pages"),
            F.min(struct(-col("burst"), event_time))["rev_timestamp"].alias(
                "peak_start"
            ),
            F.sum("pages").alias("created_pages"),
            F.sum("bot_pages").alias("bot_pages"),
        )
        .filter((col("bot_pages") == 0) & (col("peak_pages") >= min_pages))
        .drop("bot_pages")
    )
