"""Per-domain metrics on page volume, page types and creators.

Windows partitioned by domain run on hourly counts, so they hold one row per hour at any volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    get,
    grouping_id,
    isnull,
    lag,
    lead,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    to_date,
    when,
)

from pagetide.functions.times import (
    DAY,
    HOUR,
    hour_floor,
    hour_number,
    parse_event_time,
)
from pagetide.operators.latest import current_pages, filled
from pagetide.operators.ordered import with_running_total
from pagetide.operators.ranking import top_creators
from pagetide.session import checkpoint, checkpoint_with_metrics, shuffle_partitions

# Exclusive upper bounds on account age. The first matching bucket applies.
ACCOUNT_AGE_BUCKETS = {
    "first_day": DAY,
    "first_month": 30 * DAY,
    "first_year": 365 * DAY,
}
ARTICLE_NAMESPACE = 0
SIZE_CHUNK_BITS = 12
GAP_BLOCK_HOURS = 4096


def hourly_trend(page_time_table: DataFrame) -> DataFrame:
    """Return each domain's gap-filled hourly counts with their change, six-hour and running totals.

    Totals are computed for non-empty hours, and each empty hour derives its values from the last
    non-empty one. Gaps are filled in blocks across tasks, so an outlier date doesn't cause skew.
    """
    domain_window = Window.partitionBy("domain").orderBy("number")
    hour = col("number")
    pages = col("created_pages")
    step = col("step")
    previous_pages = when(lag(hour).over(domain_window) < hour - 1, 0).otherwise(
        lag(pages).over(domain_window)
    )
    # Rolling six-hour totals for this hour and the next five, assuming those five are empty.
    rolling_totals = [
        F.sum(pages).over(domain_window.rangeBetween(i - 5, 0)) for i in range(6)
    ]
    hourly = _hourly_counts(page_time_table).withColumn(
        "number", hour_number("start_hour")
    )
    blocks = (
        hourly.withColumns(
            {
                "gap": coalesce(lead(hour).over(domain_window) - hour - 1, lit(0)),
                "change": pages - previous_pages,
                "fading": array(*rolling_totals),
                "running_pages": F.sum(pages).over(domain_window),
            }
        )
        .withColumn("block", explode(sequence(lit(0), "gap", lit(GAP_BLOCK_HOURS))))
        .repartition(
            shuffle_partitions(page_time_table.sparkSession),
            "domain",
            "number",
            "block",
        )
    )
    steps = sequence("block", least(col("block") + GAP_BLOCK_HOURS - 1, "gap"))
    change = when(step == 0, col("change")).when(step == 1, -pages).otherwise(0)
    return blocks.withColumn("step", explode(steps)).select(
        "domain",
        (col("start_hour") + lit(HOUR) * step).alias("start_hour"),
        when(step == 0, pages).otherwise(0).alias("created_pages"),
        change.alias("hourly_change"),
        coalesce(get("fading", step.cast("int")), lit(0)).alias("six_hour_pages"),
        "running_pages",
    )


def spikes(page_time_table: DataFrame, factor: int = 3, margin: int = 3) -> DataFrame:
    """Return hours whose count exceeds ``factor`` times the trailing 24-hour mean plus ``margin``.

    The first 24 hours of the data have no complete baseline and are never flagged.
    """
    hourly, metrics = checkpoint_with_metrics(
        _hourly_counts(page_time_table).withColumn("number", hour_number("start_hour")),
        earliest=F.min("number"),
    )
    baseline_window = (
        Window.partitionBy("domain").orderBy("number").rangeBetween(-24, -1)
    )
    baseline_pages = coalesce(F.sum("created_pages").over(baseline_window), lit(0))
    return (
        hourly.withColumn("previous_day_pages", baseline_pages)
        .filter(
            24 * (col("created_pages") - margin) > factor * col("previous_day_pages")
        )
        .filter(col("number") >= lit(metrics["earliest"]) + 24)
        .drop("number")
    )


def creator_mix(creations: DataFrame) -> DataFrame:
    """Count pages by bot, anonymous and registered creators per day and domain, with subtotals."""
    bot_flag = coalesce("user_is_bot", lit(False)).alias("is_bot")
    creator_counts = (
        current_pages(
            creations, to_date("rev_timestamp").alias("rev_date"), "user_id", bot_flag
        )
        .filter(filled("rev_date"))
        .groupBy("rev_date", "domain", "user_id", "is_bot")
        .count()
    )

    def count_pages_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    is_bot = col("is_bot")
    is_anonymous = isnull("user_id")
    grains = array(*map(lit, ["day_domain", "day", "domain", "total"]))
    aggregations = {
        "created_pages": F.sum("count"),
        "bot_pages": count_pages_if(is_bot),
        "anonymous_pages": count_pages_if(~is_bot & is_anonymous),
        "registered_pages": count_pages_if(~is_bot & ~is_anonymous),
        "user_count": count_distinct("user_id"),
        "bot_share": count_pages_if(is_bot) / F.sum("count"),
    }
    return (
        creator_counts.cube("rev_date", "domain")
        .agg(
            grains[grouping_id().cast("int")].alias("grain"),
            *(expr.alias(name) for name, expr in aggregations.items()),
        )
        .select("grain", "rev_date", "domain", *aggregations)
    )


def top_users(creations: DataFrame) -> DataFrame:
    """Return each domain's top 20 creators with their share of all its pages."""
    counts = checkpoint(
        current_pages(creations, "user_id")
        .groupBy("domain", "user_id")
        .agg(count("*").alias("created_pages"))
    )
    totals = counts.groupBy("domain").agg(F.sum("created_pages").alias("domain_pages"))
    share = col("created_pages") / col("domain_pages")
    return (
        top_creators(counts.filter(filled("user_id")), "domain")
        .join(totals, "domain")
        .select(
            "domain", "place", "user_id", "created_pages", share.alias("domain_share")
        )
    )


def page_sizes(creations: DataFrame) -> DataFrame:
    """Return page counts, redirect counts and exact size percentiles per domain and namespace.

    Percentiles come from a cumulative histogram, which avoids collecting each group's sizes.
    Redirects are excluded from the size statistics.
    """
    group_cols = ["domain", "page_namespace"]
    is_redirect = coalesce("page_is_redirect", lit(False))
    size = when(~is_redirect, col("rev_len")).alias("size")
    histogram = checkpoint(
        current_pages(
            creations, "page_namespace", is_redirect.alias("is_redirect"), size
        )
        .groupBy(*group_cols, "size")
        .agg(
            count("*").alias("pages"),
            count_if("is_redirect").alias("redirects"),
            count("size").alias("sized"),
        )
    )
    chunk_id = shiftright(coalesce("size", lit(0)), SIZE_CHUNK_BITS)

    def percentile(percent: int) -> Column:
        meets_threshold = 100 * col("running_total") >= percent * col("grand_total")
        return F.min(when(meets_threshold, col("size")))

    return (
        with_running_total(histogram, group_cols, "size", chunk_id, "sized")
        .groupBy(*group_cols)
        .agg(
            F.sum("pages").alias("created_pages"),
            F.sum("redirects").alias("redirect_pages"),
            F.sum(col("size") * col("sized")).alias("total_bytes"),
            percentile(50).alias("median_bytes"),
            percentile(90).alias("p90_bytes"),
        )
    )


def shared_titles(creations: DataFrame) -> DataFrame:
    """Return the article titles created in several domains, and where each appeared first."""
    is_article = (col("page_namespace") == ARTICLE_NAMESPACE) & (
        col("page_title") != ""
    )
    title = when(is_article, col("page_title")).alias("page_title")
    return (
        current_pages(creations, title, "rev_timestamp")
        .filter(filled("page_title", "rev_timestamp"))
        .groupBy("page_title", "domain")
        .agg(
            count("*").alias("pages"),
            F.min("rev_timestamp").alias("first_at"),
            F.max("rev_timestamp").alias("last_at"),
        )
        .groupBy("page_title")
        .agg(
            count("*").cast("int").alias("domain_count"),
            F.sum("pages").alias("created_pages"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.min(struct("first_at", "domain"))["domain"].alias("first_domain"),
        )
        .filter(col("domain_count") > 1)
    )


def account_ages(creations: DataFrame) -> DataFrame:
    """Count pages and creators per domain, bucketed by account age at page creation."""
    registered_at = parse_event_time(col("performer.user_registration_dt"))
    age = col("age")
    age_bucket = when(age.isNull() | (age < lit(0 * DAY)), "unknown")
    for name, upper_bound in ACCOUNT_AGE_BUCKETS.items():
        age_bucket = age_bucket.when(age < lit(upper_bound), name)
    return (
        current_pages(
            creations, "user_id", (col("rev_timestamp") - registered_at).alias("age")
        )
        .filter(filled("user_id"))
        .groupBy("domain", age_bucket.otherwise("older").alias("age_band"))
        .agg(
            count("*").alias("created_pages"),
            count_distinct("user_id").alias("user_count"),
        )
    )


def user_groups(creations: DataFrame) -> DataFrame:
    """Count pages and creators per domain and user group (null for creators without a group)."""
    groups = array_compact(array_distinct("user_groups"))
    return (
        current_pages(creations, "user_id", "user_is_bot", "performer.user_groups")
        .withColumn("user_group", explode_outer(groups))
        .groupBy("domain", "user_group")
        .agg(
            count("*").alias("created_pages"),
            count_if("user_is_bot").alias("bot_pages"),
            count_distinct("user_id").alias("user_count"),
        )
    )


def _hourly_counts(page_time_table: DataFrame) -> DataFrame:
    return (
        page_time_table.filter(filled("domain"))
        .groupBy("domain", hour_floor("rev_timestamp").alias("start_hour"))
        .agg(
            count("*").alias("created_pages"),
            count_if("user_is_bot").alias("bot_pages"),
        )
    )
