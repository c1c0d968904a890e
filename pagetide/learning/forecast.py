"""A day-ahead forecast of each domain's hourly page creations."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    lit,
    pmod,
    posexplode,
    try_divide,
    when,
)

from pagetide.functions.times import (
    DAY,
    HOUR,
    TimestampLike,
    hour_as_of,
    hour_number,
    time_literal,
)
from pagetide.operators.latest import filled
from pagetide.operators.periods import before, between
from pagetide.session import checkpoint

# Half-life of the exponential decay applied to historical hourly counts.
HALF_LIFE_DAYS = 14
# A domain's daily seasonality is shrunk towards the global profile. Its weight is the product of
# a page-volume factor and a history-length factor, which reach 0.5 at these values. Bursts make
# short histories very noisy.
SEASONALITY_PRIOR_PAGES = 500
SEASONALITY_DAYS = 30


def forecast_day(page_time_df: DataFrame, day: TimestampLike) -> DataFrame:
    """Forecast the 24 hours starting at ``day`` from earlier rows, alongside the actual counts.

    A domain's forecast is its exponentially weighted daily volume, distributed across hours by a
    blend of its own and the global daily seasonality. The first aggregation reduces the input to
    hourly counts.
    """
    start = hour_as_of(day)
    hour_offset = hour_number("rev_timestamp") - hour_number(time_literal(start))
    hourly_counts_df = (
        between(page_time_df, "rev_timestamp", datetime.min, before(start + DAY))
        .filter(filled("domain"))
        .groupBy("domain", hour_offset.alias("offset"))
        .count()
    )
    is_past = col("offset") < 0
    days_ago = -floor(col("offset") / 24)
    decay = 0.5 ** (1 / HALF_LIFE_DAYS)
    hour_index = pmod("offset", lit(24))

    def sum_by_hour(value: Column) -> Column:
        return array(
            *(F.sum(when(hour_index == hour, value).otherwise(0)) for hour in range(24))
        )

    weighted_count = when(is_past, col("count") * F.pow(decay, days_ago - 1)).otherwise(
        0
    )
    domain_stats_df = checkpoint(
        hourly_counts_df.groupBy("domain")
        .agg(
            sum_by_hour(weighted_count).alias("history"),
            F.sum(weighted_count).alias("volume"),
            sum_by_hour(when(is_past, 0).otherwise(col("count"))).alias("actual"),
            F.max(days_ago).alias("days"),
        )
        .filter(col("days") > 0)
    )
    history_days, *global_profile = domain_stats_df.agg(
        coalesce(F.max("days"), lit(1)),
        *(
            coalesce(try_divide(F.sum(col("history")[hour]), F.sum("volume")), lit(0.0))
            for hour in range(24)
        ),
    ).first()

    hour, volume = col("hour"), col("volume")
    domain_weight = (
        volume
        / (volume + SEASONALITY_PRIOR_PAGES)
        * history_days
        / (history_days + SEASONALITY_DAYS)
    )
    blended_count = (
        domain_weight * col("history")[hour]
        + (1 - domain_weight) * volume * lit(global_profile)[hour]
    )
    decay_weight_sum = (1 - decay**history_days) / (1 - decay)
    return domain_stats_df.select(
        "*", posexplode("actual").alias("hour", "actual_pages")
    ).select(
        "domain",
        (time_literal(start) + lit(HOUR) * hour).alias("start_hour"),
        "actual_pages",
        (blended_count / decay_weight_sum).alias("forecast_pages"),
    )
