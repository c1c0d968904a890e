"""Find reported and missed hours in the run log. A run's ``end_hour`` is the hour it starts in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from pagetide.functions.times import hour_floor, hour_number, hour_start


def reported_hours(runs: DataFrame) -> DataFrame:
    """Return the ``started_at`` and ``run_id`` of the latest successful run per ``end_hour``."""
    return (
        runs.filter(col("exit_code") == 0)
        .groupBy(hour_floor("started_at").alias("end_hour"))
        .agg(F.max(struct("started_at", "run_id")).alias("last"))
        .select("end_hour", "last.*")
    )


def missed_hours(runs: DataFrame) -> DataFrame:
    """Return each ``end_hour`` with no successful run, from the first run through the last."""
    run_hour = hour_number("started_at")
    min_hour, max_hour = runs.agg(F.min(run_hour), F.max(run_hour)).first()
    expected_hours = (
        runs.sparkSession.range(0)
        if min_hour is None
        else runs.sparkSession.range(min_hour, max_hour + 1)
    )
    end_hour = hour_start(col("id")).alias("end_hour")
    return expected_hours.select(end_hour).join(
        reported_hours(runs), "end_hour", "anti"
    )
