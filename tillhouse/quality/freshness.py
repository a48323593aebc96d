"""Source freshness checks for the raw table, based on load time rather than event time."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, lit, timestamp_add, when

from tillhouse.functions.clock import to_calendar_date, elapsed_seconds, moment
from tillhouse.operators import running

WARN_AFTER = timedelta(hours=1)
ERROR_AFTER = timedelta(days=1)


def _freshness_status(age_seconds: Column) -> Column:
    return (
        when(age_seconds > ERROR_AFTER.total_seconds(), "error")
        .when(age_seconds > WARN_AFTER.total_seconds(), "warn")
        .otherwise("pass")
    )


def hourly_freshness(
    raw: DataFrame, first_check: datetime, last_check: datetime
) -> DataFrame:
    """Return the age of the latest load at each hourly check from ``first_check`` through ``last_check``.

    The status is error if nothing has been loaded by the check time. Each load is assigned to the first
    check at or after its load time, so the forward-fill window processes only one row per check.
    """
    start = moment(first_check)
    loaded_at = col("loaded_at")

    def get_check_time(check_index: Column) -> Column:
        return timestamp_add("HOUR", check_index, start)

    elapsed_hours = greatest(floor(elapsed_seconds(start, loaded_at) / 3600), lit(0))
    next_check_index = elapsed_hours + (get_check_time(elapsed_hours) < loaded_at).cast(
        "int"
    )
    loads_df = (
        raw.select("loaded_at")
        .filter(loaded_at <= moment(last_check))
        .distinct()
        .withColumn("id", next_check_index)
    )
    checks_df = raw.sparkSession.range(
        (last_check - first_check) // timedelta(hours=1) + 1, numPartitions=1
    )
    age = elapsed_seconds("last_loaded_at", "checked_at")
    return (
        loads_df.unionByName(checks_df, allowMissingColumns=True)
        .groupBy(get_check_time(col("id")).alias("checked_at"))
        .agg(F.max("loaded_at").alias("loaded_at"))
        .filter(col("checked_at") <= moment(last_check))
        .select(
            "checked_at",
            F.max("loaded_at")
            .over(Window.orderBy("checked_at"))
            .alias("last_loaded_at"),
        )
        .withColumns(
            {
                "age_seconds": age,
                "status": when(age.isNull(), "error").otherwise(_freshness_status(age)),
            }
        )
    )


def with_load_gaps(loads_df: DataFrame) -> DataFrame:
    """Add the seconds since the previous load and that gap's freshness status. Expects one row per ``loaded_at``."""
    measures = {"previous_load": running.preceding_max("loaded_at")}
    lagged_df = running.with_running_measures(
        loads_df, measures, order=["loaded_at"], slice_by=to_calendar_date("loaded_at")
    )
    gap = elapsed_seconds("previous_load", "loaded_at")
    return lagged_df.select(
        *loads_df.columns,
        gap.alias("gap_seconds"),
        _freshness_status(gap).alias("status")
    )
