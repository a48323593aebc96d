"""Approximate dashboard metrics, using sketches to avoid shuffling every id or value."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    sequence,
    when,
    xxhash64,
)

from tillhouse.functions.clock import to_calendar_date, month_start

ACTIVITY_WINDOW_DAYS = (1, 7, 30)
# 2**14 registers give a standard error of 0.8%.
SKETCH_BITS = 14
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_active_customers(stg_events: DataFrame) -> DataFrame:
    """Estimate daily sessions and rolling 1-, 7- and 30-day active customers for each day with events.

    Events are scanned once to build daily HyperLogLog sketches, which are merged for the longer windows.
    """

    def build_sketch(column_name: str) -> Column:
        # Hash first, because HLL sketches ignore empty strings.
        return hll_sketch_agg(xxhash64(column_name), SKETCH_BITS)

    def estimate_distinct_count(sketch_column: str, window_days: int) -> Column:
        merged = hll_union_agg(
            when(col("days_later") < window_days, col(sketch_column))
        )
        return hll_sketch_estimate(merged).alias(f"{sketch_column}_{window_days}d")

    daily_sketches = stg_events.groupBy(to_calendar_date("event_at").alias("day")).agg(
        build_sketch("session_id").alias("sessions"),
        build_sketch("customer_id").alias("customers"),
    )
    return (
        daily_sketches.withColumn(
            "days_later", explode(sequence(lit(0), lit(max(ACTIVITY_WINDOW_DAYS) - 1)))
        )
        .groupBy(date_add("day", "days_later").alias("event_date"))
        .agg(
            F.min("days_later").alias("quiet_days"),
            estimate_distinct_count("sessions", 1),
            *(
                estimate_distinct_count("customers", window_days)
                for window_days in ACTIVITY_WINDOW_DAYS
            ),
        )
        .filter(col("quiet_days") == 0)
        .drop("quiet_days")
    )


def approx_order_value_quantiles(analytics_orders: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of gross order value by month and channel."""
    quantiles = percentile_approx(
        "total_order_value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        analytics_orders.filter(isnotnull("total_order_value"))
        .groupBy(month_start("order_date").alias("month_start"), "acquisition_channel")
        .agg(
            count("*").alias("orders"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
