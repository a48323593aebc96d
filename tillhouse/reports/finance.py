"""Revenue restatement and net revenue reports."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    isnotnull,
    posexplode,
    struct,
    when,
)

from tillhouse.functions.clock import to_calendar_date, moment, month_start
from tillhouse.functions.measures import get_previous_period_value, null_to_zero
from tillhouse.models.staging import EVENT_SORT_KEY, is_fulfilment
from tillhouse.operators.history import get_versions_as_of


def revenue_restatement(
    order_versions: DataFrame, as_of_times: Sequence[datetime]
) -> DataFrame:
    """Compute monthly orders and revenue as of each timestamp, alongside the values as of the previous one."""
    timestamps = array(*map(moment, sorted(as_of_times)))
    monthly_totals = (
        get_versions_as_of(
            order_versions.select(
                "*", posexplode(timestamps).alias("place", "seen_at")
            ),
            "seen_at",
        )
        .groupBy(
            "place",
            to_calendar_date("seen_at").alias("as_of"),
            month_start("ordered_at").alias("order_month"),
        )
        .agg(
            count("*").alias("orders"), null_to_zero(F.sum("revenue")).alias("revenue")
        )
    )
    as_of_window = Window.partitionBy("order_month").orderBy("place")
    previous_columns = {
        f"previous_{name}": get_previous_period_value(
            name, "place", col("place") - 1, as_of_window
        )
        for name in ("orders", "revenue")
    }
    return monthly_totals.withColumns(previous_columns).drop("place")


def net_revenue(stg_events: DataFrame) -> DataFrame:
    """Split each month's reported revenue into repeat fulfilments, cancellations and net revenue.

    The order fact table counts every fulfilment. Net revenue counts only an order's first, and excludes orders
    cancelled at or after their last fulfilment. Each fulfilment with a null order id counts as a separate order.
    Events are pre-aggregated to one row per order and month to bound the window partition size.
    """
    is_cancellation = col("event_type") == "order_cancelled"
    order_months = (
        stg_events.filter(is_fulfilment() | is_cancellation)
        .groupBy("order_id", month_start("event_at").alias("month_start"))
        .agg(
            count_if(is_fulfilment()).alias("fulfilments"),
            null_to_zero(F.sum(when(is_fulfilment(), col("total_amount")))).alias(
                "reported"
            ),
            F.min(when(is_fulfilment(), struct(*EVENT_SORT_KEY, "total_amount"))).alias(
                "first"
            ),
            F.max(struct("event_at", is_cancellation.alias("is_cancellation"))).alias(
                "last"
            ),
        )
    )
    order_window = Window.partitionBy("order_id")
    has_id = isnotnull("order_id")
    is_first_month = col("first") == F.min("first").over(order_window)
    deduped_revenue = null_to_zero(
        when(~has_id, col("reported")).when(is_first_month, col("first.total_amount"))
    )
    is_cancelled = has_id & F.max("last").over(order_window)["is_cancellation"]
    return (
        order_months.withColumns(
            {"counted": deduped_revenue, "is_cancelled": is_cancelled}
        )
        .filter(col("fulfilments") > 0)
        .groupBy("month_start")
        .agg(
            F.sum("fulfilments").alias("fulfilments"),
            F.sum("reported").alias("reported_revenue"),
            F.sum(col("reported") - col("counted")).alias("repeated_revenue"),
            null_to_zero(F.sum(when(col("is_cancelled"), col("counted")))).alias(
                "cancelled_revenue"
            ),
            null_to_zero(F.sum(when(~col("is_cancelled"), col("counted")))).alias(
                "net_revenue"
            ),
        )
    )
