"""Revenue reports by time period, segment and channel.

All window functions here run over aggregated rows, so partition sizes are bounded by the date range.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    explode,
    floor,
    grouping_id,
    lit,
    min_by,
    sequence,
    struct,
    trunc,
    try_divide,
    when,
    year,
)

from tillhouse.functions.clock import to_calendar_date, moment, month_start
from tillhouse.functions.measures import (
    nulls_last,
    get_previous_period_value,
    null_to_zero,
    round_to_cents,
)

# An alert requires enough days with sales in the baseline window and a deviation from its average beyond ALERT_FACTOR.
BASELINE_DAYS = 28
MIN_DAYS_WITH_SALES = 7
ALERT_FACTOR = 2

DASHBOARD_DIMENSIONS = (
    "month_start",
    "customer_country",
    "acquisition_channel",
    "device_type",
)


def _order_aggregates() -> list[Column]:
    return [
        count("*").alias("orders"),
        count_distinct("customer_id").alias("customers"),
        F.sum("revenue").alias("revenue"),
        avg("revenue").alias("avg_revenue"),
    ]


def _preaggregate_by_customer(
    analytics_orders: DataFrame, *dimensions: str
) -> DataFrame:
    """Pre-aggregate orders before they are replicated per grouping set, keeping customer ids for distinct counts."""
    return analytics_orders.groupBy(*dimensions, "customer_id").agg(
        count("*").alias("orders"), F.sum("revenue").alias("revenue")
    )


def _rollup_aggregates() -> list[Column]:
    return [
        F.sum("orders").alias("orders"),
        count_distinct("customer_id").alias("customers"),
        F.sum("revenue").alias("revenue"),
    ]


def daily_sales(analytics_orders: DataFrame) -> DataFrame:
    """Return daily gross revenue, order count, average order value and the channel with the most orders.

    The top channel can be null. Ties are broken by channel name, with nulls last.
    """
    channel_totals = analytics_orders.groupBy("order_date", "acquisition_channel").agg(
        count("*").alias("orders"),
        F.sum("total_order_value").alias("value"),
        count("total_order_value").alias("valued_orders"),
    )
    channel_sort_key = struct(-col("orders"), nulls_last("acquisition_channel"))
    return channel_totals.groupBy("order_date").agg(
        F.sum("value").alias("total_revenue"),
        F.sum("orders").alias("total_orders"),
        try_divide(F.sum("value"), F.sum("valued_orders")).alias("avg_order_value"),
        min_by("acquisition_channel", channel_sort_key).alias("top_channel"),
    )


def daily_sales_alerts(analytics_orders: DataFrame, today: date) -> DataFrame:
    """Classify each past day's sales as high, low or normal against a trailing four-week baseline.

    Each daily total is exploded across the following days, which also fills in dates with no orders.
    Amounts are compared in whole cents, so a day exactly at a threshold is normal.
    """
    revenue_cents = F.round(round_to_cents(F.sum("total_order_value")) * 100)
    daily_totals = analytics_orders.groupBy("order_date").agg(
        revenue_cents.alias("cents")
    )
    is_baseline_day = col("days_later") > 0
    with_baseline = (
        daily_totals.withColumn(
            "days_later", explode(sequence(lit(0), lit(BASELINE_DAYS)))
        )
        .groupBy(date_add("order_date", "days_later").alias("order_date"))
        .agg(
            null_to_zero(F.sum(when(~is_baseline_day, col("cents")))).alias("own"),
            null_to_zero(F.sum(when(is_baseline_day, col("cents")))).alias("before"),
            count_if(is_baseline_day).alias("days_with_sales"),
        )
        .filter(
            (col("days_with_sales") >= MIN_DAYS_WITH_SALES)
            & (col("order_date") < to_calendar_date(moment(today)))
        )
    )
    scaled = col("own") * BASELINE_DAYS
    baseline = col("before")
    alert = (
        when(scaled > baseline * ALERT_FACTOR, "high")
        .when(scaled * ALERT_FACTOR < baseline, "low")
        .otherwise("normal")
    )
    return with_baseline.select(
        "order_date",
        (col("own") / 100).alias("revenue"),
        (baseline / 100 / BASELINE_DAYS).alias("baseline"),
        alert.alias("alert"),
    )


def revenue_by_segment(analytics_orders: DataFrame) -> DataFrame:
    """Aggregate orders, customers, revenue and share of total revenue by customer segment."""
    return (
        analytics_orders.groupBy("customer_segment")
        .agg(
            *_order_aggregates(), F.sum("total_order_value").alias("total_order_value")
        )
        .withColumn(
            "revenue_share",
            try_divide("revenue", F.sum("revenue").over(Window.partitionBy())),
        )
    )


def channel_performance(
    int_session_events: DataFrame, analytics_orders: DataFrame
) -> DataFrame:
    """Aggregate sessions, orders, customers and revenue by acquisition channel, including the null channel."""
    join_key = struct("acquisition_channel").alias("channel")
    sessions = int_session_events.groupBy(join_key).agg(count("*").alias("sessions"))
    return sessions.join(
        analytics_orders.groupBy(join_key).agg(*_order_aggregates()), "channel", "left"
    ).select(
        "channel.*",
        "sessions",
        *(
            null_to_zero(name).alias(name)
            for name in ("orders", "customers", "revenue")
        ),
        "avg_revenue",
        (null_to_zero("revenue") / col("sessions")).alias("revenue_per_session"),
    )


def first_vs_repeat(analytics_orders: DataFrame) -> DataFrame:
    """Split monthly orders between customers with exactly one lifetime order and all others."""
    return (
        analytics_orders.groupBy(
            month_start("order_date").alias("month_start"), "is_first_order"
        )
        .agg(*_order_aggregates())
        .withColumn(
            "order_share",
            col("orders") / F.sum("orders").over(Window.partitionBy("month_start")),
        )
    )


def order_trends(analytics_orders: DataFrame) -> DataFrame:
    """Aggregate orders, customers and revenue by day, month and quarter, with previous-period and YTD revenue."""

    def truncate_to_grain(day: Column) -> Column:
        grain = col("grain")
        truncated = when(grain == "month", trunc(day, "month")).when(
            grain == "quarter", trunc(day, "quarter")
        )
        return truncated.otherwise(day)

    lag_window = Window.partitionBy("grain").orderBy("period_start")
    ytd_window = Window.partitionBy("grain", year("period_start")).orderBy(
        "period_start"
    )
    previous_period = truncate_to_grain(date_sub("period_start", 1))
    return (
        _preaggregate_by_customer(analytics_orders, "order_date")
        .withColumn("grain", explode(lit(["day", "month", "quarter"])))
        .groupBy("grain", truncate_to_grain(col("order_date")).alias("period_start"))
        .agg(*_rollup_aggregates())
        .withColumn("revenue", null_to_zero("revenue"))
        .withColumn(
            "previous_revenue",
            get_previous_period_value(
                "revenue", "period_start", previous_period, lag_window
            ),
        )
        .withColumn("year_to_date_revenue", F.sum("revenue").over(ytd_window))
    )


def order_weekday_hour(analytics_orders: DataFrame) -> DataFrame:
    """Aggregate orders and revenue for all 168 hours of the week, including hours with no orders."""
    hour_of_week = (col("order_day_of_week") * 24 + col("order_hour")).alias("id")
    hourly_metrics = analytics_orders.groupBy(hour_of_week).agg(*_order_aggregates())
    hour_spine = analytics_orders.sparkSession.range(7 * 24, numPartitions=1)
    return hour_spine.join(hourly_metrics, "id", "left").select(
        floor(col("id") / 24).cast("int").alias("order_day_of_week"),
        (col("id") % 24).cast("int").alias("order_hour"),
        null_to_zero("orders").alias("orders"),
        null_to_zero("revenue").alias("revenue"),
        "avg_revenue",
    )


def revenue_dashboard_totals(analytics_orders: DataFrame) -> DataFrame:
    """Build a cube of orders, customers and revenue over ``DASHBOARD_DIMENSIONS``, with all subtotals.

    ``total_level`` is the grouping id, with one bit per rolled-up dimension. It distinguishes subtotals from nulls.
    """
    orders_with_month = analytics_orders.withColumn(
        "month_start", month_start("order_date")
    )
    return (
        _preaggregate_by_customer(orders_with_month, *DASHBOARD_DIMENSIONS)
        .cube(*DASHBOARD_DIMENSIONS)
        .agg(grouping_id().cast("int").alias("total_level"), *_rollup_aggregates())
        .select("total_level", *DASHBOARD_DIMENSIONS, "orders", "customers", "revenue")
    )
