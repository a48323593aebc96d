"""The star schema: order and line item fact tables and the customer dimension."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, isnotnull, max_by, struct, when

from tillhouse.functions.clock import moment
from tillhouse.models import intermediate
from tillhouse.models.staging import (
    EVENT_SORT_KEY,
    SESSION_ORIGIN_COLUMNS,
    SOLD_LINES_COLUMN,
    parse_order_items,
    is_fulfilment,
)
from tillhouse.operators.balance import skew_safe_join
from tillhouse.operators.dedupe import get_latest_per_key
from tillhouse.operators.sieve import split_by_keys

# Lifetime order thresholds for the segments, and how long a customer stays active after an order.
VIP_ORDER_THRESHOLD = 10
LOYAL_MIN_ORDERS = 5
ACTIVITY_WINDOW = timedelta(days=30)


def _orders_with_event_id(events: DataFrame) -> DataFrame:
    fulfilments = events.filter(is_fulfilment()).drop(*SESSION_ORIGIN_COLUMNS)
    # Most sessions don't convert, so prefilter to avoid sorting and shuffling their events.
    candidate_events = split_by_keys(events, fulfilments.select("session_id")).suspects
    session_origins = intermediate.session_events(
        candidate_events, SESSION_ORIGIN_COLUMNS
    ).select("session_id", *SESSION_ORIGIN_COLUMNS)
    return skew_safe_join(fulfilments, session_origins, "session_id", "left").select(
        "event_id",
        "order_id",
        "customer_id",
        col("event_at").alias("ordered_at"),
        col("total_amount").alias("revenue"),
        "tax_amount",
        "shipping_amount",
        "session_id",
        *SESSION_ORIGIN_COLUMNS,
    )


def fct_orders(events: DataFrame) -> DataFrame:
    """Return one row per fulfilment, with its session's initial channel and device."""
    return _orders_with_event_id(events).drop("event_id")


def get_latest_orders(events: DataFrame) -> DataFrame:
    """Deduplicate ``fct_orders`` to the latest fulfilment per order id, as the source for order history."""
    orders = _orders_with_event_id(events).filter(isnotnull("order_id"))
    return get_latest_per_key(orders, ["order_id"], ["ordered_at", "event_id"]).drop(
        "event_id"
    )


def fct_order_items(events: DataFrame) -> DataFrame:
    """Return one row per line item of each fulfilment, with its revenue."""
    sold_lines = (
        col(SOLD_LINES_COLUMN)
        if SOLD_LINES_COLUMN in events.columns
        else parse_order_items()
    )
    lines = events.filter(is_fulfilment()).select("order_id", inline(sold_lines))
    return lines.withColumn("line_item_revenue", intermediate.line_revenue())


def activity_status(today: date) -> Column:
    """Classify a customer as Active or Inactive based on ``last_order_date``."""
    return when(
        col("last_order_date") >= moment(today - ACTIVITY_WINDOW), "Active"
    ).otherwise("Inactive")


def dim_customers(events: DataFrame, today: date) -> DataFrame:
    """Return one row per buyer: the profile on their latest fulfilment, with its totals, segment and activity status."""
    profiles = intermediate.purchase_history(
        events, F.max(struct(*EVENT_SORT_KEY)).alias("last_used")
    )
    profile_struct = struct(*profiles.drop("customer_id", "last_used").columns)
    order_count = col("total_orders")
    segment = (
        when(order_count > VIP_ORDER_THRESHOLD, "VIP")
        .when(order_count >= LOYAL_MIN_ORDERS, "Loyal")
        .otherwise("New")
    )
    return (
        profiles.groupBy("customer_id")
        .agg(max_by(profile_struct, "last_used").alias("current"))
        .select("customer_id", "current.*")
        .withColumns(
            {
                "customer_segment": segment,
                "customer_activity_status": activity_status(today),
            }
        )
    )
