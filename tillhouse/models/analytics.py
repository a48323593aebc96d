"""Denormalized reporting tables with orders, line items and customers already joined."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    count_distinct,
    hour,
    lit,
    min_by,
    month,
    quarter,
    struct,
    try_divide,
    when,
    year,
)

from tillhouse.functions.clock import to_calendar_date, days_between, moment, weekday
from tillhouse.functions.columns import ColumnOrName
from tillhouse.functions.measures import nulls_last, null_to_zero, round_to_cents
from tillhouse.models.staging import SESSION_ORIGIN_COLUMNS
from tillhouse.operators.balance import skew_safe_join

# RFM thresholds for the High and Medium scores: days since the last order, order count and total spend.
RECENCY_THRESHOLD_DAYS = (30, 90)
FREQUENCY_THRESHOLDS = (10, 5)
MONETARY_THRESHOLDS = (1000, 500)

_CUSTOMER_COLUMNS = (
    "customer_id",
    "customer_email",
    "customer_name",
    "customer_first_name",
    "customer_last_name",
    "customer_country",
)
_CUSTOMER_STATUS_COLUMNS = ("customer_segment", "customer_activity_status")


def _full_name() -> Column:
    return concat("customer_first_name", lit(" "), "customer_last_name")


def _with_full_name(customers: DataFrame) -> DataFrame:
    return customers.withColumn("customer_name", _full_name())


def _calendar_columns() -> dict[str, Column]:
    return {
        "order_date": to_calendar_date("ordered_at"),
        "order_year": year("ordered_at"),
        "order_month": month("ordered_at"),
        "order_quarter": quarter("ordered_at"),
        "order_day_of_week": weekday("ordered_at"),
    }


def _gross_value() -> Column:
    return (col("revenue") + col("tax_amount") + col("shipping_amount")).alias(
        "total_order_value"
    )


def _line_revenue_pct(order_revenue_column: str) -> Column:
    return F.round(try_divide("line_item_revenue", order_revenue_column) * 100, 2)


def derived_order_columns() -> dict[str, Column]:
    """Return expressions for the ``wide_orders`` columns that can be derived from its other columns."""
    expressions = {
        "total_order_value": _gross_value(),
        "customer_name": _full_name(),
        "order_hour": hour("ordered_at"),
    }
    return expressions | _calendar_columns()


def derived_line_columns() -> dict[str, Column]:
    """Return expressions for the ``wide_order_items`` columns that can be derived from its other columns."""
    return {
        "pct_of_order_revenue": _line_revenue_pct("total_order_revenue")
    } | _calendar_columns()


def valued_orders(orders: DataFrame) -> DataFrame:
    """Add the gross value and calendar columns of ``wide_orders``, for reports that need no customer join."""
    return orders.select("*", _gross_value()).withColumns(_calendar_columns())


def wide_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Enrich each order fact with customer attributes, gross value and calendar columns.

    Two columns have misleading names, but dashboards rely on their behaviour. ``is_first_order``
    means that the customer has exactly one order. ``days_since_previous_order`` counts from the
    customer's *latest* order, so it is zero or negative; see ``repurchase_intervals`` for the actual intervals.
    """
    return skew_safe_join(
        orders, _with_full_name(customers), "customer_id", "left"
    ).select(
        "order_id",
        "ordered_at",
        "revenue",
        "tax_amount",
        "shipping_amount",
        _gross_value(),
        *_CUSTOMER_COLUMNS,
        *_CUSTOMER_STATUS_COLUMNS,
        col("total_orders").alias("customer_lifetime_orders"),
        col("total_spent").alias("customer_lifetime_value"),
        "session_id",
        *SESSION_ORIGIN_COLUMNS,
        col("total_orders").eqNullSafe(1).alias("is_first_order"),
        days_between("last_order_date", "ordered_at").alias(
            "days_since_previous_order"
        ),
        *(expr.alias(name) for name, expr in _calendar_columns().items()),
        hour("ordered_at").alias("order_hour"),
    )


def wide_order_items(items: DataFrame, analytics_orders: DataFrame) -> DataFrame:
    """Join each line item to every wide order row with its order id, and add its share of the order's revenue."""
    return skew_safe_join(items, analytics_orders, "order_id").select(
        *items.drop("order_id").columns,
        "order_id",
        "ordered_at",
        col("revenue").alias("total_order_revenue"),
        col("tax_amount").alias("order_tax"),
        col("shipping_amount").alias("order_shipping"),
        "customer_id",
        "customer_email",
        "customer_name",
        "customer_country",
        *_CUSTOMER_STATUS_COLUMNS,
        "session_id",
        *SESSION_ORIGIN_COLUMNS,
        _line_revenue_pct("revenue").alias("pct_of_order_revenue"),
        "is_first_order",
        *_calendar_columns(),
    )


def aggregate_order_items(
    orders: DataFrame,
    items: DataFrame,
    order_columns: Sequence[ColumnOrName],
    line_columns: Sequence[str],
) -> DataFrame:
    """Compute ``wide_order_items`` totals by order id and the given columns, without building that table.

    That join repeats each line item once per order fact with its order id, so an id that occurs n times fans out to
    n squared rows. Here both sides are pre-aggregated, and the totals are multiplied by the fulfilment count.
    """
    fulfilment_counts = orders.groupBy("order_id", *order_columns).agg(
        count("*").alias("fulfilments"), F.max("ordered_at").alias("last_ordered_at")
    )
    aggregates = {
        "units": F.sum("quantity"),
        "revenue": F.sum("line_item_revenue"),
        "unit_prices": F.sum("unit_price"),
        "priced_lines": count("unit_price"),
    }
    line_totals = (
        items.groupBy("order_id", *line_columns)
        .agg(*aggregates.values())
        .toDF("order_id", *line_columns, *aggregates)
    )
    scaled_totals = {name: F.expr(f"{name} * fulfilments") for name in aggregates}
    return skew_safe_join(line_totals, fulfilment_counts, "order_id").withColumns(
        scaled_totals
    )


def aggregate_category_purchases(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate units, distinct products and revenue by customer and category."""
    return (
        aggregate_order_items(
            orders, items, ["customer_id"], ["category", "product_id"]
        )
        .groupBy("customer_id", "category")
        .agg(
            F.sum("units").alias("units"),
            count_distinct("product_id").alias("unique_products"),
            F.sum("revenue").alias("revenue"),
        )
    )


def category_preference_sort_key() -> Column:
    """Return the sort key for ``aggregate_category_purchases``: revenue descending (nulls first), then category."""
    return struct(
        (-round_to_cents("revenue")).alias("revenue"),
        nulls_last("category").alias("category"),
    )


def _rfm_score(is_high: Column, is_medium: Column) -> Column:
    return when(is_high, "High").when(is_medium, "Medium").otherwise("Low")


def _recency_columns(today: date) -> dict[str, Column]:
    days = days_between("last_order_date", moment(today))
    return {
        "days_since_last_order": days,
        "recency_score": _rfm_score(
            *(days <= threshold for threshold in RECENCY_THRESHOLD_DAYS)
        ),
    }


def with_recency(summary: DataFrame, today: date) -> DataFrame:
    """Recompute ``customer_summary`` recency as of ``today``, for customers whose status and orders are unchanged."""
    return summary.withColumns(_recency_columns(today))


def customer_summary(
    customers: DataFrame, orders: DataFrame, items: DataFrame, today: date
) -> DataFrame:
    """Return each customer's lifetime metrics, favourite category and recency, frequency and monetary (RFM) scores.

    Unlike those in the customer dimension, these totals cover all of a customer's profiles and count every fulfilment.
    The two product counts cover the favourite category only.
    """
    lifetime_metrics = orders.groupBy("customer_id").agg(
        count("*").alias("orders"),
        F.sum("revenue").alias("spent"),
        avg("revenue").alias("average"),
        F.min("ordered_at").alias("first_order_date"),
        F.max("ordered_at").alias("last_order_date"),
    )
    favourite_categories = (
        aggregate_category_purchases(orders, items)
        .groupBy("customer_id")
        .agg(
            min_by(
                struct("category", "units", "unique_products"),
                category_preference_sort_key(),
            ).alias("favourite")
        )
    )
    days_since_last_order, recency_score = (
        expr.alias(name) for name, expr in _recency_columns(today).items()
    )
    return (
        _with_full_name(customers)
        .select(*_CUSTOMER_COLUMNS, *_CUSTOMER_STATUS_COLUMNS)
        .join(lifetime_metrics, "customer_id", "left")
        .join(favourite_categories, "customer_id", "left")
        .select(
            *_CUSTOMER_COLUMNS,
            null_to_zero("orders").alias("total_orders"),
            null_to_zero("spent").alias("total_spent"),
            null_to_zero("average").alias("avg_order_value"),
            "first_order_date",
            "last_order_date",
            days_since_last_order,
            days_between("first_order_date", "last_order_date").alias(
                "customer_lifetime_days"
            ),
            *_CUSTOMER_STATUS_COLUMNS,
            col("favourite.category").alias("favorite_category"),
            null_to_zero("favourite.units").alias("total_products_purchased"),
            null_to_zero("favourite.unique_products").alias(
                "unique_products_purchased"
            ),
            recency_score,
            _rfm_score(
                *(col("orders") >= threshold for threshold in FREQUENCY_THRESHOLDS)
            ).alias("frequency_score"),
            _rfm_score(
                *(
                    round_to_cents("spent") >= threshold
                    for threshold in MONETARY_THRESHOLDS
                )
            ).alias("monetary_score"),
        )
    )
