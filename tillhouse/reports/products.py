"""Product and category sales reports. Metrics match the wide order line table, including repeat fulfilments."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    dense_rank,
    lag,
    row_number,
    struct,
    try_divide,
)

from tillhouse.functions.clock import to_calendar_date, month_start
from tillhouse.functions.measures import get_previous_period_value, round_to_cents
from tillhouse.models.analytics import aggregate_order_items
from tillhouse.models.staging import is_fulfilment
from tillhouse.operators import running

TOP_N_PRODUCTS = 3


def _units_and_revenue_aggregates() -> tuple[Column, Column]:
    return F.sum("units").alias("units"), F.sum("revenue").alias("revenue")


def product_performance(fct_orders: DataFrame, fct_order_items: DataFrame) -> DataFrame:
    """Return each product's latest name and category, sales metrics and revenue rank."""
    sales = aggregate_order_items(
        fct_orders,
        fct_order_items,
        ["customer_id"],
        ["product_id", "product_name", "category"],
    )
    metrics = sales.groupBy("product_id").agg(
        F.max(struct("last_ordered_at", "product_name", "category")).alias("latest"),
        count_distinct("order_id").alias("orders"),
        count_distinct("customer_id").alias("customers"),
        *_units_and_revenue_aggregates(),
        try_divide(F.sum("unit_prices"), F.sum("priced_lines")).alias("avg_unit_price"),
    )
    products = metrics.select(
        "product_id", "latest.product_name", "latest.category", *metrics.columns[2:]
    )
    return running.with_running_measures(
        products,
        {"revenue_rank": running.rank()},
        order=[round_to_cents("revenue").desc()],
    )


def top_products_daily(
    fct_orders: DataFrame, fct_order_items: DataFrame, top: int = TOP_N_PRODUCTS
) -> DataFrame:
    """Return the top products by revenue for each day and category, breaking ties by product id."""
    rank_window = Window.partitionBy("order_date", "category").orderBy(
        round_to_cents("revenue").desc(), "product_id"
    )
    valid_lines = fct_order_items.dropna(subset=["product_id", "line_item_revenue"])
    order_date = to_calendar_date("ordered_at").alias("order_date")
    return (
        aggregate_order_items(
            fct_orders, valid_lines, [order_date], ["category", "product_id"]
        )
        .groupBy("order_date", "category", "product_id")
        .agg(*_units_and_revenue_aggregates())
        .withColumn("product_rank", row_number().over(rank_window))
        .filter(col("product_rank") <= top)
        .select(
            "order_date", "category", "product_rank", "product_id", "units", "revenue"
        )
    )


def category_trends(fct_orders: DataFrame, fct_order_items: DataFrame) -> DataFrame:
    """Compute monthly sales, revenue share and previous-month revenue for each category."""
    month_total = F.sum("revenue").over(Window.partitionBy("month_start"))
    lag_window = Window.partitionBy("category").orderBy("month_start")
    previous_month = add_months("month_start", -1)
    return (
        aggregate_order_items(
            fct_orders,
            fct_order_items,
            [month_start("ordered_at").alias("month_start")],
            ["category"],
        )
        .groupBy("month_start", "category")
        .agg(count("*").alias("orders"), *_units_and_revenue_aggregates())
        .withColumn("revenue_share", try_divide("revenue", month_total))
        .withColumn(
            "previous_revenue",
            get_previous_period_value(
                "revenue", "month_start", previous_month, lag_window
            ),
        )
    )


def product_price_history(int_order_items_flattened: DataFrame) -> DataFrame:
    """Return each product's price periods, with units sold and the previous period's price (by start time).

    Periods are found with gaps and islands: one ends when the product has a day with sales but none at that price.
    Periods overlap if two prices were charged on the same day. Windows run over one row per product, day and price.
    """
    sales = (
        int_order_items_flattened.filter(is_fulfilment())
        .dropna(subset=["product_id", "unit_price"])
        .groupBy("product_id", to_calendar_date("event_at").alias("day"), "unit_price")
        .agg(F.min("event_at").alias("first_sold_at"), F.sum("quantity").alias("units"))
    )
    product_window = Window.partitionBy("product_id")
    price_window = Window.partitionBy("product_id", "unit_price")
    day_rank, price_day_rank = (
        dense_rank().over(window.orderBy("day"))
        for window in (product_window, price_window)
    )
    return (
        sales.withColumn("days_at_other_prices", day_rank - price_day_rank)
        .groupBy("product_id", "unit_price", "days_at_other_prices")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").alias("days_with_sales"),
            F.sum("units").alias("units"),
            F.min("first_sold_at").alias("first_sold_at"),
        )
        .withColumn(
            "previous_price",
            lag("unit_price").over(
                product_window.orderBy("first_sold_at", "unit_price")
            ),
        )
        .drop("days_at_other_prices", "first_sold_at")
    )
