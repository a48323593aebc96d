"""Customer cohort, lifetime value and purchase behaviour reports."""

from collections.abc import Mapping
from datetime import date
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    equal_null,
    first,
    floor,
    inline,
    isnotnull,
    lit,
    row_number,
    struct,
    try_divide,
)

from tillhouse.functions.clock import days_between, month_start, months_between
from tillhouse.functions.measures import nulls_last, null_to_zero, round_to_cents
from tillhouse.models import analytics
from tillhouse.models.staging import EVENT_SORT_KEY, PROFILE_COLUMNS, is_fulfilment
from tillhouse.operators import running
from tillhouse.sources.scratch import materialize

RFM_SCORE_COLUMNS = ("recency_score", "frequency_score", "monetary_score")


def customer_category_affinity(
    fct_orders: DataFrame, fct_order_items: DataFrame
) -> DataFrame:
    """Rank each customer's purchased categories by spend; rank 1 is their favourite."""
    rank_window = Window.partitionBy("customer_id").orderBy(
        analytics.category_preference_sort_key()
    )
    purchases = analytics.aggregate_category_purchases(fct_orders, fct_order_items)
    return purchases.withColumn("category_rank", row_number().over(rank_window))


def cohort_retention(fct_orders: DataFrame) -> DataFrame:
    """Compute the monthly retention rate of each cohort, defined by first order month.

    Orders are first deduplicated to one row per customer and month to bound the window partition size.
    """
    customer_months = fct_orders.select(
        "customer_id", month_start("ordered_at").alias("month")
    ).distinct()
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    return (
        customer_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            months_between("cohort_month", "month").alias("months_since"),
        )
        .agg(count("*").alias("active_customers"))
        .withColumn("cohort_size", first("active_customers").over(cohort_window))
        .withColumn("retention_rate", col("active_customers") / col("cohort_size"))
    )


def cohort_lifetime_value(fct_orders: DataFrame) -> DataFrame:
    """Compute cumulative revenue per customer for each cohort, defined by first order month and channel."""
    order_key = struct("ordered_at", nulls_last("acquisition_channel").alias("channel"))
    customer_months = fct_orders.groupBy(
        "customer_id", month_start("ordered_at").alias("month")
    ).agg(F.min(order_key).alias("first"), F.sum("revenue").alias("revenue"))
    cohort_window = Window.partitionBy("cohort_month", "first_channel").orderBy(
        "months_since"
    )
    return (
        customer_months.withColumn(
            "first", F.min("first").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            month_start("first.ordered_at").alias("cohort_month"),
            col("first.channel.value").alias("first_channel"),
            months_between("first.ordered_at", "month").alias("months_since"),
        )
        .agg(
            count("*").alias("active_customers"),
            null_to_zero(F.sum("revenue")).alias("revenue"),
        )
        .select(
            "cohort_month",
            "first_channel",
            "months_since",
            first("active_customers").over(cohort_window).alias("cohort_size"),
            "revenue",
            F.sum("revenue").over(cohort_window).alias("cumulative_revenue"),
        )
        .withColumn(
            "value_per_customer", col("cumulative_revenue") / col("cohort_size")
        )
    )


def rfm_crosstab(analytics_customer_summary: DataFrame) -> DataFrame:
    """Aggregate customers and spend by recency, frequency and monetary score (at most 27 combinations)."""
    return (
        analytics_customer_summary.groupBy(*RFM_SCORE_COLUMNS)
        .agg(
            count("*").alias("customers"),
            F.sum("total_orders").alias("total_orders"),
            F.sum("total_spent").alias("total_spent"),
        )
        .withColumn("avg_spent", col("total_spent") / col("customers"))
        .withColumn(
            "customer_share",
            col("customers") / F.sum("customers").over(Window.partitionBy()),
        )
    )


def customer_value_deciles(analytics_customer_summary: DataFrame) -> DataFrame:
    """Rank all customers by lifetime spend and add their decile and cumulative revenue share."""
    customers = materialize(
        analytics_customer_summary.select("customer_id", "total_spent")
    )
    customer_count, total_revenue = (
        customers.agg(expr).scalar() for expr in (count("*"), F.sum("total_spent"))
    )
    ranked = running.with_running_measures(
        customers,
        {
            "value_rank": running.row_number(),
            "spent_so_far": running.total("total_spent"),
        },
        order=[round_to_cents("total_spent").desc(), "customer_id"],
    )
    return ranked.select(
        "customer_id",
        "total_spent",
        "value_rank",
        (floor((col("value_rank") - 1) * 10 / customer_count) + 1)
        .cast("int")
        .alias("value_decile"),
        try_divide("spent_so_far", total_revenue).alias("cumulative_share"),
    )


def repurchase_intervals(fct_orders: DataFrame) -> DataFrame:
    """Number each customer's orders and add the days since the previous order, ignoring repeat fulfilments."""
    purchases = (
        fct_orders.filter(isnotnull("order_id"))
        .groupBy("customer_id", "order_id")
        .agg(F.min("ordered_at").alias("ordered_at"))
    )
    numbered = running.with_running_measures(
        purchases,
        {
            "order_number": running.row_number(),
            "previous_ordered_at": running.preceding_max("ordered_at"),
        },
        group=["customer_id"],
        order=["ordered_at", "order_id"],
    )
    return numbered.withColumn(
        "days_between", days_between("previous_ordered_at", "ordered_at")
    )


def customer_profile_changes(stg_events: DataFrame) -> DataFrame:
    """Return one row per email, name or country change between a customer's consecutive fulfilments.

    The customer dimension aggregates only the orders under the latest profile, so any of these changes
    can downgrade a customer's segment.
    """
    fulfilments = stg_events.filter(is_fulfilment()).select(
        "customer_id", *EVENT_SORT_KEY, *PROFILE_COLUMNS
    )
    measures = {
        "previous": running.preceding_max(struct(*EVENT_SORT_KEY, *PROFILE_COLUMNS))
    }
    with_previous = running.with_running_measures(
        fulfilments, measures, group=["customer_id"], order=EVENT_SORT_KEY
    )
    comparisons = array(
        *(
            F.expr(
                f"struct('{name}' AS column_name, previous.{name} AS old_value, {name} AS new_value)"
            )
            for name in PROFILE_COLUMNS
        )
    )
    return (
        with_previous.filter(isnotnull("previous"))
        .select(
            "customer_id",
            "event_id",
            col("event_at").alias("changed_at"),
            inline(comparisons),
        )
        .filter(~equal_null("old_value", "new_value"))
    )


def segment_migration(customers_by_date: Mapping[date, DataFrame]) -> DataFrame:
    """Count segment and status transitions between consecutive snapshots of the customer dimension.

    ``run_date`` is the date of the later snapshot. Segment and status are null where a snapshot lacks the customer.
    """

    def select_snapshot(snapshot_date: date, suffix: str) -> DataFrame:
        columns = (
            "customer_id",
            "customer_segment",
            "customer_activity_status",
            "total_spent",
        )
        snapshot = customers_by_date[snapshot_date].select(*columns)
        return snapshot.toDF(
            "customer_id", f"segment_{suffix}", f"status_{suffix}", f"spent_{suffix}"
        )

    transitions = (
        select_snapshot(previous_date, "before")
        .join(select_snapshot(run_date, "after"), "customer_id", "full")
        .withColumn("run_date", lit(run_date))
        for previous_date, run_date in pairwise(sorted(customers_by_date))
    )
    spend_change = null_to_zero(F.sum("spent_after")) - null_to_zero(
        F.sum("spent_before")
    )
    return (
        reduce(DataFrame.union, transitions)
        .groupBy(
            "run_date",
            "segment_before",
            "status_before",
            "segment_after",
            "status_after",
        )
        .agg(count("*").alias("customers"), spend_change.alias("change_in_spend"))
    )
