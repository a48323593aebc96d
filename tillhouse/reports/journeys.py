"""Session conversion, funnel and order lifecycle reports."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    count_if,
    every,
    expr,
    get,
    isnotnull,
    lit,
    max_by,
    posexplode,
    struct,
    try_divide,
    when,
)

from tillhouse.functions.clock import seconds_between
from tillhouse.functions.measures import first_non_null, null_to_zero
from tillhouse.models.intermediate import line_revenue, explode_order_lines
from tillhouse.models.staging import (
    EVENT_SORT_KEY,
    ITEMS_COLUMN,
    SESSION_ORIGIN_COLUMNS,
    is_fulfilment,
)
from tillhouse.operators.balance import skew_safe_join
from tillhouse.sources.scratch import materialize

FUNNEL_STEPS = (
    "product_view",
    "cart_add",
    "checkout_start",
    "order_create",
    "order_paid",
    "order_fulfilled",
)
CART_EVENTS = ("cart_add", "checkout_start", "cart_abandon")
ORDERING_EVENTS = ("order_create", "order_paid", "order_fulfilled")
# Order milestone event types, in lifecycle order, mapped to their timestamp columns.
MILESTONES = {
    "order_create": "created_at",
    "order_paid": "paid_at",
    "order_fulfilled": "fulfilled_at",
    "order_cancelled": "cancelled_at",
}


def session_conversion(int_session_events: DataFrame) -> DataFrame:
    """Compute session conversion rate, average duration and average event count by channel and device."""
    return int_session_events.groupBy(*SESSION_ORIGIN_COLUMNS).agg(
        count("*").alias("sessions"),
        F.sum("_is_order_fulfilled").alias("converted_sessions"),
        avg("_is_order_fulfilled").alias("conversion_rate"),
        avg("session_duration_seconds").alias("avg_duration_seconds"),
        avg("total_events").alias("avg_events"),
    )


def campaign_performance(stg_events: DataFrame) -> DataFrame:
    """Aggregate sessions, orders and revenue by campaign, attributing each session to its first non-null campaign.

    The events must have been staged with the extra column ``campaign``.
    """
    sessions = stg_events.groupBy("session_id").agg(
        first_non_null("campaign", *EVENT_SORT_KEY).alias("campaign"),
        count_if(is_fulfilment()).alias("orders"),
        F.sum(when(is_fulfilment(), col("total_amount"))).alias("revenue"),
    )
    return (
        sessions.filter(isnotnull("campaign"))
        .groupBy("campaign")
        .agg(
            count("*").alias("sessions"),
            count_if(col("orders") > 0).alias("converted_sessions"),
            F.sum("orders").alias("orders"),
            null_to_zero(F.sum("revenue")).alias("revenue"),
        )
        .withColumn("conversion_rate", col("converted_sessions") / col("sessions"))
        .withColumn("revenue_per_session", col("revenue") / col("sessions"))
    )


def conversion_funnel(stg_events: DataFrame) -> DataFrame:
    """Count sessions per channel that reach each of ``FUNNEL_STEPS`` in order; equal timestamps count as in order.

    Crawler sessions are too large to sort in a single partition. Instead, each step joins its events to the
    sessions that reached the previous step and keeps the earliest event at or after that step's timestamp.
    Each step is materialized so that its join runs only once. ``stg_events`` is scanned once per step.
    """
    reached = stg_events.groupBy("session_id").agg(
        first_non_null("acquisition_channel", *EVENT_SORT_KEY).alias(
            "acquisition_channel"
        ),
        F.min(when(col("event_type") == FUNNEL_STEPS[0], col("event_at"))).alias(
            "reached_at"
        ),
    )
    step_dfs = [materialize(reached)]
    for step in FUNNEL_STEPS[1:]:
        step_events = stg_events.filter(col("event_type") == step).select(
            "session_id", "event_at"
        )
        valid_events = skew_safe_join(step_events, step_dfs[-1], "session_id").filter(
            "event_at >= reached_at"
        )
        reached = valid_events.groupBy("session_id", "acquisition_channel").agg(
            F.min("event_at").alias("reached_at")
        )
        step_dfs.append(materialize(reached))

    session_steps = reduce(
        DataFrame.union,
        (df.withColumn("place", lit(index)) for index, df in enumerate(step_dfs)),
    )
    step_counts = (
        expr(f"count(reached_at) FILTER (WHERE place = {index})")
        for index in range(len(FUNNEL_STEPS))
    )
    channel_counts = session_steps.groupBy("acquisition_channel").agg(
        array(*step_counts).alias("counts")
    )
    index = col("place")
    return channel_counts.select(
        "*", posexplode(lit(list(FUNNEL_STEPS))).alias("place", "step_name")
    ).select(
        "acquisition_channel",
        (index + 1).alias("step_number"),
        "step_name",
        get("counts", index).alias("sessions"),
        try_divide(get("counts", index), get("counts", index - 1)).alias("step_rate"),
    )


def cart_abandonment(stg_events: DataFrame) -> DataFrame:
    """Compute cart counts, abandonment rate and abandoned value per product from each session's final cart."""
    is_cart = col("event_type").isin(*CART_EVENTS)
    is_ordering = col("event_type").isin(*ORDERING_EVENTS)
    carts = (
        stg_events.filter(is_cart | is_ordering)
        .groupBy("session_id")
        .agg(
            max_by(ITEMS_COLUMN, when(is_cart, struct(*EVENT_SORT_KEY))).alias(
                ITEMS_COLUMN
            ),
            every(is_cart).alias("is_abandoned"),
        )
    )
    cart_products = (
        explode_order_lines(carts, "session_id", "is_abandoned")
        .filter(isnotnull("product_id"))
        .groupBy("session_id", "is_abandoned", "product_id")
        .agg(F.sum(line_revenue()).alias("value"))
    )
    return cart_products.groupBy("product_id").agg(
        count("*").alias("carts"),
        count_if("is_abandoned").alias("abandoned_carts"),
        (count_if("is_abandoned") / count("*")).alias("abandonment_rate"),
        null_to_zero(F.sum(when(col("is_abandoned"), col("value")))).alias(
            "abandoned_value"
        ),
    )


def order_lifecycle(stg_events: DataFrame) -> DataFrame:
    """Return each order's earliest timestamp per milestone, latest status, and payment and fulfilment durations."""
    event_type = col("event_type")
    milestone_rank = array_position(lit(list(MILESTONES)), event_type)
    return (
        stg_events.filter(isnotnull("order_id") & event_type.isin(*MILESTONES))
        .groupBy("order_id")
        .agg(
            *(
                F.min(when(event_type == event, col("event_at"))).alias(name)
                for event, name in MILESTONES.items()
            ),
            max_by(event_type, struct("event_at", milestone_rank)).alias(
                "latest_event_type"
            ),
        )
        .withColumn("seconds_to_pay", seconds_between("created_at", "paid_at"))
        .withColumn("seconds_to_fulfil", seconds_between("paid_at", "fulfilled_at"))
    )
