"""Attribute revenue to the acquisition channels of a customer's touchpoints before each order."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, inline, isnotnull, lit, struct

from tillhouse.functions.measures import null_to_zero
from tillhouse.operators import running
from tillhouse.operators.balance import skew_safe_join
from tillhouse.sources.scratch import materialize

LOOKBACK = timedelta(days=30)
TOUCHES_PER_SLICE = 20_000
ATTRIBUTION_COLUMNS = ("first_touch_revenue", "last_touch_revenue", "linear_revenue")

# Row types in a customer's timeline, ordered so that both lookback window bounds are inclusive.
_WINDOW_OPENS, _TOUCH, _WINDOW_CLOSES = range(3)


def channel_attribution(
    stg_events: DataFrame,
    int_session_events: DataFrame,
    fct_orders: DataFrame,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Compute revenue per channel under first-touch, last-touch and linear attribution.

    A touchpoint is a customer's first event in a session. Orders with no touchpoint in their lookback
    window are attributed to the unknown (null) channel.

    Joining orders to touchpoints would be close to a cross join for the guest customer. Instead, each
    customer's touchpoints get sequence numbers, so a lookback window becomes a range of those numbers.
    Each order adds its linear share at the start of its range and subtracts it after the end. A running
    sum then gives each touchpoint the shares of all orders whose windows contain it.
    """
    timeline_df = materialize(
        _build_touchpoint_timeline(stg_events, int_session_events, fct_orders, lookback)
    )
    is_touchpoint = col("mark") == _TOUCH
    windows_df = (
        timeline_df.filter(~is_touchpoint)
        .groupBy("customer_id", "ordered_at")
        .agg(
            (F.min("number") + 1).alias("first"),
            F.max("number").alias("last"),
            F.max("revenue").alias("revenue"),
        )
    )
    has_touchpoints = col("first") <= col("last")
    attributed_df = _attribute_revenue_to_touchpoints(
        timeline_df.filter(is_touchpoint), windows_df.filter(has_touchpoints)
    )
    unattributed_df = windows_df.filter(~has_touchpoints).select(
        *(col("revenue").alias(name) for name in ATTRIBUTION_COLUMNS)
    )
    return (
        attributed_df.unionByName(unattributed_df, allowMissingColumns=True)
        .groupBy("acquisition_channel")
        .agg(*(null_to_zero(F.sum(name)).alias(name) for name in ATTRIBUTION_COLUMNS))
    )


def _build_touchpoint_timeline(
    events: DataFrame, sessions: DataFrame, orders: DataFrame, lookback: timedelta
) -> DataFrame:
    """Union touchpoints with each order's lookback window bounds, adding the running touchpoint count as ``number``."""
    session_starts_df = events.groupBy("customer_id", "session_id").agg(
        F.min("event_at").alias("time")
    )
    touchpoints_df = skew_safe_join(
        session_starts_df,
        sessions.select("session_id", "acquisition_channel"),
        "session_id",
        "left",
    )
    bounds = array(
        struct(
            (col("ordered_at") - lit(lookback)).alias("time"),
            lit(_WINDOW_OPENS).alias("mark"),
        ),
        struct(col("ordered_at").alias("time"), lit(_WINDOW_CLOSES).alias("mark")),
    )
    window_bounds_df = (
        orders.filter(isnotnull("revenue"))
        .groupBy("customer_id", "ordered_at")
        .agg(F.sum("revenue").alias("revenue"))
        .select("*", inline(bounds))
    )
    return running.with_running_measures(
        touchpoints_df.withColumn("mark", lit(_TOUCH)).unionByName(
            window_bounds_df, allowMissingColumns=True
        ),
        {"number": running.total((col("mark") == _TOUCH).cast("long"))},
        group=["customer_id"],
        order=["time", "mark", "session_id"],
    ).drop("time", "session_id")


def _attribute_revenue_to_touchpoints(
    touchpoints: DataFrame, windows: DataFrame
) -> DataFrame:
    """Return the channel and ``ATTRIBUTION_COLUMNS`` of each touchpoint in at least one lookback window."""
    revenue, zero = col("revenue"), lit(0.0)
    linear_share = revenue / (col("last") - col("first") + 1)

    def build_delta(
        seq_num: Column,
        first_touch: Column,
        last_touch: Column,
        share_delta: Column,
        window_delta: int,
    ) -> Column:
        values = (seq_num, first_touch, last_touch, share_delta, lit(window_delta))
        return struct(
            *(
                value.alias(name)
                for value, name in zip(values, ("number", *delta_columns))
            )
        )

    delta_columns = (*ATTRIBUTION_COLUMNS[:2], "share_change", "window_change")
    deltas = array(
        build_delta(col("first"), revenue, zero, linear_share, 1),
        build_delta(col("last"), zero, revenue, zero, 0),
        build_delta(col("last") + 1, zero, zero, -linear_share, -1),
    )
    deltas_df = (
        windows.select("customer_id", inline(deltas))
        .groupBy("customer_id", "number")
        .agg(*(F.sum(name).alias(name) for name in delta_columns))
    )
    running_totals_df = running.with_running_measures(
        touchpoints.select("customer_id", "number", "acquisition_channel").join(
            deltas_df, ["customer_id", "number"], "left"
        ),
        {
            "linear_revenue": running.total("share_change"),
            "windows": running.total("window_change"),
        },
        group=["customer_id"],
        order=["number"],
        slice_by=floor(col("number") / TOUCHES_PER_SLICE),
    )
    return running_totals_df.filter(col("windows") > 0).select(
        "acquisition_channel", *ATTRIBUTION_COLUMNS
    )
