"""Intermediate models between staging and the star schema: sessions, purchase totals and line items.

All are plain aggregates or projections, so Spark partially aggregates hot keys, such as a crawler's
session or the guest customer, before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    posexplode,
    posexplode_outer,
)

from tillhouse.functions.clock import seconds_between
from tillhouse.functions.measures import first_non_null
from tillhouse.models.staging import (
    EVENT_SORT_KEY,
    PROFILE_COLUMNS,
    SESSION_ORIGIN_COLUMNS,
    parse_raw_order_items,
    basket_line,
    is_fulfilment,
)

SESSION_CONTEXT_COLUMNS = (
    "customer_id",
    "customer_country",
    *SESSION_ORIGIN_COLUMNS,
    "order_id",
    "total_amount",
)


def session_events(
    events: DataFrame, context: tuple[str, ...] = SESSION_CONTEXT_COLUMNS
) -> DataFrame:
    """Return each session's time range, event count, conversion flag and first non-null value per context column.

    Sessions are defined by ``session_id`` alone; there is no inactivity timeout.
    """
    return events.groupBy("session_id").agg(
        F.min("event_at").alias("session_start"),
        F.max("event_at").alias("session_end"),
        seconds_between(F.min("event_at"), F.max("event_at")).alias(
            "session_duration_seconds"
        ),
        count("*").alias("total_events"),
        (count_if(is_fulfilment()) > 0).cast("int").alias("_is_order_fulfilled"),
        *(first_non_null(name, *EVENT_SORT_KEY).alias(name) for name in context),
    )


def purchase_history(events: DataFrame, *more_aggregates: Column) -> DataFrame:
    """Aggregate fulfilled orders by customer and profile; a customer who changed email has two rows."""
    return (
        events.filter(is_fulfilment())
        .groupBy("customer_id", *PROFILE_COLUMNS)
        .agg(
            count_distinct("order_id").alias("total_orders"),
            F.sum("total_amount").alias("total_spent"),
            F.max("event_at").alias("last_order_date"),
            *more_aggregates,
        )
    )


def explode_order_lines(
    events: DataFrame, *keep_columns: str, keep_empty: bool = False
) -> DataFrame:
    """Explode the items array into typed line items alongside ``keep_columns``; unparseable values become null.

    With ``keep_empty``, rows without items are retained with a null ``line_number``.
    """
    explode_fn = posexplode_outer if keep_empty else posexplode
    # Convert types after exploding, so that only the fields used downstream are converted.
    items = events.select(
        "*", explode_fn(parse_raw_order_items()).alias("offset", "item")
    )
    lines = items.withColumn("line", basket_line(col("item"), col("offset")))
    return lines.select(
        *keep_columns, (col("offset") + 1).alias("line_number"), "line.*"
    )


def line_revenue() -> Column:
    """Return a line item's revenue: unit price times quantity."""
    return col("unit_price") * col("quantity")


def order_items_flattened(events: DataFrame) -> DataFrame:
    """Return one row per line item of every event, regardless of event type."""
    return explode_order_lines(
        events, "event_id", "order_id", "customer_id", "event_at", "event_type"
    ).drop("line_number")
