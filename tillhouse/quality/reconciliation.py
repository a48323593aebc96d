"""Reconciliation checks between tables that should match."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, least, when

from tillhouse.functions.measures import round_to_cents
from tillhouse.models.intermediate import line_revenue, explode_order_lines
from tillhouse.models.staging import is_fulfilment

TOLERANCE = 0.005


def _any_value_differs(get_columns: Callable[[str], Sequence[Column]]) -> Column:
    """Return a null-safe predicate that is true if any column differs between the ``full`` and ``kept`` aliases."""
    return ~least(
        *(
            full.eqNullSafe(kept)
            for full, kept in zip(get_columns("full"), get_columns("kept"))
        )
    )


def lookback_losses(full: DataFrame, kept: DataFrame) -> DataFrame:
    """Find events missing or outdated in incremental staging (``kept``) compared with a full refresh (``full``)."""
    compare_columns = ("event_at", "event_type", "order_id", "total_amount")
    output_columns = ("event_at", "event_type", "total_amount")
    is_outdated = _any_value_differs(
        lambda side: [col(f"{side}.{name}") for name in compare_columns]
    )
    loss_type = when(isnull("kept.event_at"), "missing").when(is_outdated, "outdated")
    return (
        full.alias("full")
        .join(kept.alias("kept"), "event_id", "left")
        .select(
            "event_id",
            loss_type.alias("loss"),
            *(f"full.{name}" for name in output_columns),
            *(col(f"kept.{name}").alias(f"kept_{name}") for name in output_columns),
        )
        .filter(isnotnull("loss"))
    )


def customer_drift(full: DataFrame, kept: DataFrame) -> DataFrame:
    """Find customers that differ between the incremental dimension (``kept``) and a full refresh (``full``).

    Each customer is reported with the most severe type of drift that applies.
    """

    def get_totals(side: str) -> list[Column]:
        return [
            col(f"{side}.total_orders"),
            col(f"{side}.last_order_date"),
            round_to_cents(f"{side}.total_spent"),
        ]

    output_columns = {
        "orders": "total_orders",
        "spent": "total_spent",
        "status": "customer_activity_status",
    }
    drift_type = (
        when(isnull("kept.total_orders"), "missing")
        .when(isnull("full.total_orders"), "extra")
        .when(_any_value_differs(get_totals), "totals")
        .when(
            col("full.customer_activity_status")
            != col("kept.customer_activity_status"),
            "status",
        )
    )
    return (
        full.alias("full")
        .join(kept.alias("kept"), "customer_id", "full")
        .select(
            "customer_id",
            drift_type.alias("drift"),
            *(
                col(f"{side}.{column}").alias(f"{side}_{label}")
                for label, column in output_columns.items()
                for side in ("full", "kept")
            ),
        )
        .filter(isnotnull("drift"))
    )


def order_total_issues(stg_events: DataFrame) -> DataFrame:
    """Find fulfilments whose total doesn't match the sum of their line items.

    These cause discrepancies between the order and product reports.
    """
    lines_df = explode_order_lines(
        stg_events.filter(is_fulfilment()),
        "event_id",
        "order_id",
        "total_amount",
        keep_empty=True,
    )
    event_totals_df = lines_df.groupBy("event_id", "order_id", "total_amount").agg(
        F.sum(line_revenue()).alias("lines_total"),
        count("line_number").alias("line_count"),
        count(line_revenue()).alias("complete_lines"),
    )
    issue_type = (
        when(isnull("total_amount"), "no_total")
        .when(col("line_count") == 0, "no_lines")
        .when(col("complete_lines") < col("line_count"), "incomplete_line")
        .when(F.abs(col("total_amount") - col("lines_total")) > TOLERANCE, "mismatch")
    )
    return event_totals_df.select(
        "event_id",
        "order_id",
        issue_type.alias("issue"),
        "total_amount",
        "lines_total",
        "line_count",
    ).filter(isnotnull("issue"))
