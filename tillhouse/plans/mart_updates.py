"""Incremental updates that keep the fact, customer and wide tables identical to a full rebuild."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillhouse.models import analytics, marts
from tillhouse.models.catalog import MODELS
from tillhouse.models.staging import is_fulfilment
from tillhouse.operators.balance import skew_safe_join
from tillhouse.operators.merge import (
    replace_groups,
    prefiltered_semi_join,
    semi_join,
    anti_join,
)
from tillhouse.operators.sieve import split_by_keys
from tillhouse.plans import build, touches
from tillhouse.plans.incremental import stamped
from tillhouse.plans.run_log import RunLog
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import ScratchFolder
from tillhouse.sources.warehouse import Warehouse

MARTS = tuple(name for name, model in MODELS.items() if model.layer and model.reads)
# This model is written last, so its metadata serves as the checkpoint for all marts.
_SUMMARY_MODEL = "analytics_customer_summary"


def update_marts(warehouse: Warehouse, run_at: datetime, log: RunLog) -> str:
    """Refresh all ``MARTS`` from the staging table as of the run date. Returns "built", "updated" or "current".

    Falls back to a full rebuild if the marts don't exist, or if another job has modified them or staging since
    the last update. Each table is updated in one commit, and an interrupted run is completed by the next one.
    """
    staging_table = MODELS["stg_events"].table(warehouse)
    summary_table = MODELS[_SUMMARY_MODEL].table(warehouse)
    new_checkpoint = {
        "staging_version": staging_table.version,
        "today": run_at.date().isoformat(),
    }
    last_checkpoint = summary_table.notes.get("marts")
    changes_df = (
        touches.read_changes_since(
            warehouse, staging_table, last_checkpoint["staging_version"]
        )
        if last_checkpoint
        else None
    )
    if last_checkpoint == new_checkpoint:
        return "current"
    if changes_df is None:
        build.build_models(warehouse, MARTS, run_at, log)
    else:
        with ScratchFolder(warehouse.spark) as scratch:
            _apply_mart_updates(
                warehouse,
                staging_table.read(),
                changes_df,
                date.fromisoformat(last_checkpoint["today"]),
                run_at,
                scratch,
            )
    MODELS[_SUMMARY_MODEL].table(warehouse).annotate({"marts": new_checkpoint})
    return "built" if changes_df is None else "updated"


def _apply_mart_updates(
    warehouse: Warehouse,
    events_df: DataFrame,
    changes_df: DataFrame,
    last_run_date: date,
    run_at: datetime,
    scratch: ScratchFolder,
) -> None:
    """Recompute affected rows. Keys come from the change log and up-to-date tables, so a retry finds the same keys."""
    run_date = run_at.date()
    metadata = {"run_at": run_at.isoformat()}

    def read_model(name: str) -> DataFrame:
        return MODELS[name].table(warehouse).read()

    def union_keys(column: str, left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        return scratch.keep(
            left_df.select(column).union(right_df.select(column)).distinct()
        )

    def replace_rows(name: str, keys_df: DataFrame, df: DataFrame) -> None:
        replace_groups(MODELS[name].table(warehouse), keys_df, df, metadata)

    changed_fulfilments_df = changes_df.filter(is_fulfilment())
    session_ids_df = scratch.keep(changes_df.select("session_id").distinct())
    order_ids_df = scratch.keep(changed_fulfilments_df.select("order_id").distinct())
    stale_customers_df = read_model("dim_customers").filter(
        marts.activity_status(last_run_date) != marts.activity_status(run_date)
    )
    customer_ids_df = union_keys(
        "customer_id", changed_fulfilments_df, stale_customers_df
    )
    updated_customers_df = stamped(
        marts.dim_customers(
            prefiltered_semi_join(events_df.filter(is_fulfilment()), customer_ids_df),
            run_date,
        ),
        run_at,
    )
    run_concurrently(
        warehouse.spark,
        [
            partial(
                replace_rows,
                "fct_orders",
                session_ids_df,
                marts.fct_orders(prefiltered_semi_join(events_df, session_ids_df)),
            ),
            partial(
                replace_rows,
                "fct_order_items",
                order_ids_df,
                marts.fct_order_items(prefiltered_semi_join(events_df, order_ids_df)),
            ),
            partial(
                replace_rows, "dim_customers", customer_ids_df, updated_customers_df
            ),
        ],
    )

    # Expand the affected keys: wide rows denormalize customer totals, and line items count for every customer sharing an order ID.
    orders_df, items_df, customers_df = map(
        read_model, ("fct_orders", "fct_order_items", "dim_customers")
    )
    wide_order_ids_df = union_keys(
        "order_id",
        changed_fulfilments_df,
        prefiltered_semi_join(orders_df, session_ids_df).union(
            prefiltered_semi_join(orders_df, customer_ids_df)
        ),
    )
    summary_customer_ids_df = union_keys(
        "customer_id", customer_ids_df, prefiltered_semi_join(orders_df, order_ids_df)
    )
    wide_orders_df = scratch.keep(
        analytics.wide_orders(
            prefiltered_semi_join(orders_df, wide_order_ids_df), customers_df
        )
    )
    wide_items_df = analytics.wide_order_items(
        split_by_keys(items_df, wide_order_ids_df).suspects, wide_orders_df
    )
    customer_orders_df = scratch.keep(
        prefiltered_semi_join(orders_df, summary_customer_ids_df)
    )
    candidate_items_df = split_by_keys(
        items_df, customer_orders_df.select("order_id")
    ).suspects
    updated_summaries_df = analytics.customer_summary(
        semi_join(customers_df, summary_customer_ids_df),
        customer_orders_df,
        candidate_items_df,
        run_date,
    )
    remaining_summaries_df = analytics.with_recency(
        anti_join(read_model(_SUMMARY_MODEL), summary_customer_ids_df), run_date
    )
    run_concurrently(
        warehouse.spark,
        [
            partial(
                replace_rows, "analytics_orders", wide_order_ids_df, wide_orders_df
            ),
            partial(
                replace_rows, "analytics_order_items", wide_order_ids_df, wide_items_df
            ),
        ],
    )
    MODELS[_SUMMARY_MODEL].table(warehouse).replace(
        remaining_summaries_df.unionByName(updated_summaries_df), metadata
    )


def order_overview(warehouse: Warehouse) -> DataFrame:
    """Return wide orders enriched with the session's last change time, customer summary fields and line item totals."""
    orders_df, items_df, summary_df = (
        MODELS[name].table(warehouse).read()
        for name in ("analytics_orders", "analytics_order_items", _SUMMARY_MODEL)
    )
    item_totals_df = items_df.groupBy("order_id").agg(
        count("*").alias("item_rows"), F.sum("line_item_revenue").alias("item_revenue")
    )
    lookups = {
        "session_id": touches.get_session_change_times(
            warehouse, MODELS["stg_events"].table(warehouse)
        ),
        "customer_id": summary_df.select(
            "customer_id", "days_since_last_order", "favorite_category"
        ),
        "order_id": item_totals_df,
    }
    for join_key, lookup_df in lookups.items():
        orders_df = skew_safe_join(orders_df, lookup_df, join_key, "left")
    return orders_df.fillna({"item_rows": 0})
