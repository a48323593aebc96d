"""Queries that compute each model from an extract. Materialized models are written and read back."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.extract import (
    CUSTOMER_FIELDS,
    LINE_FIELDS,
    MODEL_FIELDS,
    NOW,
    ORDER_FIELDS,
    TODAY,
    WIDE_ORDER_FIELDS,
    Extract,
)
from tillhouse.models import intermediate, staging
from tillhouse.models.catalog import MODELS, Models
from tillhouse.plans import build, incremental


def _materialize_model(extract: Extract, models: Models, name: str) -> DataFrame:
    warehouse = extract.new_warehouse()
    build.write_model(warehouse, name, models[name], NOW)
    return MODELS[name].table(warehouse).read().drop("updated_at")


def stg_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed event table: one row per event, from its latest valid delivery."""
    extract = Extract(spark, data_dir)
    warehouse = extract.new_warehouse()
    incremental.rebuild_staging(warehouse, extract.raw_events, NOW)
    return MODELS["stg_events"].table(warehouse).read().select(*staging.FIELDS)


def stg_events_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the quarantine table: raw rows that fail validation, each with its rejection reason."""
    extract = Extract(spark, data_dir)
    table = incremental.quarantine_table(extract.new_warehouse())
    table.replace(staging.invalid(staging.parse(extract.raw_events, columns=())))
    return table.read()


def int_session_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's time range, event count, conversion flag and context columns."""
    return intermediate.session_events(
        Extract(spark, data_dir).events(
            ["event_type", *intermediate.SESSION_CONTEXT_COLUMNS]
        )
    )


def int_customer_purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fulfilled orders by customer and profile."""
    return intermediate.purchase_history(
        Extract(spark, data_dir).fulfilments(CUSTOMER_FIELDS)
    )


def int_order_items_flattened(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per line item of every event."""
    return intermediate.order_items_flattened(
        Extract(spark, data_dir).events(LINE_FIELDS)
    )


def fct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order fact table: each fulfilment with its session's channel and device."""
    extract = Extract(spark, data_dir)
    return _materialize_model(extract, extract.models(ORDER_FIELDS), "fct_orders")


def fct_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the line item fact table: each fulfilled line item with its revenue."""
    extract = Extract(spark, data_dir)
    return _materialize_model(
        extract,
        Models.from_events(extract.fulfilments(LINE_FIELDS), TODAY),
        "fct_order_items",
    )


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension: each buyer's latest profile, totals, segment and activity status."""
    extract = Extract(spark, data_dir)
    return _materialize_model(
        extract,
        Models.from_events(extract.fulfilments(CUSTOMER_FIELDS), TODAY),
        "dim_customers",
    )


def analytics_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide order table."""
    extract = Extract(spark, data_dir)
    return _materialize_model(
        extract, extract.models(WIDE_ORDER_FIELDS), "analytics_orders"
    )


def analytics_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide line item table."""
    extract = Extract(spark, data_dir)
    return _materialize_model(
        extract, extract.models(MODEL_FIELDS), "analytics_order_items"
    )


def analytics_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide customer table."""
    extract = Extract(spark, data_dir)
    return _materialize_model(
        extract, extract.fulfilment_models(MODEL_FIELDS), "analytics_customer_summary"
    )
