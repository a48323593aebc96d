"""Run an extract's lookup and write request logs against its wide tables."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.extract import MODEL_FIELDS, WIDE_ORDER_FIELDS, Extract
from tillhouse.models.catalog import MODELS
from tillhouse.serving import edits, lookups
from tillhouse.serving.edits import SUMMARY_MODEL


def order_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each order request."""
    extract = Extract(spark, data_dir)
    models = extract.models(WIDE_ORDER_FIELDS)
    return lookups.look_up_orders(
        extract.read("lookup_requests"), models["analytics_orders"]
    )


def customer_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each customer request."""
    extract = Extract(spark, data_dir)
    models = extract.fulfilment_models(MODEL_FIELDS)
    return lookups.look_up_customers(
        extract.read("lookup_requests"), models[SUMMARY_MODEL]
    )


def daily_sales_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each daily sales request."""
    extract = Extract(spark, data_dir)
    models = extract.models(WIDE_ORDER_FIELDS)
    return lookups.look_up_sales(
        extract.read("lookup_requests"), models["analytics_orders"]
    )


def _build_edited_summary(extract: Extract, edit_fn: edits.Edit) -> DataFrame:
    warehouse = extract.new_warehouse()
    MODELS[SUMMARY_MODEL].table(warehouse).replace(
        extract.fulfilment_models(MODEL_FIELDS)[SUMMARY_MODEL]
    )
    edits.edit_stored_customers(warehouse, edit_fn, extract.read("customer_requests"))
    edited_summary = MODELS[SUMMARY_MODEL].table(warehouse).read()
    return edited_summary.select(
        "customer_id",
        *edits.EDITABLE_COLUMNS,
        "customer_first_name",
        "total_orders",
        "total_spent"
    )


def customer_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored customer summary after applying the logged inserts."""
    return _build_edited_summary(Extract(spark, data_dir), edits.add)


def customer_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored customer summary after applying the logged updates."""
    return _build_edited_summary(Extract(spark, data_dir), edits.update)


def customer_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored customer summary after applying the logged deletes."""
    return _build_edited_summary(Extract(spark, data_dir), edits.delete)


def customer_requests_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored customer summary after replaying all logged inserts, updates and deletes in order."""
    return _build_edited_summary(Extract(spark, data_dir), edits.replay)
