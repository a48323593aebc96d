"""Build responses to lookup requests (request_id, endpoint, lookup_key). The log may contain duplicates."""

from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from tillhouse.functions.clock import parse_iso_date
from tillhouse.models.catalog import MODELS
from tillhouse.operators.balance import skew_safe_join
from tillhouse.operators.dedupe import get_latest_per_key
from tillhouse.reports.sales import daily_sales
from tillhouse.sources.frames import create_small_df
from tillhouse.sources.warehouse import Warehouse, get_partitions_for_days

ORDER_RESPONSE_COLUMNS = (
    "customer_id",
    "order_date",
    "total_order_value",
    "acquisition_channel",
)
CUSTOMER_RESPONSE_COLUMNS = (
    "customer_name",
    "customer_email",
    "customer_country",
    "total_orders",
    "total_spent",
    "last_order_date",
    "avg_order_value",
)


def _get_requested_keys(requests: DataFrame, endpoint: str, key_col: str) -> DataFrame:
    endpoint_requests = requests.filter(col("endpoint") == endpoint)
    return endpoint_requests.select(
        "request_id", col("lookup_key").alias(key_col)
    ).distinct()


def _build_responses(
    requested_keys: DataFrame, lookup_df: DataFrame, join_key: str
) -> DataFrame:
    joined = skew_safe_join(
        requested_keys, lookup_df.withColumn("found", lit(True)), join_key, "left"
    )
    return joined.select(
        "request_id",
        join_key,
        isnotnull("found").alias("found"),
        *lookup_df.drop(join_key).columns
    )


def look_up_orders(requests: DataFrame, analytics_orders: DataFrame) -> DataFrame:
    """Return one response per order request, using the latest row for orders fulfilled more than once."""
    sort_cols = [
        "ordered_at",
        "total_order_value",
        "customer_id",
        "acquisition_channel",
    ]
    lookup_df = get_latest_per_key(analytics_orders, ["order_id"], sort_cols).select(
        "order_id", *ORDER_RESPONSE_COLUMNS
    )
    return _build_responses(
        _get_requested_keys(requests, "orders", "order_id"), lookup_df, "order_id"
    )


def look_up_customers(requests: DataFrame, customer_summary: DataFrame) -> DataFrame:
    """Return one response per customer request, with profile and purchase totals."""
    lookup_df = customer_summary.select("customer_id", *CUSTOMER_RESPONSE_COLUMNS)
    return _build_responses(
        _get_requested_keys(requests, "customers", "customer_id"),
        lookup_df,
        "customer_id",
    )


def look_up_sales(requests: DataFrame, analytics_orders: DataFrame) -> DataFrame:
    """Return one response per daily sales request, with a ``status`` of ok, not_found or bad_date."""
    requested_dates = _get_requested_keys(requests, "sales", "order_date").withColumn(
        "order_date", parse_iso_date("order_date")
    )
    status = (
        when(isnull("order_date"), "bad_date")
        .when(col("found"), "ok")
        .otherwise("not_found")
    )
    responses = _build_responses(
        requested_dates, daily_sales(analytics_orders), "order_date"
    )
    return responses.withColumn("found", status).withColumnRenamed("found", "status")


class Endpoint(NamedTuple):
    """An endpoint's source model, lookup key column and batch lookup function."""

    model_name: str
    key: str
    answer: Callable[[DataFrame, DataFrame], DataFrame]


ENDPOINTS = {
    "orders": Endpoint("analytics_orders", "order_id", look_up_orders),
    "customers": Endpoint(
        "analytics_customer_summary", "customer_id", look_up_customers
    ),
    "sales": Endpoint("analytics_orders", "order_date", look_up_sales),
}


def look_up_keys(warehouse: Warehouse, endpoint: str, keys: Sequence[str]) -> DataFrame:
    """Look up a small set of keys, assigning request IDs starting at 1.

    Date keys use partition pruning. Other keys are pushed down as a scan filter, which skips
    most of each file because the files are sorted by the key column.
    """
    model_name, key_col, lookup_fn = ENDPOINTS[endpoint]
    table = MODELS[model_name].table(warehouse)
    df = table.read(
        get_partitions_for_days(table, _parse_valid_dates(keys))
        if key_col == MODELS[model_name].time_column
        else None
    )
    request_rows = [
        {"request_id": request_id, "endpoint": endpoint, "lookup_key": key}
        for request_id, key in enumerate(keys, 1)
    ]
    requests = create_small_df(
        df.sparkSession,
        request_rows,
        "request_id bigint, endpoint string, lookup_key string",
    )
    typed_keys = [lit(key).try_cast(df.schema[key_col].dataType) for key in keys]
    return lookup_fn(requests, df.filter(col(key_col).isin(typed_keys)))


def _parse_valid_dates(values: Sequence[str]) -> list[date]:
    dates = []
    for value in values:
        with suppress(ValueError):
            dates.append(date.fromisoformat(value))
    return dates
