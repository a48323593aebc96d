"""Apply write requests to the customer summary: POST inserts, PUT updates and DELETE removes a customer.

Requests are deduplicated and applied in order of timestamp and request ID. Updates and deletes of
unknown customers are no-ops. Only inserts can be rejected, when the customer already exists.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tillhouse.models.catalog import MODELS
from tillhouse.operators import running
from tillhouse.operators.balance import skew_safe_join
from tillhouse.operators.merge import upsert
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse

SUMMARY_MODEL = "analytics_customer_summary"
EDITABLE_COLUMNS = ("customer_name", "customer_email", "customer_country")
REQUEST_SORT_KEY = ("requested_at", "request_id")


class EditResult(NamedTuple):
    """The updated customer summary and the rejected requests (None if the operation never rejects)."""

    customers: DataFrame
    rejected: DataFrame | None = None


type Edit = Callable[[DataFrame, DataFrame], EditResult]


def _is_http_method(method: str) -> Column:
    return col("http_method") == method


def _request_struct() -> Column:
    """Build a struct of a request's new values, with the sort key first so structs compare in request order."""
    return struct(*REQUEST_SORT_KEY, *EDITABLE_COLUMNS)


def _apply_request_values(customers: DataFrame, request_col: str) -> DataFrame:
    """Overwrite the editable columns from the ``request_col`` struct where it is present, including its null fields."""
    updates = {
        name: when(isnull(request_col), col(name)).otherwise(col(request_col)[name])
        for name in EDITABLE_COLUMNS
    }
    return customers.withColumns(updates)


def add(customers: DataFrame, requests: DataFrame) -> EditResult:
    """Insert the earliest POST request for each new customer ID, leaving non-editable columns null."""
    posts = requests.filter(_is_http_method("POST")).distinct()
    first_posts = (
        posts.groupBy("customer_id")
        .agg(F.min(_request_struct()).alias("first"))
        .select("customer_id", "first.*")
    )
    accepted = first_posts.join(customers, "customer_id", "left_anti")
    return EditResult(
        customers.unionByName(
            accepted.drop(*REQUEST_SORT_KEY), allowMissingColumns=True
        ),
        posts.join(accepted, "request_id", "left_anti"),
    )


def update(customers: DataFrame, requests: DataFrame) -> EditResult:
    """Overwrite name, email and country with each customer's latest PUT request."""
    latest_puts = (
        requests.filter(_is_http_method("PUT"))
        .groupBy("customer_id")
        .agg(F.max(_request_struct()).alias("put"))
    )
    return EditResult(
        _apply_request_values(
            customers.join(latest_puts, "customer_id", "left"), "put"
        ).select(*customers.columns)
    )


def delete(customers: DataFrame, requests: DataFrame) -> EditResult:
    """Apply the DELETE requests."""
    deleted_ids = (
        requests.filter(_is_http_method("DELETE")).select("customer_id").distinct()
    )
    return EditResult(customers.join(deleted_ids, "customer_id", "left_anti"))


def replay(customers: DataFrame, requests: DataFrame) -> EditResult:
    """Replay a mixed request log, with the same result as applying the requests sequentially.

    A customer always exists after a POST and never after a DELETE, so whether a POST is accepted depends
    only on the preceding POST or DELETE. Each final row is then derived from the latest accepted POST,
    the latest PUT and the latest DELETE. A customer's full history is never collected into one partition.
    """
    running_measures = {
        "previous": running.preceding_max(struct(*REQUEST_SORT_KEY, "http_method"))
    }
    posts_and_deletes = running.with_running_measures(
        requests.filter(_is_http_method("POST") | _is_http_method("DELETE")).distinct(),
        running_measures,
        group=["customer_id"],
        order=REQUEST_SORT_KEY,
    )
    existing_ids = customers.select("customer_id", lit(True).alias("is_stored"))
    customer_exists = coalesce(
        col("previous.http_method") == "POST", isnotnull("is_stored")
    )
    requests_with_state = skew_safe_join(
        posts_and_deletes, existing_ids, "customer_id", "left"
    )
    is_rejected = _is_http_method("POST") & customer_exists

    accepted_requests = (
        requests_with_state.filter(~is_rejected)
        .select(*requests.columns)
        .union(requests.filter(_is_http_method("PUT")))
    )
    latest_requests = accepted_requests.groupBy("customer_id").agg(
        *(
            F.max(when(_is_http_method(method), _request_struct())).alias(
                method.lower()
            )
            for method in ("POST", "PUT", "DELETE")
        )
    )
    latest_post = col("post")
    latest_delete = col("delete")
    never_deleted = customers.join(latest_requests, "customer_id", "left").filter(
        latest_delete.isNull()
    )
    inserted = latest_requests.filter(
        latest_post.isNotNull()
        & (latest_delete.isNull() | (latest_delete < latest_post))
    )
    inserted = inserted.select(
        "customer_id",
        *(greatest("post", "put")[name].alias(name) for name in EDITABLE_COLUMNS),
    )
    return EditResult(
        _apply_request_values(never_deleted, "put")
        .select(*customers.columns)
        .unionByName(inserted, allowMissingColumns=True),
        requests_with_state.filter(is_rejected).select(*requests.columns),
    )


def rejected_requests_table(warehouse: Warehouse) -> Table:
    """Return the table of POST requests rejected because the customer already existed."""
    return warehouse.table("logs", "rejected_customer_requests", "requested_at")


def store(warehouse: Warehouse, result: EditResult) -> None:
    """Upsert any rejected requests, then overwrite the customer summary table."""
    if result.rejected is not None:
        upsert(rejected_requests_table(warehouse), result.rejected, ["request_id"])
    MODELS[SUMMARY_MODEL].table(warehouse).replace(result.customers)


def edit_stored_customers(
    warehouse: Warehouse, edit_fn: Edit, requests: DataFrame
) -> None:
    """Apply ``add``, ``update``, ``delete`` or ``replay`` to the customer summary table.

    Rebuilding the summary discards all edits; ``replay`` the full log to restore them.
    """
    store(warehouse, edit_fn(MODELS[SUMMARY_MODEL].table(warehouse).read(), requests))
