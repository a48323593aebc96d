"""Test batched write requests against a sequential reference implementation. Customer data is synthetic."""

import random
from datetime import datetime, timedelta

import pytest

from tests.checking import sort_rows, rows_of
from tests.made_up import create_df
from tillhouse.extract import TABLES
from tillhouse.serving import edits

CUSTOMER_SCHEMA = "customer_id string, customer_name string, customer_email string, customer_country string, orders int"


def apply_requests_sequentially(
    customers: list[tuple], requests: list[tuple]
) -> tuple[list[tuple], list[tuple]]:
    customers_by_id = {row[0]: row for row in customers}
    rejected = []
    for request_id, _, method, customer_id, *values in sorted(
        set(requests), key=lambda row: (row[1], row[0])
    ):
        if method == "POST" and customer_id in customers_by_id:
            rejected.append((request_id,))
        elif method == "POST":
            customers_by_id[customer_id] = (customer_id, *values, None)
        elif method == "PUT" and customer_id in customers_by_id:
            customers_by_id[customer_id] = (
                customer_id,
                *values,
                customers_by_id[customer_id][-1],
            )
        elif method == "DELETE":
            customers_by_id.pop(customer_id, None)
    return sort_rows(customers_by_id.values()), sort_rows(rejected)


@pytest.mark.parametrize(
    ("edit", "methods"),
    [
        (edits.add, "POST"),
        (edits.update, "PUT"),
        (edits.delete, "DELETE"),
        (edits.replay, "POST PUT DELETE"),
    ],
)
def test_batch_edit_matches_sequential_requests(spark, many_tasks, edit, methods):
    rng = random.Random(4)

    def build_request(request_id: int) -> tuple:
        customer_id = rng.choice(
            ["c0", "c0", f"c{rng.randrange(90)}", f"c{rng.randrange(90)}", "C1", ""]
        )
        method = rng.choice(["POST", "PUT", "DELETE", "post"])
        requested_at = datetime(2026, 3, 1) + timedelta(seconds=rng.randrange(30))
        return (
            request_id,
            requested_at,
            method,
            customer_id,
            rng.choice([None, f"name {request_id}"]),
            "",
            None,
        )

    customers = [(f"c{i}", "Ann", "ann@shop.test", "DE", i) for i in range(0, 90, 2)]
    requests = [build_request(request_id) for request_id in range(700)]
    requests += requests[::7]
    result = edit(
        create_df(spark, customers, CUSTOMER_SCHEMA),
        create_df(spark, requests, TABLES["customer_requests"]),
    )

    expected_customers, expected_rejected = apply_requests_sequentially(
        customers, [row for row in requests if row[2] in methods.split()]
    )
    assert rows_of(result.customers) == expected_customers
    assert (
        rows_of(result.rejected, "request_id") if result.rejected else []
    ) == expected_rejected
