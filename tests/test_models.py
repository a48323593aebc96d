"""Tests for the models' business rules, with one small example each. Customers and malformed records are synthetic."""

import json
from datetime import date, datetime, timedelta

import pytest

from tests.checking import rows_of
from tests.made_up import event, item, raw, create_staged_df
from tillhouse.models import intermediate, staging
from tillhouse.models.catalog import MODELS, TIERS, Models
from tillhouse.sources.scratch import materialize

TODAY = date(2026, 3, 1)
MIDNIGHT = datetime(2026, 3, 1)


@pytest.fixture
def models_of(spark):
    return lambda *records: Models.from_events(
        materialize(create_staged_df(spark, records)), TODAY
    )


def test_models_depend_only_on_upstream_tiers():
    upstream_models = set()
    for tier in TIERS:
        assert all(set(model.reads) <= upstream_models for model in tier)
        upstream_models |= {model.name for model in tier}
    assert upstream_models == set(MODELS)


def test_staging_keeps_latest_valid_delivery(spark):
    deliveries = [
        event("e", total_amount=1),
        event("e", total_amount="2.5"),
        event("e", total_amount="n/a"),
    ]
    assert rows_of(create_staged_df(spark, deliveries), "event_id", "total_amount") == [
        ("e", 2.5)
    ]


def test_correction_can_retract_fulfilment(spark):
    records = [
        event("gone"),
        event("gone", kind="order_cancelled"),
        event("back", kind=None),
        event("back"),
    ]
    deliveries_df = staging.filter_valid_deliveries(
        staging.parse(raw(spark, records), ["event_type"])
    )
    assert rows_of(
        staging.deduplicate_events(deliveries_df, staging.is_fulfilment()), "event_id"
    ) == [("back",)]


@pytest.mark.parametrize("columns", [staging.FIELDS, ()])
def test_invalid_rows_report_first_rejection_reason_regardless_of_selected_columns(
    spark, columns
):
    cases = [
        (None, "not_an_object"),
        (json.dumps([event("e")]), "not_an_object"),
        (event(None, at=None), "no_event_id"),
        (event("e", session=None, customer=None), "no_session_id"),
        (event("e", at="yesterday", tax="n/a"), "no_event_at"),
        (event("e", customer=None), "no_customer_id"),
        (event("e", shipping=True), "bad_amount"),
        (event("", at="1999-01-01T00:00:00", customer="", total_amount=-1), None),
    ]
    deliveries_df = staging.parse(raw(spark, [record for record, _ in cases]), columns)
    assert [row[1] for row in rows_of(deliveries_df, "file_row_number", "reason")] == [
        reason for _, reason in cases
    ]


def test_only_arrays_produce_line_items(models_of):
    empty_or_non_arrays = [None, [], item(), json.dumps([item()]), 4]
    edge_case_items = [
        item(17, "1.5", 2.5),
        item(17, "1.5", 2.5),
        None,
        "line",
        item(price="free", quantity=None),
    ]
    models = models_of(
        *(
            event(i, items=items)
            for i, items in enumerate([*empty_or_non_arrays, edge_case_items])
        )
    )
    assert rows_of(
        models["fct_order_items"],
        "order_id",
        "product_id",
        "quantity",
        "line_item_revenue",
    ) == [
        *[("o-5", None, None, None)] * 2,
        *[("o-5", "17", 3, 4.5)] * 2,
        ("o-5", "p1", None, None),
    ]


def test_order_is_attributed_to_first_non_null_channel_in_session(models_of):
    models = models_of(
        event("a", "2026-02-10T12:00:00.9", "product_view", channel=None),
        event("c", "2026-02-10T12:00:01", "cart_add", channel="Social"),
        event("b", "2026-02-10T12:00:01", "cart_add", channel="Search"),
        event("d", "2026-02-10T12:00:02.1", channel="Direct"),
    )
    assert rows_of(models["fct_orders"], "order_id", "acquisition_channel") == [
        ("o-d", "Search")
    ]
    columns = ("session_duration_seconds", "total_events", "_is_order_fulfilled")
    assert rows_of(models["int_session_events"], *columns) == [(2, 4, 1)]


def test_segment_and_score_thresholds(models_of):
    by_orders = [
        event(f"{count}-{n}", customer=f"orders {count:02}")
        for count in (4, 5, 10, 11)
        for n in range(count)
    ]
    by_days = [
        event(days, MIDNIGHT - timedelta(days), customer=f"days {days}")
        for days in (30, 31, 90, 91)
    ]
    by_spend = [
        event(spent, customer=f"spent {spent:07.2f}", total_amount=spent)
        for spent in (499.99, 500, 1000)
    ]
    summary = (
        models_of(*by_orders, *by_days, *by_spend)["analytics_customer_summary"]
        .orderBy("customer_id")
        .collect()
    )

    assert [
        (row.customer_activity_status, row.recency_score) for row in summary[:4]
    ] == [
        ("Active", "High"),
        ("Inactive", "Medium"),
        ("Inactive", "Medium"),
        ("Inactive", "Low"),
    ]
    assert [(row.customer_segment, row.frequency_score) for row in summary[4:8]] == [
        ("New", "Low"),
        ("Loyal", "Medium"),
        ("Loyal", "High"),
        ("VIP", "High"),
    ]
    assert [row.monetary_score for row in summary[8:]] == ["Low", "Medium", "High"]


def test_email_change_splits_purchase_history_but_not_customer_summary(models_of):
    models = models_of(
        event("a", email="old@shop.test"),
        event("b", email="old@shop.test"),
        event("c", email=None),
    )
    columns = ("customer_email", "total_orders")
    assert rows_of(models["int_customer_purchase_history"], *columns) == [
        (None, 1),
        ("old@shop.test", 2),
    ]
    assert rows_of(models["dim_customers"], *columns) == [(None, 1)]
    assert rows_of(models["analytics_customer_summary"], *columns) == [(None, 3)]


def test_nulls_propagate_to_derived_columns_in_wide_tables(models_of):
    sunday = "2026-02-08T23:59:59"
    models = models_of(
        event("e", sunday, shipping=None, total_amount=0, items=[item()])
    )
    columns = (
        "total_order_value",
        "customer_name",
        "order_day_of_week",
        "order_hour",
        "is_first_order",
    )
    assert rows_of(models["analytics_orders"], *columns) == [(None, None, 0, 23, True)]
    assert rows_of(models["analytics_order_items"], "pct_of_order_revenue") == [(None,)]


def test_order_fulfilled_twice_fans_out_to_four_rows_per_line_item(models_of):
    line_items = [item("p1", 1.0, 3, "Home"), item("p2", None, 2, "Toys")]
    models = models_of(
        *(
            event(event_id, order_id="o", total_amount=9, items=line_items)
            for event_id in "ab"
        )
    )
    item_rows = rows_of(
        models["analytics_order_items"], "product_id", "pct_of_order_revenue"
    )
    assert item_rows == [("p1", 33.33)] * 4 + [("p2", None)] * 4
    columns = (
        "favorite_category",
        "total_products_purchased",
        "unique_products_purchased",
    )
    assert rows_of(models["analytics_customer_summary"], *columns) == [("Toys", 8, 1)]


def test_product_id_format_is_independent_of_other_items_in_record(spark):
    line_item = item(100.0, price="1.5E3", quantity=2e7)
    baskets = {
        "clean": [line_item],
        "mixed": [line_item, 7, json.dumps(line_item)],
        "bracket": [line_item, item("[x")],
    }
    events_df = create_staged_df(
        spark, [event(event_id, items=items) for event_id, items in baskets.items()]
    )
    order_items_df = intermediate.order_items_flattened(events_df)
    assert rows_of(order_items_df, "product_id", "unit_price", "quantity") == [
        *[(None, None, None)] * 2,
        *[("100.0", None, 20_000_000)] * 3,
        ("[x", 10.0, 1),
    ]


def test_record_with_trailing_content_or_quoted_exponent_is_rejected(spark):
    records = [
        json.dumps(event("a")) + '],"x":[1',
        event("b", tax="1.5E3"),
        event("c", tax=1.5e20),
    ]
    assert [row.reason for row in staging.parse(raw(spark, records)).collect()] == [
        "not_an_object",
        "bad_amount",
        None,
    ]
