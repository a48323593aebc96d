"""Test reports and audits against hand-computed results on synthetic events: ties, null groups and boundary values."""

from datetime import date, datetime, timedelta

import pytest

from tests.checking import assert_same_rows, rows_of
from tests.made_up import event, create_df, item, raw, create_staged_df
from tillhouse.catalog import REPORTS
from tillhouse.models import intermediate, marts, staging
from tillhouse.models.catalog import MODELS, Models
from tillhouse.quality import audits
from tillhouse.reports import (
    baskets,
    customers,
    estimates,
    finance,
    identity,
    journeys,
    products,
    sales,
)
from tillhouse.sources.scratch import materialize

NOVEMBER = date(2025, 11, 1)
JANUARY = date(2026, 1, 1)
FEBRUARY = date(2026, 2, 1)
MARCH = date(2026, 3, 1)
NOON = datetime(2026, 2, 10, 12)
DAY = timedelta(days=1)
HOUR = timedelta(hours=1)
SECOND = timedelta(seconds=1)
FULFILLED_EVENT_TYPE = "order_fulfilled"

# Ann has one order on each side of the January/February boundary. Bob ties with Ann on total spend and has a null
# channel. Cy's older order has a null total and price. Dee adds items to a cart but never orders.
SAMPLE_EVENTS = [
    event(
        event_id,
        event_at,
        event_type,
        customer=event_id[:-1],
        session=event_id,
        channel=channel,
        total_amount=total,
        items=line_items,
    )
    for event_id, event_at, event_type, channel, total, line_items in [
        (
            "ann1",
            "2026-01-31T23:50:00",
            FULFILLED_EVENT_TYPE,
            "Email",
            100,
            [item("mug", 10, 4), item("toy", 20, 3, "Toys")],
        ),
        (
            "ann2",
            "2026-02-01T00:10:00",
            FULFILLED_EVENT_TYPE,
            "Search",
            30,
            [item("mug", 10, 1), item("toy", 20, 1, "Toys")],
        ),
        (
            "bob1",
            "2026-02-01T00:20:00",
            FULFILLED_EVENT_TYPE,
            None,
            130,
            [item("mug", 12, 5), item("toy", 20, 3, "Toys")],
        ),
        (
            "cy1",
            "2025-11-15T12:00:00",
            FULFILLED_EVENT_TYPE,
            "email",
            None,
            [item("pen", None, 2, None)],
        ),
        (
            "dee1",
            "2026-02-01T09:00:00",
            "cart_add",
            "Email",
            None,
            [item("mug", 10, 2), item("mug", 10, 1)],
        ),
    ]
]

# Report name -> (filter condition, selected columns, expected rows).
EXPECTED = {
    "daily_sales": (
        "order_date != '2026-01-31'",
        "total_revenue, total_orders, avg_order_value, top_channel",
        [(None, 1, None, "email"), (166.0, 2, 83.0, "Search")],
    ),
    "revenue_by_segment": (
        "true",
        "customer_segment, orders, customers, avg_revenue",
        [("New", 4, 3, 260 / 3)],
    ),
    "channel_performance": (
        "true",
        "acquisition_channel, sessions, orders, avg_revenue, revenue_per_session",
        [
            (None, 1, 1, 130, 130),
            ("Email", 2, 1, 100, 50),
            ("Search", 1, 1, 30, 30),
            ("email", 1, 1, None, 0),
        ],
    ),
    "first_vs_repeat": (
        "month_start = '2026-02-01'",
        "is_first_order, order_share",
        [(False, 0.5), (True, 0.5)],
    ),
    "order_trends": (
        "grain = 'month'",
        "period_start, revenue, previous_revenue, year_to_date_revenue",
        [
            (NOVEMBER, 0.0, None, 0.0),
            (JANUARY, 100.0, None, 100.0),
            (FEBRUARY, 160.0, 100.0, 260.0),
        ],
    ),
    "order_weekday_hour": (
        "orders > 0 OR order_day_of_week + order_hour = 1",
        "order_day_of_week, order_hour, orders, avg_revenue",
        [
            (0, 0, 2, 80.0),
            (0, 1, 0, None),
            (1, 0, 0, None),
            (6, 12, 1, None),
            (6, 23, 1, 100.0),
        ],
    ),
    "revenue_dashboard_totals": (
        "total_level >= 13 AND acquisition_channel IS NULL",
        "total_level, orders, customers, revenue",
        [(13, 1, 1, 130.0), (14, 4, 3, 260.0), (15, 4, 3, 260.0)],
    ),
    "product_performance": (
        "true",
        "product_id, customers, units, revenue, avg_unit_price, revenue_rank",
        [
            ("toy", 2, 7, 140.0, 20.0, 1),
            ("mug", 2, 10, 110.0, 32 / 3, 2),
            ("pen", 1, 2, None, None, 3),
        ],
    ),
    "category_trends": (
        "month_start != '2026-01-01'",
        "category, orders, revenue_share, previous_revenue",
        [
            (None, 1, None, None),
            ("Home", 2, 70 / 150, 40.0),
            ("Toys", 2, 80 / 150, 60.0),
        ],
    ),
    "basket_pairs": (
        "true",
        "product_a, product_b, pair_orders, support, lift",
        [("mug", "toy", 3, 0.75, 4 / 3)],
    ),
    "frequent_product_sets": (
        "true",
        "product_ids, orders",
        [(["mug"], 3), (["mug", "toy"], 3), (["toy"], 3)],
    ),
    "customer_category_affinity": (
        "category_rank = 1",
        "customer_id, category, revenue",
        [("ann", "Toys", 80.0), ("bob", "Home", 60.0), ("cy", None, None)],
    ),
    "cohort_retention": (
        "true",
        "cohort_month, months_since, retention_rate",
        [(NOVEMBER, 0, 1.0), (JANUARY, 0, 1.0), (JANUARY, 1, 1.0), (FEBRUARY, 0, 1.0)],
    ),
    "cohort_lifetime_value": (
        "true",
        "first_channel, months_since, value_per_customer",
        [(None, 0, 130.0), ("Email", 0, 100.0), ("Email", 1, 130.0), ("email", 0, 0.0)],
    ),
    "rfm_crosstab": (
        "true",
        "recency_score, total_orders, customer_share",
        [("High", 3, 2 / 3), ("Low", 1, 1 / 3)],
    ),
    "customer_value_deciles": (
        "true",
        "customer_id, value_rank, value_decile, cumulative_share",
        [("ann", 1, 1, 0.5), ("bob", 2, 4, 1.0), ("cy", 3, 7, 1.0)],
    ),
    "repurchase_intervals": (
        "customer_id = 'ann'",
        "order_number, days_between",
        [(1, None), (2, 1)],
    ),
    "session_conversion": (
        "true",
        "acquisition_channel, conversion_rate",
        [(None, 1.0), ("Email", 0.5), ("Search", 1.0), ("email", 1.0)],
    ),
    "cart_abandonment": (
        "true",
        "product_id, carts, abandoned_carts, abandoned_value",
        [("mug", 1, 1, 30.0)],
    ),
    "channel_attribution": (
        "true",
        "acquisition_channel, first_touch_revenue, last_touch_revenue, linear_revenue",
        [
            (None, 130.0, 130.0, 130.0),
            ("Email", 130.0, 100.0, 115.0),
            ("Search", 0.0, 30.0, 15.0),
        ],
    ),
    "stray_spellings": (
        "true",
        "spelling, events, usual_spelling, usual_events",
        [("email", 1, "Email", 2)],
    ),
    "customer_count_and_sample": (
        "true",
        "row_count, customer_id, total_spent",
        [(3, "ann", 130.0)],
    ),
    "order_total_issues": (
        "true",
        "issue, lines_total",
        [("mismatch", 120.0), ("no_total", None)],
    ),
}


@pytest.fixture(scope="module")
def shop(spark) -> Models:
    model_dfs = {"stg_events": materialize(create_staged_df(spark, SAMPLE_EVENTS))}
    for name in list(MODELS)[1:]:
        model_dfs[name] = materialize(Models(MARCH, model_dfs.get).compute(name))
    return Models(MARCH, model_dfs.get)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(shop, name):
    condition, columns, expected_rows = EXPECTED[name]
    assert_same_rows(
        shop.feed(REPORTS[name])
        .filter(condition)
        .select(columns.split(", "))
        .collect(),
        expected_rows,
    )


def test_daily_sales_exactly_at_alert_threshold_are_normal(spark):
    def get_alerts(eighth_day_revenue: float) -> list[tuple]:
        daily_revenue = [(JANUARY + i * DAY, 4.0) for i in range(7)] + [
            (JANUARY + 7 * DAY, eighth_day_revenue)
        ]
        orders_df = create_df(
            spark, daily_revenue, "order_date date, total_order_value double"
        )
        return rows_of(
            sales.daily_sales_alerts(orders_df, JANUARY + 8 * DAY), "baseline", "alert"
        )

    assert list(map(get_alerts, [2.01, 2, 0.5, 0.49])) == [
        [(1, level)] for level in ("high", "normal", "normal", "low")
    ]


def test_top_products_limits_to_three_and_breaks_ties_by_id(spark):
    line_items = [
        item("d", 5),
        item("c", 5),
        item("b", 5),
        item("z", 9),
        item("free", None),
        item(None, 99),
    ]
    events_df = materialize(create_staged_df(spark, [event("e", items=line_items)]))
    top_products_df = products.top_products_daily(
        marts.fct_orders(events_df), marts.fct_order_items(events_df)
    )
    assert rows_of(top_products_df, "product_rank", "product_id") == [
        (1, "z"),
        (2, "b"),
        (3, "c"),
    ]
    assert baskets.basket_pairs(marts.fct_order_items(events_df)).isEmpty()


def test_price_history_groups_units_by_unit_price(spark):
    purchases = [
        (0, 10, 1),
        (24, 10, 2),
        (25, 8, 4),
        (72, 10, 8),
        (96, 12, 16),
        (120, 10, 32),
    ]
    records = [
        event(hours, NOON + hours * HOUR, items=[item("mug", price, units)])
        for hours, price, units in purchases
    ]
    history_df = products.product_price_history(
        intermediate.order_items_flattened(create_staged_df(spark, records))
    )
    assert [
        row[1:]
        for row in rows_of(
            history_df, "first_day", "unit_price", "units", "previous_price"
        )
    ] == [
        (10, 11, None),
        (8, 4, 10),
        (12, 16, 8),
        (10, 32, 12),
    ]


def test_net_revenue_excludes_duplicates_and_orders_that_remain_cancelled(spark):
    order_events = [
        ("twice", 0, 1),
        ("twice", 1, 2),
        ("cancelled", 0, 4),
        ("cancelled", 0, None),
        ("restored", 0, None),
    ]
    order_events += [("restored", 1, 8), (None, 0, 16), (None, 1, 32)]
    records = [
        event(
            i,
            NOON + hours * HOUR,
            FULFILLED_EVENT_TYPE if total else "order_cancelled",
            order_id=order_id,
            total_amount=total,
        )
        for i, (order_id, hours, total) in enumerate(order_events)
    ]
    assert rows_of(finance.net_revenue(create_staged_df(spark, records))) == [
        (FEBRUARY, 6, 63, 2, 4, 57)
    ]


def test_segment_migration_compares_consecutive_runs(spark):
    events_df = materialize(
        create_staged_df(spark, [event("e", "2026-01-20T12:00:00")])
    )
    events_by_run = {JANUARY: events_df.limit(0), FEBRUARY: events_df, MARCH: events_df}
    migration_df = customers.segment_migration(
        {
            run_date: marts.dim_customers(df, run_date)
            for run_date, df in events_by_run.items()
        }
    )
    assert rows_of(migration_df) == [
        (FEBRUARY, None, None, "New", "Active", 1, 10),
        (MARCH, "New", "Active", "New", "Inactive", 1, 0),
    ]


def test_funnel_allows_tied_timestamps_and_stops_at_missing_step(spark):
    steps = [
        ("tied", 0, "product_view"),
        ("tied", 0, "cart_add"),
        ("tied", 1, "order_create"),
    ]
    steps += [
        ("backwards", 1, "product_view"),
        ("backwards", 0, "cart_add"),
        ("no view", 0, "cart_add"),
    ]
    records = [
        event(i, NOON + hours * HOUR, event_type, session=session_id, channel=None)
        for i, (session_id, hours, event_type) in enumerate(steps)
    ]
    funnel_df = journeys.conversion_funnel(
        materialize(create_staged_df(spark, records))
    )
    first_steps = rows_of(funnel_df, "step_number", "sessions", "step_rate")[:4]
    assert first_steps == [(1, 2, None), (2, 1, 0.5), (3, 0, 0), (4, 0, None)]


def test_order_lifecycle_picks_later_milestone_on_timestamp_tie(spark):
    milestones = [
        ("order_create", 5),
        ("order_paid", 2),
        ("order_cancelled", 9),
        ("order_fulfilled", 9),
    ]
    records = [
        event(event_type, NOON + seconds * SECOND, event_type, order_id="o")
        for event_type, seconds in milestones
    ]
    lifecycle_df = journeys.order_lifecycle(create_staged_df(spark, records))
    (order,) = rows_of(
        lifecycle_df, "latest_event_type", "seconds_to_pay", "seconds_to_fulfil"
    )
    assert order == ("order_cancelled", -3, 7)


def test_attributes_session_to_first_campaign(spark):
    records = [
        event("a", NOON, "product_view", campaign="first"),
        event("b", NOON + HOUR, campaign="second"),
    ]
    events_df = staging.filter_valid_deliveries(
        staging.parse(
            raw(spark, [*records, event("c", session="none")]),
            extra=staging.CAMPAIGN_COLUMNS,
        )
    )
    assert rows_of(
        journeys.campaign_performance(events_df), "campaign", "sessions", "revenue"
    ) == [("first", 1, 10)]


def test_emails_link_customers_transitively_excluding_guest(spark):
    customer_emails = [
        ("a", "x@t"),
        ("b", " X@t"),
        ("b", "y@t"),
        ("c", "y@t"),
        ("cust_guest", "y@t"),
        ("d", ""),
        ("e", ""),
    ]
    events_df = create_staged_df(
        spark,
        [
            event(i, NOON, customer=customer_id, email=email)
            for i, (customer_id, email) in enumerate(customer_emails)
        ],
    )
    groups = rows_of(identity.customer_identity_groups(events_df), "group_id")
    assert [group for (group,) in groups] == ["a", "a", "a", "cust_guest", "d", "e"]
    changes = rows_of(
        customers.customer_profile_changes(events_df),
        "customer_id",
        "old_value",
        "new_value",
    )
    assert changes == [("b", " X@t", "y@t")]


def test_delay_bands_are_inclusive_and_duplicates_count_distinct_versions(spark):
    delays = [-SECOND, 0 * SECOND, HOUR, HOUR, HOUR + SECOND, 3 * DAY, 3 * DAY + SECOND]
    raw_df = raw(spark, [event("e", NOON - delay) for delay in delays], NOON)
    assert rows_of(
        audits.arrival_delays(raw_df), "delay_band", "deliveries", "first_deliveries"
    ) == [
        ("beyond_3d", 1, 0),
        ("early", 1, 1),
        ("within_1d", 1, 0),
        ("within_1h", 3, 0),
        ("within_3d", 1, 0),
    ]
    assert rows_of(
        audits.repeated_events(raw_df), "deliveries", "files", "versions"
    ) == [(7, 1, 6)]


def test_raw_profiling_extracts_fields_only_from_valid_json_objects(spark):
    raw_df = raw(
        spark,
        [
            '{"event_type": 7, "a": {"b": "1", "c": {"d": 1}}}',
            '{"event_type": 7}],"x":[1',
            None,
            "[{}]",
        ],
    )
    assert rows_of(audits.event_types(raw_df)) == [(None, 3), ("7", 1)]
    assert rows_of(
        audits.field_profile(raw_df),
        "parent_name",
        "field_name",
        "json_type",
        "row_count",
    ) == [
        (None, "a", "object", 1),
        (None, "event_type", "number", 1),
        ("a", "b", "string", 1),
        ("a", "c", "object", 1),
    ]


def test_revenue_restatement_compares_only_consecutive_runs(spark):
    first_run, second_run, third_run = (datetime(2026, month, 1) for month in (1, 2, 3))
    # November's order is absent for one run, then returns with a new amount. January gets a late order with null revenue.
    versions = [
        (datetime(2025, 11, 30, 23, 59), 10.0, first_run, second_run),
        (datetime(2025, 11, 30, 23, 59), 12.0, third_run, None),
        (datetime(2026, 1, 5), 7.0, second_run, None),
        (datetime(2026, 1, 6), None, third_run, None),
        (second_run, None, third_run, None),
    ]
    schema = "ordered_at timestamp_ntz, revenue double, valid_from timestamp_ntz, valid_to timestamp_ntz"
    assert rows_of(
        finance.revenue_restatement(
            create_df(spark, versions, schema), [third_run, first_run, second_run]
        )
    ) == [
        (JANUARY, NOVEMBER, 1, 10, None, None),
        (FEBRUARY, JANUARY, 1, 7, None, None),
        (MARCH, NOVEMBER, 1, 12, None, None),
        (MARCH, JANUARY, 2, 7, 1, 7),
        (MARCH, FEBRUARY, 1, 0, None, None),
    ]


def test_customer_is_active_through_last_day_of_each_rolling_window(spark):
    visits = [
        (0, "", "a"),
        (0, "", "b"),
        (0, "", "b"),
        (6, "ann", "c"),
        (7, "Ann", "c"),
        (29, "bob", "d"),
    ]
    rows = [
        (NOON + days * DAY, customer, session)
        for days, customer, session in [*visits, (30, "bob", "e")]
    ]
    events_df = create_df(
        spark, rows, "event_at timestamp_ntz, customer_id string, session_id string"
    )
    counts_by_day = {
        (day - NOON.date()).days: counts
        for day, *counts in estimates.approx_active_customers(events_df).collect()
    }
    assert counts_by_day == {
        0: [2, 1, 1, 1],
        6: [1, 1, 2, 2],
        7: [1, 1, 2, 3],
        29: [1, 1, 1, 4],
        30: [1, 1, 1, 3],
    }


def test_quantiles_return_observed_group_values_and_ignore_nulls(spark):
    rows = [
        (FEBRUARY, None, value)
        for value in (-5.0, 1.0, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 900.0, None)
    ]
    rows += [(MARCH - DAY, "Email", 4.0), (MARCH, "Email", None)]
    orders_df = create_df(
        spark,
        rows,
        "order_date date, acquisition_channel string, total_order_value double",
    )
    expected = [
        (FEBRUARY, None, 11, 4.0, 8.0, 900.0),
        (FEBRUARY, "Email", 1, 4.0, 4.0, 4.0),
    ]
    assert_same_rows(
        estimates.approx_order_value_quantiles(orders_df).collect(), expected
    )
