"""Test skew-handling reports against their reference SQL on data dominated by one hot key."""

import random
from datetime import datetime, timedelta

import pytest

from tests.checking import DuckDBReference, assert_same_rows
from tests.made_up import event, item, build_raw_rows, write_extract
from tillhouse.reports import attribution, queries
from tillhouse.reports.journeys import FUNNEL_STEPS


@pytest.fixture(scope="module")
def crowded_extract(tmp_path_factory) -> str:
    """Write an extract skewed towards one customer, with bursts of out-of-order events and a few huge baskets."""
    rng, records = random.Random(6), []
    for session in range(150):
        session_start = datetime(2026, 1, 1) + timedelta(days=rng.randrange(0, 70, 5))
        for _ in range(rng.randrange(1, 40)):
            basket_size = rng.choice([1, 2, 3]) if rng.random() < 0.99 else 90
            records.append(
                event(
                    f"e{len(records)}",
                    session_start
                    + timedelta(
                        minutes=rng.choice([0, 0, 1, 1500]), seconds=rng.randrange(12)
                    ),
                    rng.choice(FUNNEL_STEPS),
                    customer=rng.choice(
                        ["cust_guest", "cust_guest", f"c{session % 9}"]
                    ),
                    session=f"s{session}",
                    channel=rng.choice([None, "Email", "Search", "Social"]),
                    email=rng.choice([None, "ann@shop.test", "ann@shop.test"]),
                    total_amount=rng.choice([None, 0, -5, 19.99, 250]),
                    items=[
                        item(f"p{product}")
                        for product in rng.sample(range(100), basket_size)
                    ],
                )
            )
    return write_extract(
        tmp_path_factory.mktemp("crowded"), raw_events=build_raw_rows(records)
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.conversion_funnel,
        queries.channel_attribution,
        queries.repurchase_intervals,
        queries.customer_profile_changes,
        queries.basket_pairs,
        queries.product_performance,
    ],
)
def test_report_matches_reference_on_skewed_data(
    spark, crowded_extract, many_tasks, monkeypatch, query
):
    monkeypatch.setattr(attribution, "TOUCHES_PER_SLICE", 16)
    _, expected = DuckDBReference(crowded_extract).result(query.__name__)
    assert_same_rows(query(spark, crowded_extract).collect(), expected)
