"""Test failure handling, recovery and reporting for the hourly refresh and selective builds."""

import json
from datetime import datetime, timedelta

import pytest

from tests.checking import rows_of
from tests.made_up import event, item, write_landing_file, gzip_records, raw
from tillhouse.models.catalog import MODELS
from tillhouse.plans import build
from tillhouse.plans.refresh import refresh
from tillhouse.plans.run_log import OVERALL_RUN_STEP, run_log_table

FIRST_RUN = datetime(2026, 2, 10, 13)
SECOND_RUN = FIRST_RUN + timedelta(hours=1)


def read_step_log(warehouse, job: str, step: str) -> list:
    return (
        run_log_table(warehouse, job)
        .read()
        .filter(f"step = '{step}'")
        .orderBy("attempted_at")
        .collect()
    )


def test_refresh_recovers_from_crash_in_every_stage(
    warehouse, landing, crash_before_commit
):
    write_landing_file(
        landing,
        "raw-events/2026/02/10/12/a.json.gz",
        gzip_records(event("a", items=[item()])),
    )
    assert refresh(landing, warehouse, FIRST_RUN).status == "succeeded"

    corrected_event = event("a", total_amount=1, items=[item()])
    new_event = event("b", FIRST_RUN, total_amount=5)
    write_landing_file(
        landing,
        "raw-events/2026/02/10/13/b.json.gz",
        gzip_records(corrected_event, new_event),
    )
    # Include a synthetic truncated record.
    write_landing_file(
        landing,
        "raw-events/2026/02/10/13/cut.json.gz",
        gzip_records(event("c"), '{"event_id'),
    )
    failing_tables = ("raw_events", "stg_events", "dim_customers", "analytics_orders")
    for table in failing_tables:
        crash_before_commit(table)
        with pytest.raises(OSError, match=table):
            refresh(landing, warehouse, SECOND_RUN)
    assert rows_of(MODELS["analytics_orders"].table(warehouse).read(), "revenue") == [
        (10,)
    ]

    assert rows_of(refresh(landing, warehouse, SECOND_RUN).totals) == [
        ("analytics_customer_summary", 1, 6),
        ("analytics_order_items", 1, 10),
        ("analytics_orders", 2, 12),
        ("dim_customers", 1, 6),
        ("fct_order_items", 1, 10),
        ("fct_orders", 2, 6),
        ("raw_events", 3, None),
        ("stg_events", 2, 6),
    ]
    attempts = read_step_log(warehouse, "refresh", OVERALL_RUN_STEP)
    assert [attempt.status for attempt in attempts] == [
        "succeeded",
        *["failed"] * len(failing_tables),
        "succeeded",
    ]
    first_completed_load = json.loads(
        read_step_log(warehouse, "refresh", "raw_load")[2].details
    )
    assert first_completed_load == {
        "files_loaded": 1,
        "files_skipped": 1,
        "rows_loaded": 2,
    }


@pytest.mark.parametrize(
    ("record", "warned_and_failed", "status"),
    [
        (event("e", SECOND_RUN), (1, 0), "succeeded"),
        (event("e", total_amount=None, tax=-1), (0, 1), "failed_tests"),
    ],
)
def test_run_fails_on_data_test_errors_but_not_warnings(
    spark, warehouse, record, warned_and_failed, status
):
    report_df = build.run_and_test(
        ["stg_events"], raw(spark, [record]), warehouse, FIRST_RUN
    )
    assert rows_of(report_df) == [("stg_events", 1, 3, *warned_and_failed)]
    assert [
        attempt.status
        for attempt in read_step_log(warehouse, "run_and_test", OVERALL_RUN_STEP)
    ] == [status]


def test_builds_only_selected_models_and_missing_dependencies(spark, warehouse):
    report_df = build.run_and_test(
        ["fct_order_items"],
        raw(spark, [event("e", items=[item()])]),
        warehouse,
        FIRST_RUN,
    )
    assert rows_of(report_df) == [("fct_order_items", 1, 0, 0, 0)]
    assert {name for _, name in warehouse.tables()} & set(MODELS) == {
        "stg_events",
        "fct_order_items",
    }


def test_unknown_model_or_stage_fails_fast(warehouse):
    with pytest.raises(ValueError, match="Unknown models"):
        build.run_and_test(["fct_order"], None, warehouse, FIRST_RUN)
    with pytest.raises(ValueError, match="Unknown stage"):
        refresh(None, warehouse, FIRST_RUN, stop_after="lunch")
    assert not warehouse.tables()
