"""Tests for incremental merges into the staging and customer tables, and for generic table loads."""

from datetime import date, datetime, timedelta
from itertools import pairwise

import pytest

from tests.checking import rows_of
from tests.made_up import event, create_df, raw, create_staged_df
from tillhouse.extract import Extract
from tillhouse.functions.clock import EPOCH, moment
from tillhouse.models import staging
from tillhouse.models.catalog import MODELS
from tillhouse.plans import incremental, table_loads
from tillhouse.plans.incremental import Lookback
from tillhouse.plans.raw_load import RawLoader
from tillhouse.plans.table_loads import DayDedupe, FromDate, LoadSpec
from tillhouse.sources.schemas import SchemaMismatchError
from tillhouse.sources.warehouse import Warehouse

WATERMARK = datetime(2026, 2, 10, 12)
CUTOFF = WATERMARK - timedelta(days=3)
DAY = timedelta(days=1)


@pytest.fixture
def load_and_stage(spark, warehouse):
    def run(run_at: datetime, *records, **kwargs) -> dict[str, float]:
        table = RawLoader(warehouse).table()
        if records:
            table.append(raw(spark, records, run_at))
        incremental.stage_raw_table(warehouse, table, run_at, **kwargs)
        return dict(
            rows_of(
                MODELS["stg_events"].table(warehouse).read(), "event_id", "total_amount"
            )
        )

    return run


def test_lookback_cutoff_is_exactly_three_days_before_watermark(load_and_stage):
    load_and_stage(WATERMARK, event("mark", WATERMARK), event("old", CUTOFF))
    late_events = [
        event("at limit", CUTOFF),
        event("inside", CUTOFF + timedelta(microseconds=1)),
    ]
    corrections = [
        event("mark", WATERMARK, total_amount=1),
        event("old", CUTOFF, total_amount=1),
    ]
    assert load_and_stage(WATERMARK + DAY, *late_events, *corrections) == {
        "mark": 1,
        "old": 10,
        "inside": 10,
    }


def test_merge_without_lookback_upserts_all_late_events(load_and_stage):
    load_and_stage(
        WATERMARK,
        event("mark", WATERMARK),
        event("old", CUTOFF - 90 * DAY),
        lookback=None,
    )
    late_events = [
        event("late", CUTOFF - 40 * DAY),
        event("old", CUTOFF - DAY, total_amount=1),
    ]
    assert load_and_stage(WATERMARK + DAY, *late_events, lookback=None) == {
        "mark": 10,
        "old": 1,
        "late": 10,
    }


def test_new_rows_are_detected_in_rewritten_partition(spark, warehouse, load_and_stage):
    load_and_stage(
        WATERMARK,
        event("first", WATERMARK),
        event("refused", session=None),
        lookback=None,
    )
    table = RawLoader(warehouse).table()
    table.swap(
        table.partitions,
        table.read().union(
            raw(spark, [event("second", WATERMARK)], WATERMARK - timedelta(hours=1))
        ),
    )
    assert load_and_stage(WATERMARK, lookback=None) == {"first": 10, "second": 10}
    assert incremental.quarantine_table(warehouse).read().count() == 1


def test_future_dated_event_blocks_new_events_unless_ignore_future_is_set(
    load_and_stage,
):
    load_and_stage(
        WATERMARK, event("mark", WATERMARK), event("ahead", WATERMARK + 3650 * DAY)
    )
    assert "next" not in load_and_stage(WATERMARK + DAY, event("next", WATERMARK + DAY))
    assert "next" in load_and_stage(
        WATERMARK + 2 * DAY, lookback=Lookback(3 * DAY, ignore_future=True)
    )


@pytest.mark.parametrize("after_a_rebuild", [False, True])
def test_merge_prunes_irrelevant_raw_partitions(
    warehouse, load_and_stage, monkeypatch, after_a_rebuild
):
    load_and_stage(WATERMARK - 9 * DAY, event("old", WATERMARK - 9 * DAY))
    load_and_stage(WATERMARK, event("mark", WATERMARK))
    if after_a_rebuild:
        incremental.rebuild_staging(warehouse, RawLoader(warehouse).table(), WATERMARK)
    original_parse = staging.parse
    scanned_partitions = set()

    def spy_parse(df, **kwargs):
        scanned_partitions.update(
            path.split("part=")[1][:10] for path in df.inputFiles()
        )
        return original_parse(df, **kwargs)

    monkeypatch.setattr(staging, "parse", spy_parse)
    load_and_stage(WATERMARK + DAY, event("new", WATERMARK + DAY))
    assert scanned_partitions == {"2026-02-10", "2026-02-11"}


@pytest.mark.parametrize("lookback", [incremental.EVENT_LOOKBACK, None])
def test_pruned_merge_matches_full_scan_merge(
    spark, odd_extract, warehouse, tmp_path, lookback
):
    raw_df = Extract(spark, odd_extract).read("raw_events")
    raw_table = RawLoader(warehouse).table()
    baseline_warehouse = Warehouse(spark, str(tmp_path / "plain"), "month")
    for last_run_at, run_at in pairwise(
        [EPOCH, datetime(2026, 1, 26), datetime(2026, 1, 30, 2), datetime(2026, 2, 20)]
    ):
        raw_table.append(
            raw_df.filter(
                (raw_df.loaded_at >= moment(last_run_at))
                & (raw_df.loaded_at < moment(run_at))
            )
        )
        incremental.stage_raw_table(warehouse, raw_table, run_at, lookback=lookback)
        history_df = staging.filter_valid_deliveries(
            staging.parse(raw_df.filter(raw_df.loaded_at < moment(run_at)))
        )
        incremental.merge_staging(
            baseline_warehouse,
            history_df,
            run_at,
            lookback=lookback or Lookback(100 * 365 * DAY),
        )

    actual_df, expected_df = (
        MODELS["stg_events"].table(wh).read() for wh in (warehouse, baseline_warehouse)
    )
    columns = (
        actual_df.drop(staging.SOLD_LINES_COLUMN).columns
        if lookback
        else staging.FIELDS
    )
    assert rows_of(actual_df, *columns) == rows_of(expected_df, *columns)


def test_retried_merge_quarantines_each_row_once(
    warehouse, load_and_stage, crash_before_commit
):
    load_and_stage(WATERMARK, event("a", WATERMARK), event("first", session=None))
    crash_before_commit("stg_events")
    with pytest.raises(OSError):
        load_and_stage(
            WATERMARK + DAY, event("b", WATERMARK), event("second", customer=None)
        )
    assert load_and_stage(WATERMARK + DAY) == {"a": 10, "b": 10}
    quarantined_df = incremental.quarantine_table(warehouse).read()
    assert rows_of(quarantined_df, "reason") == [
        ("no_customer_id",),
        ("no_session_id",),
    ]


def test_schema_mismatch_prevents_write(spark, warehouse):
    deliveries_df = staging.filter_valid_deliveries(
        staging.parse(raw(spark, [event("e")]), extra=staging.CAMPAIGN_COLUMNS)
    )
    with pytest.raises(SchemaMismatchError, match="campaign"):
        incremental.merge_staging(warehouse, deliveries_df, WATERMARK)
    assert not MODELS["stg_events"].table(warehouse).exists


def test_late_order_updates_customer_only_with_lookback(spark, warehouse):
    def merge_and_count_orders(records, **kwargs) -> dict[str, int]:
        incremental.merge_customers(
            warehouse, create_staged_df(spark, records), WATERMARK + DAY, **kwargs
        )
        return dict(
            rows_of(
                MODELS["dim_customers"].table(warehouse).read(),
                "customer_id",
                "total_orders",
            )
        )

    records = [
        event("a", WATERMARK, customer="prompt"),
        event("b", WATERMARK - DAY, customer="late"),
    ]
    merge_and_count_orders(records)
    records += [
        event("c", WATERMARK + DAY, customer="prompt"),
        event("d", WATERMARK, customer="late"),
    ]
    assert merge_and_count_orders(records) == {"prompt": 2, "late": 1}
    assert merge_and_count_orders(records, lookback=Lookback(2 * DAY)) == {
        "prompt": 2,
        "late": 2,
    }


def test_table_loads_are_idempotent_and_isolate_failures(spark, warehouse, tmp_path):
    def load_rows(*rows: tuple[str, int, int]) -> list[str]:
        dated_rows = [(key, date(2026, 1, day), version) for key, day, version in rows]
        source_df = create_df(spark, dated_rows, "key string, day date, version int")
        specs = [
            LoadSpec.from_settings(
                spark, "missing", str(tmp_path / "nothing"), "full_refresh"
            ),
            LoadSpec("from_date", lambda: source_df, FromDate("day")),
            LoadSpec(
                "one_day", lambda: source_df, DayDedupe("day", ["key"], ["version"])
            ),
        ]
        return table_loads.run_loads(specs, warehouse, date(2026, 1, 15))

    def read_table(name: str) -> list[tuple]:
        return rows_of(warehouse.table("loads", name).read(), "key", "version")

    load_rows(("early", 14, 1), ("moves", 14, 1), ("vanishes", 16, 1))
    for _ in range(2):
        assert load_rows(("early", 14, 2), ("moves", 15, 2), ("moves", 15, 3)) == [
            "missing"
        ]

    assert read_table("from_date") == [
        ("early", 1),
        ("moves", 1),
        ("moves", 2),
        ("moves", 3),
    ]
    assert read_table("one_day") == [("early", 1), ("moves", 3), ("vanishes", 1)]
    assert rows_of(
        table_loads.get_latest_job_audits(warehouse),
        "job_name",
        "status",
        "rows_loaded",
        "target_rows",
    ) == [
        ("from_date", "success", 2, 4),
        ("missing", "failed", None, None),
        ("one_day", "success", 1, 3),
    ]
