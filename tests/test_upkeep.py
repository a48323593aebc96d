"""Tests for warehouse maintenance: incremental updates, replay, erasure, compaction, tagged runs and key checks.

All customers and malformed records are synthetic.
"""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.checking import assert_same_rows, rows_of
from tests.made_up import event, create_df, item, raw
from tillhouse.models import staging
from tillhouse.models.catalog import MODELS, Models
from tillhouse.plans import build, compaction, incremental, raw_progress
from tillhouse.plans.erasure import erase_customers, find_customer_records
from tillhouse.plans.mart_updates import MARTS, update_marts
from tillhouse.plans.quarantine import replay_quarantine
from tillhouse.plans.raw_load import RawLoader
from tillhouse.plans.run_log import RunLog
from tillhouse.plans.snapshots import snapshot_orders
from tillhouse.quality import keys
from tillhouse.sources.scratch import materialize

NOON = datetime(2026, 2, 10, 12)
DAY, HOUR = timedelta(days=1), timedelta(hours=1)


@pytest.fixture
def load(spark, warehouse):
    """Append records to the raw table, and stage them without a lookback."""

    def load_and_stage(run_at: datetime, *records) -> None:
        table = RawLoader(warehouse).table()
        table.append(raw(spark, records, run_at))
        incremental.stage_raw_table(warehouse, table, run_at, lookback=None)

    return load_and_stage


def versions(warehouse) -> dict:
    return {
        table_key: table.version
        for table_key, table in warehouse.tables().items()
        if table_key[0] != "logs"
    }


def test_incremental_mart_update_matches_full_rebuild_after_crash(
    warehouse, load, crash_before_commit
):
    def run_update(run_at: datetime) -> str:
        return update_marts(warehouse, run_at, RunLog(warehouse, "update", run_at))

    def make_order(
        name: str, at: datetime = NOON, event_type: str = "order_fulfilled", **overrides
    ) -> dict:
        return event(
            name,
            at,
            event_type,
            **{"customer": name, "session": name, "items": [item(name)], **overrides},
        )

    unchanged_order = make_order("quiet", NOON - 99 * DAY)
    load(
        NOON,
        unchanged_order,
        *map(make_order, ["ages", "withdrawn", "moved", "shared", "late view"]),
        make_order("no id", order_id=None),
    )
    assert run_update(NOON) == "built"
    unaffected_folders = (
        MODELS["analytics_orders"].table(warehouse).folders({"2025-11-03"})
    )

    next_run_at = NOON + 40 * DAY
    changes = [
        make_order("withdrawn", event_type="order_cancelled"),
        make_order("moved", next_run_at, customer="new", session="new"),
    ]
    changes += [
        make_order(
            "sharing", order_id="o-shared", items=[item("p", 99, category="Toys")]
        )
    ]
    changes += [
        make_order(
            "view", NOON - HOUR, "product_view", session="late view", channel="Search"
        )
    ]
    load(next_run_at, *changes, make_order("no id either", order_id=None))
    crash_before_commit("analytics_order_items")
    with pytest.raises(OSError):
        run_update(next_run_at)
    assert [run_update(next_run_at), run_update(next_run_at)] == ["updated", "current"]

    events_df = staging.deduplicate_events(
        staging.filter_valid_deliveries(
            staging.parse(RawLoader(warehouse).table().read())
        )
    )
    rebuilt_models = Models.from_events(materialize(events_df), next_run_at.date())
    for name in MARTS:
        stored_df = (
            MODELS[name].table(warehouse).read().select(rebuilt_models[name].columns)
        )
        assert_same_rows(stored_df.collect(), rebuilt_models[name].collect())
    assert unaffected_folders and set(unaffected_folders) < set(
        MODELS["analytics_orders"].table(warehouse).folders()
    )

    incremental.rebuild_staging(warehouse, RawLoader(warehouse).table(), next_run_at)
    assert run_update(next_run_at) == "built"


def test_quarantine_replay_recovers_repairable_events_idempotently_after_crash(
    warehouse, load, crash_before_commit
):
    def make_json_array(event_id: str, copies: int = 1) -> str:
        return json.dumps([event(event_id, total_amount=1)] * copies)

    uppercase_keys_json = json.dumps(
        {name.upper(): value for name, value in event("new", total_amount=1).items()}
    )
    load(
        NOON,
        make_json_array("old"),
        event("old"),
        event("fixed"),
        make_json_array("fixed"),
        uppercase_keys_json,
        make_json_array("two", 2),
        "[{}]",
    )
    crash_before_commit("stg_events_quarantine")
    with pytest.raises(OSError):
        replay_quarantine(warehouse, NOON)
    assert rows_of(
        replay_quarantine(warehouse, NOON), "file_row_number", "outcome", "reason"
    ) == [
        (1, "superseded", None),
        (4, "replaced", None),
        (5, "inserted", None),
        (6, "still_invalid", "not_an_object"),
        (7, "still_invalid", "no_event_id"),
    ]
    staged_rows = rows_of(
        MODELS["stg_events"].table(warehouse).read(), "event_id", "total_amount"
    )
    assert staged_rows == [("fixed", 1), ("new", 1), ("old", 10)]
    assert rows_of(
        incremental.quarantine_table(warehouse).read(), "file_row_number"
    ) == [(6,), (7,)]
    versions_before = versions(warehouse)
    replay_quarantine(warehouse, NOON)
    assert versions(warehouse) == versions_before


def test_find_customer_records_matches_exact_id_in_valid_and_malformed_records(spark):
    matching = [
        event("e", customer=7),
        '{"customer_id"  : "gone", cut',
        '"customer_id":"customer_id":"a"b"',
    ]
    non_matching = [
        None,
        event("gone"),
        '{"customer_id":"gone2"}',
        '{"customer_id":"Gone"}',
        '{"customer_id":"a"}',
    ]
    ids_df = create_df(spark, [("7",), ("gone",), ('a"b',)], "customer_id string")
    assert rows_of(
        find_customer_records(raw(spark, matching + non_matching), ids_df),
        "file_row_number",
    ) == [(1,), (2,), (3,)]


def test_erasure_resumes_after_crash_without_deleting_folders(
    spark, warehouse, load, crash_before_commit
):
    session_events = [
        event("first", NOON, customer="gone", channel="Search"),
        event("second", NOON + HOUR),
    ]
    load(NOON, *session_events, '"customer_id":"gone"')
    build.full_rebuild(RawLoader(warehouse).table(), warehouse, NOON)
    snapshot_orders(warehouse, MODELS["stg_events"].table(warehouse).read(), NOON)
    requests_df = create_df(
        spark,
        [("DELETE", "gone"), ("PUT", "c1")],
        "http_method string, customer_id string",
    )
    crash_before_commit("dim_customers")
    with pytest.raises(OSError):
        erase_customers(warehouse, requests_df, NOON)

    report_df, folders_to_expire = erase_customers(warehouse, requests_df, NOON)
    counts = {name: (before, after) for name, before, after, _ in report_df.collect()}
    assert (
        counts.items()
        > {
            "raw_events": (3, 1),
            "stg_events_quarantine": (1, 0),
            "order_snapshot": (2, 1),
        }.items()
    )
    orders_df = MODELS["analytics_orders"].table(warehouse).read()
    assert rows_of(orders_df, "customer_id", "acquisition_channel") == [("c1", "Email")]
    assert folders_to_expire and all(
        Path(folder).exists() for folder in folders_to_expire
    )
    versions_before = versions(warehouse)
    erase_customers(warehouse, requests_df, NOON)
    assert versions(warehouse) == versions_before


def test_compaction_rewrites_past_days_once_without_triggering_reprocessing(
    spark, warehouse, load
):
    load(NOON - DAY, event("alone"))
    table = RawLoader(warehouse).table()
    for loaded_at in (
        NOON,
        NOON + HOUR,
        NOON + 2 * HOUR,
        NOON + DAY,
        NOON + DAY + HOUR,
    ):
        table.append(raw(spark, ["é", None], loaded_at))
    rows_before = rows_of(table.read())
    version_before = table.version
    initial_progress = MODELS["stg_events"].table(warehouse).notes
    latest_progress = raw_progress.record(warehouse, table, table.read())

    report_df = compaction.compact(table, (NOON + DAY).date())
    report_rows = rows_of(
        report_df, "load_date", "loads", "compacted", "files_before", "files_after"
    )
    assert [row[1:] for row in report_rows] == [
        (1, True, 1, 1),
        (3, True, 3, 1),
        (2, False, 2, 2),
    ]
    assert rows_of(table.read()) == rows_before
    assert raw_progress.read_new_rows(warehouse, table, latest_progress).isEmpty()
    assert raw_progress.read_new_rows(warehouse, table, initial_progress).count() == 10
    compaction.compact(table, (NOON + DAY).date())
    assert table.version == version_before + 1


def test_compaction_writes_at_most_one_target_size_file_per_task(
    spark, warehouse, monkeypatch
):
    table = RawLoader(warehouse).table()
    for loaded_at in (
        NOON + days * DAY + hours * HOUR for days in range(2) for hours in range(4)
    ):
        table.append(
            raw(spark, [f"made-up record {number}" for number in range(40)], loaded_at)
        )
    bytes_per_day = (
        sum(path.stat().st_size for path in Path(table.path).rglob("*.parquet")) // 2
    )
    monkeypatch.setattr(compaction, "SMALL_FILE_BYTES", bytes_per_day * 4 // 10)
    monkeypatch.setattr(compaction, "TARGET_FILE_BYTES", bytes_per_day * 6 // 10)
    small_files = set(Path(table.path).rglob("*.parquet"))
    rows_before = rows_of(table.read())

    compaction.compact(table, (NOON + 2 * DAY).date())
    compacted_files = set(Path(table.path).rglob("*.parquet")) - small_files
    assert (
        len(compacted_files)
        == len({path.name.split("-")[1] for path in compacted_files})
        == 4
    )
    assert all(
        pq.read_schema(path).names == table.schema.names for path in compacted_files
    )
    assert rows_of(table.read()) == rows_before


def test_only_tagged_models_are_rebuilt(spark, warehouse):
    build.full_rebuild(raw(spark, [event("a")]), warehouse, NOON)
    versions_before = versions(warehouse)
    build.run_tagged(["BI_READY"], warehouse, NOON + DAY)
    assert versions(warehouse) == versions_before
    build.run_tagged(["bi_ready", "analytics"], warehouse, NOON + DAY)
    assert {
        layer for (layer, _), _ in versions(warehouse).items() - versions_before.items()
    } == {"analytics"}


def test_check_keys_reports_null_and_duplicate_keys(spark, warehouse):
    RawLoader(warehouse).table().append(raw(spark, ["1", "1"]))
    id_rows = [(event_id,) for event_id in ("a", "a", "a", "A", None, None)]
    warehouse.table("staging", "stg_events").replace(
        create_df(spark, id_rows, "event_id string")
    )
    report_rows = rows_of(keys.check_keys(warehouse))
    assert report_rows == [
        ("raw_events", 2, 0, 0, 0, "pass"),
        ("stg_events", 6, 2, 1, 2, "fail"),
    ]
    failing_keys = rows_of(keys.failing_keys_table(warehouse).read(), "key", "rows")
    assert failing_keys == [('{"event_id":"a"}', 3), ('{"event_id":null}', 2)]
