"""Tests for versioned tables, merge operations and scratch storage."""

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, raise_error
from pyspark.sql.types import StructType

from tests.checking import get_final_plan, rows_of
from tests.made_up import create_df
from tillhouse.operators import merge
from tillhouse.operators.history import merge_scd2
from tillhouse.sources.schemas import SchemaMismatchError, enforce_schema
from tillhouse.sources.scratch import ScratchFolder, get_scratch_root
from tillhouse.sources.tables import ConcurrentWriteError
from tillhouse.sources.warehouse import (
    Warehouse,
    get_latest_partitions,
    get_partitions_since,
    get_partitions_for_days,
)

JANUARY, FEBRUARY, MARCH = (date(2026, month, 5) for month in (1, 2, 3))


@pytest.fixture
def days(spark):
    return lambda *rows: create_df(spark, rows, "key string, day date")


@pytest.fixture
def open_table(warehouse):
    return lambda: warehouse.table("layer", "things", "day")


def test_failed_write_leaves_table_unchanged(open_table, days, crash_before_commit):
    open_table().replace(days(("a", JANUARY)))
    with pytest.raises(Exception, match="made-up failure"):
        open_table().replace(
            days(("b", JANUARY)).filter(raise_error("made-up failure").isNull())
        )
    crash_before_commit("things")
    with pytest.raises(OSError):
        open_table().replace(days(("c", JANUARY)))

    assert rows_of(open_table().read()) == [("a", JANUARY)]
    assert len(open_table().unused_folders()) == 1


def test_reads_are_snapshot_isolated_and_stale_writes_are_rejected(open_table, days):
    open_table().replace(days(("a", JANUARY)), {"note": 1})
    stale_table = open_table()
    snapshot_df = stale_table.read()
    for number in range(4):
        open_table().annotate({"number": number})
    assert open_table().notes == {"note": 1, "number": 3}
    open_table().replace(days())

    assert rows_of(snapshot_df) == [("a", JANUARY)]
    assert (open_table().version, open_table().notes, rows_of(open_table().read())) == (
        6,
        {},
        [],
    )
    with pytest.raises(ConcurrentWriteError):
        stale_table.annotate({})


def test_upsert_rewrites_only_partitions_with_matched_keys(open_table, days):
    open_table().replace(
        days(
            ("moves", JANUARY),
            ("stays", JANUARY),
            ("apart", FEBRUARY),
            ("undated", None),
        )
    )
    open_table().append(days(("repeats", MARCH)))
    unaffected_folders = open_table().folders({"2026-02-05", "none"})
    updates_df = days(("moves", FEBRUARY), ("new", MARCH), ("repeats", MARCH))
    merge.upsert(open_table(), updates_df.withColumn("added", lit(1)), ["key"])

    assert set(unaffected_folders) < set(open_table().folders())
    assert rows_of(open_table().read()) == [
        ("apart", FEBRUARY, None),
        ("moves", FEBRUARY, 1),
        ("new", MARCH, 1),
        ("repeats", MARCH, 1),
        ("stays", JANUARY, None),
        ("undated", None, None),
    ]


def test_semi_join_uses_single_column_pruned_scan_without_forced_broadcast(
    spark, open_table, configure, capsys
):
    open_table().replace(
        spark.range(3000).selectExpr("id", "date_from_unix_date(int(id % 40)) AS day")
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    matched_df = merge.semi_join(
        open_table().read_with_partition(), spark.range(-70, 4000, 7)
    )
    assert rows_of(matched_df, "id") == [(number,) for number in range(0, 3000, 7)]
    plan = get_final_plan(matched_df.select("part").distinct(), capsys)
    assert (
        plan.count("FileScan") == 1
        and "ReadSchema: struct<id:bigint>" in plan
        and "Broadcast" not in plan
    )


def test_replace_groups_replaces_entire_groups_including_null_keys(open_table, days):
    open_table().replace(
        days(
            ("a", JANUARY),
            ("a", FEBRUARY),
            (None, FEBRUARY),
            ("b", FEBRUARY),
            ("c", MARCH),
        )
    )
    unaffected_folders = open_table().folders({MARCH.isoformat()})
    merge.replace_groups(
        open_table(), days(("a", None), (None, None)).select("key"), days(("a", MARCH))
    )
    assert rows_of(open_table().read()) == [("a", MARCH), ("b", FEBRUARY), ("c", MARCH)]
    assert set(unaffected_folders) < set(open_table().folders())


def test_append_rejects_column_type_change(open_table, days):
    open_table().replace(days(("a", JANUARY)))
    with pytest.raises(
        SchemaMismatchError, match="key: stored as string, arriving as int"
    ):
        open_table().append(days().withColumn("key", lit(1)))


def test_enforce_schema_reports_all_mismatches(days):
    with pytest.raises(
        SchemaMismatchError,
        match="key: declared int, found string; more: .*; day: declared nowhere",
    ):
        enforce_schema(days(), StructType.fromDDL("key int, more int"))


def test_partition_lookup_handles_mixed_day_and_month_grains(
    spark, warehouse, open_table, days
):
    monthly_table = Warehouse(spark, warehouse.root, "month").table(
        "layer", "things", "day"
    )
    monthly_table.replace(days(("a", JANUARY), ("b", MARCH)))
    open_table().append(days(("c", FEBRUARY), ("d", date(2026, 3, 1)), ("e", None)))
    table = open_table()

    assert (
        get_latest_partitions(table)
        == get_partitions_since(table, date(2026, 2, 6))
        == {"2026-03", "2026-03-01"}
    )
    assert get_latest_partitions(table, until=FEBRUARY) == {"2026-01", "2026-02-05"}
    assert get_partitions_for_days(table, [date(2026, 1, 31), FEBRUARY]) == {
        "2026-01",
        "2026-02-05",
    }
    assert rows_of(table.read(table.partitions - monthly_table.partitions), "key") == [
        ("c",),
        ("d",),
        ("e",),
    ]


@pytest.mark.parametrize(
    ("changed_at", "expected"),
    [
        (
            "at",
            {
                "later": [(1, 2), (2, None)],
                "earlier": [(2, None)],
                "returns": [(1, 20), (1, None)],
            },
        ),
        (
            None,
            {
                "later": [(10, 20), (20, None)],
                "earlier": [(10, 20), (20, None)],
                "returns": [(10, 20), (30, None)],
            },
        ),
    ],
)
def test_scd2_merge_closes_and_opens_versions(spark, warehouse, changed_at, expected):
    def merge_snapshot(run_day: int, **days_by_key: int):
        rows = [(key, datetime(2026, 1, day), None) for key, day in days_by_key.items()]
        history = warehouse.table("layer", "history", "valid_to")
        source_df = create_df(
            spark, rows, "key string, at timestamp_ntz, always_null string"
        )
        merge_scd2(
            history, source_df, "key", datetime(2026, 1, run_day), changed_at=changed_at
        )
        return history

    merge_snapshot(10, later=1, earlier=2, returns=1, same=1)
    merge_snapshot(20, later=2, earlier=1, same=1)
    history = merge_snapshot(30, later=2, earlier=1, returns=1, same=1)
    assert merge_snapshot(30).version == history.version
    with pytest.raises(ValueError, match="already reaches"):
        merge_snapshot(20)

    versions = sorted(history.read().collect(), key=lambda row: row.opened_at)
    intervals = {}
    for row in versions:
        intervals.setdefault(row.key, []).append(
            (row.valid_from.day, row.valid_to and row.valid_to.day)
        )
    assert intervals == {"same": [(1 if changed_at else 10, None)]} | expected
    assert len({row.version_id for row in versions}) == len(versions)


def test_scratch_folder_uses_checkpoint_dir_and_is_removed_on_exit(spark, days):
    with ScratchFolder(spark) as scratch:
        file_path = Path(
            scratch.keep(days(("a", JANUARY))).inputFiles()[0].removeprefix("file://")
        )
        assert file_path.exists() and file_path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file_path.exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
