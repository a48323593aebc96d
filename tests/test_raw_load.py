"""Test raw ingestion of landing files. All file contents, including the corrupt ones, are synthetic."""

import gzip
from datetime import date, datetime
from itertools import groupby
from operator import itemgetter

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.checking import DuckDBReference, rows_of
from tests.made_up import create_df, write_landing_file, gzip_records, raw
from tillhouse.extract import TABLES, Extract
from tillhouse.plans import raw_load
from tillhouse.plans.raw_load import RawLoader
from tillhouse.sources.landing import LandingFolder
from tillhouse.sources.schemas import SchemaMismatchError
from tillhouse.sources.tables import ConcurrentWriteError

NOON = datetime(2026, 2, 10, 12)
GOOD, BAD, LATER = (
    f"raw-events/2026/02/{name}.json.gz"
    for name in ("10/11/good", "10/11/bad", "11/00/later")
)


@pytest.fixture
def loader(warehouse) -> RawLoader:
    return RawLoader(warehouse)


def loaded(loader) -> list[tuple]:
    return rows_of(
        loader.table().read(), "source_file", "file_row_number", "event_data"
    )


def test_quarantines_invalid_file_until_repaired_and_skips_loaded_files(
    loader, landing, monkeypatch
):
    monkeypatch.setattr(raw_load, "MAX_LEDGER_PARTS", 1)
    write_landing_file(landing, GOOD, gzip_records("1", "", "2"))
    write_landing_file(landing, BAD, gzip_records("3", "{cut"))
    assert loader.load(landing, NOON) == (1, 1, 2)
    assert loader.load(landing, NOON) == (0, 0, 0)
    report = rows_of(loader.report().read())
    assert report == [
        (BAD, "load_failed", 2, 0, 1, 2),
        (GOOD, "already_loaded", 0, 0, 0, None),
    ]

    write_landing_file(landing, GOOD, gzip_records('"overwritten"'))
    write_landing_file(landing, BAD, gzip_records("3", '{"whole": true}'))
    assert loader.load(landing, NOON) == (1, 0, 2)
    assert loaded(loader) == [
        (BAD, 1, "3"),
        (BAD, 2, '{"whole": true}'),
        (GOOD, 1, "1"),
        (GOOD, 2, "2"),
    ]
    assert rows_of(loader.skipped_records(), "event_data", "is_json") == [
        ("3", True),
        ("{cut", False),
    ]


def test_corrupt_gzip_files_do_not_fail_load(loader, landing):
    write_landing_file(landing, GOOD, gzip_records("1") + gzip_records("2"))
    write_landing_file(landing, BAD, gzip_records(*map(str, range(500)))[:-40])
    write_landing_file(landing, LATER, b"{}")
    assert loader.load(landing, NOON) == (1, 2, 2)
    assert loaded(loader) == [(GOOD, 1, "1"), (GOOD, 2, "2")]
    invalid_df = loader.skipped_records().filter("NOT is_json")
    assert rows_of(invalid_df, "source_file", "event_data") == [
        (BAD, None),
        (LATER, None),
    ]


def test_read_lines_matches_reference_decoding(spark, odd_extract):
    landing = Extract(spark, odd_extract).new_landing_folder()
    expected = {
        path: lines
        for path, lines in DuckDBReference(odd_extract).landed_records().items()
        if lines
    }
    lines = rows_of(landing.read_lines(landing.list_files()))
    assert {
        path: [row[2] for row in rows] for path, rows in groupby(lines, itemgetter(0))
    } == expected


@pytest.mark.parametrize(
    "neighbours",
    [
        {},
        {
            "other.json": gzip_records("2"),
            "cut.json.gz": gzip_records("3")[:-4],
            "none": b"",
        },
    ],
)
def test_strips_byte_order_mark_regardless_of_other_files(loader, landing, neighbours):
    for path, content in {
        GOOD: gzip_records("\N{BYTE ORDER MARK}1"),
        **neighbours,
    }.items():
        write_landing_file(landing, path, content)
    loader.load(landing, NOON)
    expected_statuses = {
        path: "loaded" if path in (GOOD, "other.json") else "unreadable"
        for path in (GOOD, *neighbours)
    }
    assert (
        dict(rows_of(loader.report().read(), "source_file", "status"))
        == expected_statuses
    )
    assert (GOOD, 1, "1") in loaded(loader)


def test_lists_and_loads_files_with_unusual_paths(spark, loader, landing):
    paths = [
        "raw-events/_replay/a.json.gz",
        "a:b.json.gz",
        ".hidden",
        "x/y/z/d/e/e/p/*?",
        "é #",
    ]
    paths += ["/a//./b/", "%", "%./%%"]
    landing.restore(
        create_df(
            spark,
            [(path, NOON, gzip_records("1")) for path in paths],
            TABLES["landing_files"],
        )
    )
    assert rows_of(landing.list_files(), "source_file", "modified_at") == [
        (path, NOON) for path in sorted(paths)
    ]
    loader.load(landing, NOON)
    assert loaded(loader) == [(path, 1, "1") for path in sorted(paths)]


def test_avoids_partition_skew_with_many_small_files_and_one_truncated(landing):
    for i in range(300):
        write_landing_file(
            landing,
            f"raw-events/{i}.json.gz",
            gzip_records(*"123456789")[: -9 if i == 7 else None],
        )
    lines_per_partition = rows_of(
        landing.read_lines(landing.list_files()).groupBy(spark_partition_id()).count(),
        "count",
    )
    assert max(lines_per_partition) < (
        2 * 2700 / landing.spark.sparkContext.defaultParallelism,
    )


def test_reads_only_selected_files(landing):
    write_landing_file(landing, GOOD, gzip_records("1"))
    write_landing_file(landing, BAD, b"not gzip")
    assert rows_of(
        landing.read_lines(landing.list_files().filter(col("source_file") == GOOD))
    ) == [(GOOD, 1, "1")]


def test_load_failing_before_commit_has_no_effect(loader, landing, crash_before_commit):
    write_landing_file(landing, GOOD, gzip_records("1"))
    write_landing_file(landing, BAD, gzip_records("{cut"))
    crash_before_commit("raw_events")
    with pytest.raises(OSError):
        loader.load(landing, NOON)
    assert loader.ledger().isEmpty()

    write_landing_file(landing, LATER, gzip_records("2"))
    loader.load(landing, NOON)
    assert loaded(loader) == [(GOOD, 1, "1"), (LATER, 1, "2")]
    assert loader.skipped_records().count() == 1


def test_load_fails_when_concurrent_load_commits_first(loader, landing, monkeypatch):
    def read_after_concurrent_load(*args):
        monkeypatch.undo()
        loader.load(landing, NOON)
        return LandingFolder.read_lines(*args)

    write_landing_file(landing, GOOD, gzip_records("1"))
    monkeypatch.setattr(LandingFolder, "read_lines", read_after_concurrent_load)
    with pytest.raises(ConcurrentWriteError):
        loader.load(landing, NOON)
    assert loaded(loader) == [(GOOD, 1, "1")]


def test_large_file_row_numbers_preserve_order_across_partitions(
    loader, landing, many_tasks
):
    write_landing_file(
        landing,
        GOOD,
        gzip.compress("\n\r\n".join(map(str, range(1, 100_001))).encode()),
    )
    loader.load(landing, NOON)
    assert loaded(loader) == [
        (GOOD, row_number, str(row_number)) for row_number in range(1, 100_001)
    ]
    assert len(loader.table().read().inputFiles()) > 1


def test_list_files_filters_by_date(landing):
    for path in (GOOD, LATER):
        write_landing_file(landing, path, gzip_records("1"))
    assert rows_of(
        landing.list_files([date(2026, 2, 11), date(2026, 2, 12)]), "source_file"
    ) == [(LATER,)]
    assert landing.list_files([date(2026, 2, 12)]).isEmpty()


def test_restore_rejects_path_traversal(spark, landing):
    archive_df = spark.sql(
        "SELECT '../out.json.gz' source_file, localtimestamp() modified_at, x'00' gzip_bytes"
    )
    with pytest.raises(Exception, match="Not a usable landing path"):
        landing.restore(archive_df)


def test_adopt_rejects_schema_mismatch_and_existing_table(spark, loader, tmp_path):
    raw_df = raw(spark, ["1"])
    raw_df.write.parquet(str(tmp_path / "raw"))
    raw_df.drop("loaded_at").write.parquet(str(tmp_path / "other"))
    with pytest.raises(SchemaMismatchError):
        loader.adopt(str(tmp_path / "other"))
    loader.adopt(str(tmp_path / "raw"))
    with pytest.raises(FileExistsError):
        loader.adopt(str(tmp_path / "raw"))
    assert rows_of(loader.table().read()) == rows_of(raw_df)
