"""Test the CLI against a small synthetic shop dataset."""

import json
import subprocess
import sys
from datetime import date, datetime
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.made_up import (
    event,
    item,
    write_landing_file,
    gzip_records,
    build_raw_rows,
    write_extract,
)
from tillhouse.cli.arguments import build_parser
from tillhouse.cli.commands import EXIT_CHECK_FAILED, EXIT_OK
from tillhouse.sources.landing import LandingFolder

RUN_AT = datetime(2026, 2, 11, 9)


class Shop:
    """CLI test harness for a warehouse with one existing raw row to adopt and two landed events to load."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.folder = folder
        self._outputs = count()
        self.landing = str(folder / "landing")
        write_extract(
            folder,
            raw_events=build_raw_rows([event("old", customer="gone")]),
            customer_requests=[(1, RUN_AT, "DELETE", "gone", None, None, None)],
            lookup_requests=[(1, RUN_AT, "orders", "o-new")],
        )
        records = gzip_records(
            event("new", "2026-02-11T08:00:00", campaign="spring", items=[item()]),
            event("x", tax=-1),
        )
        write_landing_file(
            LandingFolder(spark, self.landing),
            "raw-events/2026/02/11/08/a.json.gz",
            records,
        )

    def status(self, command: str, *options) -> int:
        common_options = [
            "--warehouse",
            str(self.folder / "warehouse"),
            "--run-at",
            RUN_AT.isoformat(),
        ]
        common_options = [] if command in ("list-files", "query") else common_options
        args = build_parser().parse_args([command, *common_options, *map(str, options)])
        return args.command(self.spark, args)

    def column(self, name: str, command: str, *options) -> list:
        output_path = self.folder / f"output-{next(self._outputs)}"
        assert self.status(command, "--output", output_path, *options) == EXIT_OK
        return sorted(pq.read_table(output_path)[name].to_pylist())


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> Shop:
    shop = Shop(spark, tmp_path_factory.mktemp("shop"))
    assert shop.status("adopt-raw", shop.folder / "raw_events.parquet") == EXIT_OK
    options = [
        "--landing",
        shop.landing,
        "--landing-days",
        2,
        "--extra-column",
        "campaign=session.campaign",
    ]
    options += [
        "--customer-requests",
        shop.folder / "customer_requests.parquet",
        "--order-history",
    ]
    assert shop.status("refresh", *options) == EXIT_CHECK_FAILED
    return shop


def test_sql_can_query_materialized_models_views_and_logs(shop):
    statement = (
        "SELECT order_id FROM order_snapshot JOIN int_session_events USING (session_id, order_id) "
        "UNION SELECT status FROM refresh_runs WHERE step = 'run'"
    )
    assert shop.column("order_id", "sql", statement) == ["failed_tests", "o-old"]


def test_reports_and_audits(shop):
    assert shop.column("order_date", "report", "daily_sales") == [
        date(2026, 2, 10),
        date(2026, 2, 11),
    ]
    assert shop.column("campaign", "report", "campaign_performance") == ["spring"]
    assert shop.column("row_count", "audit", "event_types") == [3]
    assert shop.column("customer_id", "score-buyers") == ["c1", "gone"]
    assert shop.column("product_id", "recommend") == []


def test_lookups_reflect_customer_edits(shop):
    assert (
        shop.status("edit-customers", shop.folder / "customer_requests.parquet")
        == EXIT_OK
    )
    assert shop.column("found", "look-up", "customers", "--keys", "c1", "gone") == [
        False,
        True,
    ]
    date_keys = ["2026-02-11", "2026-2-11", "2026-02-12"]
    assert shop.column("status", "look-up", "sales", "--keys", *date_keys) == [
        "bad_date",
        "not_found",
        "ok",
    ]
    assert shop.column(
        "found",
        "look-up",
        "orders",
        "--requests",
        shop.folder / "lookup_requests.parquet",
    ) == [True]


def test_landing_file_commands(shop):
    assert shop.column("source_file", "list-files", "--landing", shop.landing) == [
        "raw-events/2026/02/11/08/a.json.gz"
    ]
    assert (
        shop.status("new-files", "--landing", shop.landing, "--landing-days", 1)
        == EXIT_CHECK_FAILED
    )
    other_warehouse_options = [
        "--landing",
        shop.landing,
        "--warehouse",
        shop.folder / "other",
    ]
    assert shop.column("new_file_count", "new-files", *other_warehouse_options) == [1]
    load_options = [
        "--landing",
        shop.landing,
        "--table",
        "ids",
        "--columns",
        "event_id",
    ]
    assert shop.column("rows_loaded", "load-files", *load_options) == [2]


def test_exit_statuses(shop):
    assert shop.status("test-models", "analytics_orders") == EXIT_OK
    assert shop.status("test-models", "stg_events") == EXIT_CHECK_FAILED
    assert shop.status("freshness", "--run-at", "2026-02-12T09:00") == EXIT_OK
    assert shop.status("freshness", "--run-at", "2026-02-12T09:01") == EXIT_CHECK_FAILED
    assert shop.status("snapshot", "--any-change") == EXIT_OK


def test_lists_failing_rows_and_reconciliation_differences(shop):
    assert shop.column(
        "event_id", "failing-rows", "stg_events.amounts.not_negative"
    ) == ["x"]
    assert shop.column("loss", "reconcile", "stg_events") == []
    assert shop.column(
        "drift", "reconcile", "dim_customers", "--run-at", "2026-06-01"
    ) == ["status", "status"]


def test_rebuilt_model_leaves_an_unused_folder(shop, capsys):
    assert shop.column("row_count", "run-models", "fct_orders") == [3]
    assert shop.status("unused-folders") == EXIT_OK
    assert capsys.readouterr().out.count("/marts/fct_orders/") == 1


def test_rebuild_accepts_an_alternate_raw_source(shop):
    options = [
        "--raw",
        shop.folder / "raw_events.parquet",
        "--warehouse",
        shop.folder / "rebuilt",
        "--grain",
        "month",
    ]
    assert shop.column("row_count", "rebuild", *options) == [0, 0, 1, 1, 1, 1, 1]


def test_loads_tables_from_a_spec_file(shop):
    specs_path = shop.folder / "loads.json"
    source_path = str(shop.folder / "lookup_requests.parquet")
    load_spec = {
        "name": "asked",
        "path": source_path,
        "mode": "incremental",
        "day_column": "requested_at",
    }
    specs_path.write_text(json.dumps([load_spec]))
    assert shop.column("target_rows", "load-tables", specs_path) == [1]


def test_streams_read_from_the_raw_table(shop):
    assert shop.status("ingest", "--landing", shop.landing) == EXIT_OK
    assert shop.status("stream", "hourly_revenue") == EXIT_OK
    assert shop.column("orders", "sql", "SELECT * FROM live_hourly_revenue") == [1, 2]
    assert shop.status("stream", "hourly_activity") == EXIT_OK
    assert shop.column("events", "sql", "SELECT * FROM live_hourly_activity") == [1, 2]


def test_maintenance_commands(spark, tmp_path, capsys):
    shop = Shop(spark, tmp_path)
    assert shop.status("adopt-raw", tmp_path / "raw_events.parquet") == EXIT_OK
    assert shop.status("refresh", "--incremental", "--check-keys") == EXIT_OK
    assert (
        shop.status("refresh", "--incremental", "--landing", shop.landing)
        == EXIT_CHECK_FAILED
    )
    assert shop.column("row_count", "run-tagged", "bi_ready") == [1, 1, 2, 2, 3, 3, 3]
    assert shop.column("status", "check-keys") == ["pass", "pass"]
    assert shop.column("outcome", "replay-quarantine") == []
    assert shop.column("files_after", "compact-raw") == [1, 1]
    assert (
        shop.status("erase-customers", tmp_path / "customer_requests.parquet")
        == EXIT_CHECK_FAILED
    )
    assert (
        "raw_events.parquet" in capsys.readouterr().out
        and (tmp_path / "raw_events.parquet").exists()
    )
    assert shop.column("customer_id", "sql", "SELECT * FROM dim_customers") == ["c1"]


def test_query_runs_as_a_subprocess_and_cleans_up_the_checkpoint_dir(
    shop, tmp_path, monkeypatch
):
    monkeypatch.setenv(
        "PYSPARK_SUBMIT_ARGS",
        f"--master local[2] --conf spark.checkpoint.dir={tmp_path} pyspark-shell",
    )
    command = [sys.executable, "-m", "tillhouse", "query", "fct_orders", shop.folder]
    result = subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert result.returncode == EXIT_OK and "o-old" in result.stdout
    assert not list(tmp_path.glob("tillhouse*"))
