"""CLI command handlers. Each takes the Spark session and parsed arguments, and returns an exit code."""

import json
import re
from argparse import Namespace
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.catalog import (
    RAW_AUDITS,
    RECONCILIATIONS,
    REPORTS,
    discover_extract_queries,
)
from tillhouse.functions.clock import utc_now
from tillhouse.learning.recommendations import recommend_products
from tillhouse.learning.repeat_purchase import repeat_purchase_scores
from tillhouse.models import staging
from tillhouse.models.catalog import MODELS, Models
from tillhouse.plans import (
    build,
    compaction,
    erasure,
    incremental,
    quarantine,
    table_loads,
)
from tillhouse.plans import refresh as hourly
from tillhouse.plans.raw_load import RawLoader
from tillhouse.plans.run_log import RunLog
from tillhouse.plans.snapshots import snapshot_orders
from tillhouse.quality import keys
from tillhouse.quality.data_tests import SUITE
from tillhouse.quality.freshness import hourly_freshness
from tillhouse.serving import edits, lookups
from tillhouse.sources import files
from tillhouse.sources.landing import (
    LandingFolder,
    get_recent_dates,
    count_new_files_by_day,
)
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse, get_latest_partitions
from tillhouse.streaming import activity, events, load_watch, runner, summaries

# Exit codes. Python already uses 1 for unhandled exceptions and 2 for invalid arguments.
EXIT_OK = 0
EXIT_CHECK_FAILED = 3

SUMMARIES = (
    summaries.SESSIONS,
    summaries.HOURLY_REVENUE,
    summaries.customers(lambda: utc_now().date()),
)
# Streaming jobs that consume raw rows, keyed by target table name.
STREAMS = {
    "stg_events": events.keep_staging,
    "emitted_events": events.emit_once,
    **{summary.name: summary.keep for summary in SUMMARIES},
    "load_log": load_watch.watch_loads,
    "hourly_activity": activity.count_activity,
}
# Readers that return only the current rows from live tables that also store superseded rows.
LIVE_READERS = {
    "stg_events": events.read_staging,
    **{summary.name: summary.read for summary in SUMMARIES},
    "hourly_activity": activity.read_activity,
}


def refresh(spark: SparkSession, arguments: Namespace) -> int:
    """Run the hourly job: load new files, merge staging and customers, rebuild the other tables, and test them.

    Exits with 3 if an error-severity data test fails; published tables are not rolled back.
    """
    event_lookback = incremental.Lookback(
        timedelta(days=arguments.lookback_days), arguments.ignore_future
    )
    customer_lookback = replace(
        incremental.CUSTOMER_LOOKBACK, ignore_future=arguments.ignore_future
    )
    options = hourly.RefreshOptions(
        event_lookback=(
            None if arguments.lossless or arguments.incremental else event_lookback
        ),
        customer_lookback=None if arguments.lossless else customer_lookback,
        extra_columns=dict(arguments.extra_column),
        landing_days=arguments.landing_days,
        customer_requests=(
            spark.read.parquet(arguments.customer_requests)
            if arguments.customer_requests
            else None
        ),
        keep_order_history=arguments.order_history,
        update_marts=arguments.incremental,
        check_keys=arguments.check_keys,
    )
    landing = LandingFolder(spark, arguments.landing) if arguments.landing else None
    warehouse = _warehouse(spark, arguments)
    result = hourly.refresh(
        landing, warehouse, arguments.run_at, options, stop_after=arguments.stop_after
    )
    if result.totals is not None:
        _output_result(result.totals, arguments)
    return EXIT_CHECK_FAILED if result.status == "failed_tests" else EXIT_OK


def rebuild(spark: SparkSession, arguments: Namespace) -> int:
    """Rebuild every stored model from all raw rows."""
    raw = _get_raw_source(spark, arguments)
    warehouse = _warehouse(spark, arguments)
    return _output_result(
        build.full_rebuild(
            raw, warehouse, arguments.run_at, dict(arguments.extra_column)
        ),
        arguments,
    )


def run_models(spark: SparkSession, arguments: Namespace) -> int:
    """Build and test the selected models. Exits with 3 if an error-severity test fails."""
    model_names = arguments.models or MODELS
    warehouse = _warehouse(spark, arguments)
    results_df = build.run_and_test(
        model_names, _get_raw_source(spark, arguments), warehouse, arguments.run_at
    )
    _output_result(results_df, arguments)
    return (
        EXIT_OK
        if results_df.filter("tests_failed > 0").isEmpty()
        else EXIT_CHECK_FAILED
    )


def run_tagged(spark: SparkSession, arguments: Namespace) -> int:
    """Rebuild only the models selected by tag, using their stored inputs."""
    return _output_result(
        build.run_tagged(
            arguments.tags, _warehouse(spark, arguments), arguments.run_at
        ),
        arguments,
    )


def check_keys(spark: SparkSession, arguments: Namespace) -> int:
    """Check that raw and staging table keys are unique and non-null. Exits with 3 if any check fails."""
    results_df = keys.check_keys(_warehouse(spark, arguments))
    _output_result(results_df, arguments)
    return (
        EXIT_OK if results_df.filter("status = 'fail'").isEmpty() else EXIT_CHECK_FAILED
    )


def replay_quarantine(spark: SparkSession, arguments: Namespace) -> int:
    """Repair and stage quarantined events whose only defects are an array wrapper or incorrect field name casing."""
    warehouse = _warehouse(spark, arguments)
    extra_columns = dict(arguments.extra_column)
    return _output_result(
        quarantine.replay_quarantine(warehouse, arguments.run_at, extra_columns),
        arguments,
    )


def compact_raw(spark: SparkSession, arguments: Namespace) -> int:
    """Compact the raw table's small files for load dates before the run date."""
    raw_table = RawLoader(_warehouse(spark, arguments)).table()
    return _output_result(
        compaction.compact(raw_table, arguments.run_at.date()), arguments
    )


def erase_customers(spark: SparkSession, arguments: Namespace) -> int:
    """Erase deleted customers from the stored tables. If old versions remain, lists their folders and exits with 3."""
    requests_df = spark.read.parquet(arguments.requests)
    extra_columns = dict(arguments.extra_column)
    result = erasure.erase_customers(
        _warehouse(spark, arguments), requests_df, arguments.run_at, extra_columns
    )
    _output_result(result.report, arguments)
    for folder in result.folders_to_expire:
        print(folder)
    return EXIT_CHECK_FAILED if result.folders_to_expire else EXIT_OK


def test_models(spark: SparkSession, arguments: Namespace) -> int:
    """Test the selected models without rebuilding them. Exits with 3 if an error-severity test fails."""
    model_names = arguments.models or MODELS
    warehouse = _warehouse(spark, arguments)
    with RunLog(warehouse, "data_tests", arguments.run_at) as log:
        print(
            *build.logged_tests(
                warehouse,
                _load_models(spark, arguments),
                model_names,
                arguments.run_at,
                log,
            ),
            sep="\n",
        )
    return EXIT_CHECK_FAILED if log.status == "failed_tests" else EXIT_OK


def failing_rows(spark: SparkSession, arguments: Namespace) -> int:
    """Show the stored rows that fail the given data test."""
    (test,) = (test for test in SUITE if test.label == arguments.test)
    return _output_result(
        test.failures(_load_models(spark, arguments), arguments.run_at), arguments
    )


def reconcile(spark: SparkSession, arguments: Namespace) -> int:
    """List the rows that differ between an incrementally merged table and a full rebuild."""
    stored = _load_models(spark, arguments)
    events_df = staging.deduplicate_events(
        staging.filter_valid_deliveries(staging.parse(_read_raw(spark, arguments)))
    )
    rebuilt = Models.from_events(events_df, stored.today)
    return _output_result(
        RECONCILIATIONS[arguments.model](
            rebuilt[arguments.model], stored[arguments.model]
        ),
        arguments,
    )


def adopt_raw(spark: SparkSession, arguments: Namespace) -> int:
    """Initialize the raw table from existing Parquet data without copying it."""
    RawLoader(_warehouse(spark, arguments)).adopt(arguments.raw)
    return EXIT_OK


def list_files(spark: SparkSession, arguments: Namespace) -> int:
    """List the files in the landing folder with their sizes and modification times."""
    return _output_result(
        LandingFolder(spark, arguments.landing).list_files(), arguments
    )


def new_files(spark: SparkSession, arguments: Namespace) -> int:
    """Count the files not yet loaded in each daily landing folder. Exits with 3 if there are none."""
    files_df = LandingFolder(spark, arguments.landing).list_files(
        get_recent_dates(arguments.run_at, arguments.landing_days)
    )
    counts_df = materialize(
        count_new_files_by_day(
            files_df, RawLoader(_warehouse(spark, arguments)).ledger()
        )
    )
    _output_result(counts_df, arguments)
    return EXIT_CHECK_FAILED if counts_df.filter("has_new_files").isEmpty() else EXIT_OK


def load_files(spark: SparkSession, arguments: Namespace) -> int:
    """Load new files from the landing folder and report the result for each file."""
    loader = RawLoader(_warehouse(spark, arguments), arguments.table, arguments.columns)
    loader.load(LandingFolder(spark, arguments.landing), arguments.run_at)
    return _output_result(loader.report().read(), arguments)


def load_tables(spark: SparkSession, arguments: Namespace) -> int:
    """Load tables from external systems, each with its configured load mode. Exits with 3 if any load fails."""
    warehouse = _warehouse(spark, arguments)
    load_configs = json.loads(files.read_text(spark, arguments.specs))
    specs = [
        table_loads.LoadSpec.from_settings(spark, **config) for config in load_configs
    ]
    failed = table_loads.run_loads(
        specs, warehouse, arguments.load_date or arguments.run_at.date()
    )
    _output_result(table_loads.get_latest_job_audits(warehouse), arguments)
    return EXIT_CHECK_FAILED if failed else EXIT_OK


def snapshot(spark: SparkSession, arguments: Namespace) -> int:
    """Snapshot the current orders into their SCD Type 2 history table."""
    events_df = _load_models(spark, arguments)["stg_events"]
    snapshot_orders(
        _warehouse(spark, arguments),
        events_df,
        arguments.run_at,
        any_change=arguments.any_change,
    )
    return EXIT_OK


def freshness(spark: SparkSession, arguments: Namespace) -> int:
    """Check the freshness of the raw table's latest load. Warns after an hour, and exits with 3 after a day."""
    raw_table = RawLoader(_warehouse(spark, arguments)).table()
    now = arguments.run_at
    result = hourly_freshness(
        raw_table.read(get_latest_partitions(raw_table, now)), now, now
    ).first()
    print(f"{result.status}: last loaded at {result.last_loaded_at}")
    return EXIT_CHECK_FAILED if result.status == "error" else EXIT_OK


def audit(spark: SparkSession, arguments: Namespace) -> int:
    """Profile the raw table."""
    return _output_result(
        RAW_AUDITS[arguments.name](_read_raw(spark, arguments)), arguments
    )


def report(spark: SparkSession, arguments: Namespace) -> int:
    """Compute a report from the stored models."""
    return _output_result(
        _load_models(spark, arguments).feed(REPORTS[arguments.name]), arguments
    )


def score_buyers(spark: SparkSession, arguments: Namespace) -> int:
    """Predict each buyer's probability of a repeat purchase within the given number of days after the run."""
    events_df = _load_models(spark, arguments)["stg_events"]
    return _output_result(
        repeat_purchase_scores(
            events_df, arguments.run_at, timedelta(days=arguments.days)
        ),
        arguments,
    )


def recommend(spark: SparkSession, arguments: Namespace) -> int:
    """Train on purchases made before the run and recommend new products to each buyer."""
    models = _load_models(spark, arguments)
    return _output_result(
        recommend_products(
            models["fct_orders"], models["fct_order_items"], arguments.run_at
        ),
        arguments,
    )


def look_up(spark: SparkSession, arguments: Namespace) -> int:
    """Look up orders, customers or daily sales."""
    endpoint = lookups.ENDPOINTS[arguments.endpoint]
    models = _load_models(spark, arguments)
    if arguments.keys:
        return _output_result(
            lookups.look_up_keys(
                _warehouse(spark, arguments), arguments.endpoint, arguments.keys
            ),
            arguments,
        )
    return _output_result(
        endpoint.answer(
            spark.read.parquet(arguments.requests), models[endpoint.model_name]
        ),
        arguments,
    )


def edit_customers(spark: SparkSession, arguments: Namespace) -> int:
    """Apply a log of inserts, updates and deletes to the stored customer summary."""
    edits.edit_stored_customers(
        _warehouse(spark, arguments),
        edits.replay,
        spark.read.parquet(arguments.requests),
    )
    return EXIT_OK


def ingest(spark: SparkSession, arguments: Namespace) -> int:
    """Stream new files from the landing folder into the raw table."""
    events.ingest_files(
        LandingFolder(spark, arguments.landing),
        _warehouse(spark, arguments),
        arguments.every,
    )
    return EXIT_OK


def stream(spark: SparkSession, arguments: Namespace) -> int:
    """Run a streaming job that updates a live table from incoming raw rows."""
    warehouse = _warehouse(spark, arguments)
    job = STREAMS[arguments.name]
    if arguments.inbox:
        runner.follow_inbox(job, arguments.inbox, warehouse, arguments.every)
    else:
        job(RawLoader(warehouse).stream(), warehouse, arguments.every)
    return EXIT_OK


def sql(spark: SparkSession, arguments: Namespace) -> int:
    """Run Spark SQL against the warehouse. Reference models and tables by name, and live tables as live_NAME."""
    warehouse = _warehouse(spark, arguments)
    models = _load_models(spark, arguments)
    # Opening a large table triggers a file listing, so only open tables whose names appear in the statement.
    tokens = set(re.findall(r"\w+", arguments.statement.lower()))
    for (layer, name), table in warehouse.tables().items():
        view_name = f"live_{name}" if layer == runner.LAYER else name
        if view_name in tokens:
            has_reader = layer == runner.LAYER and name in LIVE_READERS
            (
                LIVE_READERS[name](warehouse) if has_reader else table.read()
            ).createOrReplaceTempView(view_name)
    for name in tokens & {name for name, model in MODELS.items() if not model.layer}:
        models[name].createOrReplaceTempView(name)
    return _output_result(spark.sql(arguments.statement), arguments)


def unused_folders(spark: SparkSession, arguments: Namespace) -> int:
    """List data folders no longer referenced by any table, so a retention job can expire them."""
    for table in _warehouse(spark, arguments).tables().values():
        for folder in table.unused_folders():
            print(folder)
    return EXIT_OK


def query(spark: SparkSession, arguments: Namespace) -> int:
    """Run one job end to end on an extract, without a warehouse."""
    return _output_result(
        discover_extract_queries()[arguments.name](spark, arguments.extract), arguments
    )


def _warehouse(spark: SparkSession, arguments: Namespace) -> Warehouse:
    return Warehouse(spark, arguments.warehouse, arguments.grain)


def _load_models(spark: SparkSession, arguments: Namespace) -> Models:
    return Models.stored_in(_warehouse(spark, arguments), arguments.run_at.date())


def _get_raw_source(spark: SparkSession, arguments: Namespace) -> DataFrame | Table:
    return (
        spark.read.parquet(arguments.raw)
        if arguments.raw
        else RawLoader(_warehouse(spark, arguments)).table()
    )


def _read_raw(spark: SparkSession, arguments: Namespace) -> DataFrame:
    source = _get_raw_source(spark, arguments)
    return source.read() if isinstance(source, Table) else source


def _output_result(df: DataFrame, arguments: Namespace) -> int:
    if arguments.output:
        df.write.parquet(arguments.output)
    else:
        df.show(arguments.show, truncate=80)
    return EXIT_OK
