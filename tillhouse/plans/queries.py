"""Batch jobs that run on an extract. Each starts from an empty warehouse and returns its stored output."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length

from tillhouse.extract import (
    CUSTOMER_FIELDS,
    LANDED_BY,
    MONTHLY_RUNS,
    NOW,
    ORDER_FIELDS,
    Extract,
    get_events_by_monthly_run,
    is_loaded_by,
)
from tillhouse.functions import records
from tillhouse.functions.clock import to_calendar_date, moment
from tillhouse.models import staging
from tillhouse.models.catalog import MODELS
from tillhouse.plans import build, incremental, table_loads
from tillhouse.plans.erasure import erase_customers
from tillhouse.plans.mart_updates import order_overview, update_marts
from tillhouse.plans.quarantine import replay_quarantine
from tillhouse.plans.raw_load import RawLoader
from tillhouse.plans.refresh import refresh
from tillhouse.plans.run_log import RunLog
from tillhouse.plans.snapshots import snapshot_orders, snapshot_table
from tillhouse.plans.table_loads import DayDedupe, FromDate, FullRefresh, LoadSpec
from tillhouse.session import run_concurrently
from tillhouse.sources.files import COMPRESSED_WRITE_OPTIONS
from tillhouse.sources.landing import LandingFolder, count_new_files_by_day
from tillhouse.sources.scratch import ScratchFolder
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse, format_open_partition_name

EVENT_COLUMNS = (
    "event_id",
    "session_id",
    "event_at",
    "event_type",
    "customer_id",
    "order_id",
    "total_amount",
)
ORDER_COLUMNS = (
    "customer_id",
    "ordered_at",
    "revenue",
    "tax_amount",
    "shipping_amount",
    "session_id",
    "acquisition_channel",
    "device_type",
)

# Table load schedule: the initial load time, the start date of the order reload, and the days to backfill.
FIRST_LOAD = datetime(2026, 2, 1)
RELOAD_FROM = date(2026, 1, 15)
BACKFILL_DAYS = (date(2026, 1, 31), date(2026, 2, 1))


def full_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all seven materialized tables from the raw table and return each one's row count and control total."""
    extract = Extract(spark, data_dir)
    return build.full_rebuild(extract.raw_events, extract.new_warehouse(), NOW)


def model_run_and_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test all ten models and return each one's size and test results."""
    extract = Extract(spark, data_dir)
    return build.run_and_test(MODELS, extract.raw_events, extract.new_warehouse(), NOW)


def model_run_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all tables, rebuild those tagged bi_ready two weeks later, and return each table's age and totals."""
    extract = Extract(spark, data_dir)
    warehouse = extract.new_warehouse()
    _build_all(warehouse, extract.raw_events)
    return build.run_tagged(["bi_ready"], warehouse, LANDED_BY)


def _build_all(warehouse: Warehouse, raw_events: DataFrame | Table) -> None:
    with RunLog(warehouse, "full_rebuild", NOW) as log:
        build.build_models(warehouse, MODELS, NOW, log, raw_events)


def fct_orders_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update all tables incrementally over three monthly runs, matching a full rebuild, and return the final orders."""
    extract = Extract(spark, data_dir)
    warehouse = extract.new_warehouse()
    pending_df = extract.raw_events
    raw_table = RawLoader(warehouse).table()
    for run_at in MONTHLY_RUNS:
        raw_table.append(
            pending_df.filter(is_loaded_by(run_at)),
            partition=format_open_partition_name(date.max),
        )
        pending_df = pending_df.filter(~is_loaded_by(run_at))
        with RunLog(warehouse, "update", run_at) as log:
            incremental.stage_raw_table(warehouse, raw_table, run_at, lookback=None)
            update_marts(warehouse, run_at, log)
    return order_overview(warehouse).select(
        "order_id",
        *ORDER_COLUMNS,
        "customer_email",
        "customer_segment",
        "customer_activity_status",
        "customer_lifetime_orders",
        "customer_lifetime_value",
        "days_since_previous_order",
        "touched_at",
        "days_since_last_order",
        "favorite_category",
        "item_rows",
        "item_revenue",
    )


def customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate a warehouse, apply customer erasure requests, and return each table's row counts before and after."""
    extract = Extract(spark, data_dir)
    warehouse = extract.new_warehouse()
    run_concurrently(
        spark,
        [
            lambda: RawLoader(warehouse)
            .table()
            .append(extract.raw_events, partition=format_open_partition_name(date.max)),
            lambda: _build_all(warehouse, extract.raw_events),
            lambda: _replay_snapshots(extract, warehouse, any_change=False),
        ],
    )
    return erase_customers(warehouse, extract.read("customer_requests"), NOW).report


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw table, repair and merge the quarantined rows, and return the outcome for each of them."""
    extract = Extract(spark, data_dir)
    warehouse = extract.new_warehouse()
    incremental.rebuild_staging(warehouse, extract.raw_events, NOW)
    return replay_quarantine(warehouse, NOW)


def prepare_landing_and_warehouse(
    extract: Extract, *, refreshed: bool = False
) -> tuple[LandingFolder, Warehouse]:
    """Create the landing folder and a warehouse whose raw table predates the landed files.

    If ``refreshed`` is set, also run an initial refresh on that raw table.
    """
    warehouse = extract.new_warehouse()

    def populate_warehouse() -> None:
        RawLoader(warehouse).adopt(extract.path("raw_events"))
        if refreshed:
            refresh(None, warehouse, NOW)

    landing, _ = run_concurrently(
        extract.spark, [extract.new_landing_folder, populate_warehouse]
    )
    return landing, warehouse


def hourly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly job before and after the files land and return the final control totals."""
    landing, warehouse = prepare_landing_and_warehouse(
        Extract(spark, data_dir), refreshed=True
    )
    return refresh(landing, warehouse, LANDED_BY).totals


def hourly_refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly job, stop and restart its second run twice, and return the final customer summary."""
    landing, warehouse = prepare_landing_and_warehouse(
        Extract(spark, data_dir), refreshed=True
    )
    for stage in ("raw_load", "staging", None):
        refresh(landing, warehouse, LANDED_BY, stop_after=stage)
    summary_df = MODELS["analytics_customer_summary"].table(warehouse).read()
    return summary_df.select(
        "customer_id",
        "total_orders",
        "total_spent",
        "last_order_date",
        "days_since_last_order",
        "customer_segment",
        "customer_activity_status",
        "favorite_category",
    )


def landing_file_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every file in the landing folder with its compressed size and modification time."""
    return Extract(spark, data_dir).new_landing_folder().list_files()


def landing_new_file_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each daily landing folder has files that are not yet in the raw table."""
    extract = Extract(spark, data_dir)
    listing_df = extract.read("landing_files").withColumn(
        "size_bytes", octet_length("gzip_bytes")
    )
    return count_new_files_by_day(listing_df, extract.read("raw_events"))


def raw_load_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed files into an empty raw table and return its records with lineage and two parsed fields."""
    extract = Extract(spark, data_dir)
    loader = RawLoader(extract.new_warehouse())
    loader.load(extract.new_landing_folder(), LANDED_BY)
    raw_df = loader.table().read().select(*staging.RAW_KEY, "event_data")
    return staging.with_text_fields(raw_df, "event_id", "customer_first_name")


def _load_onto_raw_table(extract: Extract) -> RawLoader:
    landing, warehouse = prepare_landing_and_warehouse(extract)
    loader = RawLoader(warehouse)
    loader.load(landing, LANDED_BY)
    return loader


def raw_load_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new files into the raw table and return one summary row per file in the table."""
    loader = _load_onto_raw_table(Extract(spark, data_dir))
    raw_df = loader.table().read()
    file_stats_df = raw_df.groupBy("source_file").agg(
        count("*").alias("row_count"),
        F.max("file_row_number").alias("last_row_number"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    joined_df = file_stats_df.join(loader.report().read(), "source_file", "left")
    return joined_df.select(
        *file_stats_df.columns, col("status").eqNullSafe("loaded").alias("is_new")
    )


def raw_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new files into the raw table and return each landed file's status: loaded, failed or already loaded."""
    return _load_onto_raw_table(Extract(spark, data_dir)).report().read()


def raw_load_by_column_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed files into a table with one column per top-level JSON field, matched case-insensitively."""
    extract = Extract(spark, data_dir)
    flat_columns = ("event_id", "session_id", "event_timestamp", "event_type")
    nested_columns = ("customer", "order", "session")
    loader = RawLoader(
        extract.new_warehouse(),
        "events_by_column",
        columns=(*flat_columns, *nested_columns),
    )
    loader.load(extract.new_landing_folder(), LANDED_BY)
    parsed_df = records.with_json_object(
        loader.table().read(),
        "customer",
        records.build_string_schema(["customer_id"]),
        "buyer",
    )
    parsed_df = records.with_json_object(
        parsed_df, "order", records.build_string_schema(["order_id"]), "purchase"
    )
    return parsed_df.select(
        *staging.RAW_KEY, *flat_columns, "buyer.customer_id", "purchase.order_id"
    )


def replay_staging_merges(warehouse: Warehouse, deliveries_df: DataFrame) -> DataFrame:
    """Replay the monthly merges of valid deliveries and return staging. ``deliveries_df`` is read once per run."""
    for run_at in MONTHLY_RUNS:
        incremental.merge_staging(
            warehouse, deliveries_df.filter(is_loaded_by(run_at)), run_at
        )
    return MODELS["stg_events"].table(warehouse).read()


def stg_events_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update staging incrementally over three monthly runs, each with a three-day lookback from the latest event."""
    extract = Extract(spark, data_dir)
    with ScratchFolder(spark) as scratch:
        deliveries_df = scratch.keep(
            extract.deliveries(staging.FIELDS), **COMPRESSED_WRITE_OPTIONS
        )
        staged_df = replay_staging_merges(extract.new_warehouse(), deliveries_df)
    return staged_df.select(*EVENT_COLUMNS, "updated_at")


def stg_events_new_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evolve the staging schema by adding ``campaign`` in a later merge. It is null in rows the merge doesn't write."""
    extract = Extract(spark, data_dir)
    warehouse = extract.new_warehouse()
    first_run = MONTHLY_RUNS[0]
    with ScratchFolder(spark) as scratch:
        deliveries_df = scratch.keep(
            extract.deliveries(staging.FIELDS, staging.CAMPAIGN_COLUMNS),
            **COMPRESSED_WRITE_OPTIONS,
        )
        incremental.merge_staging(
            warehouse,
            deliveries_df.filter(is_loaded_by(first_run)).drop("campaign"),
            first_run,
        )
        incremental.merge_staging(
            warehouse, deliveries_df, NOW, extra=staging.CAMPAIGN_COLUMNS
        )
    staged_df = MODELS["stg_events"].table(warehouse).read()
    return staged_df.select(
        "event_id", "event_at", "event_type", "acquisition_channel", "campaign"
    )


def stg_events_lossless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw table, then merge the landed files with no lookback limit so late-arriving events are kept."""
    landing, warehouse = prepare_landing_and_warehouse(Extract(spark, data_dir))
    loader = RawLoader(warehouse)
    incremental.stage_raw_table(warehouse, loader.table(), NOW, lookback=None)
    loader.load(landing, LANDED_BY)
    incremental.stage_raw_table(warehouse, loader.table(), LANDED_BY, lookback=None)
    return MODELS["stg_events"].table(warehouse).read().select(*EVENT_COLUMNS)


def replay_customer_merges(
    warehouse: Warehouse, events_by_run: Mapping[datetime, DataFrame]
) -> DataFrame:
    """Merge each run's events into the customer dimension and return the final dimension."""
    for run_at, events_df in events_by_run.items():
        incremental.merge_customers(warehouse, events_df, run_at)
    return MODELS["dim_customers"].table(warehouse).read()


def dim_customers_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the customer dimension over three monthly runs, recomputing only customers with new orders."""
    extract = Extract(spark, data_dir)
    fulfilments_by_run = get_events_by_monthly_run(
        extract.deliveries(CUSTOMER_FIELDS), staging.is_fulfilment()
    )
    return replay_customer_merges(extract.new_warehouse(), fulfilments_by_run)


def _replay_snapshots(
    extract: Extract, warehouse: Warehouse | None = None, *, any_change: bool
) -> DataFrame:
    warehouse = warehouse or extract.new_warehouse()
    deliveries_df = staging.nullify_non_sale_details(extract.deliveries(ORDER_FIELDS))
    for run_at, events_df in get_events_by_monthly_run(deliveries_df).items():
        snapshot_orders(warehouse, events_df, run_at, any_change=any_change)
    return snapshot_table(warehouse, any_change=any_change).read()


def order_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD2 order history after three monthly runs. Only a later order time creates a new version."""
    versions_df = _replay_snapshots(Extract(spark, data_dir), any_change=False)
    opened_run = to_calendar_date("opened_at").alias("opened_run")
    return versions_df.select(
        "order_id", opened_run, *ORDER_COLUMNS, "valid_from", "valid_to"
    )


def order_snapshot_any_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD2 order history after three monthly runs. Every correction creates a new version."""
    versions_df = _replay_snapshots(Extract(spark, data_dir), any_change=True)
    return versions_df.select("order_id", "valid_from", "valid_to", *ORDER_COLUMNS)


def _build_load_schedule(
    extract: Extract, events_df: DataFrame | None
) -> list[tuple[date, list[LoadSpec]]]:
    """Return the load date and job specs for each run: the first exports, the second exports, then the backfills."""

    def build_export_specs(export_filter: Column) -> list[LoadSpec]:
        return [
            LoadSpec(
                "customers",
                lambda: extract.read("source_customers").filter(export_filter),
                FullRefresh(),
            ),
            LoadSpec(
                "orders",
                lambda: extract.read("source_orders").filter(export_filter),
                FromDate("order_date"),
            ),
        ]

    event_load_mode = DayDedupe(
        "event_at", key=["event_id"], order=staging.DELIVERY_SORT_KEY
    )
    is_first_export = col("exported_at") < moment(NOW)
    initial_events_spec = LoadSpec(
        "events", lambda: events_df.filter(is_loaded_by(FIRST_LOAD)), event_load_mode
    )
    return [
        (
            FIRST_LOAD.date(),
            [*build_export_specs(is_first_export), initial_events_spec],
        ),
        (RELOAD_FROM, build_export_specs(~is_first_export)),
        *(
            (day, [LoadSpec("events", lambda: events_df, event_load_mode)])
            for day in BACKFILL_DAYS
        ),
    ]


def _run_load_jobs(extract: Extract, job_names: Sequence[str]) -> Warehouse:
    warehouse = extract.new_warehouse()
    with ScratchFolder(extract.spark) as scratch:
        events_df = (
            scratch.keep(extract.deliveries(EVENT_COLUMNS))
            if "events" in job_names
            else None
        )
        for load_date, specs in _build_load_schedule(extract, events_df):
            selected_specs = [spec for spec in specs if spec.name in job_names]
            if selected_specs and (
                failed_jobs := table_loads.run_loads(
                    selected_specs, warehouse, load_date
                )
            ):
                raise RuntimeError(
                    f"The loads {failed_jobs} failed; see {table_loads.audit_table(warehouse).path}"
                )
    return warehouse


def load_customers_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first customer export, then replace it with the second."""
    return (
        _run_load_jobs(Extract(spark, data_dir), ["customers"])
        .table("loads", "customers")
        .read()
    )


def load_orders_from_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first order export, then use the second to reload all days from the load date onward."""
    return (
        _run_load_jobs(Extract(spark, data_dir), ["orders"])
        .table("loads", "orders")
        .read()
    )


def load_events_day_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the events available at month end, then backfill two individual days from all deliveries."""
    events_df = (
        _run_load_jobs(Extract(spark, data_dir), ["events"])
        .table("loads", "events")
        .read()
    )
    detail_columns = (
        "event_at",
        "event_type",
        "session_id",
        "customer_id",
        "order_id",
        "total_amount",
    )
    return events_df.select(
        "event_id", to_calendar_date("event_at").alias("event_date"), *detail_columns
    )


def load_job_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the customer, order and event loads together and return each job's latest audit record."""
    audits_df = table_loads.get_latest_job_audits(
        _run_load_jobs(Extract(spark, data_dir), ["customers", "orders", "events"])
    )
    return audits_df.select(
        "job_name", "load_mode", "status", "rows_loaded", "target_rows"
    )
