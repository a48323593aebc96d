"""Queries that run data quality checks on an extract."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.extract import (
    CUSTOMER_FIELDS,
    LINE_FIELDS,
    MODEL_FIELDS,
    NOW,
    TODAY,
    Extract,
    get_events_by_monthly_run,
)
from tillhouse.models import marts, staging
from tillhouse.models.catalog import MODELS, Models
from tillhouse.plans.build import logged_tests
from tillhouse.plans.queries import replay_customer_merges, replay_staging_merges
from tillhouse.plans.run_log import RunLog
from tillhouse.quality import audits, data_tests, freshness, reconciliation
from tillhouse.sources.files import COMPRESSED_WRITE_OPTIONS
from tillhouse.sources.scratch import ScratchFolder, materialize

FRESHNESS_CHECK_RANGE = (datetime(2026, 2, 1), datetime(2026, 3, 3))


def quality_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all data tests and return the stored report with each test's failure count and status."""
    extract = Extract(spark, data_dir)
    warehouse = extract.new_warehouse()
    with RunLog(warehouse, "data_tests", NOW) as run_log, ScratchFolder(
        spark
    ) as scratch:
        models = Models.from_events(scratch.keep(extract.events(MODEL_FIELDS)), TODAY)
        logged_tests(warehouse, models, MODELS, NOW, run_log)
    return data_tests.results_table(warehouse).read().drop("run_at")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model rows with a null in a required column."""
    return data_tests.find_not_null_failures(
        Extract(spark, data_dir).models(MODEL_FIELDS), NOW
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate key values in each model."""
    return data_tests.repeated_keys(
        Extract(spark, data_dir).fulfilment_models(MODEL_FIELDS), NOW
    )


def check_event_time_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events dated in the future or before 2025. These log a warning but don't fail the run."""
    test = data_tests.EVENT_TIME_IS_VALID
    models = Models.from_events(Extract(spark, data_dir).events(["event_type"]), TODAY)
    failures_df = materialize(
        test.failures(models, NOW).select(
            "event_id", "event_type", "event_at", "reason"
        )
    )
    test.result(failures_df.count())
    return failures_df


def check_amounts_not_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events with a negative total, tax or shipping amount."""
    output_columns = ("event_id", "event_type", "order_id", *staging.AMOUNT_COLUMNS)
    models = Models.from_events(Extract(spark, data_dir).events(output_columns), TODAY)
    return data_tests.AMOUNTS_ARE_NOT_NEGATIVE.failures(models, NOW).select(
        *output_columns
    )


def check_event_id_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events delivered more than once, distinguishing duplicates from corrections."""
    return audits.repeated_events(Extract(spark, data_dir).raw_events)


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the raw table's freshness at each hourly check over one month."""
    return freshness.hourly_freshness(
        Extract(spark, data_dir).read("raw_events"), *FRESHNESS_CHECK_RANGE
    )


def audit_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows for each spelling of the event type."""
    return audits.event_types(Extract(spark, data_dir).raw_events)


def audit_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find types, channels, devices and countries that differ from a more frequent value only in case or padding."""
    return audits.stray_spellings(Extract(spark, data_dir).events(audits.LABEL_COLUMNS))


def audit_dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension's row count and a sample row."""
    customers_df = marts.dim_customers(
        Extract(spark, data_dir).fulfilments(CUSTOMER_FIELDS), TODAY
    )
    return audits.customer_count_and_sample(customers_df)


def raw_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field names and JSON types in the raw table, with their first and last load times."""
    return audits.field_profile(Extract(spark, data_dir).raw_events)


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of event arrival delays for each load date."""
    return audits.arrival_delays(Extract(spark, data_dir).raw_events)


def stg_lookback_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events and corrections missed by monthly merges with a three-day lookback."""
    extract = Extract(spark, data_dir)
    deliveries_df = materialize(
        extract.deliveries(staging.FIELDS), **COMPRESSED_WRITE_OPTIONS
    )
    incremental_df = replay_staging_merges(extract.new_warehouse(), deliveries_df)
    return reconciliation.lookback_losses(
        staging.deduplicate_stored_events(deliveries_df), incremental_df
    )


def dim_customers_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers that monthly merges miss or leave with stale totals or a stale status."""
    extract = Extract(spark, data_dir)
    fulfilments_by_run = get_events_by_monthly_run(
        extract.deliveries(CUSTOMER_FIELDS), staging.is_fulfilment()
    )
    incremental_df = replay_customer_merges(extract.new_warehouse(), fulfilments_by_run)
    return reconciliation.customer_drift(
        marts.dim_customers(fulfilments_by_run[NOW], TODAY), incremental_df
    )


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fulfilments whose total doesn't match the sum of their line items."""
    return reconciliation.order_total_issues(
        Extract(spark, data_dir).fulfilments([*LINE_FIELDS, "total_amount"])
    )
