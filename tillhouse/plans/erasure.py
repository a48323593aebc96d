"""Erasure of deleted customers from warehouse tables, including raw records, so that a rebuild cannot restore them."""

from datetime import datetime
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    explode,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
)

from tillhouse.functions.clock import to_calendar_date
from tillhouse.models import staging
from tillhouse.models.catalog import MODELS
from tillhouse.operators.balance import repartition_to_cores
from tillhouse.operators.merge import (
    find_partitions_with_keys,
    prefiltered_semi_join,
    anti_join,
)
from tillhouse.operators.sieve import split_by_keys
from tillhouse.plans import build
from tillhouse.plans.incremental import quarantine_table
from tillhouse.plans.raw_load import RawLoader
from tillhouse.plans.run_log import RunLog
from tillhouse.plans.snapshots import snapshot_table
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import ScratchFolder, remove_if_process_owned
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import (
    Warehouse,
    get_open_partitions,
    get_partitions_for_days,
)


class ErasureResult(NamedTuple):
    """Row counts per table before and after erasure, and old version folders that may still contain erased rows."""

    report: DataFrame
    folders_to_expire: list[str]


def erase_customers(
    warehouse: Warehouse,
    requests_df: DataFrame,
    run_at: datetime,
    extra: staging.ExtraColumns | None = None,
) -> ErasureResult:
    """Remove customers with a DELETE request from the raw table, the quarantine table and the order snapshots.

    The models are then rebuilt, since other customers' sessions can change too. An interrupted run is
    completed by the next one, and a run with nothing to erase leaves the data tables unchanged.

    Tillhouse never deletes files from a caller-provided warehouse, so erasure is permanent only once
    ``folders_to_expire`` are removed. Landed files, skipped files and live tables have their own retention.
    """
    report_table = warehouse.table("logs", "erasure_report")
    with RunLog(warehouse, "erasure", run_at) as log, ScratchFolder(
        warehouse.spark
    ) as scratch:
        ids = scratch.keep(
            requests_df.filter("http_method = 'DELETE'")
            .select("customer_id")
            .dropna()
            .distinct()
        )
        if "unfinished_since_raw_version" not in report_table.notes:
            metadata = {
                "unfinished_since_raw_version": RawLoader(warehouse).table().version
            }
            report_table.replace(
                _compute_table_totals(warehouse).select(
                    "table_name", col("row_count").alias("rows_before")
                ),
                metadata,
            )

        tables = _get_erasure_tables(warehouse)
        raw = tables["raw_events"]
        quarantine = tables["stg_events_quarantine"]
        snapshot_tables = [
            table for name, table in tables.items() if name.startswith("order_snapshot")
        ]
        with log.step("erase"):
            tasks = [
                partial(_erase_records, table, ids, scratch)
                for table in (raw, quarantine)
            ]
            run_concurrently(
                warehouse.spark,
                tasks
                + [partial(_erase_versions, table, ids) for table in snapshot_tables],
            )
        if raw.version != report_table.notes["unfinished_since_raw_version"]:
            build.build_models(warehouse, MODELS, run_at, log, raw, extra)
        totals_after_df = _compute_table_totals(warehouse).withColumnRenamed(
            "row_count", "rows_after"
        )
        report_table.replace(report_table.read().join(totals_after_df, "table_name"))

    unused_folders = [
        folder
        for table in _get_erasure_tables(warehouse).values()
        for folder in table.unused_folders()
    ]
    unused_external_folders = {raw.notes.get("adopted")} - {None, *raw.folders()}
    return ErasureResult(
        report_table.read(),
        [
            *remove_if_process_owned(warehouse.spark, unused_folders),
            *unused_external_folders,
        ],
    )


def find_customer_records(
    raw_df: DataFrame, ids: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """The lineage of the raw rows whose customer is one of the ids, or that have ``"customer_id":"ID"`` anywhere.

    The columns ``keep`` come with it.
    """
    # IDs may contain quotes, so build one pattern for each distinct number of embedded quotes.
    quote_counts = [
        count
        for (count,) in ids.select(regexp_count("customer_id", lit('"')))
        .distinct()
        .collect()
    ]
    patterns = (
        lit(f'"(?=customer_id" *: *"((?:[^"]*"){{{count}}}[^"]*)")')
        for count in quote_counts
    )
    referenced_ids = concat(
        array("customer_id"),
        *(regexp_extract_all("event_data", pattern, 1) for pattern in patterns),
    )
    parsed_df = staging.with_text_fields(
        repartition_to_cores(raw_df, *staging.RAW_KEY), "customer_id"
    )
    references_df = parsed_df.select(
        *staging.DELIVERY_SORT_KEY,
        *passthrough_columns,
        explode(array_distinct(referenced_ids)).alias("customer_id"),
    )
    return prefiltered_semi_join(references_df, ids).drop("customer_id").distinct()


def _erase_records(table: Table, ids: DataFrame, scratch: ScratchFolder) -> None:
    to_erase_df = scratch.keep(
        find_customer_records(_with_first_customer_id(table.read()), ids, "first_named")
    )
    if load_dates := [
        day
        for (day,) in to_erase_df.select(to_calendar_date("loaded_at"))
        .distinct()
        .collect()
    ]:
        affected_partitions = (
            get_partitions_for_days(table, load_dates)
            if table.partition_by
            else table.partitions
        )
        # Rewrite each bulk history partition as a unit, since repartitioning it by day would shuffle every record.
        for name in affected_partitions & get_open_partitions(table):
            table.swap(
                {name},
                _exclude_erased_records(table.read({name}), to_erase_df, scratch),
                partition=name,
            )
        if date_partitions := affected_partitions - get_open_partitions(table):
            table.swap(
                date_partitions,
                _exclude_erased_records(
                    table.read(date_partitions), to_erase_df, scratch
                ),
            )


def _exclude_erased_records(
    raw_df: DataFrame, to_erase_df: DataFrame, scratch: ScratchFolder
) -> DataFrame:
    """Drop the erased records, prefiltering on the payload's first customer ID so that only candidates are joined."""
    candidates_df, unaffected_df = split_by_keys(
        _with_first_customer_id(raw_df), to_erase_df.select("first_named")
    )
    # Nearly all candidates are erased, so shuffle only their lineage columns to find the few whose payload is retained.
    retained_keys_df = scratch.keep(
        anti_join(candidates_df.select(*to_erase_df.columns), to_erase_df).distinct()
    )
    return unaffected_df.union(
        prefiltered_semi_join(candidates_df, retained_keys_df)
    ).drop("first_named")


def _with_first_customer_id(raw_df: DataFrame) -> DataFrame:
    return raw_df.withColumn(
        "first_named", regexp_extract("event_data", '"customer_id" *: *"([^"]*)', 1)
    )


def _erase_versions(history: Table, ids: DataFrame) -> None:
    if affected_partitions := find_partitions_with_keys(history, ids):
        history.swap(
            affected_partitions, anti_join(history.read(affected_partitions), ids)
        )


def _get_erasure_tables(warehouse: Warehouse) -> dict[str, Table]:
    snapshot_tables = (
        snapshot_table(warehouse, any_change=any_change) for any_change in (False, True)
    )
    return {
        "raw_events": RawLoader(warehouse).table(),
        "stg_events_quarantine": quarantine_table(warehouse),
        **{
            table.path.rpartition("/")[2]: table
            for table in snapshot_tables
            if table.exists
        },
        **{
            name: MODELS[name].table(warehouse) for name in build.CONTROL_AMOUNT_COLUMNS
        },
    }


def _compute_table_totals(warehouse: Warehouse) -> DataFrame:
    totals = (
        build.compute_control_totals(name, table.read())
        for name, table in _get_erasure_tables(warehouse).items()
    )
    return reduce(DataFrame.union, totals)
