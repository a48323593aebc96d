"""Recover quarantined events that are invalid only because of an array wrapper or field name casing."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    greatest,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    struct,
    when,
)

from tillhouse.functions import records
from tillhouse.models import staging
from tillhouse.models.catalog import MODELS
from tillhouse.models.staging import DELIVERY_SORT_KEY, RAW_KEY
from tillhouse.operators.balance import skew_safe_join
from tillhouse.plans import incremental
from tillhouse.sources.scratch import ScratchFolder
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse

REPORT_EVENT_COLUMNS = (
    "event_id",
    "event_at",
    "event_type",
    "customer_id",
    "total_amount",
)


def replay_report_table(warehouse: Warehouse) -> Table:
    """Return the table that records the outcome of each row's first replay."""
    return warehouse.table("logs", "quarantine_replay")


def repair_records(
    raw_df: DataFrame, extra: staging.ExtraColumns | None = None
) -> DataFrame:
    """Unwrap single-element JSON arrays and lowercase each record's top-level keys.

    If keys differ only by case, the lexicographically greatest is used. Records that are still not
    JSON objects after unwrapping are left unchanged.
    """
    paths = [*(path for path, _ in staging.FIELDS.values()), *(extra or {}).values()]
    unwrapped_json = regexp_replace(
        "event_data", r"(?s)\A[ \t\r\n]*\[(.*)\][ \t\r\n]*\z", "$1"
    )
    parsed_df = records.with_json_object(
        raw_df.withColumn("inside", unwrapped_json),
        "inside",
        "map<string, string>",
        "members",
    )

    def build_json_field(name: str) -> Column:
        matched_key = records.find_key_ignore_case("members", name)
        quoted_value = records.get_quoted_string(
            col("inside"), concat(lit("$."), matched_key)
        )
        return concat(
            lit(f'"{name}":'), coalesce(quoted_value, col("members")[matched_key])
        )

    json_fields = concat_ws(
        ",",
        *map(build_json_field, dict.fromkeys(path.partition(".")[0] for path in paths)),
    )
    repaired_json = when(isnull("members"), col("event_data")).otherwise(
        concat(lit("{"), json_fields, lit("}"))
    )
    return parsed_df.select(repaired_json.alias("event_data"), *DELIVERY_SORT_KEY)


def replay_quarantine(
    warehouse: Warehouse, run_at: datetime, extra: staging.ExtraColumns | None = None
) -> DataFrame:
    """Repair quarantined rows, merge the valid ones into staging, and return the replay report.

    A row's ``outcome`` is still_invalid, superseded (by a later delivery), replaced or inserted. Only
    still_invalid rows remain in quarantine. The quarantine table is updated last, so an interrupted run
    loses no rows. The raw table is not modified, so rerun the replay after rebuilding staging.
    """
    quarantine_table = incremental.quarantine_table(warehouse)
    staging_table = MODELS["stg_events"].table(warehouse)
    report = replay_report_table(warehouse)
    with ScratchFolder(warehouse.spark) as scratch:
        deliveries_df = scratch.keep(
            staging.parse(repair_records(quarantine_table.read(), extra), extra=extra)
        )
        unreported_df = (
            deliveries_df.join(report.read(), list(RAW_KEY), "left_anti")
            if report.exists
            else deliveries_df
        )
        if not (report.exists and unreported_df.isEmpty()):
            report.append(
                _classify_replay_outcomes(
                    unreported_df,
                    staging.filter_valid_deliveries(deliveries_df),
                    staging_table.read(),
                )
            )
        recovered_df = staging.filter_valid_deliveries(deliveries_df)
        if not recovered_df.isEmpty():
            incremental.merge_later_deliveries(
                warehouse,
                incremental.build_staged_events(recovered_df, run_at, extra),
                run_at,
            )
            quarantine_table.replace(
                quarantine_table.read().join(recovered_df, list(RAW_KEY), "left_anti")
            )
    return report.read()


def _classify_replay_outcomes(
    deliveries_df: DataFrame, recovered_df: DataFrame, staged_df: DataFrame
) -> DataFrame:
    sort_key = struct(*DELIVERY_SORT_KEY)
    staged_keys_df = staged_df.select("event_id", sort_key.alias("stored"))
    latest_keys_df = (
        recovered_df.groupBy("event_id")
        .agg(F.max(sort_key).alias("latest"))
        .join(staged_keys_df, "event_id", "left")
    )
    outcome = (
        when(isnotnull("reason"), "still_invalid")
        .when(sort_key < greatest("latest", "stored"), "superseded")
        .when(isnotnull("stored"), "replaced")
        .otherwise("inserted")
    )
    event_columns = (
        when(isnull("reason"), col(name)).alias(name) for name in REPORT_EVENT_COLUMNS
    )
    joined_df = skew_safe_join(deliveries_df, latest_keys_df, "event_id", "left")
    return joined_df.select(
        *RAW_KEY, outcome.alias("outcome"), "reason", *event_columns
    )
