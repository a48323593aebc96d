"""Incremental updates for the staging and customer tables."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct

from tillhouse.functions.clock import EPOCH, to_calendar_date, moment
from tillhouse.models import marts, staging
from tillhouse.models.catalog import MODELS
from tillhouse.operators.balance import repartition_to_cores, skew_safe_join
from tillhouse.operators.dedupe import get_latest_per_key
from tillhouse.operators.merge import (
    get_partition_values,
    upsert,
    prefiltered_anti_join,
)
from tillhouse.operators.sieve import (
    find_duplicate_hashes,
    split_by_keys,
    split_by_hash,
)
from tillhouse.plans import raw_progress, touches
from tillhouse.session import run_concurrently
from tillhouse.sources.files import COMPRESSED_WRITE_OPTIONS
from tillhouse.sources.schemas import SchemaMismatchError, enforce_schema
from tillhouse.sources.scratch import ScratchFolder
from tillhouse.sources.tables import PARTITION_COLUMN, Notes, Table
from tillhouse.sources.warehouse import (
    Warehouse,
    get_latest_partitions,
    get_partitions_for_days,
)


@dataclass(frozen=True)
class Lookback:
    """A merge's lookback window, measured from the high-water mark (the target table's latest timestamp).

    A single far-future event advances the high-water mark and causes subsequent events to be skipped.
    ``ignore_future`` prevents this by considering only timestamps up to the run time.
    """

    span: timedelta
    ignore_future: bool = False

    def cutoff(self, table: Table, time_column: str, run_at: datetime) -> datetime:
        """Return the exclusive lower bound on the timestamps to merge."""
        if self.ignore_future:
            df = table.read(get_latest_partitions(table, run_at)).filter(
                col(time_column) <= moment(run_at)
            )
        else:
            df = table.read(get_latest_partitions(table))
        return (df.agg(F.max(time_column)).first()[0] or EPOCH) - self.span


EVENT_LOOKBACK = Lookback(timedelta(days=3))
CUSTOMER_LOOKBACK = Lookback(timedelta(0))


def stamped(df: DataFrame, run_at: datetime) -> DataFrame:
    """Add an ``updated_at`` audit column set to the run time."""
    return df.withColumn("updated_at", moment(run_at))


def quarantine_table(warehouse: Warehouse) -> Table:
    """Return the table of raw rows rejected by staging, with their rejection reasons."""
    return warehouse.table("staging", "stg_events_quarantine")


def build_staged_events(
    valid_df: DataFrame,
    run_at: datetime,
    extra: staging.ExtraColumns | None = None,
    scratch: ScratchFolder | None = None,
) -> DataFrame:
    """Deduplicate valid deliveries into staging rows and enforce the declared schema.

    Only candidate duplicates are shuffled and sorted to pick the latest delivery. This scans ``valid_df``
    several times, so it should be materialized. Passing ``scratch`` makes the result cheap to re-read.
    """

    def maybe_materialize(df: DataFrame) -> DataFrame:
        return scratch.keep(df, **COMPRESSED_WRITE_OPTIONS) if scratch else df

    duplicate_candidates_df, unique_df = split_by_hash(
        valid_df,
        ["event_id"],
        maybe_materialize(find_duplicate_hashes(valid_df, ["event_id"])),
    )
    # Rebalance by day: deduplication spreads these events across all tasks, and each would write a small file per day.
    latest_df = get_latest_per_key(
        duplicate_candidates_df, ["event_id"], staging.DELIVERY_SORT_KEY
    ).withColumn("_day", to_calendar_date("event_at"))
    events_df = staging.with_sold_lines(
        unique_df.union(
            maybe_materialize(latest_df.hint("rebalance", "_day").drop("_day"))
        )
    )
    return enforce_schema(stamped(events_df, run_at), staging.declared_schema(extra))


def rebuild_staging(
    warehouse: Warehouse,
    raw: DataFrame | Table,
    run_at: datetime,
    extra: staging.ExtraColumns | None = None,
) -> None:
    """Overwrite the staging and quarantine tables, parsing the JSON once for both.

    If ``raw`` is the raw ``Table``, a checkpoint is saved for ``stage_raw_table`` to resume from.
    """
    deliveries_df = (
        _parse_raw_rows(raw.read(), extra)
        if isinstance(raw, Table)
        else staging.parse(raw, extra=extra)
    )

    def record_checkpoint(valid_df: DataFrame) -> Notes:
        if not isinstance(raw, Table):
            return {"run_at": run_at.isoformat()}
        new_rows_df = raw_progress.read_new_rows(
            warehouse, raw, MODELS["stg_events"].table(warehouse).notes
        )
        return {
            **_build_checkpoint(valid_df, {}, run_at),
            **raw_progress.record(warehouse, raw, new_rows_df),
        }

    with ScratchFolder(warehouse.spark) as scratch:
        deliveries_df = scratch.keep(deliveries_df, **COMPRESSED_WRITE_OPTIONS)
        valid_df = staging.filter_valid_deliveries(deliveries_df)
        events_df, metadata = run_concurrently(
            warehouse.spark,
            [
                lambda: build_staged_events(valid_df, run_at, extra, scratch),
                lambda: record_checkpoint(valid_df),
            ],
        )
        run_concurrently(
            warehouse.spark,
            [
                lambda: MODELS["stg_events"]
                .table(warehouse)
                .replace(events_df, metadata),
                lambda: quarantine_table(warehouse).replace(
                    staging.invalid(deliveries_df)
                ),
            ],
        )


def merge_staging(
    warehouse: Warehouse,
    valid_df: DataFrame,
    run_at: datetime,
    *,
    lookback: Lookback = EVENT_LOOKBACK,
    extra: staging.ExtraColumns | None = None,
) -> None:
    """Upsert valid deliveries within the lookback window into staging, or load them all if the table is missing.

    Events and corrections dated before the window are ignored. Columns in ``extra`` are added to the
    table schema and are null for existing rows.
    """
    table = _get_merge_target(warehouse)
    cutoff = lookback.cutoff(table, "event_at", run_at) if table.exists else None
    with ScratchFolder(warehouse.spark) as scratch:
        _merge_events(
            table,
            build_staged_events(
                _filter_after_cutoff(valid_df, cutoff), run_at, extra, scratch
            ),
        )


def stage_raw_table(
    warehouse: Warehouse,
    raw: Table,
    run_at: datetime,
    *,
    lookback: Lookback | None = EVENT_LOOKBACK,
    extra: staging.ExtraColumns | None = None,
) -> bool:
    """Merge the raw table into staging and quarantine invalid rows. Returns False if this run was already applied.

    Equivalent to ``merge_staging`` over the whole raw table, but avoids a full scan. ``raw_progress`` tracks
    processed files, and the staging table's metadata holds the latest event time per load date, so a run
    parses only new loads and the load dates with events in the lookback window.

    If ``lookback`` is None, new loads are merged regardless of event time. The table then always matches
    a full rebuild, at the cost of rewriting older partitions.
    """
    table = _get_merge_target(warehouse)
    checkpoint_version = raw_progress.get_checkpoint_version(table.notes)
    new_rows_df = raw_progress.read_new_rows(warehouse, raw, table.notes)
    # A merge moves the high-water mark, so it isn't idempotent: a rerun could restore a superseded delivery.
    if table.notes.get("run_at") == run_at.isoformat() and new_rows_df.isEmpty():
        return False
    if not table.exists:
        rebuild_staging(warehouse, raw, run_at, extra)
        return True

    max_event_times = table.notes.get("newest_event_by_load_day", {})
    cutoff = lookback.cutoff(table, "event_at", run_at) if lookback else None
    # With a checkpoint, a join has already distributed the new rows; checking their partition count would run it twice.
    deliveries_df = (
        staging.parse(new_rows_df, extra=extra)
        if checkpoint_version
        else _parse_raw_rows(new_rows_df, extra)
    )
    if checkpoint_version and cutoff:
        deliveries_df = deliveries_df.union(
            _parse_raw_rows(
                _prune_load_days(raw, max_event_times, cutoff), extra
            ).filter(isnull("reason"))
        )

    with ScratchFolder(warehouse.spark) as scratch:
        deliveries_df = scratch.keep(deliveries_df, **COMPRESSED_WRITE_OPTIONS)
        valid_df = staging.filter_valid_deliveries(deliveries_df)
        event_checkpoint, file_checkpoint, _ = run_concurrently(
            warehouse.spark,
            [
                lambda: _build_checkpoint(valid_df, max_event_times, run_at),
                lambda: raw_progress.record(warehouse, raw, new_rows_df),
                lambda: _write_quarantine(
                    warehouse, staging.invalid(deliveries_df), checkpoint_version
                ),
            ],
        )
        events_df = build_staged_events(
            _filter_after_cutoff(valid_df, cutoff), run_at, extra
        )
        metadata = {**event_checkpoint, **file_checkpoint}
        if lookback:
            _merge_events(table, events_df, metadata)
        else:
            merge_later_deliveries(warehouse, events_df, run_at, metadata)
    return True


def merge_later_deliveries(
    warehouse: Warehouse,
    events_df: DataFrame,
    run_at: datetime,
    metadata: Notes | None = None,
) -> None:
    """Upsert the rows from ``build_staged_events`` that are new or supersede a stored delivery, and log the changes."""
    table = _get_merge_target(warehouse)
    delivery_order = struct(*staging.DELIVERY_SORT_KEY)
    with ScratchFolder(warehouse.spark) as scratch:
        events_df = scratch.keep(events_df, **COMPRESSED_WRITE_OPTIONS)
        existing_df = table.read_with_partition().select(
            "event_id",
            delivery_order.alias("stored"),
            PARTITION_COLUMN,
            *touches.CHANGE_LOG_COLUMNS,
        )
        existing_df = split_by_keys(existing_df, events_df.select("event_id")).suspects
        matched_df = scratch.keep(
            existing_df.join(
                events_df.select("event_id", delivery_order.alias("offered")),
                "event_id",
            )
        )
        upserts_df = prefiltered_anti_join(
            events_df,
            matched_df.filter("stored >= offered").select("event_id"),
            scratch,
        )
        superseded_df = matched_df.filter("stored < offered")
        changes_df = upserts_df.select(*touches.CHANGE_LOG_COLUMNS).union(
            superseded_df.select(*touches.CHANGE_LOG_COLUMNS)
        )
        change_log_metadata = touches.record(warehouse, table, changes_df, run_at)
        affected_partitions = get_partition_values(superseded_df)
        unchanged_df = prefiltered_anti_join(
            table.read(affected_partitions), superseded_df.select("event_id"), scratch
        )
        table.swap(
            affected_partitions,
            unchanged_df.unionByName(upserts_df, allowMissingColumns=True),
            {**(metadata or {}), **change_log_metadata},
        )


def _get_merge_target(warehouse: Warehouse) -> Table:
    table = MODELS["stg_events"].table(warehouse)
    if table.exists and (
        missing_columns := set(staging.declared_schema().names)
        - set(table.schema.names)
    ):
        raise SchemaMismatchError(
            f"The staging table lacks {sorted(missing_columns)}; rebuild it once"
        )
    return table


def _build_checkpoint(
    valid_df: DataFrame, previous_max_event_times: Mapping[str, str], run_at: datetime
) -> Notes:
    """Build checkpoint metadata with the run time and the updated latest event time per load date."""
    max_event_times = dict(previous_max_event_times)
    for day, event_time in (
        valid_df.groupBy(to_calendar_date("loaded_at")).agg(F.max("event_at")).collect()
    ):
        max_event_times[day.isoformat()] = max(
            event_time.isoformat(), max_event_times.get(day.isoformat(), "")
        )
    return {"run_at": run_at.isoformat(), "newest_event_by_load_day": max_event_times}


def _filter_after_cutoff(events_df: DataFrame, cutoff: datetime | None) -> DataFrame:
    return events_df.filter(col("event_at") > moment(cutoff)) if cutoff else events_df


def _parse_raw_rows(raw_df: DataFrame, extra: staging.ExtraColumns | None) -> DataFrame:
    return staging.parse(repartition_to_cores(raw_df, *staging.RAW_KEY), extra=extra)


def _prune_load_days(
    raw: Table, max_event_times: Mapping[str, str], cutoff: datetime
) -> DataFrame:
    """Read only the load dates that contain an event after the cutoff."""
    load_dates = [
        date.fromisoformat(day)
        for day, event_time in max_event_times.items()
        if event_time > cutoff.isoformat()
    ]
    return raw.read(get_partitions_for_days(raw, load_dates)).filter(
        to_calendar_date("loaded_at").isin(load_dates)
    )


def _write_quarantine(
    warehouse: Warehouse, invalid_df: DataFrame, checkpoint_version: int
) -> None:
    """Write invalid rows to a partition keyed by checkpoint version, so a retried merge overwrites its earlier output."""
    table = quarantine_table(warehouse)
    partition = f"after-{checkpoint_version:09d}"
    table.swap(
        {partition} if checkpoint_version else table.partitions,
        invalid_df,
        partition=partition,
    )


def _merge_events(
    table: Table, events_df: DataFrame, metadata: Notes | None = None
) -> None:
    if not table.exists:
        table.replace(events_df, metadata)
        return
    with ScratchFolder(table.spark) as scratch:
        upsert(
            table,
            scratch.keep(events_df, **COMPRESSED_WRITE_OPTIONS),
            ["event_id"],
            metadata,
        )


def merge_customers(
    warehouse: Warehouse,
    events_df: DataFrame,
    run_at: datetime,
    *,
    lookback: Lookback | None = CUSTOMER_LOOKBACK,
) -> None:
    """Upsert customers with a fulfilment after the cutoff, recomputing each from their full event history.

    Other rows are unchanged, so their activity status goes stale, and a late-arriving fulfilment dated
    before the cutoff is missed until that customer orders again. ``customer_drift`` measures the impact.
    If the table is missing or ``lookback`` is None, all customers are recomputed.
    """
    table = MODELS["dim_customers"].table(warehouse)
    metadata = {"run_at": run_at.isoformat()}
    if not (table.exists and lookback):
        table.replace(
            stamped(marts.dim_customers(events_df, run_at.date()), run_at), metadata
        )
        return
    fulfilments_df = events_df.filter(staging.is_fulfilment())
    recent_df = _filter_after_cutoff(
        fulfilments_df, lookback.cutoff(table, "last_order_date", run_at)
    )
    affected_df = skew_safe_join(
        fulfilments_df,
        recent_df.select("customer_id").distinct(),
        "customer_id",
        "left_semi",
    )
    with ScratchFolder(warehouse.spark) as scratch:
        recomputed_df = scratch.keep(
            stamped(marts.dim_customers(affected_df, run_at.date()), run_at)
        )
        upsert(table, recomputed_df, ["customer_id"], metadata)
