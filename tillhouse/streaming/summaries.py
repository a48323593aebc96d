"""Streaming event summaries that stay exact as late events and corrections arrive.

A streaming aggregate can only accumulate. A correction must also retract its event's previous
contribution, which isn't possible for a minimum or a distinct count. The groups affected by a batch are
therefore recomputed from their events, with the same function as the batch model.

Spark's state store holds each event's current version and, in ``places``, the (group key, day) pairs of
all its versions. A batch can therefore tell which groups its events enter and leave without reading a
table. It appends a change record per event and pair, and reads only the affected groups' date partitions.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    lit,
    max_by,
    struct,
    when,
)

from tillhouse.functions.clock import to_calendar_date, hour_start
from tillhouse.models import intermediate, marts, staging
from tillhouse.models.staging import DELIVERY_SORT_KEY, SESSION_ORIGIN_COLUMNS
from tillhouse.operators.balance import skew_safe_join
from tillhouse.operators.dedupe import get_latest_per_key
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import ScratchFolder
from tillhouse.sources.warehouse import Warehouse, get_partitions_for_days
from tillhouse.streaming.runner import LAYER, append_once, run_stream


@dataclass(frozen=True)
class LiveSummary:
    """A summary stored in ``live/<name>``, where each batch appends an updated row for every affected ``key``.

    ``group_of`` returns an event's group key, or null to exclude the event. ``summarise`` aggregates events
    into one row per group; its input has the key, each event's id, time and type, and ``columns``. Unless
    each group falls ``within_one_day``, a narrow index table of each group's days is kept and scanned by every batch.
    """

    name: str
    key: str
    group_of: Callable[[], Column]
    columns: tuple[str, ...]
    summarise: Callable[[DataFrame], DataFrame]
    within_one_day: bool = False

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Return the latest row for each group that still has events."""
        latest_df = get_latest_per_key(
            warehouse.table(LAYER, self.name).read(), [self.key], ["batch_id"]
        )
        return latest_df.filter("has_events").drop("has_events", "batch_id")

    def keep(
        self, raw: DataFrame, warehouse: Warehouse, every: str | None = None
    ) -> None:
        """Update the summary after each micro-batch of raw rows."""
        run_stream(
            self.name,
            self._changed_events(raw),
            warehouse,
            partial(self._apply, warehouse),
            every,
        )

    def _changed_events(self, raw: DataFrame) -> DataFrame:
        """Aggregate deliveries into each event's current version and all of its (group key, day) pairs.

        A delivery with a null group key can still supersede an earlier one, but its details needn't be stored.
        """
        has_group = self.group_of().isNotNull()
        group_day = struct(
            self.group_of().alias(self.key), to_calendar_date("event_at").alias("day")
        )
        version = struct(
            group_day.alias("place"),
            struct("event_at", "event_type", *self.columns).alias("details"),
        )
        deliveries_df = staging.filter_valid_deliveries(
            staging.parse(raw, ("event_type", *self.columns))
        )
        return deliveries_df.groupBy("event_id").agg(
            max_by(when(has_group, version), struct(*DELIVERY_SORT_KEY)).alias(
                "current"
            ),
            collect_set(when(has_group, group_day)).alias("places"),
        )

    def _apply(
        self, warehouse: Warehouse, changed_events_df: DataFrame, batch_id: int
    ) -> None:
        events_table = warehouse.table(
            LAYER, f"{self.name}_events", "day", sort_by=[self.key]
        )
        batch_id_col = lit(batch_id).cast("long").alias("batch_id")
        details_col = when(
            col("place") == col("current.place"), col("current.details")
        ).alias("details")
        changes_df = changed_events_df.select(
            "event_id", "current", explode("places").alias("place")
        )
        with ScratchFolder(warehouse.spark) as scratch:
            changes_df = scratch.keep(
                changes_df.select("place.*", "event_id", details_col, batch_id_col)
            )
            affected_keys_df = changes_df.select(self.key).distinct()
            affected_days, _ = run_concurrently(
                warehouse.spark,
                [
                    partial(self._days, warehouse, changes_df, batch_id),
                    partial(append_once, events_table, changes_df, batch_id),
                ],
            )
            history_df = skew_safe_join(
                events_table.read(get_partitions_for_days(events_table, affected_days)),
                affected_keys_df,
                self.key,
                "left_semi",
            )
            current_df = get_latest_per_key(
                history_df, ["event_id", self.key, "day"], ["batch_id"]
            ).dropna(subset="details")
            summary_df = self.summarise(
                current_df.select(self.key, "event_id", "details.*")
            )
            summary_df = affected_keys_df.join(
                summary_df.withColumn("has_events", lit(True)), self.key, "left"
            )
            append_once(
                warehouse.table(LAYER, self.name),
                summary_df.select("*", batch_id_col),
                batch_id,
            )

    def _days(
        self, warehouse: Warehouse, changes_df: DataFrame, batch_id: int
    ) -> list[date]:
        """Return the days on which the affected groups may have events, updating the day index if one is used."""
        group_days_df = changes_df.select(self.key, "day").distinct()
        if not self.within_one_day:
            index_table = warehouse.table(LAYER, f"{self.name}_days")
            append_once(index_table, group_days_df, batch_id)
            group_days_df = skew_safe_join(
                index_table.read(),
                changes_df.select(self.key).distinct(),
                self.key,
                "left_semi",
            )
        return [day for (day,) in group_days_df.select("day").distinct().collect()]


# Each session's time span, event count, conversion flag, channel and device. Sessions never time out.
SESSIONS = LiveSummary(
    name="sessions",
    key="session_id",
    group_of=lambda: col("session_id"),
    columns=SESSION_ORIGIN_COLUMNS,
    summarise=lambda events_df: intermediate.session_events(
        events_df, SESSION_ORIGIN_COLUMNS
    ),
)

# Fulfilled orders, distinct customers and revenue per hour.
HOURLY_REVENUE = LiveSummary(
    name="hourly_revenue",
    key="hour_start",
    group_of=lambda: when(staging.is_fulfilment(), hour_start("event_at")),
    columns=("customer_id", "total_amount"),
    summarise=lambda events_df: events_df.groupBy("hour_start").agg(
        count("*").alias("orders"),
        count_distinct("customer_id").alias("customers"),
        F.sum("total_amount").alias("revenue"),
    ),
    within_one_day=True,
)


def customers(today: Callable[[], date]) -> LiveSummary:
    """Define the live customer dimension. A row's activity status is as of the day its batch was processed."""
    return LiveSummary(
        name="dim_customers",
        key="customer_id",
        group_of=lambda: when(staging.is_fulfilment(), col("customer_id")),
        columns=(*staging.PROFILE_COLUMNS, "order_id", "total_amount"),
        summarise=lambda events_df: marts.dim_customers(events_df, today()),
    )
