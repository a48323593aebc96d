"""Streaming hourly counts of the shop's traffic, deduplicated with Spark's built-in watermarked state.

The other summaries accept corrections of any age, so they must retain every event. This one counts
each event's first delivery, so its state holds only event ids, and only for a limited time.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, when

from tillhouse.functions.clock import hour_start, from_utc_ntz
from tillhouse.models import staging
from tillhouse.models.staging import DELIVERY_SORT_KEY, RAW_KEY
from tillhouse.operators.dedupe import get_earliest_per_key
from tillhouse.plans.incremental import EVENT_LOOKBACK
from tillhouse.reports.journeys import FUNNEL_STEPS
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import ScratchFolder
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import LAYER, append_once, run_stream

# Twice the known correction delay. An id redelivered after this period is counted again.
DEDUP_ID_RETENTION = timedelta(days=180)


def read_activity(warehouse: Warehouse) -> DataFrame:
    """Return one row per hour, with the total ``events`` and a count for each funnel step."""
    counts_df = _hourly_activity_table(warehouse).read()
    return counts_df.groupBy("hour_start").agg(
        *(F.sum(name).alias(name) for name in ("events", *FUNNEL_STEPS))
    )


def excluded_deliveries_table(warehouse: Warehouse) -> Table:
    """Open the table of valid deliveries excluded from the counts, each with a ``reason``: ahead, late or repeat."""
    return warehouse.table(LAYER, "hourly_activity_uncounted")


def count_activity(
    raw: DataFrame, warehouse: Warehouse, every: str | None = None
) -> None:
    """Count each event's first on-time delivery: one whose load delay is non-negative and less than the lookback.

    All other valid deliveries go to ``excluded_deliveries_table``. The watermark is based on load time,
    so an incorrect event timestamp can't advance it.
    """
    # Use the state only to detect new ids, since Spark would keep an arbitrary delivery of each id within a batch.
    new_ids_df = (
        staging.filter_valid_deliveries(staging.parse(raw, ()))
        .filter(_timing_exclusion_reason().isNull())
        .select("event_id", from_utc_ntz("loaded_at").alias("instant"))
        .withWatermark("instant", f"{DEDUP_ID_RETENTION.days} days")
        .dropDuplicatesWithinWatermark(["event_id"])
        .select(col("event_id").alias("new_id"))
    )
    stream_df = staging.filter_valid_deliveries(
        staging.parse(raw, ["event_type"])
    ).unionByName(new_ids_df, allowMissingColumns=True)
    run_stream(
        "hourly_activity", stream_df, warehouse, partial(_count_batch, warehouse), every
    )


def _hourly_activity_table(warehouse: Warehouse) -> Table:
    return warehouse.table(LAYER, "hourly_activity")


def _timing_exclusion_reason() -> Column:
    delay = col("loaded_at") - col("event_at")
    return when(delay < lit(timedelta(0)), "ahead").when(
        delay >= lit(EVENT_LOOKBACK.span), "late"
    )


def _count_batch(warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
    with ScratchFolder(warehouse.spark) as scratch:
        batch = scratch.keep(batch)
        deliveries_df = batch.filter(isnull("new_id")).drop("new_id")
        new_ids_df = batch.select("new_id").dropna()
        earliest_df = get_earliest_per_key(
            deliveries_df.filter(_timing_exclusion_reason().isNull()),
            ["event_id"],
            DELIVERY_SORT_KEY,
        )
        included_df = earliest_df.join(
            new_ids_df.toDF("event_id"), "event_id", "left_semi"
        )
        counts_df = included_df.groupBy(hour_start("event_at").alias("hour_start")).agg(
            count("*").alias("events"),
            *(count_if(col("event_type") == step).alias(step) for step in FUNNEL_STEPS),
        )
        excluded_df = deliveries_df.join(included_df, list(RAW_KEY), "left_anti")
        excluded_df = excluded_df.withColumn(
            "reason", coalesce(_timing_exclusion_reason(), lit("repeat"))
        )
        outputs = (
            (_hourly_activity_table(warehouse), counts_df),
            (excluded_deliveries_table(warehouse), excluded_df),
        )
        run_concurrently(
            warehouse.spark,
            [partial(append_once, *output, batch_id) for output in outputs],
        )
