"""A streaming log of loads into the raw table and the gaps between them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, isnull

from tillhouse.functions.clock import to_calendar_date
from tillhouse.operators.merge import merged
from tillhouse.quality.freshness import with_load_gaps
from tillhouse.sources.scratch import ScratchFolder
from tillhouse.sources.tables import DEFAULT_PARTITION, Table
from tillhouse.sources.warehouse import Warehouse, get_partitions_for_days
from tillhouse.streaming.runner import (
    LAYER,
    append_once,
    batch_notes,
    has_batch,
    run_stream,
)


def load_log_table(warehouse: Warehouse) -> Table:
    """Open the load log: one row per load, with row and file counts, seconds since the previous load and gap status."""
    return warehouse.table(LAYER, "load_log")


def watch_loads(raw: DataFrame, warehouse: Warehouse, every: str | None = None) -> None:
    """Update ``load_log_table`` after each micro-batch. A load, or even a single file, may span several batches.

    Row counts are stored per file and re-aggregated for the days that a batch affects. The log has
    one row per hour and is fully overwritten, because a late-arriving load also shortens the following gap.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        log_table = load_log_table(warehouse)
        file_counts_table = warehouse.table(LAYER, "load_log_files", "loaded_at")
        if has_batch(log_table, batch_id):
            return
        with ScratchFolder(warehouse.spark) as scratch:
            counts_df = scratch.keep(
                batch.groupBy("loaded_at", "source_file").agg(count("*").alias("rows"))
            )
            append_once(file_counts_table, counts_df, batch_id)
            affected_days = [
                day
                for (day,) in counts_df.select(to_calendar_date("loaded_at"))
                .dropna()
                .distinct()
                .collect()
            ]
            loads_df = (
                file_counts_table.read(
                    get_partitions_for_days(file_counts_table, affected_days)
                    | {DEFAULT_PARTITION}
                )
                .filter(
                    to_calendar_date("loaded_at").isin(affected_days)
                    | isnull("loaded_at")
                )
                .groupBy("loaded_at")
                .agg(
                    F.sum("rows").alias("row_count"),
                    count_distinct("source_file").alias("file_count"),
                )
            )
            if log_table.exists:
                loads_df = merged(
                    log_table.read().select(*loads_df.columns), loads_df, ["loaded_at"]
                )
            log_table.replace(
                with_load_gaps(scratch.keep(loads_df)), batch_notes(batch_id)
            )

    run_stream("load_log", raw, warehouse, process_batch, every)
