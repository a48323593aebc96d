"""Change log of the sessions, customers and orders affected by staging merges.

A merge first writes its log partition, named after the staging version it is about to create. The
commit metadata then records the contiguous range of versions that the log covers.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.functions.clock import moment
from tillhouse.sources.tables import Notes, Table
from tillhouse.sources.warehouse import Warehouse

CHANGE_LOG_COLUMNS = ("session_id", "customer_id", "order_id", "event_type")


def change_log_table(warehouse: Warehouse) -> Table:
    """Return the change log table.

    It holds the ``CHANGE_LOG_COLUMNS`` of the old and new versions of merged events, with the run time
    as ``touched_at``.
    """
    return warehouse.table("logs", "staging_touches")


def record(
    warehouse: Warehouse, staging_table: Table, changes_df: DataFrame, run_at: datetime
) -> Notes:
    """Log the event versions that the next staging commit adds or removes, and return the metadata it must store."""
    partition = _format_partition_name(staging_table.version + 1)
    change_log_table(warehouse).swap(
        {partition},
        changes_df.select(*CHANGE_LOG_COLUMNS, moment(run_at).alias("touched_at")),
        partition=partition,
    )
    return {
        "touches_logged": [
            _get_log_start_version(staging_table),
            staging_table.version + 1,
        ]
    }


def read_changes_since(
    warehouse: Warehouse, staging_table: Table, since_version: int
) -> DataFrame | None:
    """Return the changes after the given staging version, or None if any of them weren't logged."""
    if since_version == staging_table.version:
        return staging_table.read(()).select(*CHANGE_LOG_COLUMNS)
    if since_version < _get_log_start_version(staging_table):
        return None
    return change_log_table(warehouse).read(
        {
            _format_partition_name(version + 1)
            for version in range(since_version, staging_table.version)
        }
    )


def get_session_change_times(warehouse: Warehouse, staging_table: Table) -> DataFrame:
    """Return each ``session_id`` with ``touched_at``, the time of the last run to add or remove one of its events."""
    changes_df = staging_table.read().select(
        "session_id", col("updated_at").alias("touched_at")
    )
    change_log = change_log_table(warehouse)
    changes_df = (
        changes_df.union(change_log.read().select(*changes_df.columns))
        if change_log.exists
        else changes_df
    )
    return changes_df.groupBy("session_id").agg(F.max("touched_at").alias("touched_at"))


def _get_log_start_version(staging_table: Table) -> int:
    start_version, end_version = staging_table.notes.get("touches_logged", (None, None))
    return (
        start_version if end_version == staging_table.version else staging_table.version
    )


def _format_partition_name(version: int) -> str:
    return f"{version:09d}"
