"""Track order history as a type 2 slowly changing dimension (SCD2)."""

from datetime import datetime

from pyspark.sql import DataFrame

from tillhouse.models import marts
from tillhouse.operators.history import merge_scd2
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse


def snapshot_table(warehouse: Warehouse, *, any_change: bool = False) -> Table:
    """Return the order history table for the given change detection strategy; see ``snapshot_orders``."""
    return warehouse.table(
        "snapshots",
        "order_snapshot_any_change" if any_change else "order_snapshot",
        "valid_to",
    )


def snapshot_orders(
    warehouse: Warehouse,
    events_df: DataFrame,
    run_at: datetime,
    *,
    any_change: bool = False
) -> None:
    """Merge the orders in ``events_df`` into the SCD2 history and close the versions of orders no longer present.

    By default, only a later order time creates a new version, so amount-only corrections are missed. With
    ``any_change``, every change creates a new version, timestamped with the run that detected it.
    """
    history_table = snapshot_table(warehouse, any_change=any_change)
    changed_at = None if any_change else "ordered_at"
    merge_scd2(
        history_table,
        marts.get_latest_orders(events_df),
        "order_id",
        run_at,
        changed_at=changed_at,
    )
