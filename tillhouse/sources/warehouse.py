"""The jobs' output folder, with tables partitioned by calendar period.

Spark doesn't push filters on ``timestamp_ntz`` columns down to Parquet, so a job that needs only some
days must prune partitions itself. The functions at the end of this module do that.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

from tillhouse.sources import files
from tillhouse.sources.tables import DEFAULT_PARTITION, Table

# Length of the ISO date prefix that names a partition at each grain: 2026-02-27 or 2026-02.
GRAIN_PREFIX_LENGTHS = {"day": 10, "month": 7}
_UNTIL_PREFIX = "until-"


@dataclass(frozen=True)
class Warehouse:
    """Tables under ``root``, in one folder per layer.

    ``grain`` is the granularity of new partitions; use months if daily partitions would produce small files.
    It can change between runs, because each partition's name encodes its date range.
    """

    spark: SparkSession
    root: str
    grain: str = "day"

    def path(self, layer: str, name: str) -> str:
        """Return the path of a table or streaming checkpoint."""
        return f"{self.root.rstrip('/')}/{layer}/{name}"

    def table(
        self,
        layer: str,
        name: str,
        time_column: str | None = None,
        sort_by: Sequence[str] = (),
        arrived_at: str | None = None,
    ) -> Table:
        """Open a table, partitioned by ``time_column`` at the warehouse's grain if one is given."""
        partition_expr = (
            f"left(string(date(`{time_column}`)), {GRAIN_PREFIX_LENGTHS[self.grain]})"
            if time_column
            else None
        )
        return Table(
            self.spark, self.path(layer, name), partition_expr, sort_by, arrived_at
        )

    def tables(self) -> dict[tuple[str, str], Table]:
        """Return all existing tables, opened for reading and keyed by layer and name."""
        candidates = {
            (layer, name): self.table(layer, name)
            for layer in files.list_child_names(self.spark, self.root)
            for name in files.list_child_names(self.spark, f"{self.root}/{layer}")
        }
        return {key: table for key, table in candidates.items() if table.exists}

    def period_of(self, day: date) -> str:
        """Return the partition name for new rows dated ``day``."""
        return day.isoformat()[: GRAIN_PREFIX_LENGTHS[self.grain]]


def format_open_partition_name(day: date) -> str:
    """Return the name of an open partition, which covers all dates up to and including ``day``."""
    return f"{_UNTIL_PREFIX}{_to_iso_date(day)}"


def get_partitions_since(table: Table, day: date) -> set[str]:
    """Return the partitions that may contain rows dated on or after ``day``."""
    return {
        name
        for name, (_, end) in _get_partition_bounds(table).items()
        if end >= _to_iso_date(day)
    }


def get_partitions_for_days(table: Table, days: Collection[date]) -> set[str]:
    """Return the partitions that may contain rows for any of the given days."""
    sorted_days = sorted(map(_to_iso_date, days))
    bounds = _get_partition_bounds(table).items()
    return {
        name
        for name, (start, end) in bounds
        if bisect_left(sorted_days, start) < bisect_right(sorted_days, end)
    }


def get_daily_partitions(table: Table) -> set[str]:
    """Return the partitions that cover only the day they are named after."""
    return {
        name
        for name, (start, end) in _get_partition_bounds(table).items()
        if start == end
    }


def get_open_partitions(table: Table) -> set[str]:
    """Return the partitions with no lower date bound, as named by ``format_open_partition_name``."""
    return {name for name in table.partitions if name.startswith(_UNTIL_PREFIX)}


def get_latest_partitions(table: Table, until: date = date.max) -> set[str]:
    """Return the partitions that may contain the latest row as of ``until``, or all if none is date-based."""
    bounds = _get_partition_bounds(table)
    if not bounds:
        return table.partitions
    lower_bound = max(
        (start for start, end in bounds.values() if end < _to_iso_date(until)),
        default="",
    )
    return {
        name
        for name, (start, end) in bounds.items()
        if start <= _to_iso_date(until) and end >= lower_bound
    }


def _to_iso_date(day: date) -> str:
    return day.isoformat()[: GRAIN_PREFIX_LENGTHS["day"]]


def _get_partition_bounds(table: Table) -> dict[str, tuple[str, str]]:
    """Map each date partition to inclusive lexicographic bounds on the ISO dates it covers."""
    return {
        name: (
            ("", name.removeprefix(_UNTIL_PREFIX))
            if name.startswith(_UNTIL_PREFIX)
            else (name, f"{name}-31"[: GRAIN_PREFIX_LENGTHS["day"]])
        )
        for name in table.partitions - {DEFAULT_PARTITION}
    }
