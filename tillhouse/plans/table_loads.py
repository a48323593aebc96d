"""Load a list of tables from external systems, each with its own load mode, and audit the results."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.clock import to_calendar_date, moment
from tillhouse.operators.dedupe import get_latest_per_key
from tillhouse.operators.merge import upsert
from tillhouse.plans.run_log import format_error
from tillhouse.session import run_concurrently
from tillhouse.sources.frames import create_small_df
from tillhouse.sources.scratch import ScratchFolder
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import (
    Warehouse,
    get_partitions_since,
    get_partitions_for_days,
)

AUDIT_SCHEMA = (
    "run_number int, load_date date, job_name string, load_mode string, status string, "
    "rows_loaded bigint, target_rows bigint, error string"
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class FullRefresh:
    """Overwrite the entire target, even if the source is empty."""

    name: ClassVar[str] = "full_refresh"
    day_column: ClassVar[None] = None

    def load(self, target: Table, source_df: DataFrame, load_date: date) -> int:
        """Load the target and return the number of source rows written, as all load modes do."""
        target.replace(source_df)
        return target.read().count()


@dataclass(frozen=True)
class FromDate:
    """Overwrite all dates from the load date onward, including dates missing from the source.

    The initial load writes all rows. After that, rows with an earlier or null date are neither deleted
    nor inserted, and their partitions aren't scanned.
    """

    name: ClassVar[str] = "incremental"
    day_column: str

    def load(self, target: Table, source_df: DataFrame, load_date: date) -> int:
        if not target.exists:
            return FullRefresh().load(target, source_df, load_date)
        in_load_range = to_calendar_date(self.day_column) >= to_calendar_date(
            moment(load_date)
        )
        incremental_df = source_df.filter(in_load_range)
        retained_df = target.read(get_partitions_for_days(target, [load_date])).filter(
            ~in_load_range
        )
        target.swap(
            get_partitions_since(target, load_date),
            retained_df.unionByName(incremental_df, allowMissingColumns=True),
        )
        return incremental_df.count()


@dataclass(frozen=True)
class DayDedupe:
    """Upsert the latest row per key for the load date, matching keys across all target partitions.

    The initial load covers all dates.
    """

    name: ClassVar[str] = "dedupe"
    day_column: str
    key: Sequence[str]
    order: Sequence[str]

    def load(self, target: Table, source_df: DataFrame, load_date: date) -> int:
        if not target.exists:
            return FullRefresh().load(
                target, get_latest_per_key(source_df, self.key, self.order), load_date
            )
        daily_df = source_df.filter(
            to_calendar_date(self.day_column) == to_calendar_date(moment(load_date))
        )
        with ScratchFolder(target.spark) as scratch:
            updates_df = scratch.keep(
                get_latest_per_key(daily_df, self.key, self.order)
            )
            upsert(target, updates_df, self.key)
            return updates_df.count()


MODES = {mode.name: mode for mode in (FullRefresh, FromDate, DayDedupe)}


@dataclass(frozen=True)
class LoadSpec:
    """A load job for ``loads/<name>``. ``source`` is called inside the job, so a missing input fails only that job."""

    name: str
    source: Callable[[], DataFrame]
    mode: FullRefresh | FromDate | DayDedupe

    @classmethod
    def from_settings(
        cls,
        spark: SparkSession,
        name: str,
        path: str,
        mode: str,
        file_format: str = "parquet",
        **mode_settings: Any
    ) -> "LoadSpec":
        """Build a spec from configuration settings to load the files at ``path`` using one of ``MODES``."""
        return cls(
            name,
            lambda: spark.read.load(path, file_format),
            MODES[mode](**mode_settings),
        )

    def target(self, warehouse: Warehouse) -> Table:
        """Return the job's target table."""
        return warehouse.table("loads", self.name, self.mode.day_column)


def audit_table(warehouse: Warehouse) -> Table:
    """Return the audit table, which has one row per job per ``run_loads`` call."""
    return warehouse.table("logs", "load_audit")


def run_loads(
    specs: Sequence[LoadSpec], warehouse: Warehouse, load_date: date
) -> list[str]:
    """Run the jobs concurrently, write an audit row for each, and return the names of the failed jobs.

    A failed job leaves its target unchanged and doesn't stop the others.
    """
    audit = audit_table(warehouse)
    run_metadata = {"run_number": audit.version + 1, "load_date": load_date}
    results = run_concurrently(
        warehouse.spark,
        [partial(_run_job, spec, warehouse, load_date) for spec in specs],
    )
    audit.append(
        create_small_df(
            warehouse.spark, [run_metadata | result for result in results], AUDIT_SCHEMA
        )
    )
    return [result["job_name"] for result in results if result["status"] == "failed"]


def _run_job(spec: LoadSpec, warehouse: Warehouse, load_date: date) -> dict[str, Any]:
    job_metadata = {"job_name": spec.name, "load_mode": spec.mode.name}
    try:
        target = spec.target(warehouse)
        rows_loaded = spec.mode.load(target, spec.source(), load_date)
        return job_metadata | {
            "status": "success",
            "rows_loaded": rows_loaded,
            "target_rows": target.read().count(),
        }
    except Exception as error:
        logger.exception("The load of %s failed", spec.name)
        return job_metadata | {"status": "failed", "error": format_error(error)}


def get_latest_job_audits(warehouse: Warehouse) -> DataFrame:
    """Return the latest audit row for each job."""
    return get_latest_per_key(
        audit_table(warehouse).read(), ["job_name"], ["run_number"]
    )
