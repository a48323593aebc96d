"""Hourly refresh job: load newly landed files, then update and test the reporting tables."""

from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame

from tillhouse.models import staging
from tillhouse.models.catalog import MODELS, Models
from tillhouse.plans import build, incremental
from tillhouse.plans.mart_updates import update_marts
from tillhouse.plans.raw_load import RawLoader
from tillhouse.plans.run_log import RunLog
from tillhouse.plans.snapshots import snapshot_orders
from tillhouse.quality.keys import check_keys
from tillhouse.serving import edits
from tillhouse.session import run_concurrently
from tillhouse.sources.landing import LandingFolder, get_recent_dates
from tillhouse.sources.scratch import ScratchFolder
from tillhouse.sources.warehouse import Warehouse

STAGES = ("raw_load", "staging", "customers", "marts")
REBUILT_MODELS = frozenset(name for name, model in MODELS.items() if not model.stamped)


@dataclass(frozen=True)
class RefreshOptions:
    """Per-shop configuration for the refresh job.

    A lookback of None keeps that table identical to a full rebuild. ``landing_days`` limits file discovery
    to that many daily folders, ending at the run date. ``customer_requests`` is the log of customer edits,
    reapplied whenever the customer summary is rebuilt. With ``update_marts``, customers, facts and wide
    tables are recomputed only where staging changed, which requires a merge without a lookback.
    """

    event_lookback: incremental.Lookback | None = incremental.EVENT_LOOKBACK
    customer_lookback: incremental.Lookback | None = incremental.CUSTOMER_LOOKBACK
    extra_columns: staging.ExtraColumns | None = None
    landing_days: int | None = None
    customer_requests: DataFrame | None = None
    keep_order_history: bool = False
    update_marts: bool = False
    check_keys: bool = False

    def __post_init__(self):
        if self.update_marts and (
            self.event_lookback or self.customer_requests is not None
        ):
            raise ValueError(
                "Marts can be updated in place only without a lookback and without customer edits"
            )


@dataclass(frozen=True)
class RefreshResult:
    """Result of a refresh. ``status`` is succeeded, failed_tests or stopped. A stopped run has no ``totals``."""

    status: str
    totals: DataFrame | None


def refresh(
    landing: LandingFolder | None,
    warehouse: Warehouse,
    run_at: datetime,
    options: RefreshOptions | None = None,
    *,
    stop_after: str | None = None,
) -> RefreshResult:
    """Load new files, merge staging and customers, rebuild facts and wide tables, run tests, and report totals.

    The first run builds all tables in full. If ``landing`` is None, the existing raw table is used
    as is. Data test failures set the run status, but the tables stay published.

    Each stage reads only materialized tables and publishes each output table in a single commit. To resume
    after a crash, or after stopping at one of ``STAGES`` with ``stop_after``, rerun with the same ``run_at``.
    Completed work is detected, and the final tables match those of an uninterrupted run.
    """
    if stop_after not in (None, *STAGES):
        raise ValueError(f"Unknown stage {stop_after!r}; choose from {STAGES}")
    with RunLog(warehouse, "refresh", run_at) as log:
        run = _RefreshRun(landing, warehouse, run_at, options or RefreshOptions(), log)
        stage_fns = (
            run.load_files,
            run.merge_staging,
            run.merge_customers,
            run.rebuild_marts,
        )
        for stage, stage_fn in zip(STAGES, stage_fns, strict=True):
            with log.step(stage) as details:
                details.update(stage_fn() or {})
            if stage == stop_after:
                log.status = "stopped"
                return RefreshResult(log.status, None)
        totals_df = run.test_and_total()
        return RefreshResult(log.status, totals_df)


@dataclass(frozen=True)
class _RefreshRun:
    """The stages of one refresh attempt. Each stage's return value is recorded in the run log."""

    landing: LandingFolder | None
    warehouse: Warehouse
    run_at: datetime
    options: RefreshOptions
    log: RunLog

    def load_files(self) -> dict[str, Any] | None:
        if self.landing is None:
            return None
        listing_df = self.landing.list_files(
            get_recent_dates(self.run_at, self.options.landing_days)
        )
        return (
            RawLoader(self.warehouse)
            .load(self.landing, self.run_at, listing_df)
            ._asdict()
        )

    def merge_staging(self) -> dict[str, Any]:
        raw_table = RawLoader(self.warehouse).table()
        lookback = self.options.event_lookback
        extra = self.options.extra_columns
        return {
            "merged": incremental.stage_raw_table(
                self.warehouse, raw_table, self.run_at, lookback=lookback, extra=extra
            )
        }

    def merge_customers(self) -> None:
        if self.options.update_marts:
            return
        events_df = self._stored_models()["stg_events"]
        incremental.merge_customers(
            self.warehouse,
            events_df,
            self.run_at,
            lookback=self.options.customer_lookback,
        )

    def rebuild_marts(self) -> None:
        if self.options.update_marts:
            update_marts(self.warehouse, self.run_at, self.log)
        elif self.options.customer_requests is None:
            build.build_models(self.warehouse, REBUILT_MODELS, self.run_at, self.log)
        else:
            build.build_models(
                self.warehouse,
                REBUILT_MODELS - {edits.SUMMARY_MODEL},
                self.run_at,
                self.log,
            )
            self._rebuild_edited_summary()
        if self.options.keep_order_history:
            snapshot_orders(
                self.warehouse, self._stored_models()["stg_events"], self.run_at
            )

    def test_and_total(self) -> DataFrame:
        loader = RawLoader(self.warehouse)
        _, totals_df = run_concurrently(
            self.warehouse.spark,
            [
                lambda: build.logged_tests(
                    self.warehouse, self._stored_models(), MODELS, self.run_at, self.log
                ),
                lambda: build.control_totals(
                    self.warehouse, also={loader.name: loader.table().read()}
                ),
            ],
        )
        if self.options.check_keys:
            with self.log.step("key_checks"):
                if not check_keys(self.warehouse).filter("status = 'fail'").isEmpty():
                    self.log.status = "failed_tests"
        return totals_df

    def _rebuild_edited_summary(self) -> None:
        """Rebuild the customer summary, applying edits before publishing so deleted customers never reappear."""
        with self.log.step(edits.SUMMARY_MODEL), ScratchFolder(
            self.warehouse.spark
        ) as scratch:
            summary_df = scratch.keep(
                self._stored_models().compute(edits.SUMMARY_MODEL)
            )
            edits.store(
                self.warehouse, edits.replay(summary_df, self.options.customer_requests)
            )

    def _stored_models(self) -> Models:
        return Models.stored_in(self.warehouse, self.run_at.date())
