"""Log job attempts, whether they succeed or fail."""

import json
import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from typing import Any, Self

from tillhouse.functions.clock import utc_now
from tillhouse.sources.frames import create_small_df
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse

RUN_LOG_SCHEMA = "run_at timestamp_ntz, attempted_at timestamp_ntz, step string, status string, seconds double, details string"
OVERALL_RUN_STEP = "run"

logger = logging.getLogger(__name__)


def run_log_table(warehouse: Warehouse, job_name: str) -> Table:
    """Return the job's run log table. Each attempt has one row per step, plus an ``OVERALL_RUN_STEP`` row."""
    return warehouse.table("logs", f"{job_name}_runs")


def format_error(error: BaseException) -> str:
    """Format an exception for logs and audit records."""
    return f"{type(error).__name__}: {error}"


class RunLog:
    """Context manager that collects the steps of one attempt and writes them on exit, even after an error.

    The attempt is logged as ``failed`` if the block raises, and with the current ``status`` otherwise.
    """

    def __init__(self, warehouse: Warehouse, job_name: str, run_at: datetime):
        self.status = "succeeded"
        self._warehouse = warehouse
        self._job = job_name
        self._attempt = {"run_at": run_at, "attempted_at": utc_now()}
        self._started = time.monotonic()
        self._rows: list[dict[str, Any]] = []

    @contextmanager
    def step(self, name: str) -> Iterator[dict[str, Any]]:
        """Log a step, including any details the caller adds to the yielded dict."""
        start_time, details = time.monotonic(), {}
        try:
            yield details
        except BaseException as error:
            self._add(
                name, "failed", start_time, {**details, "error": format_error(error)}
            )
            raise
        self._add(name, "succeeded", start_time, details)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, error_type, error, _) -> None:
        status, details = (
            ("failed", {"error": format_error(error)})
            if error_type
            else (self.status, {})
        )
        self._add(OVERALL_RUN_STEP, status, self._started, details)
        run_log_table(self._warehouse, self._job).append(
            create_small_df(self._warehouse.spark, self._rows, RUN_LOG_SCHEMA)
        )

    def _add(
        self, step: str, status: str, start_time: float, details: dict[str, Any]
    ) -> None:
        elapsed_seconds = time.monotonic() - start_time
        details_json = json.dumps(details)
        logger.info(
            "%s: %s %s after %.1f s %s",
            self._job,
            step,
            status,
            elapsed_seconds,
            details_json,
        )
        self._rows.append(
            {
                **self._attempt,
                "step": step,
                "status": status,
                "seconds": elapsed_seconds,
                "details": details_json,
            }
        )
