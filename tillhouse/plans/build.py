"""Full refresh of all models, or of selected models followed by their data tests."""

from collections.abc import Collection, Mapping, Sequence
from datetime import datetime
from functools import partial, reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from tillhouse.models.catalog import MODELS, TIERS, Models
from tillhouse.models.staging import ExtraColumns
from tillhouse.plans import incremental
from tillhouse.plans.run_log import RunLog
from tillhouse.quality import data_tests
from tillhouse.session import run_concurrently
from tillhouse.sources.frames import create_small_df
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse

# The column summed to produce each materialized model's control total.
CONTROL_AMOUNT_COLUMNS = {
    "stg_events": "total_amount",
    "fct_orders": "revenue",
    "fct_order_items": "line_item_revenue",
    "dim_customers": "total_spent",
    "analytics_orders": "total_order_value",
    "analytics_order_items": "line_item_revenue",
    "analytics_customer_summary": "total_spent",
}
MODEL_REPORT_SCHEMA = "model_name string, row_count bigint, tests_run int, tests_warned int, tests_failed int"


def write_model(
    warehouse: Warehouse, name: str, df: DataFrame, run_at: datetime
) -> None:
    """Overwrite a model's table with ``df``."""
    model = MODELS[name]
    df = incremental.stamped(df, run_at) if model.stamped else df
    model.table(warehouse).replace(
        df, {"run_at": run_at.isoformat()}, derived=model.derived()
    )


def build_models(
    warehouse: Warehouse,
    names: Collection[str],
    run_at: datetime,
    log: RunLog,
    raw: DataFrame | Table | None = None,
    extra: ExtraColumns | None = None,
) -> None:
    """Rebuild the named models' tables in dependency order. ``raw`` and ``extra`` apply only to staging."""

    def build_model(name: str) -> None:
        with log.step(name):
            if name == "stg_events":
                incremental.rebuild_staging(warehouse, raw, run_at, extra)
            else:
                write_model(
                    warehouse,
                    name,
                    Models.stored_in(warehouse, run_at.date()).compute(name),
                    run_at,
                )

    for tier in TIERS:
        materialized_names = [
            model.name for model in tier if model.layer and model.name in names
        ]
        run_concurrently(
            warehouse.spark, [partial(build_model, name) for name in materialized_names]
        )


def full_rebuild(
    raw: DataFrame | Table,
    warehouse: Warehouse,
    run_at: datetime,
    extra: ExtraColumns | None = None,
) -> DataFrame:
    """Rebuild every materialized model from all raw rows, overwriting existing data. Returns ``control_totals``."""
    with RunLog(warehouse, "full_rebuild", run_at) as log:
        build_models(warehouse, MODELS, run_at, log, raw, extra)
        return control_totals(warehouse)


def control_totals(
    warehouse: Warehouse, also: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Write and return each materialized model's row count and control total. Tables in ``also`` are only counted."""
    tables = {
        **(also or {}),
        **{
            name: MODELS[name].table(warehouse).read()
            for name in CONTROL_AMOUNT_COLUMNS
        },
    }
    report_table = warehouse.table("logs", "control_totals")
    report_table.replace(
        reduce(
            DataFrame.union,
            (compute_control_totals(name, df) for name, df in tables.items()),
        )
    )
    return report_table.read()


def compute_control_totals(
    name: str, df: DataFrame, *extra_aggregates: Column
) -> DataFrame:
    """Return one row with the table name, row count, control total (null if undefined) and any extra aggregates."""
    amount_sum = F.sum(CONTROL_AMOUNT_COLUMNS.get(name, lit(None))).alias("amount_sum")
    return df.agg(
        lit(name).alias("table_name"),
        F.count("*").alias("row_count"),
        amount_sum,
        *extra_aggregates,
    )


def run_tagged(
    tags: Collection[str], warehouse: Warehouse, run_at: datetime
) -> DataFrame:
    """Rebuild the models matching any of the tags, without refreshing their upstream tables.

    Returns each materialized model's control totals, its ``built_on`` date, and its row counts for
    active and recent customers, where the model has those columns.
    """
    with RunLog(warehouse, "run_tagged", run_at) as log:
        build_models(
            warehouse,
            [name for name, model in MODELS.items() if model.tags & set(tags)],
            run_at,
            log,
        )

    def summarize_model(name: str) -> DataFrame:
        table = MODELS[name].table(warehouse)

        def count_matching(column: str, value: str) -> Column:
            return (
                count_if(col(column) == value)
                if column in table.schema.names
                else lit(None).cast("long")
            )

        return compute_control_totals(
            name,
            table.read(),
            lit(table.notes.get("run_at")).cast("date").alias("built_on"),
            count_matching("customer_activity_status", "Active").alias("active_rows"),
            count_matching("recency_score", "High").alias("recent_rows"),
        )

    return reduce(DataFrame.union, map(summarize_model, CONTROL_AMOUNT_COLUMNS))


def run_and_test(
    names: Collection[str],
    raw: DataFrame | Table,
    warehouse: Warehouse,
    run_at: datetime,
) -> DataFrame:
    """Build the named models, then run their data tests. Writes and returns one report row per model.

    Unselected upstream models are read from their existing tables, and built only if the table is missing.
    """
    if unknown_names := set(names) - set(MODELS):
        raise ValueError(
            f"Unknown models {sorted(unknown_names)}; choose from {list(MODELS)}"
        )
    selected_names = [name for name in MODELS if name in names]
    with RunLog(warehouse, "run_and_test", run_at) as log:
        build_models(
            warehouse,
            _include_missing_dependencies(warehouse, selected_names),
            run_at,
            log,
            raw,
        )
        models = Models.stored_in(warehouse, run_at.date())
        run_tests = partial(
            logged_tests, warehouse, models, selected_names, run_at, log
        )
        results, *row_counts = run_concurrently(
            warehouse.spark,
            [run_tests, *(models[name].count for name in selected_names)],
        )
        report_rows = [
            _build_report_row(name, count, results)
            for name, count in zip(selected_names, row_counts, strict=True)
        ]
        report_table = warehouse.table("logs", "model_report")
        report_table.replace(
            create_small_df(warehouse.spark, report_rows, MODEL_REPORT_SCHEMA)
        )
        return report_table.read()


def logged_tests(
    warehouse: Warehouse,
    models: Models,
    names: Collection[str],
    run_at: datetime,
    log: RunLog,
) -> list[data_tests.DataTestResult]:
    """Run the named models' data tests and store the results. Only error-severity failures mark the run as failed."""
    with log.step("data_tests") as details:
        results = data_tests.run(
            models,
            [test for test in data_tests.SUITE if test.model_name in names],
            run_at,
        )
        data_tests.store(warehouse, results, run_at)
        details.update(
            {
                status: sum(result.status == status for result in results)
                for status in data_tests.STATUSES
            }
        )
    if details["fail"]:
        log.status = "failed_tests"
    return results


def _build_report_row(
    name: str, row_count: int, results: Sequence[data_tests.DataTestResult]
) -> dict[str, Any]:
    statuses = [result.status for result in results if result.model_name == name]
    return {
        "model_name": name,
        "row_count": row_count,
        "tests_run": len(statuses),
        "tests_warned": statuses.count("warn"),
        "tests_failed": statuses.count("fail"),
    }


def _include_missing_dependencies(
    warehouse: Warehouse, selected_names: Collection[str]
) -> set[str]:
    required_names = set(selected_names)
    for model in reversed(MODELS.values()):
        if model.name in required_names:
            upstream_models = (MODELS[name] for name in model.reads)
            required_names |= {
                source.name
                for source in upstream_models
                if not (source.layer and source.table(warehouse).exists)
            }
    return required_names
