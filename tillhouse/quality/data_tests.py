"""Data tests for the models. Each test selects its failing rows and passes if there are none."""

import logging
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import datetime
from functools import reduce
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tillhouse.functions.clock import moment
from tillhouse.models.catalog import Models
from tillhouse.models.staging import AMOUNT_COLUMNS, MIN_EVENT_TIME
from tillhouse.sources.frames import create_small_df
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse

STATUSES = ("pass", "warn", "fail")
RESULT_SCHEMA = (
    "run_at timestamp_ntz, model_name string, test_name string, column_name string, severity string, "
    "failing_rows bigint, status string"
)
# The time column used to trace a failing row back to its record in each model.
ROW_TIME_COLUMNS = {
    "stg_events": "event_at",
    "int_customer_purchase_history": "last_order_date",
    "analytics_orders": "ordered_at",
    "analytics_customer_summary": "last_order_date",
}

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class DataTestResult:
    """The result of one test; ``status`` is one of ``STATUSES``."""

    model_name: str
    test_name: str
    column_name: str
    severity: str
    failing_rows: int
    status: str

    def __str__(self) -> str:
        return f"{self.status}: {self.test_name} on {self.model_name}.{self.column_name}, {self.failing_rows} rows"


@dataclass(frozen=True)
class DataTest(ABC):
    """A validation rule for one model column. Violations fail the run unless ``severity`` is warn."""

    test_name: ClassVar[str]
    model_name: str
    column_name: str
    severity: str = "error"

    @property
    def label(self) -> str:
        """The test's unique identifier."""
        return f"{self.model_name}.{self.column_name}.{self.test_name}"

    def subject(self, models: Models) -> DataFrame:
        """Return the DataFrame to validate."""
        return models[self.model_name]

    @abstractmethod
    def fails(self, now: datetime) -> Column:
        """Return a predicate that is true for ``subject`` rows that violate the rule."""

    def failures(self, models: Models, now: datetime) -> DataFrame:
        """Return the rows that violate the rule."""
        return self.subject(models).filter(self.fails(now))

    def result(self, failure_count: int) -> DataTestResult:
        """Build the result for the given failure count, logging any warning or failure."""
        status = (
            "pass"
            if failure_count == 0
            else "warn" if self.severity == "warn" else "fail"
        )
        result = DataTestResult(
            self.model_name,
            self.test_name,
            self.column_name,
            self.severity,
            failure_count,
            status,
        )
        if status != "pass":
            logger.log(
                logging.WARNING if status == "warn" else logging.ERROR, "%s", result
            )
        return result


class NotNull(DataTest):
    """Check that the column contains no nulls."""

    test_name = "not_null"

    def fails(self, now: datetime) -> Column:
        return isnull(self.column_name)


class Unique(DataTest):
    """Check that non-null values are unique. Each failure is a duplicate ``key_value`` with its ``row_count``."""

    test_name = "unique"

    def subject(self, models: Models) -> DataFrame:
        return (
            models[self.model_name]
            .groupBy(self.column_name)
            .count()
            .toDF("key_value", "row_count")
        )

    def fails(self, now: datetime) -> Column:
        return expr("key_value IS NOT NULL AND row_count > 1")


class ValidTime(DataTest):
    """Check that timestamps are non-null and between ``MIN_EVENT_TIME`` and now. Each failure has a ``reason``."""

    test_name = "valid_time"

    def fails(self, now: datetime) -> Column:
        ts = col(self.column_name)
        return ts.isNull() | ~ts.between(moment(MIN_EVENT_TIME), moment(now))

    def failures(self, models: Models, now: datetime) -> DataFrame:
        ts = col(self.column_name)
        reason = (
            when(ts.isNull(), "missing")
            .when(ts > moment(now), "future")
            .otherwise("too_old")
        )
        return super().failures(models, now).withColumn("reason", reason)


@dataclass(frozen=True)
class NotNegative(DataTest):
    """Check that no value is negative. If ``columns`` is set, ``column_name`` is only a label for the group."""

    test_name = "not_negative"
    columns: Sequence[str] = ()

    def fails(self, now: datetime) -> Column:
        return expr(
            " OR ".join(f"`{name}` < 0" for name in self.columns or [self.column_name])
        )


EVENT_TIME_IS_VALID = ValidTime("stg_events", "event_at", severity="warn")
AMOUNTS_ARE_NOT_NEGATIVE = NotNegative("stg_events", "amounts", columns=AMOUNT_COLUMNS)
SUITE = (
    NotNull("stg_events", "event_at"),
    EVENT_TIME_IS_VALID,
    AMOUNTS_ARE_NOT_NEGATIVE,
    NotNull("int_customer_purchase_history", "customer_id"),
    Unique("int_customer_purchase_history", "customer_id"),
    NotNull("int_customer_purchase_history", "total_orders"),
    NotNull("int_customer_purchase_history", "total_spent"),
    NotNull("int_customer_purchase_history", "last_order_date"),
    NotNull("analytics_orders", "order_id"),
    Unique("analytics_orders", "order_id"),
    NotNull("analytics_customer_summary", "customer_id"),
    Unique("analytics_customer_summary", "customer_id"),
)


def run(
    models: Models, tests: Sequence[DataTest], now: datetime
) -> list[DataTestResult]:
    """Count the failures of all tests in one Spark action. Tests on the same DataFrame share a single scan."""
    count_exprs_by_df = defaultdict(list)
    for index, test in enumerate(tests):
        count_exprs_by_df[test.subject(models)].append(
            struct(lit(index), count_if(test.fails(now)))
        )
    count_dfs = [
        df.agg(inline(array(*count_exprs)))
        for df, count_exprs in count_exprs_by_df.items()
    ]
    failure_counts = (
        dict(reduce(DataFrame.union, count_dfs).collect()) if count_dfs else {}
    )
    return [test.result(failure_counts[index]) for index, test in enumerate(tests)]


def results_table(warehouse: Warehouse) -> Table:
    """Return the table that stores the results of all test runs."""
    return warehouse.table("logs", "data_test_results")


def store(
    warehouse: Warehouse, results: Sequence[DataTestResult], run_at: datetime
) -> None:
    """Append a run's results to ``results_table``."""
    rows = [{"run_at": run_at, **asdict(result)} for result in results]
    results_table(warehouse).append(
        create_small_df(warehouse.spark, rows, RESULT_SCHEMA)
    )


def find_not_null_failures(models: Models, now: datetime) -> DataFrame:
    """Return the rows that fail the suite's not-null tests, once per failed test, identified by customer and time."""
    null_checks_by_model = defaultdict(list)
    for test in SUITE:
        if isinstance(test, NotNull):
            null_checks_by_model[test.model_name].append(
                when(test.fails(now), test.column_name)
            )
    failure_dfs = (
        models[model_name].select(
            lit(model_name).alias("model_name"),
            explode(array(*null_checks)).alias("column_name"),
            "customer_id",
            col(ROW_TIME_COLUMNS[model_name]).alias("row_time"),
        )
        for model_name, null_checks in null_checks_by_model.items()
    )
    return reduce(DataFrame.union, failure_dfs).filter(isnotnull("column_name"))


def repeated_keys(models: Models, now: datetime) -> DataFrame:
    """Return the duplicate keys found by the suite's uniqueness tests, with their row counts."""
    failure_dfs = (
        test.failures(models, now).select(
            lit(test.model_name), lit(test.column_name), "*"
        )
        for test in SUITE
        if isinstance(test, Unique)
    )
    return reduce(DataFrame.union, failure_dfs).toDF(
        "model_name", "column_name", "key_value", "row_count"
    )
