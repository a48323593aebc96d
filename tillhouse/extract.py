"""An extract of the shop's source systems: a directory with one Parquet table per source.

Each package's ``queries`` module exposes its jobs as functions of ``(spark, data_dir)``.
Every run recomputes from the extract and writes its output to a new warehouse under
``spark.checkpoint.dir``.
"""

from collections.abc import Collection
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, max_by, struct, when

from tillhouse.functions.clock import moment
from tillhouse.models import staging
from tillhouse.models.catalog import Models
from tillhouse.operators.balance import repartition_to_cores
from tillhouse.operators.sieve import find_duplicate_hashes, split_by_hash
from tillhouse.sources import files
from tillhouse.sources.landing import LandingFolder
from tillhouse.sources.scratch import materialize, new_scratch_path
from tillhouse.sources.warehouse import Warehouse

# Snapshot times of the tables and the landing folder, and the run times to replay.
NOW = datetime(2026, 3, 1)
TODAY = NOW.date()
LANDED_BY = datetime(2026, 3, 15)
MONTHLY_RUNS = (datetime(2026, 1, 1), datetime(2026, 2, 1), NOW)

TABLES = {
    "raw_events": staging.RAW_SCHEMA,
    "landing_files": "source_file string, modified_at timestamp_ntz, gzip_bytes binary",
    "source_customers": (
        "customer_id string, email string, first_name string, last_name string, country string, "
        "exported_at timestamp_ntz"
    ),
    "source_orders": (
        "order_id string, customer_id string, order_date date, order_status string, currency string, "
        "total_amount double, tax double, shipping double, exported_at timestamp_ntz"
    ),
    "customer_requests": (
        "request_id bigint, requested_at timestamp_ntz, http_method string, customer_id string, "
        "customer_name string, customer_email string, customer_country string"
    ),
    "lookup_requests": "request_id bigint, requested_at timestamp_ntz, endpoint string, lookup_key string",
}

# Optional staging columns needed by the order facts, the line item facts and the customer dimension.
ORDER_FIELDS = frozenset(
    {"event_type", "order_id", *staging.AMOUNT_COLUMNS, *staging.SESSION_ORIGIN_COLUMNS}
)
LINE_FIELDS = frozenset({"event_type", "order_id", staging.ITEMS_COLUMN})
CUSTOMER_FIELDS = frozenset(
    {"event_type", "order_id", "total_amount", *staging.PROFILE_COLUMNS}
)
# Columns needed by both fact tables, the wide order table, and all models.
FACT_FIELDS = ORDER_FIELDS | LINE_FIELDS
WIDE_ORDER_FIELDS = ORDER_FIELDS | CUSTOMER_FIELDS
MODEL_FIELDS = FACT_FIELDS | CUSTOMER_FIELDS


class Extract:
    """Reads the source tables in ``data_dir`` and provides common staging steps."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def path(self, table_name: str) -> str:
        """Return the Parquet path of a table in ``TABLES``."""
        return f"{self.data_dir}/{table_name}.parquet"

    def read(self, table_name: str) -> DataFrame:
        """Read a table using its schema from ``TABLES``."""
        return self.spark.read.schema(TABLES[table_name]).parquet(
            files.escape_glob(self.path(table_name))
        )

    @cached_property
    def raw_events(self) -> DataFrame:
        """The raw events table, repartitioned for parallel parsing."""
        return repartition_to_cores(self.read("raw_events"), *staging.RAW_KEY)

    def deliveries(
        self,
        columns: Collection[str],
        extra_columns: staging.ExtraColumns | None = None,
    ) -> DataFrame:
        """Return valid deliveries with the required staging columns plus the requested ones."""
        return staging.filter_valid_deliveries(
            staging.parse(self.raw_events, columns, extra_columns)
        )

    def events(
        self, columns: Collection[str], condition: Column | None = None
    ) -> DataFrame:
        """Return deduplicated events, optionally filtered by ``condition``, for jobs that read them only once."""
        return staging.deduplicate_events(self.deliveries(columns), condition)

    def fulfilments(self, columns: Collection[str]) -> DataFrame:
        """Return ``events`` filtered to order fulfilments."""
        return self.events(columns, staging.is_fulfilment())

    def models(self, columns: Collection[str]) -> Models:
        """Build the star schema and wide tables as lazy plans over events parsed and materialized once.

        A model is usable only if ``columns`` covers its inputs.
        """
        events = staging.deduplicate_events(
            staging.nullify_non_sale_details(self.deliveries(columns))
        )
        return Models.from_events(materialize(events), TODAY)

    def fulfilment_models(self, columns: Collection[str]) -> Models:
        """Build ``models`` from fulfilment events only, for jobs that don't need channel or device data."""
        return Models.from_events(materialize(self.fulfilments(columns)), TODAY)

    def new_warehouse(self) -> Warehouse:
        """Create an empty warehouse, partitioned by day as in production."""
        return Warehouse(self.spark, new_scratch_path(self.spark, "warehouse"), "day")

    def new_landing_folder(self) -> LandingFolder:
        """Create a landing folder populated with the extract's archived files."""
        landing = LandingFolder(self.spark, new_scratch_path(self.spark, "landing"))
        landing.restore(self.read("landing_files"))
        return landing


def is_loaded_by(run_at: datetime) -> Column:
    """Check whether a raw row was loaded before ``run_at``. Runs at or after ``NOW`` include the whole extract."""
    return lit(True) if run_at >= NOW else col("loaded_at") < moment(run_at)


def get_events_by_monthly_run(
    valid_deliveries: DataFrame, condition: Column | None = None
) -> dict[datetime, DataFrame]:
    """Return the equivalent of ``deduplicate_events`` as of each run in ``MONTHLY_RUNS``.

    A single shuffle of the duplicated events finds their latest versions for all runs, materialized as
    one column per run. Each run unions its own column with the events that were delivered only once.
    """
    version = staging.event_version_struct(valid_deliveries, condition)
    sort_key = struct(*staging.DELIVERY_SORT_KEY)
    run_columns = {run_at: f"run_{run_at:%Y%m%d}" for run_at in MONTHLY_RUNS}
    versions = valid_deliveries.select(
        "event_id", *staging.DELIVERY_SORT_KEY, version.alias("version")
    )
    materialized_versions = materialize(versions, **files.COMPRESSED_WRITE_OPTIONS)
    duplicate_hashes = materialize(
        find_duplicate_hashes(materialized_versions, ["event_id"])
    )
    duplicate_events, unique_events = split_by_hash(
        materialized_versions, ["event_id"], duplicate_hashes
    )
    agg_exprs = (
        max_by("version", when(is_loaded_by(run_at), sort_key)).alias(name)
        for run_at, name in run_columns.items()
    )
    latest_by_run = materialize(duplicate_events.groupBy("event_id").agg(*agg_exprs))

    def get_events_as_of(run_at: datetime) -> DataFrame:
        events = unique_events.filter(is_loaded_by(run_at)).select(
            "event_id", "version.*"
        )
        return events.union(
            latest_by_run.select("event_id", f"{run_columns[run_at]}.*")
        ).filter(isnotnull("event_at"))

    return {run_at: get_events_as_of(run_at) for run_at in MONTHLY_RUNS}
