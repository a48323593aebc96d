"""Validate the declared keys of the stored raw and staging tables, since Parquet doesn't enforce key constraints."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from tillhouse.functions.measures import null_to_zero
from tillhouse.models.staging import RAW_KEY
from tillhouse.operators.sieve import key_hash, find_duplicate_hashes, split_by_hash
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse

# Maps (layer, table name) to the table's key columns.
DECLARED_KEYS = {
    ("raw", "raw_events"): RAW_KEY,
    ("staging", "stg_events"): ("event_id",),
}


def failing_keys_table(warehouse: Warehouse) -> Table:
    """Return the table of duplicate or null-containing keys from the last check.

    Each row holds the ``key`` as JSON and its row count as ``rows``.
    """
    return warehouse.table("logs", "failing_keys")


def check_keys(warehouse: Warehouse) -> DataFrame:
    """Validate all ``DECLARED_KEYS``, write the violations, then write and return a report with one row per table."""
    tables = {
        name: (warehouse.table(layer, name).read(), key_columns)
        for (layer, name), key_columns in DECLARED_KEYS.items()
    }
    violations_table = failing_keys_table(warehouse)
    violations_table.replace(
        reduce(
            DataFrame.union,
            (_find_key_violations(name, *table) for name, table in tables.items()),
        )
    )

    row_count_dfs = (df.agg(lit(name), count("*")) for name, (df, _) in tables.items())
    report_table = warehouse.table("logs", "key_report")
    report_table.replace(
        reduce(DataFrame.union, row_count_dfs)
        .toDF("table_name", "row_count")
        .join(_summarize_key_violations(violations_table.read()), "table_name", "left")
        .select(
            "table_name",
            "row_count",
            *(
                null_to_zero(name).alias(name)
                for name in ("null_key_rows", "repeated_keys", "surplus_rows")
            ),
            when(isnull("repeated_keys"), "pass").otherwise("fail").alias("status"),
        )
    )
    return report_table.read()


def _find_key_violations(
    table_name: str, df: DataFrame, key_columns: tuple[str, ...]
) -> DataFrame:
    """Find keys that are duplicated or contain a null.

    Key hashes are counted first. Full keys are counted only if their hash is duplicated or they contain a null.
    """
    has_null = array_contains(array(*map(isnull, key_columns)), True)
    candidate_hashes_df = find_duplicate_hashes(df, key_columns).union(
        df.filter(has_null).select(key_hash(*key_columns))
    )
    key_counts_df = (
        split_by_hash(df, key_columns, candidate_hashes_df)
        .suspects.groupBy(*key_columns)
        .count()
    )
    return key_counts_df.select(
        lit(table_name).alias("table_name"),
        to_json(struct(*key_columns), {"ignoreNullFields": "false"}).alias("key"),
        has_null.alias("has_null"),
        col("count").alias("rows"),
    ).filter("has_null OR rows > 1")


def _summarize_key_violations(violations_df: DataFrame) -> DataFrame:
    has_null = col("has_null")
    return violations_df.groupBy("table_name").agg(
        F.sum(when(has_null, col("rows"))).alias("null_key_rows"),
        count_if(~has_null).alias("repeated_keys"),
        F.sum(when(~has_null, col("rows") - 1)).alias("surplus_rows"),
    )
