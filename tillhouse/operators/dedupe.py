"""Deduplicate to one row per key.

Spark plans these as a window group limit on both sides of the shuffle: each task shuffles at most one row
per key, regardless of the number of duplicates, and only the columns used downstream.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc


def get_latest_per_key(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key when sorted by ``order_by`` descending, nulls last."""
    return _get_first_per_key(df, key_columns, map(desc, order_by))


def get_earliest_per_key(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key when sorted by ``order_by`` ascending, nulls first."""
    return _get_first_per_key(df, key_columns, map(asc, order_by))


def _get_first_per_key(
    df: DataFrame, key_columns: Sequence[str], order_by: Iterable[Column]
) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy(*key_columns).orderBy(*order_by)
    )
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")
