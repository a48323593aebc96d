"""Create empty or small DataFrames, such as log entries or calendars, without a Python worker."""

from collections.abc import Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from unions and joins."""
    return (
        spark.range(0)
        .limit(0)
        .select(lit(None).cast(schema.simpleString()).alias("row"))
        .select("row.*")
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few in-memory rows and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_table = pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
    return (
        spark.createDataFrame(arrow_table, schema).coalesce(1)
        if len(arrow_table)
        else create_empty_df(spark, schema)
    )
