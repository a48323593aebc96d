"""Helpers for building column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, named_struct

type ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def with_columns_computed_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    Catalyst inlines a projected expression into the filters and lambdas that reference it, causing
    repeated evaluation. Generator output is not inlined.
    """
    struct_args = [arg for name, expr in columns.items() for arg in (lit(name), expr)]
    return df.select("*", inline(array(named_struct(*struct_args))))
