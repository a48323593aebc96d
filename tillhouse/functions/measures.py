"""Aggregates and monetary arithmetic with consistent null handling and tie-breaking."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lag, lit, min_by, struct, when

from tillhouse.functions.columns import ColumnOrName, as_column


def round_to_cents(amount: ColumnOrName) -> Column:
    """Round an amount to cents. Use before comparing sums, as floating-point error depends on row order."""
    return F.round(amount, 2)


def null_to_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def first_non_null(value: ColumnOrName, *order_by: ColumnOrName) -> Column:
    """Aggregate to the first non-null value, ordered by ``order_by``."""
    value = as_column(value)
    return min_by(value, when(value.isNotNull(), struct(*order_by)))


def nulls_last(value: ColumnOrName) -> Column:
    """Build a nulls-last sort key for ``min_by`` and structs, which otherwise sort nulls first."""
    value = as_column(value)
    return struct(value.isNull().alias("is_null"), value.alias("value"))


def get_previous_period_value(
    value_col: str, period_col: str, expected_period: Column, window: WindowSpec
) -> Column:
    """Return the previous row's value if its period equals ``expected_period``, or null if there is a gap."""
    return when(
        lag(period_col).over(window) == expected_period, lag(value_col).over(window)
    )
