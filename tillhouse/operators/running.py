"""Row numbers, ranks and running aggregates that scale to large or skewed groups.

A standard window sorts each group in a single task. This module splits the ordered rows into slices,
evaluates the window within each slice, and combines the result with the aggregates of preceding slices.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, spark_partition_id, struct

from tillhouse.functions.columns import ColumnOrName
from tillhouse.functions.measures import null_to_zero
from tillhouse.sources.scratch import materialize


@dataclass(frozen=True)
class RunningMeasure:
    """A window function decomposed into partial aggregates that can be computed per slice."""

    within_slice: Callable[[WindowSpec], Column]
    of_slice: Column
    of_earlier_slices: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]


def _add(first: Column, second: Column) -> Column:
    return null_to_zero(first) + null_to_zero(second)


def _cumulative_frame(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


def row_number() -> RunningMeasure:
    """Return a measure for the 1-based row number within each group."""
    return RunningMeasure(F.row_number().over, count("*"), F.sum, _add)


def rank() -> RunningMeasure:
    """Return a measure for the 1-based rank within each group, with gaps after ties."""
    return RunningMeasure(F.rank().over, count("*"), F.sum, _add)


def total(value: ColumnOrName) -> RunningMeasure:
    """Return a measure for the cumulative sum through the current row, or 0 if there are no values."""
    return RunningMeasure(
        lambda window: F.sum(value).over(_cumulative_frame(window, 0)),
        F.sum(value),
        F.sum,
        _add,
    )


def preceding_max(value: ColumnOrName) -> RunningMeasure:
    """Return a measure for the maximum over preceding rows, or null if there are no values."""
    return RunningMeasure(
        lambda window: F.max(value).over(_cumulative_frame(window, -1)),
        F.max(value),
        F.max,
        greatest,
    )


def with_running_measures(
    df: DataFrame,
    measures: Mapping[str, RunningMeasure],
    *,
    order: Sequence[ColumnOrName],
    group: Sequence[str] = (),
    slice_by: Column | None = None,
) -> DataFrame:
    """Add one column per measure, partitioned by ``group`` and ordered by ``order``.

    ``slice_by`` must be non-null and non-decreasing in the sort order, such as the date of a timestamp.
    If omitted, the rows are range-partitioned and materialized, because Spark samples the range
    boundaries and a recomputation would choose different ones.
    """
    if slice_by is None:
        sliced_df = materialize(
            df.repartitionByRange(*group, *order).withColumn(
                "_slice", spark_partition_id()
            )
        )
    else:
        sliced_df = df.withColumn("_slice", slice_by)
    sliced_df = sliced_df.withColumn("_piece", struct(*group, "_slice"))

    cross_slice_window = Window.partitionBy(
        *(col("_piece")[name] for name in group)
    ).orderBy("_piece._slice")
    prefix_aggregates_df = (
        sliced_df.groupBy("_piece")
        .agg(*(measure.of_slice.alias(name) for name, measure in measures.items()))
        .select(
            "_piece",
            F.row_number().over(cross_slice_window).alias("_piece_number"),
            *(
                measure.of_earlier_slices(name)
                .over(_cumulative_frame(cross_slice_window, -1))
                .alias(f"_carried_{name}")
                for name, measure in measures.items()
            ),
        )
        .filter(col("_piece_number") > 1)
    )
    within_slice_window = Window.partitionBy("_piece").orderBy(*order)
    partial_df = sliced_df.withColumns(
        {
            name: measure.within_slice(within_slice_window)
            for name, measure in measures.items()
        }
    )
    return partial_df.join(prefix_aggregates_df, "_piece", "left").select(
        *df.columns,
        *(
            measure.combine(col(name), col(f"_carried_{name}")).alias(name)
            for name, measure in measures.items()
        ),
    )
