"""Helpers for running Arrow functions in Spark tasks on size-bounded batch slices."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.ragged import split_balanced_chunks
from tillhouse.sources.executors import distribute_package

type Columns = Sequence[pa.Array | np.ndarray]

# Small enough for a slice's intermediate arrays to fit in the CPU cache.
SMALL_SLICE_BYTES = 1 << 20
# For functions that benefit from words repeating within a slice.
LARGE_SLICE_BYTES = 8 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function from this package that yields the columns of each output batch."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Workers are reused across tasks, and only the system pool lets them return freed memory to the OS.
        pa.set_memory_pool(pool := pa.system_memory_pool())
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        pool.release_unused()

    _configure_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_groups(
    grouped: GroupedData, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Run ``applyInArrow`` with a function from this package that returns columns. Group sizes must be bounded."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(
            list(func(pa.concat_batches(group.to_batches()))), schema=arrow_schema
        )

    _configure_arrow_batch_size(grouped.session)
    return grouped.applyInArrow(process_group, schema)


def iter_balanced_slices(
    batches: Iterable[pa.RecordBatch],
    slice_size: int = SMALL_SLICE_BYTES,
    size_column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of roughly equal size, measured in bytes or list elements of ``size_column``."""
    for batch in batches:
        length = (
            pc.list_value_length
            if pa.types.is_list(batch[size_column].type)
            else pc.binary_length
        )
        yield from (
            batch[rows]
            for rows in split_balanced_chunks(
                length(batch[size_column]).fill_null(0).to_numpy(), slice_size
            )
        )


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: StructType | str,
    slice_size: int = SMALL_SLICE_BYTES,
    size_column: str = "text",
) -> DataFrame:
    """Apply ``func`` to each slice of ``df`` produced by ``iter_balanced_slices``."""
    return map_batches(
        df,
        lambda batches: map(
            func, iter_balanced_slices(batches, slice_size, size_column)
        ),
        schema,
    )


def map_column(
    df: DataFrame,
    column: str,
    func: Callable[[pa.Array], Columns],
    result_schema: str,
    slice_size: int = SMALL_SLICE_BYTES,
) -> DataFrame:
    """Replace ``column`` with the columns ``func`` computes from its slices, declared as DDL in ``result_schema``."""
    schema = StructType([*df.drop(column).schema, *StructType.fromDDL(result_schema)])

    def process_slice(batch: pa.RecordBatch) -> Columns:
        return [*batch.drop_columns(column).columns, *func(batch[column])]

    return map_slices(df, process_slice, schema, slice_size, column)


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to one slice unless already configured, since the JVM holds several off-heap copies."""
    spark.conf.set(
        _BATCH_BYTES_SETTING,
        spark.conf.get(_BATCH_BYTES_SETTING, str(LARGE_SLICE_BYTES * 15 // 16)),
    )
    distribute_package(spark)
