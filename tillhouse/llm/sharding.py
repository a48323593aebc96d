"""Range-partition records by key into shards of nearly equal byte size.

Range boundaries are quantiles of a key sample weighted by byte size. They split the records into
many more ranges than shards. The ranges are then measured exactly, oversized ranges are subdivided
using a new sample, and adjacent ranges are packed into shards. Only the sample and one row per range
are collected to the driver, and no task sorts more than a few ranges.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import BooleanType, IntegerType, LongType

from tillhouse.llm.expressions import array_literal
from tillhouse.sources.scratch import materialize

RANGES_PER_SHARD = 64
SAMPLES_PER_RANGE = 16
# Fields of the composite sort key. The serial number breaks ties between otherwise identical rows.
_SORT_COLUMNS = ("key", "tiebreak", "serial")


@dataclass(frozen=True)
class _Range:
    size: int = 0
    records: int = 0


def assign_shards(
    records: DataFrame,
    num_shards: int,
    *,
    key: Column,
    tiebreak: Column,
    size: Column,
    ranges_per_shard: int = RANGES_PER_SHARD,
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` columns, assigned in ascending ``(key, tiebreak)`` order.

    Keys are integers or strings; use a hash as the key for shuffled shards. A shard's byte size differs from
    the mean by at most the largest record plus ``2 / ranges_per_shard`` of the mean. Records with equal
    keys stay together unless their range is oversized, so a hot key may span many shards. The result
    is independent of input partitioning. About ``SAMPLES_PER_RANGE`` keys are sampled per range,
    so lower ``ranges_per_shard`` when using thousands of shards.

    Null keys sort first, and a null or negative size counts as 0. Duplicate rows each get a slot. With
    few records, some shards stay empty. Existing ``shard`` and ``slot`` columns are replaced.
    """
    if num_shards < 1 or ranges_per_shard < 1:
        raise ValueError("There must be at least one shard, and one range for each.")
    sort_cols = (key, tiebreak, monotonically_increasing_id())
    keyed_df = materialize(
        records.select(
            struct("*").alias("record"),
            struct(
                *(
                    column.alias(name)
                    for column, name in zip(sort_cols, _SORT_COLUMNS, strict=True)
                )
            ).alias("place"),
            greatest(size.cast("long"), lit(0)).alias("size"),
        )
    )
    num_partitions = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    boundaries, ranges = _compute_balanced_ranges(
        keyed_df, max(num_shards * ranges_per_shard, 4 * num_partitions)
    )
    range_to_shard, slot_offsets = _pack_ranges_into_shards(ranges, num_shards)

    index_in_range = row_number().over(Window.partitionBy("range").orderBy("place")) - 1
    record = (
        col("record")
        .withField("shard", array_literal(range_to_shard, IntegerType())[col("range")])
        .withField(
            "slot",
            array_literal(slot_offsets, LongType())[col("range")]
            + col("place_in_range"),
        )
    )
    indexed_df = _with_range(keyed_df, boundaries).withColumn(
        "place_in_range", index_in_range
    )
    return indexed_df.select(record.alias("record")).select("record.*")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output partitioned by shard. Reading a shard's files in name order gives slot order."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _compute_balanced_ranges(
    df: DataFrame, target_num_ranges: int
) -> tuple[list[dict], list[_Range]]:
    """Split ranges until none is oversized, and return the boundaries and the resulting ranges."""
    total_bytes, num_records, max_record_bytes = df.agg(
        F.sum("size"), F.count("*"), F.max("size")
    ).first()
    boundaries, ranges = [], [_Range(total_bytes or 0, num_records)]
    target_bytes = ranges[0].size / target_num_ranges
    for attempt in count():
        is_oversized = [
            key_range.size > 2 * target_bytes + (max_record_bytes or 0)
            for key_range in ranges
        ]
        if not any(is_oversized):
            return boundaries, ranges
        oversized_df = _with_range(df, boundaries).filter(
            array_literal(is_oversized, BooleanType())[col("range")]
        )
        new_boundaries = _sample_quantiles(oversized_df, target_bytes, attempt)
        boundaries = [
            boundary
            for i in range(len(ranges))
            for boundary in new_boundaries[i] + boundaries[i : i + 1]
        ]
        range_stats = (
            _with_range(df, boundaries)
            .groupBy("range")
            .agg(F.sum("size"), F.count("*"))
        )
        ranges_by_id = {
            range_id: _Range(size, row_count)
            for range_id, size, row_count in range_stats.collect()
        }
        ranges = [
            ranges_by_id.get(range_id, _Range())
            for range_id in range(len(boundaries) + 1)
        ]


def _sample_quantiles(
    df: DataFrame, target_bytes: float, attempt: int
) -> dict[int, list[dict]]:
    """Sample new boundaries for each range. The first attempt splits on the key only; later ones add sort columns."""
    sort_cols = (
        when(lit(depth <= attempt), col("place")[name]).alias(name)
        for depth, name in enumerate(_SORT_COLUMNS)
    )
    bytes_per_sample = target_bytes / SAMPLES_PER_RANGE
    uniform_hash = shiftrightunsigned(xxhash64("place", lit(attempt)), 11) / float(
        1 << 53
    )
    sample_df = (
        df.groupBy("range", struct(*sort_cols).alias("place"))
        .agg(F.sum("size").alias("size"))
        .filter(col("size") > uniform_hash * bytes_per_sample)
        .orderBy("range", "place")
    )
    boundaries = defaultdict(list)
    running_bytes = defaultdict(float)
    for range_id, sort_key, size in sample_df.collect():
        weight = max(size, bytes_per_sample)
        if running_bytes[range_id] and running_bytes[range_id] + weight > target_bytes:
            boundaries[range_id].append(sort_key.asDict())
            running_bytes[range_id] = 0
        running_bytes[range_id] += weight
    return boundaries


def _with_range(df: DataFrame, boundaries: Sequence[dict]) -> DataFrame:
    """Add a ``range`` column: the number of boundaries at or below the row's sort key, found by binary search."""
    boundary_array = array_literal(boundaries, df.schema["place"].dataType)
    strides = array_literal(
        [1 << bit for bit in reversed(range(len(boundaries).bit_length()))],
        IntegerType(),
    )

    def advance(index: Column, stride: Column) -> Column:
        return when(
            get(boundary_array, index + stride - 1) <= col("place"), index + stride
        ).otherwise(index)

    return df.withColumn("range", aggregate(strides, lit(0), advance))


def _pack_ranges_into_shards(
    ranges: Sequence[_Range], num_shards: int
) -> tuple[list[int], list[int]]:
    """Assign each range to the shard containing its byte midpoint, and return the shard ids and starting slots."""
    end_offsets = list(accumulate(key_range.size for key_range in ranges))
    range_to_shard = []
    slot_offsets = []
    used_slots = defaultdict(int)
    for key_range, end in zip(ranges, end_offsets, strict=True):
        shard = min(
            num_shards * (2 * end - key_range.size) // max(2 * end_offsets[-1], 1),
            num_shards - 1,
        )
        range_to_shard.append(shard)
        slot_offsets.append(used_slots[shard])
        used_slots[shard] += key_range.records
    return range_to_shard, slot_offsets
