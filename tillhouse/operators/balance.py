"""Join and repartitioning helpers that balance load across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

# This many narrow rows produce a broadcast hash table of a few tens of megabytes.
MAX_BROADCAST_ROWS = 500_000


def broadcast_if_small(stored_keys: DataFrame) -> DataFrame:
    """Count a narrow, materialized table and add a broadcast hint if it is small. Larger tables use a shuffle join.

    Adaptive query execution (AQE) would learn the size only after shuffling the other side, which may be far wider.
    """
    return (
        broadcast(stored_keys)
        if stored_keys.count() <= MAX_BROADCAST_ROWS
        else stored_keys
    )


def skew_safe_join(
    left: DataFrame, right: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution can always split hot keys across tasks.

    Spark splits a skewed partition only if both sides come directly from the join's own shuffle and
    no downstream step relies on its partitioning. A side that was just aggregated by the join key breaks that
    rule, and one task then gets every row of a hot key such as the guest customer. Adding the key's hash to
    the join matches the same rows, but forces a separate partitioning. A side that turns out
    to be small is still broadcast. In an outer or semi join, only ``left`` may contain hot keys.
    """
    join_keys = [key] if isinstance(key, str) else list(key)
    left, right = (
        side.withColumn("_key_hash", F.hash(*join_keys)) for side in (left, right)
    )
    return left.join(right, [*join_keys, "_key_hash"], how).drop("_key_hash")


def repartition_to_cores(df: DataFrame, *key_columns: str) -> DataFrame:
    """Repartition a file scan across all cores if it has too few input splits; large scans aren't shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *key_columns)
        if 2 * df.rdd.getNumPartitions() <= num_cores
        else df
    )
