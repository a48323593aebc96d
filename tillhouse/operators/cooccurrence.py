"""Pairwise co-occurrence counts without a self-join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, floor, lit, sequence, size

TILE_SIZE = 64


def count_cooccurrences(itemsets: DataFrame, items_column: str) -> DataFrame:
    """Count the itemsets containing each pair ``a`` < ``b``. The arrays in ``items_column`` must be sorted.

    This is a tiled product of the set-by-item matrix with its transpose. A typical set fits in
    one tile; a very large one is split into many tiles distributed across the cluster. Identical tiles are merged
    first. Each task partially aggregates its tiles into one sum per pair, and only those sums are shuffled, so the
    shuffle size is bounded by the number of distinct items and doesn't grow with the number of sets.
    """

    def slice_block(index_column: str) -> Column:
        return F.slice(items_column, col(index_column) * TILE_SIZE + 1, TILE_SIZE)

    last_block_index = floor((size(items_column) - 1) / TILE_SIZE).cast("int")
    tiles = (
        itemsets.filter(size(items_column) > 1)
        .withColumn("down", explode(sequence(lit(0), last_block_index)))
        .withColumn("across", explode(sequence("down", last_block_index)))
        .groupBy(
            slice_block("down").alias("rows"), slice_block("across").alias("columns")
        )
        .agg(count("*").alias("sets"))
    )
    return (
        tiles.withColumn("a", explode("rows"))
        .withColumn("b", explode("columns"))
        .filter(col("a") < col("b"))
        .groupBy("a", "b")
        .agg(F.sum("sets").alias("sets"))
    )
