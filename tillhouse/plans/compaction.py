"""Compaction of the small files that hourly loads write to the raw table."""

from collections.abc import Mapping
from datetime import date
from itertools import accumulate
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_distinct, octet_length, pmod

from tillhouse.functions.clock import to_calendar_date
from tillhouse.functions.measures import null_to_zero
from tillhouse.models.staging import DELIVERY_SORT_KEY, RAW_KEY
from tillhouse.sources.frames import create_small_df
from tillhouse.sources.scratch import materialize, remove_if_process_owned
from tillhouse.sources.tables import PARTITION_COLUMN, Table
from tillhouse.sources.warehouse import get_daily_partitions

# A partition is compacted if it has more than ceil(bytes / SMALL_FILE_BYTES) files. Rewrites target a larger file size.
SMALL_FILE_BYTES = 32 << 20
TARGET_FILE_BYTES = 256 << 20


def compact(raw: Table, run_date: date) -> DataFrame:
    """Compact the daily partitions before ``run_date`` that have too many files. The data is unchanged.

    Returns statistics for each ``load_date``, with file counts before and after. Each pass swaps its
    partitions in one commit. The replaced folders become ``Table.unused_folders``, for a retention job to expire.
    """
    closed_partitions = {
        day for day in get_daily_partitions(raw) if day < run_date.isoformat()
    }
    stats_before_df = stats_after_df = materialize(_count_files_per_day(raw))
    replaced_folders = []
    # Small files are mostly overhead, so a large partition may come out smaller than estimated and need a second pass.
    while target_file_counts := _get_target_file_counts(
        stats_after_df, closed_partitions
    ):
        replaced_folders += raw.folders(target_file_counts)
        _rewrite_partitions(raw, target_file_counts)
        stats_after_df = materialize(_count_files_per_day(raw))
    remove_if_process_owned(raw.spark, replaced_folders)

    daily_stats = raw.read().groupBy(to_calendar_date("loaded_at").alias("load_date"))
    daily_stats = daily_stats.agg(
        F.count("*").alias("row_count"),
        count_distinct("loaded_at").alias("loads"),
        count_distinct("source_file").alias("source_files"),
        null_to_zero(F.sum(octet_length("event_data"))).alias("text_bytes"),
    )
    return (
        daily_stats.withColumn("compacted", col("load_date") < run_date)
        .join(
            stats_before_df.select("load_date", col("files").alias("files_before")),
            "load_date",
        )
        .join(
            stats_after_df.toDF("load_date", "files_after", "bytes_after"), "load_date"
        )
    )


def _count_files_per_day(raw: Table) -> DataFrame:
    if not raw.partitions:
        return create_small_df(
            raw.spark, [], "load_date date, files bigint, bytes bigint"
        )
    file_metadata_df = raw.read().select(
        to_calendar_date("loaded_at").alias("load_date"),
        "_metadata.file_path",
        "_metadata.file_size",
    )
    return (
        file_metadata_df.distinct()
        .groupBy("load_date")
        .agg(F.count("*").alias("files"), F.sum("file_size").alias("bytes"))
    )


def _get_target_file_counts(
    file_stats_df: DataFrame, closed_partitions: set[str]
) -> dict[str, int]:
    """Return the target file count for each closed partition that needs compaction."""
    fragmented_partitions = file_stats_df.filter(
        col("files") > F.ceil(col("bytes") / SMALL_FILE_BYTES)
    ).collect()
    return {
        str(day): ceil(size / TARGET_FILE_BYTES)
        for day, _, size in fragmented_partitions
        if str(day) in closed_partitions
    }


def _rewrite_partitions(raw: Table, target_file_counts: Mapping[str, int]) -> None:
    """Rewrite the partitions with one task per output file, so task input size doesn't grow with the table."""
    partition_id_offsets = dict(
        zip(target_file_counts, accumulate(target_file_counts.values(), initial=0))
    )
    layout_rows = (
        {PARTITION_COLUMN: day, "_first": partition_id_offsets[day], "_files": count}
        for day, count in target_file_counts.items()
    )
    df = raw.read(target_file_counts).withColumn(
        PARTITION_COLUMN, to_calendar_date("loaded_at").cast("string")
    )
    output_folder = raw.write_folder()
    (
        df.join(
            broadcast(
                create_small_df(
                    raw.spark,
                    layout_rows,
                    f"{PARTITION_COLUMN} string, _first int, _files int",
                )
            ),
            PARTITION_COLUMN,
        )
        .repartitionById(
            sum(target_file_counts.values()),
            col("_first") + pmod(F.hash(*RAW_KEY), "_files"),
        )
        .sortWithinPartitions(PARTITION_COLUMN, *DELIVERY_SORT_KEY)
        .drop("_first", "_files")
        .write.partitionBy(PARTITION_COLUMN)
        .parquet(output_folder)
    )
    raw.swap_written(target_file_counts, output_folder, raw.schema)
