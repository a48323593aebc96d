"""Track which raw rows have already been processed into staging.

Files are loaded atomically, so a row is new if its source file is not in the staged files table. This
holds even if the raw table has been rewritten or its load timestamps are out of order.
"""

from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillhouse.functions.clock import to_calendar_date
from tillhouse.operators.merge import semi_join, anti_join
from tillhouse.operators.sieve import split_by_keys
from tillhouse.sources.tables import DEFAULT_PARTITION, Notes, Table
from tillhouse.sources.warehouse import Warehouse, get_partitions_for_days

_FILE_KEY = ("loaded_at", "source_file")


def get_checkpoint_version(checkpoint: Notes) -> int:
    """Return the raw table version up to which staged files are checkpointed, or 0 if there is no checkpoint."""
    return checkpoint["raw_version"] if "raw_partitions" in checkpoint else 0


def read_new_rows(
    warehouse: Warehouse, raw_table: Table, checkpoint: Notes
) -> DataFrame:
    """Read the rows added since ``record`` returned this checkpoint, skipping unchanged partitions.

    New files are identified by their file keys alone, so already staged records stay out of the shuffle.
    """
    if not get_checkpoint_version(checkpoint):
        return raw_table.read()
    raw_df = raw_table.read(
        {
            name
            for name, _ in _fingerprint_partitions(raw_table).items()
            - checkpoint["raw_partitions"].items()
        }
    )
    files_table = _staged_files_table(warehouse)
    load_dates = [
        day
        for (day,) in raw_df.select(to_calendar_date("loaded_at"))
        .dropna()
        .distinct()
        .collect()
    ]
    staged_files_df = files_table.read(
        get_partitions_for_days(files_table, load_dates) | {DEFAULT_PARTITION}
    )
    staged_files_df = staged_files_df.filter(
        col("raw_version") <= get_checkpoint_version(checkpoint)
    )
    new_files_df = anti_join(
        raw_df.select(*_FILE_KEY).distinct(), staged_files_df.select(*_FILE_KEY)
    )
    # New rows are concentrated in a few input splits. Unlike a broadcast, a shuffle join spreads them across all tasks.
    return semi_join(
        split_by_keys(raw_df, new_files_df).suspects, new_files_df.hint("shuffle_hash")
    )


def record(warehouse: Warehouse, raw_table: Table, new_rows_df: DataFrame) -> Notes:
    """Record the source files of the rows from ``read_new_rows`` and return the new checkpoint.

    The files count as staged only under the returned checkpoint, so an interrupted run loses no rows.
    """
    _staged_files_table(warehouse).append(
        new_rows_df.select(*_FILE_KEY)
        .distinct()
        .withColumn("raw_version", lit(raw_table.version))
    )
    return {
        "raw_version": raw_table.version,
        "raw_partitions": _fingerprint_partitions(raw_table),
    }


def _staged_files_table(warehouse: Warehouse) -> Table:
    return warehouse.table("logs", "staged_files", "loaded_at")


def _fingerprint_partitions(raw_table: Table) -> dict[str, str]:
    return {
        name: sha256(repr(sorted(raw_table.folders({name}))).encode()).hexdigest()[:16]
        for name in raw_table.partitions
    }
