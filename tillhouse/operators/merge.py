"""Key-based lookups and upserts that avoid rewriting the whole table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from tillhouse.operators.balance import skew_safe_join
from tillhouse.operators.sieve import split_by_keys
from tillhouse.sources.files import COMPRESSED_WRITE_OPTIONS
from tillhouse.sources.scratch import ScratchFolder
from tillhouse.sources.tables import PARTITION_COLUMN, Notes, Table


def merged(
    target: DataFrame, changes: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return ``target`` with ``changes`` upserted by key. Columns missing from either side are filled with null."""
    unchanged = target.join(
        changes.select(*key_columns), list(key_columns), "left_anti"
    ).select(*target.columns)
    return unchanged.unionByName(changes, allowMissingColumns=True)


def upsert(
    table: Table,
    changes: DataFrame,
    key_columns: Sequence[str],
    metadata: Notes | None = None,
) -> None:
    """Upsert ``changes`` (at most one row per key) in a single commit, adding any new columns to the schema.

    An update may move a row to any partition, so the key columns of the whole table are scanned once.
    Only partitions containing a replaced row are rewritten; rows for other partitions are appended.
    Unchanged rows bypass the join.
    ``changes`` is read several times, so it should be materialized or cheap to recompute.
    """
    if not table.exists:
        table.replace(changes, metadata)
        return
    affected_partitions = find_partitions_with_keys(table, changes.select(*key_columns))
    candidates, unmatched = split_by_keys(
        table.read(affected_partitions), changes.select(*key_columns)
    )
    table.swap(
        affected_partitions,
        unmatched.unionByName(
            merged(candidates, changes, key_columns), allowMissingColumns=True
        ),
        metadata,
    )


def replace_groups(
    table: Table,
    keys: DataFrame,
    replacements: DataFrame,
    metadata: Notes | None = None,
) -> None:
    """Delete all rows matching the distinct ``keys`` and insert ``replacements``, in a single commit."""
    affected_partitions = find_partitions_with_keys(table, keys)
    table.swap(
        affected_partitions,
        prefiltered_anti_join(table.read(affected_partitions), keys).unionByName(
            replacements
        ),
        metadata,
    )


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match one of the distinct ``keys`` on all key columns, using null-safe equality."""
    return _filter_by_keys(df, keys, "left_semi")


def anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match none of the ``keys``: the complement of ``semi_join``."""
    return _filter_by_keys(df, keys, "left_anti")


def prefiltered_semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Like ``semi_join``, for when most rows don't match; those are filtered out before the shuffle."""
    return semi_join(split_by_keys(df, keys).suspects, keys)


def prefiltered_anti_join(
    stored_df: DataFrame, keys: DataFrame, scratch: ScratchFolder | None = None
) -> DataFrame:
    """Like ``anti_join``, for when most rows don't match; those are rescanned instead of shuffled.

    With ``scratch``, the exact join runs eagerly, and each read of the result scans ``stored_df`` only once.
    """
    candidates, unmatched = split_by_keys(stored_df, keys)
    false_positives = anti_join(candidates, keys)
    return unmatched.unionByName(
        scratch.keep(false_positives, **COMPRESSED_WRITE_OPTIONS)
        if scratch
        else false_positives
    )


def find_partitions_with_keys(table: Table, keys: DataFrame) -> set[str]:
    """Return the partitions that contain a row matching one of the keys."""
    if not (table.partition_by and table.partitions):
        return table.partitions
    return get_partition_values(
        prefiltered_semi_join(table.read_with_partition(), keys)
    )


def get_partition_values(df: DataFrame) -> set[str]:
    """Collect the distinct values of ``PARTITION_COLUMN``."""
    return {
        partition for (partition,) in df.select(PARTITION_COLUMN).distinct().collect()
    }


def _filter_by_keys(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    join_key = struct(*keys.columns).alias("_key")
    return skew_safe_join(
        df.select("*", join_key), keys.select(join_key), "_key", how
    ).drop("_key")
