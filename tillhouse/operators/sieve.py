"""Bloom filter prefiltering, so that rows unaffected by a join or window can skip the shuffle and sort.

The filter is a table of at most ``WORDS`` 64-bit words, so it can be broadcast regardless of the number
of keys. It has no false negatives. The false positive rate is about 1% at two million keys and grows
beyond that, so candidates still need an exact check.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from tillhouse.operators.balance import MAX_BROADCAST_ROWS

WORDS = MAX_BROADCAST_ROWS
KEY_HASH = "key_hash"


class CandidateSplit(NamedTuple):
    """Candidate matches (``suspects``) and definite non-matches (``others``). Rows with the same key stay together."""

    suspects: DataFrame
    others: DataFrame


def key_hash(*key: Column | str) -> Column:
    """Hash the key columns into the ``KEY_HASH`` column expected by ``split_by_hash``."""
    return xxhash64(*key).alias(KEY_HASH)


def split_by_keys(df: DataFrame, keys: DataFrame) -> CandidateSplit:
    """Split rows by whether they may match a row of ``keys`` on all its columns. Matching is null-safe."""
    cast_key_columns = (
        col(field.name).try_cast(field.dataType)
        for field in df.select(*keys.columns).schema
    )
    return split_by_hash(df, keys.columns, keys.select(key_hash(*cast_key_columns)))


def find_duplicate_hashes(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the key hashes that occur in more than one row."""
    return df.groupBy(key_hash(*key)).count().filter("count > 1").select(KEY_HASH)


def split_by_hash(
    df: DataFrame, key: Sequence[str], hashes: DataFrame
) -> CandidateSplit:
    """Split rows by whether their key hash may be in ``hashes``. Both outputs scan ``df``, so materialize it if costly."""
    bloom_filter_df = hashes.groupBy(_word(col(KEY_HASH)).alias("_word")).agg(
        bit_or(_bits(col(KEY_HASH))).alias("_bits")
    )
    hash_column = xxhash64(*key)
    bitmask = _bits(hash_column)
    might_contain = (col("_word") == _word(hash_column)) & col("_bits").bitwiseAND(
        bitmask
    ).eqNullSafe(bitmask)
    return CandidateSplit(
        *(
            df.join(broadcast(bloom_filter_df), might_contain, how)
            for how in ("left_semi", "left_anti")
        )
    )


def _word(hash_column: Column) -> Column:
    return coalesce(shiftrightunsigned(hash_column, 18) % WORDS, lit(0))


def _bits(hash_column: Column) -> Column:
    """Build a bitmask from three bit positions, taken from the low 18 hash bits that ``_word`` does not use."""
    positions = (
        shiftright(hash_column, offset).bitwiseAND(63).cast("int")
        for offset in (0, 6, 12)
    )
    masks = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    )
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
