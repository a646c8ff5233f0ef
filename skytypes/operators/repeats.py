"""Deduplication by key that avoids shuffling rows whose key is already unique.

Keys are compared by a 64-bit hash. A collision only causes a unique row to be processed with the
duplicates, which are merged on their actual keys, so results are exact.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from skytypes.functions.sqltext import quoted

MAX_BROADCAST_HASHES = 4_000_000
_HASH_COLUMN = "_key_hash"


def key_hashes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hash of each row's key."""
    return df.select(_hash_of(keys).alias(_HASH_COLUMN))


def find_duplicate_key_hashes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return key hashes that occur more than once. Only hashes and counts are shuffled."""
    return (
        key_hashes(df, keys)
        .groupBy(_HASH_COLUMN)
        .count()
        .filter("count > 1")
        .select(_HASH_COLUMN)
    )


def can_broadcast(hashes: DataFrame) -> bool:
    return hashes.count() <= MAX_BROADCAST_HASHES


def merge_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    hashes: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Deduplicate with ``combine``, which must return one row per key and preserve unique rows.

    ``hashes`` must cover every duplicate key and is evaluated more than once. Only rows matching
    these hashes are passed to ``combine``, or all rows if ``hashes`` is too large to broadcast.
    """
    if not can_broadcast(hashes):
        return combine(df)
    broadcast_hashes = broadcast(hashes)
    join_condition = _hash_of(keys) == col(_HASH_COLUMN)
    merged_df = combine(df.join(broadcast_hashes, join_condition, "left_semi"))
    return df.join(broadcast_hashes, join_condition, "left_anti").unionByName(merged_df)


def _hash_of(keys: Sequence[str]) -> Column:
    return xxhash64(*map(quoted, keys))
