"""Joins for nullable or skewed keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

# Eight bytes each regardless of key size, so 32 MB before Spark's hash table overhead.
MAX_BROADCAST_FINGERPRINTS = 4_000_000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left side's key columns.

    Use it wherever many left rows can share a key. Adaptive execution splits a skewed partition
    only if both sides come straight from a shuffle, which a plain join skips for a side that was
    just grouped by the same key. Null-safe keys always force a separate shuffle.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def build_key_prefilter(join_keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a shuffle-free filter that drops rows that cannot match ``join_keys`` on its columns.

    False positives are possible: rows with a hash collision are kept, and all rows are kept if a
    count shows that ``join_keys`` has too many hashes to broadcast.
    """
    join = _build_broadcast_key_join(join_keys)
    return lambda rows: join(rows, "semi") if join else rows


def null_safe_anti_join(rows: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti join wide rows on the columns of ``excluded_keys``, with null-safe equality.

    Only rows whose hash matches an excluded key are shuffled for comparison, unless there are too
    many key hashes to broadcast.
    """
    if not (join := _build_broadcast_key_join(excluded_keys)):
        return null_safe_join(rows, excluded_keys, excluded_keys.columns, "anti")
    return join(rows, "anti").union(
        null_safe_join(join(rows, "semi"), excluded_keys, excluded_keys.columns, "anti")
    )


def _build_broadcast_key_join(
    keys: DataFrame,
) -> Callable[[DataFrame, str], DataFrame] | None:
    """Return a function that joins rows to the broadcast hashes of ``keys``, or None if too many."""
    fingerprint = xxhash64(*keys.columns)
    fingerprints = keys.select(fingerprint.alias("_fingerprint")).distinct()
    if fingerprints.count() > MAX_BROADCAST_FINGERPRINTS:
        return None
    condition = fingerprint == col("_fingerprint")
    return lambda rows, how: rows.join(broadcast(fingerprints), condition, how)
