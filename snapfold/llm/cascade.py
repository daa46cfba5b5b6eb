"""Exact membership tests over a known universe of keys, using a Bloom filter cascade.

The first level stores the member keys, the second stores the first level's false positives, the
third stores the members that pass the second, and so on until a level has no false positives.
Based on Larisch et al., "CRLite" (2017).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from snapfold.llm.arrays import list_array, text_bytes
from snapfold.llm.bloom import BloomFilter, build_bloom_filter
from snapfold.llm.hashing import hash_spans
from snapfold.llm.steps import stored

# Each level costs a few Spark jobs, so prefer fewer, larger levels over the minimum total size.
_MAX_ERROR_RATE = 0.01


@dataclass(frozen=True)
class BloomFilterCascade:
    """A membership filter that is exact within its universe but may misclassify other keys."""

    levels: tuple[BloomFilter, ...]

    def holds(self, keys: pa.Array) -> np.ndarray:
        """Return a membership mask. A key is a member if it passes an odd number of levels."""
        is_member = np.zeros(len(keys), bool)
        indices = np.arange(len(keys))
        for depth, level in enumerate(self.levels):
            indices = indices[level.passing(_hash_keys(keys.take(indices), depth))]
            is_member[indices] = depth % 2 == 0
        return is_member

    def listed_among(self, keys: Column) -> Column:
        """Filter an array column to the keys that are members."""

        def filter_members(key_lists: pa.Array) -> pa.Array:
            row_idx = np.repeat(
                np.arange(len(key_lists)), key_lists.value_lengths().fill_null(0)
            )
            is_member = self.holds(flat_keys := key_lists.flatten())
            counts = np.bincount(row_idx[is_member], minlength=len(key_lists))
            return list_array(flat_keys.filter(is_member), counts)

        return arrow_udf(filter_members, "array<string>")(keys)


def build_cascade(members: DataFrame, universe: DataFrame) -> BloomFilterCascade:
    """Build a cascade from the ``key`` column of each input. ``universe`` may contain duplicates.

    The universe is scanned but not shuffled. The first level is sized for about one false positive
    per member, so the cascade grows only logarithmically with the size of the universe.
    """
    levels: list[BloomFilter] = []
    included = members
    excluded = universe
    excluded_count = universe.count()
    while included_count := included.count():
        error_rate = min(_MAX_ERROR_RATE, included_count / max(excluded_count, 1))
        level = build_bloom_filter(
            _hash_key_column(included, len(levels)), included_count, error_rate
        )
        false_positives = stored(
            _filter_keys(excluded, level, len(levels)).subtract(included),
            "mistaken-keys",
        )
        levels.append(level)
        included, excluded, excluded_count = false_positives, included, included_count
    return BloomFilterCascade(tuple(levels))


def _hash_keys(keys: pa.Array, depth: int) -> np.ndarray:
    """Hash keys with a per-level seed, so the next level can also resolve hash collisions."""
    data, bounds = text_bytes(keys)
    return hash_spans(data, bounds[:-1], bounds[1:], seed=depth).view(np.int64)


def _hash_key_column(keys: DataFrame, depth: int) -> DataFrame:
    def hash_batch(batch: pa.Array) -> pa.Array:
        return pa.array(_hash_keys(batch, depth))

    return keys.select(arrow_udf(hash_batch, "long")("key").alias("hash"))


def _filter_keys(keys: DataFrame, level: BloomFilter, depth: int) -> DataFrame:
    return keys.mapInArrow(
        lambda batches: (
            b.take(level.passing(_hash_keys(b["key"], depth))) for b in batches
        ),
        "key string",
    )
