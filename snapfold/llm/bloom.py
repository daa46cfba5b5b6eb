"""Size-capped Bloom filters, built with Spark and broadcast for lookups in tasks."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or

from snapfold.llm.hashing import mix_hash

# 32 MB. An over-capacity filter has a higher false positive rate, but no false negatives.
MAX_BITS = 1 << 28


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of 64-bit hashes. Lookups may return false positives."""

    cells: Broadcast
    probes: int

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the ``hashes`` that may be in the set."""
        bitset = self.cells.value
        indices = np.arange(len(hashes))
        for seed in range(self.probes):
            word_idx, masks = _bit_positions(hashes[indices], seed, len(bitset))
            indices = indices[bitset[word_idx] & masks != 0]
        return indices


def _bit_positions(
    hashes: np.ndarray, seed: int, size: int
) -> tuple[np.ndarray, np.ndarray]:
    mixed = mix_hash(hashes.view(np.uint64), seed)
    return ((mixed >> 32) * size >> 32).view(np.int64), (1 << (mixed & 63)).view(
        np.int64
    )


def build_bloom_filter(hashes: DataFrame, count: int, error_rate: float) -> BloomFilter:
    """Build a Bloom filter from a single-column DataFrame of ``count`` 64-bit hashes."""
    count = max(count, 1)
    size = math.ceil(
        min(-count * math.log(error_rate) / math.log(2) ** 2, MAX_BITS) / 64
    )
    num_probes = max(
        1, round(min(64 * size / count * math.log(2), -math.log2(error_rate)))
    )

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_bitset = np.zeros(size, np.int64)
        for batch in batches:
            for seed in range(num_probes):
                np.bitwise_or.at(
                    local_bitset, *_bit_positions(batch[0].to_numpy(), seed, size)
                )
        word_idx = np.flatnonzero(local_bitset)
        yield pa.record_batch({"place": word_idx, "bits": local_bitset[word_idx]})

    partial_bitsets = hashes.mapInArrow(set_bits, "place long, bits long")
    merged = (
        partial_bitsets.groupBy("place").agg(bit_or("bits").alias("bits")).toArrow()
    )
    bitset = np.zeros(size, np.int64)
    bitset[merged["place"].to_numpy()] = merged["bits"].to_numpy()
    return BloomFilter(hashes.sparkSession.sparkContext.broadcast(bitset), num_probes)
