"""Fast, vectorised 64-bit hash functions. Non-cryptographic, so unsafe for adversarial input."""

import numpy as np

from snapfold.llm.arrays import counts_to_offsets, expand_counts

# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix_hash(values: np.ndarray, stream: np.ndarray | int = 0) -> np.ndarray:
    """Hash ``uint64`` values with SplitMix64. Each ``stream`` gives an independent hash."""
    mixed = values + (np.atleast_1d(stream).astype(np.uint64) + 1) * _INCREMENT
    mixed ^= mixed >> 30
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def hash_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Hash the full contents of each byte span of ``data``, reading 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_blocks(offsets: np.ndarray, limits: np.ndarray) -> np.ndarray:
        return mix_hash(
            blocks[offsets] & _LOW_BYTE_MASKS[np.minimum(limits - offsets, 8)], seed
        )

    lengths = ends - starts
    hash_sums = hash_blocks(starts, ends)
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        tail_counts = (lengths[long_spans] - 1) // 8
        span_idx, block_idx = expand_counts(tail_counts)
        span_idx = long_spans[span_idx]
        tail_hashes = mix_hash(
            hash_blocks(starts[span_idx] + 8 * (block_idx + 1), ends[span_idx]),
            block_idx,
        )
        hash_sums[long_spans] += np.add.reduceat(
            tail_hashes, counts_to_offsets(tail_counts)[:-1]
        )
    return mix_hash(hash_sums, lengths)
