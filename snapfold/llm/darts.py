"""Weighted MinHash signatures, based on Christiani, "DartMinHash" (2020).

Each element has a unit-rate Poisson process of points ("darts") over the weight-time quadrant. A
dart hits a weighted set if it falls below that element's weight. Each dart also maps to a signature
coordinate, and the signature keeps the earliest hit per coordinate. The probability that two
signatures match in a coordinate therefore equals the weighted Jaccard similarity of their sets.

Darts are generated by hashing unit-area cells, and only cells that can contain an early dart are
visited. A signature of k coordinates thus takes about k log k steps, plus one per element.
"""

import itertools
import math

import numpy as np

from snapfold.llm.arrays import expand_counts
from snapfold.llm.hashing import mix_hash

# Probability that a cell contains at most 0, 1, 2, ... darts.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(17)])


def dart_signatures(
    set_ids: np.ndarray,
    elements: np.ndarray,
    weights: np.ndarray,
    num_sets: int,
    num_hashes: int,
) -> np.ndarray:
    """Compute a ``(num_sets, num_hashes)`` signature matrix from one entry per set member.

    Weights must be positive and should sum to at least 1 per set, as counts do, because sets with
    a lower total weight take longer to sample. All empty sets share the same signature.
    """
    total_weights = np.bincount(set_ids, weights, num_sets)
    min_times = np.full((num_sets, num_hashes), np.inf)
    # This many darts fill every coordinate for about 90% of sets. The rest retry with twice as many.
    num_darts = num_hashes * (math.log(num_hashes) + 2.3)
    is_pending = total_weights > 0
    while is_pending.any():
        entry_mask = is_pending[set_ids]
        time_limits = num_darts / total_weights[set_ids[entry_mask]]
        _throw_darts(
            set_ids[entry_mask],
            elements[entry_mask],
            weights[entry_mask],
            time_limits,
            min_times,
        )
        is_pending &= np.isinf(min_times).any(axis=1)
        num_darts *= 2
    return mix_hash(min_times.view(np.uint64))


def _to_uniform(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 11).view(np.int64) * 2.0**-53


def _throw_darts(
    set_ids: np.ndarray,
    elements: np.ndarray,
    weights: np.ndarray,
    time_limits: np.ndarray,
    min_times: np.ndarray,
) -> None:
    """Update ``min_times`` in place with the darts that hit a member before its time limit."""
    num_hashes = min_times.shape[1]
    for region in itertools.count():
        # Each region doubles the cell size on the weight axis and halves it on the time axis.
        width = 2.0**region
        members = np.flatnonzero(weights > width - 1)
        if not len(members):
            return
        member_idx, cells = expand_counts(
            np.ceil(time_limits[members] * width).astype(np.int64)
        )
        seeds = mix_hash(mix_hash(elements[members], region)[member_idx], cells)
        cell_idx, dart_idx = expand_counts(
            np.searchsorted(_POISSON_CDF, _to_uniform(seeds))
        )
        entry_idx = members[member_idx[cell_idx]]
        dart_hashes = mix_hash(seeds[cell_idx], dart_idx)
        times = (cells[cell_idx] + _to_uniform(dart_hashes)) / width
        position_hashes = mix_hash(dart_hashes)
        is_below_weight = (
            width - 1 + width * _to_uniform(position_hashes) < weights[entry_idx]
        )
        hits = np.flatnonzero(is_below_weight & (times < time_limits[entry_idx]))
        coordinates = ((position_hashes[hits] & 0xFFFFFFFF) * num_hashes >> 32).view(
            np.int64
        )
        np.minimum.at(
            min_times.ravel(),
            set_ids[entry_idx[hits]] * num_hashes + coordinates,
            times[hits],
        )
