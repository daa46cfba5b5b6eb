"""Distributed bin packing: best-fit decreasing per partition, checked against lower bounds.

A partition whose bin count equals its lower bound is packed optimally. Each remaining partition is
paired with another and repacked, repeating while this reduces the bin count.
"""

import bisect
import math
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    collect_list,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from snapfold.llm.steps import stored

_PLACEMENT_SCHEMA = "item_id long, length long, partition long, bin_id long, offset long, bins long, bound long"
# Partitions per ring: the group within which items are distributed and later exchanged.
_RING_PARTITIONS = 64
_ROUND_ROBIN_GROUPS = 16
_DUAL_FEASIBLE_FUNCTIONS = 20


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin (index of the bin's first item) and offset. Ties keep input order."""
    bin_ids = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    free_spaces: list[int] = []
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        fit_idx = bisect.bisect_left(free_spaces, length)
        if fit_idx == len(free_spaces):
            free_space, bin_id = capacity, item
        else:
            free_space = free_spaces[fit_idx]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[fit_idx]
        bin_ids[item], offsets[item] = bin_id, capacity - free_space
        if not bins_by_free_space[free_space - length]:
            bisect.insort(free_spaces, free_space - length)
        bins_by_free_space[free_space - length].append(bin_id)
    return bin_ids, offsets


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins required.

    A dual feasible function maps item sizes so that any set that fits in a bin still fits, so the
    mapped total bounds the bin count. This uses the staircase functions of Fekete and Schepers
    (2001), each combined with every threshold for dropping small items and rounding their
    complements up to a full bin.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    functions = [sizes]
    for steps in range(1, _DUAL_FEASIBLE_FUNCTIONS + 1):
        quotient, remainder = np.divmod(sizes * (steps + 1), capacity)
        functions.append(np.where(remainder == 0, sizes * steps, quotient * capacity))
    thresholds = np.arange(1, (capacity + 1) // 2 + 1)
    rounded_up = len(lengths) - np.cumsum(counts)[capacity - thresholds]
    bound = 0
    for values in functions:
        totals = np.cumsum(values * counts)
        midrange_totals = totals[capacity - thresholds] - totals[thresholds - 1]
        bound = max(
            bound, int((rounded_up - (-midrange_totals // values[capacity])).max())
        )
    return bound


def assign_bins(
    items: DataFrame,
    capacity: int,
    partition_items: int = 32_768,
    max_exchanges: int = 3,
) -> DataFrame:
    """Assign items to bins. Each needs a unique ``item_id`` and a ``length`` in 1..``capacity``.

    Adds ``bin_id`` (the id of the bin's first item), ``offset``, and columns for checking
    optimality: the item's ``partition``, its number of ``bins`` and the lower ``bound`` on them.
    """

    def pack_partition(partition_pdf: pd.DataFrame) -> pd.DataFrame:
        return _add_bin_bounds(_pack_partition(partition_pdf, capacity), capacity)

    def repack_pair(pair_pdf: pd.DataFrame) -> pd.DataFrame:
        return _repack_pair(pair_pdf.drop(columns="pair"), capacity)

    partitioned = _partition_round_robin(
        items.select("item_id", "length"), partition_items
    )
    placements = stored(
        partitioned.groupBy("partition").applyInPandas(
            pack_partition, _PLACEMENT_SCHEMA
        ),
        "bins",
    )
    prev_num_bins = math.inf
    for iteration in range(max_exchanges):
        partition_stats = stored(
            placements.select("partition", "bins", "bound").distinct(), "bounds"
        )
        num_bins = partition_stats.agg(F.sum("bins")).first()[0]
        pairs = _pair_partitions(partition_stats, iteration)
        if num_bins == prev_num_bins or pairs.isEmpty():
            break
        repacked = (
            placements.join(pairs, "partition")
            .groupBy("pair")
            .applyInPandas(repack_pair, _PLACEMENT_SCHEMA)
        )
        placements = stored(
            repacked.unionByName(placements.join(pairs, "partition", "anti")), "bins"
        )
        prev_num_bins = num_bins
    return placements


def _partition_round_robin(items: DataFrame, partition_items: int) -> DataFrame:
    """Assign items of each length round-robin so partitions get the same length distribution."""
    num_partitions = max(1, math.ceil(items.count() / partition_items))
    num_rings = math.ceil(num_partitions / _RING_PARTITIONS)
    bucket = pmod(xxhash64("item_id"), num_rings * _ROUND_ROBIN_GROUPS)
    row_num = row_number().over(Window.partitionBy(bucket, "length").orderBy("item_id"))
    ring_offset = pmod(
        F.hash(bucket, "length").cast("long") + row_num,
        math.ceil(num_partitions / num_rings),
    )
    return items.withColumn(
        "partition", bucket % num_rings * _RING_PARTITIONS + ring_offset
    )


def _pair_partitions(partition_stats: DataFrame, iteration: int) -> DataFrame:
    """Pair partitions that exceed their lower bound, varying the pairs on each iteration.

    A leftover partition is paired with any available partition in its ring.
    """
    ring = floor(col("partition") / _RING_PARTITIONS)
    has_gap = col("bins") > col("bound")
    ring_window = Window.partitionBy(ring).orderBy(
        ~has_gap, xxhash64("partition", lit(iteration))
    )
    pair_id = ring * _RING_PARTITIONS + ceil(row_number().over(ring_window) / 2)
    pairs = partition_stats.withColumn("pair", pair_id)
    pairs = pairs.groupBy("pair").agg(
        collect_list("partition").alias("both"), bool_or(has_gap).alias("has_gap")
    )
    pairs = pairs.where(col("has_gap") & (size("both") == 2))
    return pairs.select(explode("both").alias("partition"), "pair")


def _pack_partition(items: pd.DataFrame, capacity: int) -> pd.DataFrame:
    items = items.sort_values("item_id")
    first_item_idx, offsets = best_fit_decreasing(items["length"].to_numpy(), capacity)
    return items.assign(
        bin_id=items["item_id"].to_numpy()[first_item_idx], offset=offsets
    )


def _add_bin_bounds(placements: pd.DataFrame, capacity: int) -> pd.DataFrame:
    bound = lower_bound(placements["length"].to_numpy(), capacity)
    return placements.assign(bins=placements["bin_id"].nunique(), bound=bound)


def _repack_pair(placements: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Repack two partitions together (non-full bins or all bins) if that reduces the bin count."""
    is_full = placements.groupby("bin_id")["length"].transform("sum") == capacity
    partial_repack = pd.concat(
        [placements[is_full], _pack_partition(placements[~is_full], capacity)]
    )
    best = min(
        placements,
        partial_repack,
        _pack_partition(placements, capacity),
        key=lambda pdf: pdf["bin_id"].nunique(),
    )
    if best is placements:
        return placements
    # Alternate similar bins between the partitions to preserve their size and length distribution.
    best = best.sort_values(["offset", "length", "item_id"])
    partition_idx = pd.factorize(best["bin_id"])[0] % 2
    best = best.assign(partition=np.unique(placements["partition"])[partition_idx])
    return pd.concat(
        _add_bin_bounds(pdf, capacity) for _, pdf in best.groupby("partition")
    )
