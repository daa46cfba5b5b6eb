"""Compare the members of arbitrarily large groups, split into tiles that each fit in one task."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from snapfold.llm.arrays import component_labels
from snapfold.llm.steps import stored
from snapfold.operators.joins import null_safe_join
from snapfold.session import get_shuffle_partitions

# Takes the payloads of a tile and returns their adjacency matrix.
Comparison = Callable[[pa.Array], np.ndarray]

# 1/N of each tile goes to representatives: members replicated to every tile of their group.
_REPRESENTATIVE_PARTS = 16


def tile_pair(num_partners: Column) -> Column:
    """Pair ``tile`` with each of the first ``num_partners`` tiles, as rows of ``low`` and ``high``."""

    def make_pair(other_tile: Column) -> Column:
        low = least("tile", other_tile)
        high = greatest("tile", other_tile)
        return struct(low.alias("low"), high.alias("high"))

    return inline(transform(sequence(lit(0), num_partners - 1), make_pair))


def compute_group_sizes(members: DataFrame) -> DataFrame:
    """Return members of groups of two or more, with the group's ``first`` id and ``tiles`` count.

    ``members`` has ``group``, ``id`` and ``load``, the fraction of a tile that the member occupies.
    """
    sizes = members.groupBy("group").agg(
        ceil(F.sum("load")).alias("tiles"),
        F.min("id").alias("first"),
        F.max("id").alias("last"),
    )
    sizes = sizes.filter(col("first") < col("last")).drop("last")
    return stored(
        null_safe_join(members.select("group", "id", "load"), sizes, ["group"]),
        "members",
    )


def link_within_groups(
    members: DataFrame, payloads: DataFrame, compare: Comparison
) -> DataFrame:
    """Return id pairs with the same connected components as an all-pairs comparison per group.

    ``members`` comes from ``compute_group_sizes``, and ``payloads`` has ``id`` and ``payload``. A
    tile yields at most one pair per member.

    A large group is split into tiles that share a few representatives, which connect a large
    cluster of similar members in linear time. Only the unmatched members outside that cluster are
    then compared against all other tiles.
    """
    sample_bucket = pmod(xxhash64("id", "group"), col("tiles") * _REPRESENTATIVE_PARTS)
    is_representative = (sample_bucket == 0) | (col("id") == col("first"))
    tile_ids = when(is_representative, sequence(lit(0), col("tiles") - 1))
    tile_ids = tile_ids.otherwise(array(pmod(xxhash64("id"), "tiles")))
    assignments = members.select(
        "group",
        "id",
        (~is_representative).alias("rank"),
        explode(tile_ids).alias("tile"),
    )
    labels = stored(
        _label_components(_collect_tiles(assignments, payloads), compare), "tile-labels"
    )

    multi_tile_members = members.filter(col("tiles") > 1)
    if not multi_tile_members.isEmpty():
        labels = labels.union(
            _label_components(
                _pair_unmatched_tiles(multi_tile_members, labels, payloads), compare
            )
        )
    return labels.filter(col("id") != col("label")).select("id", "label")


def _collect_tiles(
    assignments: DataFrame, payloads: DataFrame, *extra_keys: str
) -> DataFrame:
    """Return one row per tile, with its ``members`` sorted by rank and id."""
    members = sort_array(collect_list(struct("rank", "id", "payload")))
    with_payloads = null_safe_join(assignments, payloads, ["id"])
    return with_payloads.groupBy("group", "tile", *extra_keys).agg(
        members.alias("members")
    )


def _label_components(tiles: DataFrame, compare: Comparison) -> DataFrame:
    """Label each linked member with the first id of its connected component within the tile."""

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, ids, payloads = batch["members"].flatten().flatten()
            sizes = batch["members"].value_lengths().to_numpy()
            roots, start = np.empty(len(ids), np.int64), 0
            for size in sizes.tolist():
                edges = np.nonzero(compare(payloads.slice(start, size)))
                roots[start : start + size] = start + component_labels(size, *edges)
                start += size
            columns = {
                "group": np.repeat(batch["group"], sizes),
                "id": ids,
                "label": ids.take(roots),
            }
            yield pa.record_batch(columns).filter(np.bincount(roots)[roots] > 1)

    return tiles.select("group", "members").mapInArrow(
        label_batches, "group long, id long, label long"
    )


def _pair_unmatched_tiles(
    multi_tile_members: DataFrame, labels: DataFrame, payloads: DataFrame
) -> DataFrame:
    """Pair each tile of members outside the largest component with every tile of its group."""
    label_counts = labels.groupBy("group", "label").count()
    top_labels = label_counts.groupBy("group").agg(
        F.max(struct("count", "label"))["label"].alias("label")
    )
    largest_components = null_safe_join(
        labels, top_labels, ["group", "label"]
    ).distinct()
    flagged = multi_tile_members.join(largest_components, ["group", "id"], "left")
    flagged = flagged.select("group", "id", "load", isnull("label").alias("is_stray"))
    flagged = stored(flagged, "strays")

    def count_tiles(condition: Column) -> Column:
        return ceil(F.sum(when(condition, col("load")).otherwise(0)))

    is_unmatched = col("is_stray")
    unmatched_tiles = col("strays")
    matched_tiles = col("others")
    tile_counts = flagged.groupBy("group").agg(
        count_tiles(is_unmatched).alias("strays"),
        count_tiles(~is_unmatched).alias("others"),
    )
    id_hash = xxhash64("id")
    tile = when(is_unmatched, pmod(id_hash, unmatched_tiles)).otherwise(
        unmatched_tiles + pmod(id_hash, matched_tiles)
    )
    num_partners = when(is_unmatched, unmatched_tiles + matched_tiles).otherwise(
        unmatched_tiles
    )
    assignments = null_safe_join(
        flagged, tile_counts.filter(unmatched_tiles > 0), ["group"]
    ).select(
        "group",
        "id",
        is_unmatched.alias("rank"),
        tile.alias("tile"),
        num_partners.alias("partners"),
    )
    pair_sides = _collect_tiles(assignments, payloads, "partners").select(
        "*", tile_pair(col("partners"))
    )
    # Tile pairs are small but expensive to compare, so AQE must not coalesce their partitions.
    pair_sides = pair_sides.repartition(
        get_shuffle_partitions(multi_tile_members.sparkSession), "group", "low", "high"
    )
    members = sort_array(flatten(collect_list("members")))
    return pair_sides.groupBy("group", "low", "high").agg(members.alias("members"))
