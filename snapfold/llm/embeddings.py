"""Exact grouping of embeddings by cosine similarity, using int8 quantisation to prune pairs.

Write a unit vector as ``u = scale * codes + residual``, with ``error = |residual|``. By the
Cauchy-Schwarz inequality, the cosine similarity of two vectors differs from
``scale_a * scale_b * (codes_a . codes_b)`` by at most ``error_a + error_b + error_a * error_b``.
Pairs whose upper bound is below the threshold can therefore be pruned safely.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    exists,
    flatten,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from snapfold.llm.arrays import (
    binary_array,
    counts_to_offsets,
    component_labels,
    text_bytes,
)
from snapfold.llm.steps import stored
from snapfold.llm.tiles import tile_pair
from snapfold.operators.components import connected_components
from snapfold.operators.joins import null_safe_join
from snapfold.session import get_shuffle_partitions

_TILE_PAIR_KEY = ("block", "low", "high")
_QUANTISED_COLUMNS = ("id", "tile", "codes", "scale", "error")
_MAX_CODE = 127
# An estimate is at most 4 and is rounded to float32 twice, so its rounding error is below 5e-7.
_ROUNDING_TOLERANCE = 1e-5
_VALUES_PER_CHUNK = 1 << 16
# Limit a tile to about 8 MB at full precision, including per-vector metadata (id, scale, etc.).
_VALUES_PER_TILE = 1 << 20
_VALUES_BESIDE_VECTOR = 8
_TILE_PAIRS_PER_TASK = 4


def embedding_groups(
    embeddings: DataFrame, threshold: float = 0.93, tile_rows: int = 1024
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``embeddings``.

    Vectors with the same ``label`` and dimension are linked if their cosine similarity is at least
    ``threshold``. ``component_id`` is the minimum id in the connected component, and identifies
    the vector that is kept.

    Identical vectors are deduplicated before comparison. Each label is split into tiles, which are
    compared pairwise using int8 codes. Full-precision vectors are then fetched only to verify the
    candidate pairs. Each tile pair emits a link count and a component label per vector, never the
    pairs themselves. Because every tile is replicated to all the others, tiles start at
    ``tile_rows`` rows and grow with the size of their label, up to a fixed byte limit.

    Rows with a null id or label, and vectors that are null, all zero or contain a null or
    non-finite value, have no links. Ids should be unique; a duplicate row counts as a copy of
    itself.
    """
    vector = col("embedding")
    is_finite = forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    is_valid = (
        col("label").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    is_valid = coalesce(col("vec_id").isNotNull() & is_valid, lit(False))
    rows = embeddings.select(col("vec_id").cast("long"), "label", "embedding")
    valid_rows = rows.filter(is_valid)
    unique_vectors = valid_rows.groupBy("label", "embedding").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")
    )
    unique_vectors = stored(unique_vectors, "vectors")

    tile_links = stored(
        _links_by_tile(unique_vectors, threshold, tile_rows), "vector-links"
    )
    link_counts = tile_links.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(tile_links.select("id", "first")).toDF(
        "id", "component"
    )
    enriched = unique_vectors.join(link_counts, "id", "left").join(
        components, "id", "left"
    )
    grouped = null_safe_join(valid_rows, enriched, ["label", "embedding"]).select(
        "vec_id",
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        coalesce("component", "id").alias("component_id"),
    )
    singletons = rows.filter(~is_valid).select("vec_id", lit(0), "vec_id")
    return grouped.union(singletons).withColumn(
        "kept", col("vec_id").eqNullSafe(col("component_id"))
    )


def _tile_count(
    vectors: Column, dimensions: Column, tile_rows: int, num_tasks: int
) -> Column:
    """Return the smallest tile count that keeps all tasks busy and fits each tile in memory."""
    tiles_for_parallelism = math.ceil(math.sqrt(2 * _TILE_PAIRS_PER_TASK * num_tasks))
    tiles_for_memory = ceil(
        vectors * (dimensions + _VALUES_BESIDE_VECTOR) / _VALUES_PER_TILE
    )
    return least(
        ceil(vectors / tile_rows),
        greatest(tiles_for_memory, lit(tiles_for_parallelism)),
    )


def _links_by_tile(
    unique_vectors: DataFrame, threshold: float, tile_rows: int
) -> DataFrame:
    """Return each vector's ``links`` count and minimum connected id (``first``) per tile pair."""
    num_tasks = get_shuffle_partitions(unique_vectors.sparkSession)
    options = {"threshold": threshold, "rows": tile_rows}
    with_dims = unique_vectors.withColumn("dimensions", size("embedding"))
    blocks = with_dims.groupBy("label", "dimensions").agg(
        _tile_count(F.count("*"), col("dimensions"), tile_rows, num_tasks).alias(
            "tiles"
        )
    )
    blocks = stored(blocks.withColumn("block", monotonically_increasing_id()), "labels")
    tiled = null_safe_join(with_dims, blocks, ["label", "dimensions"]).drop(
        "label", "dimensions"
    )
    quantised = arrow_udf(quantise, "codes binary, scale double, error double")(
        "embedding"
    )
    tiled = tiled.select(
        "*", pmod(xxhash64("id"), "tiles").alias("tile"), quantised.alias("q")
    )
    tiled = stored(tiled.select("*", "q.*").drop("q"), "codes")

    # Tile pairs are small but compute-heavy, so AQE must not coalesce their partitions.
    tiles = tiled.groupBy("block", "tile", "tiles").agg(
        collect_list(struct(*_QUANTISED_COLUMNS)).alias("members")
    )
    replicated = tiles.select("block", "members", tile_pair(col("tiles"))).repartition(
        num_tasks, *_TILE_PAIR_KEY
    )
    tile_pairs = replicated.groupBy(*_TILE_PAIR_KEY).agg(
        flatten(collect_list("members")).alias("members")
    )
    candidates = tile_pairs.mapInArrow(
        partial(_screen_candidates, **options),
        "block long, low long, high long, id long",
    )
    full_members = sort_array(
        collect_list(struct(*_QUANTISED_COLUMNS, "copies", "embedding"))
    )
    candidate_groups = (
        null_safe_join(candidates, tiled, ["block", "id"])
        .repartition(num_tasks, *_TILE_PAIR_KEY)
        .groupBy(*_TILE_PAIR_KEY)
    )
    return candidate_groups.agg(full_members.alias("members")).mapInArrow(
        partial(_verify_candidates, **options), "id long, links long, first long"
    )


def _rescale_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened, rescaled values as doubles, and the length of each vector.

    Each vector is scaled by a power of two so that its largest magnitude is near 1, which leaves
    cosine similarities unchanged.
    """
    values = vectors.flatten().to_numpy().astype(float)
    lengths = vectors.value_lengths().to_numpy()
    _, exponents = np.frexp(
        np.maximum.reduceat(np.abs(values), counts_to_offsets(lengths)[:-1])
    )
    return np.ldexp(values, -np.repeat(exponents, lengths)), lengths


def quantise(vectors: pa.Array) -> pa.Array:
    """Normalise each non-zero vector and return its int8 ``codes``, ``scale`` and ``error``."""
    values, lengths = _rescale_vectors(vectors)
    offsets = counts_to_offsets(lengths)
    normalised = values / np.repeat(
        np.sqrt(np.add.reduceat(values**2, offsets[:-1])), lengths
    )
    scales = np.maximum.reduceat(np.abs(normalised), offsets[:-1]) / _MAX_CODE
    step_sizes = np.repeat(scales, lengths)
    codes = np.rint(normalised / step_sizes)
    errors = np.sqrt(
        np.add.reduceat((normalised - codes * step_sizes) ** 2, offsets[:-1])
    )
    packed = binary_array(codes.astype(np.int8), offsets).cast(pa.binary())
    return pa.StructArray.from_arrays(
        [packed, scales, errors], ["codes", "scale", "error"]
    )


def _iter_tile_pairs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, pa.StructArray]]:
    for batch in batches:
        for pair_key, members in zip(
            batch.select(_TILE_PAIR_KEY).to_pylist(), batch["members"]
        ):
            yield pair_key, members.values


def _candidate_pairs(
    pair_key: dict, members: pa.StructArray, threshold: float, rows: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield member index pairs, one from each tile, whose similarity may reach the threshold.

    Members are compared in chunks of at most ``rows`` by ``rows``, regardless of tile size.
    """
    tiles, scales, errors = (
        members.field(name).to_numpy() for name in ("tile", "scale", "error")
    )
    codes = (
        text_bytes(members.field("codes"))[0].view(np.int8).reshape(len(members), -1)
    )
    # NumPy multiplies floats faster than integers, and float32 is exact while sums stay below 2^24.
    codes = codes.astype(
        np.float32 if codes.shape[1] * _MAX_CODE**2 < 1 << 24 else float
    )
    slack = 1 + errors
    cutoff = 1 + threshold - _ROUNDING_TOLERANCE
    is_same_tile = pair_key["low"] == pair_key["high"]

    def split_tile(tile: int) -> list[np.ndarray]:
        indices = np.flatnonzero(tiles == tile)
        return [indices[start : start + rows] for start in range(0, len(indices), rows)]

    for low, high in product(split_tile(pair_key["low"]), split_tile(pair_key["high"])):
        if is_same_tile and low[0] > high[0]:
            continue
        products = codes[low] @ codes[high].T
        products *= scales[high].astype(codes.dtype)
        # Most rows can be pruned using just their maximum dot product and the maximum error.
        may_match = (
            products.max(axis=1) * scales[low] + slack[low] * slack[high].max()
            >= cutoff
        )
        low = low[may_match]
        upper_bounds = products[may_match] * scales[low, None] + np.outer(
            slack[low], slack[high]
        )
        is_candidate = upper_bounds >= cutoff
        if is_same_tile:
            is_candidate &= low[:, None] < high
        left, right = np.nonzero(is_candidate)
        if len(left):
            yield low[left], high[right]


def _screen_candidates(
    batches: Iterator[pa.RecordBatch], threshold: float, rows: int
) -> Iterator[pa.RecordBatch]:
    for pair_key, members in _iter_tile_pairs(batches):
        is_candidate = np.zeros(len(members), bool)
        for left, right in _candidate_pairs(pair_key, members, threshold, rows):
            is_candidate[left] = is_candidate[right] = True
        ids = members.field("id").filter(is_candidate).unique()
        yield pa.record_batch(
            {name: np.full(len(ids), pair_key[name]) for name in _TILE_PAIR_KEY}
            | {"id": ids}
        )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], threshold: float, rows: int
) -> Iterator[pa.RecordBatch]:
    for pair_key, members in _iter_tile_pairs(batches):
        count = len(members)
        ids = members.field("id")
        copies = members.field("copies").to_numpy()
        vectors = _rescale_vectors(members.field("embedding"))[0].reshape(count, -1)
        norms = np.linalg.norm(vectors, axis=1)
        link_counts = np.zeros(count)
        roots = np.arange(count)
        for left, right in _candidate_pairs(pair_key, members, threshold, rows):
            is_linked = (
                _dot_products(vectors, left, right) / (norms[left] * norms[right])
                >= threshold
            )
            left, right = left[is_linked], right[is_linked]
            link_counts += np.bincount(left, copies[right], count)
            link_counts += np.bincount(right, copies[left], count)
            roots = component_labels(count, roots[left], roots[right])[roots]
        columns = {
            "id": ids,
            "links": link_counts.astype(np.int64),
            "first": ids.take(roots),
        }
        yield pa.record_batch(columns).filter(link_counts > 0)


def _dot_products(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    products = np.empty(len(left))
    chunk_size = max(1, _VALUES_PER_CHUNK // vectors.shape[1])
    for chunk in (
        slice(start, start + chunk_size) for start in range(0, len(left), chunk_size)
    ):
        products[chunk] = np.einsum(
            "ij,ij->i", vectors[left[chunk]], vectors[right[chunk]]
        )
    return products
