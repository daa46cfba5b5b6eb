"""Detection and grouping of exact and near-duplicate documents."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    sha2,
    unhex,
)

from snapfold.llm.arrays import (
    binary_array,
    list_array,
    run_bounds,
    slice_batches,
    text_bytes,
)
from snapfold.llm.darts import dart_signatures
from snapfold.llm.links import find_connected_components
from snapfold.llm.shingles import links_by_rare_shingles, hash_shingles, similar_texts
from snapfold.llm.steps import stored, no_broadcast
from snapfold.llm.tiles import link_within_groups, compute_group_sizes
from snapfold.operators.joins import null_safe_join

_SIGNATURE_SCHEMA = (
    "id long, digest binary, shingles long, sketch binary, bands array<long>"
)
# Prune a pair only if its sketch agreement is this many standard deviations below the threshold.
_DEVIATIONS = 4.5
_SHINGLES_PER_TILE_ROW = 1000
_ELEMENT_BITS = 48
# Above this many tiles, pairwise comparison can cost more than counting shingle frequencies.
_LARGE_GROUP_TILES = 32


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    bands: int = 25,
    band_rows: int = 5,
    tile_rows: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``group_id`` (the group's minimum id) and ``kept`` (whether they match).

    Two documents are linked if the count-weighted Jaccard similarity of their shingles is at least
    ``threshold``. Groups are the connected components of these links. Words are split on
    whitespace and ASCII-lowercased.

    Exact duplicates are compared once, using the minimum id. Documents that share an LSH band of
    their DartMinHash signatures, and match in enough other positions, form candidate groups whose
    full texts are compared exactly. There are therefore no false positives, and with the default
    bands the false negative rate at the threshold is below 1 in 10,000. Buckets are never
    truncated: an oversized bucket is added to a candidate group unfiltered, and an oversized
    candidate group is split where rare shingles prove that no link crosses the split.

    A text shorter than a shingle counts as one shingle, so null, empty and blank texts form one
    group. Rows that share an id count as one document, and rows with a null id are excluded.
    """
    texts = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long").alias("id"), coalesce("text", lit("")).alias("text")
    )
    signature_fn = partial(
        _compute_signatures,
        shingle_words=shingle_words,
        bands=bands,
        band_rows=band_rows,
    )
    hashed_texts = texts.withColumn("digest", unhex(sha2("text", 256)))
    signatures = stored(
        hashed_texts.mapInArrow(signature_fn, _SIGNATURE_SCHEMA), "signatures"
    )
    canonical_ids = signatures.groupBy("digest").agg(F.min("id").alias("node"))
    id_mapping = null_safe_join(
        signatures.select("id", "digest"), canonical_ids, ["digest"]
    ).drop("digest")
    id_mapping = stored(id_mapping, "copies")
    canonical = signatures.join(
        id_mapping.filter(col("id") == col("node")), "id", "semi"
    )

    row_load = lit(1 / tile_rows)
    buckets = compute_group_sizes(
        canonical.withColumns({"group": explode("bands"), "load": row_load})
    )
    candidates = _find_candidate_groups(
        buckets, signatures, bands * band_rows, threshold
    )
    load = least(
        greatest(row_load, row_load * col("shingles") / _SHINGLES_PER_TILE_ROW),
        lit(1.0),
    )
    candidates = candidates.join(
        signatures.groupBy("id").agg(F.max(load).alias("load")), "id"
    )
    candidates = stored(
        texts.join(no_broadcast(candidates), "id").distinct(), "neighbours"
    )
    links = _exact_links(candidates, shingle_words, threshold)

    with_components = null_safe_join(
        id_mapping, find_connected_components(links), ["node"], "left"
    )
    groups = with_components.groupBy(col("id").alias("doc_id")).agg(
        F.max(coalesce("component", "node")).alias("group_id")
    )
    return groups.withColumn("kept", col("doc_id") == col("group_id"))


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the minimum-id document of each ``near_duplicate_groups`` group, with all its columns.

    Repeated rows are deduplicated. Rows with a null id are passed through without comparison.
    """
    duplicate_ids = (
        near_duplicate_groups(docs, **options).filter(~col("kept")).select("doc_id")
    )
    has_id = col("doc_id").isNotNull()
    retained = docs.filter(has_id).join(
        no_broadcast(stored(duplicate_ids, "dropped")), "doc_id", "anti"
    )
    return docs.filter(~has_id).unionByName(retained.dropDuplicates(["doc_id", "text"]))


def _find_candidate_groups(
    buckets: DataFrame, signatures: DataFrame, num_hashes: int, threshold: float
) -> DataFrame:
    """Return ``id`` and ``group`` for documents whose signatures indicate a possible match."""
    min_matches = num_hashes * threshold - _DEVIATIONS * math.sqrt(
        num_hashes * threshold * (1 - threshold)
    )
    is_oversized = col("tiles") > _LARGE_GROUP_TILES
    sketches = signatures.select("id", col("sketch").alias("payload"))
    sketch_links = link_within_groups(
        buckets.filter(~is_oversized),
        sketches,
        partial(_match_sketches, needed=min_matches),
    )
    unfiltered_links = buckets.filter(is_oversized).select("id", "first")
    return find_connected_components(sketch_links.union(unfiltered_links)).toDF(
        "id", "group"
    )


def _exact_links(candidates: DataFrame, width: int, threshold: float) -> DataFrame:
    """Return id pairs with the same connectivity as an all-pairs comparison within each group."""
    sized = compute_group_sizes(candidates)
    is_oversized = col("tiles") > _LARGE_GROUP_TILES
    if not sized.filter(is_oversized).isEmpty():
        oversized = candidates.drop("group").join(
            sized.filter(is_oversized), "id", "semi"
        )
        subgroups = find_connected_components(
            links_by_rare_shingles(oversized, width, threshold)
        ).toDF("id", "group")
        sized = sized.filter(~is_oversized).union(
            compute_group_sizes(oversized.join(subgroups, "id"))
        )
    texts = candidates.select("id", col("text").alias("payload"))
    return link_within_groups(
        sized, texts, partial(similar_texts, width=width, threshold=threshold)
    )


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], shingle_words: int, bands: int, band_rows: int
) -> Iterator[pa.RecordBatch]:
    num_hashes = bands * band_rows
    for batch in slice_batches(batches, max_bytes=1 << 18):
        num_docs = len(batch)
        doc_idx, hashes = hash_shingles(batch["text"], shingle_words)
        entries = np.sort(
            doc_idx.astype(np.uint64) << _ELEMENT_BITS | hashes >> 64 - _ELEMENT_BITS
        )
        offsets = run_bounds(entries)
        set_ids, elements = np.divmod(
            entries[offsets[:-1]], np.uint64(1 << _ELEMENT_BITS)
        )
        signatures = dart_signatures(
            set_ids.view(np.int64), elements, np.diff(offsets), num_docs, num_hashes
        )
        band_keys = signatures.reshape(-1, band_rows).sum(axis=1).view(np.int64)
        sketches = binary_array(
            signatures.astype(np.uint8).ravel(), np.arange(num_docs + 1) * num_hashes
        )
        yield pa.record_batch(
            {
                "id": batch["id"],
                "digest": batch["digest"],
                "shingles": np.bincount(doc_idx, minlength=num_docs),
                "sketch": sketches.cast(pa.binary()),
                "bands": list_array(band_keys, np.full(num_docs, bands)),
            }
        )


def _match_sketches(sketches: pa.Array, needed: float) -> np.ndarray:
    """Return a boolean matrix of the sketch pairs that match in at least ``needed`` positions.

    A sketch consists of the low byte of each signature value.
    """
    coordinates = text_bytes(sketches)[0].reshape(len(sketches), -1).T.copy()
    is_equal = coordinates[:, :, None] == coordinates[:, None, :]
    return (
        is_equal.view(np.uint8).sum(0, np.min_scalar_type(len(coordinates))) >= needed
    )
