"""Represent texts as weighted sets of word shingles and compute exact weighted Jaccard similarity."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, xxhash64

from snapfold.llm.arrays import run_bounds, slice_batches, expand_counts
from snapfold.llm.hashing import mix_hash
from snapfold.llm.steps import stored
from snapfold.llm.words import Words
from snapfold.operators.joins import null_safe_join

_COLUMNS_PER_CHUNK = 4096
_ROUNDING_TOLERANCE = 1e-9


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every shingle occurrence.

    A text with fewer than ``width`` words is treated as a single shingle.
    """
    words = Words(texts, lower=True)
    text_indices, _, hashes = words.windows(width)
    short_indices = np.flatnonzero(words.counts < width)
    return np.append(text_indices, short_indices), np.append(
        hashes, words.hashes(short_indices, 0, width)
    )


def _hash_shingle_occurrences(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each shingle with its occurrence number, reducing weighted overlap to set overlap."""
    text_indices, hashes = hash_shingles(texts, width)
    order = np.argsort(hashes, kind="stable")
    text_indices = text_indices[order]
    hashes = hashes[order]
    _, occurrence_numbers = expand_counts(np.diff(run_bounds(hashes, text_indices)))
    return text_indices, mix_hash(hashes, occurrence_numbers)


def similar_texts(texts: pa.Array, width: int, threshold: float) -> np.ndarray:
    """Return a square boolean matrix of the text pairs with similarity of at least ``threshold``."""
    text_indices, hashes = _hash_shingle_occurrences(texts, width)
    sizes = np.bincount(text_indices)
    _, columns, doc_frequencies = np.unique(
        hashes, return_inverse=True, return_counts=True
    )
    is_shared = doc_frequencies[columns] > 1
    text_indices = text_indices[is_shared]
    columns = (np.cumsum(doc_frequencies > 1) - 1)[columns[is_shared]]
    num_shared = np.count_nonzero(doc_frequencies > 1)
    overlaps = np.zeros((len(texts), len(texts)))
    for start in range(0, num_shared, _COLUMNS_PER_CHUNK):
        incidence = np.zeros(
            (len(texts), min(_COLUMNS_PER_CHUNK, num_shared - start)), np.float32
        )
        in_chunk = (columns >= start) & (columns < start + _COLUMNS_PER_CHUNK)
        incidence[text_indices[in_chunk], columns[in_chunk] - start] = 1
        overlaps += incidence @ incidence.T
    return overlaps / (sizes[:, None] + sizes - overlaps) >= threshold


def links_by_rare_shingles(texts: DataFrame, width: int, threshold: float) -> DataFrame:
    """Return id pairs connecting all distinct rows that meet the threshold, with few false positives.

    Uses prefix filtering with shingles ordered rarest first. From the first shingle that two
    similar texts share, at least a fraction ``threshold`` of the longer text remains, and
    ``2 * threshold / (1 + threshold)`` of the shorter. Texts that share only boilerplate are not
    linked, because those shingles fall outside the prefix.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            text_indices, hashes = _hash_shingle_occurrences(batch["text"], width)
            rows = batch.select(["id", "version"]).append_column(
                "size", np.bincount(text_indices)
            )
            yield rows.take(text_indices).append_column("unit", hashes.view(np.int64))

    versions = texts.select("id", xxhash64("text").alias("version"), "text")
    shingles = stored(
        versions.mapInArrow(
            explode_shingles, "id long, version long, size long, unit long"
        ),
        "units",
    )
    shared_shingles = shingles.groupBy("unit").count().filter(col("count") > 1)
    frequency_window = Window.partitionBy("id", "version").orderBy(
        desc("count"), "unit"
    )
    remaining_fraction = (
        row_number().over(frequency_window) / col("size") + _ROUNDING_TOLERANCE
    )
    prefixes = null_safe_join(shingles, shared_shingles, ["unit"]).select(
        "id", "unit", remaining_fraction.alias("left")
    )
    prefixes = stored(prefixes.filter(col("left") >= threshold), "rare-shingles")
    representatives = prefixes.filter(col("left") >= 2 * threshold / (1 + threshold))
    representatives = representatives.groupBy("unit").agg(F.min("id").alias("leader"))
    return (
        null_safe_join(prefixes, representatives, ["unit"])
        .select("id", "leader")
        .distinct()
    )
