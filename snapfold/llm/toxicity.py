"""A toxicity classifier over character n-grams, scaled by their naive Bayes log-count ratios.

Follows Wang and Manning, "Baselines and Bigrams" (2012), with a logistic loss. Using characters
rather than words lets the model generalize over inflections, compounds and misspellings.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    greatest,
    lit,
    log,
    log1p,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from snapfold.llm.arrays import (
    binary_array,
    counts_to_offsets,
    list_array,
    run_bounds,
    slice_batches,
)
from snapfold.llm.steps import stored
from snapfold.llm.words import NON_ALPHANUMERIC
from snapfold.operators.joins import build_key_prefilter

NGRAM_LENGTHS = (4, 6, 8)

_FEATURE_BITS = 22
# Slices of this size hold fewer than 1024 texts, so a text index and a feature hash fit in 32 bits.
_SLICE_BYTES = 1 << 17
_CELLS_PER_BLOCK = 1 << 13
_HASH_MULTIPLIER = 0x9E3779B1
_TO_SPACES = bytes.maketrans(NON_ALPHANUMERIC.encode(), b" " * len(NON_ALPHANUMERIC))
# Counts are normalized per _UNIT_LENGTH characters, adding _EXTRA_LENGTH to each length for smoothing.
_UNIT_LENGTH, _EXTRA_LENGTH = 2000, 200
# Critical value of the G-test for independence of feature and label, at p = 0.001.
_MIN_CHI_SQUARED = 10.83


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model: n-gram hashes in ascending order, their weights, and a bias in log odds."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that ``text`` as a whole is toxic. Null is treated as empty."""

        def scores(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            feature_lookup = self._slots()
            for column in columns:
                logits = [np.empty(0)]
                for batch in slice_batches(
                    [pa.record_batch({"text": column})], max_bytes=_SLICE_BYTES
                ):
                    text_indices, _, values = self._weigh(batch["text"], feature_lookup)
                    logits.append(
                        np.bincount(text_indices, values, len(batch)) + self.bias
                    )
                yield pa.array(np.exp(-np.logaddexp(0, -np.concatenate(logits))))

        return arrow_udf(scores, "double")(text)

    def vectors(self, examples: DataFrame) -> DataFrame:
        """Return each example's ``label`` and its weighted ``features`` as a sparse vector."""
        vector_type = to_arrow_type(VectorUDT.sqlType())

        def build_vectors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            feature_lookup = self._slots()
            for batch in slice_batches(batches, max_bytes=_SLICE_BYTES):
                text_indices, feature_indices, values = self._weigh(
                    batch["text"], feature_lookup
                )
                counts = np.bincount(text_indices, minlength=len(batch))
                type_and_size = np.zeros_like(counts, "i1"), np.full_like(
                    counts, len(self.features), "i4"
                )
                fields = [
                    *type_and_size,
                    list_array(feature_indices, counts),
                    list_array(values, counts),
                ]
                vectors = pa.StructArray.from_arrays(fields, vector_type.names).cast(
                    vector_type
                )
                yield pa.record_batch({"label": batch["label"], "features": vectors})

        schema = StructType().add("label", "integer").add("features", VectorUDT())
        return examples.mapInArrow(build_vectors, schema)

    def _slots(self) -> np.ndarray:
        feature_lookup = np.full(1 << _FEATURE_BITS, -1, np.int32)
        feature_lookup[self.features] = np.arange(len(self.features))
        return feature_lookup

    def _weigh(
        self, texts: pa.Array, feature_lookup: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the text index, feature index and ``weight * sqrt(rate)`` of each known feature."""
        entries, lengths = _hash_ngrams(texts)
        text_indices, features, counts = _tally(
            entries[feature_lookup[entries % (1 << _FEATURE_BITS)] >= 0]
        )
        rates = counts * _UNIT_LENGTH / (lengths[text_indices] + _EXTRA_LENGTH)
        return (
            text_indices,
            feature_lookup[features],
            self.weights[feature_lookup[features]] * np.sqrt(rates),
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_features: int = 1 << 16,
    penalty: float = 10.0,
    max_iterations: int = 40,
) -> ToxicityModel:
    """Train on all ``docs`` that ``labels`` marks, by ``doc_id``, as ``toxic`` (1) or not (0).

    Spark counts the toxic and clean examples that contain each n-gram. The ``max_features`` most
    discriminative n-grams are scaled by their log-count ratios and fitted with an L2 ``penalty``.
    Only these features are collected to the driver.

    Other labels and null ids are ignored, and a document with both labels counts as toxic. If no
    feature is significant, e.g. with fewer than two classes, all texts get the same score based on
    the fraction of toxic examples. It is below 0.5 unless they outnumber the clean examples.
    """
    valid_labels = labels.where(col("toxic").cast("int").isin(0, 1)).groupBy("doc_id")
    valid_labels = valid_labels.agg(F.max(col("toxic").cast("int")).alias("label"))
    valid_labels = valid_labels.withColumn("doc_id", col("doc_id").cast("long"))
    texts = build_key_prefilter(valid_labels.select("doc_id"))(
        docs.select(col("doc_id").cast("long"), "text")
    )
    examples = stored(
        texts.join(valid_labels, "doc_id").select("text", "label"), "examples"
    )
    num_examples, num_toxic = examples.agg(
        count("*"), count_if(col("label") == 1)
    ).first()

    partial_counts = examples.mapInArrow(
        _count_document_frequencies, "block int, cells binary, counts binary"
    )
    doc_frequencies = partial_counts.repartition("block").mapInArrow(
        _merge_counts, "feature long, clean long, toxic long"
    )
    ratio_model = _log_count_ratios(
        stored(doc_frequencies, "ngram-counts"), max_features
    )
    if not len(ratio_model.features):
        return ToxicityModel(
            ratio_model.features,
            ratio_model.weights,
            math.log((num_toxic + 1) / (num_examples - num_toxic + 1.5)),
        )
    regression = LogisticRegression(
        regParam=penalty / num_examples, standardization=False, maxIter=max_iterations
    )
    fitted = regression.fit(stored(ratio_model.vectors(examples), "vectors"))
    weights = ratio_model.weights * fitted.coefficients.toArray()
    return ToxicityModel(ratio_model.features, weights, fitted.intercept)


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return every n-gram hash, with its text index in the high bits, and the length of each text.

    Texts are lowercased and padded with spaces, and ASCII punctuation is treated as a space.
    """
    raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    normalized = [
        f" {raw.translate(_TO_SPACES).decode(errors='replace').lower()} "
        for raw in raw_texts
    ]
    lengths = np.array(list(map(len, normalized)))
    max_ngram_length = max(NGRAM_LENGTHS)
    codepoints = np.frombuffer(
        ("".join(normalized) + " " * max_ngram_length).encode("utf-32-le"), np.uint32
    )
    text_index_bits = np.repeat(
        np.arange(len(normalized), dtype=np.uint32) << _FEATURE_BITS, lengths
    )
    ends = counts_to_offsets(lengths)[1:]
    hashes = np.zeros(len(text_index_bits), np.uint32)
    in_bounds = np.ones(len(text_index_bits), bool)
    entries = []
    for length in range(1, max_ngram_length + 1):
        hashes ^= hashes >> 15
        hashes += codepoints[length - 1 : length - 1 + len(text_index_bits)]
        hashes *= _HASH_MULTIPLIER
        if length in NGRAM_LENGTHS:
            entries.append((text_index_bits | hashes >> 32 - _FEATURE_BITS)[in_bounds])
        in_bounds[ends[lengths >= length] - length] = False
    return np.concatenate(entries), lengths


def _tally(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, feature and count of each distinct entry, sorted by text and feature."""
    entries = np.sort(entries)
    runs = run_bounds(entries)
    distinct = entries[runs[:-1]].astype(np.int64)
    return distinct >> _FEATURE_BITS, distinct & (1 << _FEATURE_BITS) - 1, np.diff(runs)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count a partition's examples per (feature, label) cell and pack the counts into blocks."""
    counts = np.zeros(2 << _FEATURE_BITS, np.int32)
    for batch in slice_batches(batches, max_bytes=_SLICE_BYTES):
        text_indices, features, _ = _tally(_hash_ngrams(batch["text"])[0])
        np.add.at(
            counts, 2 * features + batch["label"].to_numpy()[text_indices], np.int32(1)
        )
    cells = np.flatnonzero(counts).astype(np.int32)
    bounds = run_bounds(cells // _CELLS_PER_BLOCK)
    cell_offsets = (cells % _CELLS_PER_BLOCK).astype(np.uint16)
    yield pa.record_batch(
        {
            "block": cells[bounds[:-1]] // _CELLS_PER_BLOCK,
            "cells": binary_array(cell_offsets, bounds).cast(pa.binary()),
            "counts": binary_array(counts[cells], bounds).cast(pa.binary()),
        }
    )


def _merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for row in batch.to_pylist():
            counts = totals.setdefault(
                row["block"], np.zeros(_CELLS_PER_BLOCK, np.int64)
            )
            counts[np.frombuffer(row["cells"], np.uint16)] += np.frombuffer(
                row["counts"], "i4"
            )
    for block, counts in totals.items():
        clean, toxic = counts.reshape(-1, 2).T
        observed = np.flatnonzero(clean + toxic)
        features = block * len(clean) + observed
        yield pa.record_batch(
            {"feature": features, "clean": clean[observed], "toxic": toxic[observed]}
        )


def _log_count_ratios(doc_frequencies: DataFrame, max_features: int) -> ToxicityModel:
    """Select the top features by G statistic and weight them by toxic-to-clean log-count ratio."""
    totals = doc_frequencies.agg(F.sum("toxic"), F.sum("clean")).first()
    if not all(totals):
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), 0.0)
    toxic_fraction = totals[0] / sum(totals)
    toxic, clean = col("toxic"), col("clean")

    def compute_g_term(observed: Column, expected_fraction: float) -> Column:
        return observed * log(
            greatest(observed, lit(1)) / ((toxic + clean) * expected_fraction)
        )

    g_statistic = 2 * (
        compute_g_term(toxic, toxic_fraction)
        + compute_g_term(clean, 1 - toxic_fraction)
    )
    log_ratio = log1p(toxic / toxic_fraction) - log1p(clean / (1 - toxic_fraction))
    significant = doc_frequencies.where(g_statistic >= _MIN_CHI_SQUARED).orderBy(
        g_statistic.desc(), "feature"
    )
    selected = significant.limit(max_features).select(
        "feature", log_ratio.alias("ratio")
    )
    selected = selected.toArrow().sort_by("feature")
    return ToxicityModel(
        selected["feature"].to_numpy(), selected["ratio"].to_numpy(), 0.0
    )
