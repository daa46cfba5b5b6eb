"""Detect benchmark passages in a corpus using a set similarity join with prefix filtering.

A passage is a set of shingles with their offsets. A document span that contains ``needed`` of its
``n`` shingles must contain at least one of any ``n - needed + 1`` of them. Only a prefix of that
size is joined, made up of the passage's shingles with the lowest corpus frequency.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    ceil,
    coalesce,
    col,
    collect_set,
    flatten,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from snapfold.llm.arrays import list_array, slice_batches, expand_counts
from snapfold.llm.bloom import BloomFilter, build_bloom_filter
from snapfold.llm.steps import stored, no_broadcast
from snapfold.llm.words import NON_ALPHANUMERIC, Words
from snapfold.operators.joins import null_safe_join

# Include the text hash so that rows with duplicate or null ids are still evaluated separately.
_DOCUMENT_KEY = ["doc_id", "text_hash"]
_PROBES_SCHEMA = (
    "doc_id long, text_hash long, n_words long, "
    "probes array<struct<token: long, position: long, context: array<string>>>"
)
_FILTER_ERROR_RATE = 1e-4


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    min_containment: float = 1.0,
) -> DataFrame:
    """Compute each document's overlap with the benchmark.

    Returns ``doc_id``, ``text_hash``, ``n_words``, ``n_hit`` (the number of words covered by any
    match), ``spans`` (the matches) and ``item_ids`` (the matched benchmark items).

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A passage is
    ``window_words`` consecutive words of a benchmark item, or the entire item if it is shorter. It
    matches a span of equal length that has at least a ``min_containment`` fraction of its shingles
    at the same offsets. The default requires all of them, i.e. a word-for-word match.

    Neither table is broadcast, and document text is not shuffled. Size-capped Bloom filters drop
    most corpus shingles before the joins.

    Null texts have no words, and items without words produce no passages. Items with a null id
    count toward ``n_hit`` but are omitted from ``item_ids``. Duplicate items count once; duplicate
    documents each get an output row.
    """
    width = min(shingle_words, window_words)
    windows = stored(_item_windows(benchmark, window_words, width), "item-windows")
    passages = windows.drop("item_id").dropDuplicates(["passage"])
    texts = docs.select(
        col("doc_id").cast("long"), xxhash64("text").alias("text_hash"), "text"
    )
    widths = [
        row[0] for row in windows.select(_shingle_width(width)).distinct().collect()
    ]

    shingles = passages.select(
        "passage",
        "words",
        F.size("tokens").alias("shingles"),
        posexplode("tokens").alias("offset", "token"),
    ).withColumn("needed", ceil(F.round(col("shingles") * min_containment, 9)))
    partial_counts = texts.select("text").mapInArrow(
        _build_scanner(shingles, widths).count, "token long, count long"
    )
    frequencies = partial_counts.groupBy("token").agg(F.sum("count").alias("frequency"))
    prefixes = stored(_prefix_shingles(shingles, frequencies), "prefixes")

    extract_probes = partial(_build_scanner(prefixes, widths).probe, reach=window_words)
    doc_probes = stored(texts.mapInArrow(extract_probes, _PROBES_SCHEMA), "probes")
    matches = stored(
        _find_occurrences(doc_probes, prefixes, window_words, width), "occurrences"
    )
    return _build_report(doc_probes.drop("probes"), matches, windows)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the rows of ``docs`` with no ``benchmark_overlap`` match, preserving all columns."""
    contaminated = benchmark_overlap(docs, benchmark, **options).filter(
        col("n_hit") > 0
    )
    contaminated = no_broadcast(
        stored(contaminated.select(_DOCUMENT_KEY).distinct(), "contaminated")
    )
    is_same_id = docs["doc_id"].eqNullSafe(contaminated["doc_id"])
    return docs.join(
        contaminated,
        is_same_id & (xxhash64(docs["text"]) == contaminated["text_hash"]),
        "anti",
    )


def _words(batch: pa.RecordBatch) -> Words:
    return Words(batch["text"], NON_ALPHANUMERIC, lower=True)


def _shingle_width(width: int) -> Column:
    return least(F.size("words"), lit(width))


def _item_windows(benchmark: DataFrame, window_words: int, width: int) -> DataFrame:
    """Split each item into passages, each with its ``words``, their digest and shingle hashes."""

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, max_bytes=1 << 18):
            words = _words(batch)
            sizes = np.minimum(words.counts, window_words)
            item_idx, starts = expand_counts(
                np.where(sizes > 0, words.counts - sizes + 1, 0)
            )
            widths = np.minimum(sizes[item_idx], width)
            shingle_counts = sizes[item_idx] - widths + 1
            passage_idx, offsets = expand_counts(shingle_counts)
            shingle_starts = starts[passage_idx] + offsets
            tokens = words.hashes(
                item_idx[passage_idx],
                shingle_starts,
                shingle_starts + widths[passage_idx],
            )
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"].take(item_idx),
                    "words": words.lists(item_idx, starts, starts + sizes[item_idx]),
                    "tokens": list_array(tokens.view(np.int64), shingle_counts),
                }
            )

    id_type = benchmark.schema["item_id"].dataType.simpleString()
    windows = benchmark.select("item_id", "text").mapInArrow(
        extract_passages, f"item_id {id_type}, words array<string>, tokens array<long>"
    )
    return windows.withColumn("passage", unhex(sha2(array_join("words", " "), 256)))


@dataclass(frozen=True)
class _ShingleScanner:
    """Scans full texts for shingles of the given widths that pass the ``wanted`` Bloom filter."""

    wanted: BloomFilter
    widths: list[int]

    def _find(self, words: Words) -> np.ndarray:
        """Return candidates as a 3 x N array of text index, position and token, sorted by text."""
        candidates = [np.empty((3, 0), np.int64)]
        for width in self.widths:
            text_idx, positions, hashes = words.windows(width)
            hit_idx = self.wanted.passing(hashes)
            candidates.append(
                np.stack(
                    [
                        text_idx[hit_idx],
                        positions[hit_idx],
                        hashes[hit_idx].view(np.int64),
                    ]
                )
            )
        candidates = np.hstack(candidates)
        return candidates[:, np.argsort(candidates[0], kind="stable")]

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            tokens, counts = np.unique(self._find(_words(batch))[2], return_counts=True)
            yield pa.record_batch({"token": tokens, "count": counts})

    def probe(
        self, batches: Iterator[pa.RecordBatch], reach: int
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = _words(batch)
            text_idx, positions, tokens = self._find(words)
            contexts = words.lists(text_idx, positions - reach, positions + reach)
            probes = pa.StructArray.from_arrays(
                [tokens, positions, contexts], ["token", "position", "context"]
            )
            probes = list_array(probes, np.bincount(text_idx, minlength=len(batch)))
            columns = {name: batch[name] for name in _DOCUMENT_KEY}
            yield pa.record_batch(columns | {"n_words": words.counts, "probes": probes})


def _build_scanner(shingles: DataFrame, widths: list[int]) -> _ShingleScanner:
    tokens = shingles.select("token").distinct()
    return _ShingleScanner(
        build_bloom_filter(tokens, tokens.count(), _FILTER_ERROR_RATE), widths
    )


def _prefix_shingles(shingles: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Select each passage's prefix shingles, excluding those absent from the corpus."""
    frequency_window = Window.partitionBy("passage").orderBy(
        "frequency", "token", "offset"
    )
    ranked = null_safe_join(shingles, frequencies, ["token"], "left")
    ranked = ranked.withColumn("rank", row_number().over(frequency_window))
    prefixes = ranked.filter(col("rank") <= col("shingles") - col("needed") + 1)
    return prefixes.filter(col("frequency").isNotNull()).drop("rank", "frequency")


def _find_occurrences(
    doc_probes: DataFrame, prefixes: DataFrame, reach: int, width: int
) -> DataFrame:
    """Return the document key, ``passage``, ``start`` and ``end`` of every match."""
    probes = doc_probes.select(*_DOCUMENT_KEY, "n_words", inline("probes"))
    size = F.size("words")
    start = col("position") - col("offset")
    is_long_enough = col("n_words") >= size
    is_in_bounds = (start >= 0) & (start + size <= col("n_words"))
    context_offset = start - greatest(col("position") - reach, lit(0))

    def matches_at_offset(offset: Column) -> Column:
        doc_shingle = F.slice(
            "context", (context_offset + offset).cast("int"), _shingle_width(width)
        )
        return doc_shingle == F.slice("words", offset, _shingle_width(width))

    num_matched = F.size(F.filter(sequence(lit(1), "shingles"), matches_at_offset))
    is_contained = when(is_long_enough & is_in_bounds, num_matched >= col("needed"))
    matches = null_safe_join(probes, prefixes, ["token"]).filter(is_contained)
    return matches.select(
        *_DOCUMENT_KEY, "passage", start.alias("start"), (start + size).alias("end")
    )


def _build_report(
    documents: DataFrame, matches: DataFrame, windows: DataFrame
) -> DataFrame:
    spans = sort_array(collect_set(struct("start", "end")))
    spans = matches.groupBy(_DOCUMENT_KEY).agg(spans.alias("spans"))
    passage_items = windows.select("passage", "item_id").distinct()
    items = null_safe_join(
        matches.select(*_DOCUMENT_KEY, "passage").distinct(), passage_items, ["passage"]
    )
    items = items.groupBy(_DOCUMENT_KEY).agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    report = null_safe_join(
        null_safe_join(documents, spans, _DOCUMENT_KEY, "left"),
        items,
        _DOCUMENT_KEY,
        "left",
    )
    report = report.withColumns(
        {c: coalesce(c, array()) for c in ("spans", "item_ids")}
    )
    hit_positions = flatten(
        transform("spans", lambda span: sequence(span.start, span.end - 1))
    )
    n_hit = F.size(array_distinct(hit_positions)).cast("long")
    return report.select(
        *_DOCUMENT_KEY, "n_words", n_hit.alias("n_hit"), "spans", "item_ids"
    )
