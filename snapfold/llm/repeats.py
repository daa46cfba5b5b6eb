"""Remove long passages from each document that already appear in an earlier document.

If a text is split into blocks of half the minimum repeat length, every repeat contains a full
block. Only those blocks are indexed, and each hit is extended word by word into adjacent blocks.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    inline,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    sort_array,
    struct,
    xxhash64,
)

from snapfold.llm.anchors import find_anchor_hits
from snapfold.llm.arrays import list_array, run_bounds, slice_batches, expand_counts
from snapfold.llm.steps import stored, no_broadcast
from snapfold.llm.words import WHITE_SPACE, Words
from snapfold.operators.joins import null_safe_join

_REPEAT_FIELDS = ("start", "end", "source_id", "source_start")
_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, "
    f"repeats array<struct<{', '.join(f'{name}: long' for name in _REPEAT_FIELDS)}>>"
)


def remove_repeats(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``n_words``, ``n_removed`` and ``repeats`` per row.

    A word is removed if it is part of a sequence of ``min_words`` words that also appears in the
    input text of a document with a smaller id. Words are split on whitespace and compared exactly;
    the remaining text keeps its spacing. ``repeats`` lists the removed word spans, each with the
    location of an earlier occurrence. Spans from different source locations may overlap.

    Null text is treated as empty. Repeats within one text, or between rows with the same id, are
    not removed. Rows with a null id are left unchanged and are never used as a source.
    """
    block = (min_words + 1) // 2
    texts = docs.select(col("doc_id").cast("long"), "text")
    keyed_texts = texts.filter(col("doc_id").isNotNull())
    hits = stored(find_anchor_hits(keyed_texts, block), "anchor-hits")
    is_ambiguous = col("source_id").isNull()
    resolved_hits = _resolve_ambiguous_hits(
        hits.filter(is_ambiguous), keyed_texts, block, min_words
    )
    excerpts = stored(
        _collect_excerpts(
            hits.filter(~is_ambiguous).union(resolved_hits), keyed_texts, block
        ),
        "excerpts",
    )
    with_excerpts = keyed_texts.join(
        no_broadcast(excerpts), "doc_id", "left"
    ).unionByName(texts.filter(col("doc_id").isNull()), allowMissingColumns=True)
    return with_excerpts.mapInArrow(
        partial(_remove_repeated_spans, block=block, min_words=min_words),
        _RESULT_SCHEMA,
    )


def _resolve_ambiguous_hits(
    ambiguous_hits: DataFrame, texts: DataFrame, block: int, min_words: int
) -> DataFrame:
    """Choose anchors for hits on blocks that occur in many different contexts.

    Trying every anchor for every hit would be quadratic in the number of copies of a passage.
    Instead, all hits are extended to ``min_words`` and each window is matched to the earliest
    document that contains it.
    """

    def extend_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = Words(batch["text"])
            positions = batch["places"].flatten().to_numpy()
            hit_text_indices = np.repeat(
                np.arange(len(batch)), batch["places"].value_lengths()
            )
            is_candidate_start = words.covered(
                hit_text_indices, positions - block + 1, positions + 1
            )
            text_indices, starts, hashes = words.windows(min_words)
            rows = {
                "key": hashes.view(np.int64),
                "doc_id": batch["doc_id"].take(text_indices),
            }
            rows = pa.record_batch(rows | {"start": starts.astype(np.int32)})
            yield rows.filter(is_candidate_start[words.bounds[text_indices] + starts])

    hit_positions = ambiguous_hits.groupBy("doc_id").agg(
        collect_set("position").alias("places")
    )
    texts_with_hits = texts.join(no_broadcast(hit_positions), "doc_id")
    windows = stored(
        texts_with_hits.mapInArrow(extend_hits, "key long, doc_id long, start int"),
        "extensions",
    )
    earliest = windows.groupBy("key").agg(
        F.min("doc_id").alias("source_id"),
        min_by("start", "doc_id").alias("source_start"),
        F.max("doc_id").alias("last_id"),
    )
    repeated = null_safe_join(
        windows, earliest.filter(col("source_id") < col("last_id")), ["key"]
    )
    repeated = repeated.filter(col("source_id") < col("doc_id"))

    def select_hit(agg_func: Callable[[Column, str], Column]) -> Column:
        block_offset = pmod(-col("source_start"), block)
        return struct(
            agg_func(col("start") + block_offset, "start").alias("position"),
            agg_func(col("source_id"), "start").alias("source_id"),
            agg_func(col("source_start") + block_offset, "start").alias(
                "source_position"
            ),
        )

    # Of the repeats that start within one block, the first and the last cover all the others.
    outermost = repeated.groupBy("doc_id", floor(col("start") / block))
    outermost = outermost.agg(
        array(select_hit(min_by), select_hit(max_by)).alias("hits")
    )
    return outermost.select("doc_id", inline("hits"))


def _collect_excerpts(hits: DataFrame, texts: DataFrame, block: int) -> DataFrame:
    """Collect the text of each document's matched source blocks and their adjacent blocks.

    ``shift`` is the offset from a source position to the corresponding document position. There are
    at most a few excerpts per word of a document.
    """
    anchor_index = (col("source_position") / block).cast("int")
    required_blocks = hits.select(
        "doc_id",
        "source_id",
        (col("position") - col("source_position")).alias("shift"),
        explode(array(anchor_index - 1, anchor_index, anchor_index + 1)).alias(
            "number"
        ),
    )
    required_blocks = stored(required_blocks.distinct(), "wanted-blocks")
    sources = texts.withColumnRenamed("doc_id", "source_id")
    sources = sources.join(
        no_broadcast(required_blocks.select("source_id").distinct()), "source_id"
    ).distinct()
    block_pattern = lit(f"(?:[^{WHITE_SPACE}]++[{WHITE_SPACE}]*+){{1,{block}}}")
    blocks = sources.withColumn("version", xxhash64("text")).select(
        "source_id",
        "version",
        posexplode_outer(regexp_extract_all("text", block_pattern, 0)).alias(
            "number", "words"
        ),
    )
    excerpt = struct("source_id", "version", "shift", "number", "words")
    matched_blocks = null_safe_join(required_blocks, blocks, ["source_id", "number"])
    return matched_blocks.groupBy("doc_id").agg(
        sort_array(collect_list(excerpt)).alias("excerpts")
    )


def _extend_matches(
    words: Words, excerpts: pa.Array, block: int, min_words: int
) -> list[np.ndarray]:
    """Find maximal matches of at least ``min_words`` between texts and their contiguous excerpts.

    Returns the text index of each match, followed by its ``_REPEAT_FIELDS``.
    """
    text_indices = np.repeat(
        np.arange(len(excerpts)), excerpts.value_lengths().fill_null(0)
    )
    *location_columns, excerpt_texts = excerpts.flatten().flatten()
    source_ids, versions, shifts, block_indices = (
        column.to_numpy() for column in location_columns
    )
    excerpt_words = Words(excerpt_texts)
    excerpt_indices = np.arange(len(text_indices))
    offsets = block_indices * block + shifts
    starts, ends = np.clip(
        [offsets, offsets + excerpt_words.counts], 0, words.counts[text_indices]
    )
    doc_words = words.lists(text_indices, starts, ends).flatten()
    source_words = excerpt_words.lists(
        excerpt_indices, starts - offsets, ends - offsets
    ).flatten()
    is_match = pc.equal(doc_words, source_words).to_numpy(zero_copy_only=False)

    segment_ids, _ = expand_counts(
        np.diff(
            run_bounds(
                text_indices,
                source_ids,
                versions,
                shifts,
                block_indices - excerpt_indices,
            )
        )
    )
    word_to_excerpt, word_offsets = expand_counts(ends - starts)
    runs = run_bounds(segment_ids[word_to_excerpt], is_match)
    is_repeat = is_match[runs[:-1]] & (np.diff(runs) >= min_words)
    run_starts = runs[:-1][is_repeat]
    run_lengths = np.diff(runs)[is_repeat]
    matched = word_to_excerpt[run_starts]
    positions = starts[word_to_excerpt[run_starts]] + word_offsets[run_starts]
    return [
        text_indices[matched],
        positions,
        positions + run_lengths,
        source_ids[matched],
        positions - shifts[matched],
    ]


def _remove_repeated_spans(
    batches: Iterator[pa.RecordBatch], block: int, min_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, max_bytes=1 << 17):
        words = Words(batch["text"])
        text_indices, *fields = _extend_matches(
            words, batch["excerpts"], block, min_words
        )
        repeats = pa.StructArray.from_arrays(fields, _REPEAT_FIELDS)
        remaining_texts, removed_counts = words.without(text_indices, *fields[:2])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": remaining_texts,
                "n_words": words.counts,
                "n_removed": removed_counts,
                "repeats": list_array(
                    repeats, np.bincount(text_indices, minlength=len(batch))
                ),
            }
        )
