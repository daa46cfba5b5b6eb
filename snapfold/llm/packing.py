"""Sequence packing for tokenized documents, splitting only those longer than a sequence."""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from snapfold.llm.arrays import (
    binary_array,
    counts_to_offsets,
    slice_batches,
    expand_counts,
)
from snapfold.llm.bins import assign_bins
from snapfold.llm.steps import stored, no_broadcast
from snapfold.llm.tokens import SLICE_BYTES, Encoder, sanitize_utf8, read_tokenizer

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


class PackingResult(NamedTuple):
    """The sequence assignment of each piece, with lower bounds on the number of sequences.

    ``pieces`` has ``doc_id``, ``piece``, ``start`` (within the document), ``length``, ``ids``
    (little-endian uint32 token ids), ``sequence_id`` and ``offset`` (within the sequence).
    ``certificates`` has the number of ``bins`` and its lower ``bound`` for each ``partition`` of
    the pieces that are shorter than a full sequence.
    """

    pieces: DataFrame
    certificates: DataFrame

    def sequences(self) -> DataFrame:
        """Return each ``sequence_id``, its ``ids``, and its pieces' ``doc_ids`` and ``lengths``."""
        sorted_pieces = sort_array(
            collect_list(struct("offset", "doc_id", "length", "ids"))
        )
        token_ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
        return (
            self.pieces.groupBy("sequence_id")
            .agg(sorted_pieces.alias("parts"))
            .select("sequence_id", token_ids, "parts.doc_id", "parts.length")
            .toDF("sequence_id", "ids", "doc_ids", "lengths")
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 1024,
    separator: int = 2,
    **options,
) -> PackingResult:
    """Pack documents, each followed by ``separator``, into sequences of up to ``capacity`` tokens.

    Longer documents are split into pieces of ``capacity`` tokens, of which only the first may be
    shorter. Each full piece becomes its own sequence without a shuffle. The remaining pieces are
    bin-packed by ``assign_bins``, which receives ``options`` and uses only their lengths.

    A null or empty text is encoded as just the separator. Every row is packed, including duplicates
    and rows with a null id.
    """
    tokenize_fn = partial(
        _tokenize_and_split, read_tokenizer(tokenizer_file), capacity, separator
    )
    texts = docs.select(col("doc_id").cast("long"), sanitize_utf8("text").alias("text"))
    pieces = texts.mapInArrow(tokenize_fn, _PIECES_SCHEMA).withColumn(
        "item_id", monotonically_increasing_id()
    )
    pieces = stored(pieces, "pieces")
    is_full = col("length") == capacity
    binned = assign_bins(pieces.filter(~is_full), capacity, **options)
    assignments = binned.select("item_id", col("bin_id").alias("sequence_id"), "offset")
    full_pieces = pieces.filter(is_full).withColumns(
        {"sequence_id": col("item_id"), "offset": lit(0)}
    )
    packed = full_pieces.unionByName(
        pieces.filter(~is_full).join(no_broadcast(assignments), "item_id")
    )
    return PackingResult(
        packed.drop("item_id"), binned.select("partition", "bins", "bound").distinct()
    )


def _tokenize_and_split(
    tokenizer: str, capacity: int, separator: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in slice_batches(batches, max_bytes=SLICE_BYTES):
        encoder = encoder or Encoder(tokenizer)
        token_ids, offsets = encoder.encode(batch["text"], separator)
        doc_lengths = np.diff(offsets)
        piece_counts = -(-doc_lengths // capacity)
        doc_idx, piece_idx = expand_counts(piece_counts)
        ends = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
        starts = np.maximum(ends - capacity, 0)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": starts,
                "length": ends - starts,
                "ids": binary_array(
                    token_ids.astype("<u4"), counts_to_offsets(ends - starts)
                ).cast(pa.binary()),
            }
        )
