"""Match every sliding word window in a corpus against an index of fixed-size blocks (anchors).

There is one probe per word, so instead of shuffling one row per probe, probes are packed into a few
binary rows per batch slice and index partition.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from snapfold.llm.arrays import binary_array, run_bounds, slice_batches, text_bytes
from snapfold.llm.hashing import mix_hash
from snapfold.llm.words import Words
from snapfold.session import get_shuffle_partitions

# Record kinds, in the order each index partition must process them.
_ANCHORS, _PROBES, _CROWDED = range(3)
_FIELDS = {
    "key": np.uint32,
    "doc_id": np.int64,
    "position": np.int32,
    "context": np.uint64,
}
_PACKED_SCHEMA = "part int, kind int, " + ", ".join(
    f"{name} binary" for name in _FIELDS
)
_HITS_SCHEMA = "doc_id long, position int, source_id long, source_position int"

_TEXT_BYTES_PER_PARTITION = 128 << 20
_TEXT_BYTES_PER_SLICE = 4 << 20
# Maximum times a slice emits the same key, so a frequent passage cannot skew its partition.
_HOT_KEY_THRESHOLD = 8
# Sentinel context for the single placeholder anchor that a slice emits for each hot key.
_ANY_CONTEXT = 0
# Keys that differ only in this many low bits share a prefilter slot (16 MB in total, mostly empty).
_PREFILTER_SHIFT = 8


class _AnchorIndex(NamedTuple):
    """The earliest anchor for each key, sorted by key."""

    key: np.ndarray
    doc_id: np.ndarray
    position: np.ndarray
    is_contested: np.ndarray
    sieve: np.ndarray

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of matches in ``keys`` and in this index. Cheap for small inputs."""
        candidates = np.flatnonzero(self.sieve[keys >> _PREFILTER_SHIFT])
        anchor_idx = np.searchsorted(self.key, keys[candidates], side="right") - 1
        is_equal = self.key[anchor_idx] == keys[candidates]
        return candidates[is_equal], anchor_idx[is_equal]


def find_anchor_hits(texts: DataFrame, block: int) -> DataFrame:
    """Find windows of ``block`` words that may match an anchor (a fixed-size block of a text).

    Each hit has a ``doc_id`` and ``position``. If all anchors with these words also share the same
    adjacent blocks, only the earliest is needed, and hits in later documents reference it through
    ``source_id`` and ``source_position``. Otherwise the source is ambiguous (``is_contested``) and
    every occurrence is returned with a null source. Hash collisions can cause false positives but
    not false negatives.
    """
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    parts = max(
        get_shuffle_partitions(texts.sparkSession),
        math.ceil(total_bytes / _TEXT_BYTES_PER_PARTITION),
    )
    packed = texts.mapInArrow(
        partial(_partition_windows, block=block, parts=parts), _PACKED_SCHEMA
    )
    partitioned = packed.repartitionById(parts, "part").sortWithinPartitions("kind")
    return partitioned.mapInArrow(_probe, _HITS_SCHEMA)


def _partition_windows(
    batches: Iterator[pa.RecordBatch], block: int, parts: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, max_bytes=_TEXT_BYTES_PER_SLICE):
        words = Words(batch["text"])
        text_idx, positions, hashes = words.windows(block)
        doc_ids = batch["doc_id"].to_numpy()[text_idx]
        sorted_hashes = np.sort(hashes)
        hot_keys = np.unique(
            sorted_hashes[_HOT_KEY_THRESHOLD:][
                sorted_hashes[_HOT_KEY_THRESHOLD:]
                == sorted_hashes[:-_HOT_KEY_THRESHOLD]
            ]
        )
        is_hot = pc.is_in(hashes, pa.array(hot_keys)).to_numpy(zero_copy_only=False)

        anchor_idx = np.flatnonzero(~is_hot & (positions % block == 0))
        span_hashes = words.hashes(
            text_idx[anchor_idx],
            positions[anchor_idx] - block,
            positions[anchor_idx] + 2 * block,
        )
        contexts = mix_hash(span_hashes, positions[anchor_idx] > 0)
        yield _pack(
            _ANCHORS,
            parts,
            hashes[anchor_idx],
            doc_ids[anchor_idx],
            positions[anchor_idx],
            contexts,
        )
        placeholders = np.zeros(len(hot_keys))
        yield _pack(
            _ANCHORS,
            parts,
            hot_keys,
            placeholders,
            placeholders,
            placeholders + _ANY_CONTEXT,
        )
        yield _pack(
            _PROBES, parts, hashes[~is_hot], doc_ids[~is_hot], positions[~is_hot]
        )
        doc_id_hashes = mix_hash(doc_ids[is_hot].view(np.uint64))
        yield _pack(_CROWDED, parts, doc_id_hashes, doc_ids[is_hot], positions[is_hot])


def _pack(
    kind: int, parts: int, hashes: np.ndarray, *value_columns: np.ndarray
) -> pa.RecordBatch:
    """Pack one row per partition. High 32 hash bits select the partition; low 32 are the key."""
    entries = np.sort(
        (hashes >> 32) * parts >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    )
    order = entries.astype(np.uint32).astype(np.intp)
    partition_ids = (entries >> 32).astype(np.int32)
    bounds = run_bounds(partition_ids)
    columns = dict.fromkeys(_FIELDS, pa.nulls(len(bounds) - 1, pa.binary()))
    for (name, dtype), values in zip(_FIELDS.items(), (hashes, *value_columns)):
        columns[name] = binary_array(values.astype(dtype)[order], bounds).cast(
            pa.binary()
        )
    kinds = np.full(len(bounds) - 1, kind, np.int32)
    return pa.record_batch(
        {"part": partition_ids[bounds[:-1]], "kind": kinds} | columns
    )


def _unpack(batch: pa.RecordBatch, kind: int) -> list[np.ndarray]:
    rows = batch.filter(pc.equal(batch["kind"], kind))
    return [text_bytes(rows[name])[0].view(dtype) for name, dtype in _FIELDS.items()]


def _build_index(anchors: list[list[np.ndarray]]) -> _AnchorIndex:
    keys, doc_ids, positions, contexts = map(np.concatenate, zip(*anchors))
    order = np.lexsort((positions, doc_ids, keys))
    starts = run_bounds(keys[order])[:-1]
    contexts = contexts[order]
    min_context = np.minimum.reduceat(contexts, starts)
    max_context = np.maximum.reduceat(contexts, starts)
    is_contested = (min_context != max_context) | (min_context == _ANY_CONTEXT)
    earliest = order[starts]
    prefilter = np.zeros(1 << 32 - _PREFILTER_SHIFT, bool)
    prefilter[keys >> _PREFILTER_SHIFT] = True
    return _AnchorIndex(
        keys[earliest], doc_ids[earliest], positions[earliest], is_contested, prefilter
    )


def _probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build the anchor index for one partition, then look up its probes batch by batch."""
    anchors, index = [], None
    for batch in batches:
        if index is None:
            anchors.append(_unpack(batch, _ANCHORS))
            if pc.max(batch["kind"]).as_py() == _ANCHORS:
                continue
            index = _build_index(anchors)
        _, doc_ids, positions, _ = _unpack(batch, _CROWDED)
        yield _build_hits_batch(
            doc_ids, positions, doc_ids, positions, np.ones(len(doc_ids), bool)
        )

        keys, doc_ids, positions, _ = _unpack(batch, _PROBES)
        probe_idx, anchor_idx = index.find(keys)
        is_hit = (index.doc_id[anchor_idx] < doc_ids[probe_idx]) | index.is_contested[
            anchor_idx
        ]
        probe_idx = probe_idx[is_hit]
        anchor_idx = anchor_idx[is_hit]
        source = (
            index.doc_id[anchor_idx],
            index.position[anchor_idx],
            index.is_contested[anchor_idx],
        )
        yield _build_hits_batch(doc_ids[probe_idx], positions[probe_idx], *source)


def _build_hits_batch(
    doc_ids: np.ndarray,
    positions: np.ndarray,
    source_ids: np.ndarray,
    source_positions: np.ndarray,
    is_contested: np.ndarray,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "position": positions,
            "source_id": pa.array(source_ids, mask=is_contested),
            "source_position": pa.array(source_positions, mask=is_contested),
        }
    )
