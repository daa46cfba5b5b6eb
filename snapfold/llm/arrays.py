"""NumPy and Arrow helpers with which a task works on many rows at once."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# What an empty text counts for, so that a slice holds a bounded number of rows too.
_BYTES_PER_ROW = 256


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, in slices that hold at most ``max_bytes`` plus one text."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        for start, end in pairwise(
            run_bounds(np.cumsum(sizes + _BYTES_PER_ROW) // max_bytes)
        ):
            yield batch.slice(start, end - start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the bounds of each among them. Null is empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(binary):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(binary) + 1, binary.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of ``data``, cut at the elements that ``bounds`` names, without a copy."""
    offsets = bounds.astype(np.int64) * data.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def list_array(values: pa.Array | np.ndarray, counts: np.ndarray) -> pa.Array:
    """Lists that take ``counts`` of the ``values`` each, in order."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Where runs of rows that are equal in all columns start, followed by the number of rows."""
    is_bound = np.ones(len(columns[0]) + 1, bool)
    is_bound[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_bound)


def true_spans(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each index ``counts`` times over, and beside it the numbers from 0 up to that count."""
    owners = np.repeat(np.arange(len(counts)), counts)
    return owners, np.arange(len(owners)) - counts_to_offsets(counts)[owners]


def component_labels(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``size`` nodes, the first node that the given edges connect it with."""
    labels = np.arange(size)
    while (is_open := (left := labels[left]) != (right := labels[right])).any():
        left, right = left[is_open], right[is_open]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((onward := labels[labels]) != labels).any():
            labels = onward
    return labels
