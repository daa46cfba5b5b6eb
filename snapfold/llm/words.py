"""Word tokenization and rolling hashes for batches of texts."""

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import length, octet_length, translate, when

from snapfold.llm.arrays import (
    binary_array,
    counts_to_offsets,
    list_array,
    expand_counts,
    text_bytes,
    true_spans,
)
from snapfold.llm.hashing import hash_spans, mix_hash

WHITE_SPACE = " \t\n\x0b\x0c\r"
# Every ASCII character that is neither a letter nor a digit.
NON_ALPHANUMERIC = "".join(char for char in map(chr, range(128)) if not char.isalnum())

# Any large odd number works, since odd numbers are invertible modulo 2^64.
_BASE = 0xD1342543DE82EF95
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), F.lower(text)).otherwise(translated)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


class Words:
    """A batch of texts tokenized into words on ``separators``. Null texts have no words.

    Words are indexed across the batch: text ``i`` covers indices ``bounds[i]:bounds[i + 1]``.
    A span is a text index plus start and end word positions, which are clipped to that text.
    """

    def __init__(
        self, texts: pa.Array, separators: str = WHITE_SPACE, lower: bool = False
    ):
        data, text_bounds = text_bytes(pc.ascii_lower(texts) if lower else texts)
        # Append a separator to each text so that words never cross a text boundary.
        self._data = np.insert(data, text_bounds[1:], ord(separators[0]))
        word_byte_table = bytes(chr(byte) not in separators for byte in range(256))
        is_word_byte = np.frombuffer(
            self._data.tobytes().translate(word_byte_table), bool
        )
        self._starts, self._ends = true_spans(is_word_byte)
        self._text_bounds = text_bounds + np.arange(len(text_bounds))
        self.bounds = np.searchsorted(self._starts, self._text_bounds)
        self.counts = np.diff(self.bounds)

    @cached_property
    def _prefix_sums(self) -> tuple[np.ndarray, np.ndarray]:
        hashes = hash_spans(self._data, self._starts, self._ends)
        sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * _powers(_BASE, len(hashes)), out=sums[1:])
        return sums, _powers(_INVERSE_BASE, len(sums))

    def _clip(self, text_indices: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return self.bounds[text_indices] + np.clip(
            positions, 0, self.counts[text_indices]
        )

    def _hash_between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sums, inverse_powers = self._prefix_sums
        return mix_hash((sums[ends] - sums[starts]) * inverse_powers[starts])

    def hashes(
        self, text_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the rolling hash of the words in each span."""
        return self._hash_between(
            self._clip(text_indices, starts), self._clip(text_indices, ends)
        )

    def lists(
        self, text_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> pa.Array:
        """Return the list of words in each span."""
        span_starts = self._clip(text_indices, starts)
        counts = self._clip(text_indices, ends) - span_starts
        span_indices, offsets = expand_counts(counts)
        boundaries = np.append(
            np.column_stack([self._starts, self._ends]), len(self._data)
        )
        words = binary_array(self._data, boundaries).take(
            2 * (span_starts[span_indices] + offsets)
        )
        return list_array(words.cast(pa.binary()).view(pa.string()), counts)

    def covered(
        self, text_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return a boolean mask of the words covered by at least one span."""
        size = len(self._starts) + 1
        start_counts = np.bincount(self._clip(text_indices, starts), minlength=size)
        return (
            np.cumsum(
                start_counts
                - np.bincount(self._clip(text_indices, ends), minlength=size)
            )[:-1]
            > 0
        )

    def without(
        self, text_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        """Remove the spans and their trailing separators.

        Returns all texts after removal and the number of words removed from each.
        """
        removed_words = np.flatnonzero(self.covered(text_indices, starts, ends))
        word_text_indices = (
            np.searchsorted(self.bounds, removed_words, side="right") - 1
        )
        text_ends = self._text_bounds[1:] - 1
        next_starts = np.append(self._starts, len(self._data))[removed_words + 1]
        sizes = (
            np.minimum(next_starts, text_ends[word_text_indices])
            - self._starts[removed_words]
        )
        span_indices, offsets = expand_counts(sizes)
        data = np.delete(
            self._data,
            np.append(self._starts[removed_words][span_indices] + offsets, text_ends),
        )
        removed_bytes = np.bincount(word_text_indices, sizes, len(text_ends)).astype(
            np.int64
        )
        remaining = binary_array(
            data, counts_to_offsets(np.diff(self._text_bounds) - 1 - removed_bytes)
        )
        return remaining.cast(pa.binary()).view(pa.string()), np.bincount(
            word_text_indices, minlength=len(removed_bytes)
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, position and hash of every ``width``-word n-gram in each text."""
        text_indices, positions = expand_counts(np.maximum(self.counts - width + 1, 0))
        starts = self.bounds[text_indices] + positions
        return text_indices, positions, self._hash_between(starts, starts + width)
