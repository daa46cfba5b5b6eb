"""Tests for the executor-side NumPy kernels against pure Python reference implementations."""

import itertools
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snapfold.llm.arrays import component_labels, slice_batches, text_bytes
from snapfold.llm.bins import best_fit_decreasing, lower_bound
from snapfold.llm.darts import dart_signatures
from snapfold.llm.embeddings import quantise
from snapfold.llm.hashing import hash_spans, mix_hash
from snapfold.llm.words import NON_ALPHANUMERIC, Words
from tests.llm.texts import expected_components

hypothesis_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=150
)
TEXTS = st.lists(st.none() | st.text("aAb1 ,\n\x0b\x00é 😀", max_size=30), min_size=1)


@hypothesis_settings
@given(TEXTS)
def test_word_tokenization_matches_regex(texts):
    words = Words(
        pa.array(["before", *texts], pa.string()).slice(1), NON_ALPHANUMERIC, lower=True
    )
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    expected = [re.findall(pattern, (text or "").replace("A", "a")) for text in texts]
    assert words.lists(np.arange(len(texts)), -5, 99).to_pylist() == expected


@hypothesis_settings
@given(TEXTS, st.integers(1, 3))
def test_window_hashes_match_iff_words_match(texts, width):
    row_indices, positions, hashes = Words(pa.array(texts, pa.string())).windows(width)
    tokenized = [tuple((text or "").encode().split()) for text in texts]
    windows = [
        tokenized[row][start : start + width]
        for row, start in zip(row_indices, positions)
    ]
    assert len(windows) == sum(max(len(words) - width + 1, 0) for words in tokenized)
    assert len(set(windows)) == len(set(hashes)) == len(set(zip(windows, hashes)))


def test_span_hash_depends_on_every_byte():
    texts = ["x" * position + "y" + "x" * (40 - position) for position in range(41)]
    data, offsets = text_bytes(pa.array([*texts, *("\0" * size for size in range(20))]))
    assert len(set(hash_spans(data, offsets[:-1], offsets[1:]))) == 61


def test_slice_batches_preserves_rows_and_limits_batch_size():
    texts = [None, "x" * 5000, *[""] * 100, "y" * 900, "z" * 900]
    batches = list(slice_batches([pa.record_batch({"text": texts})], max_bytes=1024))
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
    assert max(map(len, batches)) <= 4


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_components_are_labeled_by_minimum_node_id(edges):
    labels = component_labels(20, *np.array(edges, int).reshape(-1, 2).T)
    assert dict(enumerate(labels)) == expected_components(range(20), edges)


@pytest.mark.parametrize("members, heaviest", [(3, 2), (3, 900), (200, 4), (20_000, 3)])
def test_signatures_estimate_weighted_jaccard_similarity(members, heaviest):
    rng = np.random.default_rng(members)
    weights = rng.uniform(0.4, heaviest, (2, members))
    elements = np.tile(mix_hash(np.arange(members, dtype=np.uint64)), 2)
    left, right = dart_signatures(
        np.repeat([0, 1], members), elements, weights.ravel(), 2, 4000
    )
    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert np.mean(left == right) == pytest.approx(similarity, abs=0.03)


def test_signature_is_independent_of_other_sets_in_batch():
    elements = mix_hash(np.arange(300, dtype=np.uint64))
    weights = np.arange(300) % 7 + 1
    batched = dart_signatures(np.arange(300) // 5, elements, weights, 60, 125)
    for index, signature in enumerate(batched):
        span = slice(5 * index, 5 * index + 5)
        unbatched = dart_signatures(
            np.zeros(5, int), elements[span], weights[span], 1, 125
        )
        assert (unbatched == signature).all() and len(set(signature)) == 125


def test_quantised_dot_products_are_within_error_bounds():
    rng = np.random.default_rng(0)
    directions = rng.standard_cauchy((300, 16))
    vectors = directions * 10.0 ** rng.integers(-300, 300, (300, 1))
    codes, scales, errors = quantise(pa.array(list(vectors))).flatten()
    dequantised = (
        text_bytes(codes)[0].view(np.int8).reshape(300, 16) * scales.to_numpy()[:, None]
    )
    unit_vectors = directions / np.linalg.norm(directions, axis=1, keepdims=True)
    bounds = np.outer(1 + errors.to_numpy(), 1 + errors.to_numpy()) - 1
    assert (
        abs(unit_vectors @ unit_vectors.T - dequantised @ dequantised.T)
        <= bounds + 1e-12
    ).all()
    assert bounds.max() < 0.03


def brute_force_min_bins(lengths: list[int], capacity: int) -> int:
    def count_next_fit_bins(permutation: tuple[int, ...]) -> int:
        bins = free = 0
        for length in permutation:
            bins, free = (
                (bins, free - length)
                if length <= free
                else (bins + 1, capacity - length)
            )
        return bins

    return min(map(count_next_fit_bins, itertools.permutations(lengths)))


@hypothesis_settings
@given(st.integers(1, 24), st.lists(st.integers(0, 23), max_size=6))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(capacity, raw_lengths):
    lengths = np.array(raw_lengths, int) % capacity + 1
    bin_ids, offsets = best_fit_decreasing(lengths, capacity)
    assert (offsets + lengths <= capacity).all()
    bound = lower_bound(lengths, capacity)
    optimal = brute_force_min_bins(lengths.tolist(), capacity)
    assert -(-lengths.sum() // capacity) <= bound <= optimal <= len(set(bin_ids))


@pytest.mark.parametrize(
    "lengths, bins", [([51] * 30, 30), ([34] * 30, 15), ([70, 31] * 9, 12)]
)
def test_lower_bound_accounts_for_unusable_capacity(lengths, bins):
    assert lower_bound(np.array(lengths), 100) == bins


def test_best_fit_selects_tightest_bin_instead_of_first():
    bin_ids, offsets = best_fit_decreasing(np.array([12, 9, 9, 2]), 20)
    assert (bin_ids.tolist(), offsets.tolist()) == ([0, 1, 1, 1], [0, 0, 9, 18])
