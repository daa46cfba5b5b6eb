"""Tests for text and vector near-duplicate grouping against brute-force pairwise comparison."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from snapfold.llm import links as link_groups
from snapfold.llm.embeddings import embedding_groups
from snapfold.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from snapfold.llm.shingles import links_by_rare_shingles
from tests.comparison import collect_sorted_rows
from tests.llm.texts import (
    expected_components,
    documents,
    replace_random_words,
    random_words,
    table,
    with_conflicting_columns,
)


def expected_text_groups(texts: dict[int, str | None]) -> list[tuple]:
    def count_shingles(text: str | None) -> Counter:
        words = (text or "").encode().lower().split()
        return Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )

    counts = {doc_id: count_shingles(text) for doc_id, text in texts.items()}
    edges = [
        (left, right)
        for left, right in combinations(counts, 2)
        if 5 * (counts[left] & counts[right]).total()
        >= 4 * (counts[left] | counts[right]).total()
    ]
    groups = expected_components(texts, edges)
    return sorted(
        ((doc_id, group, doc_id == group) for doc_id, group in groups.items()), key=repr
    )


@pytest.mark.parametrize("tile_rows", [256, 8, 1], ids=["whole", "in tiles", "crowded"])
def test_text_groups_match_brute_force(spark, tile_rows):
    original = random_words(1, 120)
    passage = random_words(2, 80)
    long_doc = random_words(3, 60_000)
    chain = random_words(4, 400)
    word_lists = [
        *[
            replace_random_words(original, seed, edits=1 + seed % 4)
            for seed in range(70)
        ],
        *[original] * 30,
        *[passage + random_words(100 + seed, 6 + seed % 12) for seed in range(30)],
        *[chain[start : start + 100] for start in range(0, 200, 10)],
        *[random_words(200 + seed, 40) for seed in range(20)],
        # One pair exactly at the similarity threshold and one just below it.
        *[
            random_words(5, 44),
            random_words(5, 54),
            random_words(6, 44),
            random_words(6, 55),
        ],
        # Identical shingle sets with different shingle counts.
        *[random_words(7, 10) * 3, random_words(7, 10) * 30],
    ]
    texts = [
        *map(" ".join, word_lists),
        None,
        "",
        " \n",
        "a b",
        "A\tB",
        "b a",
        "É",
        "é",
    ]
    texts_by_id = {(index * 37) % 211 - 50: text for index, text in enumerate(texts)}
    expected = expected_text_groups(texts_by_id) + [(900, 900, True), (901, 900, False)]
    rows = [
        *texts_by_id.items(),
        (901, " ".join(long_doc)),
        (900, " ".join(random_words(8, 3000) + long_doc)),
    ]
    actual = near_duplicate_groups(documents(spark, rows), tile_rows=tile_rows)
    assert collect_sorted_rows(actual) == sorted(expected, key=repr)


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark):
    text = " ".join(random_words(1, 100))
    near_duplicate = " ".join(random_words(1, 103))
    docs = documents(
        spark,
        [(2, text), (1, near_duplicate), (1, near_duplicate), (3, None), (None, text)],
    )
    result = drop_near_duplicates(docs)
    assert result.columns == docs.columns
    assert collect_sorted_rows(result) == collect_sorted_rows(
        documents(spark, [(1, near_duplicate), (3, None), (None, text)])
    )


def test_shared_template_alone_produces_no_candidate_pairs(spark):
    template = random_words(0, 100)
    word_lists = [template + random_words(seed, 15) for seed in range(1, 200)]
    # A near-duplicate of the first text, and a pair exactly at the similarity threshold.
    word_lists += [
        template + random_words(1, 16),
        random_words(500, 44),
        random_words(500, 54),
    ]
    texts = table(
        spark, enumerate(map(" ".join, word_lists)), id=pa.int64(), text=pa.string()
    )
    edges = links_by_rare_shingles(texts, 5, 0.8).filter("id != leader")
    assert collect_sorted_rows(edges) == [(199, 0), (201, 200)]


def test_chain_spanning_partitions_forms_one_component(spark, monkeypatch):
    monkeypatch.setattr(link_groups, "LINKS_AT_ONCE", 20)
    edges = spark.range(100, numPartitions=5).selectExpr(
        "id * 37 % 100", "id * 37 % 100 + 1"
    )
    assert dict(
        collect_sorted_rows(link_groups.find_connected_components(edges))
    ) == dict.fromkeys(range(101), 0)


def make_vectors_df(spark, rows):
    types = {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float64()),
        "label": pa.string(),
    }
    return with_conflicting_columns(table(spark, rows, **types))


@pytest.mark.parametrize(
    "tile_rows", [1024, 16, 3], ids=["one tile", "many tiles", "grown tiles"]
)
def test_vector_groups_match_brute_force(spark, tile_rows):
    rng = np.random.default_rng(0)
    centre = rng.normal(size=24)
    vectors = [*(centre + rng.normal(scale=0.27, size=(120, 24))), *[centre] * 60]
    vectors += [*rng.normal(size=(40, 24)), centre[:5], centre[:5] * 3, -centre]
    rows = [
        (n * 7 % 223, vector.tolist(), "ab"[n % 4 == 0])
        for n, vector in enumerate(vectors)
    ]
    # Similarities too close to the threshold to resolve with int8 quantisation.
    for vec_id, cosine in ((300, 1), (301, 0.93 + 1e-7), (302, 0.93 - 1e-7)):
        rows.append((vec_id, [cosine, (-1) ** vec_id * math.sqrt(1 - cosine**2)], "c"))
    edges = [
        (left, right)
        for (left, u, left_label), (right, v, right_label) in combinations(rows, 2)
        if (left_label, len(u)) == (right_label, len(v))
        and np.dot(u, v) / math.hypot(*u) / math.hypot(*v) >= 0.93
    ]
    assert (300, 301) in edges and (300, 302) not in edges
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows += [(400 + index, vector, "c") for index, vector in enumerate(invalid_vectors)]
    rows += [(500, centre.tolist(), None), (501, centre.tolist(), None)]

    degrees = Counter(node for edge in edges for node in edge)
    groups = expected_components([row[0] for row in rows], edges)
    expected = [
        (node, degrees[node], group, node == group) for node, group in groups.items()
    ]
    actual = embedding_groups(make_vectors_df(spark, rows), tile_rows=tile_rows)
    assert collect_sorted_rows(actual) == sorted(expected, key=repr)


def test_duplicate_vectors_are_grouped_unless_id_is_null(spark):
    rows = [(1, [1.0], "a"), (1, [1.0], "a"), (2, [1e-300], "a"), (None, [1.0], "a")]
    expected = [
        (1, 2, 1, True),
        (1, 2, 1, True),
        (2, 2, 1, False),
        (None, 0, None, True),
    ]
    assert (
        collect_sorted_rows(embedding_groups(make_vectors_df(spark, rows))) == expected
    )
