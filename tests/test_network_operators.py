"""Check connected components, frequent itemsets, centrality and random walks against brute force."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise, permutations

import numpy as np
import pytest

from snapfold.operators.centrality import (
    build_basket_memberships,
    count_neighbours,
    page_rank,
)
from snapfold.operators.components import connected_components
from snapfold.operators.itemsets import find_frequent_itemsets
from snapfold.operators.walks import compute_outcome_probabilities
from tests.comparison import collect_sorted_rows


def create_baskets_df(spark, baskets):
    return spark.createDataFrame(
        [(sorted(basket),) for basket in baskets], "members array<int>"
    )


def generate_random_baskets(count: int) -> list[set[int]]:
    rng = random.Random(0)
    return [
        {int(rng.paretovariate(0.6)) for _ in range(rng.randrange(8))}
        for _ in range(count)
    ]


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    nodes = random.Random(0).sample(range(10_000), 451)
    chain = nodes[:300]
    star = nodes[300:400]
    cycle = nodes[400:450]
    singleton = nodes[450:]
    edges = [
        *pairwise(chain),
        *[(max(star), node) for node in star],
        *pairwise(cycle * 2),
    ]
    components_df = connected_components(
        spark.createDataFrame([*edges, singleton * 2], "a int, b int")
    )
    expected = [
        (node, min(component))
        for component in (chain, star, cycle, singleton)
        for node in component
    ]
    assert collect_sorted_rows(components_df) == sorted(expected, key=repr)


@pytest.mark.parametrize(
    "min_count, short_tail", [(1, 128), (4, 128), (1, 3), (4, 3), (7, 1)]
)
def test_frequent_itemsets_match_brute_force_counts(spark, min_count, short_tail):
    baskets = generate_random_baskets(200) + [set(range(5, 15))] * 4 + [set(range(20))]
    counts = Counter(
        subset
        for basket in baskets
        for size in range(1, 5)
        for subset in combinations(sorted(basket), size)
    )
    expected = [
        (subset, count) for subset, count in counts.items() if count >= min_count
    ]
    itemsets_df = find_frequent_itemsets(
        create_baskets_df(spark, baskets), min_count, 4, short_tail
    )
    assert collect_sorted_rows(itemsets_df) == sorted(expected, key=repr)


def test_large_basket_is_counted_without_enumerating_subsets(spark):
    baskets = [set(range(50_000)), {1, 2, 49_999}, {1, 2, 49_999}]
    itemset_counts = dict(
        collect_sorted_rows(
            find_frequent_itemsets(create_baskets_df(spark, baskets), 3, max_size=4)
        )
    )
    assert len(itemset_counts) == 7
    assert itemset_counts[1, 2, 49_999] == 3


def test_large_baskets_of_frequent_items_are_not_expanded(spark):
    # Every item is bought once with item 0, so all items and all of those pairs are frequent.
    baskets = [set(range(30_000)), set(range(-1, 30_000))] + [
        {0, n} for n in range(1, 30_000)
    ]
    itemsets_df = find_frequent_itemsets(
        create_baskets_df(spark, [*baskets, {0, 1, 2}]), 3, max_size=4
    )
    size_counts_df = (
        itemsets_df.selectExpr("size(members) AS size").groupBy("size").count()
    )
    assert dict(collect_sorted_rows(size_counts_df)) == {1: 30_000, 2: 30_000, 3: 1}


def test_page_rank_and_neighbour_counts_match_explicit_graph(spark):
    baskets = generate_random_baskets(150) + [
        set(range(3, 400)),
        set(range(350, 700)),
        {-1},
    ]
    adjacency = defaultdict(Counter)
    for basket in baskets:
        for src, dst in permutations(basket, 2):
            adjacency[src][dst] += 1
    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(7):
        contributions = {
            node: scores[node] / adjacency[node].total() for node in adjacency
        }
        incoming = {
            n: sum(contributions[m] * weight for m, weight in adjacency[n].items())
            for n in adjacency
        }
        scores = {
            node: 0.15 / len(adjacency) + 0.85 * incoming[node] for node in adjacency
        }

    memberships = build_basket_memberships(create_baskets_df(spark, baskets))
    assert dict(collect_sorted_rows(page_rank(memberships, steps=7))) == pytest.approx(
        scores, rel=1e-9
    )
    for tile_size in (50, 5_000):
        counts_df = count_neighbours(memberships, tile_size)
        assert dict(collect_sorted_rows(counts_df)) == {
            node: len(adjacency[node]) for node in adjacency
        }


def test_counts_neighbours_in_large_basket_without_enumerating_pairs(spark):
    memberships = build_basket_memberships(
        create_baskets_df(spark, [set(range(100_000)), {0, -1}])
    )
    counts_df = count_neighbours(memberships).groupBy("neighbour_count").count()
    assert dict(collect_sorted_rows(counts_df)) == {99_999: 99_999, 100_000: 1, 1: 1}


def test_overlapping_large_baskets_are_unioned_as_bitsets(spark):
    memberships = build_basket_memberships(
        create_baskets_df(spark, [set(range(20_001)), set(range(5_000, 25_000))])
    )
    counts_df = count_neighbours(memberships).groupBy("neighbour_count").count()
    assert dict(collect_sorted_rows(counts_df)) == {
        20_000: 5_000,
        24_999: 15_001,
        19_999: 4_999,
    }


@pytest.mark.parametrize("steps", [1, 50])
def test_outcome_probabilities_match_transition_matrix_power(spark, steps):
    transitions = [
        ("a", "b", 3),
        ("a", "lost", 1),
        ("b", "a", 1),
        ("b", "won", 1),
        (None, "idle", 9),
    ]
    outgoing_weights = {"a": 4, "b": 2, "won": 0, "lost": 0, "idle": 0}
    transition_matrix = np.eye(5)
    transition_matrix[:2] = [[0, 0.75, 0, 0.25, 0], [0.5, 0, 0.5, 0, 0]]
    n_step_matrix = np.linalg.matrix_power(transition_matrix, steps)
    probabilities_df = compute_outcome_probabilities(
        spark.createDataFrame(
            transitions, "source string, target string, weight bigint"
        ),
        {"winning": "won", "losing": "lost", "never": "unseen"},
        steps=steps,
    )
    assert {
        state: values for state, *values in collect_sorted_rows(probabilities_df)
    } == {
        state: pytest.approx([weight, *n_step_matrix[index, 2:4], 0])
        for index, (state, weight) in enumerate(outgoing_weights.items())
    }
