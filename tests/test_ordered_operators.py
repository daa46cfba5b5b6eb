"""Check ordered-group operators against plain Python, with and without splitting large groups."""

import random
from collections import defaultdict
from datetime import datetime, timezone
from itertools import groupby

import numpy as np
import pytest

from snapfold.operators.asof import join_as_of
from snapfold.operators.ordered import (
    GroupOrdering,
    count_after,
    count_before,
    next_non_null,
    max_before,
    previous_non_null,
    sum_after,
    sum_before,
)
from snapfold.operators.ranks import describe_groups, rank_descending
from snapfold.operators.runs import collapse_runs, sessionize
from snapfold.operators.versions import get_latest_by_key, number_versions
from tests.comparison import collect_sorted_rows

SCHEMA = "key string, time int, id int, value int"


@pytest.fixture(params=["whole groups", "cut groups"], autouse=True)
def is_cutting(request) -> bool:
    if request.param == "cut groups":
        request.getfixturevalue("tiny_slices")
    return request.param == "cut groups"


def generate_skewed_rows(seed: int = 0) -> list[tuple]:
    """Generate rows with a hot key, hot null key, small groups, tied times and mostly null values."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(["hot", None, f"k{rng.randrange(40)}"]),
            rng.choice([None, 50, rng.randrange(100)]),
            row_id,
            rng.randrange(-9, 9) if rng.random() < 0.1 else None,
        )
        for row_id in range(1_200)
    ]


def group_sorted_rows(rows: list[tuple]) -> list[list[tuple]]:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[1] is not None, row[1], row[2])):
        groups[row[0]].append(row)
    return list(groups.values())


def test_only_oversized_groups_are_split(spark, is_cutting):
    df = spark.createDataFrame(generate_skewed_rows(), SCHEMA)
    assert (GroupOrdering(df, ["key"], ["time", "id"]).cut_count > 10) == is_cutting
    assert GroupOrdering(df, ["id"], ["time"]).cut_count == 0


def test_scan_aggregates_match_python_reference(spark):
    df = spark.createDataFrame(generate_skewed_rows(), SCHEMA)
    scanned_df = GroupOrdering(df, ["key"], ["time", "id"]).scan(
        df,
        earlier=count_before(),
        later=count_after(),
        earlier_sum=sum_before("value"),
        later_sum=sum_after("value"),
        greatest=max_before("value"),
        last=previous_non_null("value"),
        next=next_non_null("value"),
    )
    expected = []
    for group in group_sorted_rows(generate_skewed_rows()):
        for index, row in enumerate(group):
            preceding = [other[3] for other in group[:index] if other[3] is not None]
            following = [
                other[3] for other in group[index + 1 :] if other[3] is not None
            ]
            totals = (index, len(group) - index - 1, sum(preceding), sum(following))
            values = (
                max(preceding, default=None),
                [None, *preceding][-1],
                [*following, None][0],
            )
            expected.append((*row, *totals, *values))
    assert collect_sorted_rows(scanned_df) == sorted(expected, key=repr)


def test_scan_is_exact_with_split_points_from_another_dataframe(spark):
    ordering = GroupOrdering(
        spark.createDataFrame(generate_skewed_rows(1), SCHEMA), [], ["id"]
    )
    scanned_df = ordering.scan(
        spark.range(0, 2_000, 97).selectExpr("int(id) id"), n=count_before()
    )
    assert dict(collect_sorted_rows(scanned_df)) == {
        row_id: row_id // 97 for row_id in range(0, 2_000, 97)
    }


def test_versions_are_deduplicated_and_numbered_latest_first(spark):
    df = spark.createDataFrame(generate_skewed_rows() * 2, SCHEMA)
    groups = group_sorted_rows(generate_skewed_rows())
    expected_numbered = [
        (*row, n) for group in groups for n, row in enumerate(reversed(group), 1)
    ]
    assert collect_sorted_rows(number_versions(df, ["key"], ["time", "id"])) == sorted(
        expected_numbered, key=repr
    )
    expected_latest = [group[-1] for group in groups]
    assert collect_sorted_rows(
        get_latest_by_key(df, ["key"], ["time", "id"])
    ) == sorted(expected_latest, key=repr)


def test_runs_span_slices_and_treat_null_as_a_value(spark):
    df = spark.createDataFrame(generate_skewed_rows(), SCHEMA)
    expected = []
    for group in group_sorted_rows(generate_skewed_rows()):
        runs = [list(run) for _, run in groupby(group, key=lambda row: row[3])]
        next_run_starts = [(run[0][3], run[0][1], run[0][2]) for run in runs[1:]] + [
            None
        ]
        expected += [
            (*run[0], n + 1, len(run), next_run_starts[n]) for n, run in enumerate(runs)
        ]
    runs = collapse_runs(df, GroupOrdering(df, ["key"], ["time", "id"]), ["value"])
    assert collect_sorted_rows(runs) == sorted(expected, key=repr)


def test_session_continues_when_gap_equals_threshold(spark):
    gaps = random.Random(0).choices([0, 30, 60, 61], weights=[9, 9, 9, 1], k=600)
    epoch_seconds = np.cumsum(gaps).tolist()
    events = [
        (datetime.fromtimestamp(second, timezone.utc), n)
        for n, second in enumerate(epoch_seconds)
    ]
    df = spark.createDataFrame(events, "time timestamp, id int")
    sessionized_df = sessionize(
        df, GroupOrdering(df, [], ["time", "id"]), gap_seconds=60
    )
    expected, session_start = {}, epoch_seconds[0]
    for row_id, gap in enumerate(gaps):
        expected[row_id] = session_start = (
            epoch_seconds[row_id] if gap > 60 else session_start
        )
    assert (
        dict(
            collect_sorted_rows(
                sessionized_df.selectExpr("id", "unix_seconds(session_start)")
            )
        )
        == expected
    )


def test_as_of_join_matches_latest_version_at_or_before_fact_time(spark):
    facts = generate_skewed_rows(1)
    versions = generate_skewed_rows(2)
    joined_df = join_as_of(
        spark.createDataFrame(facts, SCHEMA),
        spark.createDataFrame(
            versions * 2, "key string, since int, version int, price int"
        ),
        key="key",
        fact_time="time",
        version_time="since",
        tie_break="version",
        values=["version", "price"],
    )

    def get_effective_version(key, time) -> tuple:
        candidates = [
            v for v in versions if None not in (key, time, v[1]) and v[0] == key
        ]
        return max((v[1:] for v in candidates if v[1] <= time), default=(None,) * 3)[1:]

    assert collect_sorted_rows(joined_df) == sorted(
        [(*fact, *get_effective_version(*fact[:2])) for fact in facts], key=repr
    )


def test_ties_share_a_rank(spark):
    values = [random.Random(seed).randrange(300) for seed in range(900)]
    ranked_df = rank_descending(
        spark.createDataFrame(zip(values), "value int"), "value", "rank"
    )
    expected = [(value, 1 + sum(other > value for other in values)) for value in values]
    assert collect_sorted_rows(ranked_df) == sorted(expected, key=repr)


def test_quantile_interpolation_matches_numpy(spark):
    quantiles = {"least": 0.0, "median": 0.5, "p90": 0.9, "greatest": 1.0}
    df = spark.createDataFrame(generate_skewed_rows(), SCHEMA)
    stats_df = describe_groups(df, ["key"], "time", quantiles)
    expected = {}
    for group in group_sorted_rows(
        [row for row in generate_skewed_rows() if row[1] is not None]
    ):
        times = [row[1] for row in group]
        stats = [
            len(times),
            np.mean(times),
            *np.quantile(times, list(quantiles.values())),
        ]
        expected[group[0][0]] = pytest.approx(stats)
    assert {key: stats for key, *stats in collect_sorted_rows(stats_df)} == expected
