"""Edge-case tests for column expressions."""

import math
from datetime import date, datetime

from pyspark.sql.functions import array_size, struct
from snapfold.functions.json_text import split_json_documents
from snapfold.functions.money import amount_cents, to_cents
from snapfold.functions.paths import glob_base_dir, matches_pattern
from snapfold.functions.times import instant, utc_date, utc_hour, utc_month, utc_week
from snapfold.models.snapshots import status_to_stage, stage_to_status
from tests.comparison import collect_sorted_rows


def evaluate_expression(spark, expression, values, value_type="string") -> list:
    """Evaluate ``expression`` with each value as column ``x``, returning results in input order."""
    df = spark.createDataFrame(list(enumerate(values)), f"place int, x {value_type}")
    results = dict(collect_sorted_rows(df.select("place", expression)))
    return [results[index] for index in range(len(results))]


def assert_expression_results(
    spark, expression, expected: dict, value_type="string"
) -> None:
    assert (
        dict(
            zip(expected, evaluate_expression(spark, expression, expected, value_type))
        )
        == expected
    )


def test_parses_timestamps_with_fractional_seconds_and_offsets(spark):
    expected = {
        "2024-03-01T10:00:00Z": datetime(2024, 3, 1, 10),
        "2024-03-01T10:00:00.7Z": datetime(2024, 3, 1, 10, 0, 0, 700_000),
        "2024-03-01T10:00:00.000001-03:00": datetime(2024, 3, 1, 13, 0, 0, 1),
        "2024-03-01T01:00:00+05:30": datetime(2024, 2, 29, 19, 30),
    }
    assert_expression_results(spark, instant("x"), expected)


def test_invalid_timestamps_parse_to_null(spark):
    invalid = [
        None,
        "",
        "2024-03-01",
        "2024-03-01T10:00:00",
        "2024-03-01 10:00:00Z",
        " 2024-03-01T10:00:00Z",
        "2024-03-01T10:00:00Z\n",
        "2024-03-01T10:00:00.1234567Z",
        "2024-03-01T10:00:00+0530",
        "2023-02-29T10:00:00Z",
        "2024-03-01T24:00:00Z",
        "2024-13-01T25:61:00.000Z",
    ]
    assert_expression_results(spark, instant("x"), dict.fromkeys(invalid))


def test_truncates_timestamps_to_utc_periods(spark):
    periods = struct(
        *[func(instant("x")) for func in (utc_hour, utc_date, utc_week, utc_month)]
    )
    expected = {
        "2024-03-31T23:59:59.999999Z": (
            datetime(2024, 3, 31, 23),
            date(2024, 3, 31),
            date(2024, 3, 25),
            date(2024, 3, 1),
        ),
        "1969-12-31T23:59:59.5Z": (
            datetime(1969, 12, 31, 23),
            date(1969, 12, 31),
            date(1969, 12, 29),
            date(1969, 12, 1),
        ),
    }
    assert_expression_results(spark, periods, expected)


def test_to_cents_rounds_half_away_from_zero(spark):
    expected = {19.99: 1999, 1.005: 101, -2.675: -268, 0.004: 0, 1e15: 10**17}
    null_cases = dict.fromkeys([None, math.nan, math.inf, -math.inf, 1e300])
    assert_expression_results(spark, to_cents("x"), expected | null_cases, "double")


def test_amount_defaults_to_zero_for_missing_inputs_but_not_on_overflow(spark):
    expected = {(3, 0.335): 102, (-1, 2.0): -200, (None, 2.0): 0, (2, math.nan): 0}
    expected |= {(2, None): 0, (2, -math.inf): 0, (0, 1e300): 0}
    expected |= {(2**62, 9.0): 900 * 2**62, (-1, 1e300): -(10**24)}
    assert_expression_results(
        spark, amount_cents("x.q", "x.p"), expected, "struct<q:bigint,p:double>"
    )


def test_glob_is_case_sensitive_and_does_not_cross_directories(spark):
    matching = ["input/a.json", "input/.json", "input/a b\n.json"]
    non_matching = [
        "input/held/a.json",
        "input/a.JSON",
        "x/input/a.json",
        "input/ajson",
    ]
    non_matching.append("input/a.json\n")
    expected = dict.fromkeys(matching, True) | dict.fromkeys(non_matching, False)
    assert_expression_results(spark, matches_pattern("x", "input/*.json"), expected)


def test_glob_supports_alternation_and_character_classes(spark):
    expected = {"web/1a.json": True, "app-2/9-.json": True, "web/xa.json": False}
    expected |= {"web/1x.json": False, "web/1/.json": False, "shop/1a.json": False}
    assert_expression_results(
        spark, matches_pattern("x", "{web,app-*}/[0-9][!x].json"), expected
    )


def test_glob_base_dir_ends_before_first_wildcard():
    patterns = ["input/*.json", "a/b/day-??/*.json", "*.json"]
    assert [glob_base_dir(pattern) for pattern in patterns] == ["input", "a/b", ""]


def test_split_json_documents_requires_well_formed_body(spark):
    counts = {
        '{"a": 1}': 1,
        ' \r\n{"_seal": [1]}\n': 1,
        "[]": 0,
        ' [{}, {"a": "]"}] ': 2,
    }
    # Synthetic, deliberately malformed bodies.
    malformed = [
        "",
        " \n",
        "null",
        "1",
        '"{}"',
        "{",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{}]]",
    ]
    malformed += [
        "{}],[{}",
        "[{}],[]",
        "[null]",
        "[{}, 1]",
        '["{}"]',
        "[[{}]]",
        "{'a': 1}",
    ]
    malformed += ['{"a": NaN}', '{"a": 01}', '{"a": "\t"}', '{"a": "\\x"}', '{"a": 1,}']
    assert_expression_results(
        spark, array_size(split_json_documents("x")), counts | dict.fromkeys(malformed)
    )


def test_status_to_stage_requires_exact_match(spark):
    expected = {
        "PRE-ORDER": "PRE-ORDER",
        "CANCELED": "CANCELED",
        "paid": None,
        None: None,
    }
    assert_expression_results(spark, stage_to_status(status_to_stage("x")), expected)
