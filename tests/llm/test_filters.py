"""Tests for URL rules, benchmark overlap and toxicity against brute force and held-out labels."""

import random
import re
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from snapfold.llm import bloom, plans
from snapfold.llm.cascade import build_cascade
from snapfold.llm.corpus import read_table
from snapfold.llm.decontamination import benchmark_overlap, drop_contaminated
from snapfold.llm.toxicity import train_toxicity
from snapfold.llm.url_filter import apply_url_rules
from tests.comparison import collect_sorted_rows
from tests.llm.texts import (
    documents,
    replace_random_words,
    random_words,
    table,
    with_conflicting_columns,
)


def test_cascade_is_exact_with_undersized_bloom_filters(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_BITS", 1 << 13)
    universe = spark.range(20_000, numPartitions=2).select(
        col("id").cast("string").alias("key")
    )
    cascade = build_cascade(universe.where(col("key").endswith("7")), universe)
    keys = list(map(str, range(20_000)))
    assert cascade.holds(pa.array(keys)).tolist() == [key.endswith("7") for key in keys]
    assert len(cascade.levels) > 3


def make_rules_df(spark, rules):
    return table(spark, rules, verdict=pa.string(), host=pa.string(), path=pa.string())


@pytest.mark.parametrize(
    "rules_per_cascade", [1000, 15], ids=["one cascade", "several"]
)
def test_applies_longest_matching_url_rule(spark, rules_per_cascade):
    hosts = [
        "test",
        "a.test",
        "ba.test",
        "b.a.test",
        "c.b.a.test",
        "a.example",
        "É.example",
    ]
    paths = ["", "/", "/x", "/x/", "/x/y z", "/X/", "/é/"]
    rules = random.Random(0).sample(list(product(["allow", "block"], hosts, paths)), 25)
    host_paths = list(
        product([*hosts, "", "a.test:80", "d.c.b.a.test"], [*paths, "/x/" * 9000])
    )
    urls = {
        f"http://{host.replace('a', 'A')}{path}{suffix}": (host, path)
        for (host, path), suffix in product(
            host_paths, ["", "?to=http://a.test/x/", "#/x"]
        )
    }
    urls |= dict.fromkeys([None, "", "a.test/x/"], ("", ""))

    def build_expected_row(url: str | None) -> tuple:
        host, path = urls[url]
        matches = [
            (len(rule_host + prefix), len(rule_host), verdict, rule_host + prefix)
            for verdict, rule_host, prefix in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(prefix)
        ]
        *_, verdict, rule = max(matches, default=("neither", None))
        return url, "key", host, path, rule, verdict

    invalid_rules = [
        ("block", None, "/"),
        ("block", "", ""),
        (None, "test", "/"),
        ("block", "te", "st"),
    ]
    pages = with_conflicting_columns(table(spark, zip([*urls, *urls]), url=pa.string()))
    rules_df = make_rules_df(spark, [*rules, *rules, *invalid_rules])
    result = apply_url_rules(
        pages.withColumn("host", lit(1)), rules_df, "neither", rules_per_cascade
    )
    actual = collect_sorted_rows(
        result.select("url", "key", "host", "path", "rule", "verdict")
    )
    assert actual == sorted(map(build_expected_row, [*urls, *urls]), key=repr)
    assert not re.search(
        "Join|Exchange", result._jdf.queryExecution().executedPlan().toString()
    )


def test_uses_default_verdict_without_rules(spark):
    pages = table(spark, [("http://a.test/x",)], url=pa.string())
    result = apply_url_rules(pages, make_rules_df(spark, []))
    assert collect_sorted_rows(result) == [
        ("http://a.test/x", "a.test", "/x", None, "allow")
    ]


def make_benchmark_df(spark, items):
    return with_conflicting_columns(
        table(spark, items, item_id=pa.string(), text=pa.string())
    )


def expected_overlap(
    rows: list[tuple], items: list[tuple], containment: float
) -> list[tuple]:
    def tokenize(text: str | None) -> list[bytes]:
        return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())

    def get_shingles(words: list[bytes]) -> set[tuple]:
        return {
            (start, *words[start : start + 3])
            for start in range(max(len(words) - 2, 1))
        }

    passages = [
        (item_id, min(len(words), 10), get_shingles(words[start : start + 10]))
        for item_id, text in items
        if (words := tokenize(text))
        for start in range(max(len(words) - 9, 1))
    ]
    result = []
    for doc_id, text in rows:
        words, hit_positions, matched_ids = tokenize(text), set(), set()
        for size, start in product(
            {size for _, size, _ in passages}, range(len(words))
        ):
            window = (
                get_shingles(words[start : start + size])
                if start + size <= len(words)
                else set()
            )
            for item_id, passage_size, passage in passages:
                if passage_size == size and len(passage & window) >= containment * len(
                    passage
                ):
                    hit_positions.update(range(start, start + size))
                    matched_ids.add(item_id)
        result.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                tuple(sorted(matched_ids - {None})),
            )
        )
    return sorted(result, key=repr)


@pytest.mark.parametrize("containment", [1.0, 0.6])
def test_detects_benchmark_passages_at_any_offset(spark, containment):
    question = random_words(1, 30)
    repetitive = random_words(2, 40, vocabulary=3)
    items = [
        ("q", " ".join(question)),
        ("q", " ".join(question)),
        ("dense", " ".join(repetitive)),
    ]
    items += [
        ("shared", ", ".join(question[5:17])),
        (None, " ".join(random_words(3, 10))),
    ]
    items += [
        ("one", "Éclair!"),
        ("two", "x_1"),
        ("five", "a b a b a"),
        ("no", "?!"),
        ("no", None),
    ]
    word_lists = [question[n : n + 8 + n % 4] for n in range(22)]
    word_lists += [
        random_words(n, n)
        + replace_random_words(question, n, n % 4)
        + random_words(n, 9)
        for n in range(12)
    ]
    word_lists += [random_words(n, 200, vocabulary=3) for n in range(9)] + [
        random_words(9, 20_000) + question
    ]
    texts = [
        *map(" ".join, word_lists),
        "-\n".join(question).upper(),
        " ".join(random_words(3, 12)),
    ]
    texts += [None, "", "éclair", "ÉCLAIR x 1 x", "a b a b", "b a b a b a b a"]
    rows = [
        *enumerate(texts),
        (2, texts[2]),
        (2, "clean"),
        (None, texts[3]),
        (None, "clean"),
    ]

    actual = benchmark_overlap(
        documents(spark, rows),
        make_benchmark_df(spark, items),
        min_containment=containment,
    )
    expected = expected_overlap(rows, items, containment)
    assert (
        collect_sorted_rows(actual.select("doc_id", "n_words", "n_hit", "item_ids"))
        == expected
    )


def test_only_contaminated_rows_are_dropped(spark):
    clean_rows = [(1, "no leak"), (2, None), (None, "none here"), (1, "no leak")]
    docs = documents(
        spark, [*clean_rows, (1, "The answer."), (None, "so THE answer is")]
    )
    result = drop_contaminated(docs, make_benchmark_df(spark, [("a", "the answer")]))
    assert collect_sorted_rows(result) == collect_sorted_rows(
        documents(spark, clean_rows)
    )


def make_labels_df(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())
    )


def score_texts(spark, model, texts: list) -> list[float]:
    scored = documents(spark, enumerate(texts)).select("doc_id", model.score("text"))
    return [score for _, score in sorted(scored.collect())]


def test_classifier_handles_spelling_variants_and_scores_full_text(spark):
    # The insult is made up for this test.
    insult = "grûmblefratz"
    rows = [
        (n, " ".join(random_words(n, 30) + [insult] * (n % 4 == 0))) for n in range(200)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(200)]
    docs = documents(spark, [*rows, rows[0], (201, None), (202, ""), (None, insult)])
    edge_case_labels = [
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (201, 0),
        (202, 0),
        (999, 1),
    ]
    model = train_toxicity(docs, make_labels_df(spark, labels + edge_case_labels))

    long_text = " ".join(random_words(1, 100_000))
    texts = [None, "", " ".join(random_words(777, 30)), f"you {insult.upper()}ES!"]
    texts += [long_text, f"{long_text} {insult}"]
    null, empty, clean, toxic, long_clean, long_toxic = score_texts(spark, model, texts)
    assert 0 < null == empty < 0.5 and clean < 0.5 < toxic <= 1
    assert long_clean < long_toxic


@pytest.mark.parametrize(
    "labels, is_toxic", [([], False), ([(1, 0)], False), ([(1, 1)], True)]
)
def test_score_is_constant_for_single_class_or_empty_labels(spark, labels, is_toxic):
    model = train_toxicity(
        documents(spark, [(1, "some words")]), make_labels_df(spark, labels)
    )
    (score,) = set(score_texts(spark, model, ["some words", "others", None]))
    assert (score >= 0.5) == is_toxic


def test_classifier_recall_and_precision_on_held_out_documents(spark, recorded):
    data_dir = str(recorded / "sf0.1")
    scored = plans.toxicity_scores(spark, data_dir).where("held_out")
    results = scored.join(read_table(spark, data_dir, "labels"), "doc_id").toPandas()
    true_positives = (results.predicted * results.toxic).sum()
    assert (
        true_positives >= 0.85 * results.toxic.sum()
        and true_positives >= 0.95 * results.predicted.sum()
    )
