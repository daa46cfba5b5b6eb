"""Tests for repeated passage and common line removal against brute-force implementations."""

import random
from collections import defaultdict

import pytest

from snapfold.llm.line_runs import LineIndex, remove_common_lines
from snapfold.llm.repeats import remove_repeats
from tests.comparison import collect_sorted_rows
from tests.llm.texts import documents, replace_random_words, random_words


def expected_remaining_words(rows: list[tuple], width: int) -> list[tuple]:
    tokenized = [
        (doc_id, tuple((text or "").encode().split())) for doc_id, text in rows
    ]
    min_id_by_window = {}
    for doc_id, words in sorted(row for row in tokenized if row[0] is not None):
        for start in range(len(words) - width + 1):
            min_id_by_window.setdefault(words[start : start + width], doc_id)
    result = []
    for doc_id, words in tokenized:
        removed_indices = set()
        for start in range(len(words) - width + 1):
            if (
                doc_id is not None
                and min_id_by_window[words[start : start + width]] < doc_id
            ):
                removed_indices.update(range(start, start + width))
        remaining = [
            word for index, word in enumerate(words) if index not in removed_indices
        ]
        result.append((doc_id, len(words), len(removed_indices), remaining))
    return sorted(result, key=repr)


def assert_remaining_words_match(spark, rows: list[tuple], width: int) -> None:
    result = remove_repeats(documents(spark, rows), width).collect()
    actual = [
        (r.doc_id, r.n_words, r.n_removed, r.text.encode().split()) for r in result
    ]
    assert sorted(actual, key=repr) == expected_remaining_words(rows, width)


def test_removes_repeats_of_at_least_fifty_words_at_any_offset(spark):
    word_lists = []
    for offset in range(26):
        for size in (49, 50):
            passage = random_words(1000 * size + offset, size)
            word_lists += [
                random_words(offset, offset) + passage + ["one"],
                ["x", *passage, "other"],
            ]
    common = random_words(7, 70)
    long_doc = random_words(8, 30_000)
    word_lists += [
        random_words(300 + n, n) + common[n % 30 :] + random_words(400 + n, n % 5)
        for n in range(60)
    ]
    word_lists += [
        long_doc,
        replace_random_words(long_doc, 1, 200),
        ["la"] * 300,
        ["la"] * 60,
        *[random_words(9, 90)] * 20,
    ]
    rng = random.Random(0)
    texts = [
        "".join(w + rng.choice([" ", "\n", " \x0b\t"]) for w in words)
        for words in word_lists
    ]
    texts += [None, "", " ", " ".join(common), " ".join(common).upper()]
    repeated = (-1, " ".join(random_words(10, 60) * 2))
    assert_remaining_words_match(
        spark, [*enumerate(texts), repeated, repeated, (None, texts[3])], 50
    )


@pytest.mark.parametrize("width, vocabulary", [(7, 6), (12, 2), (4, 30)])
def test_finds_all_repeats_when_blocks_occur_in_many_contexts(spark, width, vocabulary):
    rows = [
        (n * 37 % 101, " ".join(random_words(n, n % 70, vocabulary)))
        for n in range(100)
    ]
    assert_remaining_words_match(spark, rows, width)


def test_reports_maximal_repeat_with_source_and_preserves_whitespace(spark):
    passage = " ".join(random_words(1, 137))
    rows = [(1, f"a b c {passage} d"), (2, f" e\n\n{passage}  f\tg\n")]
    result = remove_repeats(documents(spark, rows)).filter("doc_id = 2")
    assert collect_sorted_rows(result) == [
        (2, " e\n\nf\tg\n", 140, 137, ((1, 138, 1, 3),))
    ]


def expected_remaining_lines(rows: list[tuple]) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)] |= {doc_id} - {None}

    def should_keep(doc_id: int | None, line: str) -> bool:
        doc_ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) < 20
            or len(doc_ids) < 3
            or doc_id in (None, max(doc_ids))
        )

    result = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        remaining = [line for line in lines if should_keep(doc_id, line)]
        result.append(
            (
                doc_id,
                text and "\n".join(remaining),
                len(lines),
                len(lines) - len(remaining),
            )
        )
    return sorted(result, key=repr)


@pytest.fixture(scope="module")
def line_rows() -> list[tuple]:
    rng = random.Random(0)
    pool = [" ".join(random_words(seed, 6)) for seed in range(120)]
    pool += ["é" * 19, "é" * 20, "É" * 20, "Aé" * 10, "aé" * 10, "", " " + pool[0]] * 2
    formatters = [str, str, str.upper, " {}\r".format, "\x0b{}\t".format]

    def make_text(index: int) -> str:
        lines = [rng.choice(formatters)(rng.choice(pool)) for _ in range(index % 9)]
        footer = ["a footer on every third page"] * (index % 3 == 0)
        return "\n".join(lines + lines[:1] + footer)

    rows = [(index * 37 % 101 - 20, make_text(index)) for index in range(90)]
    return [
        *rows,
        rows[5],
        rows[5],
        (None, rows[6][1]),
        (200, None),
        (201, "x" * 30 + "\n" * 9999),
    ]


def test_keeps_common_lines_only_in_document_with_highest_id(spark, line_rows):
    docs = documents(spark, line_rows)
    result = remove_common_lines(docs)
    assert collect_sorted_rows(
        result.select("doc_id", "text", "n_lines", "n_dropped")
    ) == expected_remaining_lines(line_rows)
    assert result.columns == [*docs.drop("n_lines").columns, "n_lines", "n_dropped"]


def test_removes_only_common_lines_from_long_documents(spark):
    lines = [f"line number {number} of a long log" for number in range(60_000)]
    rows = [(step, "\n".join(lines[::step])) for step in (1, 2, 3, 5)]
    result = remove_common_lines(documents(spark, rows), batches=1)
    assert collect_sorted_rows(
        result.select("doc_id", "text", "n_lines", "n_dropped")
    ) == expected_remaining_lines(rows)


def test_line_index_handles_out_of_order_batches_replays_and_restarts(
    spark, tmp_path, line_rows
):
    def open_index() -> LineIndex:
        return LineIndex(spark, str(tmp_path / "it's here"), fanout=2)

    docs = documents(spark, line_rows)
    lines = open_index().lines_of(docs)
    for shard in (1, 0, 1, 2, 3):
        open_index().add(lines.filter(f"pmod(doc_id, 4) = {shard}"))
    assert [run[:3] for run in open_index().runs()] == [(2, 0, 3), (0, 4, 4)]
    result = (
        open_index().strip(docs, lines).select("doc_id", "text", "n_lines", "n_dropped")
    )
    assert collect_sorted_rows(result) == expected_remaining_lines(line_rows)

    late_docs = documents(
        spark, [(-99, "a footer on every third page\na line that is new to the runs")]
    )
    updates = open_index().unsettled(open_index().lines_of(late_docs))
    plan = updates._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("SortMergeJoin"), plan.count("Exchange"), updates.count()) == (
        2,
        1,
        1,
    )
