"""Tests for the built-in corpus jobs and the corpus pipeline on recorded and empty tables."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from snapfold.llm import definitions, plans
from snapfold.llm.steps import stored
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.llm.texts import documents, random_words

TABLES = ("documents", "labels", "benchmark", "pages", "embeddings")
SQL_BY_PLAN = {
    plans.url_verdicts: definitions.URL_VERDICTS_SQL,
    plans.repeated_passages: definitions.REPEATED_PASSAGES_SQL,
    plans.archived_pages: definitions.ARCHIVED_PAGES_SQL,
    plans.benchmark_contamination: definitions.BENCHMARK_CONTAMINATION_SQL,
    plans.common_lines: definitions.COMMON_LINES_SQL,
}


@pytest.mark.parametrize("plan", SQL_BY_PLAN)
def test_plan_matches_reference_sql(spark, recorded, plan):
    data_dir = str(recorded / "sf0.01")
    assert_matches_sql(plan(spark, data_dir), data_dir, SQL_BY_PLAN[plan])


@pytest.mark.parametrize(
    "plan",
    [
        plans.url_verdicts,
        plans.repeated_passages,
        plans.archived_pages,
        plans.near_duplicate_vectors,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, recorded, tmp_path, plan):
    for file in map("{}.parquet".format, TABLES):
        pq.write_table(
            pq.read_schema(recorded / "sf0.001" / file).empty_table(), tmp_path / file
        )
    assert plan(spark, str(tmp_path)).collect() == []


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    def make_text(seed: int, *extra_lines: str) -> str:
        return "\n".join([" ".join(random_words(seed, 40)), *extra_lines])

    # The insult is made up for this test.
    insult = "grumblefratz"
    footer = make_text(1000)
    question = make_text(1001)
    rows = [(n, make_text(n, *[insult] * (n % 4 == 0))) for n in range(100)]
    # Doc 101 duplicates doc 1 only after footer removal. Doc 105 is dropped as toxic first, so it
    # is not the document that retains the footer.
    rows += [
        (101, make_text(1, footer)),
        (102, footer),
        (103, make_text(103, footer)),
        (106, None),
    ]
    rows += [
        (104, make_text(104, question)),
        (105, make_text(105, insult, insult, footer)),
        (None, "no id"),
    ]
    docs = documents(spark, [*rows, rows[2]]).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = {"doc_id": range(100), "toxic": [int(n % 4 == 0) for n in range(100)]}
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [question]}), tmp_path / "benchmark.parquet"
    )

    df, expected_ids = docs, {doc_id for doc_id, _ in rows}
    dropped_by_stage = [{*range(0, 100, 4), 105}, set(), {101, 106}, {104}]
    for (name, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_by_stage):
        df, expected_ids = (
            stored(stage(spark, df, str(tmp_path)), name),
            expected_ids - dropped_ids,
        )
        assert (
            df.dtypes == docs.dtypes
            and {row.doc_id for row in df.collect()} == expected_ids
        )
    texts = {**dict(rows), 102: ""}
    expected = documents(spark, [(doc_id, texts[doc_id]) for doc_id in expected_ids])
    assert collect_sorted_rows(df) == collect_sorted_rows(
        expected.withColumn("n_chars", length("text"))
    )
    packed = corpus_pipeline.tokenize_and_pack(spark, df, str(tmp_path))
    assert collect_sorted_rows(packed.select("doc_id")) == collect_sorted_rows(
        df.select("doc_id")
    )
