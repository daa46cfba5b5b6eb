"""Clean raw documents and pack them into training sequences: ``corpus_pipeline.py DATA OUTPUT``.

Each stage takes a SparkSession, the previous stage's output and the data directory. Every stage
except the last preserves its input columns, regardless of their names, and returns an empty
DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct, when

from snapfold.llm.corpus import read_table
from snapfold.llm.decontamination import drop_contaminated
from snapfold.llm.line_runs import remove_common_lines
from snapfold.llm.near_duplicates import drop_near_duplicates
from snapfold.llm.packing import pack_documents
from snapfold.llm.plans import TOXIC_FROM, corpus_toxicity_model
from snapfold.llm.steps import stored
from snapfold.session import build_session


def filter_toxic_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels in ``data_dir``.

    Null text is scored as an empty string.
    """
    return docs.filter(
        corpus_toxicity_model(spark, data_dir).score("text") < TOXIC_FROM
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines shared by at least three documents from all but one of those documents.

    All rows are kept, even if their text becomes empty. ``n_chars`` is recomputed for changed text.
    """
    passthrough = struct(docs.drop("text")["*"]).alias("others")
    deduplicated = remove_common_lines(docs.select("doc_id", "text", passthrough))
    columns = {name: col("others")[name] for name in docs.columns} | {
        "text": col("text")
    }
    if "n_chars" in columns:
        is_changed = col("n_dropped") > 0
        columns["n_chars"] = when(is_changed, length("text")).otherwise(
            columns["n_chars"]
        )
    return deduplicated.select([value.alias(name) for name, value in columns.items()])


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents containing a passage from the benchmark table. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def tokenize_and_pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each document's chunks with their token IDs and positions in the packed sequences."""
    return pack_documents(docs).pieces.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", filter_toxic_documents),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated_documents),
    ("packing", tokenize_and_pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, materializing each result as Parquet."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into sequences."
    )
    parser.add_argument(
        "data", help="the folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="a new Parquet folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
