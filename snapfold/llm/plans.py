"""Predefined corpus jobs. Each takes a SparkSession and a data directory, and returns a DataFrame.

Each job reports an operator's results, with long texts replaced by digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from snapfold.llm.corpus import read_table
from snapfold.llm.decontamination import benchmark_overlap
from snapfold.llm.embeddings import embedding_groups
from snapfold.llm.line_runs import remove_common_lines
from snapfold.llm.near_duplicates import near_duplicate_groups
from snapfold.llm.packing import pack_documents
from snapfold.llm.repeats import remove_repeats
from snapfold.llm.toxicity import ToxicityModel, train_toxicity
from snapfold.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, apply_url_rules
from snapfold.llm.warc import list_records, read_chunks
from snapfold.llm.warc_writer import PAGE_ID_HEADER, write_archives
from snapfold.llm.words import WHITE_SPACE
from snapfold.workspace import new_scratch_path

# Default URL filter rules, as (verdict, host, path) tuples.
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)
TOXIC_FROM = 0.5


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group of exact and near duplicates, and whether it is kept."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def url_verdicts(
    spark: SparkSession, data_dir: str, rules: tuple = URL_RULES
) -> DataFrame:
    """Return each page's host, path, longest matching rule and verdict (``allow`` by default)."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, spark.createDataFrame(list(rules), RULE_SCHEMA)).drop(
        "url"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words removed as repeats, and a digest of the rest."""
    deduped = remove_repeats(read_table(spark, data_dir, "documents"))
    words = trim(regexp_replace("text", f"[{WHITE_SPACE}]+", " "))
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2(words, 256).alias("kept_sha256")
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count within its label, its component and whether it is kept."""
    return embedding_groups(read_table(spark, data_dir, "embeddings"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence and offset of each document piece, with a checksum of its token ids."""
    pieces = pack_documents(read_table(spark, data_dir, "documents")).pieces
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each page's record metadata."""
    folder = new_scratch_path(spark, "warc")
    header = PAGE_ID_HEADER.lower()
    write_archives(read_table(spark, data_dir, "pages"), folder)
    return list_records(read_chunks(spark, folder)).select(
        col("headers")[header].cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("original_headers")[header].cast("long").alias("refers_to"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words, with a summary of the matching items."""
    overlap = benchmark_overlap(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` falls in the 20% test split."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def corpus_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity classifier on the labelled documents, excluding the test split."""
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return train_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it was held out of training."""
    score = corpus_toxicity_model(spark, data_dir).score("text")
    scored = read_table(spark, data_dir, "documents").select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= TOXIC_FROM).cast("int"))


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of common lines removed, and a digest of the remaining text."""
    deduped = remove_common_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    digest = sha2(coalesce("text", lit("")), 256)
    return deduped.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))
