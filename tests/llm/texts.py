"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that operators use internally.
CONFLICTING_COLUMNS = (
    "id group label key lines kept lost doc digest token words score others n_lines text_hash a.b"
).split()


def random_words(seed: int, count: int, vocabulary: int = 5000) -> list[str]:
    """Generate ``count`` random words from a vocabulary of the given size."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def replace_random_words(words: list[str], seed: int, edits: int) -> list[str]:
    """Return ``words`` with ``edits`` random entries replaced by unique out-of-vocabulary words."""
    indices = set(random.Random(seed).sample(range(len(words)), edits))
    return [
        f"e{seed}x{index}" if index in indices else word
        for index, word in enumerate(words)
    ]


def table(
    spark: SparkSession, rows: Iterable[tuple], **types: pa.DataType
) -> DataFrame:
    """Create a DataFrame from ``rows`` with at most two partitions."""
    records = [dict(zip(types, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(types))
    ).coalesce(2)


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    """Add any missing ``CONFLICTING_COLUMNS``, each with its own name as a literal value."""
    literals = [
        lit(name).alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in rows.columns
    ]
    return rows.select("*", *literals)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and the conflicting columns."""
    return with_conflicting_columns(
        table(spark, rows, doc_id=pa.int64(), text=pa.string())
    )


def expected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
