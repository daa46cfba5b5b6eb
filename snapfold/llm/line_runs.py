"""Incremental deduplication of lines shared by many documents in a corpus."""

import re
import uuid
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_join,
    btrim,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    dense_rank,
    desc,
    get,
    inline,
    length,
    lit,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from snapfold import storage
from snapfold.llm.steps import stored, no_broadcast
from snapfold.llm.words import WHITE_SPACE, ascii_lower
from snapfold.operators.joins import null_safe_join
from snapfold.session import temporary_sql_conf, get_shuffle_partitions
from snapfold.workspace import new_scratch_path

# Line hashes use two longs, since 64-bit hashes would collide in a large corpus.
_HASH_COLUMNS = ["high", "low"]
_RUN_SCHEMA = "high bigint, low bigint, doc_id bigint, rank int"
_RUN_NAME = re.compile(r"level(\d+)-batches(\d+)to(\d+)-buckets(\d+)-\w+")
_DONE_MARKER = ".done"


class SortedRun(NamedTuple):
    """A table of line hashes, bucketed and sorted by hash, that covers a range of batches."""

    level: int
    first: int
    last: int
    buckets: int
    name: str


class LineIndex:
    """An index from lines to documents, stored in ``folder`` as LSM-style sorted runs.

    A line's key is its text, trimmed of whitespace and ASCII-lowercased. For each key of at least
    ``min_length`` characters, the runs store the ``min_documents`` largest document ids. That is
    enough to determine whether the line is common and which document retains it, so runs have no
    hot keys, and adding batches is idempotent and order-independent.

    Each batch is filtered against the existing runs with a sort-merge anti join, and the remaining
    rows are written as a level 0 run. When a level reaches ``fanout`` runs, they are compacted into
    one run at the next level. All runs use the same bucketing, so adding a batch does not shuffle
    them. A run is committed once its done marker is written, and the caller is responsible for
    deleting runs superseded by compaction. A folder supports one writer at a time. Each combination
    of ``min_documents`` and ``min_length`` has its own runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_documents: int = 3,
        min_length: int = 20,
        fanout: int = 3,
    ):
        if fanout < 2:
            raise ValueError("A merge takes at least two runs.")
        self._spark, self._fanout = spark, fanout
        self._min_documents = min_documents
        self._min_length = min_length
        self._folder = storage.join_path(
            folder, f"documents{min_documents}-length{min_length}"
        )

    def runs(self) -> list[SortedRun]:
        """Return the active runs, oldest first."""
        markers = storage.list_names(self._spark, self._folder, f"*{_DONE_MARKER}")
        names = [marker.removesuffix(_DONE_MARKER) for marker in markers]
        committed = [
            SortedRun(*map(int, _RUN_NAME.fullmatch(name).groups()), name)
            for name in names
        ]
        active: list[SortedRun] = []
        for run in sorted(committed, key=lambda run: (run.first, -run.level)):
            if not active or run.first > active[-1].last:
                active.append(run)
        return active

    def lines_of(self, docs: DataFrame) -> DataFrame:
        """Return distinct line hashes per non-null ``doc_id``, for ``add`` and ``strip``."""
        # Deduplicate before hashing: Spark uses a hash set for strings but compares structs pairwise.
        hashes = array_compact(
            self._hashes(array_distinct(_line_keys(_split_lines(col("text")))))
        )
        with_id = docs.filter(col("doc_id").isNotNull())
        return stored(
            with_id.select(inline(hashes), col("doc_id").cast("long")), "line-hashes"
        )

    def unsettled(self, lines: DataFrame) -> DataFrame:
        """Return the top document ids per hash in ``lines`` that could still change the index.

        A row is dropped if a run already has ``min_documents`` ids at least as large for its hash.
        """
        delta = self._largest(lines)
        for run in self.runs():
            cutoffs = self._read(run).filter(col("rank") == self._min_documents)
            is_redundant = [
                *(delta[name] == cutoffs[name] for name in _HASH_COLUMNS),
                delta.doc_id <= cutoffs.doc_id,
            ]
            delta = delta.join(cutoffs.hint("merge"), is_redundant, "anti")
        return delta

    def add(self, lines: DataFrame) -> None:
        """Index one batch of ``lines_of`` output and compact any level that becomes full."""
        runs = self.runs()
        batch_id = runs[-1].last + 1 if runs else 0
        buckets = runs[-1].buckets if runs else get_shuffle_partitions(self._spark)
        runs.append(self._write(self.unsettled(lines), 0, batch_id, batch_id, buckets))
        while (
            len(level_runs := [run for run in runs if run.level == runs[-1].level])
            >= self._fanout
        ):
            older, to_merge = (
                runs[: runs.index(level_runs[0])],
                runs[runs.index(level_runs[0]) :],
            )
            level = max(run.level for run in to_merge) + 1
            merged = self._write(
                self._merged(to_merge), level, to_merge[0].first, batch_id, buckets
            )
            runs = [*older, merged]

    def strip(self, docs: DataFrame, lines: DataFrame) -> DataFrame:
        """Remove from ``docs`` the common lines that also occur in a document with a larger id.

        ``lines`` must be the line hashes of ``docs``, already added to the index. Adds ``n_lines``
        (counted before removal) and ``n_dropped``, replacing any existing columns with those names.
        """
        line_stats = self._merged(self.runs()).groupBy(_HASH_COLUMNS)
        line_stats = line_stats.agg(
            F.max("doc_id").alias("keeper"), count("*").alias("holders")
        )
        common = line_stats.filter(col("holders") == self._min_documents)
        to_drop = null_safe_join(lines, common, _HASH_COLUMNS).filter(
            col("doc_id") < col("keeper")
        )
        sorted_hashes = sort_array(collect_set(struct(*_HASH_COLUMNS)))
        to_drop = to_drop.groupBy("doc_id").agg(sorted_hashes.alias("lost"))
        to_drop = to_drop.withColumn("strides", _binary_search_strides(F.size("lost")))

        rows = docs.select("doc_id", struct("*").alias("doc"))
        has_id = col("doc_id").isNotNull()
        joined = rows.filter(has_id).join(
            no_broadcast(stored(to_drop, "lost-lines")), "doc_id", "left"
        )
        rows = joined.unionByName(rows.filter(~has_id), allowMissingColumns=True)
        rows = rows.withColumn("lines", _split_lines(col("doc.text")))

        def null_if_dropped(line: Column, line_hash: Column) -> Column:
            return when(
                _sorted_array_contains(line_hash, "lost", "strides"), None
            ).otherwise(line)

        line_hashes = self._hashes(_line_keys(col("lines")))
        retained_lines = array_compact(zip_with("lines", line_hashes, null_if_dropped))
        rows = rows.withColumn("kept", when(col("lost").isNotNull(), retained_lines))
        result_columns = {
            "text": coalesce(array_join("kept", "\n"), "doc.text"),
            "n_lines": F.size("lines").cast("long"),
            "n_dropped": (F.size("lines") - F.size(coalesce("kept", "lines"))).cast(
                "long"
            ),
        }
        input_columns = docs.drop("n_lines", "n_dropped").columns
        columns = {name: col("doc")[name] for name in input_columns} | result_columns
        return rows.select([value.alias(name) for name, value in columns.items()])

    def _hashes(self, keys: Column) -> Column:
        """Hash each key, returning null for keys shorter than ``min_length``."""

        def hash_key(key: Column) -> Column:
            hash_parts = (
                xxhash64(lit(name), key).alias(name) for name in _HASH_COLUMNS
            )
            return when(length(key) >= self._min_length, struct(*hash_parts))

        return transform(keys, hash_key)

    def _largest(self, lines: DataFrame) -> DataFrame:
        """Return the top ids per hash with their ``rank``. The limit also applies pre-shuffle."""
        rank = dense_rank().over(
            Window.partitionBy(_HASH_COLUMNS).orderBy(desc("doc_id"))
        )
        ranked = lines.select(*_HASH_COLUMNS, "doc_id", rank.alias("rank"))
        return ranked.filter(col("rank") <= self._min_documents).distinct()

    def _merged(self, runs: list[SortedRun]) -> DataFrame:
        paths = [self._path(run.name) for run in runs]
        return self._largest(self._spark.read.schema(_RUN_SCHEMA).parquet(*paths))

    def _write(
        self, df: DataFrame, level: int, first: int, last: int, buckets: int
    ) -> SortedRun:
        table = f"line_run_{uuid.uuid4().hex}"
        name = f"level{level}-batches{first}to{last}-buckets{buckets}-{table}"
        writer = (
            df.write.format("parquet")
            .bucketBy(buckets, *_HASH_COLUMNS)
            .sortBy(*_HASH_COLUMNS)
        )
        with temporary_sql_conf(self._spark, {"spark.sql.shuffle.partitions": buckets}):
            writer.option("path", self._path(name)).saveAsTable(table)
        self._spark.sql(f"DROP TABLE {table}")
        storage.write_marker(self._spark, self._path(name + _DONE_MARKER))
        return SortedRun(level, first, last, buckets, name)

    def _read(self, run: SortedRun) -> DataFrame:
        """Read a run via a short-lived table, since Spark only supports bucketing on tables."""
        table = f"line_run_{uuid.uuid4().hex}"
        bucket_key = ", ".join(_HASH_COLUMNS)
        location = re.sub(r"[\\']", r"\\\g<0>", self._path(run.name))
        self._spark.sql(
            f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet CLUSTERED BY ({bucket_key}) "
            f"SORTED BY ({bucket_key}) INTO {run.buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            return self._spark.table(table)
        finally:
            self._spark.sql(f"DROP TABLE {table}")

    def _path(self, name: str) -> str:
        return storage.join_path(self._folder, name)


def _split_lines(text: Column) -> Column:
    return split(coalesce(text, lit("")), "\n")


def _line_keys(lines: Column) -> Column:
    trimmed = transform(lines, lambda line: btrim(line, lit(WHITE_SPACE)))
    return transform(trimmed, ascii_lower)


def _binary_search_strides(size: Column) -> Column:
    """Return the descending power-of-two strides for a binary search over ``size`` values."""
    bits = sequence(length(F.bin(size)) - 1, lit(0))
    return transform(bits, lambda bit: call_function("shiftleft", lit(1), bit))


def _sorted_array_contains(value: Column, array_col: str, strides_col: str) -> Column:
    """Test membership by binary search; ``array_contains`` would be quadratic in the line count."""

    def advance(index: Column, stride: Column) -> Column:
        return when(get(array_col, index + stride) <= value, index + stride).otherwise(
            index
        )

    return get(array_col, aggregate(strides_col, lit(0), advance)) == value


def remove_common_lines(docs: DataFrame, batches: int = 4, **options) -> DataFrame:
    """Remove common lines, retaining each only in the largest ``doc_id`` that contains it.

    Documents are split into ``batches`` and added, in descending id order, to a new ``LineIndex``
    configured with ``options``. Adds ``n_lines`` and ``n_dropped``. A null or empty text counts as
    one empty line and is left unchanged. Rows that share an id count as one document. Rows with a
    null id are neither indexed nor modified.
    """
    index = LineIndex(
        docs.sparkSession, new_scratch_path(docs.sparkSession, "line-runs"), **options
    )
    lines = index.lines_of(docs)
    probabilities = [i / batches for i in range(1, batches)]
    boundaries = (
        lines.approxQuantile("doc_id", probabilities, 0.01) if probabilities else []
    )
    for upper, lower in pairwise([None, *sorted(set(boundaries), reverse=True), None]):
        batch = lines if upper is None else lines.filter(col("doc_id") < upper)
        index.add(batch if lower is None else batch.filter(col("doc_id") >= lower))
    return index.strip(docs, lines)
