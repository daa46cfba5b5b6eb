"""Readers for the raw archive.

An archive is a folder of JSON Lines files:

* ``batch=N/`` contains one ingested micro-batch as *records*: one object per line with the text in
  ``body``, source metadata, and the ``original`` bytes if they differ from that text.
* ``inherited=records/`` contains records imported from elsewhere.
* Any other file contains raw documents, one per line. These also count as inherited history.
* ``mended=G-N/`` contains repaired records that supersede all earlier ones with the same paths.
* ``compacted=G-N/`` contains the records of all batches below N and of the files in its manifest.
  It supersedes those inputs and compactions with a lower generation G, which can then be deleted.

The last two are visible to readers only once they have a commit marker.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    sha2,
    shiftleft,
    size,
    struct,
    timestamp_seconds,
    when,
    xxhash64,
)

from snapfold import storage
from snapfold.functions.json_text import STRICT_JSON
from snapfold.functions.times import instant
from snapfold.operators.joins import null_safe_join
from snapfold.sources.documents import (
    DocumentSchema,
    get_accepted_documents,
    parse_bodies,
)
from snapfold.sources.encodings import content_bytes
from snapfold.sources.intake import relative_file_path
from snapfold.storage import FileInfo

# Landed files populate the first three columns; inherited lines populate the next two.
RECORD_SCHEMA = (
    "file_id bigint, file_path string, arrived_at timestamp, archive_file string, line_id bigint, "
    "copies bigint, body string, original binary"
)
COMPACTED = "compacted"
MENDED = "mended"
INHERITED_RECORDS = "inherited=records"
# Sentinel returned by ``get_batch_id`` for files that do not belong to a batch.
INHERITED_BATCH_ID = -1

_RECORD_FOLDER = re.compile(f"(batch|{COMPACTED}|{MENDED}|inherited|update_month)=")
_BATCH_FOLDER = re.compile(r"batch=(\d+)(/|$)")
_ROWS_PER_TASK = 1 << 33
_NUMBER_BITS, _PLACE_BITS = 40, 21


class ArchiveRewrite(NamedTuple):
    """A compaction or repair of the records archived prior to batch ``before``."""

    kind: str
    generation: int
    before: int

    @property
    def name(self) -> str:
        """The name of the folder containing the rewritten records."""
        return f"{self.kind}={self.generation}-{self.before}"

    def marker(self, archive: str) -> str:
        """Return the path of the commit marker."""
        return storage.join_path(
            archive, f"_{self.kind}-{self.generation}-{self.before}"
        )

    def source_list(self, archive: str) -> str:
        """Return the path of the manifest listing a compaction's non-batch source files."""
        return storage.join_path(archive, self.name, "_sources")


def get_batch_folder(folder: str, batch_id: int) -> str:
    """Return the folder for a batch. Retries overwrite it, so they create no duplicates."""
    return storage.join_path(folder, f"batch={batch_id}")


def create_empty_records(spark: SparkSession) -> DataFrame:
    """Create an empty DataFrame with the archive record schema."""
    return align_to_record_schema(spark.range(0)).limit(0)


def align_to_record_schema(df: DataFrame) -> DataFrame:
    """Select and cast the ``RECORD_SCHEMA`` columns, filling missing ones with null."""
    fields = [field.split() for field in RECORD_SCHEMA.split(", ")]
    input_columns = {name: name for name in df.columns}
    columns = [
        f"{input_columns.get(name, 'NULL')}::{dtype} AS {name}"
        for name, dtype in fields
    ]
    return df.selectExpr(*columns)


def list_archived_batches(spark: SparkSession, archive: str) -> list[int]:
    """List the IDs of an archive's batch folders in ascending order."""
    names = storage.list_names(spark, archive, "batch=*")
    return sorted(int(name.partition("=")[2]) for name in names)


def list_rewrites(spark: SparkSession, archive: str, kind: str) -> list[ArchiveRewrite]:
    """List an archive's committed compactions or repairs, oldest first."""
    markers = storage.list_names(spark, archive, f"_{kind}-*")
    return sorted(
        ArchiveRewrite(kind, *map(int, name.split("-")[1:])) for name in markers
    )


def get_batch_id(file: FileInfo) -> int:
    """Return the ID of the batch that wrote a file from ``list_archive_files``."""
    return (
        int(match[1])
        if (match := _BATCH_FOLDER.match(file.path))
        else INHERITED_BATCH_ID
    )


def list_archive_files(spark: SparkSession, archive: str) -> list[FileInfo]:
    """List an archive's active files. The list is empty if the folder does not exist."""
    compactions = list_rewrites(spark, archive, COMPACTED)[-1:]
    active_rewrites = {
        rewrite.name for rewrite in compactions + list_rewrites(spark, archive, MENDED)
    }
    first_batch, superseded = 0, set()
    for compaction in compactions:
        manifest = storage.read_small_text(spark, compaction.source_list(archive))
        first_batch, superseded = compaction.before, set(manifest.split("\0"))

    def is_active_path(path: str) -> bool:
        if match := _BATCH_FOLDER.match(path):
            return int(match[1]) >= first_batch
        is_rewrite = path.startswith((f"{COMPACTED}=", f"{MENDED}="))
        return not is_rewrite or path.partition("/")[0] in active_rewrites

    files = storage.list_files(spark, archive, is_active_path)
    return [file for file in files if file.size and file.path not in superseded]


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """Read each archive line as a record. The result is empty if the folder does not exist."""
    return read_archive_files(spark, archive, list_archive_files(spark, archive))


def read_archive_files(
    spark: SparkSession, archive: str, files: Sequence[FileInfo]
) -> DataFrame:
    """Read the records in a subset of the files from ``list_archive_files``.

    Each raw line gets its path as ``archive_file`` and a ``line_id`` that increases within the file.
    """
    path = relative_file_path(spark, archive)
    records = create_empty_records(spark)

    def read_lines(names: list[str]) -> DataFrame:
        paths = [
            storage.escape_glob(storage.join_path(archive, name)) for name in names
        ]
        return spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)

    def read_records(names: list[str]) -> DataFrame:
        generation = (
            regexp_extract(path, rf"^{MENDED}=(\d+)", 1)
            .try_cast("int")
            .alias("mending")
        )
        record = inline(array(from_json("value", RECORD_SCHEMA, STRICT_JSON)))
        return read_lines(names).select(generation, record)

    if names := [file.path for file in files if _RECORD_FOLDER.match(file.path)]:
        records = read_records(names)
        if repaired := [name for name in names if name.startswith(MENDED)]:
            latest_repairs = (
                read_records(repaired)
                .groupBy("file_path")
                .agg(F.max("mending").alias("newest"))
            )
            records = null_safe_join(records, latest_repairs, ["file_path"], "left")
            records = records.filter(col("mending").eqNullSafe(col("newest")))
        records = records.drop("mending", "newest")
    if names := [file.path for file in files if not _RECORD_FOLDER.match(file.path)]:
        # A split has fewer lines than bytes, so IDs based on its offset never overlap the next split.
        row_index = monotonically_increasing_id() % _ROWS_PER_TASK
        raw_lines = read_lines(names).select(
            path.alias("archive_file"),
            (col("_metadata.file_block_start") + row_index).alias("line_id"),
            col("value").alias("body"),
        )
        records = records.unionByName(raw_lines, allowMissingColumns=True)
    return records


def origin_column() -> Column:
    """Build a struct of a document's provenance, used as a tiebreaker between versions.

    Landed files rank above inherited lines. Remaining ties are broken by file or line, then by
    position in the body. Arrival time and batch ID do not affect the ordering.
    """
    return struct(
        col("file_path").isNotNull().alias("landed"),
        "file_id",
        "file_path",
        "archive_file",
        "line_id",
        "doc_index",
    ).alias("origin")


def extract_history(parsed: DataFrame) -> DataFrame:
    """Extract model input from parsed records: each accepted document's fields and ``origin``."""
    return get_accepted_documents(parsed, keep=[origin_column()])


def replay_archive(
    spark: SparkSession, folder: str, schema: DocumentSchema
) -> DataFrame:
    """Reparse an archive's history with ``schema``, regardless of the schema used at ingestion."""
    return extract_history(parse_bodies(read_archive(spark, folder), schema))


def build_archive_inventory(records: DataFrame, schema: DocumentSchema) -> DataFrame:
    """List each landed file with its decompressed SHA-256, text and accepted document count."""
    accepted = F.filter("documents", lambda document: document["reason"].isNull())
    # Decompress before parsing to avoid holding parsed documents in memory during decompression.
    files = records.filter(col("file_path").isNotNull()).select(
        "file_id",
        "file_path",
        sha2(content_bytes(), 256).alias("content_sha256"),
        "body",
    )
    return parse_bodies(files, schema).select(
        *files.columns, size(accepted).cast("bigint").alias("accepted_documents")
    )


def extract_snapshots_with_ids(
    records: DataFrame, schema: DocumentSchema, time_field: str = "updated_at"
) -> DataFrame:
    """Return accepted documents with the ``snapshot_id`` and ``arrived_at`` that reports expect.

    IDs depend only on a document's origin, so they are stable across exports as the archive grows.
    For inherited lines, ``arrived_at`` falls back to ``time_field``, then to the Unix epoch.
    """
    documents = get_accepted_documents(
        parse_bodies(records, schema), keep=[origin_column(), "arrived_at"]
    )
    arrived_at = coalesce("arrived_at", instant(time_field), timestamp_seconds(lit(0)))
    return documents.select(
        _stable_id(), arrived_at.alias("arrived_at"), *schema.fields.names
    )


def _stable_id() -> Column:
    """Pack the ``origin`` type (two bits), file or line ID and document index into one ID.

    Packed IDs sort in ``origin`` order, so reports break ties the same way as published tables.
    Falls back to a hash if the origin has no ID of its own or does not fit in the available bits.
    """
    origin = col("origin")
    line_id = when(origin["archive_file"].isNull(), origin["line_id"])
    source_id = when(origin["landed"], origin["file_id"]).otherwise(line_id)
    bias = 1 << _NUMBER_BITS - 1
    range_size = 1 << _NUMBER_BITS + _PLACE_BITS
    in_range = source_id.between(-bias, bias - 1) & (
        origin["doc_index"] < 1 << _PLACE_BITS
    )
    local_id = when(
        in_range,
        range_size + shiftleft(source_id + bias, _PLACE_BITS) + origin["doc_index"],
    )
    local_id = local_id.otherwise(pmod(xxhash64(origin), range_size))
    return (local_id + origin["landed"].cast("bigint") * 2 * range_size).alias(
        "snapshot_id"
    )
