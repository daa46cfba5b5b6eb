"""Writers for the raw archive and quarantine. See ``snapfold.sources.archive`` for the layout."""

import math
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    get,
    inline,
    lit,
    octet_length,
    struct,
    when,
)

from snapfold.functions.json_text import STRICT_JSON, starts_with_array
from snapfold.functions.times import JSON_TIME_OPTIONS, instant, utc_month
from snapfold.session import temporary_sql_conf
from snapfold.sources.archive import (
    COMPACTED,
    INHERITED_BATCH_ID,
    MENDED,
    RECORD_SCHEMA,
    ArchiveRewrite,
    list_archive_files,
    list_archived_batches,
    align_to_record_schema,
    get_batch_folder,
    get_batch_id,
    read_archive_files,
    list_rewrites,
)
from snapfold.sources.documents import (
    DocumentSchema,
    get_rejected_records,
    parse_bodies,
)
from snapfold.storage import (
    join_path,
    exists,
    read_small_text,
    write_marker,
    write_small_text,
)

DEFAULT_FILE_BYTES = 256 << 20


def write_records(df: DataFrame, folder: str, mode: str = "errorifexists") -> None:
    """Align ``df`` to the archive record schema and write it as JSON Lines."""
    align_to_record_schema(df).write.mode(mode).options(**JSON_TIME_OPTIONS).json(
        folder
    )


def archive_batch(files: DataFrame, archive: str, batch_id: int) -> None:
    """Add a batch of landed files to the archive, with their original text and path."""
    write_records(files, get_batch_folder(archive, batch_id), "overwrite")


def is_archived(spark: SparkSession, archive: str, batch_id: int) -> bool:
    """Return whether a ``_SUCCESS`` marker shows that the batch was already fully archived."""
    return exists(spark, join_path(get_batch_folder(archive, batch_id), "_SUCCESS"))


def replace_records(files: DataFrame, archive: str) -> None:
    """Replace archived records with ``files``, matching on path. Drain the feed's stream first.

    Only the replacements are written. Superseded records are hidden from readers immediately and
    dropped by the next compaction.
    """
    spark = files.sparkSession
    next_batch_id = (
        max(list_archived_batches(spark, archive), default=INHERITED_BATCH_ID) + 1
    )
    repair = _allocate_rewrite(spark, archive, MENDED, next_batch_id)
    write_records(files, join_path(archive, repair.name))
    write_marker(spark, repair.marker(archive))


def _allocate_rewrite(
    spark: SparkSession, archive: str, kind: str, before: int
) -> ArchiveRewrite:
    """Allocate the next rewrite generation, skipping folders left by failed attempts."""
    latest = max(
        (rewrite.generation for rewrite in list_rewrites(spark, archive, kind)),
        default=0,
    )
    candidates = (
        ArchiveRewrite(kind, generation, before) for generation in count(latest + 1)
    )
    return next(
        rewrite
        for rewrite in candidates
        if not exists(spark, join_path(archive, rewrite.name))
    )


def write_quarantine(parsed: DataFrame, folder: str) -> None:
    """Write one row per body with rejected documents, with its source and rejection reasons."""
    get_rejected_records(parsed).write.mode("overwrite").parquet(folder)


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per rejected document, with its record, ``doc_index`` and ``reason``."""
    schema = f"{RECORD_SCHEMA}, rejects array<struct<doc_index:int,reason:string>>"
    quarantined = spark.read.schema(schema).parquet(folder, recursiveFileLookup=True)
    return quarantined.select("*", inline("rejects")).drop("rejects")


def compact_archive(
    spark: SparkSession, archive: str, schema: DocumentSchema, **options
) -> DataFrame:
    """Compact an archive with ``write_compacted``, commit it, and return the compacted records.

    Existing files are left in place. The stream can keep running: its latest batch is excluded,
    since a retry could still overwrite it.
    """
    compactions = list_rewrites(spark, archive, COMPACTED)
    prior_cutoffs = [
        rewrite.before
        for rewrite in compactions + list_rewrites(spark, archive, MENDED)
    ]
    cutoff = max([0, *prior_cutoffs, *list_archived_batches(spark, archive)])
    files = [
        file
        for file in list_archive_files(spark, archive)
        if get_batch_id(file) < cutoff
    ]
    compaction = _allocate_rewrite(spark, archive, COMPACTED, cutoff)
    target = join_path(archive, compaction.name)
    compacted = write_compacted(
        read_archive_files(spark, archive, files), target, schema, **options
    )

    non_batch_paths = [
        file.path for file in files if get_batch_id(file) == INHERITED_BATCH_ID
    ]
    sources = [path for path in non_batch_paths if not path.startswith(f"{COMPACTED}=")]
    sources += [
        read_small_text(spark, last.source_list(archive)) for last in compactions[-1:]
    ]
    write_small_text(spark, compaction.source_list(archive), "\0".join(sources))
    write_marker(spark, compaction.marker(archive))
    return compacted


def write_compacted(
    records: DataFrame,
    target: str,
    schema: DocumentSchema,
    time_field: str = "updated_at",
    file_bytes: int = DEFAULT_FILE_BYTES,
) -> DataFrame:
    """Write records to a new folder, in files of about ``file_bytes``, and read them back.

    Identical lines are deduplicated, keeping the first position and a count in ``copies``. Landed
    files with different paths stay separate, and invalid text is preserved. Output is partitioned
    by ``update_month``, derived from ``time_field`` when the body is a single accepted object.
    """
    spark = records.sparkSession
    records = align_to_record_schema(records)
    first_position = F.min(struct("archive_file", "line_id"))
    deduped = records.groupBy(
        "file_id", "file_path", "arrived_at", "body", "original"
    ).agg(
        first_position["archive_file"].alias("archive_file"),
        first_position["line_id"].alias("line_id"),
        F.sum(coalesce("copies", lit(1))).alias("copies"),
    )
    document = get("documents", 0)
    is_single_accepted = ~starts_with_array("body") & document["reason"].isNull()
    month = when(is_single_accepted, utc_month(instant(document["fields"][time_field])))
    with_month = parse_bodies(deduped, schema).select(
        *deduped.columns, month.alias("update_month")
    )

    avg_line_bytes = records.agg(avg(octet_length("body") + 1)).first()[0] or 1
    # Rebalancing writes each small month in one task and splits large months across tasks.
    with temporary_sql_conf(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": file_bytes}
    ):
        (
            with_month.hint("rebalance", "update_month")
            .write.partitionBy("update_month")
            .options(
                **JSON_TIME_OPTIONS,
                maxRecordsPerFile=math.ceil(file_bytes / avg_line_bytes),
            )
            .json(target)
        )
    return spark.read.schema(with_month.schema).options(**STRICT_JSON).json(target)
