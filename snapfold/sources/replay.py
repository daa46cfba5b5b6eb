"""Replay a recorded feed unchanged into the landing zone to backfill a stream."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_substr,
    replace,
    sha2,
    timestamp_seconds,
    unix_seconds,
    when,
)

from snapfold import storage
from snapfold.functions.times import JSON_TIME_OPTIONS
from snapfold.sinks.archive import write_records
from snapfold.sources.archive import INHERITED_RECORDS
from snapfold.sources.intake import get_bundle_folder, get_receipt_folder
from snapfold.sources.landing import write_in_tasks

# Paths that are valid on every file system and not hidden from Spark. Only file names contain a
# dot, so they cannot collide with folder names.
_SAFE_FOLDERS_PATTERN = r"\A(?:[A-Za-z0-9][\w-]{0,99}/){0,8}"
_SAFE_NAME_PATTERN = r"[A-Za-z0-9][\w .+-]{0,199}"
_EXTENSION_PATTERN = r"(?:\.\w{1,10}){1,3}\z"


def split_by_arrival_time(df: DataFrame, num_splits: int) -> list[DataFrame]:
    """Split rows into ``num_splits`` consecutive ``arrived_at`` ranges of similar row count."""
    if num_splits == 1:
        return [df]
    arrival_seconds = unix_seconds("arrived_at")
    probabilities = [i / num_splits for i in range(1, num_splits)]
    boundaries = df.select(arrival_seconds.alias("arrival")).approxQuantile(
        "arrival", probabilities, 0.01
    )
    splits = []
    for boundary in boundaries:
        is_at_or_after = col("arrived_at") >= timestamp_seconds(lit(boundary))
        splits.append(df.filter(~is_at_or_after | col("arrived_at").isNull()))
        df = df.filter(is_at_or_after)
    return [*splits, df]


def land_files(files: DataFrame, data_root: str) -> int:
    """Write each row's ``body`` (text or bytes) to a separate file and return the file count.

    A receipt preserves each file's ID, path and arrival time for the archive. Paths that are
    non-portable, hidden or outside the root fall back to a hashed name with the same extension.
    """
    path = col("file_path")
    folder = regexp_substr(path, lit(rf"{_SAFE_FOLDERS_PATTERN}(?=[^/]*\z)"))
    fallback_path = concat(
        coalesce(folder, when(path.contains("/"), "unplaced/").otherwise("")),
        sha2(path, 256),
        coalesce(regexp_substr(path, lit(_EXTENSION_PATTERN)), lit(".file")),
    )
    is_safe_path = path.rlike(
        _SAFE_FOLDERS_PATTERN + _SAFE_NAME_PATTERN + _EXTENSION_PATTERN
    )
    landing_df = files.withColumn(
        "landed_path", when(is_safe_path, path).otherwise(fallback_path)
    )
    landing_df.drop("body").write.mode("append").parquet(get_receipt_folder(data_root))
    return write_in_tasks(landing_df, data_root)


def land_bundles(files: DataFrame, data_root: str) -> int:
    """Append recorded files as bundles under ``data_root`` and return the total bundle count."""
    files.write.mode("append").parquet(get_bundle_folder(data_root))
    return len(
        storage.list_names(
            files.sparkSession, get_bundle_folder(data_root), "*.parquet"
        )
    )


def land_json_lines(df: DataFrame, folder: str, min_files: int = 1) -> int:
    """Append typed rows to ``folder`` as JSON Lines files and return the total file count."""
    records_per_file = math.ceil(df.count() / min_files)
    df.write.mode("append").options(
        **JSON_TIME_OPTIONS, maxRecordsPerFile=records_per_file
    ).json(folder)
    return len(storage.list_names(df.sparkSession, folder, "*.json"))


def restore_archive(lines: DataFrame, folder: str) -> None:
    """Write recorded archive lines as plain JSON Lines files, ordered by ``line_id``.

    Embedded line feeds would split a record, so they are replaced with carriage returns, which
    JSON treats the same way.
    """
    sorted_df = lines.repartitionByRange("line_id").sortWithinPartitions("line_id")
    sorted_df.select(replace("body", lit("\n"), lit("\r"))).write.text(folder)


def restore_records(records: DataFrame, archive_path: str) -> None:
    """Write recorded files or lines to a new archive as records, preserving their IDs."""
    write_records(records, storage.join_path(archive_path, INHERITED_RECORDS))
