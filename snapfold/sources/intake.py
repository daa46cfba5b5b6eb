"""Readers for the input formats that land under a data root.

An ``Intake`` reads the files matching a pattern into rows of ``file_id``, ``file_path`` (relative
to the root), ``arrived_at`` and ``body``, which holds the raw bytes. Pass ``spark.readStream`` to
stream new files, or ``spark.read`` for a batch read of all landed files.

Spark ignores names that start with a dot or an underscore. Upload under such a name and rename
when done, since each path is read only once.
"""

from collections.abc import Callable
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_replace,
    regexp_substr,
    replace,
    struct,
    substr,
    substring_index,
    timestamp_millis,
    url_decode,
)
from pyspark.sql.streaming import DataStreamReader

from snapfold import storage
from snapfold.functions.paths import compile_pattern, glob_base_dir, matches_pattern
from snapfold.session import get_shuffle_partitions

LANDED_FILE_SCHEMA = (
    "file_id bigint, file_path string, arrived_at timestamp, body string"
)
_RECEIPT_COLUMNS = ("file_id", "file_path", "arrived_at")
_RECEIPT_SCHEMA = (
    "landed_path string, file_id bigint, file_path string, arrived_at timestamp"
)

Reader = DataFrameReader | DataStreamReader
Intake = Callable[[SparkSession, Reader, str, str], DataFrame]


def read_whole_files(
    spark: SparkSession, reader: Reader, data_root: str, pattern: str
) -> DataFrame:
    """Read each file as a single body, which may span multiple lines.

    ``arrived_at`` is the file's modification time. If its name starts with a number and a hyphen,
    as in ``1042-order.json``, that number is its ``file_id``.
    """
    binary_reader = reader.format("binaryFile").schema(
        "path string, modificationTime timestamp, length bigint, content binary"
    )
    return _load_files(
        spark, binary_reader, data_root, pattern, col("content").cast("string")
    )


def read_json_lines(
    spark: SparkSession, reader: Reader, data_root: str, pattern: str
) -> DataFrame:
    """Read each line as a separate body. Large files are split across tasks."""
    text_reader = reader.format("text").option("lineSep", "\n")
    return _load_files(spark, text_reader, data_root, pattern, col("value"))


def read_file_bundles(
    spark: SparkSession, reader: Reader, data_root: str, pattern: str
) -> DataFrame:
    """Read files packed as Parquet rows in ``bundles/``, each with its own ID and arrival time.

    Use this format for feeds with too many small files to list. The pattern applies to the
    ``file_path`` column, and each batch reads whole bundles.
    """
    folder = get_bundle_folder(data_root)
    storage.make_folder(spark, folder)
    files = reader.schema(LANDED_FILE_SCHEMA).parquet(folder)
    return files.filter(matches_pattern("file_path", pattern))


def get_bundle_folder(data_root: str) -> str:
    """Return the folder that ``read_file_bundles`` reads from."""
    return storage.join_path(data_root, "bundles")


def make_input_folder(spark: SparkSession, data_root: str, pattern: str) -> str:
    """Create and return the deepest folder that contains all matches of ``pattern``."""
    folder = storage.join_path(data_root, glob_base_dir(pattern))
    storage.make_folder(spark, folder)
    return folder


def _load_files(
    spark: SparkSession, reader: Reader, data_root: str, pattern: str, body: Column
) -> DataFrame:
    # Listing a folder takes one call, whereas a glob makes Spark look up each match again.
    folder = make_input_folder(spark, data_root, pattern)
    files = reader.load(
        folder, recursiveFileLookup=True, pathGlobFilter=pattern.split("/")[-1]
    )
    return files.select(
        _extract_file_id("_metadata.file_path"),
        relative_file_path(spark, data_root).alias("file_path"),
        col("_metadata.file_modification_time").alias("arrived_at"),
        body.alias("body"),
    ).filter(matches_pattern("file_path", pattern))


def _extract_file_id(path_column: str) -> Column:
    file_name = substring_index(path_column, "/", -1)
    return (
        regexp_substr(file_name, lit(r"\A-?\d+(?=-)"))
        .try_cast("bigint")
        .alias("file_id")
    )


def list_landed_files(
    spark: SparkSession, data_root: str, pattern: str
) -> list[storage.FileInfo]:
    """List matching files relative to the root, including the empty files a Spark read skips."""
    folder = glob_base_dir(pattern)
    matches = compile_pattern(pattern).fullmatch
    prefix = f"{folder}/" if folder else ""
    max_depth = pattern.count("/") - prefix.count("/")
    files = storage.list_files(
        spark,
        storage.join_path(data_root, folder),
        lambda path: path.count("/") < max_depth,
    )
    return [
        file._replace(path=prefix + file.path)
        for file in files
        if matches(prefix + file.path)
    ]


def file_infos_to_records(
    spark: SparkSession, files: list[storage.FileInfo]
) -> DataFrame:
    """Convert listed files to records with the ``read_whole_files`` schema and empty bodies."""
    paths = pa.array([file.path for file in files], pa.string())
    mtimes = pa.array([file.modified_millis for file in files], pa.int64())
    return listing_to_records(
        spark.createDataFrame(pa.table({"file_path": paths, "millis": mtimes}))
    )


def listing_to_records(listing: DataFrame) -> DataFrame:
    """Convert a file listing to records with the ``read_whole_files`` schema and empty bodies.

    The listing has ``file_path``, ``millis`` (modification time) and an optional ``receipt``
    column, which is passed through.
    """
    return listing.select(
        _extract_file_id("file_path"),
        "file_path",
        timestamp_millis("millis").alias("arrived_at"),
        lit("").alias("body"),
        *(["receipt"] if "receipt" in listing.columns else []),
    )


def read_all_landed_files(
    spark: SparkSession, data_root: str, pattern: str
) -> DataFrame:
    """Batch-read landed files with ``read_whole_files``, adding the empty files Spark skips."""
    empty_files = [
        file for file in list_landed_files(spark, data_root, pattern) if not file.size
    ]
    files = read_whole_files(spark, spark.read, data_root, pattern)
    return files.union(file_infos_to_records(spark, empty_files)).coalesce(
        get_shuffle_partitions(spark)
    )


def get_receipt_folder(data_root: str) -> str:
    """Return the folder where producers may write receipts.

    A receipt is a Parquet row that maps a ``landed_path`` to the file's original metadata.
    """
    return storage.join_path(data_root, "receipts")


def has_receipts(spark: SparkSession, data_root: str) -> bool:
    """Return whether the receipt folder exists under ``data_root``."""
    return storage.exists(spark, get_receipt_folder(data_root))


def join_receipts(files: DataFrame, data_root: str, path_column: str) -> DataFrame:
    """Left join receipts on the landed path in ``path_column``; unmatched rows get null."""
    receipts = files.sparkSession.read.schema(_RECEIPT_SCHEMA).parquet(
        get_receipt_folder(data_root)
    )
    receipts = receipts.groupBy("landed_path").agg(
        F.min(struct(*_RECEIPT_COLUMNS)).alias("receipt")
    )
    return files.join(
        receipts.withColumnRenamed("landed_path", path_column), path_column, "left"
    )


def apply_receipts(files: DataFrame, data_root: str, pattern: str) -> DataFrame:
    """Override ``file_id``, ``file_path`` and ``arrived_at`` from each file's receipt, if any.

    This lets a backfill preserve metadata that a file system cannot. The actual landing path and
    time are added as ``landed_path`` and ``landed_at``. The lookup is skipped if ``files`` already
    has a ``receipt`` column.
    """
    files = files.withColumns(
        {"landed_path": col("file_path"), "landed_at": col("arrived_at")}
    )
    if "receipt" not in files.columns:
        if not has_receipts(files.sparkSession, data_root):
            return files
        files = join_receipts(files, data_root, "landed_path")
    metadata = coalesce("receipt", struct(*_RECEIPT_COLUMNS))
    files = files.withColumns({name: metadata[name] for name in _RECEIPT_COLUMNS}).drop(
        "receipt"
    )
    return files.filter(matches_pattern("file_path", pattern))


def relative_file_path(spark: SparkSession, folder: str) -> Column:
    """Return a column with the input file's path relative to ``folder``."""
    root = unquote(urlsplit(storage.to_absolute_uri(spark, folder)).path).rstrip("/")
    encoded_path = regexp_replace("_metadata.file_path", r"^[^/]*:(//[^/]*)?", "")
    path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    return substr(path, lit(len(root) + 2))
