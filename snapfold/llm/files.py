"""File I/O on shared storage, for formats that Spark has no reader or writer for.

Tasks access storage through Arrow file systems: mounted folders, HDFS, S3, GCS or Azure.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, replace, url_decode

from snapfold import storage


def list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Return the name (``file``), ``uri`` and ``size`` of each non-empty file matching a glob."""
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    )
    return files.select(
        url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))).alias("file"),
        regexp_replace("_metadata.file_path", *storage.ARROW_SCHEME).alias("uri"),
        col("length").alias("size"),
    )


def open_file(uri: str) -> pa.NativeFile:
    """Open the file at ``uri`` for random-access reads."""
    file_system, path = FileSystem.from_uri(uri)
    return file_system.open_input_file(path)


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create ``folder`` and return its URI. If it is not empty, raise without modifying it."""
    if storage.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty.")
    storage.make_folder(spark, folder)
    return storage.to_arrow_uri(spark, folder)


@contextmanager
def open_task_file(folder_uri: str, suffix: str) -> Iterator[tuple[str, pa.NativeFile]]:
    """Yield the name of the current task's part file and an output stream for it.

    Data is written to a hidden temporary file, which is renamed on success. All task attempts use
    the same final name, so a retry never produces partial or duplicate output.
    """
    file_system, folder = FileSystem.from_uri(folder_uri)
    file_name = f"part-{TaskContext.get().partitionId():06d}{suffix}"
    temp_path = f"{folder}/_{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield file_name, stream
    file_system.move(temp_path, f"{folder}/{file_name}")
