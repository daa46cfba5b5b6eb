"""Writers for plain Parquet tables that any reader can open."""

import zlib
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from snapfold import storage
from snapfold.session import run_concurrently
from snapfold.storage import join_path, validate_folder_name

PARTITION_COLUMN = "processing_date"

# Overwrite a table after this many appends to compact its small files.
_MAX_APPENDS = 100


def replace_table(rows: DataFrame, folder: str) -> DataFrame:
    """Overwrite the table in ``folder`` with ``rows`` and read it back."""
    rows.write.mode("overwrite").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def replace_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Overwrite multiple tables under ``folder`` concurrently and read them back."""
    writes = [
        partial(replace_table, rows, join_path(folder, validate_folder_name(name)))
        for name, rows in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, *writes)))


def append_or_overwrite_table(
    rows: DataFrame,
    new_rows: DataFrame,
    folder: str,
    previous_version: str,
    version: str,
) -> None:
    """Update the table in ``folder`` to ``rows``, which is ``previous_version`` plus ``new_rows``.

    A hidden marker identifies the version, schema and file listing. ``new_rows`` is appended only
    if the marker shows that the folder exactly matches the previous version. After a crash or an
    external modification, the table is overwritten instead.
    """
    spark = rows.sparkSession
    schema_hash = zlib.crc32(rows.schema.simpleString().encode())

    def get_marker_path(version_name: str) -> str:
        files = storage.list_files(spark, folder)
        return join_path(
            folder, f"_holds-{version_name}-{schema_hash}-{storage.hash_listing(files)}"
        )

    append_count = len(storage.list_names(spark, folder, "_holds-*")) - 1
    if append_count < _MAX_APPENDS and storage.exists(
        spark, get_marker_path(previous_version)
    ):
        new_rows.write.mode("append").parquet(folder)
    else:
        replace_table(rows, folder)
    storage.write_marker(spark, get_marker_path(version))


def require_partition_column(rows: DataFrame, name: str = PARTITION_COLUMN) -> None:
    """Raise ``ValueError`` if ``rows`` is missing the partition column."""
    if name not in rows.columns:
        raise ValueError(f"The table needs a {name} column, but has {rows.columns}.")


def publish_by_date(
    rows: DataFrame,
    folder: str,
    keep_earlier_dates: bool = False,
    date_column: str = PARTITION_COLUMN,
) -> DataFrame:
    """Write ``rows`` partitioned by processing date and read the table back.

    By default the whole table is overwritten. With ``keep_earlier_dates``, dynamic partition
    overwrite replaces only the dates in ``rows``, retaining one full snapshot per day.
    """
    require_partition_column(rows, date_column)
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if keep_earlier_dates else "static")
        .partitionBy(date_column)
        .parquet(folder)
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
