"""Load published tables by name for ad hoc SQL queries."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from snapfold import storage
from snapfold.sinks.views import read_views

DEFAULT_OUTPUT_FOLDER = "analytics"
TRUSTED_FOLDER = "trusted"
# Zones for tables maintained by merges and live streams, each in its own folder.
MAINTAINED_ZONES = STORES_ZONE, LIVE_ZONE = ("stores", "live")


def read_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read every Parquet table directly under ``folder``, keyed by name.

    Empty partitioned tables are skipped because they have no files to infer a schema from.
    """
    return {
        name: spark.read.parquet(storage.join_path(folder, name))
        for name in storage.list_names(spark, folder, "[!_.]*")
        if storage.size_in_bytes(spark, storage.join_path(folder, name)) > 0
    }


def open_tables(
    spark: SparkSession, data_root: str, output_folder: str = DEFAULT_OUTPUT_FOLDER
) -> dict[str, DataFrame]:
    """Load the current rows of every table under a data root, keyed by name.

    A pipeline's trusted table is ``trusted_NAME``, a merged table ``stores_NAME`` and a live table
    ``live_NAME``. An unprefixed name resolves to the table in the output folder first, then the
    merged table, then the live table.
    """
    tables = read_tables(spark, storage.join_path(data_root, output_folder))
    for name, table in read_tables(
        spark, storage.join_path(data_root, TRUSTED_FOLDER)
    ).items():
        tables[f"trusted_{name}"] = table
    for zone in MAINTAINED_ZONES:
        for subfolder in storage.list_names(spark, storage.join_path(data_root, zone)):
            for name, table in read_views(
                spark, storage.join_path(data_root, zone, subfolder)
            ).items():
                if tables.setdefault(f"{zone}_{name}", table) is not table:
                    raise ValueError(f"{zone} holds more than one table named {name}.")
                tables.setdefault(name, table)
    return tables


def run_sql(
    spark: SparkSession, tables: Mapping[str, DataFrame], statement: str
) -> DataFrame:
    """Register ``tables`` as session-scoped temporary views and run an arbitrary SQL statement."""
    for name, table in tables.items():
        table.createOrReplaceTempView(f"`{name}`")
    return spark.sql(statement)
