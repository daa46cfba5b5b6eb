"""Readers for the recorded marketplace feeds, each a Parquet table in the data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from snapfold.schemas import EVENT_SCHEMA, OFFER_SCHEMA, ORDER_SCHEMA
from snapfold.sources.intake import LANDED_FILE_SCHEMA
from snapfold.storage import join_path

SNAPSHOT_SCHEMA = StructType(
    [
        StructField("snapshot_id", LongType()),
        StructField("arrived_at", TimestampType()),
        *ORDER_SCHEMA.in_tables,
    ]
)
ARCHIVE_LINE_SCHEMA = "line_id bigint, archive_file string, body string"
ARCHIVED_FILE_SCHEMA = (
    "record_id bigint, file_path string, arrived_at timestamp, body string"
)


def _read(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | str
) -> DataFrame:
    return spark.read.schema(schema).parquet(join_path(data_dir, f"{name}.parquet"))


def order_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the parsed order history. Rows with the same ``snapshot_id`` are duplicates."""
    return _read(spark, data_dir, "order_snapshots", SNAPSHOT_SCHEMA)


def order_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the incremental updates that follow the history in ``order_snapshots``."""
    return _read(spark, data_dir, "order_updates", SNAPSHOT_SCHEMA)


def order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw landed order files, including their full contents."""
    return _read(spark, data_dir, "order_files", LANDED_FILE_SCHEMA)


def archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of a legacy JSON Lines order archive."""
    return _read(spark, data_dir, "archive_lines", ARCHIVE_LINE_SCHEMA)


def archived_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read an externally written raw archive of the files in ``order_files``."""
    return _read(spark, data_dir, "archived_files", ARCHIVED_FILE_SCHEMA)


def offer_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the version history of seller offers."""
    return _read(spark, data_dir, "offer_snapshots", OFFER_SCHEMA.in_tables)


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read user clickstream events."""
    return _read(spark, data_dir, "events", EVENT_SCHEMA.in_tables)
