"""Read text corpus tables stored as Parquet in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from snapfold.storage import join_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))
