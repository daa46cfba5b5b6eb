"""Materialize intermediate results so that later steps of a job can survive executor loss."""

from pyspark.sql import DataFrame

from snapfold.session import temporary_sql_defaults
from snapfold.workspace import materialize

_STEP_SETTINGS = {
    # A step's shuffle files only waste disk space once its result is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as a table in the shared directory and read it back."""
    with temporary_sql_defaults(df.sparkSession, _STEP_SETTINGS):
        return materialize(df, label)


def no_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that a DataFrame that grows with the corpus is never broadcast.

    Spark would otherwise use the on-disk size, which for stored ids is 1/20 of the in-memory size.
    """
    return df.hint("merge")
