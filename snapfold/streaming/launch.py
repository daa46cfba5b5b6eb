"""Shared helpers for configuring and starting streaming queries."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from snapfold.session import temporary_sql_defaults
from snapfold.storage import join_path, list_names

_QUERY_SETTINGS = {
    # State never expires, so store it on disk in RocksDB and checkpoint only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class MissingCheckpointError(RuntimeError):
    """Raised when a stream has stored batches but its checkpoint is missing or stale."""


def require_checkpoint(
    spark: SparkSession, checkpoint: str, last_stored_batch_id: int | None
) -> None:
    """Raise if resuming from ``checkpoint`` would reuse the IDs of already stored batches."""
    started_batch_ids = map(
        int, list_names(spark, join_path(checkpoint, "offsets"), "[0-9]*")
    )
    if last_stored_batch_id is not None and last_stored_batch_id > max(
        started_batch_ids, default=-1
    ):
        raise MissingCheckpointError(
            f"Batch {last_stored_batch_id} is stored, but {checkpoint} does not know it, so going on would "
            "lose data. Restore the latest checkpoint, or start afresh under another name."
        )


def create_file_stream_reader(
    spark: SparkSession,
    files_per_batch: int | None = None,
    max_file_age_days: int | None = None,
) -> DataStreamReader:
    """Create a file stream reader that reads all pending files unless ``files_per_batch`` is set.

    By default Spark skips new files modified more than a week before the newest file, which can
    affect moved or restored files. This reader accepts any age unless ``max_file_age_days`` is set.
    """
    reader = spark.readStream.option("maxFileAge", f"{max_file_age_days or 36500}d")
    if files_per_batch is None:
        return reader
    return reader.option("maxFilesPerTrigger", files_per_batch)


def start_query(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, until_drained: bool
) -> StreamingQuery:
    """Start or resume a query. With ``until_drained``, stop once available input is processed.

    A query copies the session configuration on start, so ``_QUERY_SETTINGS`` apply only to it.
    """
    if until_drained:
        writer = writer.trigger(availableNow=True)
    with temporary_sql_defaults(spark, _QUERY_SETTINGS):
        return writer.option("checkpointLocation", checkpoint).start()
