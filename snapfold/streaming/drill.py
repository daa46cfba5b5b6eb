"""Fault injection to verify on real storage that a pipeline recovers from a worst-case failure."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from snapfold.process import Pipeline
from snapfold.streaming.runner import open_process, run_archiving


class InjectedFailure(RuntimeError):
    """Raised deliberately during a recovery drill."""


def crash_before_commit(
    spark: SparkSession, pipeline: Pipeline, files_per_batch: int | None = None
) -> bool:
    """Fail the next batch after it is archived but before it is published or committed.

    Returns whether there was a batch to fail. The pipeline must reprocess that batch on restart.
    """
    failed_batch_ids = []

    def inject_failure(_: DataFrame, batch_id: int) -> None:
        failed_batch_ids.append(batch_id)
        raise InjectedFailure(
            f"Recovery drill: batch {batch_id} fails after being archived."
        )

    open_process(spark, pipeline)
    options = {"files_per_batch": files_per_batch, "until_drained": True}
    try:
        run_archiving(spark, pipeline, after_archiving=inject_failure, **options)
    except StreamingQueryException:
        if not failed_batch_ids:
            raise
    return bool(failed_batch_ids)
