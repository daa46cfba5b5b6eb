"""Per-batch data freshness metrics for a running pipeline."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from snapfold import storage
from snapfold.functions.times import seconds_between
from snapfold.process import Pipeline
from snapfold.session import get_shuffle_partitions
from snapfold.sinks.archive import read_quarantine
from snapfold.sinks.incremental import IncrementalTable
from snapfold.sources.documents import explode_documents, parse_bodies
from snapfold.sources.intake import (
    file_infos_to_records,
    list_landed_files,
    read_whole_files,
)
from snapfold.sources.landing import list_in_tasks, tasks_can_reach

LOG_SCHEMA = (
    "batch_id bigint, published_at timestamp, files_taken bigint, documents_rejected bigint, "
    "files_waiting bigint, min_delay_seconds double, mean_delay_seconds double, "
    "max_delay_seconds double"
)


class FreshnessMonitor:
    """Logs each batch in ``monitor/NAME``. Pass ``record`` to the runner as ``after_publishing``.

    Each row has the counts of ingested files, rejected documents and pending files, and the
    latency from file arrival to the end of publishing. A file is pending if no logged batch
    ingested it, so attach the monitor from the pipeline's first run. Counting pending files lists
    the input folder, which ``retire_inputs`` keeps small.
    """

    def __init__(self, spark: SparkSession, pipeline: Pipeline):
        self._spark = spark
        self._process = pipeline
        folder = pipeline.folder("monitor", "files")
        self._files = IncrementalTable(spark, folder, bucket_by=["landed_path"])
        self._batches = IncrementalTable(spark, pipeline.folder("monitor", "batches"))

    def record(self, files: DataFrame, batch_id: int) -> None:
        """Log metrics for a batch that has just been published."""
        published_at = lit(datetime.now(timezone.utc))
        self._files.write(batch_id, files.select("landed_path", "landed_at").distinct())
        rejects = self._rejects(files, batch_id)
        delay = seconds_between("landed_at", published_at)
        metrics = self._files.written_by(batch_id).agg(
            lit(batch_id).cast("bigint").alias("batch_id"),
            published_at.alias("published_at"),
            count("*").alias("files_taken"),
            lit(rejects.count()).cast("bigint").alias("documents_rejected"),
            lit(self._waiting_files().count()).cast("bigint").alias("files_waiting"),
            F.min(delay).alias("min_delay_seconds"),
            avg(delay).alias("mean_delay_seconds"),
            F.max(delay).alias("max_delay_seconds"),
        )
        self._batches.write(batch_id, metrics)

    def read(self) -> DataFrame:
        """Return the metrics for all logged batches."""
        if self._batches.is_empty():
            return self._spark.createDataFrame([], LOG_SCHEMA)
        return self._batches.read()

    def _rejects(self, files: DataFrame, batch_id: int) -> DataFrame:
        """Return the batch's rejects, reparsing only if they were quarantined with other batches."""
        folder = self._process.rejects_folder(batch_id)
        if storage.exists(self._spark, storage.join_path(folder, "_SUCCESS")):
            return read_quarantine(self._spark, folder)
        documents = explode_documents(parse_bodies(files, self._process.schema))
        return documents.filter(col("reason").isNotNull())

    def _waiting_files(self) -> DataFrame:
        spark = self._spark
        root = self._process.data_root
        pattern = self._process.input_pattern
        if self._process.intake is not read_whole_files:
            landed_files = self._process.intake(spark, spark.read, root, pattern)
        elif tasks_can_reach(spark, root):
            landed_files = list_in_tasks(spark, root, pattern)
        else:
            landed_files = file_infos_to_records(
                spark, list_landed_files(spark, root, pattern)
            )
        paths = landed_files.select(col("file_path").alias("landed_path"))
        paths = paths.coalesce(get_shuffle_partitions(spark)).distinct()
        return paths.join(self._files.read_near(paths), "landed_path", "anti")
