"""Scratch folders on shared storage that all executors can access and that survives their loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from snapfold.storage import join_path


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    A single-machine session without one gets a temporary folder. On a cluster that would scatter
    files over machines, so the setting is required there.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="snapfold-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this Spark application's subfolder of the shared folder.

    DataFrames read from these paths lazily, so this module never deletes them.
    """
    app_folder = f"snapfold-{spark.sparkContext.applicationId}"
    return join_path(shared_folder(spark), app_folder, f"{label}-{uuid.uuid4().hex}")


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to Parquet in the shared folder and return a DataFrame that reads them back.

    This truncates the lineage and gives downstream plans accurate sizes and column pruning.
    """
    folder = new_scratch_path(rows.sparkSession, label)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
