"""Backfill a pipeline from a recorded feed, using a new data root in the shared directory."""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from snapfold.functions.paths import matches_pattern
from snapfold.models.orders import OrderModel
from snapfold.process import DEFAULT_INPUT_PATTERN, Feed, Pipeline
from snapfold.schemas import ORDER_SCHEMA
from snapfold.sources import feeds, replay
from snapfold.sources.intake import read_file_bundles
from snapfold.streaming.runner import run_process
from snapfold.workspace import new_scratch_path

# The day after the last recorded file.
FILES_PROCESSING_DATE = date(2024, 7, 15)


def read_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recorded files that match the order pipeline's input pattern."""
    files = feeds.order_files(spark, data_dir)
    return files.filter(matches_pattern("file_path", DEFAULT_INPUT_PATTERN))


def create_order_pipeline(spark: SparkSession, **overrides) -> Pipeline:
    """Create the order pipeline, applying any overrides to its default settings."""
    defaults = {"name": "orders", "schema": ORDER_SCHEMA, "model": OrderModel()}
    settings = defaults | {"processing_date": FILES_PROCESSING_DATE} | overrides
    return Pipeline(data_root=new_scratch_path(spark, "marketplace"), **settings)


def land_feed_files(files: DataFrame, feed: Feed) -> int:
    """Land recorded files in the feed's input format, and return the number visible to the feed."""
    write = (
        replay.land_bundles if feed.intake is read_file_bundles else replay.land_files
    )
    return write(files, feed.data_root)


def get_batch_options(num_files: int, num_batches: int) -> dict:
    """Return stream options that drain ``num_files`` files in about ``num_batches`` micro-batches."""
    return {
        "files_per_batch": max(math.ceil(num_files / num_batches), 1),
        "until_drained": True,
    }


def backfill(files: DataFrame, pipeline: Pipeline, num_batches: int, **options) -> None:
    """Land recorded files and run the pipeline until all of them are processed."""
    run_process(
        files.sparkSession,
        pipeline,
        **get_batch_options(land_feed_files(files, pipeline), num_batches),
        **options
    )
