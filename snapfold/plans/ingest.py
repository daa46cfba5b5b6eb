"""Ingestion plans: parsing, raw archiving and end-to-end pipeline runs over recorded feeds.

Plans that run a pipeline land its feed in a new data root under the shared folder. Order files
land individually, regardless of file count; pass ``intake=read_file_bundles`` to bundle them.
"""

from datetime import date, datetime, timezone
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from snapfold.analytics import fields, fulfilment
from snapfold.models.events import EventModel
from snapfold.models.offers import OfferModel
from snapfold.models.orders import order_summary
from snapfold.models.snapshots import HEADER_COLUMNS
from snapfold.plans.backfill import (
    FILES_PROCESSING_DATE,
    backfill,
    get_batch_options,
    read_input_files,
    land_feed_files,
    create_order_pipeline,
)
from snapfold.process import read_published
from snapfold.refresh import rebuild
from snapfold.retirement import audit_archive, input_states, retire_inputs
from snapfold.schemas import DISPATCH_SCHEMA, EVENT_SCHEMA, OFFER_SCHEMA, ORDER_SCHEMA
from snapfold.sinks.archive import (
    DEFAULT_FILE_BYTES,
    compact_archive,
    write_quarantine,
    read_quarantine,
)
from snapfold.sources import feeds, replay
from snapfold.sources.archive import (
    align_to_record_schema,
    extract_snapshots_with_ids,
    read_archive,
    replay_archive,
)
from snapfold.sources.documents import (
    get_accepted_documents,
    get_rejected_records,
    parse_bodies,
)
from snapfold.sources.encodings import landed_bytes
from snapfold.sources.inferred import select_fields_as_strings, read_inferred
from snapfold.sources.intake import Intake, read_json_lines, read_whole_files
from snapfold.sources.repair import repair_numbers
from snapfold.storage import join_path
from snapfold.streaming.drill import crash_before_commit
from snapfold.streaming.monitor import FreshnessMonitor
from snapfold.streaming.runner import run_archiving, run_process, skip_landed
from snapfold.workspace import new_scratch_path

# The day after the last entry in the recorded archive.
ARCHIVE_PROCESSING_DATE = date(2024, 3, 15)
RETIRE_BEFORE = datetime(2024, 7, 1, tzinfo=timezone.utc)


def order_stream_etl(
    spark: SparkSession,
    data_dir: str,
    batches: int = 2,
    processing_date: date | None = FILES_PROCESSING_DATE,
    intake: Intake = read_whole_files,
) -> DataFrame:
    """Run the main job: stream order files to the archive and all tables; return the wide table."""
    pipeline = create_order_pipeline(
        spark, processing_date=processing_date, intake=intake
    )
    backfill(feeds.order_files(spark, data_dir), pipeline, batches)
    return read_published(spark, pipeline).trusted


def order_stream_restart(
    spark: SparkSession, data_dir: str, intake: Intake = read_whole_files
) -> DataFrame:
    """Crash and restart the main job; return the orders with their archived document counts."""
    files = feeds.order_files(spark, data_dir)
    pipeline = create_order_pipeline(spark, intake=intake)
    arrived_before_crash = col("arrived_at") < datetime(
        2024, 5, 15, tzinfo=timezone.utc
    )
    land_feed_files(files.filter(arrived_before_crash), pipeline)
    crash_before_commit(spark, pipeline)
    land_feed_files(files.filter(~arrived_before_crash), pipeline)
    for _ in ("catch up", "find nothing new"):
        run_process(spark, pipeline, files_per_batch=None, until_drained=True)

    archived = replay_archive(spark, pipeline.folder("raw"), ORDER_SCHEMA)
    counts = archived.groupBy("order_id").agg(count("*").alias("archived_documents"))
    return (
        read_published(spark, pipeline)
        .tables["orders"]
        .join(counts, "order_id", "left")
    )


def order_stream_over_archive(
    spark: SparkSession,
    data_dir: str,
    batches: int = 1,
    intake: Intake = read_whole_files,
) -> DataFrame:
    """Run the main job on top of an existing archive; return a per-order summary of the tables."""
    pipeline = create_order_pipeline(spark, intake=intake)
    replay.restore_archive(feeds.archive_lines(spark, data_dir), pipeline.folder("raw"))
    backfill(feeds.order_files(spark, data_dir), pipeline, batches)
    return order_summary(read_published(spark, pipeline))


def sender_layout_publish(
    spark: SparkSession,
    data_dir: str,
    batches: int = 2,
    processing_date: date | None = FILES_PROCESSING_DATE,
) -> DataFrame:
    """Run the main job with the source field names; return the union of all five tables."""
    pipeline = create_order_pipeline(
        spark, processing_date=processing_date, sender_names=True
    )
    backfill(feeds.order_files(spark, data_dir), pipeline, batches)
    tables = reversed(read_published(spark, pipeline).all_tables().items())
    tagged_dfs = [df.select(lit(name).alias("table_name"), "*") for name, df in tables]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)


def order_batch_rebuild(
    spark: SparkSession,
    data_dir: str,
    processing_date: date | None = ARCHIVE_PROCESSING_DATE,
) -> DataFrame:
    """Rebuild all five tables from a JSON Lines archive; return the wide table."""
    pipeline = create_order_pipeline(spark, processing_date=processing_date)
    _restore_archive_lines(spark, data_dir, pipeline.folder("raw"))
    rebuild(spark, pipeline)
    return read_published(spark, pipeline).trusted


def stream_freshness_monitor(
    spark: SparkSession,
    data_dir: str,
    batches: int = 3,
    intake: Intake = read_whole_files,
) -> DataFrame:
    """Run the main job with a monitor; return per-batch file, reject, backlog and lag metrics."""
    pipeline = create_order_pipeline(spark, intake=intake)
    monitor = FreshnessMonitor(spark, pipeline)
    backfill(
        feeds.order_files(spark, data_dir),
        pipeline,
        batches,
        after_publishing=monitor.record,
    )
    return monitor.read()


def _run_custom_model(df: DataFrame, batches: int, name: str, **overrides) -> DataFrame:
    spark, pattern = df.sparkSession, f"{name}/*.json"
    pipeline = create_order_pipeline(
        spark, name=name, input_pattern=pattern, intake=read_json_lines, **overrides
    )
    file_count = replay.land_json_lines(
        df, join_path(pipeline.data_root, name), min_files=batches
    )
    run_process(spark, pipeline, **get_batch_options(file_count, batches))
    return read_published(spark, pipeline).trusted


def custom_model_offers(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Stream offers through the same runner, with their own schema and model."""
    offers = feeds.offer_snapshots(spark, data_dir)
    return _run_custom_model(
        offers, batches, "offers", schema=OFFER_SCHEMA, model=OfferModel()
    )


def custom_model_events(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Stream user events through the same runner, with a model that has a secondary table."""
    events = feeds.read_events(spark, data_dir)
    return _run_custom_model(
        events, batches, "events", schema=EVENT_SCHEMA, model=EventModel()
    )


def _ingest_to_archive(
    spark: SparkSession, data_dir: str, batches: int, intake: Intake
) -> str:
    """Stream the recorded files into a new raw archive and return its path."""
    files = feeds.order_files(spark, data_dir)
    feed = create_order_pipeline(spark, intake=intake)
    run_archiving(
        spark, feed, **get_batch_options(land_feed_files(files, feed), batches)
    )
    return feed.folder("raw")


def raw_archive_ingest(
    spark: SparkSession,
    data_dir: str,
    batches: int = 2,
    intake: Intake = read_whole_files,
) -> DataFrame:
    """Stream the input files into the raw archive, unchanged, and read the archive back."""
    archive = read_archive(spark, _ingest_to_archive(spark, data_dir, batches, intake))
    body = landed_bytes().cast("string").alias("body")
    return archive.select("file_id", "file_path", "arrived_at", body)


def replay_with_wider_schema(
    spark: SparkSession,
    data_dir: str,
    batches: int = 1,
    intake: Intake = read_whole_files,
) -> DataFrame:
    """Archive the files, then replay them with an extended schema to recover dispatch times."""
    archive_path = _ingest_to_archive(spark, data_dir, batches, intake)
    return fulfilment.dispatch_times(
        replay_archive(spark, archive_path, DISPATCH_SCHEMA)
    )


def archive_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input files that are missing, modified or duplicated in the raw archive."""
    return audit_archive(
        read_input_files(spark, data_dir), feeds.archived_files(spark, data_dir)
    )


def input_retirement(
    spark: SparkSession, data_dir: str, arrived_before: datetime = RETIRE_BEFORE
) -> DataFrame:
    """Repair the archive, retire old inputs and restart; return records with their input state."""
    feed = create_order_pipeline(spark)
    land_feed_files(feeds.order_files(spark, data_dir), feed)
    replay.restore_records(feeds.archived_files(spark, data_dir), feed.folder("raw"))
    skip_landed(spark, feed)
    retire_inputs(spark, feed, arrived_before)
    run_archiving(spark, feed, files_per_batch=None, until_drained=True)
    body = landed_bytes().cast("string").alias("body")
    return input_states(spark, feed).select(
        "file_path", "arrived_at", body, "input_state"
    )


def _restore_archive_lines(
    spark: SparkSession, data_dir: str, archive_path: str
) -> str:
    """Write the recorded lines to a new archive, where ordering depends only on their IDs."""
    replay.restore_records(
        feeds.archive_lines(spark, data_dir).drop("archive_file"), archive_path
    )
    return archive_path


def archive_compaction(
    spark: SparkSession, data_dir: str, file_bytes: int = DEFAULT_FILE_BYTES
) -> DataFrame:
    """Deduplicate and compact the archive into large monthly files, then read it back."""
    archive_path = _restore_archive_lines(
        spark, data_dir, new_scratch_path(spark, "archive")
    )
    compacted = compact_archive(
        spark, archive_path, ORDER_SCHEMA, file_bytes=file_bytes
    )
    return compacted.select("line_id", "update_month", "copies", "body")


def parse_order_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the input files and return the accepted documents as typed, nested snapshots."""
    parsed = parse_bodies(read_input_files(spark, data_dir), ORDER_SCHEMA)
    return get_accepted_documents(parsed, keep=["file_id", "doc_index"])


def snapshots_from_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse archived and landed documents into snapshots that any report can use as input."""
    lines = align_to_record_schema(
        feeds.archive_lines(spark, data_dir).select("line_id", "body")
    )
    return extract_snapshots_with_ids(
        lines.union(align_to_record_schema(read_input_files(spark, data_dir))),
        ORDER_SCHEMA,
    )


def rejected_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed files and invalid documents, and list them with rejection reasons."""
    quarantine_path = new_scratch_path(spark, "quarantine")
    write_quarantine(
        parse_bodies(read_input_files(spark, data_dir), ORDER_SCHEMA), quarantine_path
    )
    return read_quarantine(spark, quarantine_path).select(
        "file_id", "doc_index", "file_path", "reason"
    )


def repaired_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected documents that become valid after parsing numeric strings like "12,90"."""
    rejected = get_rejected_records(
        parse_bodies(read_input_files(spark, data_dir), ORDER_SCHEMA)
    )
    return repair_numbers(rejected, ORDER_SCHEMA, keep=["file_id", "doc_index"])


def undeclared_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: source fields missing from the order schema, and when first seen."""
    return fields.undeclared_fields(read_input_files(spark, data_dir), ORDER_SCHEMA)


def _restore_and_read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_archive(
        spark,
        _restore_archive_lines(spark, data_dir, new_scratch_path(spark, "archive")),
    )


def archive_inferred_schema(
    spark: SparkSession, data_dir: str, view: str = "archive"
) -> DataFrame:
    """Report the archive's inferred fields and types, and register it as a temporary view.

    A single scan finds the distinct line structures used for both the report and the schema.
    """
    lines = _restore_and_read_archive(spark, data_dir)
    schema_samples = fields.line_shapes(lines)
    read_inferred(lines, examples=schema_samples).createOrReplaceTempView(view)
    return fields.infer_field_types(schema_samples)


def archive_inferred_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every archived order's header, even if its items fail schema validation."""
    documents = read_inferred(_restore_and_read_archive(spark, data_dir))
    return select_fields_as_strings(documents, ORDER_SCHEMA, HEADER_COLUMNS).dropna(
        subset=["order_id"]
    )
