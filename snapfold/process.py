"""Pipeline configuration: a file feed, a schema and a model under one data root.

::

    input/                 landing zone for incoming files
    raw/NAME/              append-only archive of their original text
    quarantine/NAME/       rejected documents, with reasons
    analytics/TABLE/       the model's secondary tables
    trusted/NAME/          the model's main table, partitioned by processing date
    releases/NAME/         all tables of each run together, if releases are enabled
    monitor/NAME/          a log of each batch, if a monitor is attached
    retired/NAME/          inputs moved here after verification against the archive
    checkpoints/NAME/      the stream's progress and the model's state
"""

from dataclasses import dataclass
from datetime import date, datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from snapfold import storage
from snapfold.models.base import Model, Publication
from snapfold.models.sender_names import with_sender_names
from snapfold.sinks.releases import Releases
from snapfold.sinks.tables import require_partition_column
from snapfold.sources.archive import (
    get_batch_folder,
    extract_history,
    create_empty_records,
)
from snapfold.sources.documents import DocumentSchema, parse_bodies
from snapfold.sources.intake import Intake, read_whole_files
from snapfold.sources.published import (
    DEFAULT_OUTPUT_FOLDER,
    MAINTAINED_ZONES,
    TRUSTED_FOLDER,
)

DEFAULT_INPUT_PATTERN = "input/*.json"

_ZONES = (
    *("raw", "quarantine", TRUSTED_FOLDER, "releases", "monitor", "checkpoints"),
    *("receipts", "retired", *MAINTAINED_ZONES),
)


@dataclass(frozen=True, kw_only=True)
class Feed:
    """Configuration for a named feed of files that land and are archived under a data root.

    Attributes:
        data_root: Any path or URI accessible with the session's Hadoop configuration.
        name: Namespace that separates this feed's folders from others under the same root.
        input_pattern: Glob pattern for the input files, relative to the root.
        intake: Reader for the input file format; see ``snapfold.sources.intake``.
        remembered_days: Maximum file age in days, relative to the newest file. The stream stops
            tracking and ingesting older files; by default it tracks every path. Set this for feeds
            that run ``retire_inputs``, which also archives any skipped files.
    """

    data_root: str
    name: str
    input_pattern: str = DEFAULT_INPUT_PATTERN
    intake: Intake = read_whole_files
    remembered_days: int | None = None

    def __post_init__(self) -> None:
        storage.validate_folder_name(self.name)

    def folder(self, zone: str, *subpaths: str) -> str:
        """Return this feed's path in a zone such as ``raw`` or ``trusted``."""
        return storage.join_path(self.data_root, zone, self.name, *subpaths)

    @property
    def stream_checkpoint(self) -> str:
        """Checkpoint location where Spark tracks the files ingested by this feed's stream."""
        return self.folder("checkpoints", "stream")


@dataclass(frozen=True, kw_only=True)
class Pipeline(Feed):
    """A feed with the configuration for transforming it into tables.

    Attributes:
        schema: Expected schema of the input documents.
        model: Model that transforms the documents into tables.
        output_folder: Folder for the model's secondary tables, relative to the root.
        processing_date: Partition date for the output; defaults to the UTC date of each refresh.
        keep_earlier_dates: Retain all date partitions of the trusted table, not just the latest.
        releases: Publish all tables at once as a release, rather than overwriting each in place.
        sender_names: Use the source documents' field names as column names in all tables.
    """

    schema: DocumentSchema
    model: Model
    output_folder: str = DEFAULT_OUTPUT_FOLDER
    processing_date: date | None = None
    keep_earlier_dates: bool = False
    releases: bool = False
    sender_names: bool = False

    def __post_init__(self) -> None:
        super().__post_init__()
        zone, *_ = map(
            storage.validate_folder_name, self.output_folder.rstrip("/").split("/")
        )
        if zone in _ZONES:
            raise ValueError(
                f"Tables are overwritten, so they cannot go into the {zone} zone."
            )
        if self.releases and self.keep_earlier_dates:
            raise ValueError(
                "A release holds one processing date; earlier ones have their own."
            )

    def table_folder(self, *subpaths: str) -> str:
        """Return the output path for the model's secondary tables."""
        return storage.join_path(self.data_root, self.output_folder, *subpaths)

    def rejects_folder(self, batch_id: int | None = None) -> str:
        """Return the quarantine path for a micro-batch, or for the full archive if none given."""
        if batch_id is None:
            return self.folder("quarantine", "archive")
        return get_batch_folder(self.folder("quarantine", "stream"), batch_id)

    def as_stored(self, publication: Publication) -> Publication:
        """Return the model's tables with this pipeline's output column names."""
        if not self.sender_names:
            return publication
        return publication.renamed(partial(with_sender_names, schema=self.schema))

    def date_of_run(self) -> date:
        """Return the configured processing date, defaulting to the current UTC date."""
        return self.processing_date or datetime.now(timezone.utc).date()


def require_archive_path(spark: SparkSession, feed: Feed) -> str:
    """Return the feed's raw archive path. Raise if it is missing, e.g. due to a mistyped name."""
    archive_path = feed.folder("raw")
    if not storage.exists(spark, archive_path):
        raise FileNotFoundError(f"There is no archive in {archive_path}.")
    return archive_path


def build_empty_publication(spark: SparkSession, pipeline: Pipeline) -> Publication:
    """Build the model's tables from an empty history to determine their names and schemas."""
    empty_history = extract_history(
        parse_bodies(create_empty_records(spark), pipeline.schema)
    )
    return pipeline.as_stored(
        pipeline.model.build(empty_history, pipeline.date_of_run())
    )


def reserve_table_names(spark: SparkSession, pipeline: Pipeline) -> None:
    """Validate that the model's output can be published, and reserve its table names.

    Raises if another pipeline publishes a table of the same name in the same output folder.
    """
    publication = build_empty_publication(spark, pipeline)
    require_partition_column(publication.trusted, publication.date_column)
    table_names = (
        []
        if pipeline.releases
        else map(storage.validate_folder_name, publication.tables)
    )
    owner_paths = {name: pipeline.table_folder("_owners", name) for name in table_names}
    for name, owner_path in owner_paths.items():
        if other_owners := set(storage.list_names(spark, owner_path)) - {pipeline.name}:
            raise ValueError(
                f"{pipeline.table_folder(name)} belongs to the process {min(other_owners)}."
            )
    for owner_path in owner_paths.values():
        storage.make_folder(spark, storage.join_path(owner_path, pipeline.name))


def read_published(spark: SparkSession, pipeline: Pipeline) -> Publication:
    """Read the pipeline's published tables, or return empty tables if none are published yet."""
    empty = build_empty_publication(spark, pipeline)
    if pipeline.releases:
        releases = Releases(spark, pipeline.folder("releases"))
        if releases.current() is None:
            return empty
        tables = releases.open()
        return Publication(tables.pop(TRUSTED_FOLDER), tables)

    def read_or_empty(empty_df: DataFrame, path: str) -> DataFrame:
        if not storage.exists(spark, path):
            return empty_df
        return spark.read.schema(empty_df.schema).parquet(path)

    return Publication(
        read_or_empty(empty.trusted, pipeline.folder(TRUSTED_FOLDER)),
        {
            name: read_or_empty(empty_df, pipeline.table_folder(name))
            for name, empty_df in empty.tables.items()
        },
    )
