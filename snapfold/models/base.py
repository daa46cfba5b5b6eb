"""Model interfaces used by the stream runner and the batch rebuild."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_date, lit

from snapfold.sinks.incremental import IncrementalTable
from snapfold.sinks.tables import PARTITION_COLUMN


@dataclass(frozen=True)
class Publication:
    """The output tables of a model.

    Attributes:
        trusted: The main table, with a ``processing_date`` column.
        tables: Additional tables to write to the output folder, keyed by name.
        additions: The rows added by the last increment, for each append-only table in ``tables``.
        shared: DataFrames that feed several tables and should be computed once during the write.
        date_column: The name of the processing date column.
    """

    trusted: DataFrame
    tables: Mapping[str, DataFrame] = field(default_factory=dict)
    additions: Mapping[str, DataFrame] = field(default_factory=dict)
    shared: Sequence[DataFrame] = ()
    date_column: str = PARTITION_COLUMN

    def renamed(self, rename: Callable[[DataFrame], DataFrame]) -> "Publication":
        """Return a copy with each table's columns renamed by ``rename``."""
        trusted = rename(self.trusted)
        column_mapping = dict(zip(self.trusted.columns, trusted.columns))
        return replace(
            self,
            trusted=trusted,
            tables={name: rename(df) for name, df in self.tables.items()},
            additions={name: rename(df) for name, df in self.additions.items()},
            date_column=column_mapping.get(self.date_column, self.date_column),
        )

    def all_tables(self) -> dict[str, DataFrame]:
        """Return all tables keyed by name, with the main table under ``trusted``."""
        return {**self.tables, "trusted": self.trusted}


class ModelState(ABC):
    """State persisted between micro-batches, so a stream never has to reparse the archive."""

    @abstractmethod
    def add(self, increment: int, history: DataFrame) -> None:
        """Ingest an increment of documents. Must be idempotent for a given increment."""

    @abstractmethod
    def publication(self, processing_date: date) -> Publication:
        """Build the output tables from all documents ingested so far."""


class Model(ABC):
    """Base class for models. Subclass it and implement ``build`` to process a custom feed."""

    @abstractmethod
    def build(self, history: DataFrame, processing_date: date) -> Publication:
        """Build the output tables from the full history.

        ``history`` contains the fields and ``origin`` of every accepted document.
        """

    def open_state(self, spark: SparkSession, folder: str) -> ModelState:
        """Open this model's streaming state. Override if it does not need the full history."""
        return WholeHistory(self, IncrementalTable(spark, folder))


@dataclass(frozen=True)
class WholeHistory(ModelState):
    """State that stores every parsed document in Parquet and rebuilds the model from them."""

    model: Model
    documents: IncrementalTable

    def add(self, increment: int, history: DataFrame) -> None:
        self.documents.write(increment, history)

    def publication(self, processing_date: date) -> Publication:
        return self.model.build(self.documents.read(), processing_date)


def add_processing_date(
    df: DataFrame, processing_date: date | None = None
) -> DataFrame:
    """Add the ``processing_date`` column, defaulting to the current date."""
    date_value = current_date() if processing_date is None else lit(processing_date)
    return df.withColumn(PARTITION_COLUMN, date_value)
