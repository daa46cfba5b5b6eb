"""Idempotent strategies for merging an increment into an ``IncrementalTable``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, xxhash64

from snapfold import storage
from snapfold.operators.joins import null_safe_join
from snapfold.operators.versions import classify_merge_actions, get_latest_by_key
from snapfold.sinks.incremental import IncrementalTable


def _require_tables_in_sync(increment: int, *tables: IncrementalTable) -> None:
    """Raise if a previous merge committed to only some of the tables, unless this is its retry."""
    last_increments = {table.last_increment() for table in tables}
    if (
        len(last_increments) > 1
        and (unfinished := max(last_increments - {None})) != increment
    ):
        raise RuntimeError(
            f"Increment {unfinished} was left unfinished. Merge it again first."
        )


def register_increment(
    increment: int, df: DataFrame, *tables: IncrementalTable
) -> None:
    """Validate that ``df`` can be merged as this increment, and record its fingerprint.

    A committed increment is never rewritten, so different rows reusing its number would be lost.
    An order-independent fingerprint distinguishes that case from a retry.
    """
    _require_tables_in_sync(increment, *tables)
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns)).cast("decimal(38,0)")
    count, checksum = df.agg(F.count("*"), F.sum(row_hash)).first()
    fingerprint = f"{count} {checksum}"
    fingerprint_path = storage.join_path(tables[0].folder, "_inputs", str(increment))
    if not any(table.holds(increment) for table in tables):
        storage.write_small_text(df.sparkSession, fingerprint_path, fingerprint)
    elif storage.read_small_text(df.sparkSession, fingerprint_path) != fingerprint:
        raise ValueError(
            f"Increment {increment} was merged from other rows. Use a new number."
        )


def _read_prefiltered_rows(
    table: IncrementalTable, increment: int, df: DataFrame
) -> DataFrame:
    """Return a superset of the rows stored before ``increment`` for the keys in ``df``."""
    if table.is_empty(before=increment):
        return df.limit(0)
    candidates = table.read_near(df.select(table.key or df.columns), before=increment)
    return candidates if table.is_tiny(before=increment) else candidates.hint("merge")


def _read_matching_rows(
    table: IncrementalTable, increment: int, df: DataFrame
) -> DataFrame:
    """Return the rows stored before ``increment`` for the keys in ``df``, which must be unique."""
    return null_safe_join(
        _read_prefiltered_rows(table, increment, df), df, table.key, "semi"
    )


def compare_versions(
    table: IncrementalTable, increment: int, df: DataFrame, version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key in ``df``, with its ``stored`` row and ``merge_action``."""
    stored = _read_prefiltered_rows(table, increment, df)
    return classify_merge_actions(
        stored, get_latest_by_key(df, table.key, version_cols), table.key, version_cols
    )


def write_upserts(
    table: IncrementalTable, increment: int, classified: DataFrame
) -> None:
    """Write the rows that ``compare_versions`` classified as inserts or updates."""
    upserts = classified.filter(col("merge_action") != "ignored")
    table.write(increment, upserts.drop("stored", "merge_action"))


def upsert_latest(
    table: IncrementalTable, increment: int, df: DataFrame, version_cols: Sequence[str]
) -> DataFrame:
    """Upsert the latest version of each key and return the ``compare_versions`` result."""
    classified = compare_versions(table, increment, df, version_cols)
    write_upserts(table, increment, classified)
    return classified


def insert_new(table: IncrementalTable, increment: int, df: DataFrame) -> DataFrame:
    """Insert and return the distinct rows not already in the table, using null-safe equality."""
    stored = _read_prefiltered_rows(table, increment, df)
    table.write(increment, null_safe_join(df.distinct(), stored, df.columns, "anti"))
    return table.written_by(increment)


def increment_totals(
    table: IncrementalTable, increment: int, deltas: DataFrame, count_col: str
) -> None:
    """Add ``deltas`` to the stored totals per key, deleting keys whose ``count_col`` reaches 0."""
    sums = [F.sum(name).alias(name) for name in deltas.columns if name not in table.key]
    deltas = deltas.groupBy(*table.key).agg(*sums)
    combined = deltas.unionByName(_read_matching_rows(table, increment, deltas))
    totals = combined.groupBy(*table.key).agg(*sums)
    has_zero_count = col(count_col) == 0
    table.write(
        increment, totals.filter(~has_zero_count), removed=totals.filter(has_zero_count)
    )


def upsert_or_delete(
    table: IncrementalTable, increment: int, df: DataFrame, condition: Column
) -> None:
    """Upsert the rows matching ``condition`` and delete the keys of the other rows in ``df``."""
    condition = coalesce(condition, lit(False))
    deletes = _read_matching_rows(table, increment, df.filter(~condition))
    table.write(increment, df.filter(condition), removed=deletes)
