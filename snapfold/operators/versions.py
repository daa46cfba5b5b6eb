"""Deduplication, numbering and merge classification of versioned records.

``version_columns`` are always compared lexicographically, with nulls lowest.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number, struct, when

from snapfold.operators.joins import null_safe_join
from snapfold.operators.ordered import GroupOrdering, count_after


def get_latest_by_key(
    df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the row with the latest version for each key.

    Spark keeps one row per key in every task before the shuffle, so a hot key costs nothing extra.
    """
    newest_first = Window.partitionBy(*keys).orderBy(
        *[desc(name) for name in version_columns]
    )
    ranked = df.withColumn("_rank", row_number().over(newest_first))
    return ranked.filter(col("_rank") == 1).drop("_rank")


def number_versions(
    df: DataFrame,
    keys: Sequence[str],
    version_columns: Sequence[str],
    output_column: str = "version",
) -> DataFrame:
    """Number each key's distinct rows from 1, in descending version order."""
    counted = GroupOrdering(df, keys, version_columns).scan(
        df.distinct(), _newer=count_after()
    )
    return counted.withColumn(output_column, (col("_newer") + 1).cast("int")).drop(
        "_newer"
    )


def classify_merge_actions(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    version_columns: Sequence[str],
) -> DataFrame:
    """Classify incoming rows for an upsert. Both sides must have at most one row per key.

    Adds ``stored``, the stored row as a struct, and ``merge_action``: 'inserted' for a new key,
    'updated' for a strictly greater version, and otherwise 'ignored'.
    """
    stored_by_key = stored.select(*keys, struct(*stored.columns).alias("stored"))
    stored_version = struct(
        *[col("stored")[name].alias(name) for name in version_columns]
    )
    action = (
        when(col("stored").isNull(), "inserted")
        .when(struct(*version_columns) > stored_version, "updated")
        .otherwise("ignored")
    )
    return null_safe_join(incoming, stored_by_key, keys, "left").withColumn(
        "merge_action", action
    )
