"""Flattening and field pruning for arrays of structs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    arrays_zip,
    col,
    inline,
    posexplode,
    sort_array,
)


def flatten_children(
    df: DataFrame,
    array: str,
    parent_columns: Sequence[str | Column] = (),
    index_column: str | None = None,
) -> DataFrame:
    """Explode ``array`` into one row per element: ``parent_columns``, then the element's fields.

    Null and empty arrays produce no rows, and a null element produces null fields. If
    ``index_column`` is given, a column of that name holds the element's 0-based position.
    """
    if index_column is None:
        return df.select(*parent_columns, inline(array))
    exploded = df.select(
        *parent_columns, posexplode(array).alias(index_column, "_element")
    )
    return exploded.select("*", "_element.*").drop("_element")


def select_array_fields(array: str, fields: Sequence[str]) -> Column:
    """Return ``array`` with only the given fields in each element.

    Spark does not automatically prune to multiple array fields across a shuffle. This form makes
    the Parquet scan read only these fields.
    """
    return arrays_zip(*[col(array)[field].alias(field) for field in fields])


def sorted_distinct_values(array: Column | str) -> Column:
    """Return the distinct non-null values of an array, sorted."""
    return sort_array(array_distinct(array_compact(array)))
