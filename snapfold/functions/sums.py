"""Sums that return 0 instead of null for empty or null input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, lit

from snapfold.functions import as_column
from snapfold.functions.money import EXACT_DECIMAL


def total(col: Column | str) -> Column:
    """Sum a column over a group, returning 0 if it has no non-null values."""
    return coalesce(F.sum(col), lit(0))


def exact_sum(col: Column | str) -> Column:
    """Sum a long column as decimal(38,0) to avoid overflow; see ``cast_amounts_to_long``."""
    return total(as_column(col).cast(EXACT_DECIMAL))


def array_sum(amounts: Column | str) -> Column:
    """Sum an array of amounts. The array must not contain nulls."""
    zero = lit(0).cast(EXACT_DECIMAL)
    return coalesce(aggregate(amounts, zero, lambda acc, x: acc + x), zero)
