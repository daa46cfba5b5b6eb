"""Exact ranks and quantiles, computed from counts of distinct values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from snapfold.operators.joins import null_safe_join
from snapfold.operators.ordered import GroupOrdering, sum_after, sum_before


def rank_descending(df: DataFrame, value: str, output_column: str) -> DataFrame:
    """Add a descending rank column: 1 plus the number of rows with a greater ``value``."""
    counts = df.groupBy(value).agg(count("*").alias("_rows"))
    cumulative = GroupOrdering(df, [], [value]).scan(
        counts, _greater=sum_after("_rows")
    )
    return null_safe_join(
        df,
        cumulative.select(value, (col("_greater") + 1).alias(output_column)),
        [value],
    )


def describe_groups(
    df: DataFrame, keys: Sequence[str], value: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute ``count``, ``mean`` and the named exact quantiles of each group's non-null values.

    Quantiles use linear interpolation like ``percentile``, but without collecting all of a
    group's values in one task's memory.
    """
    non_null = df.filter(col(value).isNotNull())
    counts = non_null.groupBy(*keys, value).agg(count("*").alias("_rows"))
    cumulative = GroupOrdering(non_null, keys, [value]).scan(
        counts, _below=sum_before("_rows"), _above=sum_after("_rows")
    )
    start_index = col("_below")
    frequency = col("_rows")
    max_index = start_index + frequency + col("_above") - 1

    def value_at(index: Column) -> Column:
        return F.max(
            when(index.between(start_index, start_index + frequency - 1), col(value))
        )

    def quantile(probability: float) -> Column:
        position = max_index * probability
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * F.max(position - floor(position))

    return cumulative.groupBy(*keys).agg(
        F.sum(frequency).alias("count"),
        (F.sum(col(value) * frequency) / F.sum(frequency)).alias("mean"),
        *[quantile(probability).alias(name) for name, probability in quantiles.items()],
    )
