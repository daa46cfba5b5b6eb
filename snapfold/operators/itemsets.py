"""Level-wise frequent itemset mining with a maximum itemset size.

Spark's FP-growth has no size limit, so a few large, identical baskets make it emit 2**n itemsets.
Here an itemset is a sorted *prefix*, and each basket containing it has a *suffix* (``tail``) of later
members, the *candidate* extensions. Three optimizations avoid expanding a basket into all subsets:

* Candidates below the minimum support are pruned from the suffixes before the next level.
* Identical suffixes of a prefix are merged into one weighted row.
* A prefix's longest suffixes are *skipped* while their total weight is below the minimum support.
  Alone they cannot make an itemset frequent, so they are only checked for the others' candidates.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_list,
    explode,
    floor,
    lit,
    posexplode,
    row_number,
    sequence,
    sort_array,
    try_element_at,
)

from snapfold.functions.digests import content_digest
from snapfold.operators.joins import null_safe_join
from snapfold.session import get_shuffle_partitions
from snapfold.workspace import materialize

SHORT_SUFFIX_LENGTH = 128

_SUFFIX_COLUMNS = ("prefix", "tail_id", "weight")
_EXTENSION_COLUMNS = ("prefix", "member")


def find_frequent_itemsets(
    baskets: DataFrame,
    min_count: int,
    max_size: int,
    short_suffix_length: int = SHORT_SUFFIX_LENGTH,
) -> DataFrame:
    """Find every itemset of 1 to ``max_size`` values that occurs in at least ``min_count`` baskets.

    Input and output have a ``members`` column, a sorted array of distinct values. The output adds the
    exact ``basket_count``. Suffixes of up to ``short_suffix_length`` members are not worth skipping.
    """
    empty_prefix = array().cast(baskets.schema["members"].dataType)
    suffixes = baskets.select(empty_prefix, "members", lit(1)).toDF(
        "prefix", "tail", "weight"
    )
    suffixes = materialize(_merged(suffixes), "tails")
    has_long_suffixes = not suffixes.filter(
        F.size("tail") > short_suffix_length
    ).isEmpty()
    candidates = _explode_candidates(suffixes)

    frequent_itemsets = [_filter_frequent_candidates(candidates, min_count)]
    for size in range(2, max_size + 1):
        frequent = null_safe_join(
            candidates, frequent_itemsets[-1], _EXTENSION_COLUMNS, "semi"
        )
        if has_long_suffixes:
            candidates = _generate_pruned_candidates(
                materialize(frequent, "kept"), min_count, short_suffix_length
            )
        else:
            candidates = _generate_candidates(
                _regroup_candidates(frequent), sequence(lit(1), F.size("tail"))
            )
        if size < max_size:
            candidates = materialize(candidates, "offers")
        frequent_itemsets.append(_filter_frequent_candidates(candidates, min_count))
    return reduce(DataFrame.union, frequent_itemsets).select(
        _extend_prefix().alias("members"), "basket_count"
    )


def _extend_prefix() -> Column:
    return array_append("prefix", col("member"))


def _merged(suffixes: DataFrame) -> DataFrame:
    return suffixes.groupBy("prefix", "tail").agg(F.sum("weight").alias("weight"))


def _explode_candidates(suffixes: DataFrame) -> DataFrame:
    keyed_suffixes = suffixes.withColumn(
        "tail_id", content_digest(suffixes.schema, ["tail"])
    )
    return keyed_suffixes.select(*_SUFFIX_COLUMNS, explode("tail").alias("member"))


def _regroup_candidates(candidates: DataFrame) -> DataFrame:
    """Invert ``_explode_candidates``. Each group is a subset of one basket, so it fits in a row."""
    return candidates.groupBy(*_SUFFIX_COLUMNS).agg(
        sort_array(collect_list("member")).alias("tail")
    )


def _filter_frequent_candidates(candidates: DataFrame, min_count: int) -> DataFrame:
    support_counts = candidates.groupBy(*_EXTENSION_COLUMNS).agg(
        F.sum("weight").alias("basket_count")
    )
    return materialize(
        support_counts.filter(col("basket_count") >= min_count), "itemsets"
    )


def _generate_candidates(suffixes: DataFrame, positions: Column) -> DataFrame:
    """Generate next-level candidates by extending the prefix with the member at each of ``positions``."""
    position = col("place")
    extended = (
        suffixes.withColumn("place", explode(positions))
        .filter(position < F.size("tail"))
        .select(
            array_append("prefix", try_element_at("tail", position)).alias("prefix"),
            F.slice("tail", position + 1, F.size("tail")).alias("tail"),
            "weight",
        )
    )
    return _explode_candidates(_merged(extended))


def _generate_pruned_candidates(
    frequent: DataFrame, min_count: int, short_suffix_length: int
) -> DataFrame:
    """Generate the next-level candidates that could be frequent, without expanding skipped suffixes."""
    suffixes = materialize(
        _regroup_candidates(frequent).withColumn("size", F.size("tail")), "tails"
    )
    extensions = suffixes.select(
        *_SUFFIX_COLUMNS, "size", posexplode("tail").alias("index", "member")
    )
    skipped = materialize(
        _find_skippable_suffixes(
            extensions.filter(col("size") > short_suffix_length), min_count
        ),
        "spared",
    )

    # Split the remaining expansions of a long suffix into tiles to distribute them across tasks.
    tiles = (
        null_safe_join(extensions, skipped, [*_SUFFIX_COLUMNS, "member"], "anti")
        .groupBy(
            *_SUFFIX_COLUMNS, floor(col("index") / short_suffix_length).alias("tile")
        )
        .agg(collect_list(col("index") + 1).alias("places"))
    )
    num_partitions = get_shuffle_partitions(frequent.sparkSession)
    repartitioned = null_safe_join(tiles, suffixes, _SUFFIX_COLUMNS).repartition(
        num_partitions, *_SUFFIX_COLUMNS, "tile"
    )
    candidates = materialize(
        _generate_candidates(repartitioned, col("places")), "offers"
    )

    probes = null_safe_join(
        candidates.select(col("prefix").alias("longer"), "member").distinct(),
        skipped.select(*_SUFFIX_COLUMNS, _extend_prefix().alias("longer")),
        ["longer"],
    )
    matched = null_safe_join(probes, frequent, [*_SUFFIX_COLUMNS, "member"], "semi")
    return candidates.union(matched.select("longer", "tail_id", "weight", "member"))


def _find_skippable_suffixes(extensions: DataFrame, min_count: int) -> DataFrame:
    """Select each extended prefix's longest suffixes while their total weight is below ``min_count``."""
    remaining_length = col("size") - col("index")
    longest_first = Window.partitionBy(*_EXTENSION_COLUMNS).orderBy(
        remaining_length.desc(), "tail_id"
    )
    return (
        extensions.withColumn("rank", row_number().over(longest_first))
        .filter(col("rank") < min_count)
        .withColumn("together", F.sum("weight").over(longest_first))
        .filter(col("together") < min_count)
        .select(*_SUFFIX_COLUMNS, "member")
    )
