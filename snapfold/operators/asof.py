"""As-of (point-in-time) join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, xxhash64

from snapfold.operators.ordered import GroupOrdering, previous_non_null


def join_as_of(
    facts: DataFrame,
    versions: DataFrame,
    *,
    key: str,
    fact_time: str,
    version_time: str,
    tie_break: str,
    values: Sequence[str],
) -> DataFrame:
    """Join each fact to the ``values`` of the version in effect for its key at the fact's time.

    Matches the latest version at or before the fact's time, breaking ties by the greatest
    ``tie_break``. The values are null if there is no match; null keys and times never match.
    Both sides are unioned into one timeline to avoid pairing facts with every version of a key.
    """
    fact_struct = struct(*facts.columns)
    fact_events = facts.select(
        key,
        col(fact_time).alias("_time"),
        lit(True).alias("_is_fact"),
        xxhash64(fact_struct).alias("_spread"),
        fact_struct.alias("_fact"),
    )
    version_events = versions.dropna(subset=[key, version_time]).select(
        key,
        col(version_time).alias("_time"),
        lit(False).alias("_is_fact"),
        col(tie_break).alias("_tie_break"),
        struct(*values).alias("_values"),
    )
    timeline = fact_events.unionByName(
        version_events.distinct(), allowMissingColumns=True
    )
    ordering = GroupOrdering(
        timeline, [key], ["_time", "_is_fact", "_tie_break", "_spread"]
    )
    forward_filled = ordering.scan(timeline, _in_force=previous_non_null("_values"))
    return forward_filled.filter("_is_fact").select("_fact.*", "_in_force.*")
