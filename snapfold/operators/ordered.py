"""Running aggregates over ordered groups of any size.

A window function sends a whole group to one task. Here an oversized group is split into slices of
consecutive rows. Each slice is its own window partition, and the other slices' contributions are
merged in from a one-row partial aggregate of each. The result is identical to a plain window,
wherever the slice boundaries fall. If no group is oversized, a plain window is used.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    from_json,
    get,
    greatest,
    inline,
    last,
    lit,
    max_by,
    min_by,
    pmod,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from snapfold.functions import as_column
from snapfold.functions.sums import total
from snapfold.functions.times import JSON_TIME_OPTIONS
from snapfold.operators.joins import null_safe_join
from snapfold.session import get_shuffle_partitions
from snapfold.workspace import materialize

MIN_SLICE_ROWS_SETTING = "spark.snapfold.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 10_000

_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 16
_MAX_SLICES = 8_192
_SLICE = "_slice"


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate of ``value`` over the rows preceding or following each row of a group."""

    value: Column
    aggregate: Callable[[Column], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool

    def over(self, value: Column, keys: Sequence[str], order: Sequence[str]) -> Column:
        """Apply the aggregate over a window. Look-ahead reverses the sort order to run in linear time."""
        direction = desc if self.looks_ahead else asc
        window = Window.partitionBy(*keys).orderBy(*map(direction, order))
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def _build_sum_aggregate(value: Column, looks_ahead: bool) -> WindowAggregate:
    def add(slice_sum: Column, carried_sum: Column) -> Column:
        return coalesce(slice_sum, lit(0)) + coalesce(carried_sum, lit(0))

    return WindowAggregate(
        value, F.sum, lambda value, _: total(value), add, looks_ahead
    )


def _build_nearest_aggregate(value: Column, looks_ahead: bool) -> WindowAggregate:
    def get_boundary_value(value: Column, position: Column) -> Column:
        return (min_by if looks_ahead else max_by)(
            value, when(value.isNotNull(), position)
        )

    return WindowAggregate(
        value,
        lambda value: last(value, True),
        get_boundary_value,
        coalesce,
        looks_ahead,
    )


def sum_before(value: Column | str) -> WindowAggregate:
    """Sum ``value`` over all preceding rows; 0 for the first row."""
    return _build_sum_aggregate(as_column(value), looks_ahead=False)


def sum_after(value: Column | str) -> WindowAggregate:
    """Sum ``value`` over all following rows; 0 for the last row."""
    return _build_sum_aggregate(as_column(value), looks_ahead=True)


def count_before() -> WindowAggregate:
    """Count the preceding rows."""
    return sum_before(lit(1))


def count_after() -> WindowAggregate:
    """Count the following rows."""
    return sum_after(lit(1))


def max_before(value: Column | str) -> WindowAggregate:
    """Find the maximum value over all preceding rows."""
    return WindowAggregate(
        as_column(value), F.max, lambda value, _: F.max(value), greatest, False
    )


def previous_non_null(value: Column | str) -> WindowAggregate:
    """Find the nearest preceding non-null value. Wrap the value in a struct to include nulls."""
    return _build_nearest_aggregate(as_column(value), looks_ahead=False)


def next_non_null(value: Column | str) -> WindowAggregate:
    """Find the nearest following non-null value."""
    return _build_nearest_aggregate(as_column(value), looks_ahead=True)


class GroupOrdering:
    """The sort order within groups, and the boundaries at which oversized groups are split.

    ``order`` must be unique within a group; nulls sort first. Without ``keys`` all rows form one
    group, which is split unless it has only a few rows. Other groups are split into slices of at
    least the session's ``spark.snapfold.minSliceRows`` rows.

    The constructor reads the key and order columns of ``sample_from`` once. Any DataFrame with the
    same distribution as the rows to be scanned works, so pass whichever is cheapest to read.
    """

    def __init__(
        self, sample_from: DataFrame, keys: Sequence[str], order: Sequence[str]
    ):
        self.keys = list(keys)
        self.order = list(order)
        self._position = struct(*keys, *order)
        self._cuts_type = ArrayType(sample_from.select(*keys, *order).schema)
        self._group_hash = xxhash64(*keys) if keys else lit(0)
        self._cuts = self._find_cuts(sample_from)

    @property
    def cut_count(self) -> int:
        """The number of slice boundaries across all groups."""
        return len(self._cuts)

    def scan(self, df: DataFrame, **aggregates: WindowAggregate) -> DataFrame:
        """Add a column for each named window aggregate."""
        keys, carried = self.keys, dict.fromkeys(aggregates, lit(None))
        if self._cuts:
            is_split = self._group_hash.isin(
                sorted({boundary.group_hash for boundary in self._cuts})
            )
            df, keys = self._with_slice(df, is_split), [*self.keys, _SLICE]
            # Both the window and the slice summaries read these rows; avoid computing them twice.
            df = materialize(df, "slices") if self.keys else df
        scanned = df.withColumns(
            {
                name: agg.over(agg.value, keys, self.order)
                for name, agg in aggregates.items()
            }
        )
        if self._cuts:
            # Safe to broadcast: at most two rows per boundary, and at most _MAX_SLICES boundaries.
            summaries = broadcast(self._carried(df.filter(is_split), aggregates))
            scanned = null_safe_join(scanned, summaries, keys, "left")
            carried = {name: col("_carried")[name] for name in aggregates}
        combined = {
            name: agg.combine(col(name), carried[name])
            for name, agg in aggregates.items()
        }
        return scanned.withColumns(combined).drop(_SLICE, "_carried")

    def _carried(
        self, sliced: DataFrame, aggregates: dict[str, WindowAggregate]
    ) -> DataFrame:
        """For each slice, compute what the other slices in its group contribute to every aggregate."""
        summaries = sliced.groupBy(*self.keys, _SLICE).agg(
            *[
                agg.summarize(agg.value, struct(*self.order)).alias(name)
                for name, agg in aggregates.items()
            ]
        )
        contributions = [
            agg.over(col(name), self.keys, [_SLICE]).alias(name)
            for name, agg in aggregates.items()
        ]
        return summaries.select(
            *self.keys, _SLICE, struct(*contributions).alias("_carried")
        )

    def _with_slice(self, df: DataFrame, is_split: Column) -> DataFrame:
        """Add each row's slice index: the number of boundaries at or before it, or 0 in an unsplit group.

        The binary search resolves one bit of the index per projection, which keeps it in
        generated code. Each projection holds only the boundaries that its step can compare against.
        """
        df = df.withColumns(
            {_SLICE: lit(0), "_position": when(is_split, self._position)}
        )
        for bit in reversed(range(len(self._cuts).bit_length())):
            boundaries_json = ",".join(
                boundary.position for boundary in self._cuts[(1 << bit) - 1 :: 2 << bit]
            )
            boundaries = from_json(
                lit(f"[{boundaries_json}]"), self._cuts_type, JSON_TIME_OPTIONS
            )
            in_upper_half = (col("_position") >= get(boundaries, _SLICE)).eqNullSafe(
                True
            )
            df = df.withColumn(_SLICE, col(_SLICE) * 2 + in_upper_half.cast("int"))
        return df.drop("_position")

    def _find_cuts(self, df: DataFrame) -> list[Row]:
        """Find evenly spaced boundaries within the groups that are larger than one slice.

        Taking the row with the smallest hash from each of a fixed number of hash buckets gives a
        fixed-size uniform sample in one pass, without knowing the row count.
        """
        spark = df.sparkSession
        num_slices = min(_SLICES_PER_TASK * get_shuffle_partitions(spark), _MAX_SLICES)
        min_rows = int(
            spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS))
        )
        if not self.keys:
            min_rows = 1
        position_hash = xxhash64(self._position)
        sample = (
            df.groupBy(pmod(position_hash, num_slices * _SAMPLES_PER_SLICE))
            .agg(
                min_by(self._position, position_hash).alias("position"),
                count("*").alias("weight"),
            )
            .agg(
                sort_array(collect_list("position")).alias("positions"),
                ceil(min_rows / avg("weight")).alias("min_spacing"),
            )
        )
        spacing = greatest("min_spacing", lit(_SAMPLES_PER_SLICE))
        candidates = (
            sample.select(
                inline(F.filter("positions", lambda _, index: index % spacing == 0))
            )
            .select(
                self._group_hash.alias("group_hash"),
                to_json(self._position, JSON_TIME_OPTIONS).alias("position"),
            )
            .collect()
        )
        return [
            current
            for previous, current in pairwise(candidates)
            if previous.group_hash == current.group_hash
        ]
