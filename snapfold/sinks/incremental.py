"""A merge-on-read Parquet table that applies increments without a full rewrite.

Plain Parquet has no ``MERGE``, so each increment writes its changed rows to a new segment folder,
followed by a commit marker. Readers see only committed segments and keep the latest row per key.
Committed data is never overwritten, which makes a failed merge safe to retry.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from snapfold import storage
from snapfold.operators.joins import null_safe_join, build_key_prefilter
from snapfold.operators.versions import get_latest_by_key

SHUFFLE_FREELY_BYTES = 32 << 20
BUCKET_BYTES = 64 << 20

_TOMBSTONE_COLUMN = "_removed"
_INCREMENT_COLUMN = "_increment"
_BUCKET_COLUMN = "key_bucket"
_COMMIT_MARKER = ".done"


class _Segment(NamedTuple):
    """A folder containing the changes from increments ``first`` through ``last``."""

    first: int
    last: int

    @property
    def name(self) -> str:
        return f"{self.first:010d}-{self.last:010d}"


class IncrementalTable:
    """A single-writer table in ``folder`` with monotonically increasing increment numbers.

    With a ``key``, rows are upserted using null-safe equality. Without one, the table is
    append-only. Once there are ``max_parts`` active segments, the newest are compacted into one.
    The original segments are retained as change history for ``written_by`` and ``before`` reads.

    With ``bucket_by``, which must be a subset of the key if there is one, large segments also get
    a hash-bucketed copy, so lookups on those columns read only matching buckets. With ``sort_by``,
    ``read_where`` can use Parquet statistics to skip data for range filters on those columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str] = (),
        max_parts: int = 16,
        bucket_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = folder
        self.key = list(key)
        self.max_parts = max_parts
        self.bucket_by = list(bucket_by)
        self.sort_by = list(sort_by)
        self._schema: StructType | None = None
        self._sizes: dict[_Segment, int] = {}
        self._known: list[_Segment] = []

    def is_empty(self, before: int | None = None) -> bool:
        """Return whether the table has no committed increments (below ``before``, if given)."""
        return not self._parts(before)

    def is_tiny(self, before: int | None = None) -> bool:
        """Return whether the table is small enough to broadcast with all its columns.

        Spark's own estimate uses file size, but rows are many times larger in memory.
        """
        return self._are_tiny(self._parts(before))

    def holds(self, increment: int) -> bool:
        """Return whether the given increment has been committed."""
        return _Segment(increment, increment) in self._marked()

    def last_increment(self) -> int | None:
        """Return the latest committed increment number, if any."""
        return max((part.last for part in self._marked()), default=None)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table state, or its state before the given increment."""
        return self._resolve(self._parts(before), self._scan)

    def read_near(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Return a superset of the ``lookup`` result, for callers that apply their own join.

        A small set of keys prefilters a large table during the scan to avoid shuffling all of it.
        """
        parts = self._parts(before)
        if sum(map(self._size, parts)) <= SHUFFLE_FREELY_BYTES:
            return self._resolve(parts, self._scan)
        prefilter = build_key_prefilter(keys)
        return self._resolve(
            parts, lambda selected: prefilter(self._scan(selected, keys))
        )

    def read_where(self, condition: Column, before: int | None = None) -> DataFrame:
        """Return the rows matching ``condition``. Requires a keyed table.

        The predicate is pushed down to every segment scan. Matching keys are then looked up again,
        since a newer row that does not match may have superseded them.
        """
        keys = self._scan(self._parts(before)).filter(condition).select(self.key)
        return self.read_near(keys, before).filter(condition)

    def lookup(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows matching a row of ``keys``. For a keyed table, pass only key columns."""
        keys = keys.distinct()
        return null_safe_join(self.read_near(keys, before), keys, keys.columns, "semi")

    def written_by(self, increment: int) -> DataFrame:
        """Return the rows inserted or updated by the given increment."""
        return self._resolve([_Segment(increment, increment)], self._scan)

    def write(
        self, increment: int, rows: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Write ``rows`` and delete the keys in ``removed``. A no-op if already committed.

        Keys must be unique across both inputs. Derive both from ``read(before=increment)`` so that
        retries are deterministic.
        """
        parts = self._parts()
        if parts and parts[-1].last >= increment:
            if self.holds(increment):
                return
            raise ValueError(f"{self.folder} is already past increment {increment}.")
        if len(parts) >= self.max_parts:
            self._fold(parts)
        changes = rows.withColumn(_TOMBSTONE_COLUMN, lit(False))
        if removed is not None:
            tombstones = removed.select(*self.key, lit(True).alias(_TOMBSTONE_COLUMN))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        versioned = changes.withColumn(_INCREMENT_COLUMN, lit(increment).cast("bigint"))
        self._store(_Segment(increment, increment), versioned)

    def _resolve(
        self, parts: Sequence[_Segment], scan: Callable[[Sequence[_Segment]], DataFrame]
    ) -> DataFrame:
        """Merge segments, keeping each key's latest row. The base segment is ranked only if tiny."""
        if not parts:
            raise FileNotFoundError(f"Nothing has been written to {self.folder} yet.")
        if not self.key or len(parts) == 1:
            rows = scan(parts)
        elif self._are_tiny(parts[:1]):
            rows = get_latest_by_key(scan(parts), self.key, [_INCREMENT_COLUMN])
        else:
            changes = scan(parts[1:])
            unchanged = null_safe_join(scan(parts[:1]), changes, self.key, "anti")
            rows = unchanged.unionByName(
                get_latest_by_key(changes, self.key, [_INCREMENT_COLUMN])
            )
        return rows.filter(~col(_TOMBSTONE_COLUMN)).drop(
            _TOMBSTONE_COLUMN, _INCREMENT_COLUMN
        )

    def _fold(self, parts: Sequence[_Segment]) -> None:
        """Compact the newest segments, skipping older ones larger than all later ones combined.

        This limits write amplification: a row is rewritten about once each time the table doubles.
        """
        sizes = [self._size(part) for part in parts]
        start = 0
        while start < len(parts) - 2 and sizes[start] > sum(sizes[start + 1 :]):
            start += 1
        rows = self._scan(parts[start:])
        if self.key:
            rows = get_latest_by_key(rows, self.key, [_INCREMENT_COLUMN])
        if start == 0:
            rows = rows.filter(~col(_TOMBSTONE_COLUMN))
        self._store(_Segment(parts[start].first, parts[-1].last), rows)

    def _store(self, part: _Segment, rows: DataFrame) -> None:
        committed, self._schema = self._marked(), rows.schema
        rows = rows.sortWithinPartitions(self.sort_by) if self.sort_by else rows
        rows.write.mode("overwrite").parquet(self._path(part))
        self._sizes.pop(part, None)
        if self._bucket_count(part) > 1:
            # Rebalancing handles skew by splitting a hot key's bucket across tasks.
            bucketed = (
                self._scan([part])
                .select("*", self._bucket(part))
                .hint("rebalance", _BUCKET_COLUMN)
            )
            writer = bucketed.sortWithinPartitions(
                _BUCKET_COLUMN, *self.bucket_by
            ).write.mode("overwrite")
            writer.partitionBy(_BUCKET_COLUMN).parquet(self._bucket_folder(part))
        storage.write_marker(self.spark, self._tally(len(committed) + 1))
        storage.write_marker(self.spark, self._path(part) + _COMMIT_MARKER)
        self._known = [*committed, part]

    def _scan(
        self, parts: Sequence[_Segment], keys: DataFrame | None = None
    ) -> DataFrame:
        if self._schema is None:
            self._schema = self.spark.read.parquet(self._path(parts[-1])).schema
        paths = [path for part in parts for path in self._paths_for(part, keys)]
        # Do not coalesce, even for tiny segments. Spark pushes semi and anti joins below a coalesce,
        # so a single task would sort the entire other side of the join, regardless of its size.
        return self.spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _are_tiny(self, parts: Sequence[_Segment]) -> bool:
        return sum(map(self._size, parts)) <= SHUFFLE_FREELY_BYTES // 128

    def _paths_for(self, part: _Segment, keys: DataFrame | None) -> list[str]:
        """Return the bucket paths for ``keys``, or the segment path if pruning is not possible."""
        folder = self._bucket_folder(part)
        can_prune = keys is not None and set(self.bucket_by) <= set(keys.columns)
        if not (
            can_prune
            and (names := storage.list_names(self.spark, folder, f"{_BUCKET_COLUMN}=*"))
        ):
            return [self._path(part)]
        buckets = keys.select(self._bucket(part)).distinct().collect()
        matching_names = {f"{_BUCKET_COLUMN}={bucket}" for (bucket,) in buckets}
        return [
            storage.join_path(folder, name) for name in names if name in matching_names
        ]

    def _bucket_count(self, part: _Segment) -> int:
        return math.ceil(self._size(part) / BUCKET_BYTES) if self.bucket_by else 1

    def _bucket(self, part: _Segment) -> Column:
        columns = [
            col(name).cast(self._schema[name].dataType) for name in self.bucket_by
        ]
        return pmod(xxhash64(*columns), self._bucket_count(part)).alias(_BUCKET_COLUMN)

    def _bucket_folder(self, part: _Segment) -> str:
        return f"{self._path(part)}.{self._bucket_count(part)}-by-{'-'.join(self.bucket_by)}"

    def _marked(self) -> list[_Segment]:
        """Return all committed segments, refreshing the cached listing only if empty or stale."""
        has_marker = self._known and storage.exists(
            self.spark, self._path(self._known[-1]) + _COMMIT_MARKER
        )
        if not has_marker or storage.exists(
            self.spark, self._tally(len(self._known) + 1)
        ):
            markers = storage.list_names(self.spark, self.folder, f"*{_COMMIT_MARKER}")
            names = [marker.removesuffix(_COMMIT_MARKER) for marker in markers]
            self._known = [_Segment(*map(int, name.split("-"))) for name in names]
        return self._known

    def _tally(self, count: int) -> str:
        return storage.join_path(self.folder, "_tally", str(count))

    def _parts(self, before: int | None = None) -> list[_Segment]:
        """Return the fewest segments that cover all increments below ``before``, oldest first."""
        selected: list[_Segment] = []
        for part in sorted(self._marked(), key=lambda part: (-part.last, part.first)):
            if before is None or part.last < before:
                selected.insert(0, part)
                before = part.first
        return selected

    def _size(self, part: _Segment) -> int:
        if part not in self._sizes:
            self._sizes[part] = storage.size_in_bytes(self.spark, self._path(part))
        return self._sizes[part]

    def _path(self, part: _Segment) -> str:
        return storage.join_path(self.folder, part.name)
