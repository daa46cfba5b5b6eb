"""Stores that incrementally maintain individual order tables from parsed snapshots.

Each store expects increasing increment numbers; the first increment is usually the full history.
Merges are idempotent, never reread earlier snapshots, and write only changed rows. Retry a failed
merge with the same increment number; reusing a stored number with different rows is rejected.
Stores in ``stores/`` under a data root can be queried with SQL through ``open_tables``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from snapfold.models.orders import (
    SHIPMENT_COLUMNS,
    WIDE_COLUMNS,
    item_rows,
    order_states,
    build_orders_table,
    build_shipments_table,
    build_wide_table,
)
from snapfold.models.snapshots import (
    HEADER_COLUMNS,
    ITEM_FIELDS,
    LISTING_FIELDS,
    ORDER_KEY,
    VERSION_COLUMNS,
)
from snapfold.operators.joins import null_safe_join
from snapfold.session import run_concurrently
from snapfold.sinks.incremental import IncrementalTable
from snapfold.sinks.merges import (
    register_increment,
    compare_versions,
    insert_new,
    write_upserts,
    upsert_latest,
)
from snapfold.sinks.views import expose
from snapfold.storage import join_path
from snapfold.workspace import materialize

_LINE_KEY = (*ORDER_KEY, *ITEM_FIELDS)


class CurrentOrderStore:
    """Store for the orders and shipments tables, kept consistent by sharing one row per order."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = IncrementalTable(spark, folder, ORDER_KEY, bucket_by=ORDER_KEY)

    def merge(self, increment: int, snapshots: DataFrame) -> DataFrame:
        """Upsert the snapshots and return the ``merge_action`` for each order in them."""
        register_increment(increment, snapshots, self.table)
        expose(self.table.folder, "orders", self.table, HEADER_COLUMNS)
        expose(self.table.folder, "shipments", self.table, SHIPMENT_COLUMNS)
        comparison = upsert_latest(
            self.table, increment, order_states(snapshots), VERSION_COLUMNS
        )
        return comparison.select("order_id", "merge_action")

    def orders(self) -> DataFrame:
        """Return the latest header for each order."""
        return build_orders_table(self.table.read())

    def shipments(self) -> DataFrame:
        """Return the latest shipments for each order."""
        return build_shipments_table(self.table.read())


class CatalogStore:
    """Append-only store for the products and sellers tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self.products = IncrementalTable(
            spark, join_path(folder, "products"), bucket_by=ORDER_KEY
        )
        self.sellers = IncrementalTable(
            spark, join_path(folder, "sellers"), bucket_by=LISTING_FIELDS
        )

    def merge(self, increment: int, snapshots: DataFrame) -> DataFrame:
        """Insert new items and listings, and return the new products with a ``new_listing`` flag."""
        register_increment(increment, snapshots, self.products, self.sellers)
        expose(self._folder, "products", self.products)
        expose(self._folder, "sellers", self.sellers)
        new_products = insert_new(self.products, increment, item_rows(snapshots))
        # New listings can only come from newly inserted products.
        new_listings = insert_new(
            self.sellers, increment, new_products.select(*LISTING_FIELDS)
        )
        flagged = new_listings.withColumn("new_listing", lit(True))
        return null_safe_join(new_products, flagged, LISTING_FIELDS, "left").fillna(
            {"new_listing": False}
        )


class WideStore:
    """Store for the wide table, with a change feed for downstream consumers."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._latest, self._lines = (
            IncrementalTable(spark, join_path(folder, name), key, bucket_by=ORDER_KEY)
            for name, key in (("latest", ORDER_KEY), ("lines", _LINE_KEY))
        )

    def merge(self, increment: int, snapshots: DataFrame) -> None:
        """Insert new items and update the rows of orders whose header or shipments changed."""
        register_increment(increment, snapshots, self._latest, self._lines)
        expose(self._folder, "wide", self._lines, WIDE_COLUMNS)
        comparison = compare_versions(
            self._latest, increment, order_states(snapshots), VERSION_COLUMNS
        )
        comparison = materialize(comparison, "compared")
        changes = self._changed_lines(increment, comparison, item_rows(snapshots))
        run_concurrently(
            snapshots.sparkSession,
            lambda: write_upserts(self._latest, increment, comparison),
            lambda: self._lines.write(increment, changes),
        )

    def changes(self, increment: int) -> DataFrame:
        """Return the rows changed by an increment, with ``row_change`` 'inserted' or 'updated'."""
        return self._lines.written_by(increment).drop("changed_in")

    def read(self, changed_in: int | None = None) -> DataFrame:
        """Read the wide table, including ``row_change`` for increment ``changed_in`` if given."""
        lines = self._lines.read()
        if changed_in is None:
            return lines.drop("row_change", "changed_in")
        change_type = when(col("changed_in") == changed_in, col("row_change"))
        return lines.withColumn("row_change", change_type.otherwise("unchanged")).drop(
            "changed_in"
        )

    def _changed_lines(
        self, increment: int, comparison: DataFrame, items: DataFrame
    ) -> DataFrame:
        """Return new wide rows, plus existing ones whose order header or shipments changed."""
        tracked_columns = [*HEADER_COLUMNS, "shipments"]
        before = struct(*[col("stored")[name].alias(name) for name in tracked_columns])
        after = when(col("merge_action") == "ignored", before).otherwise(
            struct(*tracked_columns)
        )
        orders = comparison.select(
            inline(array(after)), (after != before).alias("is_altered")
        )

        lines = items.withColumn("is_stored", lit(False))
        if not self._lines.is_empty(before=increment):
            existing = self._lines.lookup(
                comparison.select(*ORDER_KEY), before=increment
            )
            lines = lines.union(existing.select(*_LINE_KEY, lit(True)))
        lines = lines.groupBy(*_LINE_KEY).agg(F.max("is_stored").alias("is_stored"))

        change_type = when(~col("is_stored"), "inserted").when(
            col("is_altered"), "updated"
        )
        changed_in = lit(increment).cast("bigint").alias("changed_in")
        wide = build_wide_table(
            lines, orders, change_type.alias("row_change"), changed_in
        )
        return wide.filter(col("row_change").isNotNull())
