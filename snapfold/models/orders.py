"""The order model: four analyst tables and one wide table.

=========  ==================================================================
orders     The header of each order's latest snapshot
shipments  The shipments array of that same snapshot
products   Every distinct item across all versions of an order
sellers    Every distinct listing: seller, name, SKU and variant
trusted    Products with a seller, joined to their order header and shipments
=========  ==================================================================

Products keep all versions of an item, so summing them, or the wide table, overstates revenue.
"""

from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, xxhash64

from snapfold.models.base import Model, ModelState, Publication, add_processing_date
from snapfold.models.snapshots import (
    HEADER_COLUMNS,
    LISTING_FIELDS,
    ORDER_KEY,
    VERSION_COLUMNS,
    shipment_count,
    snapshot_versions,
)
from snapfold.operators.joins import null_safe_join
from snapfold.operators.nested import flatten_children
from snapfold.operators.versions import get_latest_by_key
from snapfold.session import run_concurrently
from snapfold.sinks.incremental import IncrementalTable
from snapfold.sinks.merges import insert_new, upsert_latest
from snapfold.storage import join_path

SHIPMENT_COLUMNS = ("order_id", "shipments", "updated_at")
WIDE_COLUMNS = (
    "order_id",
    "customer_id",
    "created_at",
    "item_name",
    "offer_id",
    "list_price",
    "sale_price",
    "offer_discount",
    "quantity",
    "seller_sku",
    "seller_id",
    "seller_name",
    "variant_id",
    "shipments",
    "payment_status",
    "order_status",
    "updated_at",
)


def order_states(snapshots: DataFrame) -> DataFrame:
    """Select the header, shipments and version columns of each snapshot with an order ID."""
    return snapshot_versions(snapshots).select(
        *HEADER_COLUMNS, "shipments", *VERSION_COLUMNS
    )


def latest_states(snapshots: DataFrame) -> DataFrame:
    """Return each order's latest state, ranked once for both the orders and shipments tables."""
    return get_latest_by_key(order_states(snapshots), ORDER_KEY, VERSION_COLUMNS)


def item_rows(snapshots: DataFrame) -> DataFrame:
    """Explode snapshots into one row per item, with ``order_id``. Null order IDs are skipped."""
    return flatten_children(
        snapshots.filter(col("order_id").isNotNull()), "items", ORDER_KEY
    )


def build_orders_table(latest: DataFrame) -> DataFrame:
    """Select the order headers from the latest states."""
    return latest.select(*HEADER_COLUMNS)


def build_shipments_table(latest: DataFrame) -> DataFrame:
    """Select the shipments arrays from the latest states, preserving null and empty arrays."""
    return latest.select(*SHIPMENT_COLUMNS)


def build_products_table(snapshots: DataFrame) -> DataFrame:
    """Return the distinct items of each order across all its versions."""
    return item_rows(snapshots).distinct()


def build_sellers_table(items: DataFrame) -> DataFrame:
    """Return the distinct listings in the item rows."""
    return items.select(*LISTING_FIELDS).distinct()


def build_wide_table(
    products: DataFrame, latest: DataFrame, *extra_columns: Column
) -> DataFrame:
    """Join products that have a seller to their latest order state, adding any ``extra_columns``.

    Every product's seller is in the sellers table, so a null filter replaces that join. Joining
    would filter out the same rows and also fan out each product by its seller's listings.
    """
    products_with_seller = products.filter(col("seller_id").isNotNull())
    return null_safe_join(products_with_seller, latest, ORDER_KEY).select(
        *WIDE_COLUMNS, *extra_columns
    )


def join_analyst_tables(
    orders: DataFrame, products: DataFrame, sellers: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Join the four analyst tables into wide rows, without assuming they are consistent."""
    matched_products = null_safe_join(
        products, sellers.select("seller_id").distinct(), ["seller_id"], "semi"
    )
    return build_wide_table(
        matched_products, orders.join(shipments.drop("updated_at"), "order_id")
    )


def audit_tables(
    orders: DataFrame,
    products: DataFrame,
    sellers: DataFrame,
    shipments: DataFrame,
    trusted: DataFrame,
) -> DataFrame:
    """Return a single row with each published table's row count and ``mismatched_rows``.

    ``mismatched_rows`` counts the rows, compared by hash, that differ between the wide table and
    the join of the other four. It is 0 if all five tables come from the same run.
    """
    expected = join_analyst_tables(orders, products, sellers, shipments)
    row_hash = xxhash64(*WIDE_COLUMNS).alias("row")
    weighted_hashes = expected.select(row_hash, lit(1).alias("side")).union(
        trusted.select(row_hash, lit(-1))
    )
    tables_by_metric = {
        "order_rows": orders,
        "product_rows": products,
        "seller_rows": sellers,
        "shipment_rows": shipments,
        "wide_rows": trusted,
        "mismatched_rows": weighted_hashes.groupBy("row")
        .agg(F.sum("side").alias("net"))
        .filter("net != 0"),
    }
    label_dfs = [
        df.select(lit(name).alias("label")) for name, df in tables_by_metric.items()
    ]
    row_counts = [
        count_if(col("label") == name).alias(name) for name in tables_by_metric
    ]
    return reduce(DataFrame.union, label_dfs).agg(*row_counts)


def order_summary(publication: Publication) -> DataFrame:
    """Return the status, version, shipment count and row counts of each published order.

    Every join input has one row per order, so force sort-merge joins to prevent a broadcast, even
    when the selected columns look small on disk.
    """
    tables = publication.all_tables()
    summary = tables["orders"].select("order_id", "order_status", "updated_at")
    shipments = tables["shipments"].select("order_id", shipment_count())
    summary = summary.join(shipments.hint("merge"), "order_id")
    for name, table in {"product_rows": "products", "wide_rows": "trusted"}.items():
        counts = tables[table].groupBy("order_id").agg(count("*").alias(name))
        summary = summary.join(counts.hint("merge"), "order_id", "left").fillna(
            {name: 0}
        )
    return summary


def build_order_publication(
    latest: DataFrame,
    products: DataFrame,
    sellers: DataFrame,
    processing_date: date | None = None,
) -> Publication:
    """Build all five tables from the latest states, distinct items and distinct listings."""
    return Publication(
        trusted=add_processing_date(
            build_wide_table(products, latest), processing_date
        ),
        tables={
            "orders": build_orders_table(latest),
            "products": products,
            "sellers": sellers,
            "shipments": build_shipments_table(latest),
        },
    )


def build_publication_from_snapshots(
    snapshots: DataFrame, processing_date: date | None = None
) -> Publication:
    """Build all five tables from the given snapshots."""
    latest = latest_states(snapshots)
    products = build_products_table(snapshots)
    return build_order_publication(
        latest, products, build_sellers_table(products), processing_date
    )


def _as_snapshots(history: DataFrame) -> DataFrame:
    """Use ``origin`` as the ``snapshot_id`` tiebreaker, since documents have no ID of their own."""
    return history.withColumnRenamed("origin", "snapshot_id")


class OrderModel(Model):
    """The order model used by the stream runner and the batch rebuild."""

    def build(self, history: DataFrame, processing_date: date) -> Publication:
        return build_publication_from_snapshots(_as_snapshots(history), processing_date)

    def open_state(self, spark: SparkSession, folder: str) -> ModelState:
        return OrderState(spark, folder)


class OrderState(ModelState):
    """Incremental state for the five tables: latest order states, distinct items and listings.

    Merges are order-independent and idempotent, so the result matches a full rebuild. Accepts
    both parsed snapshots and documents.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.latest = IncrementalTable(
            spark, join_path(folder, "latest"), ORDER_KEY, bucket_by=ORDER_KEY
        )
        self.products = IncrementalTable(
            spark, join_path(folder, "products"), bucket_by=ORDER_KEY
        )
        self.sellers = IncrementalTable(
            spark, join_path(folder, "sellers"), bucket_by=LISTING_FIELDS
        )

    def add(self, increment: int, history: DataFrame) -> None:
        snapshots = _as_snapshots(history)

        def merge_catalog() -> None:
            new_products = insert_new(self.products, increment, item_rows(snapshots))
            # New listings can only come from newly inserted products.
            insert_new(self.sellers, increment, new_products.select(*LISTING_FIELDS))

        run_concurrently(
            history.sparkSession,
            lambda: upsert_latest(
                self.latest, increment, order_states(snapshots), VERSION_COLUMNS
            ),
            merge_catalog,
        )

    def publication(self, processing_date: date) -> Publication:
        latest = self.latest.read()
        products = self.products.read()
        sellers = self.sellers.read()
        publication = build_order_publication(
            latest, products, sellers, processing_date
        )
        if not (self.latest.is_tiny() and self.products.is_tiny()):
            wide = build_wide_table(products.hint("merge"), latest)
            publication = replace(
                publication, trusted=add_processing_date(wide, processing_date)
            )
        last_increment = self.latest.last_increment()
        append_only = {"products": self.products, "sellers": self.sellers}
        additions = {
            name: table.written_by(last_increment)
            for name, table in append_only.items()
        }
        # A single increment has no versions to resolve, so rescanning is cheaper than caching.
        shared = [] if self.latest.is_empty(before=last_increment) else [latest]
        return replace(publication, additions=additions, shared=shared)
