"""Build the published tables from parsed snapshots: individually, together or incrementally."""

from datetime import date, datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from snapfold.models import orders
from snapfold.models.erasure import ErasableHistory
from snapfold.models.order_stores import CatalogStore, CurrentOrderStore, WideStore
from snapfold.models.sender_names import with_sender_names
from snapfold.models.snapshots import (
    HEADER_COLUMNS,
    LISTING_FIELDS,
    explode_item_history,
)
from snapfold.schemas import ORDER_SCHEMA
from snapfold.sinks.releases import Releases, release_number
from snapfold.sinks.tables import publish_by_date, replace_table, replace_tables
from snapfold.sources import feeds
from snapfold.sources.published import (
    DEFAULT_OUTPUT_FOLDER,
    LIVE_ZONE,
    STORES_ZONE,
    open_tables,
    run_sql,
)
from snapfold.storage import join_path
from snapfold.streaming.launch import create_file_stream_reader
from snapfold.streaming.live_revenue import SellerRevenue
from snapfold.workspace import new_scratch_path

# The day after the last arrival in the recorded snapshots and in their updates, respectively.
SNAPSHOTS_PROCESSING_DATE = date(2024, 7, 1)
UPDATES_PROCESSING_DATE = date(2024, 7, 15)
INACTIVE_SINCE = datetime(2024, 4, 1, tzinfo=timezone.utc)

SELLER_STATUS_QUERY = """
    WITH sales AS (
        SELECT seller_id, order_id, count(*) AS product_rows
        FROM products
        WHERE seller_id IS NOT NULL
        GROUP BY seller_id, order_id
    ),
    shipping AS (
        SELECT order_id, array_size(s.shipments.shipment_status) > 0 AS is_shipped FROM shipments s
    ),
    by_status AS (
        SELECT seller_id, order_status, sum(product_rows) AS product_rows, count(*) AS order_count,
               count_if(is_shipped) AS shipped_orders
        FROM orders
        JOIN shipping ON shipping.order_id = orders.order_id
        -- A null-safe key gets its own shuffle, in which Spark can split an oversized order.
        JOIN sales ON sales.order_id <=> orders.order_id
        GROUP BY seller_id, order_status
    ),
    listings AS (SELECT seller_id, count(*) AS listing_count FROM sellers GROUP BY seller_id)
    SELECT * FROM by_status JOIN listings USING (seller_id)
"""

SELLER_OVERVIEW_QUERY = """
    WITH sales AS (
        SELECT seller_id, order_id, count(*) AS product_rows
        FROM products
        WHERE seller_id IS NOT NULL
        GROUP BY seller_id, order_id
    ),
    sold AS (
        SELECT seller_id, sum(product_rows) AS product_rows, count(*) AS order_count,
               count_if(order_status = 'DELIVERED') AS delivered_orders
        FROM sales JOIN orders ON sales.order_id <=> orders.order_id
        GROUP BY seller_id
    ),
    listings AS (SELECT seller_id, count(*) AS listing_count FROM sellers GROUP BY seller_id),
    earned AS (SELECT seller_id, sum(revenue_cents) AS cents FROM revenue GROUP BY seller_id)
    SELECT seller_id, product_rows, listing_count, order_count, delivered_orders,
           coalesce(cents, 0) AS revenue_cents
    FROM sold JOIN listings USING (seller_id) LEFT JOIN earned USING (seller_id)
"""


def orders_current(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Overwrite the orders table with the latest header of each order."""
    latest = orders.latest_states(feeds.order_snapshots(spark, data_dir))
    return replace_table(
        orders.build_orders_table(latest),
        output_path or new_scratch_path(spark, "orders"),
    )


def shipments_current(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Overwrite the shipments table with the latest shipments array of each order."""
    latest = orders.latest_states(feeds.order_snapshots(spark, data_dir))
    return replace_table(
        orders.build_shipments_table(latest),
        output_path or new_scratch_path(spark, "shipments"),
    )


def order_items(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Overwrite the products table with the distinct items from each order's full history."""
    products = orders.build_products_table(feeds.order_snapshots(spark, data_dir))
    return replace_table(products, output_path or new_scratch_path(spark, "products"))


def seller_catalog(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Overwrite the sellers table with every distinct listing ever ordered."""
    listings = explode_item_history(
        feeds.order_snapshots(spark, data_dir), LISTING_FIELDS
    )
    return replace_table(
        orders.build_sellers_table(listings),
        output_path or new_scratch_path(spark, "sellers"),
    )


def order_lines_wide(
    spark: SparkSession,
    data_dir: str,
    processing_date: date | None = SNAPSHOTS_PROCESSING_DATE,
) -> DataFrame:
    """Build the wide table: items with a seller, joined to the latest header and shipments."""
    return orders.build_publication_from_snapshots(
        feeds.order_snapshots(spark, data_dir), processing_date
    ).trusted


def wide_with_sender_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide table with source field names, for SQL written against those names."""
    return with_sender_names(order_lines_wide(spark, data_dir), ORDER_SCHEMA)


def _build_order_state(spark: SparkSession, data_dir: str) -> orders.OrderState:
    """Rank and deduplicate the snapshots once, for reuse by all derived tables."""
    state = orders.OrderState(spark, new_scratch_path(spark, "state"))
    state.add(0, feeds.order_snapshots(spark, data_dir))
    return state


def _publish_analyst_tables(spark: SparkSession, data_dir: str) -> str:
    """Write the four analyst tables to a new data root's output folder and return the root."""
    data_root = new_scratch_path(spark, "published")
    publication = _build_order_state(spark, data_dir).publication(
        SNAPSHOTS_PROCESSING_DATE
    )
    replace_tables(
        spark, publication.tables, join_path(data_root, DEFAULT_OUTPUT_FOLDER)
    )
    return data_root


def published_tables_sql(
    spark: SparkSession, data_dir: str, statement: str = SELLER_STATUS_QUERY
) -> DataFrame:
    """Publish the four analyst tables and run a SQL query on them (default: sales by seller)."""
    return run_sql(
        spark, open_tables(spark, _publish_analyst_tables(spark, data_dir)), statement
    )


def wide_from_published_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the wide table by joining the four analyst tables, without any raw history."""
    return orders.join_analyst_tables(
        **open_tables(spark, _publish_analyst_tables(spark, data_dir))
    )


def wide_partition_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish three date-partitioned wide tables in replace and keep modes; count retained rows."""
    snapshots = feeds.order_snapshots(spark, data_dir)
    arrived_at = col("arrived_at")
    runs = [
        (
            date(2024, 6, 1),
            snapshots.filter(arrived_at < datetime(2024, 6, 1, tzinfo=timezone.utc)),
        ),
        (
            SNAPSHOTS_PROCESSING_DATE,
            snapshots.filter(arrived_at < datetime(2024, 6, 15, tzinfo=timezone.utc)),
        ),
        (SNAPSHOTS_PROCESSING_DATE, snapshots),
    ]
    root = new_scratch_path(spark, "dated")
    for processing_date, run_snapshots in runs:
        wide_df = orders.build_publication_from_snapshots(
            run_snapshots, processing_date
        ).trusted
        latest_date_df = publish_by_date(wide_df, join_path(root, "replace"))
        # The first target contains only this run, so copy from it to avoid recomputing the join.
        all_dates_df = publish_by_date(
            latest_date_df, join_path(root, "keep"), keep_earlier_dates=True
        )
    return (
        latest_date_df.withColumn("publish_mode", lit("replace"))
        .union(all_dates_df.withColumn("publish_mode", lit("keep")))
        .groupBy("publish_mode", "processing_date", "order_status")
        .agg(
            count("*").alias("line_count"),
            count_distinct("order_id").alias("order_count"),
        )
    )


def consistent_table_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all five tables as one release; audit read consistency before, during and after.

    Each reader opens the tables in one of these phases but only reads them at the end. Its row
    contains the release number, each table's row count, and the number of rows that differ between
    the wide table and the join of the other four. Mixing two runs would make that number nonzero.
    """
    state = _build_order_state(spark, data_dir)
    releases = Releases(spark, new_scratch_path(spark, "releases"))
    audits = []

    def audit_current_release(phase: str) -> None:
        release_col = lit(release_number(releases.current()))
        audit = orders.audit_tables(**releases.open())
        audits.append(
            audit.select(lit(phase).alias("opened"), release_col.alias("release"), "*")
        )

    releases.publish(state.publication(SNAPSHOTS_PROCESSING_DATE).all_tables())
    audit_current_release("before")
    state.add(1, feeds.order_updates(spark, data_dir))
    staged = releases.stage(state.publication(UPDATES_PROCESSING_DATE).all_tables())
    audit_current_release("during")
    releases.promote(staged)
    audit_current_release("after")
    return reduce(DataFrame.union, audits)


def orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the current orders, upsert the updates, and return each order with its merge action."""
    store = CurrentOrderStore(spark, new_scratch_path(spark, "current-orders"))
    store.merge(0, feeds.order_snapshots(spark, data_dir))
    actions = store.merge(1, feeds.order_updates(spark, data_dir))
    merged = store.table.read().select(*HEADER_COLUMNS, "snapshot_id", "shipment_count")
    return merged.join(actions, "order_id", "left").fillna(
        {"merge_action": "untouched"}
    )


def items_insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store products and sellers, insert new rows from the updates, and return the new products."""
    store = CatalogStore(spark, new_scratch_path(spark, "catalog"))
    store.merge(0, feeds.order_snapshots(spark, data_dir))
    return store.merge(1, feeds.order_updates(spark, data_dir))


def wide_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the wide table, refresh it incrementally, and report each row's change status."""
    store = WideStore(spark, new_scratch_path(spark, "wide"))
    store.merge(0, feeds.order_snapshots(spark, data_dir))
    store.merge(1, feeds.order_updates(spark, data_dir))
    return store.read(changed_in=1)


def maintained_tables_sql(
    spark: SparkSession, data_dir: str, statement: str = SELLER_OVERVIEW_QUERY
) -> DataFrame:
    """Maintain tables through merges and streaming, then query them (default: seller overview)."""
    data_root = new_scratch_path(spark, "maintained")
    order_store = CurrentOrderStore(spark, join_path(data_root, STORES_ZONE, "orders"))
    catalog_store = CatalogStore(spark, join_path(data_root, STORES_ZONE, "catalog"))
    revenue = SellerRevenue(spark, join_path(data_root, LIVE_ZONE, "revenue"))
    for batch_id, read_feed in enumerate((feeds.order_snapshots, feeds.order_updates)):
        snapshots = read_feed(spark, data_dir)
        landing_path = join_path(data_root, "landing")
        snapshots.write.mode("append").parquet(landing_path)
        stream = (
            create_file_stream_reader(spark)
            .schema(snapshots.schema)
            .parquet(landing_path)
        )
        query = revenue.start(stream, until_drained=True)
        order_store.merge(batch_id, snapshots)
        catalog_store.merge(batch_id, snapshots)
        query.awaitTermination()
    return run_sql(spark, open_tables(spark, data_root), statement)


def customer_erasure(
    spark: SparkSession, data_dir: str, inactive_since: datetime = INACTIVE_SINCE
) -> DataFrame:
    """Erase inactive customers' orders, ingest the updates, and return the remaining orders."""
    data_root = new_scratch_path(spark, "erasable")
    history = ErasableHistory(spark, data_root, UPDATES_PROCESSING_DATE)
    history.take_in(feeds.order_snapshots(spark, data_dir))
    history.erase(history.inactive_customers(inactive_since))
    history.take_in(feeds.order_updates(spark, data_dir))

    tables = open_tables(spark, data_root)
    remaining = tables["orders"].select(
        "order_id", "customer_id", "order_status", "updated_at"
    )
    versions = history.snapshots().select("order_id", "snapshot_id").distinct()
    for count_col, df in {
        "snapshot_count": versions,
        "product_rows": tables["products"],
    }.items():
        counts = df.groupBy("order_id").agg(count("*").alias(count_col))
        remaining = remaining.join(counts, "order_id", "left").fillna({count_col: 0})
    return remaining
