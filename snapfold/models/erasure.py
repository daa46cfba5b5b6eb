"""A persisted order history and its five tables, with support for permanent customer erasure."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sha2, struct, unhex

from snapfold import storage
from snapfold.models.orders import (
    latest_states,
    build_order_publication,
    build_products_table,
    build_sellers_table,
)
from snapfold.operators.joins import null_safe_join, null_safe_anti_join
from snapfold.session import cached
from snapfold.sinks.incremental import IncrementalTable
from snapfold.sinks.tables import publish_by_date, replace_table, replace_tables
from snapfold.sources.feeds import SNAPSHOT_SCHEMA
from snapfold.sources.published import DEFAULT_OUTPUT_FOLDER, TRUSTED_FOLDER


class ErasableHistory:
    """Parsed snapshots in ``history/`` under a data root, and the tables published from them.

    All are plain tables that are overwritten in place, so no older versions are retained. For an
    erased order, only a digest of its ID is kept, as a tombstone to filter out later deliveries.

    An erasure stages the retained rows, then writes the digests, and only then overwrites any
    tables. Writing the digests is the commit point: nothing changes before it, and after it any
    later call completes an interrupted erasure.
    """

    def __init__(
        self, spark: SparkSession, data_root: str, processing_date: date | None = None
    ):
        self._spark = spark
        self._root = data_root
        self._date = processing_date
        self._erased = IncrementalTable(
            spark, self._folder("erased"), bucket_by=["digest"]
        )

    def snapshots(self) -> DataFrame:
        """Return the stored snapshot history."""
        return self._read("snapshots").drop("delivery")

    def take_in(self, snapshots: DataFrame) -> None:
        """Append the snapshots, excluding those of erased orders, and publish all tables."""
        self._finish_erasure()
        storage.make_folder(self._spark, self._folder("snapshots"))
        delivery = (self._read("snapshots").agg(F.max("delivery")).first()[0] or 0) + 1
        incoming = snapshots.select(SNAPSHOT_SCHEMA.names).withColumn(
            "delivery", lit(delivery)
        )
        incoming = _with_digest(incoming)
        if not self._erased.is_empty():
            incoming = null_safe_join(
                incoming,
                self._erased.read_near(incoming.select("digest")),
                ["digest"],
                "anti",
            )
        incoming.drop("digest").write.mode("append").parquet(self._folder("snapshots"))
        self._publish()

    def inactive_customers(self, since: datetime) -> DataFrame:
        """Return the customers whose most recent snapshot arrived before ``since``."""
        self._finish_erasure()
        activity = (
            self.snapshots()
            .groupBy("customer_id")
            .agg(F.max("arrived_at").alias("last_seen"))
        )
        return activity.filter(col("last_seen") < since).select("customer_id").dropna()

    def erase(self, customers: DataFrame) -> None:
        """Erase all rows that reference these customers, and all other rows of their orders."""
        self._finish_erasure()
        history = self._read("snapshots")
        has_order_id = col("order_id").isNotNull()
        customer_ids = customers.select("customer_id").dropna()
        matched = null_safe_join(
            history.filter(has_order_id), customer_ids, ["customer_id"], "semi"
        )
        with cached(matched.select("order_id").distinct()) as order_ids:
            # Rows with an order ID are erased by order, so only the rest need a join on customer.
            retained_keyless = null_safe_join(
                history.filter(~has_order_id), customer_ids, ["customer_id"], "anti"
            )
            retained = null_safe_anti_join(
                history.filter(has_order_id), order_ids
            ).union(retained_keyless)
            replace_table(retained, self._folder("staying"))
            digests = _with_digest(order_ids).select("digest")
            self._erased.write((self._erased.last_increment() or 0) + 1, digests)
        self._finish_erasure()

    def _finish_erasure(self) -> None:
        increment = self._erased.last_increment()
        marker = self._folder("finished", str(increment))
        if increment and not storage.exists(self._spark, marker):
            replace_table(self._read("staying"), self._folder("snapshots"))
            self._publish()
            storage.write_marker(self._spark, marker)

    def _publish(self) -> None:
        # Break ties on snapshot ID in favor of the earliest delivery.
        tiebreaker = struct("snapshot_id", -col("delivery"))
        snapshots = self._read("snapshots").withColumn("snapshot_id", tiebreaker)
        output_folder = storage.join_path(self._root, DEFAULT_OUTPUT_FOLDER)
        trusted_folder = storage.join_path(self._root, TRUSTED_FOLDER, "orders")
        # Scan the history twice, for items and for latest states. All tables derive from those.
        products = build_products_table(snapshots)
        products = replace_table(products, storage.join_path(output_folder, "products"))
        with cached(latest_states(snapshots)) as latest:
            publication = build_order_publication(
                latest, products, build_sellers_table(products), self._date
            )
            other_tables = {
                name: df
                for name, df in publication.tables.items()
                if name != "products"
            }
            replace_tables(self._spark, other_tables, output_folder)
            publish_by_date(publication.trusted, trusted_folder)

    def _read(self, name: str) -> DataFrame:
        schema = f"{SNAPSHOT_SCHEMA.toDDL()}, delivery int"
        return self._spark.read.schema(schema).parquet(self._folder(name))

    def _folder(self, *parts: str) -> str:
        return storage.join_path(self._root, "history", *parts)


def _with_digest(snapshots: DataFrame) -> DataFrame:
    return snapshots.withColumn("digest", unhex(sha2("order_id", 256)))
