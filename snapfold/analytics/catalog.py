"""Seller dimension, variant identity resolution and market basket analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    get,
    size,
    struct,
    when,
)

from snapfold.models.snapshots import (
    LISTING_FIELDS,
    get_current_orders,
    is_canceled,
    explode_item_history,
)
from snapfold.operators.centrality import (
    build_basket_memberships,
    count_neighbours,
    page_rank,
)
from snapfold.operators.components import connected_components
from snapfold.operators.itemsets import find_frequent_itemsets
from snapfold.operators.joins import null_safe_join
from snapfold.operators.nested import sorted_distinct_values
from snapfold.workspace import materialize


def seller_dimension(snapshots: DataFrame) -> DataFrame:
    """Build the seller dimension, with one row per seller.

    Includes the latest name, distinct name, SKU and variant counts, and first and last seen times.
    """
    listings = (
        explode_item_history(snapshots, LISTING_FIELDS, "updated_time")
        .filter(col("seller_id").isNotNull())
        .groupBy(*LISTING_FIELDS)
        .agg(
            F.min("updated_time").alias("first_seen"),
            F.max("updated_time").alias("last_seen"),
        )
    )
    name_version = when(
        col("seller_name").isNotNull(), struct("last_seen", "seller_name")
    )
    return listings.groupBy("seller_id").agg(
        F.max(name_version)["seller_name"].alias("seller_name"),
        count_distinct("seller_name").alias("name_count"),
        count_distinct("seller_sku").alias("sku_count"),
        count_distinct("variant_id").alias("variant_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def variant_identity_groups(snapshots: DataFrame) -> DataFrame:
    """Group variants that represent the same product, based on shared seller SKUs.

    The group ID is its lowest variant ID. Each variant is linked only to the lowest variant ID of
    its SKU, which connects them all without generating every pair.
    """
    sku_key = ["seller_id", "seller_sku"]
    listings = explode_item_history(snapshots, [*sku_key, "variant_id"])
    listings = materialize(
        listings.filter(col("variant_id").isNotNull()).distinct(), "listings"
    )
    anchors = (
        listings.dropna().groupBy(*sku_key).agg(F.min("variant_id").alias("anchor"))
    )
    edges = null_safe_join(listings, anchors, sku_key, "left").select(
        "variant_id", coalesce("anchor", "variant_id").alias("anchor")
    )
    groups = connected_components(edges).toDF("variant_id", "group_id")
    sizes = groups.groupBy("group_id").agg(count("*").alias("group_size"))
    return null_safe_join(groups, sizes, ["group_id"])


def variant_baskets(snapshots: DataFrame) -> DataFrame:
    """Return the distinct variants of each current order as ``members``.

    Cancelled orders and empty baskets are excluded.
    """
    orders = get_current_orders(snapshots, ["variant_id"]).filter(~is_canceled())
    baskets = orders.select(sorted_distinct_values("items.variant_id").alias("members"))
    return baskets.filter(array_size("members") > 0)


def frequent_baskets(
    snapshots: DataFrame, min_orders: int = 5, max_size: int = 4
) -> DataFrame:
    """Return itemsets of two or more variants found in at least ``min_orders`` orders.

    Variants are sorted within each itemset.
    """
    itemsets = find_frequent_itemsets(variant_baskets(snapshots), min_orders, max_size)
    return itemsets.filter(size("members") > 1).select(
        *[
            get("members", index).alias(f"variant_{index + 1}")
            for index in range(max_size)
        ],
        size("members").alias("set_size"),
        col("basket_count").alias("order_count"),
    )


def variants_bought_together(snapshots: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return variant pairs found in at least ``min_orders`` orders, with their lift."""
    baskets = materialize(variant_baskets(snapshots), "baskets")
    itemsets = find_frequent_itemsets(baskets, min_orders, max_size=2)
    first = get("members", 0)
    second = get("members", 1)
    singletons = itemsets.filter(second.isNull()).select(first, "basket_count")
    pairs = itemsets.filter(second.isNotNull()).select(first, second, "basket_count")
    pairs = pairs.toDF("variant_a", "variant_b", "pair_orders")
    for side in "ab":
        counts = singletons.toDF(f"variant_{side}", f"orders_{side}")
        pairs = null_safe_join(pairs, counts, [f"variant_{side}"])
    count_product = col("orders_a").cast("double") * col("orders_b")
    return pairs.withColumn(
        "lift", col("pair_orders") * float(baskets.count()) / count_product
    )


def copurchase_rank(snapshots: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each variant's neighbour count and PageRank in the co-purchase graph."""
    graph = build_basket_memberships(variant_baskets(snapshots))
    ranked = count_neighbours(graph).join(page_rank(graph, iterations), "node")
    return ranked.withColumnRenamed("node", "variant_id")
