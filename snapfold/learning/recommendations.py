"""Product variant recommendations for each customer."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    lower,
    regexp_substr,
    row_number,
    sequence,
    struct,
)

from snapfold.models.snapshots import explode_order_items, get_valid_sales_orders
from snapfold.operators.joins import null_safe_join
from snapfold.operators.ordered import (
    GroupOrdering,
    count_before,
    sum_after,
    sum_before,
)
from snapfold.workspace import materialize

# Weight of the global popularity prior, as a pseudo-count of purchases per customer.
_PRIOR_PURCHASES = 5


def variant_recommendations(
    snapshots: DataFrame, cutoff: datetime, top_k: int = 10
) -> DataFrame:
    """Recommend the ``top_k`` variants that each customer did not buy before ``cutoff``.

    Customers tend to buy from the same categories (``kind``, the first word of the item name). The
    model weights each category by the customer's purchases and each variant by its share of the
    category's buyers, then blends in global popularity. ``score`` is proportional to the purchase
    probability.

    Within a category, the score increases with popularity. The best variants are therefore among
    the first ``top_k + n`` of each ranking, where n is the number already purchased from it. This
    gives the exact top-k without a cross join of customers and variants.
    """
    orders_df = get_valid_sales_orders(snapshots, ["variant_id", "item_name"])
    category = lower(regexp_substr("item_name", lit(r"\S+")))
    purchases_df = materialize(
        explode_order_items(orders_df.filter(col("created_time") < lit(cutoff)))
        .dropna(subset=["customer_id", "variant_id"])
        .groupBy("customer_id", "variant_id")
        .agg(F.min(category).alias("kind")),
        "purchases",
    )
    most_common_category = F.max(struct("count", "kind"))["kind"]
    variants_df = materialize(
        purchases_df.groupBy("variant_id", "kind")
        .count()
        .groupBy("variant_id")
        .agg(most_common_category.alias("kind"), F.sum("count").alias("buyers")),
        "variants",
    )
    interactions_df = purchases_df.drop("kind")
    category_candidates_df = _generate_candidates(
        interactions_df, variants_df, ["kind"], top_k
    )
    global_candidates_df = _generate_candidates(interactions_df, variants_df, [], top_k)

    total_purchases = max(purchases_df.count(), 1)
    popularity = _PRIOR_PURCHASES * col("buyers") / total_purchases
    affinity = col("bought") * col("share")
    scored_df = (
        category_candidates_df.select(
            "customer_id", "variant_id", (affinity + popularity).alias("score")
        )
        .union(global_candidates_df.select("customer_id", "variant_id", popularity))
        .groupBy("customer_id", "variant_id")
        .agg(F.max("score").alias("score"))
        .join(interactions_df, ["customer_id", "variant_id"], "anti")
    )
    rank_window = Window.partitionBy("customer_id").orderBy(desc("score"), "variant_id")
    return (
        scored_df.withColumn("suggestion_rank", row_number().over(rank_window))
        .filter(col("suggestion_rank") <= top_k)
        .select("customer_id", "suggestion_rank", "variant_id", "score")
    )


def _generate_candidates(
    interactions_df: DataFrame,
    variants_df: DataFrame,
    group_keys: Sequence[str],
    top_k: int,
) -> DataFrame:
    """Generate candidates from the popularity ranking of each group a customer purchased from.

    Each of the first ``top_k`` unpurchased variants is within ``top_k`` positions of the top of the
    ranking, or of a purchased variant near the top. Adds ``bought``, the customer's purchase count
    in the group, and ``share``, the variant's share of the group's buyers. The result may contain
    duplicates and already purchased variants.
    """
    sortable_df = variants_df.withColumn("popular_first", -col("buyers"))
    ranked_df = GroupOrdering(
        sortable_df, group_keys, ["popular_first", "variant_id"]
    ).scan(
        sortable_df,
        place=count_before(),
        above=sum_before("buyers"),
        below=sum_after("buyers"),
    )
    customer_keys = ["customer_id", *group_keys]
    purchase_ranks_df = null_safe_join(
        interactions_df, ranked_df, ["variant_id"]
    ).select(*customer_keys, "place")
    counts_df = purchase_ranks_df.groupBy(*customer_keys).agg(
        count("*").alias("bought")
    )
    top_purchases_df = null_safe_join(
        purchase_ranks_df, counts_df, customer_keys
    ).filter(col("place") < col("bought") + top_k)
    start_ranks_df = top_purchases_df.unionByName(
        counts_df.withColumn("place", lit(-1))
    )
    next_ranks = explode(sequence(col("place") + 1, col("place") + top_k))

    share = col("buyers") / (col("above") + col("buyers") + col("below"))
    candidate_ranks_df = start_ranks_df.withColumn("place", next_ranks)
    return null_safe_join(
        candidate_ranks_df, ranked_df.withColumn("share", share), [*group_keys, "place"]
    )
