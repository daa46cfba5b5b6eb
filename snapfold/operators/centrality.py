"""Centrality measures on a co-occurrence graph, where two values have one edge per shared basket.

The edges are never materialized, because a basket of n members would produce n**2 of them.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    ceil,
    col,
    explode,
    lit,
    sequence,
    shiftright,
    size,
    struct,
    zeroifnull,
)

from snapfold.functions.digests import content_digest
from snapfold.operators.joins import null_safe_join
from snapfold.operators.ordered import GroupOrdering, count_before
from snapfold.workspace import materialize

_STEPS_PER_CHECKPOINT = 5


def build_basket_memberships(baskets: DataFrame) -> DataFrame:
    """Build the membership table from baskets whose ``members`` is a sorted array of distinct values.

    Returns one row per ``node`` and distinct ``basket`` of two or more members, with the basket's
    ``size`` and its occurrence count as ``weight``.
    """
    basket_counts = baskets.filter(size("members") > 1).groupBy("members").count()
    keyed_baskets = basket_counts.select(
        content_digest(basket_counts.schema, ["members"]).alias("basket"),
        size("members").alias("size"),
        col("count").alias("weight"),
        "members",
    )
    exploded = keyed_baskets.select("*", explode("members").alias("node"))
    return materialize(exploded.drop("members"), "memberships")


def page_rank(
    memberships: DataFrame, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each node's weighted PageRank ``score`` after ``steps`` iterations from uniform scores.

    In each iteration, every node contributes its score per edge to each of its baskets and receives
    the other members' contributions. This costs one row per membership. Each basket came from a
    single row, so its window partition is bounded.
    """
    strength = F.sum(col("weight") * (col("size") - 1)).alias("strength")
    nodes = memberships.groupBy("node").agg(strength)
    node_count = max(nodes.count(), 1)
    scores = nodes.withColumn("score", lit(1 / node_count))

    contribution = col("score") / col("strength")
    incoming_score = col("weight") * (
        F.sum(contribution).over(Window.partitionBy("basket")) - contribution
    )
    score = ((1 - damping) / node_count + damping * F.sum("received")).alias("score")
    for step in range(1, steps + 1):
        received = null_safe_join(memberships, scores, ["node"]).withColumn(
            "received", incoming_score
        )
        scores = received.groupBy("node").agg(strength, score)
        if step % _STEPS_PER_CHECKPOINT == 0 and step < steps:
            scores = materialize(scores, "scores")
    return scores.select("node", "score")


def count_neighbours(memberships: DataFrame, tile_size: int = 2_048) -> DataFrame:
    """Compute each node's exact ``neighbour_count``: the number of distinct other nodes in its baskets.

    A node's largest basket (``home``) is counted by size alone. The others are unioned as bitsets.
    Nodes with the same largest basket get adjacent bits, so a large basket needs few 64-bit words.
    Baskets are split into tiles so that no single task does all the work for a large basket.
    """
    largest_baskets = memberships.groupBy("node").agg(
        F.max(struct("size", "basket")).alias("home")
    )
    numbered = GroupOrdering(largest_baskets, [], ["home", "node"]).scan(
        largest_baskets, number=count_before()
    )
    members = materialize(null_safe_join(memberships, numbered, ["node"]), "members")
    members = members.withColumn("tiles", ceil(col("size") / tile_size))

    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), col("number") % 64)
    bitset_words = members.groupBy(
        "basket", "tiles", shiftright("number", 6).alias("word")
    ).agg(bit_or(bit_mask).alias("bits"))
    other_memberships = members.filter(col("basket") != col("home.basket"))
    neighbour_bits = (
        other_memberships.withColumn(
            "tile", explode(sequence(lit(0), col("tiles") - 1))
        )
        .join(
            bitset_words.withColumn("tile", col("word") % col("tiles")),
            ["basket", "tile"],
        )
        .groupBy("node", col("home.basket").alias("home"), "word")
        .agg(bit_or("bits").alias("met"))
    )
    largest_basket_bits = bitset_words.select(
        col("basket").alias("home"), "word", "bits"
    )
    extra_bit_count = bit_count(col("met").bitwiseAND(bitwise_not(zeroifnull("bits"))))
    extra_counts = (
        null_safe_join(neighbour_bits, largest_basket_bits, ["home", "word"], "left")
        .groupBy("node")
        .agg(F.sum(extra_bit_count).alias("strangers"))
    )
    neighbour_count = col("home.size") - 1 + zeroifnull("strangers")
    return largest_baskets.join(extra_counts, "node", "left").select(
        "node", neighbour_count.alias("neighbour_count")
    )
