"""Anomaly detection for orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_distinct,
    greatest,
    lit,
    log,
    log1p,
    percentile_approx,
    sqrt,
    try_element_at,
    when,
    xxhash64,
)

from snapfold.functions.money import to_cents
from snapfold.functions.sums import total
from snapfold.functions.times import hours_between
from snapfold.models.snapshots import (
    get_current_orders,
    item_amount,
    explode_order_items,
    snapshot_versions,
)
from snapfold.operators.joins import null_safe_join
from snapfold.operators.ordered import GroupOrdering, count_before
from snapfold.workspace import materialize

_SIGNALS = (
    "price",
    "quantity",
    "amount",
    "item_count",
    "update_count",
    "item_edits",
    "duration",
)
# Signals are log-scaled. For a near-constant signal, this floor makes a doubling score about 1.
_MIN_SCALE = 0.7
# Quantities below 1 are invalid and are scored as this value.
_IMPOSSIBLE_QUANTITY = 100


def order_anomaly_scores(snapshots: DataFrame) -> DataFrame:
    """Return each order's 1-based ``unusual_rank``, anomaly ``score`` and per-signal scores.

    Baselines are estimated from the input orders. A signal scores 0 up to its median and 1 at its
    95th percentile, and the overall score is their Euclidean norm. The signals are:

    * price: the largest absolute deviation of an item's price from its variant's median
    * quantity: the largest quantity, with values below 1 treated as very large
    * amount and item_count: the size of the current order
    * update_count, item_edits and duration: snapshot count, item versions and update time span
    """
    signals_df = _update_signals(snapshots).join(
        _item_signals(snapshots), "order_id", "left"
    )
    signals_df = materialize(signals_df, "signals")
    baselines = signals_df.agg(
        *[percentile_approx(name, [0.5, 0.95]) for name in _SIGNALS]
    ).first()
    subscores = [
        _signal_score(name, *(quantiles or (0.0, 0.0)))
        for name, quantiles in zip(_SIGNALS, baselines)
    ]

    score = sqrt(sum(subscore**2 for subscore in subscores))
    top_index = array_position(array(*subscores), greatest(*subscores)).cast("int")
    scored_df = signals_df.select(
        "order_id",
        score.alias("score"),
        when(score > 0, try_element_at(lit(list(_SIGNALS)), top_index)).alias(
            "main_signal"
        ),
        *[
            subscore.alias(f"{name}_surprise")
            for name, subscore in zip(_SIGNALS, subscores)
        ],
    )
    sortable_df = scored_df.withColumn("highest_first", -col("score"))
    ordering = GroupOrdering(sortable_df, [], ["highest_first", "order_id"])
    ranked_df = ordering.scan(sortable_df, above=count_before())
    return ranked_df.select(
        (col("above") + 1).alias("unusual_rank"), *scored_df.columns
    )


def _signal_score(signal: str, median: float, p95: float) -> Column:
    return greatest((col(signal) - median) / max(p95 - median, _MIN_SCALE), lit(0.0))


def _item_signals(snapshots: DataFrame) -> DataFrame:
    price = to_cents("sale_price")
    quantity = col("quantity")
    items_df = explode_order_items(
        get_current_orders(snapshots, ["variant_id", "quantity", "sale_price"])
    ).select(
        "order_id",
        "variant_id",
        when(quantity < 1, _IMPOSSIBLE_QUANTITY).otherwise(quantity).alias("units"),
        when(price > 0, log(price)).when(price <= 0, 0.0).alias("log_price"),
        item_amount().alias("cents"),
    )
    items_df = materialize(items_df, "items")
    median_prices_df = (
        items_df.filter(col("variant_id").isNotNull())
        .groupBy("variant_id")
        .agg(percentile_approx("log_price", 0.5).alias("usual_log_price"))
    )
    return (
        null_safe_join(items_df, median_prices_df, ["variant_id"], "left")
        .groupBy("order_id")
        .agg(
            F.max(F.abs(col("log_price") - col("usual_log_price"))).alias("price"),
            log(F.max("units")).alias("quantity"),
            log1p(F.abs(total("cents"))).alias("amount"),
            log(count("*")).alias("item_count"),
        )
    )


def _update_signals(snapshots: DataFrame) -> DataFrame:
    items_hash = xxhash64("items.offer_id", "items.quantity", "items.sale_price")
    return (
        snapshot_versions(snapshots)
        .groupBy("order_id")
        .agg(
            log(count_distinct("snapshot_id")).alias("update_count"),
            log(count_distinct(items_hash)).alias("item_edits"),
            log1p(hours_between(F.min("updated_time"), F.max("updated_time"))).alias(
                "duration"
            ),
        )
    )
