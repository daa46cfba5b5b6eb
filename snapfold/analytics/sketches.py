"""Approximate aggregations using bounded-size sketches, mergeable across tasks and time periods."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    xxhash64,
)

from snapfold.functions.times import instant, seconds_between, utc_month, utc_week
from snapfold.models.snapshots import explode_item_history

# 2**14 registers give a standard error of 0.8% and use at most 16 KB.
_REGISTER_BITS = 14
# A quantile's rank error is at most the row count divided by this value.
_QUANTILE_ACCURACY = 10_000
# A count's error is at most 3.5 times the total count divided by this value.
_TRACKED_KEYS = 10_000


def monthly_customer_sketches(snapshots: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of customers per seller and order creation month."""
    with_month_df = snapshots.withColumn(
        "order_month", utc_month(instant("created_at"))
    )
    sales_df = explode_item_history(
        with_month_df, ["seller_id"], "customer_id", "order_month"
    ).dropna()
    # Hash the IDs first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("customer_id"), _REGISTER_BITS)
    return sales_df.groupBy("seller_id", "order_month").agg(sketch.alias("sketch"))


def estimate_customers(sketches: DataFrame, period: Column) -> DataFrame:
    """Estimate distinct customers per seller and ``period``, any expression on ``order_month``."""
    estimate = hll_sketch_estimate(hll_union_agg("sketch")).alias("customer_estimate")
    return sketches.groupBy("seller_id", period.alias("period")).agg(estimate)


def arrival_lag_percentiles(snapshots: DataFrame) -> DataFrame:
    """Compute percentiles of the update-to-arrival lag in seconds for each arrival week."""
    lag = seconds_between(instant("updated_at"), "arrived_at").alias("lag")
    lags_df = snapshots.select(
        "snapshot_id", utc_week("arrived_at").alias("arrival_week"), lag
    )
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "lag", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        lags_df.filter(col("lag").isNotNull())
        .distinct()
        .groupBy("arrival_week")
        .agg(
            count("*").alias("snapshot_count"),
            *[quantiles[i].alias(f"p{p}_seconds") for i, p in enumerate(percentiles)],
            F.max("lag").alias("max_seconds"),
        )
    )


def hot_keys(snapshots: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the heavy hitters among order, customer, seller and variant IDs.

    Returns every value with at least ``min_share`` of its key's occurrences, and none with less
    than half of that. The filter threshold is midway between the two, a margin well above the
    error of the frequent-items sketch.
    """
    key_columns = {
        "order_id": array("order_id"),
        "customer_id": array("customer_id"),
        "seller_id": col("items.seller_id"),
        "variant_id": col("items.variant_id"),
    }
    values_by_key = map_from_arrays(
        lit(list(key_columns)), array(*key_columns.values())
    )
    occurrences_df = (
        snapshots.select(explode(values_by_key).alias("key_name", "key_values"))
        .select("key_name", explode("key_values").alias("key_value"))
        .filter(col("key_value").isNotNull())
    )
    k = int(2 / min_share)
    max_tracked = max(_TRACKED_KEYS, 50 * k)
    top_k = call_function("approx_top_k", col("key_value"), lit(k), lit(max_tracked))
    return (
        occurrences_df.groupBy("key_name")
        .agg(top_k.alias("top"), count("*").alias("total_count"))
        .select(
            "key_name",
            inline("top").alias("key_value", "count_estimate"),
            "total_count",
        )
        .filter(col("count_estimate") >= 0.75 * min_share * col("total_count"))
    )
