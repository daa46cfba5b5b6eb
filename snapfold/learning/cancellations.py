"""Order cancellation prediction."""

import math
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_size,
    avg,
    col,
    cos,
    count,
    count_if,
    explode_outer,
    greatest,
    lit,
    log,
    log1p,
    sin,
    unix_seconds,
    zeroifnull,
)

from snapfold.functions.times import SECONDS_PER_DAY
from snapfold.models.snapshots import get_current_orders, is_canceled, order_amount
from snapfold.operators.joins import null_safe_join
from snapfold.operators.nested import sorted_distinct_values
from snapfold.schemas import FINAL_STATUSES
from snapfold.workspace import materialize

# Pseudo-count of orders used to smooth each seller's cancellation rate toward the overall rate.
_PRIOR_ORDERS = 25


def cancellation_probabilities(snapshots: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the cancellation probability of finalized orders created at or after ``cutoff``.

    Trains a logistic regression on finalized orders created before the cutoff. Features are limited
    to what is known at order time: amount, item count, time of day and the sellers' historical
    cancellation rates. The result includes each order's actual outcome.
    """
    finalized_df = get_current_orders(
        snapshots, ["seller_id", "quantity", "sale_price"]
    ).filter(
        col("order_status").isin(*FINAL_STATUSES) & col("created_time").isNotNull()
    )
    orders_df = materialize(
        finalized_df.select(
            "order_id",
            is_canceled().alias("canceled"),
            (col("created_time") < lit(cutoff)).alias("is_training"),
            _order_features().alias("own_features"),
            sorted_distinct_values("items.seller_id").alias("sellers"),
        ),
        "finished-orders",
    )
    train_count, canceled_count = (
        orders_df.filter("is_training").agg(count("*"), count_if("canceled")).first()
    )
    base_rate = (canceled_count + 1) / (train_count + 2)
    if canceled_count in (0, train_count):
        scored_df = orders_df
        probability = lit(base_rate)
    else:
        features = array_to_vector(array_append("own_features", col("seller_risk")))
        features_df = orders_df.join(
            _seller_risks(orders_df, base_rate), "order_id"
        ).select("order_id", "canceled", "is_training", features.alias("features"))
        features_df = materialize(features_df, "examples")
        label = col("canceled").cast("double")
        train_df = features_df.filter("is_training").withColumn("label", label)
        scored_df = (
            LogisticRegression(regParam=0.01, tol=1e-4)
            .fit(train_df)
            .transform(features_df)
        )
        probability = vector_to_array(col("probability"))[1]
    return scored_df.filter(~col("is_training")).select(
        "order_id", "canceled", probability.alias("cancel_probability")
    )


def _order_features() -> Column:
    amount = order_amount()
    day_angle = (
        unix_seconds("created_time") % SECONDS_PER_DAY * (math.tau / SECONDS_PER_DAY)
    )
    return array(
        log1p(greatest(amount, lit(0)) / 100),
        (amount <= 0).cast("double"),
        log1p(zeroifnull(array_size("items"))),
        *[
            trig_fn(day_angle * harmonic)
            for harmonic in (1, 2)
            for trig_fn in (sin, cos)
        ],
    )


def _seller_risks(orders_df: DataFrame, base_rate: float) -> DataFrame:
    """Compute the mean cancellation log-odds of each order's sellers from the training set.

    Uses leave-one-out target encoding: each training order is excluded from its own sellers'
    statistics to prevent label leakage.
    """
    order_sellers_df = orders_df.select(
        "*", explode_outer("sellers").alias("seller_id")
    )
    seller_stats_df = (
        order_sellers_df.filter(col("is_training") & col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(count("*").alias("seen"), count_if("canceled").alias("lost"))
    )
    training_flag = col("is_training").cast("int")
    order_count = zeroifnull(col("seen") - training_flag)
    canceled_count = zeroifnull(
        col("lost") - training_flag * col("canceled").cast("int")
    )
    smoothed_rate = (canceled_count + _PRIOR_ORDERS * base_rate) / (
        order_count + _PRIOR_ORDERS
    )
    return (
        null_safe_join(order_sellers_df, seller_stats_df, ["seller_id"], "left")
        .groupBy("order_id")
        .agg(avg(log(smoothed_rate / (1 - smoothed_rate))).alias("seller_risk"))
    )
