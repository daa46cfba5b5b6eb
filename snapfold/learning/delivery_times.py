"""Per-seller delivery time prediction for paid orders."""

import math
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, lit, log, zeroifnull

from snapfold.analytics.fulfilment import deliveries
from snapfold.operators.joins import null_safe_join
from snapfold.operators.ranks import describe_groups
from snapfold.workspace import materialize

# Pseudo-count of deliveries used to shrink each seller's estimate toward the global median.
_PRIOR_DELIVERIES = 3
_DEFAULT_DELIVERY_HOURS = 120.0


def delivery_time_predictions(snapshots: DataFrame, cutoff: datetime) -> DataFrame:
    """Return actual and predicted payment-to-delivery hours for orders paid at or after ``cutoff``.

    The prediction is the seller's median over deliveries before the cutoff, which minimises
    absolute error. It is shrunk toward the global median on a log scale, with more shrinkage for
    sellers with fewer deliveries.
    """
    deliveries_df = materialize(
        deliveries(snapshots).filter(col("hours") > 0), "deliveries"
    )
    train_df = deliveries_df.filter(col("delivered_time") < lit(cutoff))
    log_hours_df = train_df.select("seller_id", log("hours").alias("log_hours"))
    global_median = describe_groups(
        log_hours_df, [], "log_hours", {"median": 0.5}
    ).first()["median"]
    log_prior = (
        math.log(_DEFAULT_DELIVERY_HOURS) if global_median is None else global_median
    )

    seller_weight = col("count") / (col("count") + _PRIOR_DELIVERIES)
    sellers_df = describe_groups(
        log_hours_df, ["seller_id"], "log_hours", {"median": 0.5}
    )
    sellers_df = sellers_df.select(
        "seller_id", (seller_weight * (col("median") - log_prior)).alias("slowness")
    )
    holdout_df = deliveries_df.filter(col("paid_time") >= lit(cutoff))
    return null_safe_join(holdout_df, sellers_df, ["seller_id"], "left").select(
        "order_id",
        "seller_id",
        col("hours").alias("actual_hours"),
        exp(log_prior + zeroifnull("slowness")).alias("predicted_hours"),
    )
