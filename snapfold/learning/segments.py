"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, datediff, greatest, lit, log1p, stddev_pop

from snapfold.analytics.customers import customer_totals
from snapfold.functions.money import cast_amounts_to_long
from snapfold.functions.times import utc_date
from snapfold.workspace import materialize


def customer_segments(
    snapshots: DataFrame, as_of_date: date, num_segments: int = 5, num_runs: int = 2
) -> DataFrame:
    """Return each customer's RFM metrics and a 0-based ``segment``.

    Runs k-means on the log-transformed, standardised metrics. K-means can converge to a poor local
    optimum, so this fits ``num_runs`` models with different seeds and keeps the lowest-cost one.
    """
    zero = lit(0)
    recency_days = datediff(lit(as_of_date), utc_date("last_order"))
    customers_df = materialize(
        customer_totals(snapshots).select(
            "customer_id",
            greatest(recency_days, zero).alias("recency_days"),
            "order_count",
            greatest("revenue_cents", zero).alias("revenue_cents"),
        ),
        "customers",
    )
    log_features = [
        log1p("recency_days"),
        log1p("order_count"),
        log1p(F.col("revenue_cents") / 100),
    ]
    stats = customers_df.agg(
        *[array(avg(col), stddev_pop(col)) for col in log_features]
    ).first()
    if stats[0][0] is None:
        return cast_amounts_to_long(customers_df.withColumn("segment", zero))

    scaled_features = [
        (col - mean) / (stddev or 1.0)
        for col, (mean, stddev) in zip(log_features, stats)
    ]
    features_df = customers_df.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    # The block solver fails if there are fewer distinct points than segments.
    kmeans = KMeans(k=num_segments, tol=0.02, solver="row", predictionCol="segment")
    models = [kmeans.fit(features_df, {kmeans.seed: seed}) for seed in range(num_runs)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return cast_amounts_to_long(best_model.transform(features_df).drop("features"))
