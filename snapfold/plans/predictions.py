"""ML models over the recorded order snapshots, implemented in ``snapfold.learning``."""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from snapfold.learning import (
    cancellations,
    delivery_times,
    demand,
    outliers,
    recommendations,
    segments,
)
from snapfold.sources import feeds

# Train on the first four of the six recorded months.
TRAINING_END = datetime(2024, 5, 1, tzinfo=timezone.utc)


def cancellation_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_END
) -> DataFrame:
    """Train on finished orders and predict the cancellation probability of later orders."""
    return cancellations.cancellation_probabilities(
        feeds.order_snapshots(spark, data_dir), cutoff
    )


def delivery_time_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_END
) -> DataFrame:
    """Train a model to predict each seller's delivery time at the point of payment."""
    return delivery_times.delivery_time_predictions(
        feeds.order_snapshots(spark, data_dir), cutoff
    )


def variant_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_END
) -> DataFrame:
    """Train a recommender and return the top ten variants for each customer."""
    return recommendations.variant_recommendations(
        feeds.order_snapshots(spark, data_dir), cutoff
    )


def customer_segments(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 7, 1)
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.customer_segments(feeds.order_snapshots(spark, data_dir), as_of)


def seller_demand_forecast(
    spark: SparkSession, data_dir: str, first_week: date = date(2024, 6, 3)
) -> DataFrame:
    """Forecast each seller's weekly unit sales for four weeks, alongside the actuals."""
    return demand.seller_demand_forecast(
        feeds.order_snapshots(spark, data_dir), first_week
    )


def unusual_order_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all orders by an anomaly score based on prices, quantities and updates."""
    return outliers.order_anomaly_scores(feeds.order_snapshots(spark, data_dir))
