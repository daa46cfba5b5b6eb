"""The offer model: the current state of every offer."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct

from snapfold.functions.times import instant
from snapfold.models.base import Model, Publication, add_processing_date
from snapfold.operators.versions import get_latest_by_key

_OFFER_STATE = (
    "seller_id",
    "seller_sku",
    "variant_id",
    "item_name",
    "list_price",
    "sale_price",
    "offer_discount",
    "updated_at",
)


class OfferModel(Model):
    """Publishes each offer's latest snapshot (by update time, then ID) and its snapshot count."""

    def build(self, history: DataFrame, processing_date: date) -> Publication:
        timestamped = history.withColumn("updated_time", instant("updated_at"))
        latest = get_latest_by_key(
            timestamped, ["offer_id"], ["updated_time", "snapshot_id"]
        )
        counts = history.groupBy("offer_id").agg(
            count_distinct("snapshot_id").alias("snapshot_count")
        )
        offers = latest.select("offer_id", *_OFFER_STATE).join(counts, "offer_id")
        return Publication(add_processing_date(offers, processing_date))
