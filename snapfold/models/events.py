"""The user event model: the latest event for each user."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct

from snapfold.models.base import Model, Publication, add_processing_date
from snapfold.operators.versions import get_latest_by_key

# An event ID can be redelivered with different content, so sort on every column to break ties.
_EVENT_ORDER = ("ts", "event_id", "event_type", "value", "props")


class EventModel(Model):
    """Publishes each user's latest event, plus distinct events per user in ``event_counts``."""

    def build(self, history: DataFrame, processing_date: date) -> Publication:
        latest = get_latest_by_key(history, ["user_id"], _EVENT_ORDER)
        counts = history.groupBy("user_id").agg(
            count_distinct("event_id").alias("event_count")
        )
        users = latest.select(
            "user_id", "event_id", "ts", "event_type", "value", "props"
        )
        return Publication(
            trusted=add_processing_date(users.join(counts, "user_id"), processing_date),
            tables={"event_counts": counts},
        )
