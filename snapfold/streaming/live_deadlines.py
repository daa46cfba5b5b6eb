"""Live alerts for orders that miss their payment deadline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros, when

from snapfold.functions.times import MICROS_PER_SECOND, SECONDS_PER_HOUR
from snapfold.models.snapshots import (
    ORDER_KEY,
    VERSION_SOURCE_COLUMNS,
    timestamped_versions,
)
from snapfold.operators.joins import null_safe_join
from snapfold.session import run_concurrently
from snapfold.sinks.merges import upsert_or_delete
from snapfold.streaming.live import LiveTable

# Store the deadline as an integer, since by default Spark writes timestamps without usable stats.
_DEADLINE_COLUMN = "due_micros"


class PaymentDeadlines(LiveTable):
    """Alerts for orders that were neither paid nor cancelled within ``hours`` of being placed.

    Deadlines are evaluated in event time, defined as the maximum update time seen. Pending orders
    are stored in a side table and trigger an alert once event time passes their deadline, even if
    they receive no further updates. That table is sorted by deadline, so each batch reads only the
    newly expired range. A late-arriving record of an on-time settlement retracts the alert.
    """

    name = "deadlines"
    reads = (*VERSION_SOURCE_COLUMNS, "payment_status")
    key = bucket_by = ORDER_KEY

    def __init__(self, spark: SparkSession, folder: str, hours: int = 24):
        super().__init__(spark, folder)
        self._allowed_micros = hours * SECONDS_PER_HOUR * MICROS_PER_SECOND
        self._waiting = self.side_table(
            "waiting", ORDER_KEY, bucket_by=ORDER_KEY, sort_by=[_DEADLINE_COLUMN]
        )
        self._clock = self.side_table("clock")

    def prepare(self, snapshots: DataFrame) -> DataFrame:
        def get_earliest_time(*statuses: str) -> Column:
            return F.min(
                when(col("payment_status").isin(*statuses), col("updated_time"))
            )

        placed_at = get_earliest_time("PRE-ORDER")
        deadline = timestamp_micros(unix_micros(placed_at) + self._allowed_micros)
        return (
            timestamped_versions(snapshots)
            .groupBy("order_id")
            .agg(
                placed_at.alias("placed_at"),
                deadline.alias("deadline"),
                get_earliest_time("PAID", "CANCELED").alias("settled_at"),
                unix_micros(F.max("updated_time")).alias("seen_micros"),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_time, current_time = self._advance_clock(batch_df, batch_id)
        is_expired = unix_micros("deadline") < current_time
        is_unsettled = col("settled_at").isNull() | (
            col("settled_at") > col("deadline")
        )
        orders = batch_df.drop("seen_micros").filter(col("placed_at").isNotNull())
        if not self._waiting.is_empty(before=batch_id):
            is_newly_expired = (col(_DEADLINE_COLUMN) >= previous_time) & (
                col(_DEADLINE_COLUMN) < current_time
            )
            expired_orders = self._waiting.read_where(
                is_newly_expired, before=batch_id
            ).drop(_DEADLINE_COLUMN)
            orders = orders.unionByName(
                null_safe_join(expired_orders, orders, ORDER_KEY, "anti")
            )
        order_deadlines = orders.withColumn(_DEADLINE_COLUMN, unix_micros("deadline"))
        run_concurrently(
            self.spark,
            lambda: upsert_or_delete(
                self.table, batch_id, orders, is_unsettled & is_expired
            ),
            lambda: upsert_or_delete(
                self._waiting, batch_id, order_deadlines, is_unsettled & ~is_expired
            ),
        )

    def _advance_clock(self, batch_df: DataFrame, batch_id: int) -> list[Column]:
        """Advance event time and return its value before and after this batch, in microseconds."""
        event_time = col("seen_micros")
        batch_max_df = batch_df.agg(
            F.max(event_time).alias("seen_micros"), lit(batch_id).alias("batch")
        )
        self._clock.write(batch_id, batch_max_df)
        previous_time = F.max(when(col("batch") < batch_id, event_time))
        time_bounds = (
            self._clock.read(before=batch_id + 1)
            .agg(previous_time, F.max(event_time))
            .first()
        )
        return [lit(micros).cast("bigint") for micros in time_bounds]
