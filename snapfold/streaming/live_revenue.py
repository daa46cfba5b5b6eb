"""Live revenue aggregates that reflect order updates and cancellations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct, when

from snapfold.functions.sums import exact_sum, total
from snapfold.functions.times import instant, utc_date
from snapfold.models.snapshots import (
    ORDER_KEY,
    VERSION_COLUMNS,
    VERSION_SOURCE_COLUMNS,
    is_canceled,
    item_amount,
    snapshot_versions,
)
from snapfold.operators.nested import flatten_children, select_array_fields
from snapfold.session import cached, run_concurrently
from snapfold.sinks.merges import increment_totals, compare_versions, write_upserts
from snapfold.streaming.live import LiveTable


class SellerRevenue(LiveTable):
    """Order count, units and revenue per seller and UTC order creation date.

    A side table stores the contribution of each order's latest version. When a newer version
    supersedes it, the old contribution is retracted and the new one added, so totals never need a
    full recomputation.
    """

    name = "revenue"
    reads = (*VERSION_SOURCE_COLUMNS, "created_at", "order_status", "items")
    key = bucket_by = ("seller_id", "order_date")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._booked = self.side_table("booked", ORDER_KEY, bucket_by=ORDER_KEY)

    def prepare(self, snapshots: DataFrame) -> DataFrame:
        sold_items = when(
            ~is_canceled(),
            select_array_fields("items", ["seller_id", "quantity", "sale_price"]),
        )
        order_date = utc_date(instant("created_at")).alias("order_date")
        return snapshot_versions(snapshots).select(
            *ORDER_KEY, *VERSION_COLUMNS, order_date, sold_items.alias("items")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            compare_versions(self._booked, batch_id, batch_df, VERSION_COLUMNS)
        ) as comparison_df:
            run_concurrently(
                self.spark,
                lambda: write_upserts(self._booked, batch_id, comparison_df),
                lambda: increment_totals(
                    self.table, batch_id, self._deltas(comparison_df), "order_count"
                ),
            )

    def _deltas(self, comparison_df: DataFrame) -> DataFrame:
        """Return signed deltas that add each upserted version and retract the one it replaces."""
        addition = struct(lit(1).alias("sign"), "order_date", "items")
        retraction = struct(lit(-1).alias("sign"), "stored.order_date", "stored.items")
        upserts = comparison_df.filter(col("merge_action") != "ignored")
        changes = upserts.select("order_id", inline(array(addition, retraction)))
        items = flatten_children(changes, "items", ["order_id", "sign", "order_date"])
        sign = col("sign").cast("bigint")
        return (
            items.dropna(subset=list(self.key))
            .groupBy(*self.key, "order_id", "sign")
            .agg(
                sign.alias("order_count"),
                (sign * exact_sum("quantity")).alias("units"),
                (sign * total(item_amount())).alias("revenue_cents"),
            )
            .drop("order_id", "sign")
        )
