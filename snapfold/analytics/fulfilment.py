"""Order fulfilment reports: shipment reconciliation, lead times and backlog."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    bool_and,
    bool_or,
    coalesce,
    col,
    concat,
    create_map,
    date_sub,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    lead,
    lit,
    sequence,
    struct,
    transform,
    when,
)

from snapfold.functions.money import cast_amounts_to_long
from snapfold.functions.sums import exact_sum, total
from snapfold.functions.times import (
    SECONDS_PER_DAY,
    hours_between,
    instant,
    seconds_between,
    utc_date,
)
from snapfold.models.snapshots import (
    ORDER_KEY,
    VERSION_COLUMNS,
    get_current_orders,
    is_canceled,
    order_amount,
    status_to_stage,
    stage_to_status,
    timestamped_versions,
    snapshot_versions,
)
from snapfold.operators.joins import null_safe_join
from snapfold.operators.nested import flatten_children, select_array_fields
from snapfold.operators.ranks import describe_groups
from snapfold.operators.versions import get_latest_by_key
from snapfold.schemas import FINAL_STATUSES, SHIPMENT_STAGES
from snapfold.workspace import materialize


def shipment_status_mismatches(snapshots: DataFrame) -> DataFrame:
    """Return current orders whose status is inconsistent with their shipment statuses.

    An order is consistent if all its shipments share its status, or if its status is 'PARTIALLY-'
    followed by the most advanced shipment status. Cancelled orders and unknown shipment statuses
    are ignored.
    """
    stages = transform(
        "shipments.shipment_status", lambda x: status_to_stage(x, SHIPMENT_STAGES)
    )
    orders = get_current_orders(snapshots.withColumn("stages", stages)).select(
        "order_id",
        "order_status",
        stage_to_status(array_min("stages"), SHIPMENT_STAGES).alias("least_status"),
        stage_to_status(array_max("stages"), SHIPMENT_STAGES).alias("furthest_status"),
    )
    status = col("order_status")
    min_status = col("least_status")
    max_status = col("furthest_status")
    is_uniform = status.eqNullSafe(min_status) & status.eqNullSafe(max_status)
    is_partial = status.eqNullSafe(concat(lit("PARTIALLY-"), max_status))
    return orders.filter(
        max_status.isNotNull() & ~(is_canceled() | is_uniform | is_partial)
    )


def _item_and_shipment_entries() -> Column:
    """Combine an order's items and shipment lines in one array to reconcile them without a join."""

    def build_entry(seller_id: Column, record: Column, is_line: bool) -> Column:
        is_delivered = record["line_status"] == "DELIVERED" if is_line else lit(False)
        return struct(
            seller_id.alias("seller_id"),
            *[
                record[name].alias(name)
                for name in ("seller_sku", "variant_id", "quantity")
            ],
            lit(is_line).alias("is_line"),
            is_delivered.alias("is_delivered"),
        )

    def build_line_entries(shipment: Column) -> Column:
        return transform(
            shipment["lines"],
            lambda line: build_entry(shipment["seller_id"], line, True),
        )

    ordered = transform(
        "items", lambda item: build_entry(item["seller_id"], item, False)
    )
    shipped = flatten(array_compact(transform("shipments", build_line_entries)))
    return flatten(array_compact(array(ordered, shipped)))


def fulfilment_reconciliation(snapshots: DataFrame) -> DataFrame:
    """Reconcile ordered, shipped and delivered units per current order and listing."""
    listing_key = ["seller_id", "seller_sku", "variant_id"]
    is_line = col("is_line")
    quantity = col("quantity")
    ordered_units = exact_sum(when(~is_line, quantity))
    shipped_units = exact_sum(when(is_line, quantity))
    fulfilment_status = (
        when(bool_and(is_line), "not_ordered")
        .when(~bool_or(is_line), "not_shipped")
        .when(shipped_units < ordered_units, "short")
        .when(shipped_units > ordered_units, "over")
        .otherwise("complete")
    )
    return cast_amounts_to_long(
        get_current_orders(snapshots, [*listing_key, "quantity"])
        .select("order_id", inline(_item_and_shipment_entries()))
        .groupBy("order_id", *listing_key)
        .agg(
            ordered_units.alias("ordered_units"),
            shipped_units.alias("shipped_units"),
            exact_sum(when(col("is_delivered"), quantity)).alias("delivered_units"),
            fulfilment_status.alias("fulfilment"),
        )
    )


def shipment_milestones(snapshots: DataFrame) -> DataFrame:
    """Return the first billed, sent and delivered timestamps per order and shipping seller.

    ``has_vanished`` is true when the order's latest snapshot no longer has a shipment from the
    seller, meaning the shipment is also absent from the shipments table.
    """
    shipments = select_array_fields("shipments", ["seller_id", "shipment_status"])
    latest_version = F.max(struct(*VERSION_COLUMNS))

    def get_milestone_time(stage: str) -> Column:
        observed_at = when(col("shipment_status") == stage, col("updated_time"))
        return F.min(observed_at).alias(f"{stage.lower()}_at")

    versions = snapshot_versions(snapshots)
    milestones = (
        versions.select("order_id", *VERSION_COLUMNS, inline(shipments))
        .filter(col("seller_id").isNotNull())
        .groupBy("order_id", "seller_id")
        .agg(
            *map(get_milestone_time, SHIPMENT_STAGES),
            latest_version.alias("last_shown"),
        )
    )
    return (
        null_safe_join(
            milestones,
            versions.groupBy("order_id").agg(latest_version.alias("latest")),
            ORDER_KEY,
        )
        .withColumn("has_vanished", col("last_shown") < col("latest"))
        .drop("last_shown", "latest")
    )


def deliveries(snapshots: DataFrame, shipment_fields: Sequence[str] = ()) -> DataFrame:
    """Return payment and delivery times per order, seller and any extra ``shipment_fields``.

    Each time comes from the earliest snapshot with that status. ``hours`` is the time between them.
    """
    versions = timestamped_versions(snapshots)
    shipment_key = ["seller_id", *shipment_fields]
    payments = (
        versions.filter(col("payment_status") == "PAID")
        .groupBy("order_id")
        .agg(F.min("updated_time").alias("paid_time"))
    )
    shipments = inline(
        select_array_fields("shipments", [*shipment_key, "shipment_status"])
    )
    delivery_times = (
        versions.select("order_id", "updated_time", shipments)
        .filter(col("seller_id").isNotNull() & (col("shipment_status") == "DELIVERED"))
        .groupBy("order_id", *shipment_key)
        .agg(F.min("updated_time").alias("delivered_time"))
    )
    hours = hours_between("paid_time", "delivered_time")
    return null_safe_join(delivery_times, payments, ORDER_KEY).withColumn(
        "hours", hours
    )


def delivery_lead_times(snapshots: DataFrame) -> DataFrame:
    """Compute the mean, median and p90 hours to delivery per seller and delivery type."""
    lead_times = deliveries(snapshots, ["delivery_type"]).filter(col("hours") >= 0)
    stats = describe_groups(
        materialize(
            lead_times.select("seller_id", "delivery_type", "hours"), "lead-times"
        ),
        ["seller_id", "delivery_type"],
        "hours",
        {"median_hours": 0.5, "p90_hours": 0.9},
    )
    return stats.withColumnsRenamed({"count": "delivery_count", "mean": "mean_hours"})


def dispatch_times(history: DataFrame) -> DataFrame:
    """Return the first and last valid dispatch times per order and shipping seller.

    All versions are considered. ``history`` must have been read with
    ``snapfold.schemas.DISPATCH_SCHEMA``.
    """
    shipments = flatten_children(history, "shipments", ORDER_KEY)
    dispatched = instant("dispatch.dispatched_at")
    return (
        shipments.filter(col("seller_id").isNotNull())
        .groupBy("order_id", "seller_id")
        .agg(
            F.min(dispatched).alias("first_dispatch"),
            F.max(dispatched).alias("last_dispatch"),
        )
    )


def stalled_orders(
    snapshots: DataFrame, as_of: datetime, idle_days: int = 7
) -> DataFrame:
    """Return open orders last updated more than ``idle_days`` days before ``as_of``.

    An order is open if it is neither delivered nor cancelled.
    """
    idle_seconds = seconds_between("updated_time", lit(as_of))
    is_open = col("order_status").isNull() | ~col("order_status").isin(*FINAL_STATUSES)
    stalled = (
        get_current_orders(snapshots.withColumn("amount_cents", order_amount()))
        .filter(is_open & (idle_seconds > idle_days * SECONDS_PER_DAY))
        .select(
            "order_id",
            "customer_id",
            "payment_status",
            "order_status",
            floor(idle_seconds / SECONDS_PER_DAY).cast("int").alias("idle_days"),
            "amount_cents",
        )
    )
    return cast_amounts_to_long(stalled)


def daily_backlog(snapshots: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Compute the end-of-day count and value of open orders per status over a date range.

    Each order adds a positive delta on the day it enters a status and a negative one on the day it
    leaves, which avoids exploding orders by day. Partitions in both windows hold at most one row
    per day of the range.
    """
    day = greatest(utc_date("updated_time"), lit(start_date)).alias("day")
    versions = timestamped_versions(snapshots.withColumn("amount", order_amount()))
    states = versions.select(
        "order_id", day, "order_status", "amount", *VERSION_COLUMNS
    )
    end_of_day = get_latest_by_key(
        states.filter(col("day") <= end_date), ["order_id", "day"], VERSION_COLUMNS
    )
    valid_to = lead("day").over(Window.partitionBy("order_id").orderBy("day"))
    intervals = end_of_day.withColumn("until", valid_to).filter(
        ~col("order_status").isin(*FINAL_STATUSES)
    )

    signed_days = create_map(lit(1), col("day"), lit(-1), col("until"))
    deltas = (
        intervals.select(
            "order_status", "amount", explode(signed_days).alias("sign", "day")
        )
        .filter(col("day").isNotNull())
        .groupBy("order_status", "day")
        .agg(
            F.sum("sign").alias("orders"),
            F.sum(col("sign") * col("amount")).alias("cents"),
        )
    )
    status_window = Window.partitionBy("order_status").orderBy("day")
    valid_through = coalesce(
        date_sub(lead("day").over(status_window), 1), lit(end_date)
    )
    running_totals = deltas.select(
        sequence("day", valid_through).alias("days"),
        "order_status",
        F.sum("orders").over(status_window).alias("order_count"),
        F.sum("cents").over(status_window).alias("amount_cents"),
    )
    backlog = running_totals.filter(col("order_count") > 0).select(
        explode("days").alias("backlog_date"),
        "order_status",
        "order_count",
        "amount_cents",
    )
    return cast_amounts_to_long(backlog)
