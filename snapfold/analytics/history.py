"""Current state, point-in-time views and change history for orders and offers."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    lit,
    max_by,
    posexplode_outer,
    struct,
    when,
)

from snapfold.functions.money import EXACT_DECIMAL, to_cents, cast_amounts_to_long
from snapfold.functions.times import instant
from snapfold.models.snapshots import (
    HEADER_COLUMNS,
    ITEM_FIELDS,
    ORDER_KEY,
    VERSION_COLUMNS,
    get_current_orders,
    snapshot_histories,
    item_amount,
    explode_order_items,
    timestamped_versions,
    snapshot_versions,
)
from snapfold.operators.nested import flatten_children, select_array_fields
from snapfold.operators.ordered import GroupOrdering, previous_non_null
from snapfold.operators.runs import collapse_runs
from snapfold.operators.versions import get_latest_by_key, number_versions


def order_versions(snapshots: DataFrame) -> DataFrame:
    """Return each snapshot's header and its ``version`` within the order, where 1 is the latest."""
    numbered = number_versions(
        snapshot_versions(snapshots).select(*HEADER_COLUMNS, *VERSION_COLUMNS),
        ORDER_KEY,
        VERSION_COLUMNS,
    )
    return numbered.select("snapshot_id", *HEADER_COLUMNS, "version")


def current_order_items(snapshots: DataFrame) -> DataFrame:
    """Return the items in each order's latest snapshot.

    Unlike the products table, these rows can be summed without double counting.
    """
    items = explode_order_items(get_current_orders(snapshots)).select(
        "order_id",
        "item_index",
        *ITEM_FIELDS,
        "order_status",
        item_amount().alias("amount_cents"),
    )
    return cast_amounts_to_long(items)


def shipment_lines(snapshots: DataFrame) -> DataFrame:
    """Return each order's current shipment lines. Shipments without lines get ``line_index`` -1."""
    orders = get_current_orders(snapshots)
    shipments = flatten_children(orders, "shipments", ORDER_KEY, "shipment_index")
    return shipments.select(
        "*", posexplode_outer("lines").alias("line_index", "line")
    ).select(
        "order_id",
        "shipment_index",
        coalesce("line_index", lit(-1)).alias("line_index"),
        "seller_id",
        "delivery_type",
        "shipment_status",
        instant("receipt_at").alias("receipt_time"),
        "line.*",
    )


def orders_as_of(snapshots: DataFrame, as_of: datetime) -> DataFrame:
    """Return each order's header at event time ``as_of``, including late-arriving snapshots.

    ``known_status`` and ``known_updated_at`` reflect only snapshots that had arrived by then.
    """
    cutoff = lit(as_of)
    version = struct(*VERSION_COLUMNS)
    known_state = struct(
        col("order_status").alias("known_status"),
        col("updated_at").alias("known_updated_at"),
    )
    return (
        timestamped_versions(snapshots)
        .filter(col("updated_time") <= cutoff)
        .groupBy("order_id")
        .agg(
            max_by(struct(*HEADER_COLUMNS), version).alias("actual"),
            max_by(known_state, when(col("arrived_at") <= cutoff, version)).alias(
                "known"
            ),
        )
        .select("actual.*", "known.*")
    )


def order_status_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of order and payment status. The last period is open-ended."""
    status_columns = ["order_status", "payment_status"]
    return collapse_runs(
        *snapshot_histories(snapshots, *status_columns), status_columns
    ).select(
        "order_id",
        col("run_number").cast("int").alias("period_number"),
        *status_columns,
        col("updated_time").alias("valid_from"),
        col("next_run.updated_time").alias("valid_to"),
        col("run_length").alias("snapshot_count"),
    )


def item_changes(snapshots: DataFrame) -> DataFrame:
    """Return the offers added, removed or changed in each snapshot relative to the previous one.

    Snapshots with null ``items`` carry no item information and are skipped.
    """
    pruned_items = select_array_fields(
        "items", ["offer_id", "quantity", "sale_price"]
    ).alias("items")
    history, ordering = snapshot_histories(
        snapshots.filter(col("items.offer_id").isNotNull()), pruned_items
    )
    changed_snapshots = ordering.scan(
        history, earlier=previous_non_null("items")
    ).filter(col("items") != col("earlier"))

    snapshot_key = ["order_id", "snapshot_id", "updated_time"]
    items_by_side = create_map(lit("old"), col("earlier"), lit("new"), col("items"))
    unpivoted = changed_snapshots.select(
        *snapshot_key, explode(items_by_side).alias("side", "items")
    )

    def sum_for_side(side: str, value: Column) -> Column:
        return F.sum(when(col("side") == side, value))

    units = coalesce("quantity", lit(0)).cast(EXACT_DECIMAL)
    offer_totals = (
        flatten_children(unpivoted, "items", [*snapshot_key, "side"])
        .filter(col("offer_id").isNotNull())
        .groupBy(*snapshot_key, "offer_id")
        .agg(
            sum_for_side("old", units).alias("old_units"),
            sum_for_side("new", units).alias("new_units"),
            sum_for_side("old", item_amount()).alias("old_cents"),
            sum_for_side("new", item_amount()).alias("new_cents"),
        )
    )
    change_kind = (
        when(col("old_units").isNull(), "added")
        .when(col("new_units").isNull(), "removed")
        .when(col("old_units") != col("new_units"), "changed")
        .when(col("old_cents") != col("new_cents"), "changed")
    )
    changes = offer_totals.select(
        "order_id",
        "snapshot_id",
        "offer_id",
        col("updated_time").alias("changed_at"),
        change_kind.alias("change_kind"),
        "old_units",
        "new_units",
        "old_cents",
        "new_cents",
    ).filter(col("change_kind").isNotNull())
    return cast_amounts_to_long(changes)


def offer_price_history(offers: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each offer's list and sale prices, in cents.

    The last period is open-ended. Versions with the same timestamp are deduplicated to the highest
    snapshot ID, so periods are never empty and never overlap.
    """
    price_columns = ["list_cents", "sale_cents"]
    version_key = ["offer_id", "valid_from"]
    versions = offers.select(
        "offer_id",
        instant("updated_at").alias("valid_from"),
        "snapshot_id",
        to_cents("list_price").alias("list_cents"),
        to_cents("sale_price").alias("sale_cents"),
    ).dropna(subset=version_key)
    ordering = GroupOrdering(versions, ["offer_id"], ["valid_from"])
    periods = collapse_runs(
        get_latest_by_key(versions, version_key, ["snapshot_id"]),
        ordering,
        price_columns,
    )
    return periods.select(
        *version_key, col("next_run.valid_from").alias("valid_to"), *price_columns
    )
