"""Views of order snapshots shared by the published tables and all reports.

A snapshot is the full state of an order at one update. An order's versions are sorted by the
parsed ``updated_at`` timestamp (invalid timestamps first), then by shipment count, then by
``snapshot_id``. Arrival order is ignored, so late-arriving and duplicate rows are safe.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    inline,
    lit,
    map_from_arrays,
    sequence,
    try_element_at,
    zip_with,
)

from snapfold.functions.money import amount_cents
from snapfold.functions.sums import array_sum
from snapfold.functions.times import instant
from snapfold.operators.nested import flatten_children, select_array_fields
from snapfold.operators.ordered import GroupOrdering
from snapfold.operators.versions import get_latest_by_key
from snapfold.schemas import ITEM_SCHEMA, ORDER_STAGES

ORDER_KEY = ("order_id",)
HEADER_COLUMNS = (
    "order_id",
    "customer_id",
    "created_at",
    "payment_status",
    "order_status",
    "updated_at",
)
VERSION_COLUMNS = ("updated_time", "shipment_count", "snapshot_id")
VERSION_SOURCE_COLUMNS = ("order_id", "updated_at", "shipments", "snapshot_id")
ITEM_FIELDS = tuple(ITEM_SCHEMA.names)
LISTING_FIELDS = ("seller_id", "seller_name", "seller_sku", "variant_id")


def shipment_count() -> Column:
    """Return the shipment count, or 0 for a null array. Counts one field to avoid reading the rest."""
    return coalesce(array_size("shipments.shipment_status"), lit(0)).alias(
        "shipment_count"
    )


def item_amount() -> Column:
    """Return an item's quantity times its sale price, in cents."""
    return amount_cents("quantity", "sale_price")


def item_amounts() -> Column:
    """Return an array of a snapshot's item amounts, in cents."""
    return zip_with("items.quantity", "items.sale_price", amount_cents)


def order_amount() -> Column:
    """Return the sum of a snapshot's item amounts, in cents."""
    return array_sum(item_amounts())


def is_canceled() -> Column:
    """Return whether the status is exactly CANCELED; never null."""
    return col("order_status").eqNullSafe("CANCELED")


def status_to_stage(
    status: Column | str, stages: Sequence[str] = ORDER_STAGES
) -> Column:
    """Return the 1-based position of a status in ``stages``, or null if there is no exact match."""
    stage_by_status = map_from_arrays(
        lit(list(stages)), sequence(lit(1), lit(len(stages)))
    )
    return try_element_at(stage_by_status, status)


def stage_to_status(
    stage: Column | str, stages: Sequence[str] = ORDER_STAGES
) -> Column:
    """Return the status for a 1-based stage number; the inverse of ``status_to_stage``."""
    # Given a constant array and a null index, plain element_at returns the last element.
    return try_element_at(lit(list(stages)), stage)


def snapshot_versions(snapshots: DataFrame) -> DataFrame:
    """Drop snapshots with a null ``order_id``, and add ``updated_time`` and ``shipment_count``."""
    keyed = snapshots.filter(col("order_id").isNotNull())
    return keyed.select(
        "*", instant("updated_at").alias("updated_time"), shipment_count()
    )


def timestamped_versions(snapshots: DataFrame) -> DataFrame:
    """Return the rows of ``snapshot_versions`` that have a valid update timestamp."""
    return snapshot_versions(snapshots).filter(col("updated_time").isNotNull())


def snapshot_histories(
    snapshots: DataFrame, *columns: str | Column
) -> tuple[DataFrame, GroupOrdering]:
    """Return deduplicated, timestamped snapshots with the given columns, and their version ordering."""
    versions = timestamped_versions(snapshots).select(
        *ORDER_KEY, *VERSION_COLUMNS, *columns
    )
    return versions.distinct(), GroupOrdering(versions, ORDER_KEY, VERSION_COLUMNS)


def get_current_orders(
    snapshots: DataFrame, item_fields: Sequence[str] | None = None
) -> DataFrame:
    """Return each order's latest snapshot, with the ``snapshot_versions`` columns and ``created_time``.

    Pass the required ``item_fields`` to avoid reading and shuffling the others.
    """
    versions = snapshot_versions(snapshots)
    if item_fields:
        versions = versions.withColumn(
            "items", select_array_fields("items", item_fields)
        )
    return get_latest_by_key(versions, ORDER_KEY, VERSION_COLUMNS).withColumn(
        "created_time", instant("created_at")
    )


def get_valid_sales_orders(
    snapshots: DataFrame, item_fields: Sequence[str] | None = None
) -> DataFrame:
    """Return the current orders that count as sales: not cancelled, and with a valid creation time."""
    orders = get_current_orders(snapshots, item_fields)
    return orders.filter(~is_canceled() & col("created_time").isNotNull())


def explode_order_items(orders: DataFrame) -> DataFrame:
    """Return one row per item, with its ``item_index`` and the other columns of its order."""
    return flatten_children(orders, "items", orders.drop("items").columns, "item_index")


def explode_item_history(
    snapshots: DataFrame, fields: Sequence[str], *parent_columns: str
) -> DataFrame:
    """Return one row per item of every version, with ``parent_columns`` and the item's ``fields``."""
    return snapshot_versions(snapshots).select(
        *parent_columns, inline(select_array_fields("items", fields))
    )
