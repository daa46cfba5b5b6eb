"""Tests for the rules that derive the five order tables from snapshots, using hand-computed cases."""

import pytest
from pyspark.sql.functions import col, current_date

from snapfold.models.orders import (
    WIDE_COLUMNS,
    audit_tables,
    build_publication_from_snapshots,
)
from tests.builders import (
    PROCESSING_DATE,
    make_timestamp,
    item,
    order,
    shipment,
    snapshots,
)
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.odd_feeds import generate_edge_case_feeds


def build_order_tables(spark, *orders):
    return build_publication_from_snapshots(
        snapshots(spark, *orders), PROCESSING_DATE
    ).all_tables()


@pytest.mark.parametrize(
    "winner, loser",
    [
        (
            {"updated_at": "2024-03-01T10:00:00.703Z"},
            {"updated_at": "2024-03-01T10:00:00Z"},
        ),
        (
            {"updated_at": "2024-03-01T08:00:00-03:00"},
            {"updated_at": "2024-03-01T10:00:00Z"},
        ),
        (
            {"updated_at": make_timestamp(1)},
            {"updated_at": "pending", "shipments": [shipment()]},
        ),
        ({"shipments": [shipment(), None]}, {"shipments": [shipment()]}),
        ({"shipments": None, "snapshot_id": 9}, {"shipments": []}),
        ({"updated_at": None, "snapshot_id": 9}, {"updated_at": "pending"}),
    ],
    ids=[
        "fraction",
        "offset",
        "valid time",
        "more shipments",
        "greater id",
        "invalid times tie",
    ],
)
def test_latest_snapshot_precedence(spark, winner, loser):
    tables = build_order_tables(
        spark, order(order_status="won", **winner), order(**loser)
    )
    assert collect_sorted_rows(tables["orders"].select("order_status")) == [("won",)]


def test_latest_snapshot_fully_replaces_older_snapshots(spark):
    older_snapshot = order("A", make_timestamp(10), shipments=[shipment()])
    tables = build_order_tables(
        spark,
        order("A", make_timestamp(11), customer_id=None, shipments=None),
        older_snapshot,
    )
    assert collect_sorted_rows(tables["orders"]) == [
        ("A", None, make_timestamp(9), "PAID", "PAID", make_timestamp(11))
    ]
    assert collect_sorted_rows(tables["shipments"]) == [("A", None, make_timestamp(11))]


def test_products_keep_each_distinct_item_version(spark):
    first_snapshot = order(
        "A", make_timestamp(10), items=[item("v1"), item("v1"), item("v2")]
    )
    tables = build_order_tables(
        spark,
        first_snapshot,
        first_snapshot,
        order("A", make_timestamp(11), items=[item("v1", sale_price=9.0)]),
    )
    expected = [("v1", 10.0), ("v1", 9.0), ("v2", 10.0)]
    assert (
        collect_sorted_rows(tables["products"].select("variant_id", "sale_price"))
        == expected
    )
    assert (
        collect_sorted_rows(tables["trusted"].select("variant_id", "sale_price"))
        == expected
    )
    listings_df = tables["sellers"].select("seller_id", "variant_id")
    assert collect_sorted_rows(listings_df) == [("s1", "v1"), ("s1", "v2")]


def test_order_inclusion_rules_per_table(spark):
    tables = build_order_tables(
        spark,
        order("canceled", order_status="CANCELED"),
        order("CANCELED"),
        order("no items", items=[]),
        order("no seller", items=[item(seller_id=None)]),
        order("null item", items=[None]),
        order(None),
    )

    def get_order_ids(table_name: str) -> set[str]:
        return {row.order_id for row in tables[table_name].collect()}

    assert get_order_ids("trusted") == {"canceled", "CANCELED"}
    assert get_order_ids("products") == get_order_ids("trusted") | {
        "no seller",
        "null item",
    }
    assert (
        get_order_ids("orders")
        == get_order_ids("shipments")
        == get_order_ids("products") | {"no items"}
    )


def test_each_wide_row_includes_all_order_shipments(spark):
    items = [item(), item(seller_id="s2")]
    shipments = [shipment(), shipment(seller_id="s2")]
    wide_df = build_order_tables(spark, order(items=items, shipments=shipments))[
        "trusted"
    ]
    result_df = wide_df.select(
        "seller_id", col("shipments.seller_id").alias("all"), "processing_date"
    )
    assert collect_sorted_rows(result_df) == [
        ("s1", ("s1", "s2"), PROCESSING_DATE),
        ("s2", ("s1", "s2"), PROCESSING_DATE),
    ]


def test_processing_date_defaults_to_current_date(spark):
    wide_df = build_publication_from_snapshots(snapshots(spark, order())).trusted
    assert wide_df.filter(col("processing_date") == current_date()).count() == 1


def test_wide_table_matches_four_table_join(spark):
    tables = build_order_tables(
        spark, *generate_edge_case_feeds(seed=2)["order_updates"]
    )
    joined_df = (
        tables["products"]
        .join(tables["sellers"].select("seller_id"), "seller_id")
        .join(tables["orders"], "order_id")
        .join(tables["shipments"].drop("updated_at"), "order_id")
        .select(*WIDE_COLUMNS)
    )
    assert_same_rows(tables["trusted"].select(*WIDE_COLUMNS), joined_df.distinct())


def test_audit_detects_tables_from_different_runs(spark):
    earlier_tables = build_order_tables(spark, order())
    later_tables = build_order_tables(spark, order(order_status="SENT"))
    assert collect_sorted_rows(audit_tables(**later_tables)) == [(1, 1, 1, 1, 1, 0)]
    assert (
        audit_tables(**{**earlier_tables, "orders": later_tables["orders"]})
        .first()
        .mismatched_rows
        == 2
    )
