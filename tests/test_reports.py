"""Edge-case tests for the reports, with hand-computed expected results."""

from datetime import date, datetime

import pytest

from snapfold.analytics import catalog, customers, fulfilment, history, lifecycle, sales
from snapfold.schemas import OFFER_SCHEMA
from tests.builders import make_timestamp, item, order, shipment, snapshots, parse_utc
from tests.comparison import collect_sorted_rows


def make_datetime(hour: float, day: int = 1) -> datetime:
    return datetime.fromisoformat(make_timestamp(hour, day))


def make_status_snapshots(order_id: str, *statuses: str | None) -> list[dict]:
    """Return one snapshot per status, at hourly intervals starting at 10:00."""
    return [
        order(order_id, make_timestamp(10 + n), order_status=status)
        for n, status in enumerate(statuses)
    ]


def test_orders_as_of_includes_late_arriving_snapshots(spark):
    df = snapshots(
        spark,
        order("A", make_timestamp(10), arrived_at=make_datetime(12)),
        order(
            "A", make_timestamp(12), order_status="SENT", arrived_at=make_datetime(13)
        ),
        order(
            "A",
            make_timestamp(13),
            order_status="DELIVERED",
            arrived_at=make_datetime(11),
        ),
    )
    as_of_df = history.orders_as_of(df, make_datetime(12)).select(
        "order_status", "known_status"
    )
    assert collect_sorted_rows(as_of_df) == [("SENT", "PAID")]


def test_recurring_status_starts_new_period(spark):
    df = snapshots(spark, *make_status_snapshots("A", "PAID", "PAID", None, "PAID"))
    assert collect_sorted_rows(
        history.order_status_history(df).drop("order_id", "payment_status")
    ) == [
        (1, "PAID", parse_utc(make_timestamp(10)), parse_utc(make_timestamp(12)), 2),
        (2, None, parse_utc(make_timestamp(12)), parse_utc(make_timestamp(13)), 1),
        (3, "PAID", parse_utc(make_timestamp(13)), None, 1),
    ]


def test_item_changes_ignores_null_array_and_treats_empty_array_as_removal(spark):
    baskets = [
        [item(), item()],
        None,
        [item(quantity=2)],
        [item(quantity=2, sale_price=9.0)],
        [],
    ]
    df = snapshots(
        spark,
        *[
            order("A", make_timestamp(10 + n), items=basket)
            for n, basket in enumerate(baskets)
        ],
    )
    assert collect_sorted_rows(
        history.item_changes(df).drop("order_id", "offer_id", "changed_at")
    ) == [
        (4, "changed", 2, 2, 2_000, 1_800),
        (5, "removed", 2, None, 1_800, None),
    ]


def test_trailing_week_revenue_uses_calendar_days(spark):
    orders = [order(str(day), created_at=make_timestamp(9, day)) for day in (1, 7, 8)]
    df = snapshots(
        spark,
        *orders,
        order("lost", created_at=make_timestamp(9, 8), order_status="CANCELED"),
    )
    assert collect_sorted_rows(sales.daily_revenue(df)) == [
        (date(2024, 3, 1), 1, 0, 1_000, 1_000),
        (date(2024, 3, 7), 1, 0, 1_000, 2_000),
        (date(2024, 3, 8), 2, 1, 1_000, 2_000),
    ]


def test_multi_seller_order_counts_once_in_grand_total(spark):
    df = snapshots(spark, order(items=[item(), item(), item(seller_id=None)]))
    totals_df = sales.revenue_cube(df).filter("grouping_level IN (5, 7)")
    assert collect_sorted_rows(totals_df.drop("order_month", "order_status")) == [
        (5, "s1", 1, 2, 2_000),
        (5, None, 1, 1, 1_000),
        (7, None, 1, 3, 3_000),
    ]


def test_effective_offer_is_latest_at_or_before_order_time(spark):
    versions = [
        (1, make_timestamp(8), 12.0),
        (3, make_timestamp(9), 9.0),
        (2, make_timestamp(9), 10.0),
        (4, make_timestamp(9.5), 20.0),
    ]
    offers = [
        {
            "snapshot_id": snapshot_id,
            "offer_id": "offer-v1",
            "updated_at": updated_at,
            "sale_price": price,
        }
        for snapshot_id, updated_at, price in versions
    ]
    priced_df = sales.price_at_order_time(
        snapshots(spark, order(items=[item("v1"), item("v2")])),
        spark.createDataFrame(offers, OFFER_SCHEMA.in_tables),
    )
    assert collect_sorted_rows(priced_df.select("offer_snapshot_id", "verdict")) == [
        (3, "above"),
        (None, "no_offer"),
    ]


def test_price_history_excludes_price_superseded_at_same_timestamp(spark):
    versions = [
        (make_timestamp(8), 10.0),
        (make_timestamp(9), 5.0),
        (make_timestamp(9), 10.0),
        (make_timestamp(11), None),
        ("pending", 1.0),
    ]
    offers = [
        {
            "snapshot_id": snapshot_id,
            "offer_id": "f",
            "updated_at": updated_at,
            "sale_price": price,
        }
        for snapshot_id, (updated_at, price) in enumerate(versions)
    ]
    periods_df = history.offer_price_history(
        spark.createDataFrame(offers, OFFER_SCHEMA.in_tables)
    )
    assert collect_sorted_rows(
        periods_df.select("sale_cents", "valid_from", "valid_to")
    ) == [
        (1_000, parse_utc(make_timestamp(8)), parse_utc(make_timestamp(11))),
        (None, parse_utc(make_timestamp(11)), None),
    ]


def test_flags_shipment_missing_from_latest_snapshot(spark):
    two_shipment_order = order(
        "A",
        make_timestamp(10),
        shipments=[shipment("BILLED"), shipment("SENT", seller_id="s2")],
    )
    df = snapshots(
        spark,
        two_shipment_order,
        order("A", make_timestamp(11), shipments=[shipment("DELIVERED")]),
    )
    assert collect_sorted_rows(fulfilment.shipment_milestones(df)) == [
        (
            "A",
            "s1",
            parse_utc(make_timestamp(10)),
            None,
            parse_utc(make_timestamp(11)),
            False,
        ),
        ("A", "s2", None, parse_utc(make_timestamp(10)), None, True),
    ]


def test_customers_with_equal_revenue_are_ranked_by_id(spark):
    prices = {"b": 10.0, "a": 10.0, "refunded": -5.0}
    orders = [
        order(c, customer_id=c, items=[item(sale_price=p)]) for c, p in prices.items()
    ]
    ranked_df = customers.customer_value(snapshots(spark, *orders))
    assert collect_sorted_rows(
        ranked_df.select("revenue_rank", "customer_id", "running_cents")
    ) == [
        (1, "a", 1_000),
        (2, "b", 2_000),
        (3, "refunded", 1_500),
    ]


def test_order_line_split_across_shipments_is_complete(spark):
    shipments = [shipment("SENT"), shipment("DELIVERED"), shipment(seller_id="stray")]
    df = snapshots(
        spark, order(items=[item(quantity=2), item("v2")], shipments=shipments)
    )
    assert collect_sorted_rows(
        fulfilment.fulfilment_reconciliation(df).drop("order_id", "seller_sku")
    ) == [
        ("s1", "v1", 2, 2, 1, "complete"),
        ("s1", "v2", 1, 0, 0, "not_shipped"),
        ("stray", "v1", 0, 1, 0, "not_ordered"),
    ]


def test_backlog_includes_older_orders_until_close_date(spark):
    df = snapshots(
        spark,
        order("A", make_timestamp(10, 1)),
        order("A", make_timestamp(0, 7), order_status="DELIVERED"),
    )
    backlog_df = fulfilment.daily_backlog(df, date(2024, 3, 5), date(2024, 3, 9))
    assert collect_sorted_rows(backlog_df) == [
        (date(2024, 3, day), "PAID", 1, 1_000) for day in (5, 6)
    ]


def test_outcome_probabilities_ignore_transitions_after_terminal_status(spark):
    delivered_snapshots = make_status_snapshots(
        "A", "PAID", "SENT", "DELIVERED", "RETURNED", "CANCELED"
    )
    df = snapshots(
        spark,
        *delivered_snapshots,
        *make_status_snapshots("B", "PAID", None, "PAID", "CANCELED"),
    )
    assert collect_sorted_rows(lifecycle.status_outcome_probabilities(df)) == [
        ("CANCELED", 0, 0.0, 1.0),
        ("DELIVERED", 0, 1.0, 0.0),
        ("PAID", 2, 0.5, 0.5),
        ("SENT", 1, 1.0, 0.0),
    ]


def test_sku_links_variants_only_within_same_seller(spark):
    listings = ["s1 x c", "s1 x b", "s2 y b", "s2 y a", "s3 x d"]
    items = [
        item(v, seller_id=s, seller_sku=sku) for s, sku, v in map(str.split, listings)
    ]
    groups_df = catalog.variant_identity_groups(snapshots(spark, order(items=items)))
    assert collect_sorted_rows(groups_df) == [
        ("a", "a", 3),
        ("b", "a", 3),
        ("c", "a", 3),
        ("d", "d", 1),
    ]


def test_lift_is_computed_over_all_non_empty_baskets(spark):
    baskets = ["ab", "ab", "aab", "a", "c", ""]
    orders = [
        order(str(n), items=[item(v) for v in basket])
        for n, basket in enumerate(baskets)
    ]
    pairs_df = catalog.variants_bought_together(snapshots(spark, *orders))
    assert collect_sorted_rows(pairs_df) == [
        ("a", "b", 3, 4, 3, pytest.approx(3 * 5 / (4 * 3)))
    ]
