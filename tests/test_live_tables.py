"""Tests for live tables: per-batch results, restarts, and parity with their batch definitions."""

import random
from datetime import date

import pytest

from snapfold.plans.definitions import get_plan_sql
from snapfold.sources.feeds import SNAPSHOT_SCHEMA
from snapfold.sources.replay import split_by_arrival_time
from snapfold.streaming.live_deadlines import PaymentDeadlines
from snapfold.streaming.live_revenue import SellerRevenue
from snapfold.streaming.live_sessions import CustomerSessions
from tests.builders import make_timestamp, item, order, snapshots, parse_utc
from tests.comparison import collect_sorted_rows


@pytest.fixture
def send(spark, tmp_path):
    """Return a helper that lands snapshots, resumes a live table from checkpoint, and reads it."""
    landing_dir = str(tmp_path / "landing")
    sent_orders = []

    def write_and_process(table_cls, *orders):
        if orders:
            snapshots(spark, *orders, first_id=len(sent_orders)).write.mode(
                "append"
            ).parquet(landing_dir)
            sent_orders.extend(orders)
        live_table = table_cls(spark, str(tmp_path / "live"))
        stream_df = spark.readStream.schema(SNAPSHOT_SCHEMA).parquet(landing_dir)
        live_table.start(stream_df, until_drained=True).awaitTermination()
        return live_table.read()

    return write_and_process


@pytest.mark.parametrize("count", [1, 3])
def test_arrival_batches_contain_each_snapshot_exactly_once(spark, count):
    df = snapshots(
        spark, *[order(arrived_at=parse_utc(make_timestamp(hour))) for hour in range(9)]
    )
    batches = [
        collect_sorted_rows(batch_df.select("snapshot_id"))
        for batch_df in split_by_arrival_time(df, count)
    ]
    assert len(batches) == count and sum(batches, []) == collect_sorted_rows(
        df.select("snapshot_id")
    )


def test_revenue_is_reattributed_on_update_and_retracted_on_cancellation(send):
    initial_df = send(
        SellerRevenue, order("A", make_timestamp(10), items=[item(), item(quantity=2)])
    )
    assert collect_sorted_rows(initial_df) == [("s1", date(2024, 3, 1), 1, 3, 3_000)]
    free_item = item(seller_id="s2", sale_price=0.0)
    updated_order = order(
        "A", make_timestamp(11), created_at=make_timestamp(9, day=2), items=[free_item]
    )
    assert collect_sorted_rows(send(SellerRevenue, updated_order)) == [
        ("s2", date(2024, 3, 2), 1, 1, 0)
    ]
    assert send(
        SellerRevenue, order("A", make_timestamp(12), order_status="CANCELED")
    ).isEmpty()


def test_alert_fires_after_deadline_and_is_retracted_by_late_arriving_settlement(send):
    unpaid_order = order("silent", make_timestamp(10), payment_status="PRE-ORDER")
    alert = (
        "silent",
        parse_utc(make_timestamp(10)),
        parse_utc(make_timestamp(10, day=2)),
    )
    assert send(
        PaymentDeadlines, unpaid_order, order("other", make_timestamp(10, day=2))
    ).isEmpty()
    assert collect_sorted_rows(
        send(PaymentDeadlines, order("other", make_timestamp(11, day=2)))
    ) == [(*alert, None)]
    settled_late_df = send(PaymentDeadlines, order("silent", make_timestamp(12, day=2)))
    assert collect_sorted_rows(settled_late_df) == [
        (*alert, parse_utc(make_timestamp(12, day=2)))
    ]
    assert send(PaymentDeadlines, order("silent", make_timestamp(10, day=2))).isEmpty()


def test_late_arriving_purchase_merges_two_sessions(send):
    early_orders = [
        order("A", created_at=make_timestamp(9)),
        order("B", created_at=make_timestamp(10)),
    ]
    assert (
        send(
            CustomerSessions, *early_orders, order("C", created_at=make_timestamp(15))
        ).count()
        == 3
    )
    assert collect_sorted_rows(
        send(CustomerSessions, order("A", created_at=make_timestamp(9.5)))
    ) == [
        ("c1", parse_utc(make_timestamp(15)), parse_utc(make_timestamp(15)), 1),
        ("c1", parse_utc(make_timestamp(9)), parse_utc(make_timestamp(10)), 2),
    ]
