"""Tests that erasure deletes all of a customer's data, even after a crash, and keeps the rest."""

import pyarrow.parquet as pq
import pytest

from snapfold.models import erasure
from snapfold.models.erasure import ErasableHistory
from snapfold.operators import joins
from snapfold.session import temporary_sql_conf
from snapfold.sources.published import open_tables
from tests.builders import PROCESSING_DATE, item, order, snapshots
from tests.comparison import collect_sorted_rows


def test_interrupted_erasure_resumes_and_deletes_all_customer_data(
    spark, tmp_path, monkeypatch
):
    history = ErasableHistory(spark, str(tmp_path), PROCESSING_DATE)
    replace_table = erasure.replace_table
    orders_to_erase = [
        order("secret-1", customer_id="secret"),
        order(None, customer_id="secret"),
    ]
    orders_to_erase.append(order("secret-1", customer_id="c1", items=[item("secret")]))
    history.take_in(
        snapshots(spark, *orders_to_erase, order("A"), order(None, customer_id=None))
    )

    def fail_during_replace(df, table_path: str):
        if not table_path.endswith("snapshots"):
            return replace_table(df, table_path)
        replace_table(df.limit(0), table_path)
        raise OSError("lost midway")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost midway"):
        patch.setattr(erasure, "replace_table", fail_during_replace)
        history.erase(spark.sql("SELECT explode(array('secret', NULL)) AS customer_id"))
    history = ErasableHistory(spark, str(tmp_path), PROCESSING_DATE)
    tied_order = order("A", order_status="SENT", snapshot_id=4)
    history.take_in(
        snapshots(spark, orders_to_erase[-1], order("B"), tied_order, first_id=10)
    )

    assert collect_sorted_rows(history.snapshots().select("order_id")) == [
        ("A",),
        ("A",),
        ("B",),
        (None,),
    ]
    tables = open_tables(spark, str(tmp_path))
    assert (
        collect_sorted_rows(tables["orders"].select("order_status")) == [("PAID",)] * 2
    )
    counts = {name: table.count() for name, table in tables.items()}
    assert counts == {
        "orders": 2,
        "products": 2,
        "sellers": 1,
        "shipments": 2,
        "trusted_orders": 2,
    }
    stored_rows = [
        pq.ParquetFile(file).read().to_pylist() for file in tmp_path.rglob("*.parquet")
    ]
    assert "secret" not in str(stored_rows)


def test_retained_rows_are_not_shuffled_and_items_are_deduplicated_once(
    spark, tmp_path, monkeypatch
):
    history = ErasableHistory(spark, str(tmp_path), PROCESSING_DATE)
    published_dfs = []
    monkeypatch.setattr(
        erasure, "publish_by_date", lambda df, _: published_dfs.append(df)
    )
    orders = [order(str(index), customer_id=f"c{index % 3}") for index in range(30)]
    history.take_in(snapshots(spark, *orders).coalesce(1))
    with temporary_sql_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        history.erase(spark.sql("SELECT 'c0' AS customer_id"))

    # A shuffle and sort would have changed the row order.
    stored_ids = pq.read_table(tmp_path / "history/snapshots")["order_id"].to_pylist()
    assert stored_ids == [str(index) for index in range(30) if index % 3]
    assert any(
        "/analytics/products/" in file for file in published_dfs[-1].inputFiles()
    )


@pytest.mark.parametrize("limit", [0, 1])
def test_anti_join_keeps_unmatched_keys_on_hash_collision(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_FINGERPRINTS", limit)
    # The first two rows have the same hash, since hashing skips nulls.
    df = spark.createDataFrame(
        [("x", None), (None, "x"), ("y", "y")] * 2, "a string, b string"
    )
    excluded_df = spark.createDataFrame([("x", None)], df.schema)
    assert (
        collect_sorted_rows(joins.null_safe_anti_join(df, excluded_df))
        == [("y", "y")] * 2 + [(None, "x")] * 2
    )
