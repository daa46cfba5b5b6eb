"""Tests for incremental tables: merges, retries, and parity with a full rebuild."""

import math
import random

import pytest
from pyspark.sql.functions import col, desc

from snapfold.models.order_stores import CatalogStore, CurrentOrderStore, WideStore
from snapfold.models.orders import build_publication_from_snapshots
from snapfold.sinks import incremental
from snapfold.sinks.incremental import IncrementalTable
from snapfold.sinks.merges import increment_totals, insert_new, upsert_latest
from tests.builders import make_timestamp, get_file_mtimes, item, order, snapshots
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.odd_feeds import generate_edge_case_feeds


def create_key_value_df(spark, *rows):
    return spark.createDataFrame(list(rows), "key string, value bigint").coalesce(1)


def test_keyed_table_matches_reference_dict_across_compactions(spark, tmp_path):
    table = IncrementalTable(spark, str(tmp_path), ["key"], max_parts=3)
    rng = random.Random(0)
    keys = [None, *map(str, range(2_000))]
    states = [dict.fromkeys(keys, 0)]
    table.write(0, create_key_value_df(spark, *states[0].items()))
    for increment, key_count in enumerate([6, 6, 6, 6, 2_000, 2_000, 2_000, 6, 6], 1):
        changed_keys = rng.sample(keys[:key_count], key_count * 2 // 3)
        upserts, deletes = dict.fromkeys(changed_keys[2:], increment), dict.fromkeys(
            changed_keys[:2], 0
        )
        table.write(
            increment,
            create_key_value_df(spark, *upserts.items()),
            create_key_value_df(spark, *deletes.items()),
        )
        states.append(
            {k: v for k, v in (states[-1] | upserts).items() if k not in deletes}
        )

    reader = IncrementalTable(spark, str(tmp_path), ["key"])
    for increment, state in enumerate(states):
        assert collect_sorted_rows(reader.read(before=increment + 1)) == sorted(
            state.items(), key=repr
        )
    assert len({file.rpartition("/")[0] for file in reader.read().inputFiles()}) <= 3


def test_small_increments_do_not_rewrite_large_table(spark, tmp_path):
    table = IncrementalTable(spark, str(tmp_path), max_parts=3)
    table.write(0, spark.range(100_000))
    initial_files = set(table.read().inputFiles())
    for increment in range(1, 8):
        table.write(increment, spark.range(-increment, 1 - increment, numPartitions=1))
    assert initial_files < set(table.read().inputFiles())
    assert table.read().count() == table.read().distinct().count() == 100_007


def test_uncommitted_write_is_invisible_and_retryable(spark, tmp_path):
    table = IncrementalTable(spark, str(tmp_path), ["key"])
    table.write(0, create_key_value_df(spark, ("a", 1)))
    table.write(1, create_key_value_df(spark, ("a", 2), ("stray", 2)))
    # Delete the commit marker to simulate a writer crash just before the commit.
    max(tmp_path.glob("*.done")).unlink()
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    table.write(1, create_key_value_df(spark, ("a", 2)))
    assert collect_sorted_rows(table.read()) == [("a", 2)]


def test_write_is_idempotent_and_rejects_out_of_order_increments(spark, tmp_path):
    table = IncrementalTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.write(5, create_key_value_df(spark, ("a", 1)))
    mtimes_before = get_file_mtimes(tmp_path)
    table.write(5, create_key_value_df(spark, ("a", 1)))
    with pytest.raises(ValueError, match="already past"):
        table.write(4, create_key_value_df(spark, ("b", 1)))
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_upsert_updates_only_on_strictly_greater_version(spark, tmp_path):
    table = IncrementalTable(spark, str(tmp_path), ["key"])
    upsert_latest(
        table,
        0,
        create_key_value_df(spark, ("a", 5), ("b", 5), ("c", 5), ("d", None)),
        ["value"],
    )
    incoming_df = create_key_value_df(
        spark, ("a", 6), ("a", 1), ("b", 5), ("c", None), ("d", 0), ("e", None)
    )
    actions_df = upsert_latest(table, 1, incoming_df, ["value"]).select(
        "key", "merge_action"
    )
    assert [action for _, action in collect_sorted_rows(actions_df)] == [
        "updated",
        "ignored",
        "ignored",
        "updated",
        "inserted",
    ]
    assert collect_sorted_rows(table.written_by(1)) == [("a", 6), ("d", 0), ("e", None)]


def test_insert_new_deduplicates_rows_with_nulls_and_nans(spark, tmp_path):
    table = IncrementalTable(spark, str(tmp_path))
    schema = "name string, price double"
    existing_rows = [(None, None), ("a", math.nan), ("a", 0.0)]
    insert_new(table, 0, spark.createDataFrame(existing_rows, schema))
    incoming_df = spark.createDataFrame(
        [*existing_rows, ("a", -0.0), ("", None), ("", None)], schema
    )
    assert collect_sorted_rows(insert_new(table, 1, incoming_df)) == [("", None)]


def test_increment_totals_accumulates_and_drops_zero_totals(spark, tmp_path):
    table = IncrementalTable(spark, str(tmp_path), ["key"])
    increment_totals(
        table, 0, create_key_value_df(spark, ("a", 1), ("a", 1), ("b", 1)), "value"
    )
    for _ in range(2):
        increment_totals(
            table,
            1,
            create_key_value_df(spark, ("a", 1), ("b", -1), ("c", 1), ("c", -1)),
            "value",
        )
    assert collect_sorted_rows(table.read()) == [("a", 3)]


def test_store_merges_match_full_rebuild_and_are_idempotent(spark, tmp_path):
    rows = generate_edge_case_feeds(seed=3)["order_updates"]
    increments = [
        snapshots(spark, *batch) for batch in (rows[::3], rows[1::3], rows[2::3], rows)
    ]
    current_store = CurrentOrderStore(spark, str(tmp_path / "current"))
    catalog_store = CatalogStore(spark, str(tmp_path / "catalog"))
    wide_store = WideStore(spark, str(tmp_path / "wide"))
    for increment, increment_df in enumerate(increments):
        for store in (current_store, catalog_store, wide_store):
            store.merge(increment, increment_df)

    rebuilt = build_publication_from_snapshots(increments[-1])
    assert_same_rows(current_store.orders(), rebuilt.tables["orders"])
    assert_same_rows(current_store.shipments(), rebuilt.tables["shipments"])
    assert_same_rows(catalog_store.products.read(), rebuilt.tables["products"])
    assert_same_rows(catalog_store.sellers.read(), rebuilt.tables["sellers"])
    assert_same_rows(wide_store.read(), rebuilt.trusted.drop("processing_date"))
    for table in (current_store.table, catalog_store.products, catalog_store.sellers):
        assert table.written_by(3).isEmpty()
    assert wide_store.changes(3).isEmpty()


@pytest.mark.parametrize(
    "kind, lagging, read",
    [
        (CatalogStore, "sellers", lambda store: store.sellers.read()),
        (WideStore, "lines", WideStore.read),
        (WideStore, "latest", WideStore.read),
    ],
)
def test_partial_merge_blocks_next_increment_until_retried(
    spark, tmp_path, kind, lagging, read
):
    store = kind(spark, str(tmp_path))
    update_df = snapshots(
        spark, order("A", make_timestamp(11), items=[item("v2")]), first_id=2
    )
    store.merge(0, snapshots(spark, order("A", make_timestamp(10))))
    store.merge(1, update_df)
    expected = collect_sorted_rows(read(store))
    max((tmp_path / lagging).glob("*.done")).unlink()

    with pytest.raises(RuntimeError, match="Increment 1 was left unfinished"):
        store.merge(2, update_df)
    store.merge(1, update_df)
    store.merge(2, update_df)
    assert collect_sorted_rows(read(store)) == expected


def test_change_feed_contains_only_changed_rows(spark, tmp_path):
    store = WideStore(spark, str(tmp_path))
    store.merge(
        0,
        snapshots(
            spark, order("late"), order("newer"), order("resent"), order("quiet")
        ),
    )
    updates = [
        order("late", make_timestamp(9), order_status="PRE-ORDER", items=[item("v0")]),
        order("newer", make_timestamp(11), order_status="SENT", items=[]),
        order("resent"),
    ]
    store.merge(1, snapshots(spark, *updates, first_id=10))
    changes_df = store.changes(1).select(
        "order_id", "variant_id", "order_status", "row_change"
    )
    assert collect_sorted_rows(changes_df) == [
        ("late", "v0", "PAID", "inserted"),
        ("newer", "v1", "SENT", "updated"),
    ]


def test_small_increment_prunes_buckets_of_large_table(spark, tmp_path, monkeypatch):
    for threshold_name in ("SHUFFLE_FREELY_BYTES", "BUCKET_BYTES"):
        monkeypatch.setattr(incremental, threshold_name, 20_000)
    table = IncrementalTable(spark, str(tmp_path), ["key"], bucket_by=["key"])
    df = (
        spark.range(100_000).select(col("id").cast("string"), "id").toDF("key", "value")
    )
    upsert_latest(table, 0, df, ["value"])
    upsert_df = upsert_latest(
        table, 1, create_key_value_df(spark, ("777", 778)), ["value"]
    )
    assert collect_sorted_rows(upsert_df.select("stored.value", "merge_action")) == [
        (777, "updated")
    ]
    assert spark.read.parquet(*upsert_df.inputFiles()).count() < 5_000
    matched_df = table.lookup(
        create_key_value_df(spark, ("777", 0), ("5", 0), (None, 0)).select("key")
    )
    assert (
        collect_sorted_rows(matched_df) == [("5", 5), ("777", 778)]
        and table.read().count() == 100_000
    )


@pytest.mark.parametrize("kind", [CurrentOrderStore, CatalogStore, WideStore])
def test_merge_rejects_different_rows_for_committed_increment(spark, tmp_path, kind):
    original_df = snapshots(spark, order("A"), order("B"))
    kind(spark, str(tmp_path)).merge(20240701, original_df)
    kind(spark, str(tmp_path)).merge(20240701, original_df.orderBy(desc("order_id")))
    with pytest.raises(ValueError, match="other rows"):
        kind(spark, str(tmp_path)).merge(
            20240701, snapshots(spark, order("A"), order("C"))
        )
