"""Tests for the physical plan and session properties that jobs need to scale on a cluster."""

from datetime import date
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, md5, repeat, spark_partition_id, when

from snapfold.models.base import Publication
from snapfold.models.orders import (
    OrderState,
    latest_states,
    order_summary,
    build_orders_table,
    build_publication_from_snapshots,
    build_wide_table,
)
from snapfold.operators import joins
from snapfold.session import (
    temporary_sql_defaults,
    run_concurrently,
    temporary_sql_conf,
)
from snapfold.sinks.incremental import IncrementalTable
from snapfold.sinks.merges import compare_versions
from snapfold.sources import feeds
from snapfold.workspace import materialize, new_scratch_path, shared_folder
from tests.builders import item, order, snapshots
from tests.comparison import collect_sorted_rows

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture
def explain(spark, capsys):
    def get_physical_plan(df) -> str:
        with temporary_sql_conf(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
            df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def test_latest_version_is_selected_before_single_shuffle(spark, recorded, explain):
    snapshots_df = feeds.order_snapshots(spark, str(recorded / "sf0.001"))
    after_shuffle, before_shuffle = explain(
        build_orders_table(latest_states(snapshots_df))
    ).split("Exchange")
    assert "WindowGroupLimit" in before_shuffle and "WindowGroupLimit" in after_shuffle
    assert "PushedFilters: [IsNotNull(order_id)]" in before_shuffle
    assert "shipments:array<struct<shipment_status:string>>" in before_shuffle


def test_wide_join_splits_skewed_partition(spark, explain):
    order_id = when(col("id") % 3 == 0, 0).otherwise(col("id") % 500).cast("string")
    item_columns = {name: lit(value) for name, value in item().items()}
    products_df = spark.range(60_000).withColumns(
        {**item_columns, "order_id": order_id}
    )
    products_df = products_df.withColumn("offer_id", md5(col("id").cast("string")))
    latest_df = latest_states(
        snapshots(spark, *[order(str(number)) for number in range(500)])
    )
    skew_join_conf = {
        **NO_AUTOMATIC_BROADCAST,
        "spark.sql.shuffle.partitions": 64,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with temporary_sql_conf(spark, skew_join_conf):
        wide_df = build_wide_table(products_df, latest_df)
        assert wide_df.toArrow().num_rows == 60_000
        assert "skew=true" in explain(wide_df)


@pytest.mark.usefixtures("large_tables")
@pytest.mark.parametrize("limit, broadcasts", [(3, True), (2, False)])
def test_lookup_keys_are_broadcast_only_within_limit(
    spark, explain, monkeypatch, limit, broadcasts
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_FINGERPRINTS", limit)
    schema = "a string, b string, price double"
    nan = float("nan")
    lookup_keys = [("x", None, 0.0), (None, None, None), ("y", "y", nan)]
    # The last row has the same hash as the first, since hashing skips nulls.
    rows = [("x", None, -0.0), *lookup_keys[1:], ("z", "z", 1.0), (None, "x", 0.0)]
    table = IncrementalTable(spark, new_scratch_path(spark, "stored"))
    table.write(0, spark.createDataFrame(rows, schema))
    with temporary_sql_conf(spark, NO_AUTOMATIC_BROADCAST):
        matched_df = table.lookup(spark.createDataFrame(lookup_keys, schema))
        assert ("BroadcastHashJoin" in explain(matched_df)) == broadcasts
        assert collect_sorted_rows(matched_df) == [
            ("x", None, 0.0),
            ("y", "y", "NaN"),
            (None, None, None),
        ]


@pytest.mark.usefixtures("large_tables")
def test_range_read_uses_sorted_files_and_prunes_buckets(spark, tmp_path):
    table = IncrementalTable(
        spark, str(tmp_path), ["id"], bucket_by=["id"], sort_by=["due"]
    )
    table.write(0, spark.range(20_000, numPartitions=2).withColumn("due", -col("id")))
    updates_df = spark.createDataFrame([(1, 99), (500, -1)], "id long, due long")
    table.write(1, updates_df, removed=spark.range(2, 3))

    matched_df = table.read_where(col("due").between(-3, 0))
    assert collect_sorted_rows(matched_df) == [(0, 0), (3, -3), (500, -1)]
    assert table.read_where(col("due") > 99).isEmpty()
    buckets_read = {
        file.rpartition("/")[0] for file in matched_df.inputFiles() if "bucket=" in file
    }
    assert 0 < len(buckets_read) < len(list(tmp_path.glob("*/key_bucket=*"))) / 2
    for file in tmp_path.glob("*/*.parquet"):
        assert (
            pq.read_table(file)["due"].drop_null().to_pandas().is_monotonic_increasing
        )


def test_large_lookup_in_small_table_uses_multiple_partitions(spark, tmp_path):
    table = IncrementalTable(spark, str(tmp_path), ["id"])
    table.write(0, spark.range(100))
    with temporary_sql_conf(
        spark, {**NO_AUTOMATIC_BROADCAST, "spark.sql.adaptive.enabled": "false"}
    ):
        rows = collect_sorted_rows(
            table.lookup(spark.range(10_000)).select("id", spark_partition_id())
        )
    assert len(rows) == 100 and len({partition_id for _, partition_id in rows}) == 8


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert all(spark.conf.get("spark.checkpoint.dir") in file for file in files)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_sql_conf_is_restored_and_defaults_do_not_override_session(spark):
    set_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.openCostInBytes"
    with temporary_sql_defaults(spark, {set_key: 3, unset_key: 5}):
        assert (spark.conf.get(set_key), spark.conf.get(unset_key)) == ("8", "5")
    with pytest.raises(OSError), temporary_sql_conf(spark, {set_key: 3}):
        raise OSError
    assert (spark.conf.get(set_key), spark.conf.get(unset_key, None)) == ("8", None)


def test_run_concurrently_waits_for_remaining_actions_on_failure(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]


def test_highly_compressible_stored_rows_are_not_broadcast(spark, tmp_path, explain):
    text = repeat(md5(col("id").cast("string")), 50)
    df = spark.range(20_000).withColumns({"version": lit(1), "text": text})
    table = IncrementalTable(spark, str(tmp_path), ["id"])
    table.write(0, df)
    compared_df = compare_versions(
        table, 1, df.withColumn("version", col("id") % 4), ["version"]
    )
    assert "Broadcast" not in explain(compared_df)
    action_counts_df = compared_df.groupBy("merge_action").count()
    assert collect_sorted_rows(action_counts_df) == [
        ("ignored", 10_000),
        ("updated", 10_000),
    ]


@pytest.mark.usefixtures("large_tables")
def test_wide_table_does_not_broadcast_state(spark, tmp_path, explain):
    state = OrderState(spark, str(tmp_path))
    state.add(0, snapshots(spark, order("A"), order("B")))
    wide_df = state.publication(date(2024, 7, 15)).trusted
    assert "Broadcast" not in explain(wide_df)
    assert collect_sorted_rows(wide_df.select("order_id")) == [("A",), ("B",)]


def test_order_summary_does_not_broadcast_published_tables(spark, explain):
    publication = build_publication_from_snapshots(
        snapshots(spark, order("A"), order("B", items=[]))
    )
    tables = {name: materialize(df, name) for name, df in publication.tables.items()}
    summary_df = order_summary(
        Publication(materialize(publication.trusted, "trusted"), tables)
    )
    assert "Broadcast" not in explain(summary_df)
    counts_df = summary_df.select("order_id", "product_rows", "wide_rows")
    assert collect_sorted_rows(counts_df) == [("A", 1, 1), ("B", 0, 0)]
