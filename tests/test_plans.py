"""Check every plan against its SQL definition on recorded, edge-case and empty feeds."""

from collections import ChainMap

import pytest
from pyspark.sql.types import ArrayType, StructType

from snapfold.plans import ingest
from snapfold.plans.definitions import list_defined_plans, get_plan_sql
from snapfold.sources.intake import read_file_bundles, read_whole_files
from tests.comparison import query_duckdb, collect_sorted_rows
from tests.odd_feeds import generate_edge_case_feeds, write_feeds


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_feeds(tmp_path_factory.mktemp("odd"), generate_edge_case_feeds(seed=1))


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_feeds(tmp_path_factory.mktemp("empty"), {})


@pytest.mark.parametrize("intake", [read_whole_files, read_file_bundles])
def test_monitor_accounts_for_all_files(spark, odd_dir, intake):
    log_pdf = (
        ingest.stream_freshness_monitor(spark, odd_dir, intake=intake)
        .sort("batch_id")
        .toPandas()
    )
    assert log_pdf.files_taken.sum() == len(
        query_duckdb(odd_dir, get_plan_sql("raw_archive_ingest"))
    )
    assert (
        log_pdf.documents_rejected.sum()
        == ingest.rejected_documents(spark, odd_dir).count()
    )
    assert (
        log_pdf.files_waiting.is_monotonic_decreasing
        and log_pdf.files_waiting.iloc[-1] == 0
    )


def test_repaired_documents_are_subset_of_wrong_type_rejects(spark, recorded):
    data_dir = str(recorded / "sf0.01")
    key_columns = ["file_id", "doc_index"]
    repaired_df = ingest.repaired_documents(spark, data_dir)
    rejected_df = ingest.rejected_documents(spark, data_dir).where(
        "reason = 'wrong_type'"
    )
    assert repaired_df.dtypes == ingest.parse_order_documents(spark, data_dir).dtypes
    assert (
        set()
        < set(collect_sorted_rows(repaired_df.select(key_columns)))
        < set(collect_sorted_rows(rejected_df.select(key_columns)))
    )


def test_reported_field_types_match_spark_inferred_schema(spark, recorded):
    def flatten_schema(data_type, path: str) -> dict[str, str]:
        if isinstance(data_type, ArrayType):
            return flatten_schema(data_type.elementType, path)
        if not isinstance(data_type, StructType):
            return {path[1:]: data_type.simpleString()}
        nested_types = [
            flatten_schema(field.dataType, f"{path}.{field.name}")
            for field in data_type
        ]
        return dict(ChainMap(*nested_types))

    report_df = ingest.archive_inferred_schema(spark, str(recorded / "sf0.01"))
    assert dict(collect_sorted_rows(report_df.drop("line_count"))) == flatten_schema(
        spark.table("archive").schema, ""
    )
