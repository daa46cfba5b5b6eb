"""Tests for table overwrites, date partition retention, multi-table releases and queries by name."""

from datetime import date

import pytest

from snapfold.models.base import add_processing_date
from snapfold.session import temporary_sql_conf
from snapfold.sinks.tables import publish_by_date, replace_table, replace_tables
from snapfold.sources.published import open_tables, run_sql
from tests.comparison import collect_sorted_rows

MONDAY = date(2024, 7, 1)
TUESDAY = date(2024, 7, 2)


def create_run_tables(spark, run_id: int):
    return {name: spark.range(run_id, run_id + 1) for name in ("left", "right")}


def test_replace_table_overwrites_all_existing_rows(spark, tmp_path):
    replace_table(spark.range(100), str(tmp_path))
    assert collect_sorted_rows(replace_table(spark.range(1), str(tmp_path))) == [(0,)]


@pytest.mark.parametrize(
    "keep, session_mode, expected",
    [(False, "dynamic", [(2, TUESDAY)]), (True, "static", [(0, MONDAY), (2, TUESDAY)])],
)
def test_earlier_date_partitions_are_retained_only_when_requested(
    spark, tmp_path, keep, session_mode, expected
):
    with temporary_sql_conf(
        spark, {"spark.sql.sources.partitionOverwriteMode": session_mode}
    ):
        for run_id, processing_date in enumerate([MONDAY, TUESDAY, TUESDAY]):
            dated_df = add_processing_date(
                spark.range(run_id, run_id + 1), processing_date
            )
            published_df = publish_by_date(dated_df, str(tmp_path), keep)
    assert collect_sorted_rows(published_df) == expected
    assert (tmp_path / "processing_date=2024-07-02").is_dir()


@pytest.mark.parametrize("name", ["", "..", "a/b"])
def test_rejects_table_names_that_resolve_to_another_directory(spark, tmp_path, name):
    with pytest.raises(ValueError, match="plain folder name"):
        replace_tables(spark, {name: spark.range(1)}, str(tmp_path / "out"))


def test_published_tables_support_ad_hoc_sql(spark, tmp_path):
    replace_tables(spark, {"small": spark.range(3)}, str(tmp_path / "analytics"))
    publish_by_date(
        add_processing_date(spark.range(2, 9), MONDAY),
        str(tmp_path / "trusted" / "my-shop"),
    )
    query = (
        "SELECT id, processing_date, '{x}' FROM small JOIN `trusted_my-shop` USING (id)"
    )
    result_df = run_sql(spark, open_tables(spark, str(tmp_path)), query)
    assert collect_sorted_rows(result_df) == [(2, MONDAY, "{x}")]
