"""End-to-end pipeline tests on real files: streaming, crashes, restarts and rebuilds."""

import json
import os
from dataclasses import replace
from datetime import date

import pytest

from snapfold.models.base import Model, Publication, add_processing_date
from snapfold.process import read_published
from snapfold.sources.archive import read_archive
from snapfold.sources.intake import read_json_lines
from tests.builders import (
    PROCESSING_DATE,
    make_timestamp,
    body,
    item,
    order,
    make_order_pipeline,
    shipment,
)
from tests.comparison import collect_sorted_rows

# Listed in arrival order. The empty and truncated files are synthetic corruption for these tests.
INPUT_FILES = {
    "input/10-tie winner.json": body(order("B", order_status="SENT")),
    "input/newest+%20.json": body(
        order("A", make_timestamp(12), order_status="SENT", shipments=[shipment()])
    ),
    "input/blank.json": "",
    "input/late.json": body(
        order("A", make_timestamp(10), items=[item("v0")], note="kept"), order(None)
    ),
    "input/9-tie loser.json": body(order("B")).replace("\n", "\r\n"),
    "input/cut.json": body(order("C"))[:40],
}
IGNORED_FILES = {
    name: body(order("ignored"))
    for name in (
        "input/a=1/b.json",
        "input/a.JSON",
        "input/a.json.tmp",
        "outbox/a.json",
    )
}
EXPECTED_WIDE_ROWS = [
    ("A", "v0", "SENT", PROCESSING_DATE),
    ("A", "v1", "SENT", PROCESSING_DATE),
    ("B", "v1", "SENT", PROCESSING_DATE),
]


def read_published_tables(spark, pipeline) -> dict[str, list[tuple]]:
    tables = read_published(spark, pipeline).all_tables()
    return {name: collect_sorted_rows(df) for name, df in tables.items()}


def wide_rows(spark, pipeline) -> list[tuple]:
    wide_df = read_published(spark, pipeline).trusted
    return collect_sorted_rows(
        wide_df.select("order_id", "variant_id", "order_status", "processing_date")
    )


def read_archived_rows(spark, pipeline) -> list[tuple]:
    return collect_sorted_rows(
        read_archive(spark, pipeline.folder("raw")).select("file_path", "body")
    )


class ReadingsModel(Model):
    """A model from another domain (sensor readings) that requires its full history."""

    def build(self, history, processing_date):
        totals_df = history.groupBy("sensor").sum("level")
        return Publication(
            add_processing_date(totals_df, processing_date),
            {"levels": history.select("level")},
        )


class UndatedModel(Model):
    def build(self, history, processing_date):
        return Publication(history)


@pytest.mark.parametrize(
    "changes",
    [{"name": ""}, {"name": "../x"}, {"output_folder": "raw"}, {"output_folder": ""}],
)
def test_rejects_paths_that_would_overwrite_other_data(tmp_path, changes):
    with pytest.raises(ValueError):
        make_order_pipeline(tmp_path, **changes)


def test_releases_and_keep_earlier_dates_are_mutually_exclusive(tmp_path):
    with pytest.raises(ValueError, match="one processing date"):
        make_order_pipeline(tmp_path, releases=True, keep_earlier_dates=True)
