"""Tests that jobs never collect input paths on the driver, which can't scale to millions of files."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import pytest

from snapfold import storage, workspace
from snapfold.plans import ingest
from snapfold.plans.definitions import get_plan_sql
from snapfold.streaming import monitor
from tests.builders import body, order, shipment
from tests.comparison import collect_sorted_rows
from tests.odd_feeds import write_feeds

FILE_PLANS = [
    "replay_with_wider_schema",
    "input_retirement",
    "order_stream_etl",
    "order_stream_restart",
    "order_stream_over_archive",
    "raw_archive_ingest",
    "sender_layout_publish",
]


@contextmanager
def forbid_driver_file_tracking(base_dir: Path) -> Iterator[str]:
    """Yield a small feed's directory; fail if its files are listed in Python or logged by a stream."""
    shipped_order = order("A", shipments=[shipment()])
    bodies_by_month = {
        3: body(shipped_order),
        4: body(order("B")),
        5: "",
        6: body(order("C")),
    }
    files = [
        {
            "file_id": month,
            "file_path": f"input/{month}.json",
            "arrived_at": datetime(2024, month, 20, tzinfo=timezone.utc),
            "body": text,
        }
        for month, text in bodies_by_month.items()
    ]
    original_list_files = storage.list_files

    def guarded_list_files(spark, directory: str, *args):
        assert not directory.endswith("/input")
        return original_list_files(spark, directory, *args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(storage, "list_files", guarded_list_files)
        patch.setattr(workspace, "shared_folder", lambda _: str(base_dir))
        yield write_feeds(base_dir, {"order_files": files})
    source_logs = [log.read_text() for log in base_dir.rglob("sources/0/[0-9]*")]
    assert source_logs and not any("/input/" in log for log in source_logs)


def test_monitor_does_not_collect_paths_or_reparse_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(monitor, "parse_bodies", lambda *_: 1 / 0)
    with forbid_driver_file_tracking(tmp_path) as data_dir:
        log_df = ingest.stream_freshness_monitor(spark, data_dir, batches=2)
        counts_df = log_df.select("batch_id", "files_taken", "files_waiting")
        assert collect_sorted_rows(counts_df) == [(0, 2, 2), (1, 2, 0)]
        assert collect_sorted_rows(log_df.groupBy().sum("documents_rejected")) == [(1,)]
