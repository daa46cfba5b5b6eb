"""End-to-end CLI tests that run commands in the order an operator would."""

import pytest

from snapfold.cli import main
from tests.builders import body, write_input_files, order, snapshots


def test_stream_query_export_compact_and_rebuild(spark, tmp_path, capsys):
    root = str(tmp_path)
    write_input_files(tmp_path, {"input/a.json": body(order("first"), order("second"))})
    main(
        [
            "stream",
            root,
            "--until-drained",
            "--monitor",
            "--processing-date",
            "2024-07-15",
        ]
    )
    main(
        ["sql", root, "SELECT max(order_id), max(processing_date) FROM trusted_orders"]
    )
    assert "second" in (stdout := capsys.readouterr().out) and "2024-07-15" in stdout

    main(
        [
            "sql",
            root,
            "SELECT min(txt_detl_idt_pedi_pgto) FROM orders",
            "--sender-names",
        ]
    )
    assert "first" in capsys.readouterr().out

    main(["export", root, str(tmp_path / "feeds")])
    main(["plan", "seller_scorecard", str(tmp_path / "feeds")])
    assert "2000" in capsys.readouterr().out

    main(["compact", root])
    main(["rebuild", root, "--releases"])
    out_dir = str(tmp_path / "answer")
    main(
        [
            "sql",
            root,
            "SELECT * FROM orders",
            "--release-of",
            "orders",
            "--save",
            out_dir,
        ]
    )
    assert spark.read.parquet(out_dir).count() == 2


def test_loads_schema_and_model_by_import_path(spark, tmp_path):
    write_input_files(
        tmp_path,
        {
            "input/a.json": '{"user_id": 1, "event_id": 1}\n{"user_id": 1, "event_id": 2}'
        },
    )
    options = "--schema snapfold.schemas:EVENT_SCHEMA --model snapfold.models.events:EventModel"
    main(
        [
            "stream",
            str(tmp_path),
            "--intake",
            "lines",
            "--until-drained",
            *options.split(),
        ]
    )
    assert (
        spark.read.parquet(str(tmp_path / "analytics/event_counts")).first().event_count
        == 2
    )


def test_runs_plan_by_name(spark, recorded, capsys):
    main(["plan", "daily_revenue", str(recorded / "sf0.001"), "--show", "2"])
    assert "revenue_7d_cents" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["plan", "no_such_plan", str(recorded / "sf0.001")])
