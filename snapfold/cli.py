"""Command-line interface to run a pipeline, maintain its archive, query tables or run a plan."""

import argparse
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame, SparkSession

from snapfold import storage
from snapfold.models.order_stores import CatalogStore, CurrentOrderStore, WideStore
from snapfold.models.sender_names import with_sender_names
from snapfold.plans import all_plans
from snapfold.process import DEFAULT_INPUT_PATTERN, Feed, Pipeline, require_archive_path
from snapfold.refresh import rebuild
from snapfold.retirement import audit_archive, read_inputs, retire_inputs
from snapfold.schemas import ORDER_SCHEMA
from snapfold.session import build_session
from snapfold.sinks.archive import DEFAULT_FILE_BYTES, compact_archive
from snapfold.sinks.releases import Releases
from snapfold.sources import intake
from snapfold.sources.archive import extract_snapshots_with_ids, read_archive
from snapfold.sources.feeds import SNAPSHOT_SCHEMA
from snapfold.sources.published import DEFAULT_OUTPUT_FOLDER, open_tables, run_sql
from snapfold.streaming.launch import create_file_stream_reader
from snapfold.streaming.live_deadlines import PaymentDeadlines
from snapfold.streaming.live_orders import DistinctSnapshots, HourlyActivity, LiveOrders
from snapfold.streaming.live_revenue import SellerRevenue
from snapfold.streaming.live_sessions import CustomerSessions
from snapfold.streaming.monitor import FreshnessMonitor
from snapfold.streaming.runner import run_process

_SOURCE_READERS = {
    "files": intake.read_whole_files,
    "lines": intake.read_json_lines,
    "bundles": intake.read_file_bundles,
}
_STORES = {"orders": CurrentOrderStore, "catalog": CatalogStore, "wide": WideStore}
_LIVE_TABLES = {
    "orders": LiveOrders,
    "snapshots": DistinctSnapshots,
    "activity": HourlyActivity,
    "revenue": SellerRevenue,
    "deadlines": PaymentDeadlines,
    "sessions": CustomerSessions,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, reusing the active SparkSession if there is one."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(f"snapfold {args.command}")
    args.run(spark, args)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Archive landing files and keep the published tables up to date."""
    pipeline = _process(
        args,
        input_pattern=args.input,
        intake=_SOURCE_READERS[args.intake],
        remembered_days=args.remembered_days,
    )
    run_process(
        spark,
        pipeline,
        files_per_batch=args.files_per_batch or None,
        until_drained=args.until_drained,
        after_publishing=(
            FreshnessMonitor(spark, pipeline).record if args.monitor else None
        ),
    )


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the published tables from the full raw archive."""
    rebuild(spark, _process(args))


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the raw archive into large files and switch readers to them."""
    archive_path = require_archive_path(
        spark, Feed(data_root=args.root, name=args.name)
    )
    compaction_options = {
        "time_field": args.time_field,
        "file_bytes": args.file_megabytes << 20,
    }
    compact_archive(spark, archive_path, args.schema, **compaction_options)


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """List inputs that are missing, altered or duplicated in the raw archive."""
    feed = Feed(data_root=args.root, name=args.name, input_pattern=args.input)
    archive_df = read_archive(spark, require_archive_path(spark, feed))
    _output_result(audit_archive(read_inputs(spark, feed), archive_df), args)


def _retire(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repair the raw archive from the input files and move old inputs to retired/NAME."""
    feed = Feed(data_root=args.root, name=args.name, input_pattern=args.input)
    require_archive_path(spark, feed)
    retired_count = retire_inputs(
        spark, feed, datetime.combine(args.before, time(), timezone.utc)
    )
    print(f"Retired {retired_count} files.")


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export archived orders as parsed snapshots to use as input for plans."""
    archive_path = require_archive_path(
        spark, Feed(data_root=args.root, name=args.name)
    )
    output_path = storage.join_path(args.data_dir, "order_snapshots.parquet")
    extract_snapshots_with_ids(
        read_archive(spark, archive_path), args.schema
    ).write.parquet(output_path)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run SQL on the published tables."""
    if args.release_of:
        feed = Feed(data_root=args.root, name=args.release_of)
        tables = Releases(spark, feed.folder("releases")).open()
    else:
        tables = open_tables(spark, args.root, args.output_folder)
    if args.sender_names:
        tables = {
            name: with_sender_names(table, ORDER_SCHEMA)
            for name, table in tables.items()
        }
    _output_result(run_sql(spark, tables, args.statement), args)


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge an incremental batch of parsed snapshots into stored tables."""
    snapshots = spark.read.schema(SNAPSHOT_SCHEMA).parquet(args.snapshots)
    _STORES[args.store](spark, args.folder).merge(args.increment, snapshots)


def _live(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table up to date from a stream of parsed snapshots."""
    reader = create_file_stream_reader(spark, args.files_per_batch or None).schema(
        SNAPSHOT_SCHEMA
    )
    live_table = _LIVE_TABLES[args.table](spark, args.folder)
    live_table.start(
        reader.parquet(args.snapshots), args.until_drained
    ).awaitTermination()


def _plan(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined job on a directory of recorded feeds."""
    _output_result(all_plans()[args.plan](spark, args.data_dir), args)


def _process(args: argparse.Namespace, **feed_settings) -> Pipeline:
    return Pipeline(
        data_root=args.root,
        name=args.name,
        schema=args.schema,
        model=args.model(),
        output_folder=args.output_folder,
        processing_date=args.processing_date,
        keep_earlier_dates=args.keep_earlier_dates,
        releases=args.releases,
        sender_names=args.sender_names,
        **feed_settings,
    )


def _output_result(df: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(args.show, truncate=40)


def _add_feed_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("root", help="the data root: a path or any Hadoop URI")
    parser.add_argument("--name", default="orders", help="the name of the process")
    parser.add_argument(
        "--schema",
        type=pkgutil.resolve_name,
        default="snapfold.schemas:ORDER_SCHEMA",
        help="a DocumentSchema, as module:name",
    )


def _add_process_options(parser: argparse.ArgumentParser) -> None:
    _add_feed_options(parser)
    parser.add_argument(
        "--model",
        type=pkgutil.resolve_name,
        default="snapfold.models.orders:OrderModel",
        help="a Model class, as module:name",
    )
    parser.add_argument(
        "--output-folder", default=DEFAULT_OUTPUT_FOLDER, help="below the root"
    )
    parser.add_argument(
        "--processing-date", type=date.fromisoformat, help="today if not given"
    )
    parser.add_argument(
        "--sender-names", action="store_true", help="as in the documents"
    )
    layout_group = parser.add_mutually_exclusive_group()
    layout_group.add_argument(
        "--keep-earlier-dates", action="store_true", help="one wide table per day"
    )
    layout_group.add_argument(
        "--releases", action="store_true", help="switch all tables at once"
    )


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--files-per-batch", type=int, default=1, help="0 takes all waiting files"
    )
    parser.add_argument(
        "--until-drained", action="store_true", help="stop when none is waiting"
    )


def _add_result_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--show", type=int, default=20, help="how many rows to print")
    parser.add_argument(
        "--save", help="write all rows to this new Parquet folder instead"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="snapfold", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *option_groups: Callable
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    stream = add_command("stream", _stream, _add_process_options, _add_stream_options)
    stream.add_argument(
        "--input", default=DEFAULT_INPUT_PATTERN, help="a pattern below the root"
    )
    stream.add_argument(
        "--intake",
        choices=_SOURCE_READERS,
        default="files",
        help="the form of the input",
    )
    stream.add_argument(
        "--monitor", action="store_true", help="log each batch in monitor/NAME"
    )
    stream.add_argument(
        "--remembered-days", type=int, help="forget and skip files that are older"
    )

    add_command("rebuild", _rebuild, _add_process_options)

    compact = add_command("compact", _compact, _add_feed_options)
    compact.add_argument(
        "--time-field", default="updated_at", help="gives a record its month"
    )
    compact.add_argument(
        "--file-megabytes",
        type=int,
        default=DEFAULT_FILE_BYTES >> 20,
        help="the size to aim for",
    )

    audit = add_command("audit", _audit, _add_feed_options, _add_result_options)
    retire = add_command("retire", _retire, _add_feed_options)
    retire.add_argument(
        "before", type=date.fromisoformat, help="the first UTC day to keep"
    )
    for command_parser in (audit, retire):
        command_parser.add_argument(
            "--input", default=DEFAULT_INPUT_PATTERN, help="as for the stream"
        )

    export = add_command("export", _export, _add_feed_options)
    export.add_argument("data_dir", help="a new folder of recorded feeds")

    sql = add_command("sql", _sql, _add_result_options)
    sql.add_argument("root", help="the data root: a path or any Hadoop URI")
    sql.add_argument("statement", help="the SQL text")
    sql.add_argument(
        "--output-folder", default=DEFAULT_OUTPUT_FOLDER, help="below the root"
    )
    sql.add_argument(
        "--release-of", metavar="NAME", help="query this process's current release"
    )
    sql.add_argument(
        "--sender-names", action="store_true", help="name columns as in the documents"
    )

    merge = add_command("merge", _merge)
    merge.add_argument("store", choices=_STORES, help="which tables to keep")
    merge.add_argument("snapshots", help="a Parquet table of snapshots")
    merge.add_argument("folder", help="where the tables are stored")
    merge.add_argument(
        "increment", type=int, help="a rising number; give it again to retry"
    )

    live = add_command("live", _live, _add_stream_options)
    live.add_argument("table", choices=_LIVE_TABLES, help="which table to keep")
    live.add_argument(
        "snapshots", help="a folder in which Parquet files of snapshots land"
    )
    live.add_argument("folder", help="where the table and its checkpoint are stored")

    plan = add_command("plan", _plan, _add_result_options)
    plan.add_argument(
        "plan", choices=all_plans(), metavar="PLAN", help="one of: %(choices)s"
    )
    plan.add_argument("data_dir", help="the folder of recorded feeds")
    return parser
