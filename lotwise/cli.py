"""The command line: ``python -m lotwise COMMAND``."""

from __future__ import annotations

import json
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lotwise.jobs import deleting, inserting, loading, merging, publishing, reports
from lotwise.model import Model
from lotwise.operators import audit, tracking
from lotwise.queries import all_queries
from lotwise.schema import DELETE_REQUESTS, LOT_FEED, READING_FEED, SENSORS
from lotwise.session import build_session
from lotwise.sources import catalog, exports, layout
from lotwise.sources.database import Database, DatabaseError
from lotwise.sources.filesystem import escape_glob
from lotwise.sources.tables import read_feeds, read_model, read_table, stream_table
from lotwise.sources.warehouse import Warehouse
from lotwise.sources.wide_csv import WideFormat
from lotwise.streaming import matching, readings, verdicts
from lotwise.streaming.files import start_file_loader

ARGUMENT_HELP = {
    "source": "a warehouse, a data folder or a JDBC address",
    "warehouse": "the folder of a warehouse",
    "data_dir": "a folder of <table>.parquet",
    "csv_folder": "a folder of wide CSV files",
    "out_dir": "the folder to write to",
    "statement": "SQL, with :name markers for parameters",
    "url": "the JDBC address",
}

STREAM_JOBS = (
    "yield",
    "latest-readings",
    "step-health",
    "sensor-stats",
    "alarms",
    "runs",
)

_STREAMING_TABLES = (
    readings.LIVE_READINGS,
    readings.LOT_RUNS,
    verdicts.LIVE_VERDICTS,
    matching.TEST_VERDICTS,
)
LAYERED_TABLES = {
    table.name: table
    for table in (*_STREAMING_TABLES, *merging.LATEST_MESSAGE_TABLES.values())
}


def _build_database(spark: SparkSession, url: str, args: Namespace) -> Database:
    return Database(
        spark, url, json.loads(args.properties.read_text()) if args.properties else {}
    )


def _load_model(spark: SparkSession, args: Namespace) -> Model:
    if args.source.startswith("jdbc:"):
        return publishing.database_model(_build_database(spark, args.source, args))
    warehouse = Warehouse(spark, args.source)
    return (
        warehouse.model()
        if warehouse.latest_version()
        else read_model(spark, args.source)
    )


def _build_file_format(args: Namespace) -> WideFormat:
    return WideFormat(time_format=args.time_format, ordinary=args.ordinary)


def _list() -> None:
    """List the ready-made queries."""
    for name, query in all_queries().items():
        print(f"{name:29}{query.__doc__.splitlines()[0]}")


def _query(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Run a ready-made query on a data folder."""
    result = all_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
        return []
    return [result]


def _load(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Load wide CSV files, and list those that were kept out."""
    warehouse = Warehouse(spark, args.warehouse)
    report = loading.load_folder(
        warehouse, args.csv_folder, args.append, _build_file_format(args), args.replace
    )
    for table, n_rows in report.rows_added.items():
        print(f"{table}: {n_rows:,} rows added")
    print(f"files kept out: {report.kept_out.count():,}")
    return [report.kept_out.orderBy("file_name")]


def _copy(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Start a warehouse from the three tables of a data folder, sharing its files."""
    return [
        tracking.build_overview(
            Warehouse.copy_of(spark, args.data_dir, args.warehouse).model()
        )
    ]


def _watch(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Load wide CSV files as they land, and list those that were passed over."""
    warehouse = Warehouse(spark, args.warehouse)
    start_file_loader(
        args.csv_folder, warehouse, args.interval, file_format=_build_file_format(args)
    ).awaitTermination()
    return [warehouse.read(loading.SKIPPED_FILES).orderBy("file_name")]


def _stream(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Keep a live table current from the feeds of a data folder."""
    warehouse = Warehouse(spark, args.warehouse)
    target = warehouse, args.interval
    feed = partial(stream_table, spark, args.data_dir)
    sensors = partial(read_table, spark, args.data_dir, SENSORS)
    match args.job:
        case "yield":
            stream = verdicts.start_daily_yield(feed(LOT_FEED), *target)
        case "latest-readings":
            stream = readings.start_latest_readings(feed(READING_FEED), *target)
        case "step-health":
            stream = readings.start_step_health(feed(READING_FEED), sensors(), *target)
        case "sensor-stats":
            stream = matching.start_sensor_stats(
                feed(READING_FEED), feed(LOT_FEED), sensors(), *target
            )
        case "alarms":
            if not warehouse.snapshot().has(readings.ALARM_LIMITS):
                readings.set_alarm_limits(warehouse, read_model(spark, args.data_dir))
            stream = readings.start_limit_alarms(feed(READING_FEED), *target)
        case _:
            stream = readings.start_lot_runs(feed(READING_FEED), *target)
    stream.awaitTermination()
    return []


def _show(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """List the tables of a warehouse, quarantines and live tables included, and print one of them."""
    snapshot = Warehouse(spark, args.warehouse).snapshot(args.version)
    print(f"version {snapshot.version}: {', '.join(sorted(snapshot.paths))}")
    if args.table in LAYERED_TABLES:
        return [snapshot.read(LAYERED_TABLES[args.table])]
    paths = snapshot.paths.get(args.table)
    return (
        [spark.read.parquet(*map(escape_glob, paths), recursiveFileLookup=True)]
        if paths
        else []
    )


def _cluster(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Lay out the files of the three tables that are not yet laid out for cheap lookups."""
    draft = Warehouse(spark, args.warehouse).draft()
    layout.cluster_new_files(draft)
    return [tracking.build_overview(draft.publish().model())]


def _unused(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """List the files that only expired versions read. They are not removed."""
    return [Warehouse(spark, args.warehouse).unused_files(args.keep).orderBy("file")]


def _insert(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Insert the three feeds of a data folder, refusing what is stored already."""
    outcomes = inserting.insert_feeds(
        Warehouse(spark, args.warehouse), read_feeds(spark, args.data_dir)
    )
    return [outcomes.orderBy("table_name", "outcome")]


def _merge(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Merge the three feeds of a data folder as one version, letting the latest message win."""
    merged = merging.merge_feeds(
        Warehouse(spark, args.warehouse), read_feeds(spark, args.data_dir)
    )
    print(
        f"readings waiting for their lot or sensor: {merged.read(merging.PENDING_READINGS).count():,}"
    )
    return [tracking.build_overview(merged.model())]


def _delete(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Carry out the delete requests of a data folder."""
    requests = read_table(spark, args.data_dir, DELETE_REQUESTS)
    return [
        tracking.build_overview(
            deleting.cascade_delete(Warehouse(spark, args.warehouse), requests).model()
        )
    ]


def _audit(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Check the stored tables against the schema's rules."""
    return [audit.audit(_load_model(spark, args)).orderBy("table_name", "rule_name")]


def _sql(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Run SQL over the three tables and their views."""
    return [catalog.run_sql(_load_model(spark, args), args.statement, dict(args.param))]


def _figures(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Show the yield overall and by month, and the missing rate by sensor and by step."""
    return [reports.key_figures(_load_model(spark, args)).orderBy("section", "label")]


def _report(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Show the overview, the yield trend and the sensor health, and export the last two."""
    model = _load_model(spark, args)
    return [
        tracking.build_overview(model),
        reports.yield_trend(model.lots, args.out_dir, args.replace),
        reports.sensor_health(
            model.sensors, model.readings, args.out_dir, args.replace
        ),
    ]


def _trace(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Show and export one lot's readings, and list the steps to choose from."""
    return list(
        reports.lot_tracker(
            _load_model(spark, args), args.out_dir, args.lot, args.step, args.replace
        )
    )


def _export(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Write the readings as wide CSV files."""
    export = exports.export_wide(_load_model(spark, args), args.out_dir)
    print(
        f"times cut to whole seconds: {export.times_cut:,}; codes changed in the header: {export.codes_changed:,}"
    )
    return []


def _publish(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Copy the three tables into a relational database."""
    return [
        publishing.publish_model(
            _load_model(spark, args), _build_database(spark, args.url, args)
        )
    ]


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "lotwise", description="Yield and sensor analytics for wafer fabs."
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="how many rows of a result to print"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, *arguments: str) -> ArgumentParser:
        sub = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        for name in arguments:
            sub.add_argument(name, help=ARGUMENT_HELP[name])
        if "source" in arguments:
            sub.add_argument(
                "--properties",
                type=Path,
                help="a JSON file with a database's user and password",
            )
        sub.set_defaults(run=run)
        return sub

    command(_list)
    query = command(_query, "data_dir")
    query.add_argument(
        "name",
        choices=all_queries(),
        metavar="name",
        help="one of those that list shows",
    )
    query.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    load = command(_load, "csv_folder", "warehouse")
    mode = load.add_mutually_exclusive_group()
    mode.add_argument(
        "--append", action="store_true", help="add to tables that already hold data"
    )
    mode.add_argument(
        "--replace", action="store_true", help="start afresh, with ids from 1"
    )
    watch = command(_watch, "csv_folder", "warehouse")
    stream = command(_stream, "data_dir", "warehouse")
    stream.add_argument("job", choices=STREAM_JOBS)
    for live in (watch, stream):
        live.add_argument(
            "--interval",
            help="keep looking this often, like '1 minute', instead of once",
        )
    for loader in (load, watch):
        loader.add_argument(
            "--time-format", help="the pattern of the times, if not yyyy-MM-dd HH:mm:ss"
        )
        loader.add_argument(
            "--ordinary",
            action="store_true",
            help="allow quotes, and find columns by name",
        )
    for change in (_copy, _insert, _merge, _delete):
        command(change, "data_dir", "warehouse")
    show = command(_show, "warehouse")
    show.add_argument("table", nargs="?")
    show.add_argument(
        "--version", type=int, help="an earlier version; by default the latest"
    )
    command(_cluster, "warehouse")
    command(_unused, "warehouse").add_argument(
        "--keep", type=int, default=1, help="how many versions to keep"
    )
    command(_audit, "source")
    command(_figures, "source")
    sql = command(_sql, "source", "statement")
    sql.add_argument(
        "--param", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )
    report = command(_report, "source", "out_dir")
    trace = command(_trace, "source", "out_dir")
    trace.add_argument("--lot", help="a lot code; by default the first")
    trace.add_argument("--step", help="a process step; by default all")
    for exporter in (report, trace):
        exporter.add_argument(
            "--replace", action="store_true", help="take the place of earlier exports"
        )
    command(_export, "source", "out_dir")
    command(_publish, "source", "url")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The status is 1 when a job refused to change anything."""
    args = build_parser().parse_args(argv)
    if args.run is _list:
        _list()
        return 0
    try:
        for result in args.run(
            SparkSession.getActiveSession() or build_session(), args
        ):
            result.show(args.rows, truncate=False)
    except (loading.AlreadyLoadedError, audit.IntegrityError, DatabaseError) as refusal:
        print(f"nothing was changed: {refusal}", file=sys.stderr)
        return 1
    except FileExistsError as clash:
        print(f"stopped: {clash}", file=sys.stderr)
        return 1
    return 0
