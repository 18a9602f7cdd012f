"""The command line: one command for each job that a scheduler or an operator starts."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from docklens import catalog, schemas
from docklens.functions.clock import as_utc, utc_midnight, now
from docklens.functions.station import CLOSED
from docklens.ingest import imports
from docklens.ingest.redrive import reprocess_quarantine
from docklens.ingest.validation import Rules, as_readings
from docklens.plans import compaction
from docklens.plans.cycle import run_cycle
from docklens.plans.export import DEFAULT_TABLES, export_marts
from docklens.plans.refresh import rebuild_derived_tables
from docklens.plans.report import write_report
from docklens.plans.sync import sync_tables
from docklens.session import build_session
from docklens.sources.capture import Capture
from docklens.sources.database import Database
from docklens.sources.history import History
from docklens.sources.logs import Batching
from docklens.sources.topics import FolderTopic, KafkaTopic, Topic
from docklens.sources.warehouse import Warehouse
from docklens.streaming import confirmation, publisher, runner, stations, windows
from docklens.streaming.loader import Loader

MONITORS = {
    "hourly-stats": windows.HourlyStatsMonitor,
    "overview": windows.NetworkOverviewMonitor,
    "quality": windows.QualityMonitor,
    "status-changes": stations.StatusChangeMonitor,
    "empty-stations": stations.EmptyStationMonitor,
    "silent-stations": stations.SilenceMonitor,
    "unusual-readings": stations.UnusualReadingMonitor,
    "load-confirmation": confirmation.LoadConfirmationMonitor,
}


def main(arguments: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("docklens").setLevel(logging.INFO)
    args.run(args)


def init(args: Namespace) -> None:
    """Create the tables that are missing, and take over an existing history and latest state."""
    warehouse = _build_warehouse(args)
    warehouse.create()
    if args.adopt_history:
        imports.adopt_history(warehouse, args.adopt_history)
    if args.history:
        snapshots = warehouse.spark.read.schema(
            schemas.CAPTURED_HISTORY_SCHEMA
        ).parquet(args.history)
        imports.import_history(warehouse, snapshots)
    if args.state:
        state = warehouse.spark.read.schema(schemas.CAPTURED_STATE_SCHEMA).parquet(
            args.state
        )
        imports.import_latest(warehouse, state)


def publish(args: Namespace) -> None:
    """Publish one message per station record of the landed API pages."""
    pages = publisher.landed_pages(
        _get_session(args), args.pages, _build_batching(args)
    )
    if args.follow:
        runner.await_termination(
            publisher.start_publisher(pages, _build_topic(args), args.progress)
        )
    else:
        publisher.publish_pending_pages(pages, _build_topic(args), args.progress)


def load(args: Namespace) -> None:
    """Load the topic into history, latest state and quarantine."""
    warehouse = _build_warehouse(args)
    loader = Loader(warehouse, args.consumer, args.rules)
    messages = _build_topic(args).stream(warehouse.spark)
    if args.follow:
        runner.await_termination(loader.follow(messages))
    else:
        loader.drain(messages)
    _print_json(asdict(loader.counts))


def redrive(args: Namespace) -> None:
    """Check the quarantine against changed rules, and load the messages that now pass."""
    outcomes = reprocess_quarantine(_build_warehouse(args), args.rules)
    _print_json(dict(outcomes.groupBy("outcome").count().collect()))


def cycle(args: Namespace) -> None:
    """Run one refresh cycle: load, statistics, ranking and quality checks."""
    warehouse = _build_warehouse(args)
    messages = _build_topic(args).stream(warehouse.spark)
    _print_json(asdict(run_cycle(warehouse, messages, args.as_of, args.rules)))


def refresh(args: Namespace) -> None:
    """Run a cycle without its load, beside a consumer that keeps loading."""
    _print_json(asdict(run_cycle(_build_warehouse(args), None, args.as_of)))


def rebuild(args: Namespace) -> None:
    """Rebuild the latest state and the statistics from the history alone."""
    rebuild_derived_tables(_build_warehouse(args))


def report(args: Namespace) -> None:
    """Write the eight indicators, and print where each went."""
    tables = write_report(_build_warehouse(args), args.as_of, args.output)
    _print_json({name: table.versions.current().path for name, table in tables.items()})


def sql(args: Namespace) -> None:
    """Answer a SQL statement over the warehouse's tables."""
    _deliver(_build_warehouse(args).sql(args.statement), args)


def export(args: Namespace) -> None:
    """Deliver tables, by default latest state and daily statistics, to a SQL database."""
    _print_json(
        export_marts(
            _build_warehouse(args), Database(args.url, args.options), args.tables
        )
    )


def sync(args: Namespace) -> None:
    """Keep tables, by default all five, current in a SQL database by sending what changed."""
    database = Database(args.url, args.options)
    synced = sync_tables(
        _build_warehouse(args), database, args.tables, args.compare_all
    )
    _print_json({name: asdict(counts) for name, counts in synced.items()})


def compact(args: Namespace) -> None:
    """Merge the small files of the history, the ranking and the quarantine."""
    warehouse = _build_warehouse(args)
    tables = [warehouse.history, warehouse.ranking, warehouse.quarantine]
    _print_json(
        {table.folder.path: compaction.compact(table, args.dates) for table in tables}
    )


def superseded(args: Namespace) -> None:
    """Print the folders that no reader needs any more, which a retention job may remove."""
    _print_json(_build_warehouse(args).superseded_folders())


def monitor(args: Namespace) -> None:
    """Keep one of the live monitors' tables current from the topic."""
    spark = _get_session(args)
    watcher = MONITORS[args.kind](spark, args.location)
    stream = _build_topic(args).stream(spark).transform(as_readings)

    def history() -> History:
        if not args.warehouse:
            raise SystemExit(f"The {args.kind} monitor needs --warehouse")
        return Warehouse(spark, args.warehouse).history

    if (
        isinstance(watcher, stations.UnusualReadingMonitor)
        and not watcher.has_learned()
    ):
        watcher.learn(history().read(), before=utc_midnight(now()))
    if isinstance(watcher, confirmation.LoadConfirmationMonitor):
        stream = confirmation.build_confirmation_stream(
            stream, history().stored_rows(_build_batching(args))
        )
    if args.follow:
        runner.await_termination(watcher.follow(stream))
    else:
        _deliver(watcher.drain(stream), args)


def query(args: Namespace) -> None:
    """Run a ready-made query over a capture, or an analysis over a warehouse's history."""
    run = catalog.get_all_queries()[args.name]
    times = {
        name: time for name in ["as_of", "cutoff"] if (time := getattr(args, name))
    }
    parameters = inspect.signature(run).parameters.keys()
    if unknown := times.keys() - parameters:
        raise SystemExit(f"{args.name} takes no {' or '.join(sorted(unknown))}")
    if (
        "as_of" in parameters
        and Capture(_get_session(args), args.capture).as_warehouse()
    ):
        times.setdefault("as_of", now())
    _deliver(run(_get_session(args), args.capture, **times), args)


def queries(_args: Namespace) -> None:
    """List the ready-made queries."""
    for package in catalog.PACKAGES:
        print(package)
        for name, function in catalog.get_package_queries(package).items():
            print(f"  {name}: {_get_doc_summary(function)}")


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="docklens", description="Bike-share availability on Spark."
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine only"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable, *groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        options = commands.add_parser(
            run.__name__, help=_get_doc_summary(run), description=_get_doc_summary(run)
        )
        options.set_defaults(run=run)
        for add_to in groups:
            add_to(options)
        return options

    options = command(init, _warehouse_options)
    history = options.add_mutually_exclusive_group()
    history.add_argument(
        "--history", metavar="PATH", help="Parquet snapshots to copy in"
    )
    history.add_argument(
        "--adopt-history", metavar="PATH", help="snapshots to read in place"
    )
    options.add_argument(
        "--state", metavar="PATH", help="a Parquet latest state to merge in"
    )

    options = command(publish, _topic_options, _follow_option)
    options.add_argument("pages", help="the folder in which pages land")
    options.add_argument(
        "--progress", required=True, help="where to save how far it got"
    )

    options = command(
        load, _warehouse_options, _topic_options, _rules_option, _follow_option
    )
    options.add_argument(
        "--consumer", default="continuous", help="a new name replays the topic"
    )

    command(redrive, _warehouse_options, _rules_option)
    command(cycle, _warehouse_options, _topic_options, _rules_option, _as_of_option)
    command(refresh, _warehouse_options, _as_of_option)
    command(rebuild, _warehouse_options)

    options = command(report, _warehouse_options, _as_of_option)
    options.add_argument(
        "--output", metavar="PATH", help="by default, reports in the warehouse"
    )

    command(sql, _warehouse_options, _result_options).add_argument("statement")

    options = command(export, _warehouse_options, _connection_option)
    options.add_argument("url", help="the database's JDBC address")
    options.add_argument("--tables", nargs="+", default=DEFAULT_TABLES, metavar="NAME")

    options = command(sync, _warehouse_options, _connection_option)
    options.add_argument("url", help="the database's JDBC address")
    options.add_argument("--tables", nargs="+", metavar="SCHEMA.NAME")
    options.add_argument(
        "--compare-all", action="store_true", help="also undo edits made there"
    )

    options = command(compact, _warehouse_options)
    options.add_argument(
        "--dates", nargs="+", type=date.fromisoformat, help="by default, all"
    )

    command(superseded, _warehouse_options)

    options = command(monitor, _topic_options, _follow_option, _result_options)
    options.add_argument("kind", choices=MONITORS)
    options.add_argument(
        "location", help="where the monitor keeps its tables and progress"
    )
    options.add_argument(
        "--warehouse", help="for the monitors that compare with its history"
    )

    options = command(query, _result_options)
    options.add_argument("name", choices=catalog.get_all_queries(), metavar="name")
    options.add_argument("capture", help="a folder of exported tables, or a warehouse")
    options.add_argument(
        "--as-of", type=_time, metavar="TIME", help="the query's present moment"
    )
    options.add_argument(
        "--cutoff", type=_time, metavar="TIME", help="where training data ends"
    )

    command(queries)
    return parser


def _warehouse_options(options: ArgumentParser) -> None:
    options.add_argument("warehouse", help="the warehouse's folder")
    options.add_argument(
        "--closed-label", default=CLOSED, help="the status of a closed station"
    )


def _topic_options(options: ArgumentParser) -> None:
    options.add_argument(
        "--topic", required=True, help="a folder, or with --kafka a topic's name"
    )
    options.add_argument(
        "--kafka", metavar="SERVERS", help="the brokers, as host:port,host:port"
    )
    options.add_argument(
        "--batch-messages",
        type=int,
        default=Batching.rows,
        metavar="N",
        help="how many messages to read at a time; all that wait are still read",
    )
    options.add_argument(
        "--batch-mb",
        type=int,
        default=Batching.stored_bytes >> 20,
        metavar="N",
        help="how many megabytes of pages, or of a folder topic, to read at a time",
    )
    _connection_option(options)


def _connection_option(options: ArgumentParser) -> None:
    options.add_argument(
        "--options",
        type=_json_file,
        default={},
        metavar="FILE",
        help="a JSON object of connector options, such as credentials",
    )


def _rules_option(options: ArgumentParser) -> None:
    options.add_argument(
        "--rules",
        type=_rules,
        default=Rules(),
        metavar="FILE",
        help="a JSON object of max_code_length, max_name_length and extra: {reason: SQL condition}",
    )


def _follow_option(options: ArgumentParser) -> None:
    options.add_argument(
        "--follow", action="store_true", help="keep running until stopped"
    )


def _as_of_option(options: ArgumentParser) -> None:
    options.add_argument(
        "--as-of",
        type=_time,
        metavar="TIME",
        help="the run's logical time in ISO-8601; by default, now",
    )


def _result_options(options: ArgumentParser) -> None:
    options.add_argument(
        "--output", metavar="PATH", help="a new folder for the whole result"
    )
    options.add_argument(
        "--rows", type=int, default=20, help="how many rows to print otherwise"
    )


def _json_file(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _rules(path: str) -> Rules:
    settings = _json_file(path)
    extra = tuple(settings.pop("extra", {}).items())
    return Rules(**settings, extra=extra)


def _time(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def _get_session(args: Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(args.local)


def _build_warehouse(args: Namespace) -> Warehouse:
    return Warehouse(_get_session(args), args.warehouse, args.closed_label)


def _build_batching(args: Namespace) -> Batching:
    return Batching(args.batch_messages, args.batch_mb << 20)


def _build_topic(args: Namespace) -> Topic:
    if args.kafka:
        return KafkaTopic(args.kafka, args.topic, args.batch_messages, args.options)
    return FolderTopic(args.topic, _build_batching(args))


def _deliver(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _print_json(value: object) -> None:
    print(json.dumps(value, default=str))


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
