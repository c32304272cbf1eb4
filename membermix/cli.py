"""The command line: ``python -m membermix <command>``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from membermix.dates import DayRange, parse_day
from membermix.jobs.corrections import repair_daily_tables
from membermix.jobs.dashboard import Dashboard
from membermix.jobs.export import export_snapshot, build_snapshot, sync_and_export
from membermix.jobs.extract import extract_range
from membermix.jobs.requests import run_live_query, write_live_response
from membermix.jobs.restore import backfill_store_details, restore_and_sync
from membermix.jobs.sync import sync_with_late_arrivals, sync
from membermix.plans import (
    archive,
    audits,
    dashboard,
    estimates,
    geo,
    history,
    ingest,
    live,
    members,
    models,
    reports,
    snapshot,
)
from membermix.plans import sync as sync_plans
from membermix.runtime import SESSION_SETTINGS
from membermix.sources.snapshot import (
    read_snapshot,
    list_superseded_exports,
    write_document,
)
from membermix.sources.source import FileSource, JdbcSource, Source
from membermix.sources.warehouse import Warehouse
from membermix.streaming.catalog import STREAMS, run_stream

_PLAN_MODULES = (
    sync_plans,
    snapshot,
    dashboard,
    live,
    archive,
    ingest,
    audits,
    reports,
    history,
    geo,
    members,
    estimates,
    models,
)


def discover_plans() -> dict[str, Callable[..., DataFrame]]:
    """The plans by name: public functions that need only a session and a folder of tables."""
    return {
        name: function
        for module in _PLAN_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and inspect.getfullargspec(function).args == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Cluster settings come from ``spark-submit`` or Spark's own defaults."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("membermix").setLevel(logging.INFO)
    arguments.command(arguments)


def _sync(arguments: argparse.Namespace) -> None:
    """Update the daily tables from the source and, if that succeeds, export them."""
    source = _create_source(arguments)
    warehouse = Warehouse(source.spark, arguments.warehouse)
    options = {
        name: vars(arguments)[name]
        for name in ("date_from", "date_to", "full", "today")
    }
    if arguments.snapshot:
        sync_and_export(source, warehouse, arguments.snapshot, **options)
    else:
        sync(source, warehouse, **options)


def _catch_up(arguments: argparse.Namespace) -> None:
    """Sync incrementally, rereading also the days of orders that arrived late."""
    source = _create_source(arguments)
    warehouse = Warehouse(source.spark, arguments.warehouse)
    sync_with_late_arrivals(
        source, warehouse, source.rules.day_start(arguments.since), arguments.today
    )


def _repair(arguments: argparse.Namespace) -> None:
    """Recompute the stored store-days whose orders the change log has edited."""
    source = _create_source(arguments)
    repair_daily_tables(
        source, Warehouse(source.spark, arguments.warehouse), source.stores()
    )


def _backfill(arguments: argparse.Namespace) -> None:
    """Restate the stored days with the name and type that each store had at the time."""
    source = _create_source(arguments)
    warehouse = Warehouse(source.spark, arguments.warehouse)
    backfill_store_details(warehouse, source.table("shop_history"), source.rules)


def _restore(arguments: argparse.Namespace) -> None:
    """Rebuild an empty warehouse from archived snapshots, then sync from where they end."""
    source = _create_source(arguments)
    restore_and_sync(
        source, Warehouse(source.spark, arguments.warehouse), arguments.today
    )


def _superseded(arguments: argparse.Namespace) -> None:
    """List the folders of old table revisions and exports that may be expired."""
    warehouse = Warehouse(_get_spark_session(), arguments.warehouse)
    exports = (
        list_superseded_exports(_get_spark_session(), arguments.snapshot)
        if arguments.snapshot
        else []
    )
    for path in (
        warehouse.store_daily.superseded()
        + warehouse.overall_daily.superseded()
        + exports
    ):
        print(path)


def _export(arguments: argparse.Namespace) -> None:
    """Export the daily tables as the dashboard's JSON snapshot."""
    warehouse = Warehouse(_get_spark_session(), arguments.warehouse)
    if arguments.single_document:
        write_document(build_snapshot(warehouse), arguments.snapshot)
    else:
        export_snapshot(warehouse, arguments.snapshot)


def _dashboard(arguments: argparse.Namespace) -> None:
    """Store the panels of the source's saved views from an exported snapshot."""
    source = _create_source(arguments)
    Dashboard(source.spark, arguments.output).refresh_from_snapshot(
        read_snapshot(source.spark, arguments.snapshot),
        source.table("saved_views"),
        arguments.today or source.rules.today(),
    )


def _live(arguments: argparse.Namespace) -> None:
    """Write a range's figures per store and chain-wide as one JSON answer, from the source."""
    answer = run_live_query(
        _create_source(arguments), DayRange(arguments.date_from, arguments.date_to)
    )
    write_live_response(answer, arguments.output)


def _extract(arguments: argparse.Namespace) -> None:
    """Copy a range of orders and the store tables into a folder."""
    days = DayRange(arguments.date_from, arguments.date_to)
    extract_range(_create_source(arguments), days, arguments.output)


def _stream(arguments: argparse.Namespace) -> None:
    """Start or resume a streaming job on table folders that keep gaining files."""
    source = FileSource(_get_spark_session(), arguments.tables)
    run_stream(
        arguments.job, source, arguments.output, arguments.every, arguments.batch_files
    )


def _plans(_: argparse.Namespace) -> None:
    """List the plans that `run` can run."""
    for name, plan in discover_plans().items():
        print(f"{name}: {inspect.getdoc(plan).splitlines()[0]}")


def _run(arguments: argparse.Namespace) -> None:
    """Run one plan and show its result, or write it as Parquet."""
    result = discover_plans()[arguments.plan](
        _get_spark_session(), arguments.tables, **dict(arguments.set)
    )
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=False)


def _get_spark_session() -> SparkSession:
    return (
        SparkSession.builder.appName("membermix")
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


def _create_source(arguments: argparse.Namespace) -> Source:
    if arguments.tables:
        return FileSource(_get_spark_session(), arguments.tables)
    return JdbcSource(
        _get_spark_session(), **json.loads(arguments.database.read_text("utf-8"))
    )


def _day(text: str) -> date:
    try:
        return parse_day(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from None


def _setting(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="membermix", description="Member-mix analytics on Spark."
    )
    commands = parser.add_subparsers(required=True)

    def command(action: Callable, reads_source: bool = False) -> Callable:
        name = action.__name__.lstrip("_").replace("_", "-")
        added = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        added.set_defaults(command=action)
        if reads_source:
            source = added.add_mutually_exclusive_group(required=True)
            source.add_argument(
                "--tables", help="folder of the source tables as Parquet"
            )
            source.add_argument(
                "--database", type=Path, help="JSON file of JdbcSource's arguments"
            )
        return added.add_argument

    option = command(_sync, reads_source=True)
    option("--warehouse", required=True, help="folder of the daily tables")
    option(
        "--from",
        dest="date_from",
        type=_day,
        help="first day; default: the last stored one",
    )
    option(
        "--to",
        dest="date_to",
        type=_day,
        help="day before which to stop; default: tomorrow",
    )
    option("--full", action="store_true", help="start from the chain's first day")
    option("--today", type=_day, help="the current business day, for backfills")
    option("--snapshot", help="folder to export to afterwards")

    option = command(_catch_up, reads_source=True)
    option("--warehouse", required=True, help="folder of the daily tables")
    option(
        "--since",
        type=_day,
        required=True,
        help="first day whose arrivals may be missing",
    )
    option("--today", type=_day, help="the current business day, for backfills")

    for action in (_repair, _backfill):
        option = command(action, reads_source=True)
        option("--warehouse", required=True, help="folder of the daily tables")

    option = command(_restore, reads_source=True)
    option("--warehouse", required=True, help="new folder for the daily tables")
    option("--today", type=_day, help="the current business day, for backfills")

    option = command(_superseded)
    option("--warehouse", required=True, help="folder of the daily tables")
    option("--snapshot", help="folder of the exports")

    option = command(_export)
    option("--warehouse", required=True, help="folder of the daily tables")
    option("--snapshot", required=True, help="folder to export to")
    option(
        "--single-document",
        action="store_true",
        help="write the parts of one JSON document",
    )

    option = command(_dashboard, reads_source=True)
    option("--snapshot", required=True, help="folder of the export")
    option("--output", required=True, help="folder of the cohorts and panels")
    option("--today", type=_day, help="the day on which open-ended views end")

    for action in (_live, _extract):
        option = command(action, reads_source=True)
        option("--from", dest="date_from", type=_day, required=True, help="first day")
        option("--through", dest="date_to", type=_day, required=True, help="last day")
        option("--output", required=True, help="new folder for the results")

    option = command(_stream)
    option("job", choices=STREAMS)
    option("--tables", required=True, help="folder of the source tables as Parquet")
    option("--output", required=True, help="folder of the job's tables and progress")
    option(
        "--every", help="batch interval, such as '1 minute'; default: catch up and stop"
    )
    option(
        "--batch-files",
        type=int,
        help="the most files per batch; default: all that are new",
    )

    command(_plans)

    option = command(_run)
    option("plan", choices=discover_plans(), metavar="PLAN")
    option("--tables", required=True, help="folder of the source tables as Parquet")
    option("--set", type=_setting, action="append", default=[], metavar="NAME=VALUE")
    option("--output", help="new folder for the result")
    return parser
