"""The command line: `python -m tiffinhouse --help`."""

import argparse
import json
import logging
import uuid
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tiffinhouse.catalog import WAREHOUSE_TABLES
from tiffinhouse.jobs import find_jobs
from tiffinhouse.marts.restatement import ADJUSTMENTS, restate_settlement
from tiffinhouse.plans.hourly import ALL_LOADS, SOURCE_LOADS, load_sources, run_hourly
from tiffinhouse.plans.layers import run_incremental_loads
from tiffinhouse.plans.maintenance import audit_constraints, count_rejects_by_rule
from tiffinhouse.plans.schema import create_missing_tables
from tiffinhouse.plans.strict import GATED_TABLES, run_strictly
from tiffinhouse.session import build_session
from tiffinhouse.sources.databases import BonusDatabase, DocumentStore, LiveSources
from tiffinhouse.sources.folder import Folder
from tiffinhouse.staging.courier_service import finished_files
from tiffinhouse.storage.quarantine import get_quarantine_table
from tiffinhouse.storage.state import Cursors
from tiffinhouse.storage.warehouse import Tables, Warehouse
from tiffinhouse.streaming.alerts import PaymentMatch, StalledOrders
from tiffinhouse.streaming.backfill import backfill
from tiffinhouse.streaming.ingest import DocumentUpsert, OutboxIngest, PageIngest
from tiffinhouse.streaming.job import FILES_PER_BATCH
from tiffinhouse.streaming.totals import HourlyBonusTotals, LivePayouts, LiveSettlements

_STREAMS = {
    job.name: job
    for job in (
        OutboxIngest,
        DocumentUpsert,
        PageIngest,
        LivePayouts,
        LiveSettlements,
        HourlyBonusTotals,
        PaymentMatch,
        StalledOrders,
    )
}
_LOADS = {load.table.full_name: load for load in ALL_LOADS}
_STREAM_TABLES = [table for job in _STREAMS.values() for table in job.outputs]
_TABLES = {
    table.full_name: table
    for table in (*WAREHOUSE_TABLES, ADJUSTMENTS, *_STREAM_TABLES)
}


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(truncate=60)


def _open_sources(warehouse: Warehouse, arguments: argparse.Namespace) -> Tables:
    if arguments.exports:
        return Folder(warehouse.spark, arguments.exports)
    settings = json.loads(Path(arguments.live).read_text())
    databases = BonusDatabase(settings["bonus_database"]), DocumentStore(
        settings["document_store"]
    )
    pages = settings["page_folder"], finished_files(warehouse)
    return LiveSources(warehouse.spark, Cursors(warehouse), *databases, *pages)


def _init(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Create the tables that a warehouse lacks."""
    warehouse = Warehouse(spark, arguments.warehouse)
    if arguments.seed:
        Folder(spark, arguments.seed).seed(warehouse)
    for table in create_missing_tables(warehouse):
        print(f"created {table.full_name}")


def _hourly(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Load the sources, then the detail layer, then the marts."""
    warehouse = Warehouse(spark, arguments.warehouse)
    sources = _open_sources(warehouse, arguments)
    run_id = arguments.run_id or uuid.uuid4().hex
    if not arguments.strict:
        run_hourly(warehouse, sources, run_id)
        return
    verdicts = run_strictly(
        warehouse, sources, run_id, [_TABLES[name] for name in arguments.set_aside]
    )
    if failed := {
        table.full_name: dict(each.broken)
        for table, each in verdicts.items()
        if not each.committed
    }:
        raise SystemExit(
            f"Held back: {failed}. To go on, add --run-id {run_id} --set-aside {' '.join(failed)}"
        )


def _stage(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Load only some of the source systems into staging."""
    warehouse = Warehouse(spark, arguments.warehouse)
    load_sources(
        warehouse,
        _open_sources(warehouse, arguments),
        uuid.uuid4().hex,
        arguments.systems,
    )


def _load(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Load only some of the dimensions, facts and marts, from what is stored now."""
    run_incremental_loads(
        Warehouse(spark, arguments.warehouse),
        [_LOADS[name] for name in arguments.tables],
    )


def _restate(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Rebuild the settlement months that no longer match the detail layer."""
    restate_settlement(Warehouse(spark, arguments.warehouse))


def _stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a stream job over the files that arrive in an inbox."""
    job = _STREAMS[arguments.name](Warehouse(spark, arguments.warehouse))
    if arguments.backfill:
        backfill(
            job,
            Folder(spark, arguments.backfill),
            arguments.inbox,
            arguments.files_per_batch,
        )
    job.start(
        arguments.inbox, arguments.files_per_batch, arguments.interval
    ).awaitTermination()
    _write_or_show(job.result(), arguments.output)


def _show(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Read a stored table, or the rows that were rejected from it."""
    table = _TABLES[arguments.table]
    shown = get_quarantine_table(table) if arguments.rejected else table
    _write_or_show(Warehouse(spark, arguments.warehouse).read(shown), arguments.output)


def _audit(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Sum up the quarantine, and fail if a stored table breaks a constraint."""
    warehouse = Warehouse(spark, arguments.warehouse)
    for table, rule, rows in sorted(count_rejects_by_rule(warehouse).collect()):
        print(f"quarantined from {table}: {rule} ({rows})")
    if broken := sorted(
        audit_constraints(warehouse).filter("violations > 0").collect()
    ):
        raise SystemExit(
            "\n".join(
                f"{table} breaks {rule} ({count})" for table, rule, count in broken
            )
        )


def _rewrite(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Write a table anew into one folder of large files, after which its older folders are no longer read."""
    warehouse = Warehouse(spark, arguments.warehouse)
    table = _TABLES[arguments.table]
    warehouse.publish(table, warehouse.read(table))


def _job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run one report, model or trial load."""
    _write_or_show(
        find_jobs()[arguments.name](spark, arguments.folder), arguments.output
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tiffinhouse", description="A food-delivery warehouse on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit has set one"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    warehouse = argparse.ArgumentParser(add_help=False)
    warehouse.add_argument("warehouse", help="the warehouse's root folder")
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--output",
        help="a new folder for the result as Parquet; else the first rows are shown",
    )
    sources = argparse.ArgumentParser(add_help=False)
    either = sources.add_mutually_exclusive_group(required=True)
    either.add_argument(
        "--exports",
        metavar="FOLDER",
        help="read the sources from exported Parquet tables",
    )
    either.add_argument(
        "--live", metavar="FILE", help="read the sources that this JSON file describes"
    )

    def command(
        action: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__[1:], parents=shared, help=action.__doc__
        )
        added.description = action.__doc__
        added.set_defaults(action=action)
        return added

    init = command(_init, warehouse)
    init.add_argument(
        "--seed",
        metavar="FOLDER",
        help="start from the staging tables in this folder, left in place",
    )

    hourly = command(_hourly, warehouse, sources)
    hourly.add_argument("--run-id", help="repeat the id of a stopped run to resume it")
    hourly.add_argument(
        "--strict",
        action="store_true",
        help="publish no orders, facts or marts with faults",
    )
    gated = [table.full_name for table in GATED_TABLES]
    hourly.add_argument(
        "--set-aside",
        nargs="+",
        default=[],
        choices=gated,
        help="let these quarantine even so",
    )

    stage = command(_stage, warehouse, sources)
    stage.add_argument("systems", nargs="+", choices=SOURCE_LOADS)

    load = command(_load, warehouse)
    load.add_argument(
        "tables",
        nargs="+",
        choices=_LOADS,
        metavar="table",
        help="such as dds.dm_orders",
    )

    stream = command(_stream, warehouse, output)
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument(
        "inbox", help="holds a folder of Parquet files for each input table"
    )
    stream.add_argument(
        "--interval",
        help="keep polling, such as every '1 minute'; else stop when caught up",
    )
    stream.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    stream.add_argument(
        "--backfill", metavar="FOLDER", help="first stream the tables in this folder"
    )

    show = command(_show, warehouse, output)
    show.add_argument(
        "table", choices=_TABLES, metavar="table", help="such as cdm.settlement_report"
    )
    show.add_argument("--rejected", action="store_true")

    rewrite = command(_rewrite, warehouse)
    rewrite.add_argument(
        "table", choices=_TABLES, metavar="table", help="such as dds.dm_orders"
    )

    for action in (_restate, _audit):
        command(action, warehouse)

    jobs = find_jobs()
    job = command(_job, output)
    job.formatter_class = argparse.RawDescriptionHelpFormatter
    job.epilog = "\n".join(
        f"{name}\n    {jobs[name].__doc__.splitlines()[0]}" for name in sorted(jobs)
    )
    job.add_argument("name", choices=jobs, metavar="name", help="one of the jobs below")
    job.add_argument(
        "folder", help="a folder of Parquet tables; reports also take a warehouse"
    )
    return parser


def main(command_line: Sequence[str] | None = None) -> None:
    """Run one command."""
    arguments = _build_parser().parse_args(command_line)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tiffinhouse").setLevel(logging.INFO)
    arguments.action(build_session(arguments.master), arguments)
