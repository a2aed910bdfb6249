"""Command-line interface for scheduled jobs: ``python -m airshed WAREHOUSE COMMAND ...``.

Commands exit with code 1 on data errors, and with a traceback on any other failure.
"""

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame

from airshed import queries
from airshed.plans import compaction, maintenance, serving
from airshed.plans.cycle import run_cycle
from airshed.plans.dimensions import load_date_range
from airshed.plans.etl import run_etl
from airshed.plans.ingest import ingest
from airshed.plans.ledger import FAILED, DataError, Run, apply_events
from airshed.plans.normalize import normalize, normalize_pending
from airshed.plans.pages import ingest_api_responses, ingest_pages
from airshed.plans.per_load import run_each_load
from airshed.plans.quarantine import normalize_or_quarantine, release
from airshed.plans.registry import set_status
from airshed.plans.retention import archive_loads
from airshed.plans.star import load_star
from airshed.quality import checks
from airshed.runtime.scratch import ScratchDir
from airshed.runtime.session import build_session
from airshed.sources.export import import_export
from airshed.sources.landing import from_folder
from airshed.sources.warehouse import Warehouse
from airshed.streaming.batches import run_available_now
from airshed.streaming.loading import stage_folder
from airshed.tables import API_ANSWERS, CORE_TABLES, PAYLOAD_CORRECTIONS, RAW

_TABLES = {table.name: table for table in CORE_TABLES}


def _import(warehouse: Warehouse, args: Namespace) -> None:
    """Import the exported tables that are missing from the warehouse."""
    print(import_export(warehouse, args.export))


def _stage(warehouse: Warehouse, args: Namespace) -> bool:
    """Stage and register new files from a landing folder."""
    job = ingest_pages if args.pages else ingest
    staged = job(warehouse, from_folder(warehouse.spark, args.folder, args.src))
    print(staged)
    return staged.refused > 0


def _stage_responses(warehouse: Warehouse, args: Namespace) -> None:
    """Stage the first valid page of each load from a Parquet table of saved API responses."""
    responses = warehouse.spark.read.schema(API_ANSWERS.schema).parquet(args.answers)
    print(ingest_api_responses(warehouse, responses))


def _run(warehouse: Warehouse, args: Namespace) -> None:
    """Run the ETL for one load or all loads with status ok, as an all-or-nothing batch."""
    print(run_etl(warehouse, args.name, args.load_id).affected)


def _normalize(warehouse: Warehouse, args: Namespace) -> None:
    """Normalize staged rows into the clean layer without loading the star schema."""
    if args.pending:
        normalize_pending(warehouse, args.run_id).groupBy().sum().show()
    elif args.quarantine:
        print(
            "added",
            normalize_or_quarantine(
                warehouse, warehouse.read(RAW), args.run_id
            ).rows_out,
        )
    else:
        print("added", normalize(warehouse, args.load_id, args.run_id).rows_out)


def _release_quarantined(warehouse: Warehouse, args: Namespace) -> None:
    """Apply a Parquet table of corrected payloads to the quarantined rows."""
    corrections = warehouse.spark.read.schema(PAYLOAD_CORRECTIONS.schema).parquet(
        args.corrections
    )
    release(warehouse, corrections).groupBy("outcome").count().show()


def _load_star(warehouse: Warehouse, args: Namespace) -> None:
    """Load clean rows into the star schema."""
    print("added", load_star(warehouse, args.load_id, args.run_id).rows_out)


def _start_run(warehouse: Warehouse, args: Namespace) -> None:
    """Start a run for individually invoked steps and print its ID."""
    print(Run.start(warehouse, args.name).id)


def _finish_run(warehouse: Warehouse, args: Namespace) -> None:
    """Finish an open run with the given status."""
    Run(warehouse, args.run_id).finish(args.status, args.message)


def _run_each(warehouse: Warehouse, args: Namespace) -> bool:
    """Process each staged load in a separate run."""
    return _show_failures(run_each_load(warehouse, args.name))


def _cycle(warehouse: Warehouse, args: Namespace) -> bool:
    """Stage new files from a landing folder and process each in a separate run."""
    batch = from_folder(warehouse.spark, args.folder, args.src)
    staged, runs = run_cycle(warehouse, args.name, batch)
    print(staged)
    return _show_failures(runs) or staged.refused > 0


def _refresh_rollup(warehouse: Warehouse, args: Namespace) -> None:
    """Refresh the daily rollup."""
    if args.full:
        print("refreshed", sorted(serving.refresh_daily_rollup(warehouse).partitions))
    else:
        print("refreshed", sorted(serving.refresh_stale_months(warehouse)))


def _extend_calendar(warehouse: Warehouse, args: Namespace) -> None:
    """Add a date range to the date dimension."""
    print("added", load_date_range(warehouse, args.first_day, args.last_day))


def _check(warehouse: Warehouse, _: Namespace) -> bool:
    """Report nulls in required columns, duplicate keys and foreign key violations."""
    has_nulls = _show_findings(
        checks.count_required_column_nulls(warehouse).filter("nulls > 0")
    )
    has_duplicates = _show_findings(checks.find_uniqueness_violations(warehouse))
    has_orphans = _show_findings(checks.find_foreign_key_violations(warehouse))
    return has_nulls or has_duplicates or has_orphans


def _set_status(warehouse: Warehouse, args: Namespace) -> None:
    """Set the status of a registered load to publish or withdraw it."""
    set_status(warehouse, args.load_id, args.status)


def _retract(warehouse: Warehouse, _: Namespace) -> None:
    """Delete the clean rows and facts of failed loads."""
    maintenance.retract_failed_loads(warehouse).filter("removed > 0").show()


def _repair(warehouse: Warehouse, _: Namespace) -> None:
    """Merge duplicate rows in the location dimension."""
    maintenance.merge_duplicate_locations(warehouse).show()


def _compact(warehouse: Warehouse, args: Namespace) -> None:
    """Compact small files in a table or in selected partitions."""
    table = _TABLES[args.table]
    target_bytes = args.megabytes * 1024 * 1024
    compacted = compaction.compact(
        warehouse, table, args.partitions or None, target_bytes
    )
    print("compacted", sorted(compacted))


def _archive(warehouse: Warehouse, args: Namespace) -> None:
    """Archive fully normalized loads that arrived in staging before a UTC date."""
    cutoff = datetime.combine(args.before, time(), UTC)
    archive_loads(warehouse, cutoff).groupBy("action").count().show()


def _merge_run_events(warehouse: Warehouse, _: Namespace) -> None:
    """Merge the recorded run events into the run table."""
    apply_events(warehouse)


def _sql(warehouse: Warehouse, args: Namespace) -> None:
    """Query the tables and the wide view."""
    serving.publish_views(warehouse)
    warehouse.spark.sql(args.statement).show(args.rows, truncate=False)


def _query(warehouse: Warehouse, args: Namespace) -> None:
    """Run a report or dry-run a job by name, without modifying the warehouse."""
    result = queries.get_queries_by_name()[args.name](warehouse.spark, warehouse.root)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _watch(warehouse: Warehouse, args: Namespace) -> None:
    """Stream new files from a landing folder into staging."""
    writer = stage_folder(warehouse, args.folder, args.src)
    if args.every is None:
        run_available_now(writer)
    else:
        writer.trigger(
            processingTime=f"{args.every} seconds"
        ).start().awaitTermination()


def _show_failures(runs: DataFrame) -> bool:
    runs.groupBy("status").sum().show()
    return _show_findings(runs.filter(f"status = '{FAILED}'"))


def _show_findings(findings: DataFrame) -> bool:
    with ScratchDir(findings.sparkSession) as scratch:
        materialized, metrics = scratch.measure(findings, found="count(*)")
        if metrics["found"]:
            materialized.show(truncate=False)
    return metrics["found"] > 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="airshed", description="An air-quality warehouse on Spark."
    )
    parser.add_argument("warehouse", help="the warehouse's root folder")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable, *positional: str) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__)
        subparser.set_defaults(handler=handler)
        for argument in positional:
            subparser.add_argument(argument)
        return subparser

    add_command("import", _import, "export")
    stage_parser = add_command("stage", _stage, "folder", "src")
    stage_parser.add_argument(
        "--pages", action="store_true", help="the lines are saved API answers"
    )
    add_command("stage-answers", _stage_responses, "answers")
    add_command("run", _run, "name").add_argument("--load-id")
    normalize_parser = add_command("normalize", _normalize)
    load_parser = add_command("load-star", _load_star)
    scope = normalize_parser.add_mutually_exclusive_group()
    scope.add_argument("--load-id")
    scope.add_argument(
        "--pending", action="store_true", help="only ok loads with no clean row"
    )
    scope.add_argument(
        "--quarantine", action="store_true", help="all loads, faulty rows aside"
    )
    load_parser.add_argument("--load-id")
    for step_parser in (normalize_parser, load_parser):
        step_parser.add_argument(
            "--run-id", help="the open run in which to record the step"
        )
    add_command("release", _release_quarantined, "corrections")
    add_command("start-run", _start_run, "name")
    add_command("finish-run", _finish_run, "run_id", "status").add_argument("--message")
    add_command("run-each", _run_each, "name")
    add_command("cycle", _cycle, "name", "folder", "src")
    refresh_parser = add_command("refresh", _refresh_rollup)
    refresh_parser.add_argument(
        "--full", action="store_true", help="unchanged months too"
    )
    calendar_parser = add_command("calendar", _extend_calendar)
    calendar_parser.add_argument("first_day", type=date.fromisoformat)
    calendar_parser.add_argument("last_day", type=date.fromisoformat)
    add_command("check", _check)
    add_command("set-status", _set_status, "load_id", "status")
    add_command("retract", _retract)
    add_command("repair", _repair)
    compact_parser = add_command("compact", _compact)
    compact_parser.add_argument("table", choices=_TABLES)
    compact_parser.add_argument("partitions", nargs="*", type=int)
    compact_parser.add_argument(
        "--megabytes", type=int, default=128, help="the file size to aim for"
    )
    add_command("archive", _archive).add_argument("before", type=date.fromisoformat)
    add_command("ledger", _merge_run_events)
    add_command("sql", _sql, "statement").add_argument("--rows", type=int, default=20)
    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name",
        choices=queries.get_queries_by_name(),
        metavar="name",
        help="%(choices)s",
    )
    query_parser.add_argument(
        "--output", help="a new folder to write the result to, as Parquet"
    )
    watch_parser = add_command("watch", _watch, "folder", "src")
    watch_parser.add_argument(
        "--every", type=int, help="seconds between looks; else look once"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    try:
        has_data_errors = args.handler(Warehouse(build_session(), args.warehouse), args)
    except DataError as error:
        print(f"failed: {error}", file=sys.stderr)
        return 1
    return 1 if has_data_errors else 0
