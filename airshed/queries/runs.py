"""End-to-end ETL runs and their audit logs."""

from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from airshed.plans.cycle import run_cycle
from airshed.plans.etl import run_etl
from airshed.plans.ledger import (
    DONE,
    OK,
    DataError,
    Run,
    apply_events,
    get_current_runs,
    build_task_log,
)
from airshed.plans.normalize import normalize
from airshed.plans.per_load import run_each_load
from airshed.plans.registry import find_largest_load
from airshed.plans.serving import refresh_daily_rollup, build_wide_view
from airshed.plans.star import load_star
from airshed.quality import health
from airshed.quality.checks import faulty_fields
from airshed.runtime.session import run_concurrently
from airshed.sources.export import Sandbox, read_export
from airshed.sources.landing import from_bodies
from airshed.sources.records import create_dataframe
from airshed.sources.warehouse import Warehouse
from airshed.tables import (
    CLEAN,
    DAILY_AGG,
    ERROR_LOG,
    FACT,
    LANDED_FILES,
    LOG_TABLES,
    RAW,
    REGISTRY,
    RUN_EVENTS,
    RUNS,
    STAR_TABLES,
)

RUN_NAME = "dry_run"


def etl_end_to_end(
    spark: SparkSession, data_dir: str, name: str = RUN_NAME
) -> DataFrame:
    """Run the ETL for all ``ok`` loads and return insert counts per step (empty on failure)."""
    return _run_and_count_affected(
        Sandbox(spark, data_dir, [RAW, REGISTRY, CLEAN, *STAR_TABLES]),
        name,
        load_id=None,
    )


def etl_one_load(
    spark: SparkSession, data_dir: str, name: str = RUN_NAME, load_id: str | None = None
) -> DataFrame:
    """Run the ETL for one load (the largest by default), regardless of its registry status."""
    warehouse = Sandbox(spark, data_dir, [RAW, CLEAN, *STAR_TABLES])
    return _run_and_count_affected(
        warehouse, name, load_id or find_largest_load(warehouse.read(RAW))
    )


def _run_and_count_affected(
    warehouse: Warehouse, name: str, load_id: str | None
) -> DataFrame:
    step_counts = []
    with suppress(DataError):
        affected = run_etl(warehouse, name, load_id).affected
        step_counts = [
            {"step": step, "affected": row_count}
            for step, row_count in affected.items()
        ]
    return create_dataframe(
        warehouse.spark, {"step": "string", "affected": "bigint"}, step_counts
    )


def etl_per_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process each staged load in a separate run, in arrival order, and return per-load results."""
    return run_each_load(Sandbox(spark, data_dir, [RAW, CLEAN, *STAR_TABLES]), RUN_NAME)


def etl_separate_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoke individual steps within one run, as a scheduler would, and return their task log.

    Normalizes and loads the largest load, attempts to normalize the first invalid load, then loads
    all clean rows. ``run_rows_out`` is the run's cumulative output row count after each call.
    """
    warehouse = Sandbox(spark, data_dir, [RAW, CLEAN, *STAR_TABLES])
    raw_df = warehouse.read(RAW)
    largest_load_id, first_invalid = run_concurrently(
        spark,
        lambda: find_largest_load(raw_df),
        faulty_fields(raw_df).orderBy("raw_id").first,
    )
    calls = {4: (load_star, None)}
    if largest_load_id is not None:
        calls |= {
            1: (normalize, largest_load_id.upper()),
            2: (load_star, largest_load_id.upper()),
        }
    if first_invalid:
        calls[3] = (normalize, first_invalid.load_id.upper())

    run, progress = Run.start(warehouse, RUN_NAME), []
    for call_no, (step, load_id) in sorted(calls.items()):
        with suppress(DataError):
            step(warehouse, load_id, run.id)
        (run_state,) = get_current_runs(warehouse).collect()
        task_id = warehouse.highest_key(RUN_EVENTS)
        progress.append(
            {"call_no": call_no, "task_id": task_id, "run_rows_out": run_state.rows_out}
        )
    run.finish("partial" if first_invalid else OK, DONE)
    progress_df = create_dataframe(
        spark, dict.fromkeys(progress[0], "bigint"), progress
    )
    return progress_df.join(
        build_task_log(warehouse.read(RUN_EVENTS)), "task_id"
    ).selectExpr(
        "int(call_no)",
        "task_name",
        "status",
        "rows_out",
        "run_rows_out",
        "started_at",
        "finished_at",
        "msg",
    )


def etl_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery: interrupt the ETL twice between writes, let it complete, then rerun it.

    Returns each data table's row count at the start, after recovery and after the rerun.
    """
    warehouse = Sandbox(spark, data_dir, [RAW, REGISTRY, CLEAN, *STAR_TABLES])
    counts = {"rows_before": _count_table_rows(warehouse)}
    for stop_after in ("clean", "dimensions", None):
        with suppress(DataError):
            run_etl(warehouse, RUN_NAME, stop_after=stop_after)
    counts["rows_after"] = _count_table_rows(warehouse)
    with suppress(DataError):
        run_etl(warehouse, RUN_NAME)
    counts["rows_after_rerun"] = _count_table_rows(warehouse)
    rows = [
        {
            "table_name": table,
            **{stage: table_counts[table] for stage, table_counts in counts.items()},
        }
        for table in counts["rows_before"]
    ]
    return create_dataframe(
        spark, {"table_name": "string", **dict.fromkeys(counts, "bigint")}, rows
    )


def _count_table_rows(warehouse: Warehouse) -> dict[str, int]:
    count_dfs = (
        warehouse.read(table).selectExpr(f"'{table.name}'", "count(*)")
        for table in (CLEAN, *STAR_TABLES)
    )
    return dict(reduce(DataFrame.union, count_dfs).collect())


def etl_failure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ETL for the load with the first invalid reading and return the errors it logs.

    Each error includes its run's status and the clean table's row count, which is unchanged.
    """
    warehouse = Sandbox(spark, data_dir, [RAW, CLEAN, RUNS, ERROR_LOG])
    first_invalid, previous_max_error_id = run_concurrently(
        spark,
        faulty_fields(warehouse.read(RAW)).orderBy("raw_id").first,
        lambda: warehouse.highest_key(ERROR_LOG),
    )
    if first_invalid:
        with suppress(DataError):
            run_etl(warehouse, RUN_NAME, first_invalid.load_id)
    errors_df = warehouse.read(ERROR_LOG).filter(f"error_id > {previous_max_error_id}")
    return (
        health.with_context_load_id(errors_df)
        .join(get_current_runs(warehouse), "run_id")
        .selectExpr(
            "task_name",
            "phase",
            "load_id",
            "status AS run_status",
            "rows_out",
            f"{warehouse.read(CLEAN).count()}L AS clean_rows",
            "message",
        )
    )


def raw_to_daily_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean layer, star schema and daily rollup from staged JSON; return the rollup.

    None of these tables exists initially. Each is created with its declared schema.
    """
    warehouse = Sandbox(spark, data_dir, [RAW, REGISTRY])
    with suppress(DataError):
        run_etl(warehouse, RUN_NAME)
        refresh_daily_rollup(warehouse)
    return warehouse.read(DAILY_AGG)


def landing_to_wide_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and load the landed files in one scheduled cycle; return the new facts' wide view."""
    warehouse = Sandbox(
        spark, data_dir, [LANDED_FILES, REGISTRY, RAW, CLEAN, *STAR_TABLES]
    )
    previous_max_fact_id = warehouse.highest_key(FACT)
    run_cycle(warehouse, RUN_NAME, from_bodies(warehouse.read(LANDED_FILES)))
    return build_wide_view(
        warehouse, warehouse.read(FACT).filter(f"fact_id > {previous_max_fact_id}")
    )


def run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the recorded start, step and finish events into the run table and return it."""
    warehouse = Sandbox(spark, data_dir, [RUNS, RUN_EVENTS])
    apply_events(warehouse)
    return warehouse.read(RUNS).drop("applied_event_id")


def etl_task_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every recorded run step with its start and end times, status, row counts and message."""
    return build_task_log(*read_export(spark, data_dir, RUN_EVENTS))


def error_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every logged error with the load ID from its context and the status of its run."""
    warehouse = Sandbox(spark, data_dir, LOG_TABLES)
    runs_df = get_current_runs(warehouse).selectExpr(
        "run_id", "pipeline_name", "status AS run_status"
    )
    errors_df = health.with_context_load_id(warehouse.read(ERROR_LOG)).drop("context")
    return errors_df.join(runs_df, "run_id", "left").select(
        *errors_df.columns, *runs_df.columns[1:]
    )


def etl_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failures, unfinished runs, output, duration and overlaps per pipeline and week."""
    return health.compute_weekly_run_health(*read_export(spark, data_dir, RUNS))


def error_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize logged errors by source, phase and error code."""
    return health.summarize_errors(*read_export(spark, data_dir, ERROR_LOG, REGISTRY))
