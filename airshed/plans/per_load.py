"""Process each load as its own run, so an invalid load does not fail the others.

The result is equivalent to calling ``run_etl`` on each load sequentially, but all loads are
processed in one batch: loads are validated independently, and each reading is attributed to the
earliest valid load that contains it. The number of Spark jobs does not grow with the load count.
"""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from airshed.functions.identifiers import derived_uuid
from airshed.operators.incremental import with_surrogate_keys
from airshed.operators.joins import with_hash_join_hint, can_broadcast
from airshed.plans.ledger import (
    DONE,
    FAILED,
    LOAD_STAR,
    NORMALIZE,
    OK,
    WHOLE_RUN,
    logged_errors,
)
from airshed.plans.normalize import (
    FIRST_VALIDATION_ERROR,
    append_new_readings,
    parse_batch,
)
from airshed.plans.registry import read_loads
from airshed.plans.star import get_inserted_facts, load_clean_rows
from airshed.runtime.scratch import ScratchDir
from airshed.runtime.session import run_concurrently
from airshed.sources.warehouse import Warehouse
from airshed.tables import CLEAN, ERROR_LOG, RAW, RUN_EVENTS, Table


def run_each_load(
    warehouse: Warehouse, pipeline_name: str, queue: DataFrame | None = None
) -> DataFrame:
    """Run the ETL for each staged load, regardless of registry status, and return a report.

    By default, all loads are processed in arrival order. Pass a ``queue`` to select specific loads:
    each row needs a ``load_id`` and a unique, sortable ``turn`` that sets the processing order. The
    report has each load's run ``status``, ``rows_in``, ``clean_added`` and ``facts_added``.
    """
    spark = warehouse.spark
    timestamps = [_now_literal()]
    with logged_errors(warehouse, WHOLE_RUN), warehouse.scratch() as scratch:
        selected_loads = (
            None if queue is None else with_hash_join_hint(queue, queue.count())
        )
        raw = read_loads(warehouse, RAW, selected_loads)
        if queue is not None:
            # Rebalance because loads staged together share a few files, limiting parse parallelism.
            raw = raw.hint("rebalance", "load_id")
        batch = parse_batch(warehouse, raw, scratch)
        runs, metrics = scratch.measure(
            _plan_runs(batch.rows, queue).withColumn("name", lit(pipeline_name)),
            size="count(*)",
        )
        _append_log_entries(
            warehouse, RUN_EVENTS, runs, [{"kind": "'start'", "pipeline_name": "name"}]
        )

        valid_loads = with_hash_join_hint(
            runs.filter("fault IS NULL").select("load_id", "turn"), metrics["size"]
        )
        readings = batch.sound.join(valid_loads, "load_id")
        normalize_result = append_new_readings(
            warehouse, batch, readings, order=("turn", "raw_id")
        )
        timestamps.append(_now_literal())
        clean = read_loads(warehouse, CLEAN, selected_loads).join(
            valid_loads, "load_id"
        )
        if not can_broadcast(metrics["size"]):
            # Materialize the join so each pass below does not reshuffle the clean rows for ``turn``.
            clean = scratch.keep(clean)
        star_result = load_clean_rows(warehouse, clean, turn=["turn"])
        timestamps.append(_now_literal())

        run_summary = _build_run_report(
            runs,
            clean,
            normalize_result.keys_after,
            get_inserted_facts(warehouse, star_result),
        )
        report = ScratchDir(spark).keep(run_summary)
        run_concurrently(
            spark,
            lambda: _log_errors(warehouse, report),
            lambda: _finish_runs(warehouse, report, timestamps),
        )
    return report.select("load_id", "status", "rows_in", "clean_added", "facts_added")


def _plan_runs(parsed: DataFrame, queue: DataFrame | None) -> DataFrame:
    """Return each load's ``turn``, ``run_id``, ``rows_in`` and first error (``fault``), if any."""
    loads = parsed.groupBy("load_id").agg(
        expr("count(*) AS rows_in"), expr("min(raw_id) AS turn")
    )
    if queue is not None:
        loads = queue.join(loads.drop("turn"), "load_id", "left")
    invalid_rows = parsed.filter("faults IS NOT NULL")
    first_errors = invalid_rows.groupBy("load_id").agg(
        expr(f"{FIRST_VALIDATION_ERROR} AS fault")
    )
    run_id = derived_uuid(f"'{uuid.uuid4()}'", "load_id")
    return loads.join(first_errors, "load_id", "left").selectExpr(
        "*", f"{run_id} AS run_id"
    )


def _build_run_report(
    runs: DataFrame, clean: DataFrame, previous_max_id: int, facts: DataFrame
) -> DataFrame:
    clean_added = clean.groupBy("load_id").agg(
        expr("count(*) AS clean_rows"),
        expr(f"count_if(clean_id > {previous_max_id}) AS clean_added"),
    )
    facts_added = facts.groupBy("load_id").agg(expr("count(*) AS facts_added"))
    return (
        runs.join(clean_added, "load_id", "left")
        .join(facts_added, "load_id", "left")
        .fillna(0, ["rows_in", "clean_rows", "clean_added", "facts_added"])
        .selectExpr("*", f"if(fault IS NULL, '{OK}', '{FAILED}') AS status")
    )


def _log_errors(warehouse: Warehouse, report: DataFrame) -> None:
    errors = [
        {
            "task_name": f"'{task.name}'",
            "phase": f"'{task.phase}'",
            "context": "to_json(struct(load_id))",
            "message": "fault.message",
            "detail": "fault.sql_state",
        }
        for task in (NORMALIZE, WHOLE_RUN)
    ]
    _append_log_entries(
        warehouse, ERROR_LOG, report.filter("fault IS NOT NULL"), errors
    )


def _now_literal() -> str:
    return f"timestamp'{datetime.now(UTC).isoformat()}'"


def _finish_runs(
    warehouse: Warehouse, report: DataFrame, timestamps: list[str]
) -> None:
    """Log each run's step and finish events, using ``timestamps`` as the step boundaries."""
    outcome = {"status": "status", "msg": f"coalesce(fault.message, '{DONE}')"}
    counts = {
        NORMALIZE: {
            "rows_in": "if(fault IS NULL, rows_in, 0)",
            "rows_out": "clean_added",
        },
        LOAD_STAR: {"rows_in": "clean_rows", "rows_out": "facts_added"},
    }
    steps = [
        {
            "kind": "'step'",
            "task_name": f"'{task.name}'",
            "started_at": start,
            "occurred_at": end,
        }
        | counts[task]
        | outcome
        for task, start, end in zip(counts, timestamps, timestamps[1:])
    ]
    event_filter = (
        f"fault IS NULL OR entry.task_name IS DISTINCT FROM '{LOAD_STAR.name}'"
    )
    _append_log_entries(
        warehouse,
        RUN_EVENTS,
        report,
        [*steps, {"kind": "'finish'", **outcome}],
        event_filter,
    )


def _append_log_entries(
    warehouse: Warehouse,
    log_table: Table,
    runs: DataFrame,
    entries: list[dict[str, str]],
    condition: str = "true",
) -> None:
    """Append ``entries`` to a log table for each run. Entries map columns to SQL expressions."""
    (key,) = log_table.key

    def to_struct_expr(entry: dict[str, str]) -> str:
        column_exprs = {
            "run_id": "run_id",
            "occurred_at": "current_timestamp()",
            **entry,
        }
        fields = (
            f"{column_exprs.get(name, 'NULL')} AS {name}"
            for name in log_table.columns
            if name != key
        )
        return f"struct({', '.join(fields)})"

    explode_expr = f"posexplode(array({', '.join(map(to_struct_expr, entries))})) AS (position, entry)"
    rows = (
        runs.selectExpr("*", explode_expr)
        .filter(condition)
        .select("turn", "position", "entry.*")
    )
    warehouse.append(
        log_table,
        with_surrogate_keys(
            rows, key, warehouse.highest_key(log_table), ["turn", "position"]
        ),
    )
