"""Lenient normalization: quarantine invalid readings and load the valid ones."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from airshed.functions.calendar import utc_day
from airshed.operators.joins import join_group_summary
from airshed.plans.ledger import NORMALIZE, StepResult, logged_errors, run_task
from airshed.plans.normalize import ParsedBatch, append_new_readings, parse_batch
from airshed.runtime.scratch import ScratchDir, materialize
from airshed.runtime.session import run_concurrently
from airshed.sources.warehouse import Warehouse
from airshed.tables import Table, by_month

QUARANTINE = Table(
    "proc",
    "measurements_quarantine",
    {
        "raw_id": "bigint",
        "load_id": "string",
        "src": "string",
        "payload": "string",
        "faults": "array<struct<field: string, reason: string, found: string>>",
        "quarantined_at": "timestamp",
    },
    key=("raw_id",),
    partitioning=by_month(utc_day("quarantined_at")),
    sort=("raw_id",),
)


def normalize_or_quarantine(
    warehouse: Warehouse, raw: DataFrame, run_id: str | None = None
) -> StepResult:
    """Parse the given raw rows and pass them to ``append_or_quarantine``."""

    def run_step() -> StepResult:
        with warehouse.scratch() as scratch:
            return append_or_quarantine(warehouse, parse_batch(warehouse, raw, scratch))

    return run_task(warehouse, NORMALIZE, run_step, run_id)


def append_or_quarantine(warehouse: Warehouse, batch: ParsedBatch) -> StepResult:
    """Idempotently append the batch's new valid readings and quarantine its invalid ones."""
    result, _ = run_concurrently(
        warehouse.spark,
        lambda: append_new_readings(warehouse, batch, batch.sound),
        lambda: _quarantine_invalid_rows(warehouse, batch),
    )
    return result


def _quarantine_invalid_rows(warehouse: Warehouse, batch: ParsedBatch) -> None:
    if batch.first_fault is None:
        return
    invalid_rows = (
        batch.rows.filter("faults IS NOT NULL")
        .join(warehouse.read(QUARANTINE), "raw_id", "left_anti")
        .selectExpr("*", "current_timestamp() AS quarantined_at")
    )
    warehouse.append(QUARANTINE, invalid_rows.hint("rebalance"))


def get_row_outcomes(batch: ParsedBatch) -> DataFrame:
    """Classify each raw row by how ``append_or_quarantine`` handles it.

    The outcome is ``dropped`` (not a reading), ``quarantined`` (invalid), ``stored`` (already in
    the clean layer), ``added`` (first valid occurrence) or ``repeat`` (duplicate within the batch).
    """
    existing_keys = batch.history.selectExpr("dedup_key", "bigint(NULL) AS raw_id")
    key_summary = (
        batch.sound.select("dedup_key", "raw_id")
        .unionByName(existing_keys)
        .groupBy("dedup_key")
        .agg(
            expr("min(raw_id) AS first_raw_id"),
            expr("bool_or(raw_id IS NULL) AS stored"),
        )
    )
    valid = join_group_summary(batch.sound, key_summary, ["dedup_key"]).selectExpr(
        "raw_id",
        "load_id",
        """CASE
            WHEN stored THEN 'stored' WHEN raw_id = first_raw_id THEN 'added' ELSE 'repeat'
        END AS outcome""",
        "dedup_key",
    )
    rejected = batch.rows.filter("NOT is_reading OR faults IS NOT NULL").selectExpr(
        "raw_id",
        "load_id",
        "if(is_reading, 'quarantined', 'dropped') AS outcome",
        "array_join(faults.field, ',') AS faulty_fields",
    )
    return valid.unionByName(rejected, allowMissingColumns=True)


def release(warehouse: Warehouse, corrections: DataFrame) -> DataFrame:
    """Reprocess quarantined rows using the latest corrected payload for each.

    Returns the outcome of every quarantined row. ``uncorrected`` and ``still_faulty`` rows remain
    with their current validation errors. ``released`` rows are written to the clean layer before
    removal from quarantine, so an interruption loses no data. ``dropped``, ``stored`` and
    ``repeat`` rows (see ``get_row_outcomes``) are removed without being loaded.
    """
    latest_corrections = corrections.groupBy("raw_id").agg(
        expr("max(correction_id) AS correction_id"),
        expr("max_by(payload, correction_id) AS payload"),
    )
    with logged_errors(warehouse, NORMALIZE), ScratchDir(warehouse.spark) as scratch:
        quarantined, metrics = scratch.measure(
            warehouse.read(QUARANTINE)
            .drop("payload")
            .join(latest_corrections, "raw_id", "left"),
            months=f"collect_set(nvl2(correction_id, {QUARANTINE.partitioning.expression}, NULL))",
        )
        corrected = quarantined.filter("correction_id IS NOT NULL").drop("faults")
        batch = parse_batch(warehouse, corrected, scratch)
        report = materialize(_build_release_report(quarantined, batch))
        append_new_readings(warehouse, batch, batch.sound)

        quarantine_times = corrected.select("raw_id", "quarantined_at")
        invalid_rows = batch.rows.filter("faults IS NOT NULL").join(
            quarantine_times, "raw_id"
        )
        uncorrected = warehouse.read(QUARANTINE, metrics["months"]).join(
            quarantine_times, "raw_id", "left_anti"
        )
        remaining = uncorrected.unionByName(invalid_rows.select(*QUARANTINE.columns))
        warehouse.replace(QUARANTINE, remaining, metrics["months"])
    return report


def _build_release_report(quarantined: DataFrame, batch: ParsedBatch) -> DataFrame:
    parsed_values = batch.sound.select("raw_id", "measured_at_utc", "value_num")
    return (
        quarantined.join(get_row_outcomes(batch).drop("load_id"), "raw_id", "left")
        .join(parsed_values, "raw_id", "left")
        .selectExpr(
            "raw_id",
            "load_id",
            "correction_id",
            """CASE outcome
                WHEN 'added' THEN 'released'
                WHEN 'quarantined' THEN 'still_faulty'
                ELSE coalesce(outcome, 'uncorrected')
            END AS outcome""",
            "dedup_key",
            "measured_at_utc",
            "value_num",
            "nvl2(correction_id, faulty_fields, array_join(faults.field, ',')) AS faulty_fields",
        )
    )
