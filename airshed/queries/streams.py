"""Backfill the streaming jobs from an export in batches, restarting after each batch."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from airshed.plans.star import with_natural_keys
from airshed.sources.export import Sandbox, read_export
from airshed.streaming import alerts, gate, live, loading
from airshed.streaming.replay import Backlog, replay
from airshed.tables import (
    CLEAN,
    DAILY_AGG,
    DIM_LOCATION,
    DIM_PARAMETER,
    FACT,
    LANDED_FILES,
    RAW,
    REGISTRY,
    Table,
)


def _read_backlog(
    spark: SparkSession, data_dir: str, table: Table, arrival_order: str
) -> Backlog:
    return Backlog(table, *read_export(spark, data_dir, table), arrival_order)


def stream_raw_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage landed files as they arrive and return their registry entries."""
    warehouse = Sandbox(spark, data_dir)
    file_backlog = _read_backlog(
        spark, data_dir, LANDED_FILES, "unix_micros(landed_at)"
    )
    replay(partial(loading.stage_files, warehouse), file_backlog)
    return warehouse.read(REGISTRY).selectExpr(
        "load_id", "src", "status", "rows_ingested AS rows_staged", "bad_lines"
    )


def stream_load_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffer streamed raw rows until their load is published and return the released rows."""
    warehouse = Sandbox(spark, data_dir)
    raw_backlog = _read_backlog(spark, data_dir, RAW, "raw_id")
    registry_backlog = _read_backlog(
        spark, data_dir, REGISTRY, "unix_micros(started_at)"
    )
    replay(partial(gate.gate_loads, warehouse), raw_backlog, registry_backlog)
    return warehouse.read(gate.RELEASED).drop("payload", "loaded_at", "batch_id")


def stream_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize streamed raw rows, deduplicate against all history and return new clean rows."""
    warehouse = Sandbox(spark, data_dir, [CLEAN])
    previous_max_id = warehouse.highest_key(CLEAN)
    replay(
        partial(loading.normalize_rows, warehouse),
        _read_backlog(spark, data_dir, RAW, "raw_id"),
    )
    return (
        warehouse.read(CLEAN)
        .filter(f"clean_id > {previous_max_id}")
        .drop("inserted_at")
    )


def stream_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema from streamed raw rows, one run per batch, and return its facts."""
    warehouse = Sandbox(spark, data_dir, [REGISTRY])
    raw_backlog = _read_backlog(spark, data_dir, RAW, "raw_id")
    replay(partial(loading.load_continuously, warehouse, "backfill"), raw_backlog)
    return with_natural_keys(warehouse, warehouse.read(FACT))


def stream_daily_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update and return the daily rollup from streamed facts, including late-arriving ones."""
    warehouse = Sandbox(spark, data_dir, [DIM_LOCATION, DIM_PARAMETER])
    fact_backlog = _read_backlog(spark, data_dir, FACT, "fact_id")
    replay(partial(live.maintain_daily_rollup, warehouse), fact_backlog)
    return warehouse.read(live.LIVE_DAILY_AGG).select(*DAILY_AGG.columns)


def stream_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain and return the latest reading for each location and parameter."""
    warehouse = Sandbox(spark, data_dir, [DIM_LOCATION, DIM_PARAMETER])
    fact_backlog = _read_backlog(spark, data_dir, FACT, "fact_id")
    replay(partial(live.maintain_latest_readings, warehouse), fact_backlog)
    return warehouse.read(live.LATEST_READINGS)


def stream_pm25_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open an alert when PM2.5 exceeds 35, close it below 25, and return open and closed alerts."""
    warehouse = Sandbox(spark, data_dir, [DIM_PARAMETER])
    fact_backlog = _read_backlog(spark, data_dir, FACT, "unix_micros(measured_at_utc)")
    replay(partial(alerts.raise_alerts, warehouse), fact_backlog)
    return warehouse.read(alerts.ALERTS)
