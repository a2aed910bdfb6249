"""Staging queries that ingest landed files into the raw table and the load registry."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from airshed.plans.ingest import ingest
from airshed.plans.ledger import OK
from airshed.plans.registry import EMPTY_CHECKSUM, compute_staged_totals
from airshed.plans.retention import RAW_ARCHIVE, archive_loads
from airshed.sources.export import Sandbox, read_export
from airshed.sources.landing import from_bodies
from airshed.sources.warehouse import Warehouse
from airshed.tables import CLEAN, LANDED_FILES, RAW, REGISTRY


def raw_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the landed files that are not yet ``ok`` and return the inserted raw rows.

    Each body is read as a text file. The whole file is rejected if any line is not strict JSON.
    """
    warehouse = Sandbox(spark, data_dir, [LANDED_FILES, REGISTRY, RAW])
    result = ingest(warehouse, from_bodies(warehouse.read(LANDED_FILES)))
    return warehouse.read(RAW).filter(f"raw_id > {result.keys_after}").drop("loaded_at")


def load_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the landed files and return the registry, with each new load ``ok`` or ``failed``."""
    warehouse = Sandbox(spark, data_dir, [LANDED_FILES, REGISTRY])
    ingest(warehouse, from_bodies(warehouse.read(LANDED_FILES)))
    return warehouse.read(REGISTRY).drop("started_at", "finished_at", "bad_lines")


def raw_ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume an interrupted ingest and return each file's action and before/after row counts."""
    warehouse = Sandbox(spark, data_dir, [LANDED_FILES, REGISTRY, RAW])
    # Exported files are immutable, so this lazy DataFrame still reflects the pre-ingest state.
    before = _summarize_landed_loads(warehouse).toDF(
        "load_id", "status_before", "rows_before"
    )
    ingest(warehouse, from_bodies(warehouse.read(LANDED_FILES)))
    after = _summarize_landed_loads(warehouse).toDF(
        "load_id", "status_after", "rows_after"
    )
    action = f"""CASE
        WHEN status_before = '{OK}' THEN 'skipped'
        WHEN status_after = '{OK}' THEN 'staged'
        ELSE 'refused'
    END"""
    return before.join(after, "load_id").selectExpr(
        "load_id", f"{action} AS action", "rows_before", "rows_after"
    )


def _summarize_landed_loads(warehouse: Warehouse) -> DataFrame:
    staged_counts = (
        warehouse.read(RAW).groupBy("load_id").agg(expr("count(*) AS staged"))
    )
    return (
        warehouse.read(LANDED_FILES)
        .join(warehouse.read(REGISTRY), "load_id", "left")
        .join(staged_counts, "load_id", "left")
        .selectExpr("load_id", "status", "coalesce(staged, 0)")
    )


def load_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered load with the actual count and checksum of its staged rows."""
    registry, raw = read_export(spark, data_dir, REGISTRY, RAW)
    return registry.join(compute_staged_totals(raw), "load_id", "left").selectExpr(
        "load_id",
        "src",
        "src_ref",
        "status",
        "coalesce(staged, 0) AS staged",
        f"coalesce(staged_checksum, {EMPTY_CHECKSUM}) AS staged_checksum",
    )


def staging_retention(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2025, 2, 15, tzinfo=UTC),
) -> DataFrame:
    """Archive old, fully normalized loads and return each load's action and row counts."""
    warehouse = Sandbox(spark, data_dir, [RAW, REGISTRY, CLEAN])
    report = archive_loads(warehouse, cutoff)
    for table, count_column in ((RAW_ARCHIVE, "rows_archived"), (RAW, "rows_left")):
        counts = (
            warehouse.read(table)
            .groupBy("load_id")
            .agg(expr(f"count(*) AS {count_column}"))
        )
        report = report.join(counts, "load_id", "left")
    return report.fillna(0)
