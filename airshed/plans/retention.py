"""Archive old loads to keep staging small, since every run without a load id reparses all of it."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from airshed.operators.incremental import prefilter_by_values
from airshed.plans.ledger import OK
from airshed.plans.readings import IS_READING, extract_fields
from airshed.plans.registry import get_loads_with_status, read_loads
from airshed.runtime.scratch import ScratchDir, materialize
from airshed.sources.warehouse import Warehouse
from airshed.tables import CLEAN, RAW, REGISTRY

RAW_ARCHIVE = replace(RAW, name="measurements_raw_archive", serial=False)


def archive_loads(warehouse: Warehouse, cutoff: datetime) -> DataFrame:
    """Move all rows of each fully normalized ``ok`` load older than ``cutoff`` to ``RAW_ARCHIVE``.

    Returns each staged load's ``action``. Loads that are ``recent`` (any row loaded at or after the
    cutoff), ``not_ok`` or ``pending`` are retained; the rest are ``archived``. Rows are archived
    idempotently before they are deleted, so a rerun completes an interrupted move.
    """
    actions = _plan_retention_actions(warehouse, cutoff)
    loads_to_archive = actions.filter("action = 'archived'").select("load_id")
    partitions = warehouse.locate(
        RAW, lambda df: df.join(loads_to_archive, "load_id", "left_semi")
    )
    rows = warehouse.read(RAW, partitions).join(
        loads_to_archive, "load_id", "left_semi"
    )
    rows = rows.join(warehouse.read(RAW_ARCHIVE, partitions), "raw_id", "left_anti")
    rebalanced = rows.withColumn("day", expr(RAW.partitioning.grain)).hint(
        "rebalance", "day"
    )
    warehouse.append(RAW_ARCHIVE, rebalanced)
    warehouse.delete(RAW, loads_to_archive, partitions)
    return actions


def _plan_retention_actions(warehouse: Warehouse, cutoff: datetime) -> DataFrame:
    published = get_loads_with_status(warehouse.read(REGISTRY), OK).withColumn(
        "ok", lit(True)
    )
    is_recent = (F.max("loaded_at") >= cutoff).alias("recent")
    with ScratchDir(warehouse.spark) as scratch:
        staged = warehouse.read(RAW).groupBy("load_id").agg(is_recent)
        loads = scratch.keep(staged.join(published, "load_id", "left"))
        candidate_rows = read_loads(
            warehouse, RAW, loads.filter("ok AND NOT recent").select("load_id")
        )
        readings = extract_fields(candidate_rows).filter(f"{IS_READING} OR too_complex")
        keys, metrics = scratch.measure(
            readings.select("load_id", "dedup_key"), size="count(*)"
        )
        existing = prefilter_by_values(
            warehouse.read(CLEAN), keys.select("dedup_key"), metrics["size"]
        )
        missing_keys = keys.join(existing, "dedup_key", "left_anti")
        pending = missing_keys.selectExpr("load_id", "true AS pending").distinct()
        action_expr = """CASE
            WHEN recent THEN 'recent'
            WHEN ok IS NULL THEN 'not_ok'
            WHEN pending THEN 'pending'
            ELSE 'archived'
        END AS action"""
        return materialize(
            loads.join(pending, "load_id", "left").selectExpr("load_id", action_expr)
        )
