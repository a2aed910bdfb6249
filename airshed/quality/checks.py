"""Queries that report violations of constraints that file-based tables cannot enforce."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from airshed import tables
from airshed.operators.incremental import prefilter_by_values
from airshed.plans.readings import parse_readings
from airshed.runtime.scratch import ScratchDir
from airshed.sources.warehouse import Warehouse

# Nullable columns by table; all other columns are required.
OPTIONAL_COLUMNS = {
    tables.LANDED_FILES: ("src_ref",),
    tables.API_ANSWERS: ("http_status", "headers", "body"),
    tables.PAYLOAD_CORRECTIONS: ("note",),
    tables.LOGGER_READINGS: ("value_num",),
    tables.RAW: (),
    tables.REGISTRY: ("src_ref", "finished_at", "checksum", "bad_lines"),
    tables.CLEAN: (
        "external_id",
        "location_name",
        "latitude",
        "longitude",
        "value_num",
    ),
    tables.DIM_DATE: (),
    tables.DIM_LOCATION: ("latitude", "longitude", "src"),
    tables.DIM_PARAMETER: ("unit_default",),
    tables.FACT: ("value_num",),
    tables.RUNS: ("finished_at", "msg", "applied_event_id"),
    tables.RUN_EVENTS: (
        "pipeline_name",
        "task_name",
        "rows_in",
        "rows_out",
        "status",
        "msg",
        "started_at",
    ),
    tables.ERROR_LOG: ("run_id", "task_name", "phase", "context", "detail"),
}

UNIQUE_RULES = {
    "clean_key": (tables.CLEAN, ("dedup_key",)),
    "parameter_key": (tables.DIM_PARAMETER, ("parameter_code",)),
    "location_key": (tables.DIM_LOCATION, tables.LOCATION_NATURAL_KEY),
    "fact_key": (tables.FACT, tables.FACT_NATURAL_KEY),
    "fact_reading": (tables.FACT, ("fact_dedup_key",)),
    "event_key": (tables.RUN_EVENTS, ("event_id",)),
}


def faulty_fields(raw: DataFrame) -> DataFrame:
    """List every missing unit and unparseable timestamp or number that would fail a batch."""
    # Plain ``inline`` would add a filter on ``faults``, which reparses every timestamp and number.
    errors = parse_readings(raw).selectExpr("raw_id", "load_id", "inline_outer(faults)")
    return errors.filter("field IS NOT NULL")


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count ``nulls`` and total rows ``checked`` for each ``column_name`` in a single pass."""
    map_entries = ", ".join(f"'{name}', count_if({name} IS NULL)" for name in columns)
    counts = df.selectExpr(f"map({map_entries}) AS counts", "count(*) AS checked")
    return counts.selectExpr("explode(counts) AS (column_name, nulls)", "checked")


def find_duplicate_keys(
    df: DataFrame, key_columns: Sequence[str], id_column: str
) -> DataFrame:
    """Return each duplicate key, including null keys, with its ``first_id`` and ``copies``."""
    return (
        df.groupBy(*key_columns)
        .agg(expr(f"min({id_column}) AS first_id"), expr("count(*) AS copies"))
        .filter("copies > 1")
    )


def find_orphan_keys(child: DataFrame, **rules: tuple[DataFrame, str]) -> DataFrame:
    """Find non-null foreign keys that are missing from their parent table.

    Each rule is a (parent, key column) pair, and the child is scanned once for all rules. Returns
    the ``rule``, the ``missing_key`` as a string and the number of ``orphans``.
    """
    map_entries = ", ".join(
        f"'{rule}', string({key})" for rule, (_, key) in rules.items()
    )
    parent_keys = {
        rule: parent.selectExpr(f"string({key}) AS missing_key")
        for rule, (parent, key) in rules.items()
    }
    return (
        child.selectExpr(f"explode(map({map_entries})) AS (rule, missing_key)")
        .filter("missing_key IS NOT NULL")
        .groupBy("rule", "missing_key")
        .agg(expr("count(*) AS orphans"))
        .join(_union_violations(parent_keys), ["rule", "missing_key"], "left_anti")
    )


def count_required_column_nulls(warehouse: Warehouse) -> DataFrame:
    """Count nulls in every required column, by ``table_name``. All counts should be 0."""
    counts = {
        table.name: count_nulls(
            warehouse.read(table),
            [name for name in table.columns if name not in optional],
        )
        for table, optional in OPTIONAL_COLUMNS.items()
    }
    return _union_violations(counts).withColumnRenamed("rule", "table_name")


def find_uniqueness_violations(warehouse: Warehouse) -> DataFrame:
    """Return ``first_id`` and ``copies`` for each duplicate key that violates ``UNIQUE_RULES``.

    Facts that share a natural key also share a ``fact_dedup_key``, so only facts with a duplicate
    ``fact_dedup_key`` are grouped by the full natural key.
    """
    duplicates = {
        rule: find_duplicate_keys(warehouse.read(table), key, *table.key)
        for rule, (table, key) in UNIQUE_RULES.items()
    }
    duplicate_readings, metrics = ScratchDir(warehouse.spark).measure(
        duplicates["fact_reading"], size="count(*)"
    )
    facts = warehouse.read(tables.FACT)
    candidates = prefilter_by_values(
        facts, duplicate_readings.select("fact_dedup_key"), metrics["size"]
    )
    duplicates["fact_reading"] = duplicate_readings
    duplicates["fact_key"] = find_duplicate_keys(
        candidates, tables.FACT_NATURAL_KEY, "fact_id"
    )
    return _union_violations(
        {rule: keys.select("first_id", "copies") for rule, keys in duplicates.items()}
    )


def find_foreign_key_violations(warehouse: Warehouse) -> DataFrame:
    """Find facts with no dimension row, rows of unregistered loads, and steps or errors with no run."""
    read = warehouse.read
    facts = read(tables.FACT)
    registry = read(tables.REGISTRY)
    events = read(tables.RUN_EVENTS)
    started_runs = events.filter("kind = 'start'").select("run_id")
    runs = read(tables.RUNS).select("run_id").unionByName(started_runs)
    violations = [
        find_orphan_keys(
            facts,
            fact_date=(read(tables.DIM_DATE), "date_id"),
            fact_location=(read(tables.DIM_LOCATION), "location_sk"),
            fact_parameter=(read(tables.DIM_PARAMETER), "parameter_sk"),
            fact_load=(registry, "load_id"),
        ),
        find_orphan_keys(read(tables.RAW), raw_load=(registry, "load_id")),
        find_orphan_keys(read(tables.CLEAN), clean_load=(registry, "load_id")),
        find_orphan_keys(events.filter("kind = 'step'"), task_run=(runs, "run_id")),
        find_orphan_keys(read(tables.ERROR_LOG), error_run=(runs, "run_id")),
    ]
    return reduce(DataFrame.unionByName, violations)


def _union_violations(violations: dict[str, DataFrame]) -> DataFrame:
    labelled = (
        df.selectExpr(f"'{rule}' AS rule", "*") for rule, df in violations.items()
    )
    return reduce(DataFrame.unionByName, labelled)
