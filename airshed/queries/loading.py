"""Jobs that normalize raw rows into the clean layer and load the star schema."""

from pyspark.sql import DataFrame, SparkSession

from airshed.plans import dimensions, quarantine
from airshed.plans.ledger import DataError
from airshed.plans.normalize import (
    FUNNEL_COLUMNS,
    get_inserted_readings,
    normalize,
    normalize_pending,
    parse_batch,
)
from airshed.plans.registry import find_largest_load
from airshed.plans.star import get_inserted_facts, load_star, with_natural_keys
from airshed.runtime.scratch import ScratchDir
from airshed.sources.export import Sandbox
from airshed.sources.records import create_dataframe
from airshed.sources.warehouse import Warehouse
from airshed.tables import (
    CLEAN,
    DIM_DATE,
    DIM_LOCATION,
    DIM_PARAMETER,
    LOCATION_NATURAL_KEY,
    PAYLOAD_CORRECTIONS,
    RAW,
    REGISTRY,
    STAR_TABLES,
)


def normalize_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize all ``ok`` loads and return the inserted clean rows.

    The result is empty if any reading fails validation.
    """
    return _run_normalization(
        Sandbox(spark, data_dir, [RAW, REGISTRY, CLEAN]), load_id=None
    )


def normalize_one_load(
    spark: SparkSession, data_dir: str, load_id: str | None = None
) -> DataFrame:
    """Normalize one load (the largest by default), regardless of its registry status."""
    warehouse = Sandbox(spark, data_dir, [RAW, CLEAN])
    return _run_normalization(
        warehouse, load_id or find_largest_load(warehouse.read(RAW))
    )


def _run_normalization(warehouse: Warehouse, load_id: str | None) -> DataFrame:
    try:
        inserted = get_inserted_readings(warehouse, normalize(warehouse, load_id))
    except DataError:
        inserted = CLEAN.empty(warehouse.spark)
    return inserted.drop("inserted_at")


def normalize_pending_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize ``ok`` loads with no clean rows yet and return per-load row counts by outcome."""
    try:
        return normalize_pending(Sandbox(spark, data_dir, [RAW, REGISTRY, CLEAN]))
    except DataError:
        return create_dataframe(spark, FUNNEL_COLUMNS, [])


def normalize_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize all staged rows, quarantine invalid ones and return each raw row's outcome."""
    warehouse = Sandbox(spark, data_dir, [RAW, CLEAN])
    batch = parse_batch(warehouse, warehouse.read(RAW), ScratchDir(spark))
    quarantine.append_or_quarantine(warehouse, batch)
    return quarantine.get_row_outcomes(batch)


def quarantine_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid staged rows, apply their corrections and return their outcomes."""
    warehouse = Sandbox(spark, data_dir, [RAW, CLEAN, PAYLOAD_CORRECTIONS])
    quarantine.normalize_or_quarantine(warehouse, warehouse.read(RAW))
    return quarantine.release(warehouse, warehouse.read(PAYLOAD_CORRECTIONS))


def load_star_from_clean(
    spark: SparkSession, data_dir: str, load_id: str | None = None
) -> DataFrame:
    """Load clean rows into the star schema, optionally filtered to one load.

    Returns the inserted facts with their dimensions' natural keys.
    """
    warehouse = Sandbox(spark, data_dir, [CLEAN, *STAR_TABLES])
    return with_natural_keys(
        warehouse, get_inserted_facts(warehouse, load_star(warehouse, load_id))
    )


def dim_parameter_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new parameter codes and return the full dimension with an ``is_new`` flag."""
    warehouse = Sandbox(spark, data_dir, [CLEAN, DIM_PARAMETER])
    existing = warehouse.read(DIM_PARAMETER).selectExpr(
        "parameter_sk", "false AS is_new"
    )
    dimensions.load_parameters(warehouse, warehouse.read(CLEAN))
    return (
        warehouse.read(DIM_PARAMETER)
        .join(existing, "parameter_sk", "left")
        .fillna(True)
    )


def dim_location_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new stations into the location dimension and return the inserted rows."""
    warehouse = Sandbox(spark, data_dir, [CLEAN, DIM_LOCATION])
    existing = warehouse.read(DIM_LOCATION)
    dimensions.load_locations(warehouse, warehouse.read(CLEAN))
    inserted = warehouse.read(DIM_LOCATION).join(existing, "location_sk", "left_anti")
    return inserted.select("location_sk", *LOCATION_NATURAL_KEY)


def dim_date_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the date dimension over the clean readings' date range and return the new rows."""
    warehouse = Sandbox(spark, data_dir, [CLEAN, DIM_DATE])
    existing = warehouse.read(DIM_DATE)
    dimensions.load_dates(warehouse, dimensions.get_date_ranges(warehouse.read(CLEAN)))
    return warehouse.read(DIM_DATE).join(existing, "date_id", "left_anti")
