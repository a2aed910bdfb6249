"""Read-only data quality checks, reconciliations and profiles."""

from pyspark.sql import DataFrame, SparkSession

from airshed.quality import checks, profiles, reconciliation
from airshed.sources.export import Sandbox, read_export
from airshed.tables import (
    CLEAN,
    DIM_LOCATION,
    DIM_PARAMETER,
    FACT,
    LOG_TABLES,
    RAW,
    REGISTRY,
    STAR_TABLES,
)


def check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing units and unparseable timestamps or numbers that would fail a batch."""
    return checks.faulty_fields(*read_export(spark, data_dir, RAW))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each required column of each table."""
    return checks.count_required_column_nulls(
        Sandbox(spark, data_dir, checks.OPTIONAL_COLUMNS)
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate business keys."""
    tables = {table for table, _ in checks.UNIQUE_RULES.values()}
    return checks.find_uniqueness_violations(Sandbox(spark, data_dir, tables))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys with no matching dimension row, registered load or known run."""
    warehouse = Sandbox(
        spark, data_dir, [RAW, REGISTRY, CLEAN, *STAR_TABLES, *LOG_TABLES]
    )
    return checks.find_foreign_key_violations(warehouse)


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag loads that are unregistered, unfinished, refetched or have a row count mismatch."""
    return reconciliation.reconcile_loads(*read_export(spark, data_dir, REGISTRY, RAW))


def clean_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per feed and day whether each clean reading is in the fact table exactly once."""
    return reconciliation.reconcile_facts(*read_export(spark, data_dir, CLEAN, FACT))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings delivered more than once and flag conflicting units or positions."""
    return reconciliation.find_duplicate_deliveries(*read_export(spark, data_dir, RAW))


def load_overlap_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group staged loads that share readings, directly or transitively."""
    return reconciliation.group_overlapping_loads(*read_export(spark, data_dir, RAW))


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed's payload keys and JSON types to detect schema drift."""
    return profiles.profile_payload_keys(*read_export(spark, data_dir, RAW))


def parameter_unit_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each parameter's reported units with its default unit."""
    return profiles.profile_unit_usage(
        *read_export(spark, data_dir, CLEAN, DIM_PARAMETER)
    )


def load_date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the days and months covered by each load's readings."""
    return profiles.profile_date_coverage(*read_export(spark, data_dir, CLEAN))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize arrival lag per feed and count late arrivals for earlier months."""
    return profiles.profile_arrival_lag(*read_export(spark, data_dir, CLEAN))


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's last successful load time, failures since then and silent station count."""
    return profiles.profile_freshness(*read_export(spark, data_dir, REGISTRY, CLEAN))


def location_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find variants of the same location name that the rollup treats as separate locations."""
    return profiles.find_name_variants(
        *read_export(spark, data_dir, FACT, DIM_LOCATION)
    )
