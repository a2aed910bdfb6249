"""Individual pipeline steps run in isolation, to debug why a reading was or was not loaded."""

from pyspark.sql import DataFrame, SparkSession

from airshed.functions.calendar import month_id, utc_day
from airshed.operators.incremental import (
    anti_join_null_safe,
    deduplicate_keep_first,
    with_surrogate_keys,
)
from airshed.plans import dimensions, readings, star
from airshed.plans.normalize import (
    append_new_readings,
    get_inserted_readings,
    parse_batch,
)
from airshed.plans.registry import find_largest_load, filter_ok_loads, read_load
from airshed.plans.serving import with_dimension_names
from airshed.runtime.scratch import ScratchDir
from airshed.sources.export import Sandbox, read_export
from airshed.sources.records import create_dataframe
from airshed.tables import (
    CLEAN,
    DIM_LOCATION,
    DIM_PARAMETER,
    FACT,
    LOCATION_NATURAL_KEY,
    RAW,
    REGISTRY,
    STAR_TABLES,
)

_DAY = f"{utc_day('measured_at_utc')} AS date_id"


def ok_load_semi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows of ``ok`` loads, which are the input of a run without a load id."""
    return filter_ok_loads(*read_export(spark, data_dir, RAW, REGISTRY)).select(
        "raw_id", "load_id", "src", "loaded_at"
    )


def load_scope_filter(
    spark: SparkSession, data_dir: str, load_id: str | None = None
) -> DataFrame:
    """Return the raw rows read by a single-load run, defaulting to the largest load."""
    warehouse = Sandbox(spark, data_dir, [RAW])
    return read_load(warehouse, RAW, load_id or find_largest_load(warehouse.read(RAW)))


def payload_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each payload's fields as strings, with its external id and deduplication key."""
    fields = readings.extract_fields(*read_export(spark, data_dir, RAW))
    return fields.selectExpr("raw_id", "external_id", *readings.FIELDS, "dedup_key")


def external_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payload's source-assigned identifier: ``id``, falling back to ``uuid``."""
    fields = readings.extract_fields(*read_export(spark, data_dir, RAW))
    return fields.select("raw_id", "src", "external_id")


def dedup_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deduplication key of each raw row."""
    fields = readings.extract_fields(*read_export(spark, data_dir, RAW))
    return fields.select("raw_id", "load_id", "dedup_key")


def required_fields_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that have the required timestamp and parameter fields."""
    raw_readings = readings.extract_readings(*read_export(spark, data_dir, RAW))
    return raw_readings.select("raw_id", "date_utc", "parameter")


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payload's timestamp string and its parsed value, which is null if invalid."""
    parsed = readings.parse_readings(*read_export(spark, data_dir, RAW))
    return parsed.select("raw_id", "date_utc", "measured_at_utc")


def parse_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each payload's coordinates and value as numbers; empty or invalid ones become null."""
    parsed = readings.parse_readings(*read_export(spark, data_dir, RAW))
    return parsed.select("raw_id", "latitude", "longitude", "value_num")


def first_wins_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate staged readings by ``dedup_key``, keeping the first one ingested."""
    raw_readings = readings.extract_readings(*read_export(spark, data_dir, RAW))
    candidates = raw_readings.select("dedup_key", "raw_id", "load_id", "unit")
    return deduplicate_keep_first(candidates, ["dedup_key"], ["raw_id"])


def clean_insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid staged readings missing from the clean layer and return the inserted rows."""
    warehouse = Sandbox(spark, data_dir, [RAW, CLEAN])
    with ScratchDir(spark) as scratch:
        batch = parse_batch(warehouse, warehouse.read(RAW), scratch)
        result = append_new_readings(warehouse, batch, batch.sound)
    return get_inserted_readings(warehouse, result).select(
        "dedup_key", "measured_at_utc", "load_id"
    )


def named_location_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean rows that have a location name, which the fact load requires."""
    named_readings = dimensions.filter_named_locations(
        *read_export(spark, data_dir, CLEAN)
    )
    return named_readings.select("clean_id", *LOCATION_NATURAL_KEY)


def distinct_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct (parameter code, unit) pair with its lowest ``clean_id``."""
    return dimensions.get_parameter_units(*read_export(spark, data_dir, CLEAN))


def distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return named stations, distinct by source, name and coordinates."""
    return dimensions.get_distinct_stations(*read_export(spark, data_dir, CLEAN))


def new_key_anti_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean rows whose named station has no null-safe match in the location dimension."""
    clean, locations = read_export(spark, data_dir, CLEAN, DIM_LOCATION)
    unmatched = anti_join_null_safe(
        dimensions.filter_named_locations(clean), locations, LOCATION_NATURAL_KEY
    )
    return unmatched.select("clean_id", *LOCATION_NATURAL_KEY)


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign new fact ids to the clean rows that have a location name.

    The ids are unique, exceed all existing ids and increase with measurement time.
    """
    warehouse = Sandbox(spark, data_dir, [CLEAN, FACT])
    order_by = ("measured_at_utc", "clean_id")
    named_readings = dimensions.filter_named_locations(warehouse.read(CLEAN)).select(
        *order_by
    )
    return with_surrogate_keys(
        named_readings, "fact_id", warehouse.highest_key(FACT), order_by
    )


def day_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC date and month partition of each clean row."""
    (clean,) = read_export(spark, data_dir, CLEAN)
    return clean.selectExpr("clean_id", _DAY, f"{month_id('date_id')} AS month_id")


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest dates in the clean table, or two nulls if it is empty."""
    return dimensions.get_date_ranges(*read_export(spark, data_dir, CLEAN))


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate every date from the earliest to the latest clean row."""
    return dimensions.explode_date_ranges(date_bounds(spark, data_dir))


def distinct_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct dates in the clean table."""
    (clean,) = read_export(spark, data_dir, CLEAN)
    return clean.selectExpr(_DAY).distinct()


def calendar_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar attributes of each date in the clean table."""
    return dimensions.with_calendar_attributes(distinct_days(spark, data_dir))


def location_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each clean row's location surrogate key, dropping unmatched rows."""
    keyed = star.with_location_key(*read_export(spark, data_dir, CLEAN, DIM_LOCATION))
    return keyed.select("clean_id", "location_sk")


def parameter_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each clean row's parameter surrogate key, dropping unmatched rows."""
    keyed = star.with_parameter_key(*read_export(spark, data_dir, CLEAN, DIM_PARAMETER))
    return keyed.select("clean_id", "parameter_sk")


def fact_insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append and return new facts whose location and parameter are already in the dimensions."""
    warehouse = Sandbox(spark, data_dir, [CLEAN, *STAR_TABLES])
    clean = warehouse.read(CLEAN)
    summary = star.summarize_batch(clean, ScratchDir(spark))
    dimensions.load_dates(warehouse, dimensions.get_date_ranges(summary.extremes))
    return star.get_inserted_facts(
        warehouse, star.append_new_facts(warehouse, clean, summary)
    ).drop("fact_id")


def affected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema and return each table's inserted row count, collected while writing."""
    warehouse = Sandbox(spark, data_dir, [CLEAN, *STAR_TABLES])
    clean = warehouse.read(CLEAN)
    summary = star.summarize_batch(clean, ScratchDir(spark))
    inserted_counts = star.load_dimensions(warehouse, summary.extremes)
    inserted_counts[FACT.name] = star.append_new_facts(
        warehouse, clean, summary
    ).rows_out
    rows = [
        {"table_name": table, "affected": count}
        for table, count in inserted_counts.items()
    ]
    return create_dataframe(spark, {"table_name": "string", "affected": "bigint"}, rows)


def rollup_star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each fact to the location name and parameter code that the rollup groups by."""
    enriched = with_dimension_names(
        *read_export(spark, data_dir, FACT, DIM_LOCATION, DIM_PARAMETER)
    )
    return enriched.select(
        "fact_id", "date_id", "location_name", "parameter_code", "value_num"
    )
