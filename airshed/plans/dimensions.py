"""Load the star schema's three dimensions. They are append-only: members and keys never change."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from airshed.functions.calendar import iso_weekday, utc_day
from airshed.operators.incremental import (
    anti_join_null_safe,
    deduplicate_keep_first,
    with_surrogate_keys,
)
from airshed.sources.records import create_dataframe
from airshed.sources.warehouse import Warehouse
from airshed.tables import (
    DIM_DATE,
    DIM_LOCATION,
    DIM_PARAMETER,
    LOCATION_NATURAL_KEY,
    Table,
)


def get_parameter_units(
    clean_df: DataFrame, batch_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each distinct parameter code and unit pair with its lowest ``clean_id``.

    The optional ``batch_cols`` distinguish batches that are treated as loaded sequentially.
    """
    return clean_df.groupBy("parameter_code", "unit", *batch_cols).agg(
        expr("min(clean_id) AS clean_id")
    )


def load_parameters(
    warehouse: Warehouse, clean_df: DataFrame, batch_cols: Sequence[str] = ()
) -> int:
    """Insert new codes and return the count. The first unit loaded is the permanent default."""
    first_units_df = deduplicate_keep_first(
        get_parameter_units(clean_df, batch_cols),
        ["parameter_code"],
        [*batch_cols, "clean_id"],
    )
    members_df = first_units_df.selectExpr("parameter_code", "unit AS unit_default")
    return _insert_new_members(warehouse, DIM_PARAMETER, members_df, ["parameter_code"])


def filter_named_locations(clean_df: DataFrame) -> DataFrame:
    """Keep readings with a location name. The rest produce no location member or fact row."""
    return clean_df.filter("location_name IS NOT NULL")


def get_distinct_stations(clean_df: DataFrame) -> DataFrame:
    """Return the distinct combinations of named station, coordinates and source."""
    return filter_named_locations(clean_df).selectExpr(*LOCATION_NATURAL_KEY).distinct()


def load_locations(warehouse: Warehouse, clean_df: DataFrame) -> int:
    """Insert new stations and return the count. A station that has moved is a new member."""
    return _insert_new_members(
        warehouse, DIM_LOCATION, get_distinct_stations(clean_df), LOCATION_NATURAL_KEY
    )


def _insert_new_members(
    warehouse: Warehouse,
    dimension: Table,
    members_df: DataFrame,
    natural_key: Sequence[str],
) -> int:
    (surrogate_key,) = dimension.key
    new_df = anti_join_null_safe(members_df, warehouse.read(dimension), natural_key)
    keyed_df = with_surrogate_keys(
        new_df, surrogate_key, warehouse.highest_key(dimension), natural_key
    )
    return warehouse.append(dimension, keyed_df).rows


def get_date_ranges(clean_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the earliest and latest UTC reading dates as ``first_day`` and ``last_day``."""
    return clean_df.groupBy(*group_cols).agg(
        expr(f"{utc_day('min(measured_at_utc)')} AS first_day"),
        expr(f"{utc_day('max(measured_at_utc)')} AS last_day"),
    )


def explode_date_ranges(ranges_df: DataFrame) -> DataFrame:
    """Explode inclusive ranges into distinct ``date_id`` rows, skipping reversed or null bounds."""
    return (
        ranges_df.filter("first_day <= last_day")
        .groupBy("first_day")
        .agg(expr("max(last_day) AS last_day"))
        .selectExpr(
            "explode(sequence(unix_date(first_day), unix_date(last_day))) AS day_number"
        )
        .distinct()
        .selectExpr("date_from_unix_date(day_number) AS date_id")
    )


def with_calendar_attributes(dates_df: DataFrame) -> DataFrame:
    """Derive calendar attributes from ``date_id``, using the ISO week but the calendar year."""
    return dates_df.selectExpr(
        "date_id",
        "year(date_id) AS year",
        "quarter(date_id) AS quarter",
        "month(date_id) AS month",
        "day(date_id) AS day",
        f"{iso_weekday('date_id')} AS dow",
        "weekofyear(date_id) AS iso_week",
    )


def load_dates(warehouse: Warehouse, ranges_df: DataFrame) -> int:
    """Insert missing dates in ``ranges_df``, even those without readings, and return the count."""
    missing_df = explode_date_ranges(ranges_df).join(
        warehouse.read(DIM_DATE), "date_id", "left_anti"
    )
    return warehouse.append(DIM_DATE, with_calendar_attributes(missing_df)).rows


def load_date_range(
    warehouse: Warehouse, first_day: date | None, last_day: date | None
) -> int:
    """Run ``load_dates`` for a single date range."""
    bounds = {"first_day": first_day, "last_day": last_day}
    return load_dates(
        warehouse,
        create_dataframe(warehouse.spark, dict.fromkeys(bounds, "date"), [bounds]),
    )
