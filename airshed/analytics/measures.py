"""Filters and aggregations shared by the analytics modules."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from airshed.functions import sphere
from airshed.functions.calendar import epoch_hour
from airshed.functions.values import is_usable
from airshed.plans.serving import compute_daily_totals

SERIES_KEYS = ["location_sk", "parameter_sk"]
PM25 = "pm25"

# Guideline values for a daily mean, in micrograms per cubic metre.
DAILY_LIMITS = {"pm25": 15.0, "pm10": 45.0, "no2": 25.0}


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Return the readings with a finite, non-negative value."""
    return readings.filter(is_usable("value_num"))


def with_parameter_codes(
    facts: DataFrame, parameters: DataFrame, *codes: str
) -> DataFrame:
    """Return valid facts with their ``parameter_code``, filtered to ``codes`` if given."""
    code_lookup = parameters.select("parameter_sk", "parameter_code")
    if codes:
        code_lookup = code_lookup.filter(col("parameter_code").isin(*codes))
    return filter_valid_readings(facts).join(code_lookup, "parameter_sk")


def compute_means(readings: DataFrame, *group_exprs: str) -> DataFrame:
    """Group by SQL expressions and compute the ``mean`` value and number of ``samples``."""
    return readings.groupBy(*map(expr, group_exprs)).agg(
        expr("avg(value_num) AS mean"), expr("count(*) AS samples")
    )


def compute_hourly_means(readings: DataFrame, *keys: str) -> DataFrame:
    """Apply ``compute_means`` per key and UTC ``hour`` since the epoch.

    The result has at most one row per key and hour, regardless of reporting frequency.
    """
    return compute_means(readings, *keys, f"{epoch_hour('measured_at_utc')} AS hour")


def compute_daily_means_by_name(
    facts: DataFrame, locations: DataFrame, parameters: DataFrame, *codes: str
) -> DataFrame:
    """Average valid values per day, location name and code, merging locations that share a name."""
    readings = (
        with_parameter_codes(facts, parameters, *codes)
        if codes
        else filter_valid_readings(facts)
    )
    totals = compute_daily_totals(readings, locations, parameters)
    return totals.selectExpr(
        "date_id", "location_name", "parameter_code", "value_avg AS mean"
    )


def get_location_points(locations: DataFrame) -> DataFrame:
    """Return the ``point`` of each ``location_sk`` with valid coordinates."""
    return locations.filter(sphere.HAS_POSITION).selectExpr(
        "location_sk", f"{sphere.point('latitude', 'longitude')} AS point"
    )
