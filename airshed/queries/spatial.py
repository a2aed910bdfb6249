"""Spatial queries over stations and their readings."""

from pyspark.sql import DataFrame, SparkSession

from airshed.analytics import spatial
from airshed.analytics.measures import DAILY_LIMITS, PM25, with_parameter_codes
from airshed.sources.export import read_export
from airshed.tables import DIM_LOCATION, DIM_PARAMETER, FACT


def _get_readings_and_locations(
    spark: SparkSession, data_dir: str, *parameter_codes: str
) -> tuple[DataFrame, DataFrame]:
    facts, parameters, locations = read_export(
        spark, data_dir, FACT, DIM_PARAMETER, DIM_LOCATION
    )
    return with_parameter_codes(facts, parameters, *parameter_codes), locations


def grid_cell_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily means on a half-degree grid for maps."""
    return spatial.compute_grid_means(*_get_readings_and_locations(spark, data_dir))


def nearest_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's three nearest neighbours within 50 km."""
    return spatial.find_nearest_stations(*read_export(spark, data_dir, DIM_LOCATION))


def neighbour_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's daily PM2.5 and an estimate interpolated from stations within 25 km."""
    daily_means = spatial.station_days(
        *_get_readings_and_locations(spark, data_dir, PM25)
    )
    return spatial.with_neighbour_estimate(daily_means).selectExpr(
        "location_sk", "date_id", "mean AS observed", "neighbours", "estimate"
    )


def colocated_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear calibration for each pair of PM2.5 sensors within 100 m of each other."""
    return spatial.fit_colocation_calibrations(
        *_get_readings_and_locations(spark, data_dir, PM25)
    )


def location_site_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group locations into physical sites: connected components with edges of at most 200 m."""
    return spatial.resolve_sites(*read_export(spark, data_dir, DIM_LOCATION))


def regional_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect high-PM2.5 events that span neighbouring stations and consecutive days."""
    daily_means = spatial.station_days(
        *_get_readings_and_locations(spark, data_dir, PM25)
    )
    return spatial.detect_regional_events(daily_means, DAILY_LIMITS[PM25])
