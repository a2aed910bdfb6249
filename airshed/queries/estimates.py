"""Approximate and model-based queries, whose results have error bounds rather than exact values."""

from pyspark.sql import DataFrame, SparkSession

from airshed.analytics import summaries
from airshed.analytics.measures import PM25, with_parameter_codes
from airshed.functions.calendar import utc_day
from airshed.models.daily_cycles import cluster_stations
from airshed.models.drift import score_sensors
from airshed.models.forecast import forecast_next_day
from airshed.models.imputation import impute_pm25
from airshed.sources.export import Sandbox, read_export
from airshed.tables import (
    CLEAN,
    DIM_LOCATION,
    DIM_PARAMETER,
    FACT,
    LOGGER_READINGS,
    RAW,
)


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the network-wide median and upper percentiles per parameter and month."""
    readings = with_parameter_codes(*read_export(spark, data_dir, FACT, DIM_PARAMETER))
    return summaries.estimate_monthly_quantiles(readings)


def approx_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct readings per feed and week, and overall, from stored mergeable sketches."""
    warehouse = Sandbox(spark, data_dir, [RAW])
    summaries.update_weekly_sketches(warehouse)
    return summaries.distinct_readings(warehouse.read(summaries.WEEKLY_SKETCHES))


def approx_heavy_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations that account for at least 1% of staged rows, with an error bound of 0.1%."""
    return summaries.find_heavy_hitter_locations(*read_export(spark, data_dir, RAW))


def approx_seen_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check staged dedup keys against a stored Bloom filter of the clean layer."""
    warehouse = Sandbox(spark, data_dir, [RAW, CLEAN])
    summaries.update_key_filter(warehouse)
    return summaries.probe_key_filter(
        warehouse.read(RAW), warehouse.read(summaries.KEY_FILTER)
    )


def pm25_next_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each location's daily PM2.5 for the last two weeks, training on earlier days."""
    readings = with_parameter_codes(
        *read_export(spark, data_dir, FACT, DIM_PARAMETER), PM25
    )
    return forecast_next_day(Sandbox(spark, data_dir), "pm25_next_day", readings)


def pm25_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute PM2.5 for each hour with PM10, using every fifth day of the month as the test set."""
    facts, parameters = read_export(spark, data_dir, FACT, DIM_PARAMETER)
    return impute_pm25(Sandbox(spark, data_dir), "pm25_from_pm10", facts, parameters)


def daily_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four clusters by the shape of their daily PM2.5 cycle."""
    return cluster_stations(
        with_parameter_codes(*read_export(spark, data_dir, FACT, DIM_PARAMETER), PM25)
    )


def sensor_drift_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sensors for maintenance by drift relative to their neighbours and their own history."""
    return score_sensors(
        *read_export(spark, data_dir, FACT, DIM_LOCATION, DIM_PARAMETER)
    )


def logger_drift_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sensors by drift, including weeks currently covered only by station data loggers."""
    facts, raw_logger_readings = read_export(spark, data_dir, FACT, LOGGER_READINGS)
    logger_readings = raw_logger_readings.drop("reading_id").distinct()
    logger_readings = logger_readings.selectExpr(
        "*", f"{utc_day('measured_at_utc')} AS date_id"
    )
    readings = facts.select(logger_readings.columns).union(logger_readings)
    return score_sensors(
        readings, *read_export(spark, data_dir, DIM_LOCATION, DIM_PARAMETER)
    )
