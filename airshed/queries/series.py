"""Per-sensor time-series queries."""

from pyspark.sql import DataFrame, SparkSession

from airshed.analytics import sensors, series
from airshed.analytics.measures import with_parameter_codes
from airshed.sources.export import read_export
from airshed.tables import DIM_LOCATION, DIM_PARAMETER, FACT


def hourly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly means for each series, interpolating gaps of up to three hours."""
    return series.fill_hourly_gaps(*read_export(spark, data_dir, FACT))


def rolling_24h_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable fact with the mean of its series over the trailing 24 hours."""
    rolling_means = series.compute_rolling_means(
        *read_export(spark, data_dir, FACT), hours=24
    )
    return rolling_means.withColumnsRenamed(
        {"samples": "samples_24h", "mean": "mean_24h"}
    )


def ozone_daily_max_8h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's daily maximum of the eight-hour rolling ozone mean."""
    ozone_df = with_parameter_codes(
        *read_export(spark, data_dir, FACT, DIM_PARAMETER), "o3"
    )
    return series.compute_daily_max_rolling_mean(ozone_df, hours=8).withColumnRenamed(
        "peak", "max_8h"
    )


def pollutant_hourly_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the main pollutants into columns per location and hour, and add the PM2.5/PM10 ratio."""
    hourly_means = series.pivot_hourly_means(
        *read_export(spark, data_dir, FACT, DIM_PARAMETER)
    )
    return hourly_means.selectExpr("*", "try_divide(pm25, pm10) AS fine_share")


def pollutant_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between parameters at each location."""
    return series.compute_correlations(
        *read_export(spark, data_dir, FACT, DIM_PARAMETER)
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reporting gaps of at least two hours and at least twice the series' median interval."""
    return sensors.detect_outages(*read_export(spark, data_dir, FACT))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of six or more consecutive readings with an identical value."""
    return sensors.detect_flatlines(*read_export(spark, data_dir, FACT))


def outlier_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers relative to the series median, such as spikes and sentinel values."""
    return sensors.detect_outliers(*read_export(spark, data_dir, FACT))


def station_position_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's coordinate history with validity intervals."""
    return sensors.build_position_history(
        *read_export(spark, data_dir, FACT, DIM_LOCATION)
    )


def series_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly completeness of each series, based on usable readings."""
    return sensors.compute_completeness(*read_export(spark, data_dir, FACT))
