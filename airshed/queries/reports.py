"""Periodic air-quality reports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from airshed.analytics import index, reports
from airshed.analytics.measures import DAILY_LIMITS, PM25, compute_daily_means_by_name
from airshed.sources.export import read_export
from airshed.tables import CLEAN, DIM_DATE, DIM_LOCATION, DIM_PARAMETER, FACT

_LABELLED_FACTS = (FACT, DIM_LOCATION, DIM_PARAMETER)


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each parameter by month, quarter, year and overall in a single rollup."""
    return reports.summarize_by_period(
        *read_export(spark, data_dir, FACT, DIM_PARAMETER, DIM_DATE)
    )


def weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly mean, median, p98 and week-over-week ratio per location and parameter."""
    return reports.compute_weekly_statistics(
        *read_export(spark, data_dir, *_LABELLED_FACTS)
    )


def unit_harmonized_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily means after converting readings to micrograms per cubic metre."""
    return reports.compute_harmonized_daily_means(*read_export(spark, data_dir, CLEAN))


def limit_exceedance_days(
    spark: SparkSession, data_dir: str, limits: Mapping[str, float] = DAILY_LIMITS
) -> DataFrame:
    """Count the days a parameter's mean exceeded its daily limit, per location and month."""
    daily_means = compute_daily_means_by_name(
        *read_export(spark, data_dir, *_LABELLED_FACTS), *limits
    )
    return reports.count_exceedance_days(daily_means, limits)


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes of three or more consecutive days with PM2.5 above its daily limit."""
    daily_means = compute_daily_means_by_name(
        *read_export(spark, data_dir, *_LABELLED_FACTS), PM25
    )
    return reports.find_exceedance_episodes(daily_means, DAILY_LIMITS[PM25])


def top_polluted_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten locations with the highest monthly mean for each parameter."""
    return reports.rank_most_polluted(
        compute_daily_means_by_name(*read_export(spark, data_dir, *_LABELLED_FACTS))
    )


def hour_of_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each parameter by source, day of week and hour."""
    return reports.compute_weekly_profile(
        *read_export(spark, data_dir, *_LABELLED_FACTS)
    )


def daily_air_quality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's daily air quality index and category from PM2.5 and PM10."""
    daily_means = compute_daily_means_by_name(
        *read_export(spark, data_dir, *_LABELLED_FACTS),
        *index.CONCENTRATION_BREAKPOINTS
    )
    return index.compute_daily_aqi(daily_means)
