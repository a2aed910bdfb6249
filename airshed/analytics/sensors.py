"""Sensor diagnostics: outages, flatlines, outliers, position history and completeness.

Ordered scans over individual readings split high-volume stations into slices to handle skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from airshed.analytics.measures import SERIES_KEYS
from airshed.functions.calendar import hour_of_day, month_id, seconds_between
from airshed.functions.values import is_finite, is_usable, settled
from airshed.operators.joins import join_group_summary
from airshed.operators.quantiles import median, percentile, rank_values
from airshed.operators.slicing import (
    SlicedWindow,
    next_non_null,
    with_run_numbers,
    previous,
)
from airshed.runtime.scratch import materialize

EVENT_TIME_ORDER = ["measured_at_utc", "fact_id"]

# The median absolute deviation of a normal distribution, in standard deviations.
MAD_SCALE_FACTOR = 0.6745


def detect_outages(
    facts: DataFrame, gap_factor: int = 2, min_seconds: int = 7_200
) -> DataFrame:
    """Find gaps of at least ``min_seconds`` and ``gap_factor`` times the series' median interval."""
    intervals = materialize(
        SlicedWindow(facts, SERIES_KEYS, EVENT_TIME_ORDER)
        .scan(facts, gap_start=previous("measured_at_utc"))
        .filter("gap_start < measured_at_utc")
        .selectExpr(
            *SERIES_KEYS,
            "gap_start",
            "measured_at_utc AS gap_end",
            f"{seconds_between('gap_start', 'measured_at_utc')} AS gap_seconds",
        )
    )
    median_intervals = (
        rank_values(intervals, SERIES_KEYS, "gap_seconds")
        .groupBy(*SERIES_KEYS)
        .agg(expr(f"{percentile('gap_seconds', 50)} AS cadence_seconds"))
    )
    return join_group_summary(intervals, median_intervals, SERIES_KEYS).filter(
        f"gap_seconds >= {min_seconds} AND gap_seconds >= {gap_factor} * cadence_seconds"
    )


def detect_flatlines(facts: DataFrame, min_readings: int = 6) -> DataFrame:
    """Find runs of a constant finite value, using the last loaded fact for each timestamp."""
    readings = facts.groupBy(*SERIES_KEYS, "measured_at_utc").agg(
        expr("max_by(value_num, fact_id) AS value_num")
    )
    return (
        with_run_numbers(
            SlicedWindow(facts, SERIES_KEYS, ["measured_at_utc"]),
            readings,
            ["value_num"],
        )
        .filter(is_finite("value_num"))
        .groupBy(*SERIES_KEYS, "run")
        .agg(
            expr("min(measured_at_utc) AS run_start"),
            expr("max(measured_at_utc) AS run_end"),
            expr("count(*) AS readings"),
            expr("min(value_num) AS value_num"),
        )
        .filter(f"readings >= {min_readings}")
        .drop("run")
    )


def detect_outliers(
    facts: DataFrame, threshold: float = 3.5, min_readings: int = 20
) -> DataFrame:
    """Find outliers among finite readings by modified z-score (Iglewicz and Hoaglin, 1993)."""
    finite_readings = facts.filter(is_finite("value_num")).select(
        "fact_id", *SERIES_KEYS, "value_num"
    )
    medians = materialize(
        rank_values(finite_readings, SERIES_KEYS, "value_num")
        .filter(f"group_size >= {min_readings}")
        .groupBy(*SERIES_KEYS)
        .agg(expr(f"{median('value_num')} AS series_median"))
    )
    deviations = join_group_summary(finite_readings, medians, SERIES_KEYS).selectExpr(
        "*", "abs(value_num - series_median) AS deviation"
    )
    series_stats = (
        rank_values(
            deviations, SERIES_KEYS, "deviation", "min(series_median) AS series_median"
        )
        .groupBy(*SERIES_KEYS)
        .agg(
            expr("min(series_median) AS series_median"),
            expr(f"{median('deviation')} AS series_mad"),
        )
    )
    z_score = (
        f"try_divide({MAD_SCALE_FACTOR}D * (value_num - series_median), series_mad)"
    )
    return (
        join_group_summary(finite_readings, series_stats, SERIES_KEYS)
        .selectExpr(
            *finite_readings.columns,
            "series_median",
            "series_mad",
            f"{z_score} AS score",
        )
        .filter(f"{settled('abs(score)')} > {threshold}D")
    )


def build_position_history(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Build an SCD Type 2 position history per feed and station, with versions and validity ranges."""
    station_keys = ["src", "location_name"]
    position_cols = ["latitude", "longitude"]
    positions = materialize(
        facts.join(locations, "location_sk").select(
            *station_keys, *position_cols, *EVENT_TIME_ORDER
        )
    )
    window = SlicedWindow(positions, station_keys, EVENT_TIME_ORDER)
    runs = with_run_numbers(
        window, positions, position_cols, next_at=next_non_null("measured_at_utc")
    )
    return runs.groupBy(*station_keys, expr("run AS version")).agg(
        expr("min(latitude) AS latitude"),
        expr("min(longitude) AS longitude"),
        expr("min(measured_at_utc) AS valid_from"),
        expr("if(every(next_at IS NOT NULL), max(next_at), NULL) AS valid_to"),
        expr("count(*) AS facts"),
    )


def compute_completeness(facts: DataFrame, full_day_hours: int = 18) -> DataFrame:
    """Compute valid reading coverage per series and month, to show how reliable its means are.

    A day counts as full if it has valid readings in at least ``full_day_hours`` distinct hours.
    """
    is_valid = is_usable("value_num")
    hour_bit = f"if({is_valid}, shiftleft(1, {hour_of_day('measured_at_utc')}), 0)"
    daily_counts = facts.groupBy(*SERIES_KEYS, "date_id").agg(
        expr("count(*) AS readings"),
        expr(f"count_if({is_valid}) AS usable"),
        expr(f"bit_count(bit_or({hour_bit})) AS hours"),
    )
    return daily_counts.groupBy(
        *SERIES_KEYS, expr(f"{month_id('date_id')} AS month_id")
    ).agg(
        expr("sum(readings) AS readings"),
        expr("sum(usable) AS usable"),
        expr("count_if(hours > 0) AS days"),
        expr(f"count_if(hours >= {full_day_hours}) AS full_days"),
        expr("sum(hours) / (24 * day(last_day(min(date_id)))) AS hour_coverage"),
    )
