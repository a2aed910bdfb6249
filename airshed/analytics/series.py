"""Resampling and rolling means. A series is one parameter at one location."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr, when

from airshed.analytics.measures import (
    SERIES_KEYS,
    compute_hourly_means,
    filter_valid_readings,
    with_parameter_codes,
)
from airshed.functions import calendar
from airshed.functions.statistics import pearson
from airshed.operators.slicing import SlicedWindow, remaining_sum, running_sum

MAIN_POLLUTANTS = ("pm25", "pm10", "no2", "o3")


def fill_hourly_gaps(facts: DataFrame, max_gap_hours: int = 3) -> DataFrame:
    """Compute hourly means and linearly interpolate gaps of up to ``max_gap_hours``."""
    over_clause = f"OVER (PARTITION BY {', '.join(SERIES_KEYS)} ORDER BY hour)"
    hours_to_fill = f"if(distance <= {max_gap_hours + 1}, distance - 1, 0)"
    return (
        compute_hourly_means(filter_valid_readings(facts), *SERIES_KEYS)
        .selectExpr(
            "*",
            f"lead(hour) {over_clause} - hour AS distance",
            f"lead(mean) {over_clause} AS next_mean",
        )
        .selectExpr("*", f"explode(sequence(0, {hours_to_fill})) AS step")
        .selectExpr(
            *SERIES_KEYS,
            f"{calendar.hour_start('hour + step')} AS hour_start",
            "if(step = 0, samples, 0) AS samples",
            "if(step = 0, mean, mean + (next_mean - mean) * step / distance) AS value_avg",
            "step > 0 AS filled",
        )
    )


def compute_rolling_means(facts: DataFrame, hours: int = 24) -> DataFrame:
    """Compute ``samples`` and ``mean`` over the series' trailing window for each valid fact.

    Time is bucketed into window-sized blocks, so a window spans a prefix of one block and a suffix
    of the previous one. Each fact emits an ``enters`` event at its timestamp and a ``leaves`` event
    one window later, in the next block. A window's total is the sum of the block's preceding
    ``enters`` and following ``leaves`` events. These two cumulative sums avoid re-aggregating every
    window, as a sliding frame would. Nothing is subtracted, so a very large value cannot cause
    floating-point precision loss in later windows.
    """
    window_micros = hours * calendar.SECONDS_PER_HOUR * calendar.MICROS_PER_SECOND
    event_micros = "unix_micros(measured_at_utc)"
    # Roles sort alphabetically within a timestamp, so 'reads' follows all 'enters' and 'leaves'.
    events = (
        filter_valid_readings(facts)
        .selectExpr("*", "explode(array('enters', 'leaves', 'reads')) AS role")
        .selectExpr(
            *SERIES_KEYS,
            f"{calendar.floor_div(event_micros, window_micros)} + if(role = 'leaves', 1, 0) AS block",
            f"pmod({event_micros}, {window_micros}) AS elapsed",
            "role",
            "fact_id",
            "value_num",
        )
    )
    return (
        SlicedWindow(events, [*SERIES_KEYS, "block"], ["elapsed", "role", "fact_id"])
        .scan(
            events,
            head_sum=running_sum("if(role = 'enters', value_num, 0)"),
            head_count=running_sum("if(role = 'enters', 1, 0)"),
            tail_sum=remaining_sum("if(role = 'leaves', value_num, 0)"),
            tail_count=remaining_sum("if(role = 'leaves', 1, 0)"),
        )
        .filter("role = 'reads'")
        .selectExpr(
            "fact_id",
            *SERIES_KEYS,
            f"timestamp_micros(block * {window_micros} + elapsed) AS measured_at_utc",
            "head_count + tail_count AS samples",
            "(head_sum + tail_sum) / (head_count + tail_count) AS mean",
        )
    )


def compute_daily_max_rolling_mean(
    readings: DataFrame, hours: int = 8, min_hours: int = 6
) -> DataFrame:
    """Compute the maximum rolling average of hourly means per location and day.

    Windows slide by one hour. A window is valid if it has at least ``min_hours`` hourly means,
    and is assigned to the day of its last hour.
    """
    windows = (
        compute_hourly_means(readings, "location_sk")
        .selectExpr("*", f"explode(sequence(hour, hour + {hours - 1})) AS last_hour")
        .groupBy("location_sk", "last_hour")
        .agg(expr("count(*) AS hours"), expr("avg(mean) AS mean"))
        .filter(f"hours >= {min_hours}")
    )
    day = calendar.utc_day(calendar.hour_start("last_hour"))
    return windows.groupBy("location_sk", expr(f"{day} AS date_id")).agg(
        expr("int(count(*)) AS valid_windows"), expr("max(mean) AS peak")
    )


def pivot_hourly_means(
    facts: DataFrame, parameters: DataFrame, codes: Sequence[str] = MAIN_POLLUTANTS
) -> DataFrame:
    """Pivot hourly means to one column per parameter code, keyed by location and ``hour_start``."""
    hour_start = calendar.hour_start(calendar.epoch_hour("measured_at_utc"))
    code_col = col("parameter_code")
    value_col = col("value_num")
    return (
        with_parameter_codes(facts, parameters, *codes)
        .groupBy("location_sk", expr(f"{hour_start} AS hour_start"))
        .agg(*(avg(when(code_col == code, value_col)).alias(code) for code in codes))
    )


def compute_correlations(
    facts: DataFrame, parameters: DataFrame, min_hours: int = 24
) -> DataFrame:
    """Compute the Pearson correlation of hourly means per location and parameter pair."""
    # Each hour has at most one mean per parameter, which bounds the list size and pair count.
    hourly_means = (
        compute_hourly_means(
            with_parameter_codes(facts, parameters), "location_sk", "parameter_code"
        )
        .groupBy("location_sk", "hour")
        .agg(
            expr(
                "sort_array(collect_list(struct(parameter_code AS code, mean))) AS measured"
            )
        )
    )
    return (
        hourly_means.selectExpr("*", "posexplode(measured) AS (i, a)")
        .selectExpr(
            "location_sk", "a", "explode(slice(measured, i + 2, size(measured))) AS b"
        )
        .groupBy("location_sk", expr("a.code AS code_a"), expr("b.code AS code_b"))
        .agg(
            expr("count(*) AS hours"),
            expr(f"{pearson('a.mean', 'b.mean')} AS correlation"),
        )
        .filter(f"hours >= {min_hours}")
    )
