"""Periodic air-quality reports. Units are not converted unless stated otherwise."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, when

from airshed.analytics.measures import (
    compute_means,
    filter_valid_readings,
    with_parameter_codes,
)
from airshed.functions.calendar import (
    hour_of_day,
    iso_weekday,
    month_id,
    utc_day,
    week_start,
)
from airshed.functions.values import is_usable, settled
from airshed.operators.quantiles import percentile, rank_values
from airshed.plans.dimensions import filter_named_locations
from airshed.plans.serving import with_dimension_names

# Conversion factors from mass concentration units to micrograms per cubic metre. Feeds write
# "micro" as the letter u, the micro sign or the Greek mu.
MASS_UNITS = {
    "ug/m3": 1.0,
    "\N{MICRO SIGN}g/m³": 1.0,
    "\N{GREEK SMALL LETTER MU}g/m³": 1.0,
    "mg/m³": 1000.0,
}
# Conversion factors from mixing ratio units to parts per billion (ppb).
RATIO_UNITS = {"ppb": 1.0, "ppm": 1000.0}
# Conversion factors from ppb to micrograms per cubic metre, at 25 °C and one atmosphere.
GAS_FACTORS = {"no2": 1.88, "o3": 1.96, "so2": 2.62, "co": 1.145, "no": 1.23}


def _map_column_values(column: str, mapping: Mapping[str, float]) -> Column:
    return coalesce(
        *(when(col(column) == key, value) for key, value in mapping.items())
    )


def summarize_by_period(
    facts: DataFrame, parameters: DataFrame, dates: DataFrame
) -> DataFrame:
    """Roll up parameters by month, quarter, year and overall, with exact distinct location counts."""
    periods = ["year", "quarter", "month"]
    valid_value = f"if({is_usable('value_num')}, value_num, NULL)"
    # Pre-aggregate by location and month so the four grouping sets do not expand every fact row.
    location_months = (
        facts.join(parameters, "parameter_sk")
        .join(dates, "date_id")
        .groupBy("parameter_code", *periods, "location_sk")
        .agg(
            expr("count(*) AS samples"),
            expr(f"count({valid_value}) AS usable"),
            expr(f"sum({valid_value}) AS value_sum"),
            expr(f"max({valid_value}) AS value_max"),
        )
    )
    grouping_sets = [
        ["parameter_code", *periods[:depth]] for depth in range(len(periods) + 1)
    ]
    level_expr = "elt(bit_count(grouping_id()) + 1, 'month', 'quarter', 'year', 'all')"
    return (
        location_months.groupingSets(grouping_sets, "parameter_code", *periods)
        .agg(
            expr(f"{level_expr} AS level"),
            expr("sum(samples) AS samples"),
            expr("count(DISTINCT location_sk) AS locations"),
            expr("sum(usable) AS usable"),
            expr("try_divide(sum(value_sum), sum(usable)) AS value_avg"),
            expr("max(value_max) AS value_max"),
        )
        .selectExpr("parameter_code", "level", "* EXCEPT (parameter_code, level)")
    )


def compute_weekly_statistics(
    facts: DataFrame, locations: DataFrame, parameters: DataFrame
) -> DataFrame:
    """Compute weekly mean, median, p98 and week-over-week ratio per location name and parameter."""
    group_keys = ["location_name", "parameter_code", "week_start"]
    readings = with_dimension_names(
        filter_valid_readings(facts), locations, parameters
    ).selectExpr("*", f"{week_start('date_id')} AS week_start")
    previous_week_avg = """max(value_avg) OVER (
        PARTITION BY location_name, parameter_code ORDER BY unix_date(week_start)
        RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING
    )"""
    return (
        rank_values(readings, group_keys, "value_num")
        .groupBy(*group_keys)
        .agg(
            expr("sum(copies) AS samples"),
            expr("sum(value_num * copies) / sum(copies) AS value_avg"),
            expr(f"{percentile('value_num', 50)} AS value_p50"),
            expr(f"{percentile('value_num', 98)} AS value_p98"),
        )
        .selectExpr(
            "*", f"try_divide(value_avg, {previous_week_avg}) AS ratio_to_previous"
        )
    )


def compute_harmonized_daily_means(clean: DataFrame) -> DataFrame:
    """Compute daily means in micrograms per cubic metre. Only the clean layer retains units."""
    gas_factor = _map_column_values("unit", RATIO_UNITS) * _map_column_values(
        "parameter_code", GAS_FACTORS
    )
    factor = coalesce(_map_column_values("unit", MASS_UNITS), gas_factor)
    day = expr(f"{utc_day('measured_at_utc')} AS date_id")
    return (
        filter_valid_readings(filter_named_locations(clean))
        .withColumn("micrograms", col("value_num") * factor)
        .groupBy(day, "location_name", "parameter_code")
        .agg(
            expr("count(micrograms) AS converted"),
            expr("count_if(micrograms IS NULL) AS unconverted"),
            expr("avg(micrograms) AS value_avg"),
            expr("max(micrograms) AS value_max"),
        )
    )


def count_exceedance_days(
    daily_means: DataFrame, limits: Mapping[str, float]
) -> DataFrame:
    """Count the days whose mean exceeds the limit, per location name, parameter and month."""
    return (
        daily_means.withColumn(
            "daily_limit", _map_column_values("parameter_code", limits)
        )
        .filter("daily_limit IS NOT NULL")
        .groupBy(
            "location_name",
            "parameter_code",
            expr(f"{month_id('date_id')} AS month_id"),
        )
        .agg(
            expr("int(count(*)) AS days_measured"),
            expr(f"int(count_if({settled('mean')} > daily_limit)) AS days_exceeded"),
            expr("max(mean) AS worst_mean"),
        )
    )


def find_exceedance_episodes(
    daily_means: DataFrame, limit: float, min_days: int = 3
) -> DataFrame:
    """Find runs of consecutive days above the limit per location name. Expects one parameter."""
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    episode_key = "date_sub(date_id, row_number() OVER (PARTITION BY location_name ORDER BY date_id))"
    return (
        daily_means.filter(f"{settled('mean')} > {limit}D")
        .selectExpr("*", f"{episode_key} AS spell")
        .groupBy("location_name", "spell")
        .agg(
            expr("min(date_id) AS first_day"),
            expr("max(date_id) AS last_day"),
            expr("int(count(*)) AS days"),
            expr("max(mean) AS peak_mean"),
            expr("avg(mean) AS episode_mean"),
        )
        .filter(f"days >= {min_days}")
        .drop("spell")
    )


def rank_most_polluted(
    daily_means: DataFrame, top_n: int = 10, min_days: int = 3
) -> DataFrame:
    """Return the ``top_n`` location names by average daily mean, per parameter and month."""
    rank_expr = f"""row_number() OVER (
        PARTITION BY parameter_code, month_id ORDER BY {settled('monthly_mean')} DESC, location_name
    )"""
    return (
        daily_means.selectExpr("*", f"{month_id('date_id')} AS month_id")
        .groupBy("parameter_code", "month_id", "location_name")
        .agg(expr("int(count(*)) AS days"), expr("avg(mean) AS monthly_mean"))
        .filter(f"days >= {min_days}")
        .selectExpr("*", f"{rank_expr} AS place")
        # Spark applies this limit in each task before the shuffle as well.
        .filter(f"place <= {top_n}")
        .select(
            "parameter_code",
            "month_id",
            "place",
            "location_name",
            "days",
            "monthly_mean",
        )
    )


def compute_weekly_profile(
    facts: DataFrame, locations: DataFrame, parameters: DataFrame
) -> DataFrame:
    """Compute means per feed, parameter, weekday and UTC hour, weighting stations equally."""
    station_means = compute_means(
        with_parameter_codes(facts, parameters),
        "location_sk",
        "parameter_code",
        f"{iso_weekday(utc_day('measured_at_utc'))} AS dow",
        f"{hour_of_day('measured_at_utc')} AS hour_utc",
    )
    return (
        station_means.join(locations, "location_sk")
        .groupBy("src", "parameter_code", "dow", "hour_utc")
        .agg(
            expr("count(*) AS locations"),
            expr("sum(samples) AS samples"),
            expr("avg(mean) AS value_avg"),
        )
    )
