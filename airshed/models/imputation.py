"""Impute hourly PM2.5 from PM10 and co-located gas measurements."""

from pyspark.sql import DataFrame

from airshed.analytics.series import pivot_hourly_means
from airshed.functions.calendar import utc_day
from airshed.models.training import correct_baseline
from airshed.runtime.scratch import ScratchDir
from airshed.sources.warehouse import Warehouse

# Typical PM2.5/PM10 ratio, used when a network has no simultaneous measurements of both.
DEFAULT_FINE_SHARE = 0.5
# Number of training hours at which a station's bias gets a weight of 0.5.
_SHRINKAGE_HOURS = 3

_STATION_WINDOW = "OVER (PARTITION BY location_sk)"
_ORDERED_STATION_WINDOW = "OVER (PARTITION BY location_sk ORDER BY hour_start)"


def _station_anomaly(column: str) -> str:
    """Return SQL for the clipped log-scale deviation from the station mean, or 0 if missing."""
    return f"least(greatest(coalesce(log1p({column}) - avg(log1p({column})) {_STATION_WINDOW}, 0), -2), 2)"


_CLIPPED_RESIDUAL = (
    "if(trains, least(greatest(log1p(actual) - log1p(baseline), -1), 1), NULL)"
)
_PM10_WINDOW_VALUES = f"coalesce(lag(pm10) {_ORDERED_STATION_WINDOW}, pm10), pm10, coalesce(lead(pm10) {_ORDERED_STATION_WINDOW}, pm10)"

FEATURES = {
    "bias": "1",
    "station_bias": f"""
        coalesce(sum({_CLIPPED_RESIDUAL}) {_STATION_WINDOW}, 0) / (count({_CLIPPED_RESIDUAL}) {_STATION_WINDOW} + {_SHRINKAGE_HOURS})""",
    # An isolated PM10 spike indicates dust or a sensor glitch and is not reflected in PM2.5.
    "lone_spike": f"log1p(pm10) - log1p(sort_array(array({_PM10_WINDOW_VALUES}))[1])",
    "unusual_pm10": _station_anomaly("pm10"),
    "unusual_no2": _station_anomaly("no2"),
    "unusual_o3": _station_anomaly("o3"),
}


def impute_pm25(
    warehouse: Warehouse,
    model_name: str,
    facts: DataFrame,
    parameters: DataFrame,
    holdout_interval_days: int = 5,
) -> DataFrame:
    """Return a PM2.5 ``estimate`` for each location and hour that has PM10.

    PM2.5 on days of the month divisible by ``holdout_interval_days`` is ``held_out`` for testing
    and does not affect any estimate. The baseline is PM10 times the network-wide PM2.5/PM10 ratio.
    """
    is_test_day = f"day({utc_day('hour_start')}) % {holdout_interval_days} = 0"
    hourly_df, metrics = ScratchDir(warehouse.spark).measure(
        pivot_hourly_means(facts, parameters)
        .filter("pm10 IS NOT NULL")
        .selectExpr(
            "*",
            f"pm25 IS NOT NULL AND {is_test_day} AS held_out",
            f"pm25 IS NOT NULL AND NOT {is_test_day} AS trains",
        ),
        share="try_divide(sum(if(trains, pm25, 0)), sum(if(trains, pm10, 0)))",
    )
    pm25_ratio = DEFAULT_FINE_SHARE if metrics["share"] is None else metrics["share"]
    examples = hourly_df.selectExpr(
        "*", "pm25 AS actual", f"pm10 * {pm25_ratio:.9e}D AS baseline"
    )
    return correct_baseline(warehouse, model_name, examples, FEATURES).selectExpr(
        "location_sk", "hour_start", "pm10", "pm25", "held_out", "predicted AS estimate"
    )
