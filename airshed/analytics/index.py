"""Daily air quality index (AQI) per location."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from airshed.functions.values import settled

# US AQI categories (2024), mapped to the upper bound of their index range.
CATEGORIES = {
    "good": 50,
    "moderate": 100,
    "unhealthy_for_sensitive_groups": 150,
    "unhealthy": 200,
    "very_unhealthy": 300,
    "hazardous": 500,
}
# Upper bound of the daily mean for each category, in micrograms per cubic metre.
CONCENTRATION_BREAKPOINTS = {
    "pm25": (9.0, 35.4, 55.4, 125.4, 225.4, 325.4),
    "pm10": (54, 154, 254, 354, 424, 604),
}
# Daily means are truncated to a precision of 1 / factor before the breakpoint lookup.
CONCENTRATION_SCALE_FACTORS = {"pm25": 10, "pm10": 1}


def _aqi_expr(code: str) -> str:
    """Build SQL for the piecewise linear AQI of ``mean``, extrapolated past the last breakpoint."""
    scale = CONCENTRATION_SCALE_FACTORS[code]
    scaled_mean = f"floor({settled(f'mean * {scale}')})"
    branches, low, low_index = [], 0, 0
    for high_mean, high_index in zip(
        CONCENTRATION_BREAKPOINTS[code], CATEGORIES.values()
    ):
        high = round(high_mean * scale)
        offset = (
            f"round(({scaled_mean} - {low}) * {high_index - low_index} / {high - low})"
        )
        branches.append(
            f"WHEN {scaled_mean} >= {low} THEN {low_index} + bigint({offset})"
        )
        low, low_index = high + 1, high_index + 1
    return f"CASE {' '.join(reversed(branches))} END"


def compute_daily_aqi(daily_means: DataFrame) -> DataFrame:
    """Return the higher of the PM2.5 and PM10 AQI, and its category, per day and location name."""
    aqi_cases = " ".join(
        f"WHEN '{code}' THEN {_aqi_expr(code)}" for code in CONCENTRATION_BREAKPOINTS
    )
    *bounded, worst_category = CATEGORIES
    category_cases = " ".join(
        f"WHEN aqi <= {CATEGORIES[name]} THEN '{name}'" for name in bounded
    )
    return (
        daily_means.filter(col("parameter_code").isin(*CONCENTRATION_BREAKPOINTS))
        .selectExpr("*", f"CASE parameter_code {aqi_cases} END AS own_index")
        .groupBy("date_id", "location_name")
        .agg(
            expr("max(own_index) AS aqi"),
            expr(
                "max(struct(own_index, parameter_code)).parameter_code AS dominant_code"
            ),
        )
        .selectExpr(
            "*", f"CASE {category_cases} ELSE '{worst_category}' END AS category"
        )
    )
