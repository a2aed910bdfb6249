"""Rank sensors for maintenance by how far they deviate from their baseline behaviour.

Weather affects all sensors in a town alike, so each sensor is scored on the residual that its
neighbours do not explain. The baseline period gives its mean level, its coupling to nearby sensors
of the same parameter, and its residual standard deviation. The network's most recent days are then
compared with that baseline. A sensor without neighbours is compared with its own history only.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, lit

from airshed.analytics.measures import SERIES_KEYS, get_location_points
from airshed.analytics.spatial import with_neighbour_estimate
from airshed.functions.values import is_finite, is_usable, settled
from airshed.operators.joins import join_group_summary
from airshed.operators.slicing import SlicedWindow, running_sum
from airshed.runtime.scratch import materialize

# A standard deviation below this, in units of ``level``, is within instrument resolution.
_MIN_SCATTER = 0.05
_BASELINE_SCATTER = f"greatest(scatter, {_MIN_SCATTER}D)"

# Concentrations cannot be negative and are compared by ratio. Signed parameters, such as
# temperature, are compared by difference, and only values below absolute zero are error codes.
_SIGNED_SHARE = 0.05
_SIGNED_UNITS_PER_LEVEL = 10
_ABSOLUTE_ZERO = -273.15

# A day counts as active if it has at least this fraction of the peak daily sensor count, so that
# a few sensors with incorrect clocks cannot shift the network's last active day.
_ACTIVE_SHARE = 0.1

# Each fault score is scaled so that 1 is the threshold for inspection.
FAULT_SCORES = {
    # The level has shifted by twice the baseline standard deviation of the daily residuals.
    "drifting": f"abs(shift) / (2 * {_BASELINE_SCATTER})",
    # The residual standard deviation is three times its baseline value.
    "noisy": f"log(3, greatest(recent_scatter, {_MIN_SCATTER}D) / {_BASELINE_SCATTER})",
    # The standard deviation of the level has dropped by 90%.
    "flat": "(1 - try_divide(recent_swing, swing)) / 0.9D",
    # The rate of missing and invalid values has risen by 25 percentage points.
    "invalid": "(recent_unusable - coalesce(unusable, 0)) / 0.25D",
    # There are no readings in the entire recent period.
    "silent": "silence",
}


def score_sensors(
    facts: DataFrame,
    locations: DataFrame,
    parameters: DataFrame,
    recent_days: int = 14,
    min_days: int = 7,
) -> DataFrame:
    """Return one row per sensor, scored over the network's last ``recent_days`` days.

    ``score`` is the highest of the sensor's ``FAULT_SCORES``, and ``priority`` ranks the sensors
    of each parameter starting at 1. For a score of 1 or more, ``finding`` names the fault; ``flat``
    takes precedence because it causes the others. Otherwise it is ``ok``, or ``short_history`` for
    a sensor with fewer than ``min_days`` usable baseline days, which can only be checked for the
    ``silent`` and ``invalid`` faults. ``bias`` is a concentration's recent level relative to the
    expected level, where 0.5 means 50% higher.
    """
    daily_df = _aggregate_sensor_days(facts)
    daily_df = _split_periods(
        daily_df, _find_last_active_day(daily_df), recent_days, min_days
    )
    fault_structs = ", ".join(
        f"struct({settled(f'greatest({score_expr}, 0)')} AS score, '{name}' AS symptom)"
        for name, score_expr in FAULT_SCORES.items()
    )
    scored_df = materialize(
        _compare_periods(_with_neighbour_levels(daily_df, locations))
        .join(locations.select("location_sk", "location_name"), "location_sk", "left")
        .join(
            parameters.select("parameter_sk", "parameter_code"), "parameter_sk", "left"
        )
        .selectExpr("*", f"array_max(array({fault_structs})) AS worst")
        .selectExpr("*", "-worst.score AS health")
    )
    priority_window = SlicedWindow(
        scored_df, ["parameter_sk"], ["health", "location_sk"]
    )
    return priority_window.scan(scored_df, priority=running_sum("1")).selectExpr(
        *SERIES_KEYS,
        "location_name",
        "parameter_code",
        "priority",
        "worst.score",
        f"""CASE
            WHEN worst.score < 1 THEN if(has_history, 'ok', 'short_history')
            WHEN {FAULT_SCORES['flat']} >= 1 THEN 'flat'
            ELSE worst.symptom
        END AS finding""",
        "if(signed, NULL, expm1(shift)) AS bias",
        "neighbours",
        "coupling",
        "last_day",
    )


def _aggregate_sensor_days(facts: DataFrame) -> DataFrame:
    """Compute the ``level`` of valid values and the ``unusable`` fraction per sensor and day."""
    usable_condition = is_usable("value_num")
    in_range_condition = f"{is_finite('value_num')} AND value_num > {_ABSOLUTE_ZERO}"
    daily_df = materialize(
        facts.groupBy(*SERIES_KEYS, "date_id").agg(
            F.expr(
                f"avg(log1p(value_num)) FILTER (WHERE {usable_condition}) AS logarithmic"
            ),
            F.expr(f"avg(value_num) FILTER (WHERE {in_range_condition}) AS linear"),
            F.expr(f"avg(if({usable_condition}, 1, 0)) AS usable"),
            F.expr(f"avg(if({in_range_condition}, 1, 0)) AS possible"),
        )
    )
    is_signed = F.expr(f"avg(possible - usable) > {_SIGNED_SHARE} AS signed")
    return join_group_summary(
        daily_df, daily_df.groupBy("parameter_sk").agg(is_signed), ["parameter_sk"]
    ).selectExpr(
        *SERIES_KEYS,
        "date_id",
        "signed",
        f"if(signed, linear / {_SIGNED_UNITS_PER_LEVEL}, logarithmic) AS level",
        "1 - if(signed, possible, usable) AS unusable",
    )


def _find_last_active_day(daily_df: DataFrame) -> date | None:
    sensor_counts = dict(daily_df.groupBy("date_id").count().collect())
    max_count = max(sensor_counts.values(), default=0)
    return max(
        (
            day
            for day in sensor_counts
            if sensor_counts[day] >= _ACTIVE_SHARE * max_count
        ),
        default=None,
    )


def _split_periods(
    daily_df: DataFrame, last_day: date | None, recent_days: int, min_days: int
) -> DataFrame:
    """Flag the ``recent`` days and add ``mean``, the daily level minus its baseline average."""
    sensor_window = f"OVER (PARTITION BY {', '.join(SERIES_KEYS)})"
    baseline_level = "if(recent, NULL, level)"
    return materialize(
        daily_df.withColumn("age", datediff(lit(last_day), "date_id") / recent_days)
        .selectExpr("*", "age < 1 AS recent")
        .selectExpr(
            "*",
            f"level - avg({baseline_level}) {sensor_window} AS mean",
            f"count({baseline_level}) {sensor_window} >= {min_days} AS has_history",
        )
        .withColumn("mean", F.expr("if(has_history, mean, NULL)"))
    )


def _with_neighbour_levels(daily_df: DataFrame, locations: DataFrame) -> DataFrame:
    join_keys = [*SERIES_KEYS, "date_id"]
    levels_df = daily_df.filter("mean IS NOT NULL").select(*join_keys, "mean")
    levels_df = levels_df.join(get_location_points(locations), "location_sk")
    estimates_df = with_neighbour_estimate(levels_df, ["parameter_sk"]).drop(
        "mean", "point"
    )
    return daily_df.join(estimates_df, join_keys, "left").fillna(
        0, ["neighbours", "estimate"]
    )


def _compare_periods(daily_df: DataFrame) -> DataFrame:
    """Regress each sensor on its neighbours over the baseline period and summarize both periods."""
    sensor_window = f"OVER (PARTITION BY {', '.join(SERIES_KEYS)})"
    baseline_estimate = "if(recent OR mean IS NULL, NULL, estimate)"
    slope_expr = f"""
        covar_pop({baseline_estimate}, mean) {sensor_window} / (var_pop({baseline_estimate}) {sensor_window} + {_MIN_SCATTER**2}D)"""
    residuals_df = daily_df.selectExpr(
        "*",
        f"{slope_expr} AS coupling",
        f"estimate - avg({baseline_estimate}) {sensor_window} AS surroundings",
    ).selectExpr("*", "mean - coupling * surroundings AS residual")
    metrics = {
        "scatter": "stddev(residual)",
        "swing": "stddev(mean)",
        "unusable": "avg(unusable)",
    }
    return residuals_df.groupBy(*SERIES_KEYS, "signed", "has_history").agg(
        F.expr("max(date_id) AS last_day"),
        F.expr("min(age) AS silence"),
        F.expr("max(neighbours) AS neighbours"),
        F.expr("max(coupling) AS coupling"),
        F.expr("avg(residual) FILTER (WHERE recent) AS shift"),
        *(
            F.expr(f"{expr} FILTER (WHERE NOT recent) AS {name}")
            for name, expr in metrics.items()
        ),
        *(
            F.expr(f"{expr} FILTER (WHERE recent) AS recent_{name}")
            for name, expr in metrics.items()
        ),
    )
