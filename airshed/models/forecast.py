"""Forecast the next day's mean at each location."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from airshed.models.training import correct_baseline
from airshed.sources.warehouse import Warehouse

# Log-scale differences between the previous day's mean and other levels. All are available by the
# end of that day.
FEATURES = {
    "bias": "1",
    "against_history": "history - log1p(baseline)",
    "against_week": "week - log1p(baseline)",
    "against_own_typical_hour": "eve.typical - log1p(baseline)",
    "against_own_last_reading": "eve.closing - log1p(baseline)",
    "rise": "coalesce(log1p(baseline) - earlier, 0)",
}


def forecast_next_day(
    warehouse: Warehouse, model_name: str, readings: DataFrame, test_days: int = 14
) -> DataFrame:
    """Train on one parameter's usable facts and forecast the last ``test_days`` days.

    Returns each test day that has both its own mean (``actual``) and the previous day's mean
    (``previous``), which serves as the baseline. A ``forecast`` uses only data from earlier days.
    """
    (last_day,) = readings.selectExpr("coalesce(max(unix_date(date_id)), 0)").collect()[
        0
    ]
    daily_df = readings.groupBy("location_sk", "date_id").agg(
        expr("avg(value_num) AS actual"),
        expr("avg(log1p(value_num)) AS typical"),
        expr("log1p(max_by(value_num, struct(measured_at_utc, fact_id))) AS closing"),
    )
    window_spec = "PARTITION BY location_sk ORDER BY unix_date(date_id)"
    trailing_mean_template = (
        f"avg(log1p(actual)) OVER ({window_spec} RANGE BETWEEN {{}} AND 1 PRECEDING)"
    )
    examples = (
        daily_df.selectExpr(
            "location_sk",
            "date_id",
            "actual",
            f"lag(struct(date_id, actual, typical, closing)) OVER ({window_spec}) AS eve",
            f"lag(log1p(actual), 2) OVER ({window_spec}) AS earlier",
            f"{trailing_mean_template.format('7 PRECEDING')} AS week",
            f"{trailing_mean_template.format('UNBOUNDED PRECEDING')} AS history",
            f"unix_date(date_id) > {last_day - test_days} AS held_out",
        )
        .filter("eve.date_id = date_id - 1")
        .selectExpr("*", "eve.actual AS baseline")
    )
    return (
        correct_baseline(warehouse, model_name, examples, FEATURES)
        .filter("held_out")
        .selectExpr(
            "location_sk",
            "date_id",
            "baseline AS previous",
            "actual",
            "predicted AS forecast",
        )
    )
