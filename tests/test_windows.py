"""Test that window function parallelism scales with input size."""

from airshed.analytics.series import compute_rolling_means
from tests.support import session_settings, collect_sorted


def test_rows_per_task_stay_bounded_as_fact_table_grows(spark):
    series_count = 50 * spark.sparkContext.defaultParallelism
    facts_df = spark.range(series_count * 48).selectExpr(
        "id AS fact_id",
        "id div 48 AS location_sk",
        "id div 48 % 2 AS parameter_sk",
        "timestamp_seconds(id % 48 * 3600) AS measured_at_utc",
        "2D AS value_num",
    )
    with session_settings(spark, {"spark.airshed.sortRows": "1500"}):
        actual = collect_sorted(
            compute_rolling_means(facts_df),
            "fact_id",
            "samples",
            "mean",
            "spark_partition_id()",
        )
    assert [row[1:3] for row in actual] == [
        (min(hour + 1, 24), 2.0) for hour in range(48)
    ] * series_count
    partition_ids = [row[3] for row in actual]
    assert max(map(partition_ids.count, set(partition_ids))) < 1200
