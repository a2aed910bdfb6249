"""Clustering of stations by their diurnal profiles."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from airshed.analytics.measures import compute_means
from airshed.functions.calendar import hour_of_day
from airshed.functions.values import settled
from airshed.operators.kmeans import with_clusters
from airshed.runtime.scratch import materialize


def compute_daily_profiles(readings: DataFrame) -> DataFrame:
    """Return ``peak_hour`` and ``profile`` for each location with a mean for all 24 UTC hours.

    The profile is the hourly means divided by their average, which normalizes for overall level.
    """
    return (
        compute_means(
            readings, "location_sk", f"{hour_of_day('measured_at_utc')} AS hour"
        )
        .groupBy("location_sk")
        .agg(
            expr("sort_array(collect_list(struct(hour, mean))).mean AS means"),
            expr("avg(mean) AS level"),
            expr(f"min_by(hour, struct(-{settled('mean')}, hour)) AS peak_hour"),
        )
        .filter("size(means) = 24 AND level > 0")
        .selectExpr(
            "location_sk",
            "peak_hour",
            "transform(means, mean -> round(mean / level, 9)) AS profile",
        )
    )


def cluster_stations(readings: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Run k-means on the daily profiles and assign a ``cluster`` to each location that has one."""
    return with_clusters(
        materialize(compute_daily_profiles(readings)), "profile", n_clusters
    ).drop("profile")
