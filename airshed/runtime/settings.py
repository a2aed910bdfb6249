"""Tuning settings, read from the Spark session so that they can be set with ``--conf``.

They only control how work is partitioned and never affect results.
"""

from pyspark.sql import SparkSession

TASK_ROWS = "spark.airshed.taskRows"
SORT_ROWS = "spark.airshed.sortRows"


def get_task_rows(spark: SparkSession) -> int:
    """Return the target number of graph edges or candidate pairs per task."""
    return int(spark.conf.get(TASK_ROWS, "100000"))


def get_sort_rows(spark: SparkSession) -> int:
    """Return the average row count per task above which a window sort uses more tasks."""
    return int(spark.conf.get(SORT_ROWS, "500000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
