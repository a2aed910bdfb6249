"""Jobs and reports exposed as functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` is a warehouse, or an export with one ``<table>.parquet`` per table, and is never
modified. Jobs write to a ``Sandbox``, so these functions are dry runs that preview a job's results.
Each module has a companion ``<module>_sql`` with the equivalent DuckDB SQL.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from airshed.queries import (
    estimates,
    loading,
    pages,
    quality,
    reports,
    runs,
    series,
    serving,
    spatial,
    staging,
    steps,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_JOB_MODULES = (staging, pages, loading, runs, steps, serving, streams)
_REPORT_MODULES = (quality, series, reports, spatial, estimates)


def get_queries_by_name() -> dict[str, Query]:
    """Return the public functions of the job and report modules, keyed by name."""
    return {
        name: function
        for module in (*_JOB_MODULES, *_REPORT_MODULES)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
