"""Estimate a DataFrame's input size without running a Spark job."""

from pyspark.sql import DataFrame

# Spark's minimum split size is 4 MiB, so below this many bytes per core, half the cores are idle.
_BYTES_TO_OCCUPY_A_CORE = 2 * 1024 * 1024


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the total on-disk size of the sources of ``df``, or a very large value if unknown."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())
    )


def repartition_small_input(df: DataFrame, *key_columns: str) -> DataFrame:
    """Repartition a small, highly compressed input across all cores before expensive per-row work.

    ``key_columns`` uniquely identify a row. Larger inputs have enough splits and are not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if estimate_input_bytes(df) >= num_cores * _BYTES_TO_OCCUPY_A_CORE:
        return df
    return df.repartition(num_cores, *key_columns)
