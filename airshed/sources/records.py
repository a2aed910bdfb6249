"""Build small DataFrames from driver-side records, such as log entries and counts."""

from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}


def create_dataframe(
    spark: SparkSession,
    column_types: Mapping[str, str],
    rows: Sequence[Mapping[str, Any]],
) -> DataFrame:
    """Create a single-partition DataFrame with the given column types; missing values are null.

    The data is passed to Spark as an Arrow table, so reading it does not need a Python worker.
    """
    schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in column_types.items()]
    )
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema)).coalesce(1)
