"""Find frequent values in a single pass with bounded memory (Misra and Gries, 1982)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from airshed.runtime.scratch import ScratchDir


def find_frequent_values(
    df: DataFrame, min_support: float, max_error: float
) -> DataFrame:
    """Find the strings whose relative frequency among non-null values is at least ``min_support``.

    ``df`` must have a single column. Returns each ``value``, an ``estimate`` of its count and the
    exact ``total``. Estimates never overcount and undercount by at most ``max_error * total``, so
    values with a frequency as low as ``min_support - max_error`` may also be returned. Each task
    emits at most ``1 / max_error`` counters, regardless of input cardinality.
    """
    max_counters = int(1 / max_error)

    # Nested so that it is serialized with the task and executors do not need this package.
    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        values = pa.array([], pa.string())
        counts = np.zeros(0, np.int64)
        row_count = 0
        for batch in batches:
            row_count += batch.num_rows
            encoded = pa.concat_arrays(
                [values, batch[0].cast(pa.string())]
            ).dictionary_encode()
            merged = np.bincount(encoded.indices.to_numpy())
            merged[: len(counts)] += counts - 1
            if len(merged) > max_counters:
                merged -= np.partition(merged, -max_counters - 1)[-max_counters - 1]
            values = encoded.dictionary.filter(merged > 0)
            counts = merged[merged > 0]
        # Append a null sentinel that holds the partition's row count.
        values = pa.concat_arrays([values, pa.nulls(1, pa.string())])
        yield pa.record_batch(
            [values, np.append(counts, row_count)], names=["value", "estimate"]
        )

    summaries, metrics = ScratchDir(df.sparkSession).measure(
        df.dropna().mapInArrow(summarize_partition, "value string, estimate bigint"),
        total="coalesce(sum(if(value IS NULL, estimate, 0)), 0)",
    )
    return (
        summaries.filter("value IS NOT NULL")
        .groupBy("value")
        .agg(expr("sum(estimate) AS estimate"))
        .filter(f"estimate >= {(min_support - max_error) * metrics['total']}D")
        .selectExpr("*", f"{metrics['total']}L AS total")
    )
