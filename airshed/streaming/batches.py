"""Helpers for streaming stored tables and processing their micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from airshed.sources.warehouse import Warehouse
from airshed.tables import Table


def watch(
    spark: SparkSession, folder: str, table: Table, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive under a folder, using the table's schema."""
    reader = spark.readStream.schema(table.schema).option("recursiveFileLookup", True)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def checkpoint(warehouse: Warehouse, job_name: str) -> str:
    """Return the checkpoint location of the named streaming job."""
    return f"{warehouse.root}/checkpoints/{job_name}"


def for_each_batch(
    warehouse: Warehouse,
    job_name: str,
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Return a ``foreachBatch`` writer that calls ``handler`` and checkpoints under ``job_name``."""
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint(warehouse, job_name))
        .foreachBatch(handler)
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data and then stop, as one run of a scheduled streaming job."""
    writer.trigger(availableNow=True).start().awaitTermination()
