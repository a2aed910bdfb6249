"""Compact the small files produced by frequent runs, without changing the data."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, pmod, xxhash64

from airshed.sources.records import create_dataframe
from airshed.sources.warehouse import Partitions, Warehouse
from airshed.tables import Table

TARGET_FILE_BYTES = 128 * 1024 * 1024


def get_partition_file_stats(
    warehouse: Warehouse, table: Table, partitions: Partitions | None = None
) -> dict[int, tuple[int, int]]:
    """Return the data file count and total bytes per partition, without opening any file."""
    table_path = warehouse.path(table)
    partition_col = table.partitioning.column
    existing_partitions = warehouse.partitions(table)
    if partitions is not None:
        existing_partitions &= set(partitions)
    if not existing_partitions:
        return {}
    paths = [
        f"{table_path}/{partition_col}={partition}" for partition in existing_partitions
    ]
    files_df = warehouse.spark.read.load(paths, "binaryFile", basePath=table_path)
    stats_df = files_df.groupBy(partition_col).agg(count("*"), F.sum("length"))
    return {
        partition: (num_files, num_bytes)
        for partition, num_files, num_bytes in stats_df.collect()
    }


def compact(
    warehouse: Warehouse,
    table: Table,
    partitions: Partitions | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> set[int]:
    """Rewrite partitions as sorted files of about ``target_bytes`` and return those rewritten.

    Partitions whose files already average about half the target size are skipped. The old files
    are kept until the compacted ones are fully written.
    """
    target_file_counts = {
        partition: ceil(num_bytes / target_bytes)
        for partition, (num_files, num_bytes) in get_partition_file_stats(
            warehouse, table, partitions
        ).items()
        if num_files > ceil(2 * num_bytes / target_bytes)
    }
    single_file_partitions = {
        partition
        for partition, num_files in target_file_counts.items()
        if num_files == 1
    }
    if single_file_partitions:
        df = warehouse.read(table, single_file_partitions)
        df = df.repartition(
            len(single_file_partitions), expr(table.partitioning.expression)
        )
        warehouse.replace(table, df, single_file_partitions, balance=False)
    for partition in target_file_counts.keys() - single_file_partitions:
        df = warehouse.read(table, [partition])
        df = df.repartitionByRange(
            target_file_counts[partition], *table.sort, *table.key
        )
        warehouse.replace(table, df, [partition], balance=False)
    return set(target_file_counts)


def append_by_day(
    warehouse: Warehouse, table: Table, df: DataFrame, file_rows: int = 1_000_000
) -> None:
    """Append rows in separate files per day, matching the layout that daily runs produce.

    The table must have a daily grain. Days with more than ``file_rows`` rows span multiple files.
    """
    day_col = expr(f"unix_date({table.partitioning.grain})")
    num_tasks, task_ranges = 0, []
    for epoch_day, row_count in df.groupBy(day_col).count().collect():
        task_ranges.append(
            {
                "_day": epoch_day,
                "_first": num_tasks,
                "_tasks": ceil(row_count / file_rows),
            }
        )
        num_tasks += task_ranges[-1]["_tasks"]
    if task_ranges:
        task_ranges_df = create_dataframe(
            warehouse.spark, dict.fromkeys(task_ranges[0], "bigint"), task_ranges
        )
        task_id = col("_first") + pmod(xxhash64(*table.key), "_tasks")
        repartitioned_df = df.join(
            task_ranges_df, day_col == col("_day")
        ).repartitionById(num_tasks, task_id.cast("int"))
        warehouse.append(table, repartitioned_df)
