"""Read-only exports: a folder with one ``<table>.parquet`` file or folder per table."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from airshed.runtime.files import exists
from airshed.runtime.scratch import ScratchDir
from airshed.sources.warehouse import (
    Partitions,
    RowSelector,
    Warehouse,
    build_partition_filter,
    collect_partitions,
)
from airshed.tables import CLEAN, CORE_TABLES, INPUT_TABLES, LAYERS, RAW, Table


def _get_table_path(folder: str, table: Table) -> str:
    return f"{folder.rstrip('/')}/{table.name}.parquet"


def _is_warehouse(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder.rstrip('/')}/{{{','.join(LAYERS)}}}")


def read_export(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    """Read the given tables with their declared schemas, filling missing columns with null.

    ``folder`` can also be a warehouse root.
    """
    warehouse = Warehouse(spark, folder)
    if _is_warehouse(spark, folder):
        return [warehouse.read(table) for table in tables]
    return [
        spark.read.schema(table.schema).parquet(_get_table_path(folder, table))
        for table in tables
    ]


def export_as_sql(spark: SparkSession, folder: str, table: Table) -> str:
    """Return a SQL relation like ``Warehouse.as_sql``, for an export or a read-only warehouse."""
    warehouse = Warehouse(spark, folder)
    source = f"parquet.`{_get_table_path(folder, table)}`"
    if _is_warehouse(spark, folder):
        if warehouse.partitions(table):
            return warehouse.as_sql(table)
        source = f"({table.no_rows})"
    return f"(SELECT {', '.join(table.conformed)} FROM {source})"


def import_export(warehouse: Warehouse, folder: str) -> dict[str, int]:
    """Copy the exported tables that are missing from the warehouse and return their row counts."""
    spark = warehouse.spark
    row_counts = {
        table: warehouse.replace(table, *read_export(spark, folder, table)).rows
        for table in (*CORE_TABLES, *INPUT_TABLES)
        if exists(spark, _get_table_path(folder, table))
        and not warehouse.partitions(table)
    }
    for table in row_counts.keys() & {RAW, CLEAN}:
        warehouse.index_loads(table)
    return {table.name: row_count for table, row_count in row_counts.items()}


class Sandbox(Warehouse):
    """A temporary warehouse seeded with selected tables from an export.

    Jobs run against it exactly as against a real warehouse. Exported rows are read in place, and
    all writes go to a scratch directory that lasts for the lifetime of the application.
    """

    def __init__(self, spark: SparkSession, folder: str, tables: Iterable[Table] = ()):
        super().__init__(spark, ScratchDir(spark).folder)
        tables = list(tables)
        self._exported = dict(zip(tables, read_export(spark, folder, *tables)))

    def has(self, table: Table) -> bool:
        """Return whether the table was seeded from the export or has been written."""
        return table in self._exported or super().has(table)

    def read(self, table: Table, partitions: Partitions | None = None) -> DataFrame:
        """Read the exported rows that have not been overwritten, plus any rows written since."""
        if table not in self._exported:
            return super().read(table, partitions)
        df = self._exported[table]
        if partitions is not None:
            df = df.filter(
                build_partition_filter(table.partitioning.expression, partitions)
            )
        return (
            df.unionByName(super().read(table, partitions))
            if super().has(table)
            else df
        )

    def search(self, table: Table, partitions: Partitions | None) -> DataFrame:
        """Read a table for a lookup. Exported tables are unpartitioned, so they get a full scan."""
        return self.read(table, None if table in self._exported else partitions)

    def find(self, table: Table, load_selector: RowSelector) -> DataFrame:
        """Return the rows of the selected loads, using a full scan for exported tables."""
        return (
            load_selector(self.read(table))
            if table in self._exported
            else super().find(table, load_selector)
        )

    def locate(self, table: Table, load_selector: RowSelector) -> set[int]:
        """Return the partitions that contain the selected loads.

        Exported tables have no load index and are scanned, as building one would take the same scan.
        """
        if table in self._exported:
            return collect_partitions(table, self.find(table, load_selector))
        return super().locate(table, load_selector)

    def index_loads(self, table: Table) -> None:
        """Update the load index, unless the table was seeded from the export."""
        if table not in self._exported:
            super().index_loads(table)

    def _replaced(self, table: Table, partitions: Partitions | None) -> None:
        if table in self._exported:
            is_replaced = build_partition_filter(
                table.partitioning.expression, partitions
            )
            self._exported[table] = self._exported[table].filter(f"NOT ({is_replaced})")
