"""A warehouse is a folder of partitioned Parquet tables, with one writer at a time.

Each write is one Spark job and becomes visible only when that job commits. Writes are not atomic
across tables; instead, every job orders its writes so that a rerun recovers from a partial failure.
"""

import logging
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from airshed.operators.incremental import anti_join_null_safe
from airshed.runtime import files
from airshed.runtime.scratch import ScratchDir, observe_metrics
from airshed.runtime.session import configure
from airshed.sources.notes import MetadataStore
from airshed.tables import Partitioning, Table

log = logging.getLogger(__name__)

Partitions = Collection[int]
RowSelector = Callable[[DataFrame], DataFrame]

# Hex fingerprints make up most of a reading's size. Zstd halves them, which Snappy cannot.
CODEC = "zstd"

# Value of the placeholder partition that stores the schema of an empty table.
_NO_ROWS = -1


@dataclass(frozen=True)
class WriteResult:
    """The number of rows written and the partitions they were written to."""

    rows: int = 0
    partitions: frozenset[int] = frozenset()


def build_partition_filter(partition_expr: str, partitions: Partitions | None) -> str:
    """Build a SQL predicate that matches the given partitions; ``None`` matches all of them."""
    if partitions is None:
        return "true"
    return (
        f"{partition_expr} IN ({_format_partitions(partitions)})"
        if partitions
        else "false"
    )


def collect_partitions(table: Table, df: DataFrame) -> set[int]:
    """Return the partitions of ``table`` that the rows of ``df`` belong to."""
    return {
        row[0]
        for row in df.selectExpr(table.partitioning.expression).distinct().collect()
    }


def get_load_index_table(table: Table) -> Table:
    """Return the index table that lists the loads in each partition of ``table``."""
    partition_column = table.partitioning.column
    columns = {"load_id": "string", partition_column: "int"}
    partitioning = Partitioning(partition_column, partition_column, partition_column)
    return Table(
        "svc", f"{table.name}_loads", columns, (*columns,), partitioning, ("load_id",)
    )


def _format_partitions(partitions: Partitions) -> str:
    return ",".join(f"{partition:d}" for partition in sorted(partitions))


class Warehouse:
    """Typed reads and writes of the tables under ``root``.

    A missing table reads as empty and is created with its declared schema on the first write.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = root.rstrip("/")

    def path(self, table: Table) -> str:
        """Return the path of the table's folder."""
        return f"{self.root}/{table.layer}/{table.name}"

    def scratch(self) -> ScratchDir:
        """Return a new scratch directory for intermediate data, using the same codec as tables."""
        return ScratchDir(self.spark, CODEC)

    def has(self, table: Table) -> bool:
        """Return whether the table has ever been written."""
        return files.exists(self.spark, self.path(table))

    def partitions(self, table: Table) -> set[int]:
        """Return the table's partition values, parsed from its folder names."""
        prefix = f"{table.partitioning.column}="
        names = files.list_child_names(self.spark, self.path(table))
        partition_values = {
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        }
        return partition_values - {_NO_ROWS}

    def read(self, table: Table, partitions: Partitions | None = None) -> DataFrame:
        """Read the table's current rows. If ``partitions`` is given, no other folder is listed."""
        folder = self.path(table)
        partition_column = table.partitioning.column
        pattern = (
            folder
            if partitions is None
            else f"{folder}/{partition_column}={{{_format_partitions(partitions)}}}"
        )
        if not files.exists(self.spark, pattern):
            return table.empty(self.spark)
        schema = (
            table.schema
            if partition_column in table.columns
            else f"{table.schema}, {partition_column} int"
        )
        df = self.spark.read.schema(schema).option("basePath", folder).parquet(pattern)
        return df.filter(
            build_partition_filter(partition_column, partitions)
        ).selectExpr(*table.columns)

    def search(self, table: Table, partitions: Partitions | None) -> DataFrame:
        """Like ``read``, for lookups where ``partitions`` is only a partition pruning hint."""
        return self.read(table, partitions)

    def as_sql(self, table: Table) -> str:
        """Return a SQL relation that refreshes the table's file listing on every query."""
        return f"parquet.`{self.path(table)}`"

    def create(self, table: Table) -> None:
        """Write a schema-only file, which ``as_sql`` requires, if the table has no partitions."""
        if not files.exists(
            self.spark, f"{self.path(table)}/{table.partitioning.column}=*"
        ):
            self._clear(table, _NO_ROWS)

    def locate(self, table: Table, load_selector: RowSelector) -> set[int]:
        """Return a serial table's partitions that contain loads selected by a filter or semi-join.

        The lookup uses the table's load index, so no other partition is listed or opened.
        """
        self.index_loads(table)
        return collect_partitions(
            get_load_index_table(table),
            load_selector(self.read(get_load_index_table(table))),
        )

    def index_loads(self, table: Table) -> None:
        """Incrementally update a serial table's load index from the partitions that changed."""
        index_table = get_load_index_table(table)
        partitioning = table.partitioning
        with self.changes(table, index_table) as changed_partitions:
            changed_df = self.read(table, changed_partitions)
            entries_df = changed_df.selectExpr(
                "load_id", f"{partitioning.expression} AS {partitioning.column}"
            )
            self.replace(index_table, entries_df.distinct(), changed_partitions)

    def find(self, table: Table, load_selector: RowSelector) -> DataFrame:
        """Read the loads selected by a filter or semi-join, scanning only their partitions."""
        return load_selector(self.read(table, self.locate(table, load_selector)))

    @contextmanager
    def changes(self, table: Table, derived_table: Table) -> Iterator[set[int] | None]:
        """Yield the partitions of a serial table written since ``derived_table`` was last synced.

        ``None`` means all partitions. ``derived_table`` is marked as synced unless the block raises.
        """
        with self._notes(table).catching_up(derived_table.name) as changed_partitions:
            yield changed_partitions

    def highest_key(self, table: Table) -> int:
        """Return a serial table's key high-water mark (at least 0), including deleted rows."""
        return self._notes(table).highest_key

    def append(self, table: Table, df: DataFrame) -> WriteResult:
        """Append rows without an extra shuffle, creating partitions as needed."""
        return self._store(table, df.selectExpr(*table.conformed), "append", ())

    def replace(
        self,
        table: Table,
        df: DataFrame,
        partitions: Partitions | None = None,
        balance: bool = True,
    ) -> WriteResult:
        """Overwrite the given partitions, or the whole table, with ``df``.

        ``df`` may be computed from those partitions: the old files remain until the new ones are
        complete. A row from any other partition fails the write, as it would overwrite that one.
        If ``balance`` is false, the caller's distribution of rows across tasks is preserved.
        """
        if partitions is not None and not partitions:
            return WriteResult()
        partition_column = table.partitioning.column
        error_expr = f"raise_error('a row lies outside the partitions of {table.name} being replaced')"
        validated_col = expr(
            f"if({build_partition_filter(partition_column, partitions)}, {partition_column}, {error_expr})"
        )
        df = df.selectExpr(*table.conformed).withColumn(partition_column, validated_col)
        if balance:
            rebalance_key = expr(
                table.partitioning.grain or f"xxhash64({', '.join(table.key)})"
            )
            df = (
                df.withColumn("_grain", rebalance_key)
                .hint("rebalance", "_grain")
                .drop("_grain")
            )
        result = self._store(table, df, "overwrite", partitions)
        self._replaced(table, partitions)
        return result

    def upsert(
        self, table: Table, updates_df: DataFrame, partitions: Partitions | None = None
    ) -> WriteResult:
        """Insert new rows and replace existing rows that have the same key.

        Only the ``partitions`` that contain an old or new version of a row are rewritten. If not
        given, they are found by scanning the table's keys. ``updates_df`` is read several times.
        """
        key_columns = list(table.key)
        updates_df = updates_df.selectExpr(*table.columns)
        if not self.has(table):
            return self.replace(table, updates_df)
        if partitions is None:
            outdated_df = self.read(table).join(updates_df, key_columns, "left_semi")
            partitions = collect_partitions(table, updates_df.unionByName(outdated_df))
        unchanged_df = anti_join_null_safe(
            self.read(table, partitions), updates_df, key_columns
        )
        return self.replace(table, unchanged_df.unionByName(updates_df), partitions)

    def delete(
        self, table: Table, keys_df: DataFrame, partitions: Partitions | None = None
    ) -> WriteResult:
        """Delete the rows that match a row of ``keys_df`` on all of its columns.

        Only the ``partitions`` that contain matches are rewritten; they are looked up if not given.
        """
        if not self.has(table):
            return WriteResult()
        join_keys = keys_df.columns
        if partitions is None:
            partitions = collect_partitions(
                table, self.read(table).join(keys_df, join_keys, "left_semi")
            )
        remaining_df = self.read(table, partitions).join(
            keys_df, join_keys, "left_anti"
        )
        return self.replace(table, remaining_df, partitions)

    def _store(
        self,
        table: Table,
        df: DataFrame,
        mode: str,
        replaced_partitions: Partitions | None,
    ) -> WriteResult:
        """Write ``df``, clear ``replaced_partitions`` that received no rows, and update metadata."""
        metadata = self._notes(table) if table.serial else None
        if metadata:
            metadata.begin_write()
        result, highest_key = self._write(table, df, mode)
        stale_partitions = (
            self.partitions(table) - result.partitions if mode == "overwrite" else set()
        )
        if replaced_partitions is not None:
            stale_partitions &= set(replaced_partitions)
        for partition in stale_partitions:
            self._clear(table, partition)
        if metadata:
            metadata.end_write(result.partitions | stale_partitions, highest_key)
        return result

    def _write(
        self, table: Table, df: DataFrame, mode: str
    ) -> tuple[WriteResult, int | None]:
        partition_column = table.partitioning.column
        # Collect metrics in the write stage, where a retried task is counted only once.
        df, observation = observe_metrics(
            df,
            written="count(*)",
            labels=f"collect_set({partition_column})",
            highest=f"max({table.key[0] if table.serial else 'NULL'})",
        )
        (
            df.sortWithinPartitions(partition_column, *table.sort)
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(
                self.path(table),
                mode=mode,
                partitionBy=partition_column,
                compression=CODEC,
            )
        )
        metrics = observation.get
        log.info("%s: %s of %d rows", table.name, mode, metrics["written"])
        return (
            WriteResult(metrics["written"], frozenset(metrics["labels"])),
            metrics["highest"],
        )

    def _clear(self, table: Table, partition: int) -> None:
        partition_column = table.partitioning.column
        empty_df = table.empty(self.spark).drop(partition_column)
        empty_df.write.parquet(
            f"{self.path(table)}/{partition_column}={partition}", mode="overwrite"
        )

    def _notes(self, table: Table) -> MetadataStore:
        """Load a serial table's metadata, rebuilding it by a table scan if missing or invalid."""
        metadata = MetadataStore(self.spark, f"{self.root}/notes/{table.name}")
        if metadata.are_void:
            (key_column,) = table.key
            max_key_df = (
                self.read(table)
                .filter(f"{key_column} > {metadata.highest_key}")
                .agg(F.max(key_column))
            )
            metadata.end_write(
                (), max_key_df.collect()[0][0] if self.has(table) else None
            )
        return metadata

    def _replaced(self, table: Table, partitions: Partitions | None) -> None:
        """Hook called after the given partitions, or the whole table, have been overwritten."""
