"""Serving-layer queries for BI tools and maintenance of the underlying tables."""

from dataclasses import replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from airshed.functions.identifiers import fingerprint
from airshed.functions.values import is_usable
from airshed.plans import compaction, corrections, maintenance, serving
from airshed.plans.star import load_star
from airshed.runtime.scratch import materialize
from airshed.runtime.session import run_concurrently
from airshed.sources.export import Sandbox, export_as_sql, read_export
from airshed.sources.records import create_dataframe
from airshed.sources.warehouse import Warehouse
from airshed.tables import (
    CLEAN,
    DAILY_AGG,
    DIM_DATE,
    DIM_LOCATION,
    DIM_PARAMETER,
    FACT,
    RAW,
    REGISTRY,
    STAR_TABLES,
    Table,
    by_month,
)


def fact_month_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the facts partitioned by calendar month and return per-partition statistics."""
    warehouse = Sandbox(spark, data_dir)
    warehouse.replace(FACT, *read_export(spark, data_dir, FACT))
    return serving.describe_month_partitions(warehouse.read(FACT))


def fact_wide_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and return the view joining facts to the date, location and parameter dimensions."""
    query = serving.wide_query(partial(export_as_sql, spark, data_dir))
    serving.define_view(spark, serving.WIDE_VIEW, query)
    return spark.table(serving.WIDE_VIEW)


def wide_view_across_writes(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 12, 25),
    last_day: date = date(2025, 1, 20),
) -> DataFrame:
    """Report on a date range through one view as a separate writer loads, retracts and compacts."""
    writer = Sandbox(spark, data_dir, [REGISTRY, CLEAN])
    view_name = f"{serving.WIDE_VIEW}_dry_run"
    exported_tables = zip(STAR_TABLES, read_export(spark, data_dir, *STAR_TABLES))
    run_concurrently(
        spark, *(partial(writer.replace, table, df) for table, df in exported_tables)
    )
    reader = Warehouse(spark, writer.root)
    for table in STAR_TABLES:
        reader.create(table)
    serving.define_view(spark, view_name, serving.wide_query(reader.as_sql))

    def build_report(stage: str) -> DataFrame:
        return materialize(
            spark.table(view_name)
            .filter(col("date_id").between(first_day, last_day))
            .groupBy(lit(stage).alias("stage"), "date_id", "parameter_code")
            .agg(
                expr("count(*) AS readings"),
                expr("count(DISTINCT location_name) AS locations"),
                expr(
                    f"avg(value_num) FILTER (WHERE {is_usable('value_num')}) AS value_avg"
                ),
            )
        )

    reports = [build_report("stored")]
    load_star(writer)
    reports.append(build_report("loaded"))
    maintenance.retract_failed_loads(writer)
    reports.append(build_report("retracted"))
    compaction.compact(writer, FACT)
    return reduce(DataFrame.union, [*reports, build_report("compacted")])


def wide_view_date_range(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 12, 25),
    last_day: date = date(2025, 1, 5),
) -> DataFrame:
    """Write the facts partitioned by month, then query a date range with partition pruning."""
    warehouse = Sandbox(spark, data_dir, [DIM_DATE, DIM_LOCATION, DIM_PARAMETER])
    warehouse.replace(FACT, *read_export(spark, data_dir, FACT))
    return serving.read_wide_view_between(warehouse, first_day, last_day)


def daily_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily rollup at query time, so it is never stale."""
    return serving.daily_rollup(
        *read_export(spark, data_dir, FACT, DIM_LOCATION, DIM_PARAMETER)
    )


def daily_agg_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh the daily rollup table and return its rows."""
    warehouse = Sandbox(spark, data_dir, [FACT, DIM_LOCATION, DIM_PARAMETER])
    serving.refresh_daily_rollup(warehouse)
    return warehouse.read(DAILY_AGG)


def daily_agg_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the rollup, load the star schema, then refresh only the months with new facts."""
    warehouse = Sandbox(spark, data_dir, [CLEAN, *STAR_TABLES])
    serving.refresh_stale_months(warehouse)
    load_star(warehouse)
    serving.refresh_stale_months(warehouse)
    return warehouse.read(DAILY_AGG)


def load_retraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete clean rows and facts of ``failed`` loads; return removed and kept counts by month."""
    return maintenance.retract_failed_loads(
        Sandbox(spark, data_dir, [REGISTRY, CLEAN, FACT])
    )


def table_compaction(
    spark: SparkSession, data_dir: str, target_bytes: int = compaction.TARGET_FILE_BYTES
) -> DataFrame:
    """Write the raw, clean and fact tables as one file per day, then compact each month partition.

    Returns each month's file counts before and after compaction, and its final row count and checksum.
    """
    warehouse = Sandbox(spark, data_dir)

    def compact_and_report(table: Table, content_col: str) -> DataFrame:
        (df,) = read_export(spark, data_dir, table)
        table = replace(table, partitioning=by_month(table.partitioning.grain))
        compaction.append_by_day(warehouse, table, df)
        stats_before = compaction.get_partition_file_stats(warehouse, table)
        compaction.compact(warehouse, table, target_bytes=target_bytes)
        stats_after = compaction.get_partition_file_stats(warehouse, table)
        stat_cols = ("month_id", "files_before", "bytes_before", "files_after")
        file_stats = [
            dict(zip(stat_cols, (month, *stats_before[month], stats_after[month][0])))
            for month in stats_before
        ]
        row_hash = fingerprint(f"string({table.key[0]})", "load_id", content_col)
        row_stats_df = (
            warehouse.read(table)
            .groupBy(expr(f"{table.partitioning.expression} AS month_id"))
            .agg(
                expr("count(*) AS row_count"),
                expr(f"size(collect_set({table.partitioning.grain})) AS days"),
                expr(f"sum(bigint(conv(left({row_hash}, 8), 16, 10))) AS checksum"),
            )
        )
        report_df = row_stats_df.join(
            create_dataframe(spark, dict.fromkeys(stat_cols, "bigint"), file_stats),
            "month_id",
        )
        return report_df.selectExpr(
            f"'{table.name}' AS table_name", *stat_cols, *row_stats_df.columns[1:]
        )

    content_cols = {RAW: "payload", CLEAN: "dedup_key", FACT: "fact_dedup_key"}
    reports = run_concurrently(
        spark, *(partial(compact_and_report, *entry) for entry in content_cols.items())
    )
    return reduce(DataFrame.union, reports)


def location_member_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate location members and deduplicate their facts; return one row per member."""
    return maintenance.merge_duplicate_locations(
        Sandbox(spark, data_dir, [DIM_LOCATION, FACT])
    )


def corrected_readings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the current value per station, parameter and timestamp, then upsert the clean rows."""
    warehouse = Sandbox(spark, data_dir, [FACT, DIM_LOCATION, DIM_PARAMETER, CLEAN])
    corrections.rebuild_current_values(warehouse)
    corrections.merge_readings(warehouse, warehouse.read(CLEAN))
    return warehouse.read(corrections.CURRENT_VALUES)
