"""Serving layer for BI tools: the wide view and the materialized daily rollup."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from airshed.functions.calendar import month_id
from airshed.plans.ledger import current_runs_query, task_log_query
from airshed.sources.warehouse import Partitions, Warehouse, WriteResult
from airshed.tables import (
    CORE_TABLES,
    DAILY_AGG,
    DIM_DATE,
    DIM_LOCATION,
    DIM_PARAMETER,
    FACT,
    RUN_EVENTS,
    RUNS,
    STAR_TABLES,
    Table,
)

WIDE_VIEW = "vw_fact_measurement"


def wide_query(resolve_table: Callable[[Table], str]) -> str:
    """Build SQL joining facts to the date, location and parameter dimensions, excluding orphans.

    ``resolve_table`` maps each table to its SQL relation. The month condition in the date join does
    not affect results, but lets Spark prune fact partitions when filtering by date, year or month.
    """
    return f"""
        SELECT measured_at_utc, value_num, d.date_id, year, month, day, location_sk, location_name,
            latitude, longitude, parameter_code, unit_default, load_id
        FROM {resolve_table(FACT)} f
        JOIN {resolve_table(DIM_DATE)} d ON f.date_id = d.date_id AND f.month_id = {month_id("d.date_id")}
        JOIN {resolve_table(DIM_PARAMETER)} USING (parameter_sk)
        JOIN {resolve_table(DIM_LOCATION)} USING (location_sk)"""


def build_wide_view(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    """Build the wide view for only the given facts."""
    dataframes = {
        table.name: warehouse.read(table) for table in STAR_TABLES if table != FACT
    }
    dataframes[FACT.name] = facts.selectExpr(*FACT.conformed)
    return warehouse.spark.sql(
        wide_query(lambda table: f"{{{table.name}}}"), **dataframes
    )


def read_wide_view_between(
    warehouse: Warehouse, start_date: date, end_date: date
) -> DataFrame:
    """Read the wide view for an inclusive date range, listing only overlapping month partitions."""
    start_month, end_month = (
        day.year * 12 + day.month - 1 for day in (start_date, end_date)
    )
    months = [
        index // 12 * 100 + index % 12 + 1
        for index in range(start_month, end_month + 1)
    ]
    facts = warehouse.read(FACT, months).filter(
        col("date_id").between(start_date, end_date)
    )
    return build_wide_view(warehouse, facts)


def define_view(spark: SparkSession, name: str, query: str) -> None:
    """Create a temporary view from SQL text, so each query against it sees the current files."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}")


def publish_views(warehouse: Warehouse) -> None:
    """Register temporary views for the core tables, current runs, task log and wide view.

    The views reflect subsequent writes from any writer. Missing tables are created empty.
    """
    resolve_table, views = warehouse.as_sql, {}
    for table in CORE_TABLES:
        warehouse.create(table)
        views[table.name] = (
            f"SELECT {', '.join(table.columns)} FROM {resolve_table(table)}"
        )
    views[RUNS.name] = current_runs_query(
        resolve_table(RUNS), resolve_table(RUN_EVENTS)
    )
    views["etl_task_log"] = task_log_query(resolve_table(RUN_EVENTS))
    views[WIDE_VIEW] = wide_query(resolve_table)
    for name, query in views.items():
        define_view(warehouse.spark, name, query)


def with_dimension_names(
    df: DataFrame, locations: DataFrame, parameters: DataFrame
) -> DataFrame:
    """Add ``location_name`` and ``parameter_code``, dropping rows unmatched in either dimension."""
    return df.join(
        parameters.select("parameter_sk", "parameter_code"), "parameter_sk"
    ).join(locations.select("location_sk", "location_name"), "location_sk")


def compute_daily_totals(
    facts: DataFrame, locations: DataFrame, parameters: DataFrame
) -> DataFrame:
    """Compute mergeable totals by day, location name and parameter, combining same-name members.

    Facts are pre-aggregated on their surrogate keys, so the dimension joins process only one row
    per series and day.
    """
    partial_totals = facts.groupBy("date_id", "location_sk", "parameter_sk").agg(
        expr("sum(value_num) AS value_sum"),
        expr("count(value_num) AS value_count"),
        expr("min(value_num) AS value_min"),
        expr("max(value_num) AS value_max"),
        expr("count(*) AS samples"),
    )
    return merge_totals(with_dimension_names(partial_totals, locations, parameters))


def merge_totals(totals: DataFrame) -> DataFrame:
    """Combine daily totals that share a key, and derive their ``value_avg``."""
    return totals.groupBy(*DAILY_AGG.key).agg(
        expr("try_divide(sum(value_sum), sum(value_count)) AS value_avg"),
        expr("sum(value_sum) AS value_sum"),
        expr("sum(value_count) AS value_count"),
        expr("min(value_min) AS value_min"),
        expr("max(value_max) AS value_max"),
        expr("sum(samples) AS samples"),
    )


def daily_rollup(
    facts: DataFrame, locations: DataFrame, parameters: DataFrame
) -> DataFrame:
    """Compute the daily mean, min and max. ``samples`` includes null values; units may be mixed."""
    return compute_daily_totals(facts, locations, parameters).selectExpr(
        *DAILY_AGG.columns
    )


def refresh_daily_rollup(warehouse: Warehouse) -> WriteResult:
    """Run a full refresh of the daily rollup table."""
    with warehouse.changes(FACT, DAILY_AGG):
        return _refresh_rollup(warehouse, None)


def refresh_stale_months(warehouse: Warehouse) -> set[int]:
    """Incrementally refresh the rollup for months whose facts changed since the last refresh.

    Every write records its partitions, so late-arriving facts, retractions, repairs and an
    interruption between loading and refreshing are all handled without scanning other months.
    Returns the refreshed months.
    """
    with warehouse.changes(FACT, DAILY_AGG) as months:
        _refresh_rollup(warehouse, months)
    return warehouse.partitions(DAILY_AGG) if months is None else months


def _refresh_rollup(warehouse: Warehouse, months: Partitions | None) -> WriteResult:
    rollup = daily_rollup(
        warehouse.read(FACT, months),
        warehouse.read(DIM_LOCATION),
        warehouse.read(DIM_PARAMETER),
    )
    return warehouse.replace(DAILY_AGG, rollup, months)


def describe_month_partitions(facts: DataFrame) -> DataFrame:
    """Summarize each month partition. ``range_start`` is inclusive; ``range_end`` is exclusive."""
    daily_stats = facts.groupBy("date_id").agg(
        expr("count(*) AS facts"),
        expr("min(measured_at_utc) AS first_at"),
        expr("max(measured_at_utc) AS last_at"),
    )
    return daily_stats.groupBy(expr(f"{FACT.partitioning.expression} AS month_id")).agg(
        expr("trunc(min(date_id), 'month') AS range_start"),
        expr("last_day(min(date_id)) + 1 AS range_end"),
        expr("sum(facts) AS facts"),
        expr("int(count(*)) AS days"),
        expr("min(first_at) AS first_at"),
        expr("max(last_at) AS last_at"),
    )
