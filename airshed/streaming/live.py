"""Dashboard tables that are updated incrementally as facts arrive, in any order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from airshed.analytics.measures import filter_valid_readings
from airshed.plans.serving import (
    compute_daily_totals,
    merge_totals,
    with_dimension_names,
)
from airshed.runtime.scratch import ScratchDir
from airshed.sources.warehouse import (
    Warehouse,
    build_partition_filter,
    collect_partitions,
)
from airshed.streaming.batches import for_each_batch
from airshed.tables import DAILY_AGG, DIM_LOCATION, DIM_PARAMETER, Table, by_day

LIVE_DAILY_AGG = Table(
    "svc",
    "live_daily_agg",
    {
        **DAILY_AGG.columns,
        "value_sum": "double",
        "value_count": "bigint",
        "batch_id": "int",
    },
    DAILY_AGG.key,
    by_day("date_id"),
)

LATEST_READINGS = Table(
    "svc",
    "latest_readings",
    {
        "location_sk": "bigint",
        "parameter_code": "string",
        "location_name": "string",
        "fact_id": "bigint",
        "measured_at_utc": "timestamp",
        "value_num": "double",
    },
    key=("location_sk", "parameter_code"),
    sort=("location_sk",),
)


def maintain_daily_rollup(
    warehouse: Warehouse, facts_df: DataFrame
) -> DataStreamWriter:
    """Maintain ``LIVE_DAILY_AGG`` as the daily rollup of all facts processed so far."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_daily_rollup(warehouse, batch_df, batch_id)

    return for_each_batch(warehouse, "daily_rollup", facts_df, process_batch)


def merge_daily_rollup(
    warehouse: Warehouse, facts_df: DataFrame, batch_id: int
) -> None:
    """Merge a batch's totals into the affected daily partitions.

    Each partition is overwritten in full and tagged with the batch id, so a replayed batch skips
    the days that it has already been merged into.
    """
    table = LIVE_DAILY_AGG
    with ScratchDir(warehouse.spark) as scratch:
        totals_df, metrics = scratch.measure(
            compute_daily_totals(
                facts_df, warehouse.read(DIM_LOCATION), warehouse.read(DIM_PARAMETER)
            ),
            days=table.partitioning.labels,
        )
        existing_df = warehouse.read(table, metrics["days"])
        pending_days = set(metrics["days"]) - collect_partitions(
            table, existing_df.filter(f"batch_id = {batch_id}")
        )
        is_pending = build_partition_filter(table.partitioning.expression, pending_days)
        merged_df = merge_totals(
            existing_df.drop("batch_id").unionByName(totals_df).filter(is_pending)
        )
        warehouse.replace(
            table, merged_df.selectExpr("*", f"{batch_id} AS batch_id"), pending_days
        )


def maintain_latest_readings(
    warehouse: Warehouse, facts_df: DataFrame
) -> DataStreamWriter:
    """Maintain ``LATEST_READINGS`` with the latest valid reading per location and parameter."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        upsert_latest_readings(warehouse, batch_df)

    return for_each_batch(warehouse, "latest_readings", facts_df, process_batch)


def upsert_latest_readings(warehouse: Warehouse, facts_df: DataFrame) -> None:
    """Upsert the latest reading for each key, breaking timestamp ties by the highest ``fact_id``.

    Taking a maximum is order-independent and idempotent, so no additional state is needed.
    """
    table = LATEST_READINGS
    incoming_df = with_dimension_names(
        filter_valid_readings(facts_df),
        warehouse.read(DIM_LOCATION),
        warehouse.read(DIM_PARAMETER),
    )
    latest_df = (
        warehouse.read(table)
        .unionByName(incoming_df.select(*table.columns))
        .groupBy(*table.key)
        .agg(
            expr(
                "max(struct(measured_at_utc, fact_id, value_num, location_name)) AS newest"
            )
        )
    )
    warehouse.replace(table, latest_df.select(*table.key, "newest.*"))
