"""Maintain one current value per station, parameter and timestamp.

The star schema keeps both the original and the corrected reading. In this table, the correction
overwrites the original.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from airshed.functions.calendar import utc_day
from airshed.plans.star import with_natural_keys
from airshed.sources.warehouse import Warehouse, WriteResult, collect_partitions
from airshed.tables import FACT, Table, by_month

CURRENT_VALUES = Table(
    "svc",
    "current_values",
    {
        "src": "string",
        "location_name": "string",
        "parameter_code": "string",
        "measured_at_utc": "timestamp",
        "value_num": "double",
        "load_id": "string",
        "action": "string",
    },
    key=("src", "location_name", "parameter_code", "measured_at_utc"),
    partitioning=by_month(utc_day("measured_at_utc")),
    sort=("measured_at_utc",),
)


def rebuild_current_values(warehouse: Warehouse) -> WriteResult:
    """Rebuild the table from the facts. ``action`` is ``kept`` until a merge changes the row."""
    latest_df = _get_latest_per_key(
        with_natural_keys(warehouse, warehouse.read(FACT)), "fact_id"
    )
    current_df = latest_df.selectExpr("*", "latest.*", "'kept' AS action")
    return warehouse.replace(CURRENT_VALUES, current_df)


def merge_readings(warehouse: Warehouse, clean_df: DataFrame) -> WriteResult:
    """Upsert clean rows, rewriting only the affected month partitions.

    New keys are marked ``inserted``. Changed values, including changes to null, are ``updated``.
    """
    months = collect_partitions(CURRENT_VALUES, clean_df)
    merged_df = (
        warehouse.read(CURRENT_VALUES, months)
        .join(
            _get_latest_per_key(clean_df, "clean_id"), list(CURRENT_VALUES.key), "full"
        )
        .selectExpr(
            "*",
            """CASE
                WHEN action IS NULL THEN 'inserted'
                WHEN latest IS NOT NULL AND NOT latest.value_num <=> value_num THEN 'updated'
            END AS change""",
        )
        .selectExpr(
            *CURRENT_VALUES.key,
            "if(change IS NULL, value_num, latest.value_num) AS value_num",
            "if(change IS NULL, load_id, latest.load_id) AS load_id",
            "coalesce(change, action) AS action",
        )
    )
    return warehouse.replace(CURRENT_VALUES, merged_df, months)


def _get_latest_per_key(readings_df: DataFrame, order_col: str) -> DataFrame:
    return (
        readings_df.dropna(subset=CURRENT_VALUES.key)
        .groupBy(*CURRENT_VALUES.key)
        .agg(expr(f"max_by(struct(value_num, load_id), {order_col}) AS latest"))
    )
