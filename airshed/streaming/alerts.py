"""Alerts with hysteresis: they open above one threshold and close only below a lower one."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from airshed.analytics.measures import PM25, with_parameter_codes
from airshed.functions.calendar import utc_day
from airshed.operators.slicing import SlicedWindow, latest, previous
from airshed.runtime.scratch import ScratchDir
from airshed.runtime.session import run_concurrently
from airshed.sources.warehouse import Warehouse
from airshed.streaming.batches import for_each_batch
from airshed.tables import DIM_PARAMETER, Partitioning, Table, by_month

ALERTS = Table(
    "svc",
    "alerts",
    {
        "opening_fact_id": "bigint",
        "location_sk": "bigint",
        "opened_at": "timestamp",
        "closed_at": "timestamp",
        "readings": "bigint",
        "peak": "double",
    },
    key=("opening_fact_id",),
    partitioning=by_month(utc_day("opened_at")),
    sort=("opened_at",),
)

# Open alerts after each of the last two batches. A batch reads the previous batch's state and
# overwrites the older one, so a replayed batch starts from the same state as its first attempt.
OPEN_ALERTS = Table(
    "svc",
    "open_alerts",
    {**ALERTS.columns, "batch_id": "int"},
    key=("batch_id", "location_sk"),
    partitioning=Partitioning("slot", "batch_id % 2", grain="location_sk"),
)


@dataclass(frozen=True)
class AlertRule:
    """The parameter to monitor and the thresholds at which an alert opens and closes."""

    code: str = PM25
    opens_above: float = 35.0
    closes_below: float = 25.0


def raise_alerts(
    warehouse: Warehouse, facts_df: DataFrame, rule: AlertRule = AlertRule()
) -> DataStreamWriter:
    """Maintain ``ALERTS`` from a fact stream whose batches arrive in event-time order."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        update_alerts(warehouse, batch_df, batch_id, rule)

    return for_each_batch(warehouse, "alerts", facts_df, process_batch)


def update_alerts(
    warehouse: Warehouse, facts_df: DataFrame, batch_id: int, rule: AlertRule
) -> None:
    """Apply one batch to the open alerts and upsert the alerts that it opens or changes."""
    readings_df = with_parameter_codes(
        facts_df, warehouse.read(DIM_PARAMETER), rule.code
    ).selectExpr(
        "location_sk", "measured_at_utc", "fact_id", "value_num", "1L AS readings"
    )
    # Carry each open alert forward as one above-threshold row that aggregates its readings so far.
    previous_open_df = (
        warehouse.read(OPEN_ALERTS, [(batch_id - 1) % 2])
        .filter(f"batch_id = {batch_id - 1}")
        .select("location_sk", "opened_at", "opening_fact_id", "peak", "readings")
    )
    with ScratchDir(warehouse.spark) as scratch:
        detected_df = find_alerts(
            scratch.keep(readings_df.union(previous_open_df)), rule
        )
        alerts_df, metrics = scratch.measure(
            detected_df, months=ALERTS.partitioning.labels
        )
        open_alerts_df = alerts_df.filter("closed_at IS NULL").selectExpr(
            "*", f"{batch_id} AS batch_id"
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.upsert(ALERTS, alerts_df, metrics["months"]),
            lambda: warehouse.replace(OPEN_ALERTS, open_alerts_df, [batch_id % 2]),
        )


def find_alerts(readings_df: DataFrame, rule: AlertRule) -> DataFrame:
    """Detect alerts in one parameter's readings, weighting each row by its ``readings`` column.

    Alert state depends only on the last reading outside the two thresholds, so window functions
    can replace a state machine and a high-volume location need not be processed by a single task.
    """
    signal_expr = f"""CASE
        WHEN value_num > {rule.opens_above}D THEN true
        WHEN value_num < {rule.closes_below}D THEN false
    END"""
    opening_id_expr = "if(is_open AND was_open IS NOT TRUE, fact_id, NULL)"
    window = SlicedWindow(readings_df, ["location_sk"], ["measured_at_utc", "fact_id"])
    states_df = window.scan(
        readings_df, is_open=latest(signal_expr), was_open=previous(signal_expr)
    )
    return (
        window.scan(states_df, opening_fact_id=latest(opening_id_expr))
        .filter("is_open OR was_open")
        .groupBy("opening_fact_id", "location_sk")
        .agg(
            expr("min(measured_at_utc) AS opened_at"),
            expr("max(measured_at_utc) FILTER (WHERE NOT is_open) AS closed_at"),
            expr("sum(readings) FILTER (WHERE is_open) AS readings"),
            expr("max(value_num) AS peak"),
        )
    )
