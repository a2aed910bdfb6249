"""Approximate queries using mergeable sketches, where exact results would need a full shuffle."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from airshed.functions.calendar import month_id, utc_day, week_start
from airshed.operators import bloom
from airshed.operators.frequent import find_frequent_values
from airshed.plans.readings import extract_readings, extract_fields
from airshed.runtime.session import run_concurrently
from airshed.sources.warehouse import Warehouse
from airshed.tables import CLEAN, RAW, Table

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# 2**14 HyperLogLog registers give a standard error of 0.8 percent in 8 KiB.
DISTINCT_PRECISION = 14

WEEKLY_SKETCHES = Table(
    "svc",
    "weekly_reading_sketches",
    {
        "src": "string",
        "week_start": "date",
        "deliveries": "bigint",
        "sketch": "binary",
        "last_raw_id": "bigint",
    },
    key=("src", "week_start"),
)

KEY_FILTER = Table(
    "svc",
    "clean_key_filter",
    {
        "block": "bigint",
        **dict.fromkeys(bloom.WORDS, "bigint"),
        "blocks": "bigint",
        "last_clean_id": "bigint",
    },
    key=("block",),
    sort=("block",),
)


def estimate_monthly_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 98th percentiles per parameter and month."""
    quantiles = (
        f"percentile_approx(value_num, array(0.5D, 0.9D, 0.98D), {QUANTILE_ACCURACY})"
    )
    return (
        readings.groupBy("parameter_code", expr(f"{month_id('date_id')} AS month_id"))
        .agg(expr("count(*) AS samples"), expr(f"{quantiles} AS q"))
        .selectExpr("* EXCEPT (q)", "q[0] AS p50", "q[1] AS p90", "q[2] AS p98")
    )


def find_heavy_hitter_locations(
    raw: DataFrame, min_share: float = 0.01, max_error: float = 0.001
) -> DataFrame:
    """Find location names that account for at least ``min_share`` of staged rows with a location."""
    names = extract_fields(raw).select("location")
    return find_frequent_values(names, min_share, max_error).toDF(
        "location", "deliveries", "total"
    )


def update_weekly_sketches(warehouse: Warehouse) -> None:
    """Merge the dedup keys staged since the last update into one HLL sketch per feed and week."""
    stored_sketches = warehouse.read(WEEKLY_SKETCHES)
    raw = warehouse.read(RAW)
    (high_watermark,) = stored_sketches.agg(F.max("last_raw_id")).collect()[0]
    if high_watermark is not None:
        raw = raw.filter(f"raw_id > {high_watermark}")
    new_sketches = (
        extract_readings(raw)
        .groupBy("src", expr(f"{week_start(utc_day('loaded_at'))} AS week_start"))
        .agg(
            expr("count(*) AS deliveries"),
            expr(f"hll_sketch_agg(dedup_key, {DISTINCT_PRECISION}) AS sketch"),
            expr("max(raw_id) AS last_raw_id"),
        )
    )
    warehouse.replace(
        WEEKLY_SKETCHES,
        _merge_sketches(stored_sketches.unionByName(new_sketches), "week_start"),
    )


def _merge_sketches(sketches: DataFrame, *period_cols: str) -> DataFrame:
    return sketches.groupBy("src", *period_cols).agg(
        expr("sum(deliveries) AS deliveries"),
        expr("hll_union_agg(sketch) AS sketch"),
        expr("max(last_raw_id) AS last_raw_id"),
    )


def distinct_readings(sketches: DataFrame) -> DataFrame:
    """Estimate distinct readings per feed and week. A null ``week_start`` marks a feed's total."""
    overall = _merge_sketches(sketches)
    return sketches.unionByName(overall, allowMissingColumns=True).selectExpr(
        "src",
        "week_start",
        "deliveries",
        "least(hll_sketch_estimate(sketch), deliveries) AS distinct_readings",
    )


def update_key_filter(warehouse: Warehouse) -> None:
    """Update the stored Bloom filter with the clean rows added since its last update.

    If the filter would exceed its capacity, rebuild it for twice the current key count.
    """
    clean = warehouse.read(CLEAN)
    stored_filter = warehouse.read(KEY_FILTER)
    state, (num_keys, last_clean_id) = run_concurrently(
        warehouse.spark,
        stored_filter.first,
        lambda: clean.selectExpr("count(*)", "coalesce(max(clean_id), 0)").collect()[0],
    )
    if state and num_keys <= state.blocks * bloom.KEYS_PER_BLOCK:
        num_blocks = state.blocks
        new_rows = clean.filter(f"clean_id > {state.last_clean_id}")
        new_bits = bloom.with_bloom_bits(new_rows, "dedup_key", num_blocks)
        bits = stored_filter.unionByName(new_bits, allowMissingColumns=True)
    else:
        num_blocks = max(1, math.ceil(2 * num_keys / bloom.KEYS_PER_BLOCK))
        bits = bloom.with_bloom_bits(clean, "dedup_key", num_blocks)
    state_columns = (f"{num_blocks} AS blocks", f"{last_clean_id} AS last_clean_id")
    warehouse.replace(KEY_FILTER, bloom.merge(bits).selectExpr("*", *state_columns))


def probe_key_filter(raw: DataFrame, key_filter: DataFrame) -> DataFrame:
    """Flag each staged dedup key with ``maybe_stored``; false means it is definitely new."""
    state = key_filter.first()
    keys = (
        extract_readings(raw)
        .groupBy("dedup_key")
        .agg(expr("min(raw_id) AS first_raw_id"))
    )
    return bloom.probe(
        keys, "dedup_key", key_filter, state.blocks if state else 1, "maybe_stored"
    )
