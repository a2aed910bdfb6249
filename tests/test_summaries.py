"""Tests for approximate query accuracy and incremental updates to stored summaries."""

import math

import pytest

from airshed.analytics import summaries
from airshed.operators import bloom
from airshed.queries import estimates
from airshed.queries.shared_sql import FACTS_WITH_PARAMETERS, USABLE, day, month, parsed
from airshed.tables import CLEAN
from tests.support import payload, run_sql, stage, collect_sorted


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, any_export):
    reference_sql = f"""
        SELECT parameter_code, {month('date_id')}, list(value_num ORDER BY value_num)
        FROM {FACTS_WITH_PARAMETERS} WHERE {USABLE} GROUP BY ALL"""
    approx_rows = collect_sorted(
        estimates.approx_value_quantiles(spark, str(any_export))
    )
    for row, (*group_key, values) in zip(
        approx_rows, collect_sorted(run_sql(any_export, reference_sql)), strict=True
    ):
        n = len(values)
        assert row[:3] == (*group_key, n)
        for quantile, estimate in zip((0.5, 0.9, 0.98), row[3:]):
            lower_bound = values[max(math.floor((quantile - 0.005) * n) - 1, 0)]
            assert (
                lower_bound
                <= estimate
                <= values[min(math.ceil((quantile + 0.005) * n), n - 1)]
            )


def test_approx_distinct_count_error_is_within_five_percent(spark, any_export):
    reference_sql = f"""
        WITH {parsed()}
        SELECT src, date_trunc('week', {day('loaded_at')})::DATE AS week_start, count(*),
            count(DISTINCT dedup_key)
        FROM readings GROUP BY src, ROLLUP (week_start)"""
    approx_rows = collect_sorted(
        estimates.approx_distinct_readings(spark, str(any_export))
    )
    for row, exact_row in zip(
        approx_rows, collect_sorted(run_sql(any_export, reference_sql)), strict=True
    ):
        assert row[:3] == exact_row[:3]
        assert 1 <= row[3] <= row[2] and row[3] == pytest.approx(exact_row[3], rel=0.05)


def test_approx_heavy_locations_finds_all_heavy_hitters(spark, any_export):
    reference_sql = f"""
        WITH {parsed()}
        SELECT location, count(*) FROM parsed WHERE location IS NOT NULL GROUP BY 1"""
    exact_counts = dict(collect_sorted(run_sql(any_export, reference_sql)))
    total = sum(exact_counts.values())
    approx_rows = collect_sorted(
        estimates.approx_heavy_locations(spark, str(any_export))
    )
    assert {name for name, count in exact_counts.items() if count >= total / 100} <= {
        r[0] for r in approx_rows
    }
    for name, approx_count, reported_total in approx_rows:
        assert reported_total == total and exact_counts[name] >= 0.009 * total
        assert 0 <= exact_counts[name] - approx_count <= 0.001 * total


def test_approx_seen_keys_has_no_false_negatives(spark, any_export):
    reference_sql = f"""
        WITH {parsed()}
        SELECT dedup_key, min(raw_id), dedup_key IN (SELECT dedup_key FROM measurements_clean)
        FROM readings GROUP BY dedup_key"""
    exact_rows = collect_sorted(run_sql(any_export, reference_sql))
    approx_rows = collect_sorted(estimates.approx_seen_keys(spark, str(any_export)))
    assert [row[:2] for row in approx_rows] == [row[:2] for row in exact_rows]
    outcomes = [
        (maybe_seen, is_stored)
        for (*_, maybe_seen), (*_, is_stored) in zip(approx_rows, exact_rows)
    ]
    assert (True, True) in outcomes and (False, True) not in outcomes
    assert outcomes.count((True, False)) <= outcomes.count((False, False)) / 100


def test_bloom_filter_updates_incrementally_and_rebuilds_when_full(spark, warehouse):
    keys_df = spark.range(30_000).selectExpr(
        "id AS clean_id",
        "md5(string(id)) AS dedup_key",
        "timestamp_seconds(0) AS measured_at_utc",
    )
    block_counts = []
    for start, end in [(0, 2000), (2000, 4000), (4000, 4100)]:
        batch_df = keys_df.filter(f"clean_id >= {start} AND clean_id < {end}")
        warehouse.append(
            CLEAN, CLEAN.empty(spark).unionByName(batch_df, allowMissingColumns=True)
        )
        summaries.update_key_filter(warehouse)
        filter_df = warehouse.read(summaries.KEY_FILTER)
        block_counts.append(filter_df.first().blocks)
        hits = collect_sorted(
            bloom.probe(
                keys_df, "dedup_key", filter_df, block_counts[-1], "hit"
            ).filter("hit")
        )
        assert [row[0] for row in hits[:end]] == list(range(end))
        assert len(hits) - end < 0.004 * (30_000 - end)
    assert block_counts[0] == block_counts[1] < block_counts[2]


def test_weekly_sketches_count_each_staged_row_once(warehouse):
    for load_number in (1, 2):
        stage(
            warehouse,
            load_number,
            [payload(id=str(n)) for n in range(load_number * 10)],
        )
        summaries.update_weekly_sketches(warehouse)
    summaries.update_weekly_sketches(warehouse)
    counts_df = summaries.distinct_readings(warehouse.read(summaries.WEEKLY_SKETCHES))
    assert collect_sorted(counts_df, "deliveries", "distinct_readings") == [
        (30, 20),
        (30, 20),
    ]
