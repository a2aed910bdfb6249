"""Test physical plans for pushdown, column pruning, scan counts, and disallowed operators."""

import re

import pytest

from airshed import queries
from airshed.plans.normalize import find_new_reading_markers
from airshed.sources.export import read_export
from airshed.tables import CLEAN
from tests.support import get_executed_plan

QUERIES = queries.get_queries_by_name()
READ_ONLY_MODULES = ("quality", "reports", "series", "spatial")
READ_ONLY = [
    name for name in QUERIES if QUERIES[name].__module__.endswith(READ_ONLY_MODULES)
]


@pytest.fixture
def plan_of(spark, sample_data):
    return lambda name: get_executed_plan(
        QUERIES[name](spark, str(sample_data / "sf0.001"))
    )


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_cross_join_single_partition_shuffle_or_python_udf(plan_of, name):
    # Only global aggregates may shuffle to a single partition, as they send one row per task.
    unaggregated_shuffle = r"SinglePartition.*\n(?!.*Aggregate\(keys?=\[\])"
    assert not re.search(
        f"Cartesian|NestedLoop|{unaggregated_shuffle}|EvalPython", plan_of(name)
    )


@pytest.mark.parametrize(
    "name",
    [
        "payload_extract",
        "check_required",
        "duplicate_deliveries",
        "payload_key_profile",
    ],
)
def test_payload_is_parsed_once(plan_of, name):
    assert plan_of(name).count("from_json(") == 1


def test_load_id_filter_is_pushed_down(plan_of):
    assert "PushedFilters: [IsNotNull(load_id), EqualTo" in plan_of("load_scope_filter")


def test_rollup_prunes_fact_string_columns(plan_of):
    assert not re.search("load_id|fact_dedup_key", plan_of("daily_agg"))


def test_dimensions_above_size_threshold_are_not_broadcast(plan_of, as_if_large):
    assert "Broadcast" not in plan_of("fact_wide_view")


def test_deduplication_and_history_check_share_one_shuffle(
    spark, sample_data, as_if_large
):
    (clean,) = read_export(spark, str(sample_data / "sf0.001"), CLEAN)
    readings = clean.withColumnRenamed("clean_id", "raw_id")
    plan = get_executed_plan(
        find_new_reading_markers(readings, history=clean.select("dedup_key"))
    )
    assert plan.count("Exchange") == 2 and "partial_min_by" in plan


def test_foreign_key_check_scans_fact_table_once(plan_of):
    assert (
        len(re.findall("FileScan.*fact_measurement", plan_of("check_foreign_keys")))
        == 1
    )


def test_uniqueness_check_shuffles_only_duplicate_candidates_by_full_key(
    plan_of, as_if_large
):
    plan = plan_of("check_unique")
    assert len(re.findall("FileScan.*fact_measurement", plan)) == 1
    assert re.search("BroadcastHashJoin.*fact_dedup_key.*LeftSemi", plan)
