"""Test the generic operators against brute-force results on skewed data."""

import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import expr

from airshed.operators import slicing
from airshed.operators.components import find_connected_components
from airshed.operators.frequent import find_frequent_values
from airshed.operators.incremental import (
    MAX_BROADCAST_HASHES,
    prefilter_by_values,
    with_surrogate_keys,
)
from airshed.operators.joins import join_group_summary
from airshed.operators.quantiles import median, percentile, rank_values
from airshed.runtime.scratch import ScratchDir
from tests.support import (
    connected_sets,
    get_executed_plan,
    frame,
    session_settings,
    group_by_label,
    collect_sorted,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def skewed():
    rng = random.Random(3)
    keys = ["hot"] * 40 + [None] * 20 + [f"cold {number}" for number in range(40)]
    sparse_values = [None] * 150 + [-1, 7]
    return [
        (rng.choice(keys), n, rng.randrange(500), rng.choice(sparse_values))
        for n in range(6000)
    ]


@pytest.fixture
def rows(spark, skewed):
    return frame(spark, "key string, n int, value bigint, rare bigint", skewed)


def by_key(records):
    groups = defaultdict(list)
    for key, *values in records:
        groups[key].append(values)
    return groups


def test_sliced_window_matches_native_window_functions(as_if_large, rows):
    windowed = slicing.SlicedWindow(rows, ["key"], ["n"]).scan(
        rows,
        running=slicing.running_sum("value"),
        remaining=slicing.remaining_sum("rare"),
        total=slicing.group_sum("value"),
        latest=slicing.latest("rare"),
        previous=slicing.previous("rare"),
        upcoming=slicing.next_non_null("rare"),
    )
    over = "OVER (PARTITION BY key ORDER BY n ROWS BETWEEN"
    assert collect_sorted(windowed, "* EXCEPT (_slice)") == collect_sorted(
        rows,
        "*",
        f"sum(value) {over} UNBOUNDED PRECEDING AND CURRENT ROW)",
        f"coalesce(sum(rare) {over} 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0)",
        "sum(value) OVER (PARTITION BY key)",
        f"last(rare, true) {over} UNBOUNDED PRECEDING AND CURRENT ROW)",
        f"last(rare, true) {over} UNBOUNDED PRECEDING AND 1 PRECEDING)",
        f"first(rare, true) {over} 1 FOLLOWING AND UNBOUNDED FOLLOWING)",
    )


def test_only_hot_keys_are_split_into_balanced_slices(as_if_large, rows, skewed):
    windowed = slicing.SlicedWindow(rows, ["key"], ["n"]).scan(
        rows, rank=slicing.running_sum("1")
    )
    slice_sizes = Counter(collect_sorted(windowed, "key", "_slice"))
    assert max(slice_sizes.values()) < len(skewed) / 12
    assert {key for key, slice_id in slice_sizes if slice_id} == {"hot", None}


def test_quantiles_are_exact(as_if_large, rows, skewed):
    ranked = rank_values(rows, ["key"], "value").groupBy("key")
    actual = ranked.agg(expr(median("value")), expr(percentile("value", 98)))
    values = {
        key: sorted(row[1] for row in group) for key, group in by_key(skewed).items()
    }
    assert set(collect_sorted(actual)) == {
        (key, statistics.median(ordered), ordered[-(-98 * len(ordered) // 100) - 1])
        for key, ordered in values.items()
    }


def test_join_group_summary_uses_skew_join_for_hot_key(spark, as_if_large):
    ids = spark.range(0, 200_000, numPartitions=8)
    df = ids.selectExpr("if(id % 3 > 0, 0, id % 5000) AS k", "id")
    thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with session_settings(spark, thresholds):
        joined = join_group_summary(df, df.groupBy("k").count(), ["k"]).agg(
            expr("sum(id + count)")
        )
        joined.collect()
    assert "skew=true" in get_executed_plan(joined)


def test_surrogate_keys_follow_sort_order_across_partitions(spark, rows):
    with session_settings(spark, NO_COALESCE_CONF):
        keyed = collect_sorted(
            with_surrogate_keys(rows, "id", 100, ["value", "n"]),
            "*",
            "spark_partition_id()",
        )
    assert keyed[0][0] == 101 and len({row[0] for row in keyed}) == len(keyed)
    assert keyed == sorted(keyed, key=lambda row: (row[3], row[2]))
    assert len({row[-1] for row in keyed}) == 8


def test_surrogate_keys_are_stable_when_lost_shuffle_is_recomputed(spark, rows):
    with session_settings(spark, NO_COALESCE_CONF):
        keyed = with_surrogate_keys(rows.repartition(5), "id", 0, ["value", "n"])
        before = collect_sorted(keyed)
        spark_env = getattr(spark._jvm, "org.apache.spark.SparkEnv").get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert collect_sorted(keyed) == before


def test_history_is_prefiltered_only_when_batch_fits_broadcast_limit(
    spark, as_if_large
):
    history = spark.range(1000)
    batch = spark.range(5, 8)
    assert collect_sorted(prefilter_by_values(history, batch, 3)) == [(5,), (6,), (7,)]
    assert prefilter_by_values(history, batch, MAX_BROADCAST_HASHES + 1) is history


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(5)
    edges = [
        *((f"chain {n}", f"chain {n + 1}") for n in range(150)),
        *(("hub", f"spoke {n}") for n in range(150)),
        *((str(rng.randrange(100)), str(rng.randrange(100, 200))) for _ in range(110)),
    ]
    labels = find_connected_components(
        frame(spark, "a string, b string", edges * 2), ScratchDir(spark)
    )
    assert group_by_label(
        collect_sorted(labels, "node", "component")
    ) == connected_sets(edges)


def test_frequent_value_estimates_are_within_error_bound(spark):
    rng = random.Random(9)
    long_tail = [f"n{int(rng.paretovariate(0.3))}" for _ in range(40_000)]
    texts = [rng.choice([None, "", "a\0", name]) for name in long_tail]
    counts = Counter(text for text in texts if text is not None)
    total = counts.total()
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "700"}
    ):
        actual = collect_sorted(
            find_frequent_values(
                frame(spark, "text string", list(zip(texts))), 0.02, 0.01
            )
        )
    assert {text for text, n in counts.items() if n >= 0.02 * total} <= {
        row[0] for row in actual
    }
    for text, estimate, reported_total in actual:
        assert counts[text] - 0.01 * total <= estimate <= counts[text]
        assert counts[text] >= 0.01 * total and reported_total == total
