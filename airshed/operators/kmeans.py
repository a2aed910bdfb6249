"""Deterministic k-means whose labels do not depend on how the data is partitioned.

MLlib initializes from per-partition random samples, so the same rows can cluster differently
between runs. Here each initial centroid is a k-means++ sample over all rows, computed in one
aggregation with a hash of the vector in place of a random number. Several initializations run in
the same passes over the data, and only the best continues after a few Lloyd iterations.
"""

import json
import logging
from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr, from_json, lit, posexplode

from airshed.runtime.scratch import ScratchDir

log = logging.getLogger(__name__)

Centroids = list[list[float]]

_NUM_INITS = 8
_TRIAL_ITERATIONS = 3


def with_clusters(
    df: DataFrame,
    vector_col: str,
    k: int,
    tolerance: float = 1e-3,
    max_passes: int = 300,
) -> DataFrame:
    """Cluster on the array column ``vector_col`` and add a ``cluster`` label from 0 to ``k - 1``.

    Produces fewer clusters if there are fewer than ``k`` distinct vectors. Iteration stops when no
    centroid moves by more than ``tolerance`` times the distance between the two closest centroids,
    or with a logged warning after ``max_passes`` iterations.
    """
    with ScratchDir(df.sparkSession) as scratch:
        counts_df = df.groupBy(col(vector_col).alias("vector")).agg(
            expr("count(*) AS copies")
        )
        vectors = scratch.keep(counts_df)
        runs = _init_centroids(vectors, k)
        if not runs:
            return df.selectExpr("*", "0 AS cluster")
        for _ in range(_TRIAL_ITERATIONS):
            costs, runs = zip(*_run_lloyd_iteration(vectors, runs))
        centroids = sorted(runs[costs.index(min(costs))])
        for _ in range(max_passes):
            ((_, new_centroids),) = _run_lloyd_iteration(vectors, [centroids])
            if _has_converged(np.array(centroids), np.array(new_centroids), tolerance):
                break
            centroids = new_centroids
        else:
            log.warning("k-means had not settled after %d passes", max_passes)
    return _assign_clusters(df, vector_col, [centroids]).select(*df.columns, "cluster")


def _assign_clusters(
    df: DataFrame, vector_col: str, runs: list[Centroids]
) -> DataFrame:
    """Emit each row once per run with its nearest ``cluster`` and squared distance (``square``)."""

    def squared_distance_expr(label: int) -> str:
        axes = range(len(runs[0][0]))
        return " + ".join(
            f"pow({vector_col}[{i}] - centres[{label}][{i}], 2)" for i in axes
        )

    candidates = (
        f"struct({squared_distance_expr(n)} AS square, {n} AS cluster)"
        for n in range(len(runs[0]))
    )
    # Pass the centroids as a single literal so that every iteration reuses the same generated code.
    centroid_sets = from_json(lit(json.dumps(runs)), "array<array<array<double>>>")
    return (
        df.select("*", posexplode(centroid_sets).alias("attempt", "centres"))
        .selectExpr("*", f"array_min(array({', '.join(candidates)})) AS nearest")
        .selectExpr("* EXCEPT (centres, nearest)", "nearest.*")
    )


def _init_centroids(vectors: DataFrame, k: int) -> list[Centroids]:
    """Choose the initial centroids for each run with k-means++.

    Weighted sampling picks the row with the smallest exponential variate, whose rate is its weight.
    """

    def sample_weighted(df: DataFrame, weight_expr: str) -> list[Row]:
        sort_key = f"-ln(xxhash64(attempt, drawn, vector) / pow(2, 64) + 0.5D) / ({weight_expr})"
        sampled_vector = expr(f"min_by(vector, struct({sort_key}, vector)) AS vector")
        num_sampled = lit(len(runs[0]))
        return sorted(
            df.withColumn("drawn", num_sampled)
            .groupBy("attempt")
            .agg(sampled_vector)
            .collect()
        )

    runs: list[Centroids] = [[] for _ in range(_NUM_INITS)]
    replicated_df = vectors.selectExpr(
        "*", f"explode(sequence(0, {_NUM_INITS - 1})) AS attempt"
    )
    samples = sample_weighted(replicated_df, "copies")
    while samples:
        runs = [[*centroids, sample.vector] for centroids, sample in zip(runs, samples)]
        remaining_df = _assign_clusters(vectors, "vector", runs).filter("square > 0")
        samples = (
            sample_weighted(remaining_df, "copies * square") if len(runs[0]) < k else []
        )
    return runs if runs[0] else []


def _run_lloyd_iteration(
    vectors: DataFrame, runs: list[Centroids]
) -> list[tuple[float, Centroids]]:
    """Run one Lloyd iteration and return each run's pre-update cost and updated centroids."""
    sums = ", ".join(f"sum(copies * vector[{i}])" for i in range(len(runs[0][0])))
    stats_df = (
        _assign_clusters(vectors, "vector", runs)
        .groupBy("attempt", "cluster")
        .agg(
            expr(
                f"transform(array({sums}), total -> round(total / sum(copies), 9)) AS mean"
            ),
            expr("sum(copies * square) AS cost"),
            expr("max(struct(square, vector)) AS farthest"),
        )
    )
    stats_by_run = defaultdict(dict)
    for row in stats_df.collect():
        stats_by_run[row.attempt][row.cluster] = row
    results = []
    for run_index, centroids in enumerate(runs):
        stats = stats_by_run[run_index]
        # Reinitialize empty clusters at the vector farthest from its centroid.
        farthest_vector = max(row.farthest for row in stats.values()).vector
        new_centroids = [
            stats[label].mean if label in stats else farthest_vector
            for label in range(len(centroids))
        ]
        results.append(
            (float(f"{sum(row.cost for row in stats.values()):.8g}"), new_centroids)
        )
    return results


def _has_converged(
    centroids: np.ndarray, new_centroids: np.ndarray, tolerance: float
) -> bool:
    distances = np.linalg.norm(centroids[:, None] - centroids, axis=2)[
        np.triu_indices(len(centroids), 1)
    ]
    return np.linalg.norm(
        new_centroids - centroids, axis=1
    ).max() <= tolerance * distances.min(initial=np.inf)
