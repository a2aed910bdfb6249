"""Partition a vector space into regions so that nearest neighbour queries can prune shards.

Regions are the leaves of a single projection tree fitted on a bounded sample. Each vector belongs
to one region, and a query probes regions in the order of the tree's priority queue. The number of
probes is calibrated against brute-force search: a few for clustered vectors, and all regions for
vectors with no structure.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_repeat,
    arrow_udf,
    col,
    count_distinct,
    desc,
    lit,
    row_number,
    when,
    xxhash64,
)

from airshed.llm.projection_forest import (
    ProjectionForest,
    to_scaled_matrix,
    l2_normalize,
)

_MIN_SAMPLES_PER_REGION = 8


@dataclass(frozen=True)
class RegionPartitioner:
    """Partitions vectors of one ``dimension`` into regions. All other vectors go to region 0.

    Input rows must have a ``vec_id``, a finite, nonzero ``embedding``, and its ``dimension``.
    """

    dimension: int
    tree: ProjectionForest

    @classmethod
    def fit(
        cls,
        vectors: DataFrame,
        dimension: int,
        n_regions: int,
        sample_components: int,
        seed: int,
    ) -> Self:
        """Recursively bisect a sample into ``n_regions``, or as many as the sample size allows."""
        sample = _sample_vectors(
            vectors, dimension, max(1, sample_components // dimension)
        )["embedding"]
        unit_vectors = l2_normalize(
            to_scaled_matrix(sample) if len(sample) else np.ones((1, dimension))
        )
        leaf_size = max(-(-len(unit_vectors) // n_regions), _MIN_SAMPLES_PER_REGION)
        return cls(dimension, ProjectionForest(unit_vectors, 1, leaf_size, seed))

    def place(self, vectors: DataFrame) -> DataFrame:
        """Add a ``region`` column with each vector's assigned region."""

        @arrow_udf("long")
        def region_udf(column: pa.Array) -> pa.Array:
            return pa.array(self.tree.descend(l2_normalize(to_scaled_matrix(column))))

        return vectors.withColumn(
            "region", self._if_fitted(region_udf(self._embedding()), lit(0))
        )

    def reach(
        self,
        assigned: DataFrame,
        queries: DataFrame,
        k: int,
        recall: float,
        sample_size: int,
    ) -> int:
        """Estimate the number of probes needed for ``recall`` at ``k`` from a sample of queries."""
        sample = _sample_vectors(queries, self.dimension, sample_size)
        if not len(sample):
            return 1
        query_ids = sample["vec_id"].to_numpy()
        query_vectors = l2_normalize(to_scaled_matrix(sample["embedding"]))
        neighbours = _find_exact_neighbour_regions(
            assigned.filter(col("dimension") == self.dimension),
            query_ids,
            query_vectors,
            k,
        )
        probe_ranks = np.argsort(
            [
                [leaf for _, leaf in self.tree.leaf_order(query)]
                for query in query_vectors
            ]
        )
        hit_ranks = probe_ranks[
            neighbours["pilot"].to_numpy(), neighbours["region"].to_numpy()
        ]
        return 1 + int(np.quantile(hit_ranks.tolist() or [0], recall, method="higher"))

    def route(
        self, assigned: DataFrame, queries: DataFrame, k: int, n_probes: int
    ) -> DataFrame:
        """Add each query's ``regions``: the first ``n_probes``, or more to get ``k`` candidates."""
        region_sizes = assigned.filter(col("dimension") == self.dimension).groupBy(
            "region"
        )
        region_sizes = region_sizes.agg(count_distinct("vec_id").alias("ids"))
        large_regions = set(
            region_sizes.filter(col("ids") > k).toArrow()["region"].to_pylist()
        )

        def select_regions(query: np.ndarray) -> list[int]:
            selected, has_enough_candidates = [], False
            for _, leaf in self.tree.leaf_order(query):
                selected.append(leaf)
                has_enough_candidates = has_enough_candidates or leaf in large_regions
                if has_enough_candidates and len(selected) >= n_probes:
                    break
            return selected

        @arrow_udf("array<long>")
        def probe_regions_udf(column: pa.Array) -> pa.Array:
            return pa.array(
                map(select_regions, l2_normalize(to_scaled_matrix(column))),
                pa.list_(pa.int64()),
            )

        probe_regions = self._if_fitted(probe_regions_udf(self._embedding()), lit([0]))
        return queries.withColumn("regions", probe_regions)

    def _embedding(self) -> Column:
        """Return the embedding, or a placeholder if its dimension differs from the fitted one.

        Spark evaluates Python UDFs even for rows that a ``when`` condition excludes.
        """
        return self._if_fitted(col("embedding"), array_repeat(lit(1.0), self.dimension))

    def _if_fitted(self, value: Column, otherwise: Column) -> Column:
        return when(col("dimension") == self.dimension, value).otherwise(otherwise)


def _sample_vectors(vectors: DataFrame, dimension: int, size: int) -> pa.Table:
    """Collect a hash-based sample of at most ``size`` distinct vectors of the given dimension."""
    vectors = vectors.filter(col("dimension") == dimension)
    sample_key = xxhash64("embedding") / 2.0**64 + 0.5
    n_distinct = vectors.agg(approx_count_distinct(sample_key)).first()[0]
    sampled = vectors.filter(sample_key * n_distinct <= size).groupBy("embedding")
    return (
        sampled.agg(F.min("vec_id").alias("vec_id"))
        .orderBy(sample_key)
        .limit(size)
        .toArrow()
    )


def _find_exact_neighbour_regions(
    assigned: DataFrame, query_ids: np.ndarray, query_vectors: np.ndarray, k: int
) -> pa.Table:
    """Return the ``region`` of each query's ``k`` nearest neighbours, found by brute force.

    The ``pilot`` column holds the query's row index in ``query_vectors``.
    """

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = (
                query_vectors @ l2_normalize(to_scaled_matrix(batch["embedding"])).T
            )
            scores[query_ids[:, None] == batch["vec_id"].to_numpy()] = -np.inf
            top_k = np.argpartition(-scores, min(k, len(batch)) - 1)[:, :k]
            query_indices = np.repeat(np.arange(len(query_ids)), top_k.shape[1])
            rows = top_k.ravel()
            columns = [
                query_indices,
                batch["region"].take(rows),
                scores[query_indices, rows],
            ]
            yield pa.record_batch(columns, names=["pilot", "region", "score"])

    scored = assigned.mapInArrow(score_batches, "pilot long, region long, score float")
    rank = row_number().over(
        Window.partitionBy("pilot").orderBy(desc("score"), "region")
    )
    return scored.withColumn("rank", rank).filter(col("rank") <= k).toArrow()
