"""Approximate cosine nearest neighbours using a projection forest per shard and exact reranking.

A top-level projection tree partitions the vectors into ``regions``, and each query is routed to
nearby regions. Regions skewed by clusters or duplicates are hash-partitioned into shards of bounded
size. Each shard indexes all its vectors and processes queries in blocks, and Spark merges the
per-shard top-k results. Each shard calibrates how many leaves to visit by comparing a sample of its
queries against brute-force search to meet the target recall.
"""

from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, row_number, size

from airshed.llm import arrays
from airshed.llm.corpus import configure_corpus_session
from airshed.llm.projection_forest import (
    ProjectionForest,
    to_scaled_matrix,
    l2_normalize,
)
from airshed.llm.regions import RegionPartitioner
from airshed.operators.joins import join_group_summary
from airshed.runtime import settings
from airshed.runtime.scratch import materialize

_MIN_COMPONENTS = 1 << 16
_REGION_KEYS = ["dimension", "region"]
_RESULT_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)


@dataclass(frozen=True)
class SearchOptions:
    """Tuning parameters for indexing and search."""

    n_trees: int = 24
    leaf_size: int = 48
    recall: float = 0.95
    """Target recall within a shard, used to calibrate the search."""
    calibration_queries: int = 96
    shard_components: int = 1 << 21
    """Approximate maximum number of vector components per shard or query block."""
    sample_components: int = 1 << 22
    """Maximum number of vector components collected to fit the region boundaries."""
    region_recall: float = 0.99
    """Fraction of true nearest neighbours that must lie in the regions a query is routed to."""
    pilot_queries: int = 256
    """Number of queries searched by brute force to estimate region recall."""
    seed: int = 0


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    options: SearchOptions = SearchOptions(),
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``. The score is the cosine similarity in double
    precision. Ranks start at 1, and ties go to the smaller id. A query's candidates are the vectors
    with the same dimension and a different id; if there are at most ``k``, all are returned. Rows
    with null ids are ignored, as are vectors that are null, empty, zero or have a null or
    non-finite component. A duplicate id on either side counts once, with its best score. Empty
    input gives empty output.
    """
    spark = configure_corpus_session(vectors.sparkSession)
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    component_counts = vectors.groupBy("dimension").agg(F.sum("dimension").alias("n"))
    total, dimension = component_counts.selectExpr(
        "nvl(sum(n), 1)", "max_by(dimension, n)"
    ).first()
    cores = spark.sparkContext.defaultParallelism
    # Use enough partitions to bound their size, and up to one per core if still worth indexing.
    n_partitions = max(
        -(-total // options.shard_components), min(cores, total // _MIN_COMPONENTS)
    )

    partitioner = RegionPartitioner.fit(
        vectors, dimension or 1, n_partitions, options.sample_components, options.seed
    )
    vectors = materialize(partitioner.place(vectors).distinct())
    reach = partitioner.reach(
        vectors, queries, k, options.region_recall, options.pilot_queries
    )
    queries = materialize(partitioner.route(vectors, queries, k, reach))
    queries = queries.withColumn("region", explode("regions")).drop("regions")

    def count_splits(df: DataFrame, axis: str, target_components: float) -> DataFrame:
        count_expr = f"greatest(1, bigint(round(sum(dimension) / {target_components}))) AS {axis}s"
        return df.groupBy(*_REGION_KEYS).agg(expr(count_expr))

    shard_counts = count_splits(vectors, "shard", total / n_partitions)
    grid = materialize(
        shard_counts.join(
            count_splits(queries, "block", options.shard_components), _REGION_KEYS
        )
    )
    keys = [*_REGION_KEYS, "shard", "block"]

    def group_by_tile(df: DataFrame, hash_axis: str, replica_axis: str) -> GroupedData:
        tiled_df = join_group_summary(df, grid, _REGION_KEYS).selectExpr(
            *df.columns,
            f"pmod(xxhash64(vec_id, embedding), {hash_axis}s) AS {hash_axis}",
            f"explode(sequence(0L, {replica_axis}s - 1)) AS {replica_axis}",
        )
        # Search is CPU-heavy relative to its input, so partitions must not be coalesced by size.
        return tiled_df.repartition(
            settings.get_shuffle_partitions(spark), *keys
        ).groupBy(*keys)

    candidates = (
        group_by_tile(vectors, "shard", "block")
        .cogroup(group_by_tile(queries, "block", "shard"))
        .applyInArrow(
            lambda shard, block: _search_shard(shard, block, k, options),
            "query_id long, vec_id long, score double",
        )
    )
    pairs = candidates.repartition("query_id").groupBy("query_id", "vec_id")
    best = pairs.agg(F.max("score").alias("score"))
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return best.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    all_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    df = df.select(col("vec_id").cast("long"), "embedding")
    df = df.withColumn("dimension", size("embedding"))
    return df.filter(
        f"vec_id IS NOT NULL AND {all_finite} AND exists(embedding, x -> x != 0)"
    )


class _Shard:
    """A projection forest over a shard's distinct vectors, each with its ids in ascending order."""

    def __init__(self, rows: pa.Table, k: int, options: SearchOptions):
        ids, vectors = _to_ids_and_matrix(rows)
        self._vectors, vector_indices = np.unique(vectors, axis=0, return_inverse=True)
        vector_indices, self._ids = np.unique([vector_indices, ids], axis=1)
        self._id_offsets = arrays.run_offsets(vector_indices)
        self._norms = np.linalg.norm(self._vectors, axis=1)
        self._k = k
        self._forest = ProjectionForest(
            l2_normalize(self._vectors),
            options.n_trees,
            options.leaf_size,
            options.seed,
        )

    def search(
        self, query_id: int, query: np.ndarray, n_leaves: int
    ) -> tuple[np.ndarray, ...]:
        """Rerank candidates from the best leaves, visiting more if needed to find ``k`` results."""
        leaves = self._forest.leaves(l2_normalize(query))
        seen = np.zeros(len(self._vectors), bool)
        while True:
            seen[np.concatenate(list(islice(leaves, n_leaves)))] = True
            _, ids, scores = self._rerank(query_id, query, np.flatnonzero(seen))
            if len(ids) == self._k or seen.all():
                return np.full(len(ids), query_id), ids, scores

    def leaves_needed(self, query_id: int, query: np.ndarray) -> list[int]:
        """Return the number of leaf visits needed to find each true nearest neighbour."""
        nearest, _, _ = self._rerank(query_id, query, np.arange(len(self._vectors)))
        missing, leaf_counts = set(nearest.tolist()), []
        for n_visited, members in enumerate(
            self._forest.leaves(l2_normalize(query)), 1
        ):
            hits = missing.intersection(members.tolist())
            leaf_counts += [n_visited] * len(hits)
            missing -= hits
            if not missing:
                return leaf_counts

    def _rerank(
        self, query_id: int, query: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the vector indices, ids and exact scores of the top ``k`` ids among ``rows``."""
        dot_products = np.einsum("ij,j->i", self._vectors[rows], query)
        scores = dot_products / (self._norms[rows] * np.linalg.norm(query))
        best: dict[int, tuple[float, int, int]] = {}
        min_score = None
        for idx in np.argsort(-scores):
            if len(best) >= self._k and scores[idx] < min_score:
                break
            min_score, (start, end) = (
                scores[idx],
                self._id_offsets[rows[idx] : rows[idx] + 2],
            )
            for vec_id in self._ids[start:end][: self._k + 1]:
                if vec_id != query_id:
                    best.setdefault(vec_id, (-min_score, vec_id, idx))
        top_k = np.array(
            [entry[1:] for entry in sorted(best.values())[: self._k]], np.int64
        )
        ids, indices = top_k.reshape(-1, 2).T
        return rows[indices], ids, scores[indices]


def _to_ids_and_matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    rows = rows.sort_by("vec_id")
    return rows["vec_id"].to_numpy(), to_scaled_matrix(rows["embedding"])


def _search_shard(
    rows: pa.Table, block: pa.Table, k: int, options: SearchOptions
) -> pa.Table:
    if not len(rows) or not len(block):
        return _RESULT_SCHEMA.empty_table()
    shard, (query_ids, queries) = _Shard(rows, k, options), _to_ids_and_matrix(block)
    _, unique_indices = np.unique(queries, axis=0, return_index=True)
    rng = np.random.default_rng(options.seed)
    sample_indices = rng.permutation(unique_indices)[: options.calibration_queries]
    leaf_counts = [
        n for i in sample_indices for n in shard.leaves_needed(query_ids[i], queries[i])
    ]
    required_leaves = int(
        np.quantile(leaf_counts or [0], options.recall, method="higher")
    )
    n_leaves = max(options.n_trees, required_leaves)
    hits = [
        shard.search(query_id, query, n_leaves)
        for query_id, query in zip(query_ids, queries)
    ]
    return pa.table(
        [np.concatenate(column) for column in zip(*hits)], schema=_RESULT_SCHEMA
    )
