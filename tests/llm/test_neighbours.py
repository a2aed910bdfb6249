from math import inf, nan

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from airshed.llm import queries
from airshed.llm.neighbours import SearchOptions, find_nearest_neighbours
from airshed.llm.projection_forest import ProjectionForest
from airshed.llm.regions import RegionPartitioner


def embeddings(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return df.withColumns(
        {name: lit(name) for name in ("rank", "score", "shard", "query_id")}
    )


def recall(neighbours, vectors, query_ids):
    """Return recall@5, asserting that each score is the exact cosine similarity."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for row in neighbours:
        assert row.score == pytest.approx(
            unit_vectors[row.query_id] @ unit_vectors[row.vec_id], abs=1e-14
        )
    assert [row[:2] for row in sorted(neighbours)] == [
        (q, r) for q in query_ids for r in range(1, 6)
    ]
    true_pairs = {
        (q, vec_id)
        for q in query_ids
        for vec_id in np.argsort(-unit_vectors @ unit_vectors[q])[1:6]
    }
    return len(true_pairs & {(row.query_id, row.vec_id) for row in neighbours}) / len(
        true_pairs
    )


def test_each_tree_indexes_all_vectors_and_query_leaves_are_visited_first():
    vectors = np.random.default_rng(0).normal(size=(1001, 8)).astype(np.float32)
    leaves = list(
        ProjectionForest(vectors, n_trees=3, leaf_size=10, seed=0).leaves(vectors[7])
    )
    assert (np.bincount(np.concatenate(leaves)) == 3).all() and max(
        map(len, leaves)
    ) <= 10
    assert all(7 in leaf for leaf in leaves[:3])


def test_recall_across_multiple_shards_and_blocks(spark):
    vectors = np.random.default_rng(1).normal(size=(9000, 16))
    df = embeddings(spark, list(enumerate(vectors.tolist())))
    options = SearchOptions(n_trees=4, leaf_size=16, shard_components=16 * 1500)
    neighbours = find_nearest_neighbours(
        df, df.filter("vec_id % 5 = 0"), 5, options
    ).collect()
    assert recall(neighbours, vectors, range(0, 9000, 5)) >= 0.9


def test_descend_returns_first_leaf_in_search_order():
    indexed_vectors, query_vectors = (
        np.random.default_rng(0).normal(size=(2, 500, 8)).astype(np.float32)
    )
    tree = ProjectionForest(indexed_vectors, n_trees=1, leaf_size=16, seed=0)
    assert tree.descend(query_vectors).tolist() == [
        next(tree.leaf_order(vector))[1] for vector in query_vectors
    ]


def test_routing_prunes_most_regions_for_low_rank_data(spark, monkeypatch):
    original_route = RegionPartitioner.route
    visited_regions = []

    def spy_route(*args):
        routed_df = original_route(*args)
        visited_regions.extend(row.regions for row in routed_df.collect())
        return routed_df

    monkeypatch.setattr(RegionPartitioner, "route", spy_route)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(8000, 4)) @ rng.normal(size=(4, 16))
    df = embeddings(spark, list(enumerate(vectors.tolist())))
    options = SearchOptions(
        n_trees=4, shard_components=16 * 250, sample_components=16 * 1000
    )
    neighbours = find_nearest_neighbours(
        df, df.filter("vec_id % 10 = 0"), 5, options
    ).collect()
    assert recall(neighbours, vectors, range(0, 8000, 10)) >= 0.9
    assert (
        len(set().union(*visited_regions)) == 32 and max(map(len, visited_regions)) <= 6
    )


def test_breaks_ties_between_duplicate_vectors_by_lowest_id(spark):
    random_vectors = np.random.default_rng(2).normal(size=(900, 3)).tolist()
    df = embeddings(
        spark,
        [(n, random_vectors[n] if n % 3 else [1.0, 2.0, 3.0]) for n in range(900)],
    )
    options = SearchOptions(shard_components=900)
    neighbours_df = find_nearest_neighbours(df, df.filter("vec_id = 6"), 5, options)
    assert [row.vec_id for row in sorted(neighbours_df.collect())] == [0, 3, 9, 12, 15]


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, nan],
        [-inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [0.0, 1e-300])]
    rows += [(2, [1e300, 0.0]), (2, [-1.0, 0.0])]
    df = embeddings(spark, [*rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)])
    neighbours_df = find_nearest_neighbours(df, df.filter("vec_id = 0 OR vec_id >= 10"))
    assert sorted(map(tuple, neighbours_df.collect())) == [
        (0, 1, 2, 1.0),
        (0, 2, 1, 0.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_no_candidates(spark, rows):
    assert (
        find_nearest_neighbours(
            embeddings(spark, rows), embeddings(spark, rows)
        ).collect()
        == []
    )


def test_query_recall_on_sample_data(spark, sample_data):
    table = pq.read_table(sample_data / "sf0.1/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    neighbours = queries.embedding_neighbours(
        spark, str(sample_data / "sf0.1")
    ).collect()
    assert recall(neighbours, vectors, range(0, len(vectors), 50)) >= 0.9
