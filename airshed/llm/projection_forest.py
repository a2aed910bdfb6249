"""Random projection forest for approximate nearest neighbour search over unit vectors."""

import heapq
from collections.abc import Iterator
from itertools import pairwise
from math import ceil, log2

import numpy as np
import pyarrow as pa

from airshed.llm import arrays


class ProjectionForest:
    """Balanced trees in a binary heap layout: node ``i`` has children ``2i`` and ``2i + 1``.

    Each node projects its vectors onto the line through two random ones and splits at the median,
    so even duplicate vectors are split and no leaf exceeds ``leaf_size``.
    """

    def __init__(
        self, unit_vectors: np.ndarray, n_trees: int, leaf_size: int, seed: int
    ):
        rng = np.random.default_rng(seed)
        size, dimension = unit_vectors.shape
        depth = max(0, ceil(log2(size / leaf_size)))
        self._n_leaves = 2**depth
        self._normals = np.zeros((n_trees, self._n_leaves, dimension), np.float32)
        self._medians = np.zeros((n_trees, self._n_leaves), np.float32)
        self._members = np.tile(np.arange(size), (n_trees, 1))
        self._bounds = (np.arange(self._n_leaves + 1) * size >> depth).tolist()
        for normals, medians, members in zip(
            self._normals, self._medians, self._members
        ):
            for level in range(depth):
                bounds = np.arange(2**level + 1) * size >> level
                for node, (start, end) in enumerate(pairwise(bounds), 2**level):
                    node_vectors = unit_vectors[members[start:end]]
                    normals[node] = _sample_direction(node_vectors, rng)
                    projections = node_vectors @ normals[node]
                    order = projections.argsort(kind="stable")
                    middle = ((2 * (node - 2**level) + 1) * size >> level + 1) - start
                    medians[node] = projections[
                        order[max(middle - 1, 0) : middle + 1]
                    ].mean()
                    members[start:end] = members[start:end][order]

    def leaves(self, query: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the vector indices in each leaf, following ``leaf_order`` for the query."""
        for tree, leaf in self.leaf_order(query):
            yield self._members[tree, self._bounds[leaf] : self._bounds[leaf + 1]]

    def leaf_order(self, query: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield every ``(tree, leaf)`` index pair in best-first order for a unit query vector.

        All trees share one priority queue. A branch's priority is the sum of squared distances from
        the query to the hyperplanes that must be crossed to reach it.
        """
        margins = (self._normals @ query - self._medians).tolist()
        queue = [(0.0, tree, 1) for tree in range(len(margins))]
        while queue:
            priority, tree, node = heapq.heappop(queue)
            while node < self._n_leaves:
                margin = margins[tree][node]
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (priority + margin * margin, tree, node ^ 1))
            yield tree, node - self._n_leaves

    def descend(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf index in the first tree."""
        nodes = np.ones(len(unit_vectors), np.int64)
        for _ in range(self._n_leaves.bit_length() - 1):
            projections = np.einsum("ij,ij->i", unit_vectors, self._normals[0, nodes])
            nodes = 2 * nodes + (projections > self._medians[0, nodes])
        return nodes - self._n_leaves


def to_scaled_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors of equal dimension to a matrix, scaling each row by a power of two.

    The scaling prevents overflow without affecting cosine similarity.
    """
    vectors = arrays.flatten_lists(column)[0].astype(float).reshape(len(column), -1)
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Normalize a vector, or each matrix row, to unit length as float32 to match the trees."""
    return (vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)).astype(
        np.float32
    )


def _sample_direction(unit_vectors: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Return the unit direction between two sampled vectors, or a random one if they are equal."""
    first, second = unit_vectors[rng.integers(len(unit_vectors), size=2)].astype(float)
    direction = (
        first - second if (first != second).any() else rng.normal(size=len(first))
    )
    return direction / np.linalg.norm(direction)
