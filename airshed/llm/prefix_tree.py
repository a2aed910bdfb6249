"""A trie of sorted sets for Jaccard similarity joins against batches of probe sets."""

from collections.abc import Iterator
from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np

from airshed.llm import arrays

_INITIAL_STRIDE = 16
_LOOKUP_BATCH_SIZE = 2048


@dataclass
class _Node:
    """A trie node with its edge ``label``, the sets ending here, and subtree bounds for pruning."""

    label: np.ndarray
    smallest: int
    deepest: int
    children: dict[int, "_Node"] = field(default_factory=dict)
    ends: list[tuple[int, int]] = field(default_factory=list)


class PrefixTree:
    """A path-compressed trie that stores each set as a path of ascending elements.

    A set is represented by its full ``size`` and only the elements it may share with other sets.
    """

    def __init__(self) -> None:
        self._root = _Node(np.empty(0, np.int64), smallest=0, deepest=0)

    def insert(self, set_id: int, elements: np.ndarray, size: int) -> None:
        """Insert a set under a caller-supplied id."""
        node, suffix = self._root, elements
        while True:
            node.smallest, node.deepest = min(node.smallest, size), max(
                node.deepest, len(elements)
            )
            if not len(suffix):
                node.ends.append((set_id, size))
                return
            child = node.children.setdefault(
                suffix[0], _Node(suffix, size, len(elements))
            )
            prefix_len = min(len(suffix), len(child.label))
            prefix_len = next(
                iter(np.flatnonzero(suffix[:prefix_len] != child.label[:prefix_len])),
                prefix_len,
            )
            if prefix_len < len(child.label):
                split_node = _Node(suffix[:prefix_len], child.smallest, child.deepest)
                child.label = child.label[prefix_len:]
                split_node.children[child.label[0]] = child
                child = node.children[suffix[0]] = split_node
            node, suffix = child, suffix[prefix_len:]

    def join(
        self,
        elements: np.ndarray,
        offsets: np.ndarray,
        sizes: np.ndarray,
        threshold: Fraction,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield stored set ids with the probes whose Jaccard similarity is at least ``threshold``.

        The probes are given as a ragged array and traverse the trie together. A probe's overlap
        with a path is computed once for the whole subtree. A probe is pruned from a subtree as soon
        as the remaining elements, in either the probe or the longest path, are too few to reach the
        threshold even for the smallest set.
        """
        keys = arrays.offsets_to_row_indices(offsets) << 32 | elements

        def meets_threshold(
            overlap: np.ndarray, probes: np.ndarray, size: int
        ) -> np.ndarray:
            union = sizes[probes] + size - overlap
            return threshold.denominator * overlap >= threshold.numerator * union

        all_probes = np.arange(len(sizes))
        stack = [(self._root, 0, all_probes, np.zeros_like(all_probes))]
        while stack:
            node, depth, active, overlap = stack.pop()
            label = node.label
            while len(label) and len(active):
                stride = max(_INITIAL_STRIDE, depth, _LOOKUP_BATCH_SIZE // len(active))
                lookup_keys = active[:, None] << 32 | label[:stride]
                label = label[stride:]
                positions = keys.searchsorted(lookup_keys, side="right")
                overlap = overlap + (keys[positions - 1] == lookup_keys).sum(axis=1)
                depth += lookup_keys.shape[1]
                remaining = np.minimum(
                    offsets[active + 1] - positions[:, -1], node.deepest - depth
                )
                can_match = meets_threshold(overlap + remaining, active, node.smallest)
                active, overlap = active[can_match], overlap[can_match]
            if len(active):
                for set_id, size in node.ends:
                    yield set_id, active[meets_threshold(overlap, active, size)]
                stack.extend(
                    (child, depth, active, overlap) for child in node.children.values()
                )
