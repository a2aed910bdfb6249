"""A byte-level automaton that matches all vocabulary pieces at every position in a text."""

import numpy as np
import pyarrow as pa

from airshed.llm import arrays
from airshed.llm.vocabulary import Vocabulary

# This byte never occurs in valid UTF-8, so no piece can match across it.
BOUNDARY_BYTE = 0xFF


def add_row_boundaries(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened bytes with ``BOUNDARY_BYTE`` around each row, and its positions."""
    data, offsets = arrays.flatten_bytes(column)
    return np.insert(data, offsets, BOUNDARY_BYTE), offsets + np.arange(len(offsets))


class PieceAutomaton:
    """A trie of pieces, stored as a transition table and run from all text positions at once.

    To list the pieces ending at a position, start with its longest match and follow ``shorter``
    until the id is negative. ``lengths`` holds the byte length of each id.
    """

    def __init__(self, vocabulary: Vocabulary):
        ids = np.array(list(vocabulary.ids.values()))
        data, boundaries = add_row_boundaries(pa.array(vocabulary.ids))
        sizes = np.diff(boundaries) - 1
        states = np.zeros(len(ids), np.int64)
        edges = np.empty(0, np.int64)
        for depth in range(sizes.max()):
            active = np.flatnonzero(sizes > depth)
            transition_keys = states[active] << 8 | data[boundaries[active] + 1 + depth]
            new_edges, inverse = np.unique(transition_keys, return_inverse=True)
            states[active] = 1 + len(edges) + inverse
            edges = np.append(edges, new_edges)

        self._transitions = np.zeros(
            (1 + len(edges)) << 8, np.min_scalar_type(len(edges))
        )
        self._transitions[edges] = 1 + np.arange(len(edges))
        self._accepted = np.full(1 + len(edges), -1, np.int32)
        self._accepted[states] = ids
        self._byte_ids = np.array(vocabulary.byte_ids, np.int32)
        self.lengths = np.array(list(map(len, vocabulary.surfaces)))

        data[boundaries[:-1] + 1] = BOUNDARY_BYTE
        suffix_ids = self.longest_matches(data)[boundaries[1:] - 1]
        self.shorter = np.full(len(self.lengths), -1, np.int32)
        self.shorter[ids] = np.where(
            np.isin(suffix_ids, self._byte_ids), -1, suffix_ids
        )

    def longest_matches(self, data: np.ndarray) -> np.ndarray:
        """Return the id of the longest piece ending at each byte, falling back to the byte's id.

        ``data`` must be delimited as by ``add_row_boundaries``.
        """
        matches = self._byte_ids.take(data)
        positions = np.arange(len(data))
        states = self._transitions.take(data)
        while len(active := np.flatnonzero(states)):
            positions = positions.take(active)
            states = states.take(active).astype(np.intp)
            piece_ids = self._accepted.take(states)
            accepting = np.flatnonzero(piece_ids >= 0)
            matches[positions.take(accepting)] = piece_ids.take(accepting)
            positions += 1
            states = self._transitions.take(states << 8 | data.take(positions))
        return matches
