"""A run-length Burrows-Wheeler index of one shard of passages (Gagie, Navarro and Prezza, 2018)."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from airshed.llm.arrays import pack_uint64_windows, run_offsets

_END, _SEPARATOR, _FIRST_BYTE = 0, 1, 2
_SYMBOL_BITS = 9


def concat_passages(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate ragged bytes into one symbol array and return it with the passage offsets.

    Passages are delimited by a non-byte separator, and the last one ends with a unique sentinel.
    """
    symbols = np.insert(data.astype(np.uint16) + _FIRST_BYTE, offsets[1:], _SEPARATOR)
    symbols[-1] = _END
    return symbols, offsets + np.arange(len(offsets))


@dataclass(frozen=True)
class RunLengthIndex:
    """A run-length encoded BWT, with the suffix array sampled at both ends of each run.

    Duplicate passages extend existing runs instead of adding new ones, so the index size scales
    with the amount of distinct text.
    """

    heads: np.ndarray
    lengths: np.ndarray
    first_samples: np.ndarray
    last_samples: np.ndarray

    @classmethod
    def build(cls, symbols: np.ndarray) -> Self:
        """Index the output of ``concat_passages``. The full suffix array is not stored."""
        suffix_array = _sort_suffixes(symbols)
        bwt = symbols[suffix_array - 1]
        runs = run_offsets(bwt)
        run_starts, run_ends = runs[:-1], runs[1:] - 1
        return cls(
            bwt[run_starts],
            np.diff(runs),
            suffix_array[run_starts],
            suffix_array[run_ends],
        )

    def matching_statistics(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each position's LCP length with the previous and the next suffix in sorted order.

        The larger of the two longest common prefixes (LCPs) is the longest match starting at any
        other position. Adjacent suffixes within a run are preceded by the same symbol, so their LCP
        is that of the previous position minus one. LCPs are therefore computed only at the sampled
        run boundaries, then propagated forward in a single pass over the text.
        """
        prev_samples = self.last_samples[:-1]
        next_samples = self.first_samples[1:]
        boundary_lcp = _common_prefix_lengths(symbols, prev_samples, next_samples)
        positions = np.arange(self.lengths.sum())

        def propagate_lcp(samples: np.ndarray) -> np.ndarray:
            match_ends = positions.copy()
            match_ends[samples] += boundary_lcp
            return np.maximum.accumulate(match_ends) - positions

        return propagate_lcp(next_samples), propagate_lcp(prev_samples)


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only suffixes that are still tied."""
    size = len(symbols)
    prefix_length = 63 // _SYMBOL_BITS
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_length):
        keys <<= _SYMBOL_BITS
        keys[: max(size - shift, 0)] |= symbols[shift:]
    rows = np.arange(size)
    suffixes = np.arange(size)
    rank = np.empty(size, np.int32)
    while len(rows):
        order = np.argsort(keys, kind="stable")
        keys = keys.take(order)
        suffixes = suffixes.take(order)
        is_group_start = np.ones(len(rows) + 1, bool)
        np.not_equal(keys[1:], keys[:-1], out=is_group_start[1:-1])
        group_ranks = np.maximum.accumulate(rows * is_group_start[:-1])
        rank[suffixes] = group_ranks.astype(np.int32)
        tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        rows = rows.take(tied)
        suffixes = suffixes.take(tied)
        keys = group_ranks.take(tied) << 32 | rank.take(suffixes + prefix_length)
        prefix_length *= 2
    order = np.empty(size, np.int64)
    order[rank] = np.arange(size)
    return order


def _common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix length for each pair of distinct suffixes."""
    windows = np.ascontiguousarray(pack_uint64_windows(symbols))
    lcp = np.zeros(len(left), np.int64)
    active, width = np.arange(len(left)), 1
    while len(active):
        offsets = lcp[active, None] + 4 * np.arange(width)
        left_windows = windows.take(left[active, None] + offsets, mode="clip")
        right_windows = windows.take(right[active, None] + offsets, mode="clip")
        n_matched = np.logical_and.accumulate(
            left_windows == right_windows, axis=1
        ).sum(axis=1)
        lcp[active] += 4 * n_matched
        active = active[n_matched == width]
        width = min(2 * width, len(symbols) // max(len(active), 1))
    for _ in range(3):
        lcp += symbols[left + lcp] == symbols[right + lcp]
    return lcp
