"""Words and word n-grams of whole texts, as ragged arrays of 64-bit hashes."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airshed.llm import arrays

WHITESPACE = b" \t\n\x0b\x0c\r"


def hash_words(
    texts: pa.Array, separators: bytes = WHITESPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts on runs of ``separators`` and return the word hashes and per-text offsets."""
    data, starts, ends, offsets = find_word_spans(texts, separators)
    return hash_spans(data, starts, ends), offsets


def find_word_spans(
    texts: pa.Array, separators: bytes = WHITESPACE
) -> tuple[np.ndarray, ...]:
    """Return the flattened bytes, word start and end positions, and per-text word offsets."""
    data, offsets = arrays.flatten_bytes(
        pc.binary_join_element_wise(texts, "", chr(separators[0]))
    )
    is_word_byte = bytes(byte not in separators for byte in range(256))
    starts, ends = arrays.find_true_runs(
        np.frombuffer(data.tobytes().translate(is_word_byte), bool)
    )
    return data, starts, ends, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the full contents of each non-empty span in 8-byte blocks."""
    n_blocks = (ends - starts + 7) // 8
    positions = np.repeat(starts, n_blocks) + 8 * arrays.concat_ranges(0, n_blocks)
    remaining = (np.repeat(ends, n_blocks) - positions).view(np.uint64)
    content = arrays.pack_uint64_windows(data)[positions] << (
        64 - 8 * np.minimum(remaining, 8)
    )
    block_hashes = arrays.mix64(content ^ arrays.mix64(remaining))
    return arrays.row_sums(
        block_hashes.view(np.int64), arrays.lengths_to_offsets(n_blocks)
    )


def hash_ngrams(
    words: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word n-gram. A non-empty text under ``n`` words gets one hash of all its words."""
    padded = np.insert(words, np.repeat(offsets[1:], n - 1), 0).view(np.uint64)
    hashes = arrays.mix64(padded)
    for shift in range(1, n):
        hashes = arrays.mix64(hashes[:-1] + padded[shift:])
    n_words = np.diff(offsets)
    counts = np.maximum(n_words - n + 1, np.minimum(n_words, 1))
    starts = offsets[:-1] + (n - 1) * np.arange(len(counts))
    return hashes[arrays.concat_ranges(starts, counts)].view(
        np.int64
    ), arrays.lengths_to_offsets(counts)


def count_values_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's sorted distinct values, their counts in that row, and the row offsets."""
    sorted_values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        sorted_values[start:end].sort()
    runs = arrays.run_offsets(sorted_values, arrays.offsets_to_row_indices(offsets))
    return sorted_values[runs[:-1]], np.diff(runs), np.searchsorted(runs, offsets)
