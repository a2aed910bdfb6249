"""SentencePiece BPE encoding by dynamic programming over prefixes, and decoding.

A piece sequence is the BPE encoding of a text if and only if every adjacent pair is *compatible*:
encoding the pair's concatenated text yields the same two pieces. Each prefix therefore has exactly
one possible last piece: the match that is compatible with the preceding piece. An automaton finds
the matches, a forward pass fills the table of last pieces, and backtracking recovers the ids.
"""

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col

from airshed.llm import arrays
from airshed.llm.corpus import texts
from airshed.llm.piece_automaton import (
    BOUNDARY_BYTE,
    PieceAutomaton,
    add_row_boundaries,
)
from airshed.llm.vocabulary import Vocabulary

# A prime, so that pairs with one piece in common spread over all slots.
_PAIR_SLOTS = 1_048_573
_RECENT_PAIRS = 1 << 16
_FEWEST_IN_STEP = 16
# Python decodes each invalid byte to one of these surrogates; SentencePiece uses U+FFFD.
_STRAY_BYTES = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")


def encode(
    docs: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, without BOS or EOS tokens.

    ``round_trip`` adds a ``decoded`` column in the same pass. Null or empty text has no tokens.
    Merges with equal scores apply left to right, as in SentencePiece. Rows are processed
    independently without a shuffle, so null and duplicate document ids pass through. Empty input
    gives empty output.
    """

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        decoder = Decoder(vocabulary)
        for batch in arrays.slice_batches(batches):
            columns = {"doc_id": batch["doc_id"], "ids": encoder.encode(batch["text"])}
            if round_trip:
                columns["decoded"] = decoder.decode(columns["ids"])
            yield pa.record_batch(columns)

    schema = "doc_id long, ids array<int>" + (", decoded string" if round_trip else "")
    return texts(docs).mapInArrow(encode_batches, schema)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's token ``ids``, returning ``doc_id`` and ``text``.

    A null list is treated as empty and null ids are skipped. Out-of-vocabulary ids raise an error.
    """

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(vocabulary)
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": decoder.decode(batch["ids"])}
            )

    ids = coalesce(array_compact("ids"), array()).cast("array<int>").alias("ids")
    rows = encoded.select(col("doc_id").cast("long"), ids)
    return rows.mapInArrow(decode_batches, "doc_id long, text string")


class Encoder:
    """A vectorized encoder that processes a batch's distinct pre-tokens in one prefix table."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._automaton = PieceAutomaton(vocabulary)
        self._pairs = _PairCompatibilityCache(vocabulary)

    def encode(self, column: pa.Array) -> pa.Array:
        """Return the token ids of each text."""
        pre_tokens, indices, offsets = self._vocabulary.pre_tokens(column)
        data, boundaries = add_row_boundaries(pre_tokens)
        last_ids = self._last_pieces(data, boundaries[:-1] + 1)
        is_token_end = np.zeros(len(data), bool)
        ends = boundaries[1:] - 1
        while len(ends := ends[data[ends] != BOUNDARY_BYTE]):
            is_token_end[ends] = True
            ends -= self._automaton.lengths[last_ids[ends]]
        ids = last_ids[is_token_end]
        id_offsets = arrays.lengths_to_offsets(is_token_end)[boundaries]
        lengths = np.diff(id_offsets)[indices]
        ordered_ids = ids[arrays.concat_ranges(id_offsets[indices], lengths)]
        return arrays.to_list_array(
            ordered_ids, arrays.lengths_to_offsets(lengths)[offsets]
        )

    def _last_pieces(self, data: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the last piece id of every prefix of the pre-tokens starting at ``positions``.

        Matches are tried longest first. One must be compatible, so the shortest needs no check.
        """
        lengths = self._automaton.lengths
        suffixes = self._automaton.shorter
        last_ids = self._automaton.longest_matches(data)
        while (
            len(positions := positions[data[positions] != BOUNDARY_BYTE])
            >= _FEWEST_IN_STEP
        ):
            pending = positions
            while len(pending := pending[suffixes[last_ids[pending]] >= 0]):
                ids = last_ids[pending]
                pending = pending[
                    ~self._pairs.test_all(last_ids[pending - lengths[ids]], ids)
                ]
                last_ids[pending] = suffixes[last_ids[pending]]
            positions += 1

        # Vectorizing is not worth it for the few longest pre-tokens, which may be entire texts.
        is_compatible = lru_cache(_RECENT_PAIRS)(self._pairs.test)
        text, table, lengths, suffixes = map(
            memoryview, (data, last_ids, lengths, suffixes)
        )
        for pos in positions.tolist():
            while text[pos] != BOUNDARY_BYTE:
                piece = table[pos]
                while suffixes[piece] >= 0 and not is_compatible(
                    table[pos - lengths[piece]], piece
                ):
                    piece = table[pos] = suffixes[piece]
                pos += 1
        return last_ids


class _PairCompatibilityCache:
    """Checks whether pairs of piece ids are compatible, storing results in a fixed-size cache."""

    def __init__(self, vocabulary: Vocabulary):
        self._scores = vocabulary.scores
        self._n_ids = len(vocabulary.surfaces)
        self._pieces = {piece_id: piece for piece, piece_id in vocabulary.ids.items()}
        self._histories: dict[int, list[tuple[str, str, float]]] = {}
        self._known = np.full(_PAIR_SLOTS, -1)
        self._verdicts = np.zeros(_PAIR_SLOTS, bool)

    def test_all(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Run ``test`` on many pairs with caching. A slot collision evicts the older pair."""
        keys = left_ids.astype(np.int64) * self._n_ids + right_ids
        slots = keys % _PAIR_SLOTS
        results = self._verdicts[slots]
        is_miss = self._known[slots] != keys
        if is_miss.any():
            new_keys, inverse = np.unique(keys[is_miss], return_inverse=True)
            computed = np.array(
                [self.test(*divmod(key, self._n_ids)) for key in new_keys.tolist()]
            )
            results[is_miss] = computed[inverse]
            slots, first_idx = np.unique(new_keys % _PAIR_SLOTS, return_index=True)
            self._known[slots], self._verdicts[slots] = (
                new_keys[first_idx],
                computed[first_idx],
            )
        return results

    def test(self, left_id: int, right_id: int) -> bool:
        """Replay both pieces' merges and check that no merge across their boundary takes priority.

        Nothing merges with a ``left_id`` that is a byte, such as the boundary before a pre-token.
        """
        right_steps = self._histories.get(right_id) or self._merge(right_id)
        if right_steps[-1][0] != self._pieces[right_id]:
            return False
        if left_id not in self._pieces:
            return True
        left_steps = self._histories.get(left_id) or self._merge(left_id)
        i = 0
        j = 0
        while True:
            (_, left_symbol, left_score), (right_symbol, _, right_score) = (
                left_steps[i],
                right_steps[j],
            )
            cross_score = self._scores.get(left_symbol + right_symbol, -inf)
            if cross_score > left_score and cross_score >= right_score:
                return False
            if left_score == right_score == -inf:
                return True
            i, j = (i + 1, j) if left_score >= right_score else (i, j + 1)

    def _merge(self, piece_id: int) -> list[tuple[str, str, float]]:
        """Record the first symbol, last symbol and next score at each step of merging a piece."""
        symbols = list(self._pieces[piece_id])
        steps = self._histories.setdefault(piece_id, [])
        while True:
            scores = [self._scores.get(a + b, -inf) for a, b in pairwise(symbols)]
            best_score = max(scores, default=-inf)
            steps.append((symbols[0], symbols[-1], best_score))
            if best_score == -inf:
                return steps
            idx = scores.index(best_score)
            symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]


class Decoder:
    """Decodes token ids to text, matching SentencePiece behaviour."""

    def __init__(self, vocabulary: Vocabulary):
        self._surfaces = pa.array(vocabulary.surfaces, pa.large_binary())
        self._opens_word = np.zeros(len(vocabulary.surfaces), bool)
        for piece, piece_id in vocabulary.ids.items():
            self._opens_word[piece_id] = piece.startswith(" ")

    def decode(self, column: pa.Array) -> pa.Array:
        """Decode each list of ids, stripping the leading space added during encoding."""
        ids, offsets = arrays.flatten_lists(column)
        data, byte_offsets = arrays.flatten_bytes(self._surfaces.take(ids))
        starts = byte_offsets[offsets[:-1]]
        ends = byte_offsets[offsets[1:]]
        non_empty = starts < ends
        first_visible = ids[
            np.searchsorted(byte_offsets, starts[non_empty], side="right") - 1
        ]
        starts[non_empty] += self._opens_word[first_visible]
        # A control token decodes to nothing, but a multi-byte character cannot span one.
        controls = byte_offsets[:-1][np.diff(byte_offsets) == 0]
        decoded = []
        for start, end in zip(starts, ends):
            splits = [
                start,
                *controls[slice(*np.searchsorted(controls, [start, end]))],
                end,
            ]
            decoded.append(
                "".join(_decode_utf8(data[a:b].tobytes()) for a, b in pairwise(splits))
            )
        return pa.array(decoded, pa.string())


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return content.decode(errors="surrogateescape").translate(_STRAY_BYTES)
