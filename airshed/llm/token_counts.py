"""Token counting under a unigram model, using Viterbi segmentation memoized in a trie.

The best segmentation of a prefix does not depend on what follows it. Each task therefore inserts
its distinct pre-tokens into a trie whose nodes store the forward score and token count of that
segmentation. Only newly added nodes need computing, and a pre-token's count is at its last node.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airshed.llm import arrays
from airshed.llm.corpus import texts
from airshed.llm.vocabulary import Vocabulary

UNITS_PER_NAT = 1 << 20
UNKNOWN_PENALTY = 10.0
# Pack a path into one integer (cost in high bits, token count in low bits) so smaller is better.
_COUNT_RANGE = 1 << 32
_CHARACTER_RANGE = 0x110001
_SLICE_BYTES = 1 << 22


def piece_log_probabilities(vocabulary: Vocabulary) -> dict[str, float]:
    """Return the unigram log probability of each piece in the vocabulary.

    Unigram model files store log probabilities. BPE model files store only integer ranks, which
    are converted to probabilities using Zipf's law.
    """
    scores = vocabulary.scores
    if not all(score.is_integer() for score in scores.values()):
        return scores
    ranked = sorted(scores, key=scores.get, reverse=True)
    normalizer = sum(1 / rank for rank in range(1, len(ranked) + 1))
    return {piece: -math.log(rank * normalizer) for rank, piece in enumerate(ranked, 1)}


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, max_trie_nodes: int = 600_000
) -> DataFrame:
    """Return ``doc_id``, ``n_pre_tokens``, ``n_tokens`` and ``log_prob`` per row, with no shuffle.

    Uses the most likely segmentation, breaking ties by fewest tokens. Out-of-vocabulary characters
    count as one token per byte. Null or empty texts yield zeros. Rows are independent, so null and
    duplicate ids pass through, and empty input produces empty output. Each task resets its trie
    after ``max_trie_nodes`` nodes, which bounds memory without affecting results.
    """
    log_probabilities = piece_log_probabilities(vocabulary)

    def count_partition_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        trie = ForwardTrie(log_probabilities, max_trie_nodes)
        for batch in arrays.slice_batches(batches, _SLICE_BYTES):
            pre_tokens, indices, offsets = vocabulary.pre_tokens(batch["text"])
            pre_tokens = pre_tokens.to_numpy(zero_copy_only=False)
            costs, counts = np.fromiter(
                map(trie.insert, pre_tokens), (np.int64, 2), len(pre_tokens)
            ).T
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_pre_tokens": np.diff(offsets),
                    "n_tokens": arrays.row_sums(counts[indices], offsets),
                    "log_prob": -arrays.row_sums(costs[indices], offsets)
                    / UNITS_PER_NAT,
                }
            )

    schema = "doc_id long, n_pre_tokens long, n_tokens long, log_prob double"
    return texts(docs).mapInArrow(count_partition_tokens, schema)


class ForwardTrie:
    """A trie of pre-tokens that caches the best segmentation's cost and token count per prefix."""

    def __init__(self, log_probabilities: dict[str, float], max_nodes: int):
        # Piece suffixes map to 0, which tells the backward search that a longer piece may match.
        self._steps = {
            piece[i:]: 0 for piece in log_probabilities for i in range(1, len(piece))
        }
        self._steps |= {
            piece: _cost(score) + 1 for piece, score in log_probabilities.items()
        }
        self._unknown = _cost(min(log_probabilities.values()) - UNKNOWN_PENALTY)
        self._max_nodes = max_nodes
        self._children: dict[int, int] = {}
        self._paths = [0]

    def __len__(self) -> int:
        return len(self._children)

    def insert(self, pre_token: str) -> tuple[int, int]:
        """Add a pre-token if it is new, and return its cost and token count."""
        if len(self._paths) > self._max_nodes:
            self._children, self._paths = {}, [0]
        children, paths = self._children, self._paths
        node, prefix_paths = 0, [0]
        for character in pre_token:
            edge = node * _CHARACTER_RANGE + ord(character)
            node = children.get(edge)
            if node is None:
                node = children[edge] = len(paths)
                paths.append(self._best_path(pre_token, prefix_paths))
            prefix_paths.append(paths[node])
        return divmod(prefix_paths[-1], _COUNT_RANGE)

    def _best_path(self, pre_token: str, prefix_paths: list[int]) -> int:
        """Return the best path for the next prefix, given the best paths for all shorter ones."""
        steps, end = self._steps, len(prefix_paths)
        character = pre_token[end - 1]
        best = prefix_paths[-1] + (
            steps.get(character) or self._unknown + len(character.encode())
        )
        for start in range(end - 2, -1, -1):
            step = steps.get(pre_token[start:end])
            if step is None:
                break
            if step and (path := prefix_paths[start] + step) < best:
                best = path
        return best


def _cost(log_probability: float) -> int:
    return round(-log_probability * UNITS_PER_NAT) * _COUNT_RANGE
