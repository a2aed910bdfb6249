"""SentencePiece vocabulary loading, and pre-tokenization at boundaries that no piece can span."""

import os
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from airshed.llm import arrays

SPACE_MARK = "▁"
DEFAULT_MODEL = "piece_bpe_32k.model"


@dataclass(frozen=True)
class Vocabulary:
    """A model's lookup tables, sent to every task. Their size does not depend on the corpus."""

    ids: dict[str, int]
    """Token id of each regular piece, with space markers replaced by plain spaces."""
    scores: dict[str, float]
    byte_ids: list[int]
    """Byte fallback token ids, used to encode out-of-vocabulary characters."""
    surfaces: list[bytes]
    """Decoded bytes of each token id."""
    separable: np.ndarray
    """Per byte pair, whether the second byte starts a character and no piece contains the pair."""

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        """Load a model file, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

        The model must use byte fallback and identity normalization, apart from a leading space.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        model = SentencePieceProcessor(path)
        ids, byte_ids, surfaces = {}, [], []
        for token_id in range(len(model)):
            if model.is_byte(token_id):
                surfaces.append(bytes([len(byte_ids)]))
                byte_ids.append(token_id)
            elif model.is_control(token_id) or model.is_unknown(token_id):
                surfaces.append(model.decode([token_id]).encode())
            else:
                piece = model.id_to_piece(token_id).replace(SPACE_MARK, " ")
                surfaces.append(piece.encode())
                ids[piece] = token_id
        if len(byte_ids) != 256 or model.normalize(" A  \ufb01\t") != "▁▁A▁▁\ufb01\t":
            raise ValueError(
                "the model must have byte fallback and the identity normalizer"
            )
        if not set("".join(ids)) <= ids.keys():
            raise ValueError("every character of a piece must itself be a piece")

        separable = np.ones((256, 256), bool)
        separable[:, 0x80:0xC0] = False
        for pair in {pair for piece in ids for pair in pairwise(piece.encode())}:
            separable[pair] = False
        scores = {piece: model.get_score(token_id) for piece, token_id in ids.items()}
        return cls(ids, scores, byte_ids, surfaces, separable)

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Split texts at boundaries no piece can span, so each part can be tokenized independently.

        Returns the distinct pre-tokens, and the texts as a ragged array of indices into that list.
        """
        texts = pc.replace_substring(texts, SPACE_MARK, " ")
        prefixed = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
        data, offsets = arrays.flatten_bytes(prefixed)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self.separable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = (
            arrays.to_binary_array(data, boundaries)
            .view(pa.string())
            .dictionary_encode()
        )
        return (
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries, offsets),
        )
