import os
import random
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from airshed.llm import piece_codec, queries
from airshed.llm.piece_codec import Decoder, Encoder, decode, encode
from airshed.llm.token_counts import (
    UNKNOWN_PENALTY,
    ForwardTrie,
    count_tokens,
    piece_log_probabilities,
)
from airshed.llm.vocabulary import DEFAULT_MODEL, Vocabulary
from tests.llm.support import documents, make_edge_case_rows, generate_text, same_rows

EDGE_CASE_TEXTS = [
    "<s>a</s><unk><0x41>",
    "a\r\n\r\nb",
    "▁ ▁▁a",
    "\ufffd\ufeff",
    "𝔘 😀😀",
    "=" * 77,
    "1234.50",
]
EDGE_CASE_TEXTS += [" " * n + tail for n in range(40) for tail in ("", "the", "\n")]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


def test_encode_matches_sentencepiece_for_all_pieces_and_random_concatenations(
    vocabulary, library
):
    rng = random.Random(0)
    pieces = list(vocabulary.ids)
    texts = [*EDGE_CASE_TEXTS, *pieces, *("\n" + piece for piece in pieces)]
    for pool in (pieces, pieces[:600], list("ab -=.*\n\t")):
        texts += ["".join(rng.choices(pool, k=rng.randint(2, 30))) for _ in range(3000)]
    ids = Encoder(vocabulary).encode(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    decoded = Decoder(vocabulary).decode(ids)
    assert decoded.to_pylist() == list(map(library.decode, ids.to_pylist()))


@pytest.mark.parametrize("fewest_in_step", [1, 16, 10**9])
def test_token_ids_are_independent_of_batching_and_pair_cache_eviction(
    vocabulary, library, monkeypatch, fewest_in_step
):
    monkeypatch.setattr(piece_codec, "_FEWEST_IN_STEP", fewest_in_step)
    monkeypatch.setattr(piece_codec, "_PAIR_SLOTS", 31)
    rng = random.Random(2)
    pieces = list(vocabulary.ids)
    encoder = Encoder(vocabulary)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 10 * seed).replace(" ", "") for seed in range(30)),
    ]
    texts += [
        "".join(rng.choices([*pieces, *"𝔘\x00ÿ" * 999], k=20)) for _ in range(300)
    ]
    for batch in (texts, texts[::7], [""], texts[-1:]):
        assert encoder.encode(pa.array(batch)).to_pylist() == library.encode(batch)


def test_decode_matches_sentencepiece_for_random_ids(vocabulary, library):
    rng = random.Random(1)
    pool = [*range(300), *[0, 1, 2, 35, 259, 28705] * 20]
    id_sequences = [rng.choices(pool, k=rng.randint(1, 6)) for _ in range(5000)]
    decoded = Decoder(vocabulary).decode(pa.array(id_sequences, pa.list_(pa.int32())))
    assert decoded.to_pylist() == library.decode(id_sequences)


def test_edge_case_rows_round_trip(spark, vocabulary, library):
    rows = make_edge_case_rows()
    encoded_df = encode(documents(spark, rows), vocabulary)
    assert same_rows(
        encoded_df.collect(), [(n, library.encode(text or "")) for n, text in rows]
    )
    expected = [(n, (text or "").replace("▁", " ")) for n, text in rows]
    assert same_rows(decode(encoded_df, vocabulary).collect(), expected)
    null_ids_df = spark.createDataFrame(
        [(1, None), (2, [272, None])], "doc_id long, ids array<int>"
    )
    assert same_rows(decode(null_ids_df, vocabulary).collect(), [(1, ""), (2, "the")])


def test_round_trip_query(spark, sample_data, library):
    def hash_text(text):
        return sha256(text.encode()).hexdigest()

    expected = []
    for row in pq.read_table(sample_data / "sf0.01/documents.parquet").to_pylist():
        ids = library.encode(row["text"])
        digests = hash_text(",".join(map(str, ids))), hash_text(library.decode(ids))
        expected.append((row["doc_id"], len(ids), *digests))
    result_df = queries.piece_round_trip(spark, str(sample_data / "sf0.01"))
    assert same_rows(result_df.collect(), expected)


def viterbi(text, scores):
    """Return the log probability and token count of the best segmentation of the unsplit text."""
    text = " " + text.replace("▁", " ") if text else ""
    unknown_score = min(scores.values()) - UNKNOWN_PENALTY
    best = [(0.0, 0)]
    for end in range(1, len(text) + 1):
        paths = [
            (best[start][0] + scores[text[start:end]], best[start][1] + 1)
            for start in range(max(0, end - 16), end)
            if text[start:end] in scores
        ]
        byte_fallback = (
            best[-1][0] + unknown_score,
            best[-1][1] + len(text[end - 1].encode()),
        )
        best.append(max(paths, default=byte_fallback))
    return best[-1]


@pytest.mark.parametrize("trie_nodes", [20, 600_000])
def test_token_counts_match_full_text_viterbi(spark, vocabulary, trie_nodes):
    rows = [*enumerate(EDGE_CASE_TEXTS), *make_edge_case_rows(8_000)]
    scores = piece_log_probabilities(vocabulary)
    counts = count_tokens(documents(spark, rows), vocabulary, trie_nodes).collect()
    assert [row.doc_id for row in counts] == [doc_id for doc_id, _ in rows]
    for row, (_, text) in zip(counts, rows):
        log_prob, n_tokens = viterbi(text, scores)
        assert (row.log_prob, row.n_tokens) == (pytest.approx(log_prob), n_tokens)


def test_token_counts_match_huggingface_unigram(spark, vocabulary):
    reference = Unigram(
        [("<unk>", -99.0), *piece_log_probabilities(vocabulary).items()], 0, False
    )
    rows = [(seed, generate_text(seed, 200)) for seed in range(20)]
    counts_df = count_tokens(documents(spark, rows), vocabulary).select(
        "doc_id", "n_tokens"
    )
    assert same_rows(
        counts_df.collect(),
        [(n, len(reference.tokenize(" " + text))) for n, text in rows],
    )


def test_trie_reuses_shared_prefixes_and_breaks_ties_by_fewest_tokens():
    trie = ForwardTrie({"a": -1.0, "b": -1.0, "ab": -2.0}, max_nodes=100)
    assert [trie.insert(word)[1] for word in ("abab", "aba", "abb", "abé")] == [
        2,
        2,
        2,
        3,
    ]
    assert len(trie) == 6


def test_handles_empty_input_and_empty_texts(spark, vocabulary):
    for rows in ([], [(1, None), (2, "")]):
        docs = documents(spark, rows)
        assert same_rows(
            encode(docs, vocabulary, True).collect(), [(n, [], "") for n, _ in rows]
        )
        counts = count_tokens(docs, vocabulary).collect()
        assert same_rows(counts, [(n, 0, 0, 0.0) for n, _ in rows])
