import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from airshed.llm import queries
from airshed.llm.gru import PADDING, BidirectionalGru
from airshed.llm.language import fit_language_model, identify_language
from tests.llm.support import documents, make_edge_case_rows, generate_text, same_rows

# Two synthetic languages with identical letter frequencies, distinguishable only by letter order.
LANGUAGES = {"up": ["abc", "bcd", "cda", "dab"], "down": ["cba", "dcb", "adc", "bad"]}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 40, LANGUAGES[lang]), lang)
        for n in range(40)
        for lang in LANGUAGES
    ]
    rows += [(None, None, "up"), (1, "1234", "digits"), (2, "unlabelled", None)]
    return fit_language_model(documents(spark, rows, ", lang string"), steps=200)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = [
        w.astype(float) * 2 for w in BidirectionalGru.untrained(3, 4, rng).weights()
    ]
    network = BidirectionalGru(*weights)
    labels = np.array([0, 2, 1, 2])
    windows = rng.integers(0, 5, (7, 4))
    windows[5:, 0] = PADDING
    for weight, gradient in zip(weights, network.gradients(windows, labels)[1]):
        delta = 1e-7 * rng.normal(size=weight.shape)
        loss_before, _ = network.gradients(windows, labels)
        weight += delta
        loss_after, _ = network.gradients(windows, labels)
        assert loss_after - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_distinguishes_languages_by_byte_sequence(spark, model):
    assert model.languages == ["down", "up"]
    expected = [(n, ["up", "down"][n % 2]) for n in range(100, 140)]
    docs = documents(
        spark, [(n, generate_text(n, 5, LANGUAGES[lang])) for n, lang in expected]
    )
    assert same_rows(identify_language(docs, model).drop("score").collect(), expected)


def test_prediction_uses_full_text(spark, model):
    text = f"{generate_text(0, 20_000, LANGUAGES['up'])} {generate_text(1, 60_000, LANGUAGES['down'])}"
    (row,) = identify_language(documents(spark, [(1, text)]), model).collect()
    assert (row.lang_pred, row.score) == ("down", pytest.approx(0.75, abs=0.03))


def test_handles_edge_case_rows(spark, model):
    rows = [*make_edge_case_rows(), (1, "12 - 3!"), (2, "漢")]
    predictions = identify_language(documents(spark, rows), model).collect()
    for row, (doc_id, text) in zip(predictions, rows, strict=True):
        assert row.doc_id == doc_id
        if any(map(str.isalpha, text or "")):
            assert row.lang_pred in LANGUAGES and 0.5 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_handles_empty_input_and_empty_training_set(spark, model):
    empty_df = documents(spark, [], ", lang string")
    assert identify_language(empty_df, model).collect() == []
    predictions_df = identify_language(
        documents(spark, [(1, "abc")]), fit_language_model(empty_df)
    )
    assert same_rows(predictions_df.collect(), [(1, "und", 0.0)])


def test_held_out_accuracy_on_sample_data(spark, sample_data):
    table = pq.read_table(sample_data / "sf0.01/documents.parquet").to_pydict()
    true_labels = dict(zip(table["doc_id"], table["lang"]))
    predictions = queries.language_predictions(
        spark, str(sample_data / "sf0.01")
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.97
    )
