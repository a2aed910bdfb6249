import zlib
from math import log1p

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import struct

from airshed.llm import queries
from airshed.llm.quality import (
    filter_quality,
    fit_quality_model,
    score_quality,
    text_statistics,
)
from airshed.llm.rule_ensemble import fit_rules, fit_lasso_logistic
from tests.llm.support import documents, make_edge_case_rows, generate_text, same_rows


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    features = (rng.random((3000, 20)) < 0.4).astype(np.float32)
    targets = (
        rng.logistic(size=3000) < 3 * features[:, 0] - 2 * features[:, 1]
    ).astype(float)
    intercept, weights = fit_lasso_logistic(features, targets, 0.01)
    residuals = 1 / (1 + np.exp(-intercept - features @ weights)) - targets
    gradient = residuals @ features / 3000
    nonzero = weights != 0
    assert residuals.mean() == pytest.approx(0, abs=1e-4)
    assert gradient[nonzero] == pytest.approx(
        -0.01 * np.sign(weights[nonzero]), abs=1e-4
    )
    assert abs(gradient[~nonzero]).max() <= 0.0101 and 2 <= nonzero.sum() <= 5


def test_sparse_rules_learn_conjunction_and_spark_scores_match_numpy(spark):
    values = np.random.default_rng(1).random((3000, 4))
    features = dict(zip("abcd", values.T))
    true_labels = (values[:, 0] > 0.6) & (values[:, 1] < 0.5)
    model = fit_rules(dict(zip("abcd", values[:2000].T)), true_labels[:2000] * 1.0)
    logits = model.intercept + sum(
        weight * np.all([condition.holds(features) for condition in rule], axis=0)
        for rule, weight in model.weights.items()
    )
    assert (
        len(model.weights) < 20
        and np.mean((logits > 0)[2000:] == true_labels[2000:]) > 0.98
    )
    df = spark.createDataFrame(values.tolist(), [*"abcd"])
    scored_df = df.select(model.probability(struct("*")))
    assert [score for (score,) in scored_df.collect()] == pytest.approx(
        1 / (1 + np.exp(-logits))
    )


def test_text_statistics_match_hand_computed_values(spark):
    docs = documents(spark, [(1, "Go go GO go\n$12.\n$12."), (2, None)])
    text_stats, null_stats = (
        row.statistics for row in docs.select(text_statistics()).collect()
    )
    char_ratios = [3 / 21, 4 / 21, 5 / 21, 2 / 21, 2 / 21]
    word_stats = [log1p(6), 16 / 6, 4 / 6, 3 / 6, 4 / 6, 1 / 4]
    assert text_stats == pytest.approx([*char_ratios, *word_stats, log1p(2), 1 / 3])
    assert set(null_stats) == {0}


def test_handles_edge_case_rows_and_labels(spark):
    # Documents with odd IDs contain synthetic low-quality text.
    rows = [
        (n, generate_text(n, 50).replace(" ", "$$$ " if n % 2 else " "))
        for n in range(80)
    ]
    label_rows = [(n, 1 - n % 2) for n in range(60)] + [
        (None, 1),
        (0, 1),
        (2, None),
        (4, 7),
        (9001, 0),
    ]
    model = fit_quality_model(
        documents(spark, rows + make_edge_case_rows()), labels(spark, label_rows)
    )
    filtered_df = filter_quality(documents(spark, rows), model, 0.5)
    assert same_rows(filtered_df.collect(), documents(spark, rows[::2]).collect())

    scored = score_quality(documents(spark, make_edge_case_rows()), model).collect()
    assert [row.doc_id for row in scored] == [
        doc_id for doc_id, _ in make_edge_case_rows()
    ]
    assert (
        all(0 < row.score < 1 for row in scored) and scored[0].score == scored[1].score
    )
    assert score_quality(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("known", "score"), [([], 1 / 2), ([(1, 1)], 2 / 3), ([(1, 0), (1, 1)], 1 / 2)]
)
def test_falls_back_to_smoothed_prior_with_too_few_labels(spark, known, score):
    docs = documents(spark, [(1, "text")])
    model = fit_quality_model(docs, labels(spark, known))
    assert score_quality(docs, model).first().score == pytest.approx(score)


def test_held_out_accuracy_on_sample_data(spark, sample_data):
    table = pq.read_table(sample_data / "sf0.1/labels.parquet").to_pydict()
    true_labels = dict(zip(table["doc_id"], table["quality"]))
    predictions = queries.quality_scores(spark, str(sample_data / "sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in predictions
    )
    assert all(row.predicted == (row.score >= 0.3) for row in predictions)
    held_out_rows = [
        row for row in predictions if row.held_out and row.doc_id in true_labels
    ]
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in held_out_rows])
        >= 0.95
    )
