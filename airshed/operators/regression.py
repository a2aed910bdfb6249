"""Robust linear regression for a small number of features and any number of rows."""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame


def prediction_expr(weights: Mapping[str, float]) -> str:
    """Return a SQL expression that applies the fitted weights to their feature columns."""
    return f"({' + '.join(f'{weight}D * {feature}' for feature, weight in weights.items())})"


def fit_huber(
    df: DataFrame,
    feature_cols: Sequence[str],
    target_col: str,
    delta: float,
    l2_penalty: float = 1.0,
    num_iterations: int = 2,
) -> dict[str, float]:
    """Fit a Huber regression by iteratively reweighted least squares (IRLS).

    The loss is linear for residuals beyond ``delta``. Each iteration builds the normal equations
    in one aggregation, whereas MLlib's Huber loss needs dozens. The L2 penalty shrinks the weights
    towards zero, and empty input gives all-zero weights. Weights are rounded to six decimals so
    that they do not depend on summation order.
    """
    columns = [*feature_cols, target_col]
    index_pairs = list(combinations_with_replacement(range(len(columns)), 2))
    sums = ", ".join(
        f"coalesce(sum(_trust * {columns[i]} * {columns[j]}), 0)"
        for i, j in index_pairs
    )
    weights = dict.fromkeys(feature_cols, 0.0)
    for _ in range(num_iterations):
        sample_weight = f"{delta}D / greatest(abs({target_col} - {prediction_expr(weights)}), {delta}D)"
        weighted_df = df.selectExpr(*columns, f"{sample_weight} AS _trust")
        moments = np.zeros((len(columns), len(columns)))
        for (i, j), total in zip(
            index_pairs, weighted_df.selectExpr(f"array({sums})").collect()[0][0]
        ):
            moments[i, j] = moments[j, i] = total
        regularized_gram = moments[:-1, :-1] + l2_penalty * np.eye(len(feature_cols))
        solution = np.linalg.solve(regularized_gram, moments[:-1, -1])
        weights = dict(zip(feature_cols, solution.round(6).tolist()))
    return weights
