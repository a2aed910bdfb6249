"""Train a correction to a simple baseline and evaluate it against that baseline."""

import json
import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from airshed.functions.values import settled
from airshed.operators.regression import fit_huber, prediction_expr
from airshed.runtime.scratch import ScratchDir, observe_metrics
from airshed.sources.warehouse import Warehouse
from airshed.tables import Table

log = logging.getLogger(__name__)

MODEL_SCORES = Table(
    "svc",
    "model_scores",
    {
        "model": "string",
        "trained_at": "timestamp",
        "weights": "string",
        "training_rows": "bigint",
        "test_rows": "bigint",
        "model_error": "double",
        "baseline_error": "double",
    },
    key=("model", "trained_at"),
)

# Huber delta on the log scale: a relative error above about one third is treated as an outlier.
_SPIKE_THRESHOLD = 0.3


def correct_baseline(
    warehouse: Warehouse,
    model_name: str,
    examples: DataFrame,
    features: Mapping[str, str],
) -> DataFrame:
    """Train on the examples that are not ``held_out`` and add ``predicted`` to every example.

    Each example has a ``baseline`` and, if known, an ``actual`` value; ``features`` maps names to
    SQL expressions. Pollution varies multiplicatively, so the target is the log ratio of actual to
    baseline. Without training data, the prediction falls back to the baseline. The model's and the
    baseline's mean absolute errors on the held-out set are logged and appended to ``MODEL_SCORES``.
    """
    examples = ScratchDir(warehouse.spark).keep(
        examples.selectExpr(
            "*",
            *(
                f"double({expression}) AS {name}"
                for name, expression in features.items()
            ),
            "log1p(actual) - log1p(baseline) AS miss",
        )
    )
    train_condition = "actual IS NOT NULL AND NOT held_out"
    weights = fit_huber(
        examples.filter(train_condition), list(features), "miss", _SPIKE_THRESHOLD
    )
    corrected_expr = settled(
        f"greatest(expm1(log1p(baseline) + {prediction_expr(weights)}), 0)"
    )
    predictions_df = examples.selectExpr(
        "*", f"{corrected_expr if any(weights.values()) else 'baseline'} AS predicted"
    )

    scores_df, error_metrics = observe_metrics(
        predictions_df.selectExpr(
            f"count_if({train_condition}) AS training_rows",
            "count_if(held_out) AS test_rows",
            "avg(abs(predicted - actual)) FILTER (WHERE held_out) AS model_error",
            "avg(abs(baseline - actual)) FILTER (WHERE held_out) AS baseline_error",
            "current_timestamp() AS trained_at",
        ).withColumns({"model": lit(model_name), "weights": lit(json.dumps(weights))}),
        model="max(model_error)",
        baseline="max(baseline_error)",
    )
    warehouse.append(MODEL_SCORES, scores_df)
    log.info("%s: mean absolute test errors %s", model_name, error_metrics.get)
    return predictions_df
