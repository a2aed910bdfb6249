"""A sparse rule ensemble (RuleFit; Friedman and Popescu, 2008) compiled to one Spark expression.

Shallow boosted trees are used only to generate candidate rules, one per root-to-node path.
L1-regularized logistic regression then fits the rule weights, driving most of them to zero.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

_BINS = 64
_MIN_LEAF = 3


class Condition(NamedTuple):
    """A predicate that compares a statistic to a threshold with ``>`` or ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics):
        """Evaluate the condition on a struct column or a mapping of arrays."""
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log odds are an intercept plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, statistics: Column) -> Column:
        """Return the predicted probability as a column expression over a struct of statistics."""
        terms = [lit(self.intercept)]
        for rule, weight in self.weights.items():
            terms.append(when(_evaluate_rule(rule, statistics), weight).otherwise(0.0))
        # Sum pairwise to keep the expression tree shallow even with many rules.
        while len(terms) > 1:
            terms = [*terms[2:], terms[0] + terms[1]]
        return 1 / (1 + exp(-terms[0]))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        lines = [
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        ]
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def fit_rules(
    statistics: dict[str, np.ndarray],
    labels: np.ndarray,
    n_trees: int = 40,
    max_depth: int = 3,
    l1_penalty: float = 0.001,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit the log odds of label 1. Fall back to the smoothed prior if either class is missing."""
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if len(set(labels)) < 2:
        return RuleEnsemble(prior, {})
    unique_rules: dict[bytes, Rule] = {}
    for rule in sorted(
        _generate_candidate_rules(statistics, labels, prior, n_trees, max_depth, seed),
        key=len,
    ):
        unique_rules.setdefault(
            np.packbits(_evaluate_rule(rule, statistics)).tobytes(), rule
        )
    if not unique_rules:
        return RuleEnsemble(prior, {})
    activations = np.array(
        [_evaluate_rule(rule, statistics) for rule in unique_rules.values()], np.float32
    )
    intercept, weights = fit_lasso_logistic(activations.T, labels, l1_penalty)
    return RuleEnsemble(
        intercept, {r: float(w) for r, w in zip(unique_rules.values(), weights) if w}
    )


def fit_lasso_logistic(
    features: np.ndarray, labels: np.ndarray, l1_penalty: float
) -> tuple[float, np.ndarray]:
    """Fit an L1-regularized logistic regression and return its intercept and weights.

    The objective is mean log loss plus ``l1_penalty`` times the L1 norm of the weights. Each Newton
    step is solved by coordinate descent, then halved until the objective decreases.
    """
    design = np.column_stack([np.ones(len(labels), np.float32), features])
    penalties = np.append(0, np.full(features.shape[1], l1_penalty))

    def objective(weights: np.ndarray) -> float:
        logits = design @ weights.astype(np.float32)
        loss = np.mean(np.logaddexp(0, logits) - labels * logits, dtype=float)
        return loss + penalties @ abs(weights)

    weights = np.zeros(design.shape[1])
    for _ in range(30):
        probs = _sigmoid(design @ weights.astype(np.float32))
        gradient = ((probs - labels).astype(np.float32) @ design).astype(float) / len(
            labels
        )
        active = np.flatnonzero((weights != 0) | (abs(gradient) >= penalties))
        weighted_design = (
            design[:, active] * np.sqrt(probs * (1 - probs) + 1e-5)[:, None]
        )
        hessian = (weighted_design.T @ weighted_design).astype(float) / len(labels)
        step = np.zeros_like(weights)
        step[active] = _run_coordinate_descent(
            weights[active], gradient[active], hessian, penalties[active]
        )
        prev_objective = objective(weights)
        while objective(weights + step) > prev_objective and abs(step).max() > 1e-9:
            step /= 2
        weights += step
        if prev_objective - objective(weights) < 1e-7:
            break
    return float(weights[0]), weights[1:]


def _run_coordinate_descent(
    weights: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Return the step from ``weights`` towards the minimum of an L1-penalized quadratic."""
    new_weights = weights.copy()
    for _ in range(100):
        prev_weights = new_weights.copy()
        for j in np.flatnonzero((new_weights != 0) | (abs(gradient) > penalties)):
            rho = new_weights[j] * hessian[j, j] - gradient[j]
            optimum = np.copysign(max(abs(rho) - penalties[j], 0), rho) / hessian[j, j]
            gradient = gradient + hessian[j] * (optimum - new_weights[j])
            new_weights[j] = optimum
        if abs(new_weights - prev_weights).max() < 1e-4:
            break
    return new_weights - weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _evaluate_rule(rule: Rule, statistics):
    return reduce(and_, (condition.holds(statistics) for condition in rule))


def _generate_candidate_rules(
    statistics: dict[str, np.ndarray],
    labels: np.ndarray,
    prior: float,
    n_trees: int,
    max_depth: int,
    seed: int,
) -> Iterator[Rule]:
    """Yield the paths of gradient-boosted trees, each fitted on a random half of the statistics."""
    rng = np.random.default_rng(seed)
    logits = np.full(len(labels), prior)
    bins = {}
    for name, values in statistics.items():
        # Quantile edges cover dense regions; equal-width edges find the gaps around small clusters.
        grid = np.linspace(0, 1, _BINS)
        bin_edges = np.union1d(
            np.quantile(values, grid), values.min() + grid * np.ptp(values)
        )
        bins[name] = np.searchsorted(bin_edges, values)
    for _ in range(n_trees):
        probs = _sigmoid(logits)
        residuals, hessians = labels - probs, probs * (1 - probs)
        sampled_names = rng.permutation(list(statistics))[
            : -(-len(statistics) // 2)
        ].tolist()
        nodes = [((), np.arange(len(labels)))]
        while nodes:
            path, rows = nodes.pop()
            splits = [
                (
                    *_find_best_split(
                        bins[name][rows], residuals[rows], hessians[rows]
                    ),
                    name,
                )
                for name in (sampled_names if len(path) < max_depth else ())
            ]
            gain, split_bin, name = max(splits, default=(0, 0, ""))
            if gain <= 0:
                logits[rows] += 0.3 * residuals[rows].sum() / (hessians[rows].sum() + 1)
                continue
            values = statistics[name][rows]
            is_above = bins[name][rows] > split_bin
            threshold = float(values[~is_above].max() + values[is_above].min()) / 2
            for above in (False, True):
                rule = (*path, Condition(name, above, threshold))
                nodes.append((rule, rows[is_above == above]))
                yield rule


def _find_best_split(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[float, int]:
    """Return the second-order gain of the best split and the last bin on its left side."""
    count, resid_sum, hess_sum = (
        np.bincount(bins, w).cumsum() for w in (None, residuals, hessians)
    )
    gains = resid_sum**2 / (hess_sum + 1) + (resid_sum[-1] - resid_sum) ** 2 / (
        hess_sum[-1] - hess_sum + 1
    )
    gains = np.where(
        np.minimum(count, count[-1] - count) >= _MIN_LEAF, gains - gains[-1], 0
    )
    return float(gains.max()), int(gains.argmax())
