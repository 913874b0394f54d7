"""Sparse rule ensembles (Friedman and Popescu, "Predictive learning via rule ensembles", 2008).

Shallow boosted trees generate candidate rules, and a lasso selects a sparse subset. The model compiles
to a single human-readable Spark expression.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_TREE_DEPTH = 3
_ROWS_PER_TREE = 4000
_MIN_LEAF_SIZE = 2
_LEARNING_RATE = 0.1
MAX_SWEEPS = 5000


class Condition(NamedTuple):
    statistic: str
    above: bool
    threshold: float


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model in which a row's log-odds are the intercept plus the weights of its matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, features_col: str) -> Column:
        """Compile the rules into an expression for the probability of label 1, given the struct `features_col`."""
        terms = "".join(
            f" + if({_rule_to_sql(rule, features_col)}, {weight!r}D, 0D)"
            for rule, weight in self.weights.items()
        )
        return F.expr(f"1 / (1 + exp(-({self.intercept!r}D{terms})))")

    def __str__(self) -> str:
        lines = [f"{self.intercept:+.2f} always"]
        for rule, weight in sorted(
            self.weights.items(), key=lambda entry: -abs(entry[1])
        ):
            conditions = (
                f"{name} {'>' if above else '<='} {threshold:.4g}"
                for name, above, threshold in rule
            )
            lines.append(f"{weight:+.2f} if {' and '.join(conditions)}")
        return "\n".join(lines)


def _rule_to_sql(rule: Rule, features_col: str) -> str:
    return " AND ".join(
        f"{features_col}.{name} {'>' if above else '<='} {threshold!r}D"
        for name, above, threshold in rule
    )


def _evaluate_rule(rule: Rule, columns: dict[str, np.ndarray]) -> np.ndarray:
    return np.logical_and.reduce(
        [(columns[name] > threshold) == above for name, above, threshold in rule]
    )


def _find_best_split(values: np.ndarray, targets: np.ndarray) -> tuple[float, float]:
    """Return the best split's reduction in squared error and its threshold, the midpoint of two adjacent values."""
    order = np.argsort(values, kind="stable")
    values, n_left = values[order], np.arange(1, len(values))
    gains = (
        np.cumsum(targets[order] - targets.mean())[:-1] ** 2
        * len(values)
        / (n_left * n_left[::-1])
    )
    gains[
        (values[:-1] == values[1:])
        | (np.minimum(n_left, n_left[::-1]) < _MIN_LEAF_SIZE)
    ] = 0
    best_index = gains.argmax()
    return gains[best_index], float(values[best_index] + values[best_index + 1]) / 2


def _iter_tree_nodes(
    columns: dict, targets: np.ndarray, rows: np.ndarray, path: Rule = ()
) -> Iterator[tuple[Rule, float]]:
    """Grow a subtree, yielding each descendant's decision path and its mean target minus its parent's."""
    if len(path) == _TREE_DEPTH or len(rows) < 2 * _MIN_LEAF_SIZE:
        return
    (gain, threshold), name = max(
        (_find_best_split(values[rows], targets[rows]), name)
        for name, values in columns.items()
    )
    if gain < 1e-9:
        return
    for above in (False, True):
        child_rows = rows[(columns[name][rows] > threshold) == above]
        rule = (*path, Condition(name, above, threshold))
        yield rule, targets[child_rows].mean() - targets[rows].mean()
        yield from _iter_tree_nodes(columns, targets, child_rows, rule)


def _generate_candidate_rules(
    columns: dict[str, np.ndarray], labels: np.ndarray, trees: int
) -> list[Rule]:
    """Return the decision paths of boosted trees, each fitted on a row subsample and half of the features."""
    rng = np.random.default_rng(0)
    residuals = labels - labels.mean()
    rules = set()
    for _ in range(trees):
        rows = rng.permutation(len(labels))[
            : min(_ROWS_PER_TREE, round(0.8 * len(labels)))
        ]
        feature_names = rng.permutation(list(columns))[
            : (len(columns) + 1) // 2
        ].tolist()
        for rule, delta in list(
            _iter_tree_nodes(
                {name: columns[name] for name in feature_names}, residuals, rows
            )
        ):
            residuals -= _LEARNING_RATE * delta * _evaluate_rule(rule, columns)
            rules.add(tuple(sorted(rule)))
    return sorted(rules, key=lambda rule: (len(rule), rule))


def fit_lasso_logistic(
    rule_matrix: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    penalties: np.ndarray,
    tolerance: float = 0.02,
) -> tuple[float, np.ndarray]:
    """Return the intercept and coefficients that minimize weighted log loss plus `penalties` @ |coefficients|.

    `rule_matrix` has one boolean row per rule. Coordinate descent updates an active set: the rules with
    nonzero coefficients plus those whose gradient most exceeds their penalty. It stops when no optimality
    (KKT) violation exceeds `tolerance` times the largest penalty.
    """
    rule_matrix, penalties = np.vstack(
        [np.ones(len(labels), bool), rule_matrix]
    ), np.append(0, penalties)
    coefficients = np.zeros(len(rule_matrix))
    logits = np.zeros(len(labels))
    for _ in range(MAX_SWEEPS):
        grads = np.einsum(
            "ij,j->i", rule_matrix, weights * (1 / (1 + np.exp(-logits)) - labels)
        )
        violations = np.where(
            coefficients,
            abs(grads + penalties * np.sign(coefficients)),
            abs(grads) - penalties,
        )
        if violations.max() <= tolerance * penalties.max():
            return float(coefficients[0]), coefficients[1:]
        active_set = dict.fromkeys(
            [*np.argsort(-violations, kind="stable")[:5], *np.flatnonzero(coefficients)]
        )
        for i, rows in [(i, np.flatnonzero(rule_matrix[i])) for i in active_set] * 10:
            probs = 1 / (1 + np.exp(-logits[rows]))
            grad = weights[rows] @ (probs - labels[rows])
            hessian = weights[rows] @ (probs - probs**2) + 1e-9
            unpenalized = coefficients[i] - grad / hessian
            step = np.clip(
                np.sign(unpenalized) * max(abs(unpenalized) - penalties[i] / hessian, 0)
                - coefficients[i],
                -1,
                1,
            )
            coefficients[i] += step
            logits[rows] += step
    raise ArithmeticError(
        f"the lasso did not converge in {MAX_SWEEPS} sweeps; raise the penalty"
    )


def fit_rule_ensemble(
    columns: dict[str, np.ndarray],
    labels: Sequence[int],
    weights: Sequence[float],
    trees: int,
    penalty: float,
) -> RuleEnsemble:
    """Fit a rule ensemble on named features. The score is constant if a class is missing or no useful split exists."""
    labels, weights = np.asarray(labels, float), np.asarray(weights, float)
    rules = (
        _generate_candidate_rules(columns, labels, trees)
        if len(set(labels)) == 2
        else []
    )
    if not rules:
        return RuleEnsemble(
            float(np.log((weights @ labels + 1) / (weights @ (1 - labels) + 1))), {}
        )
    rule_matrix = np.array([_evaluate_rule(rule, columns) for rule in rules])
    # Deduplicate rows with the same rule matches and label, summing their weights. Penalize longer rules more.
    patterns = np.packbits(np.vstack([rule_matrix, labels > 0]), axis=0)
    _, unique_rows, inverse = np.unique(
        patterns, axis=1, return_index=True, return_inverse=True
    )
    penalties = penalty * np.sqrt([len(labels) * len(rule) for rule in rules])
    intercept, coefficients = fit_lasso_logistic(
        rule_matrix[:, unique_rows],
        labels[unique_rows],
        np.bincount(inverse.ravel(), weights),
        penalties,
    )
    return RuleEnsemble(
        intercept,
        {rule: float(weight) for rule, weight in zip(rules, coefficients) if weight},
    )
