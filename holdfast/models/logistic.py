"""L1-regularized logistic regression on a few features, fitting any number of models at once.

With few behavior groups and many rows, Newton's method is a good fit: each pass over the data aggregates a
gradient and a small Hessian, and it converges in about eight passes. All models share those passes, so
cross-validating fifty models takes no more scans than fitting one.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date
from functools import partial
from typing import Literal, Self

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.errors import DataError
from holdfast.functions.dates import to_epoch_day
from holdfast.functions.numbers import sigmoid
from holdfast.functions.sql import literal, quoted, total
from holdfast.runtime.blocks import add_each, map_blocks, tree_merge
from holdfast.sources.workspace import Workspace

Target = Literal["churn", "retention"]

_MAX_PASSES = 100
_MAX_SWEEPS = 2_000
_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LogisticSpec:
    """Training settings for one model, which is fitted on the rows observed before the cutoff date `before`.

    The objective is `sum(log_loss) + sum(abs(weights)) / c_value`. The intercept is not penalized.
    """

    c_value: float = 1.0
    before: date = date.max

    def __post_init__(self) -> None:
        if not self.c_value > 0:
            raise ValueError(
                f"The inverse penalty strength must be positive, not {self.c_value}"
            )


@dataclass(frozen=True)
class LogisticModel:
    """A fitted linear model of the log odds of `target`, with its weights in feature order."""

    target: Target
    intercept: float
    weights: dict[str, float]

    @property
    def columns(self) -> list[str]:
        return list(self.weights)

    @property
    def n_weights(self) -> int:
        return sum(weight != 0 for weight in self.weights.values())

    def impacts(self) -> tuple[float, dict[str, float]]:
        """Return an average customer's target probability, and its change at +1 standard deviation of each feature."""
        baseline, *probabilities = expit(
            self.intercept + np.array([0, *self.weights.values()])
        ).tolist()
        return baseline, {
            name: probability - baseline
            for name, probability in zip(self.weights, probabilities)
        }

    def churn_probability(self, excluded_feature: str | None = None) -> str:
        """Return a SQL expression for churn probability, treating `excluded_feature` as 0 (the mean of a score)."""
        terms = [
            f"{quoted(name)} * {literal(weight * (name != excluded_feature))}"
            for name, weight in self.weights.items()
        ]
        probability = sigmoid(f"{literal(self.intercept)} + {total(terms)}")
        return f"({probability})" if self.target == "churn" else f"(1 - {probability})"

    def with_probability(self, rows: DataFrame, name: str) -> DataFrame:
        return rows.withColumn(name, F.expr(self.churn_probability()))

    def save(self, workspace: Workspace, name: str) -> dict:
        """Return the model as a document. It contains the entire model, so no file is written."""
        return asdict(self)

    @classmethod
    def load(cls, workspace: Workspace, document: dict) -> Self:
        return cls(document["target"], document["intercept"], document["weights"])


def expit(log_odds: np.ndarray | float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.maximum(log_odds, -700)))


def fit_logistic(
    df: DataFrame,
    features: Sequence[str],
    specs: Sequence[LogisticSpec],
    target: Target = "churn",
) -> list[LogisticModel]:
    """Fit one model per spec. `df` must have `observation_date`, `is_churn` and non-null features."""
    solvers = [_NewtonSolver(spec, features) for spec in specs]
    label_expr = "int(is_churn)" if target == "churn" else "1 - int(is_churn)"
    input_exprs = ["unix_date(observation_date)", label_expr, *map(quoted, features)]
    blocks = map_blocks(
        df, input_exprs, lambda matrix: matrix[:, np.argsort(matrix[0])]
    )
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for _ in range(_MAX_PASSES):
            active_solvers = [solver for solver in solvers if not solver.converged]
            if not active_solvers:
                return [solver.model(target) for solver in solvers]
            trials = [
                (to_epoch_day(solver.spec.before), solver.trial)
                for solver in active_solvers
            ]
            sums = tree_merge(
                blocks.map(partial(_compute_loss_derivatives, trials)),
                [0] * len(active_solvers),
                add_each,
            )
            for solver, derivatives in zip(active_solvers, sums):
                solver.advance(derivatives)
    finally:
        blocks.unpersist()
    raise DataError(f"The regression did not converge in {_MAX_PASSES} passes")


def ridge_newton_step(df: DataFrame, weights: np.ndarray, c_value: float) -> np.ndarray:
    """Refine near-optimal L2-regularized weights (intercept first) with one Newton step.

    `df` must have a `label` column and an `inputs` array column.
    """
    size = len(weights)
    input_exprs = ["0", "label", *(f"inputs[{index}]" for index in range(size - 1))]
    (sums,) = tree_merge(
        map_blocks(
            df, input_exprs, partial(_compute_loss_derivatives, [(np.inf, weights)])
        ),
        [0],
        add_each,
    )
    penalties = np.append(0, np.full(size - 1, 1 / c_value))
    gradient = sums[1 : size + 1]
    hessian = sums[size + 1 :].reshape(size, size)
    return weights - np.linalg.solve(
        hessian + np.diag(penalties), gradient + penalties * weights
    )


def _compute_loss_derivatives(
    trials: Sequence[tuple], block: np.ndarray
) -> list[np.ndarray]:
    """Return one flat vector per trial with the summed log loss, gradient and Hessian of a date-sorted block."""
    days, all_labels = block[:2]
    all_features = np.vstack([np.ones(len(days)), block[2:]])
    results = []
    for cutoff_day, weights in trials:
        n_rows = np.searchsorted(days, cutoff_day)
        features = all_features[:, :n_rows]
        labels = all_labels[:n_rows]
        log_odds = weights @ features
        probability = expit(log_odds)
        loss = np.logaddexp(0, np.where(labels, -log_odds, log_odds)).sum()
        hessian = (features * (probability * (1 - probability))) @ features.T
        results.append(
            np.concatenate([[loss], features @ (probability - labels), hessian.ravel()])
        )
    return results


class _NewtonSolver:
    """Proximal Newton solver for one model's weights (intercept first). `trial` is the next point to evaluate."""

    def __init__(self, spec: LogisticSpec, features: Sequence[str]):
        self.spec, self._features = spec, features
        self.trial = self._best = np.zeros(1 + len(features))
        self._best_objective = np.inf
        self.converged = False

    def advance(self, derivatives: np.ndarray | int) -> None:
        """Take a Newton step from the trial point, or backtrack by halving the step if the objective increased."""
        if not np.any(derivatives) or not np.isfinite(derivatives).all():
            raise DataError(
                "The regression needs training rows, and a label and finite features in each"
            )
        size = len(self.trial)
        gradient = derivatives[1 : size + 1]
        hessian = derivatives[size + 1 :].reshape(size, size)
        penalties = np.append(0, np.full(size - 1, 1 / self.spec.c_value))
        objective = derivatives[0] + penalties @ np.abs(self.trial)
        tolerance = _TOLERANCE * (1 + objective)
        if objective > self._best_objective + tolerance:
            self.trial = (self.trial + self._best) / 2
            return
        self._best, self._best_objective = self.trial, objective
        self.trial, descent_converged = _newton_step(
            self._best, gradient, hessian + _TOLERANCE * np.eye(size), penalties
        )
        step = self.trial - self._best
        self.converged = descent_converged and step @ hessian @ step < tolerance

    def model(self, target: Target) -> LogisticModel:
        intercept, *weights = self.trial.tolist()
        return LogisticModel(target, intercept, dict(zip(self._features, weights)))


def _newton_step(
    initial_weights: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    penalties: np.ndarray,
) -> tuple[np.ndarray, bool]:
    """Run coordinate descent on the loss's quadratic approximation, soft-thresholding small weights to exactly 0.

    Returns the weights and whether the descent converged. If it did not, the solver resumes from them next pass.
    """
    weights = initial_weights.copy()
    current_gradient = gradient.copy()
    for _ in range(_MAX_SWEEPS):
        previous_weights = weights.copy()
        for index, (curvature, penalty) in enumerate(
            zip(hessian.diagonal(), penalties)
        ):
            unpenalized = weights[index] * curvature - current_gradient[index]
            weights[index] = (
                unpenalized - max(-penalty, min(penalty, unpenalized))
            ) / curvature
            current_gradient += hessian[index] * (
                weights[index] - previous_weights[index]
            )
        if np.abs(weights - previous_weights).max() < 1e-9:
            return weights, True
    return weights, False
