"""L2-regularised logistic regression for churn: an interpretable baseline for the forest.

With only six coefficients, each Newton step is a single small aggregation. The method converges to
full precision in about seven passes, whereas MLlib's quasi-Newton solver needs dozens.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, expr, lit, stddev_pop, struct, when

from lapsewise.schemas import FEATURES, LABEL

_MAX_ITERATIONS = 100
_STEP_TOLERANCE = 1e-7
_LOSS_TOLERANCE = 1e-10


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model whose weights apply to standardised features, so magnitudes are comparable."""

    intercept: float
    weights: dict[str, float]
    standardised: dict[str, Column]

    def probability(self) -> Column:
        """Return the churn probability, computed from the five feature columns."""
        terms = [
            self.standardised[name] * weight for name, weight in self.weights.items()
        ]
        return _sigmoid(sum(terms, lit(self.intercept)))


def fit_logistic(dataset: DataFrame, penalty: float = 0.005) -> LogisticModel:
    """Minimise the mean log loss plus ``penalty`` times the sum of squared weights.

    If only one class is present, the intercept is infinite and every probability equals that label.
    The dataset is scanned several times, so it should be materialised.
    """
    moments = dataset.agg(
        *[_mean_and_stddev(name) for name in (*FEATURES, LABEL)]
    ).first()
    standardised = {
        name: (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, moments)
    }
    churn_rate, label_stddev = moments[LABEL]
    if label_stddev:
        intercept, *weights = _fit_newton(
            dataset.withColumns(standardised), penalty
        ).tolist()
    else:
        intercept = math.inf if churn_rate else -math.inf
        weights = [0.0] * len(FEATURES)
    return LogisticModel(intercept, dict(zip(FEATURES, weights)), standardised)


def _fit_newton(df: DataFrame, penalty: float) -> np.ndarray:
    """Fit the intercept and weights by Newton's method, halving any step that increases the loss."""
    terms = ["1D", *FEATURES]
    ridge = np.array([0.0] + [2 * penalty] * len(FEATURES))
    gradient_sql = ", ".join(f"avg((proba - {LABEL}) * {x})" for x in terms)
    hessian_sql = ", ".join(
        f"avg(proba * (1 - proba) * ({x} * {y}))" for x in terms for y in terms
    )
    log_loss_sql = (
        f"avg(greatest(margin, 0D) + log1p(exp(-abs(margin))) - {LABEL} * margin)"
    )

    best_coefs = np.zeros(len(terms))
    best_loss = math.inf
    step = np.zeros(len(terms))
    for _ in range(_MAX_ITERATIONS):
        trial_coefs = best_coefs - step
        margin = expr(
            " + ".join(
                f"{value!r}D * {x}" for value, x in zip(trial_coefs.tolist(), terms)
            )
        )
        loss, gradient, flat_hessian = (
            df.withColumn("margin", margin)
            .withColumn("proba", _sigmoid(col("margin")))
            .selectExpr(log_loss_sql, f"array({gradient_sql})", f"array({hessian_sql})")
            .first()
        )
        loss += ridge @ trial_coefs**2 / 2
        if loss > best_loss + _LOSS_TOLERANCE:
            step /= 2
            continue
        best_coefs, best_loss = trial_coefs, loss
        hessian = np.reshape(flat_hessian, (len(terms), -1)) + np.diag(ridge)
        step = np.linalg.solve(hessian, gradient + ridge * best_coefs)
        if np.abs(step).max() < _STEP_TOLERANCE:
            return best_coefs - step
    raise ArithmeticError(
        f"the logistic model did not settle in {_MAX_ITERATIONS} passes"
    )


def _sigmoid(margin: Column) -> Column:
    return 1 / (1 + exp(-margin))


def _mean_and_stddev(name: str) -> Column:
    stddev = when(F.min(name) < F.max(name), stddev_pop(name))
    return struct(avg(name).alias("mean"), stddev.alias("deviation")).alias(name)
