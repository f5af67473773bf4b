"""Logistic regression on a small set of SQL feature expressions, fitted by Newton's method.

Each iteration is one aggregation, and the fit converges in about seven. MLlib's L-BFGS needs several
times as many passes and stops at a lower precision, which is visible in the reported odds ratios.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from runlens.functions.sql import clamp
from runlens.operators.rows import with_columns_evaluated_once

_MAX_PASSES = 200
_MAX_LOG_ODDS = 9


@dataclass(frozen=True)
class LogisticFit:
    """A model fitted on ``rows`` examples. It has only a smoothed intercept unless both classes were present."""

    intercept: float
    coefficients: dict[str, float]
    rows: int

    def probability(self) -> str:
        """Return SQL for the predicted probability, clamped so that it is never exactly 0 or 1."""
        terms = (
            f"{coefficient!r}D * CAST({feature} AS double)"
            for feature, coefficient in self.coefficients.items()
        )
        log_odds_sql = " + ".join([f"{self.intercept!r}D", *terms])
        return f"1 / (1 + exp(-{clamp(log_odds_sql, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)}))"


def fit_logistic(
    df: DataFrame, label: str, features: Sequence[str], tolerance: float = 1e-10
) -> LogisticFit:
    """Minimize the total log loss plus an L2 penalty of half the sum of squared coefficients, excluding the intercept.

    ``df`` is scanned once per iteration and should be materialized. ``features`` must be non-null. The fit ends
    with the first step whose predicted loss reduction is below ``tolerance``.
    """
    num_rows, num_positives = df.selectExpr("count(*)", f"count_if({label})").first()
    base_log_odds = math.log((num_positives + 1) / (num_rows - num_positives + 1))
    if num_positives in (0, num_rows):
        return LogisticFit(base_log_odds, {}, num_rows)

    feature_exprs = (
        f"CAST({feature} AS double) AS x{i}"
        for i, feature in enumerate(("1", *features))
    )
    examples = df.selectExpr(f"CAST({label} AS double) AS y", *feature_exprs)
    weights = np.array([base_log_odds] + [0.0] * len(features))
    step, best_loss = np.zeros_like(weights), math.inf
    for _ in range(_MAX_PASSES):
        loss, gradient, hessian = _penalized_loss(examples, weights + step)
        if loss > best_loss and not math.isclose(loss, best_loss):
            step = step / 2
            continue
        weights, best_loss = weights + step, loss
        step = -np.linalg.solve(hessian, gradient)
        if -gradient @ step < tolerance:
            intercept, *coefficients = (weights + step).tolist()
            return LogisticFit(
                intercept, dict(zip(features, coefficients, strict=True)), num_rows
            )
    raise ArithmeticError(f"the fit did not settle in {_MAX_PASSES} passes")


def _penalized_loss(
    examples: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the L2-regularized loss, gradient and Hessian at ``weights``."""
    # Pass the weights as a column so they are not inlined in the generated code, which every iteration can then reuse.
    with_weights = with_columns_evaluated_once(
        examples, w=f"array({', '.join(f'{weight!r}D' for weight in weights.tolist())})"
    )
    log_odds_sql = " + ".join(f"w[{i}] * x{i}" for i in range(len(weights)))
    scored = with_weights.selectExpr("*", f"{log_odds_sql} AS z").selectExpr(
        "*", "1 / (1 + exp(-z)) AS p"
    )
    upper_idx = np.triu_indices(len(weights))
    loss, *sums = scored.selectExpr(
        "sum(greatest(z, 0) - y * z + log1p(exp(-abs(z))))",
        *(f"sum((p - y) * x{i})" for i in range(len(weights))),
        *(f"sum(p * (1 - p) * x{i} * x{j})" for i, j in zip(*upper_idx, strict=True)),
    ).first()

    penalty = np.diag([0.0] + [1.0] * (len(weights) - 1))
    hessian = np.zeros_like(penalty)
    hessian[upper_idx] = hessian.T[upper_idx] = sums[len(weights) :]
    return (
        loss + weights @ penalty @ weights / 2,
        sums[: len(weights)] + penalty @ weights,
        hessian + penalty,
    )
