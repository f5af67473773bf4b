"""Rate cards with a Bradley-Terry model of pairwise pick preferences in solo runs.

Offers are aggregated to one count per (winner, loser) pair. The model is fitted by L-BFGS, with one aggregation
over those counts per iteration. As in MLlib, the driver and executors exchange only a few values per card.
"""

from collections import deque
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from runlens.functions.sql import exprs
from runlens.operators.decisions import get_offer_screens
from runlens.sources.workspace import stage

_TOLERANCE = 1e-10
_MAX_STEPS = 1000
_LBFGS_HISTORY_SIZE = 30


class _Estimate(NamedTuple):
    """Log strengths, with the loss, gradient and Hessian diagonal evaluated at them."""

    ratings: np.ndarray
    loss: float
    gradient: np.ndarray
    curvature: np.ndarray


def card_preference_ratings(runs: DataFrame) -> DataFrame:
    """Estimate each card's ``strength`` s, where card A is preferred to B with probability s_A / (s_A + s_B).

    On each floor, every picked card scores one win over every unpicked card. As a prior, each card also gets one win
    and one loss against a dummy card of strength 1, which fixes the scale and keeps undefeated cards' strengths finite.
    """
    comparisons = stage(
        get_offer_screens(runs)
        .selectExpr(
            "explode(picked) AS winner", "array_except(cards, picked) AS passed"
        )
        .selectExpr("winner", "explode(passed) AS loser")
        .groupBy("winner", "loser")
        .count()
    )
    card_stats = (
        comparisons.selectExpr(
            "stack(2, winner, count, 0L, loser, 0L, count) AS (card_id, won, lost)"
        )
        .groupBy("card_id")
        .agg(*exprs("sum(won) AS times_preferred", "sum(lost) AS times_passed"))
        .toArrow()
    )
    ratings = _minimize(
        lambda candidate: _evaluate(
            comparisons, card_stats["card_id"], _recentre_ratings(candidate)
        ),
        card_stats.num_rows,
    )
    return runs.sparkSession.createDataFrame(
        card_stats.append_column("strength", pa.array(np.exp(ratings)))
    )


def _recentre_ratings(ratings: np.ndarray) -> np.ndarray:
    """Shift all ratings to minimize the prior's loss. Observed comparisons depend only on rating differences."""
    low = -ratings.max(initial=0)
    high = -ratings.min(initial=0)
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (low, middle)
            if np.tanh((ratings + middle) / 2).sum() > 0
            else (middle, high)
        )
    return ratings + low


def _evaluate(
    comparisons: DataFrame, card_ids: pa.ChunkedArray, ratings: np.ndarray
) -> _Estimate:
    broadcast_ratings = comparisons.sparkSession.sparkContext.broadcast(
        (card_ids, ratings)
    )

    def compute_loss_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        ids, current_ratings = broadcast_ratings.value
        for batch in batches:
            winners, losers = (
                pc.index_in(batch[side], value_set=ids).to_numpy()
                for side in ("winner", "loser")
            )
            margin = current_ratings[winners] - current_ratings[losers]
            counts = batch["count"].to_numpy()
            loser_prob = np.exp(-np.logaddexp(0, margin))
            shared_terms = {
                "loss": counts * np.logaddexp(0, -margin) / 2,
                "curvature": counts * loser_prob * (1 - loser_prob),
            }
            yield pa.record_batch(
                {"card": winners, "gradient": -counts * loser_prob, **shared_terms}
            )
            yield pa.record_batch(
                {"card": losers, "gradient": counts * loser_prob, **shared_terms}
            )

    terms = comparisons.mapInArrow(
        compute_loss_terms, "card int, gradient double, loss double, curvature double"
    )
    sums = (
        terms.groupBy("card")
        .sum("loss", "gradient", "curvature")
        .toArrow()
        .sort_by("card")
    )
    broadcast_ratings.destroy()
    loss, gradient, curvature = (column.to_numpy() for column in sums.columns[1:])
    prior_gradient = np.tanh(ratings / 2)
    loss = loss + np.logaddexp(0, ratings) + np.logaddexp(0, -ratings)
    return _Estimate(
        ratings,
        loss.sum(),
        gradient + prior_gradient,
        curvature + (1 - prior_gradient**2) / 2,
    )


def _minimize(objective: Callable[[np.ndarray], _Estimate], size: int) -> np.ndarray:
    best = objective(np.zeros(size))
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    step_size = 1.0
    for _ in range(_MAX_STEPS):
        if np.all(np.abs(best.gradient) <= _TOLERANCE * (best.curvature + 1)):
            return best.ratings
        candidate = objective(best.ratings - step_size * _lbfgs_step(best, history))
        # Near the optimum, changes in the loss are smaller than its floating-point error.
        if candidate.loss > best.loss * (1 + 1e-13):
            step_size /= 2
            continue
        rating_delta = candidate.ratings - best.ratings
        gradient_delta = candidate.gradient - best.gradient
        if rating_delta @ gradient_delta > 0:
            history.append((rating_delta, gradient_delta))
        best, step_size = candidate, 1.0
    raise ArithmeticError(f"the ratings did not settle in {_MAX_STEPS} steps")


def _lbfgs_step(
    estimate: _Estimate, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the L-BFGS step by two-loop recursion, preconditioned with the Hessian diagonal."""
    step, alphas = estimate.gradient, []
    for rating_delta, gradient_delta in reversed(history):
        alphas.append(rating_delta @ step / (rating_delta @ gradient_delta))
        step = step - alphas[-1] * gradient_delta
    step = step / np.maximum(estimate.curvature, 1e-3)
    for rating_delta, gradient_delta in history:
        step = (
            step
            + (alphas.pop() - gradient_delta @ step / (rating_delta @ gradient_delta))
            * rating_delta
        )
    return step
