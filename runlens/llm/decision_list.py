"""Ordered lists of threshold rules, learned by sequential covering and applied as one Spark CASE expression.

As in Cohen's RIPPER, a rule is grown on two thirds of the rows until it is pure, and pruned on the other third.
The rows that it covers are then removed and the next rule is learned from the rest.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from runlens.functions.sql import literal

type Features = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """``feature > threshold`` if ``above``, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Features) -> np.ndarray:
        return (features[self.feature] > self.threshold) == self.above

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold!r}"


@dataclass(frozen=True)
class DecisionList:
    """Rules that are evaluated in order. Each is a conjunction of conditions."""

    rules: tuple[tuple[Condition, ...], ...] = ()

    def describe(self) -> list[str]:
        """Return a human-readable description of each rule."""
        return [" AND ".join(map(str, rule)) for rule in self.rules]

    def first_match(self, feature_sql: Mapping[str, str]) -> Column:
        """Return the description of the first matching rule, or null. ``feature_sql`` maps each feature to its SQL."""

        def to_sql(condition: Condition) -> str:
            return f"({feature_sql[condition.feature]}) {'>' if condition.above else '<='} {condition.threshold!r}D"

        branches = [
            f"WHEN {' AND '.join(map(to_sql, rule))} THEN {literal(description)}"
            for rule, description in zip(self.rules, self.describe(), strict=True)
        ]
        return (
            F.expr(f"CASE {' '.join(branches)} END")
            if branches
            else F.lit(None).cast("string")
        )


def learn_decision_list(
    features: Features,
    is_target: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 3,
    seed: int = 0,
) -> DecisionList:
    """Learn rules that cover the target rows.

    Learning stops when the next rule would cover fewer than ``min_support`` of the remaining targets, or its
    precision would be below ``min_precision`` on either all remaining rows or the holdout set.
    """
    rng, rules = np.random.default_rng(seed), []
    while is_target.sum() >= min_support and not is_target.all():
        grow_mask = np.zeros(len(is_target), bool)
        for class_indices in map(np.flatnonzero, (is_target, ~is_target)):
            grow_mask[rng.permutation(class_indices)[len(class_indices) // 3 :]] = True
        unpruned_rule = _grow_rule(_subset(features, grow_mask), is_target[grow_mask])
        if not unpruned_rule:
            break
        rule = _prune_rule(
            unpruned_rule, _subset(features, ~grow_mask), is_target[~grow_mask]
        )
        covered = _coverage_mask(rule, features)
        hits = is_target[covered]
        holdout_hits = is_target[covered & ~grow_mask]
        if (
            hits.sum() < min_support
            or not holdout_hits.any()
            or min(hits.mean(), holdout_hits.mean()) < min_precision
        ):
            break
        rules.append(rule)
        features = _subset(features, ~covered)
        is_target = is_target[~covered]
    return DecisionList(tuple(rules))


def _subset(features: Features, mask: np.ndarray) -> Features:
    return {name: values[mask] for name, values in features.items()}


def _coverage_mask(rule: Sequence[Condition], features: Features) -> np.ndarray:
    return np.all([condition.holds(features) for condition in rule], axis=0)


def _grow_rule(features: Features, is_target: np.ndarray) -> tuple[Condition, ...]:
    """Greedily add the highest-gain condition until only targets are covered or no split has positive gain."""
    rule = []
    while not is_target.all():
        splits = [
            _find_best_split(name, above, features[name], is_target)
            for name in features
            for above in (True, False)
        ]
        (gain, _), condition = max(splits, key=lambda split: split[0])
        if gain <= 0:
            break
        rule.append(condition)
        covered = condition.holds(features)
        features, is_target = _subset(features, covered), is_target[covered]
    return tuple(rule)


def _find_best_split(
    feature: str, above: bool, values: np.ndarray, is_target: np.ndarray
) -> tuple[tuple[float, float], Condition | None]:
    """Return the score and condition of the split with the highest FOIL gain.

    The score is the gain, followed by the relative width of the gap around the threshold as a tiebreaker.
    """
    order = np.argsort(-values if above else values, kind="stable")
    sorted_values = values[order]
    split_indices = np.flatnonzero(np.diff(sorted_values))
    if not len(split_indices):
        return (0.0, 0.0), None
    target_counts = np.cumsum(is_target[order])[split_indices]
    gains = target_counts * np.log2(
        np.maximum(target_counts, 1) / (split_indices + 1) / is_target.mean()
    )
    low, high = sorted(sorted_values[split_indices[gains.argmax()] :][:2].tolist())
    return (gains.max(), (high - low) / values.std()), Condition(
        feature, above, _round_threshold(low, high)
    )


def _round_threshold(low: float, high: float) -> float:
    """Return a threshold with few significant digits in the middle half of ``[low, high]``."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            value
            for value in candidates
            if abs(value - midpoint) <= (high - low) / 4 and value < high
        ),
        low,
    )


def _prune_rule(
    rule: tuple[Condition, ...], features: Features, is_target: np.ndarray
) -> tuple[Condition, ...]:
    """Return the shortest prefix of ``rule`` that makes the fewest errors on the holdout set."""
    prefixes = (rule[:size] for size in range(1, len(rule) + 1))
    return min(
        prefixes,
        key=lambda prefix: np.sum(_coverage_mask(prefix, features) != is_target),
    )
