"""Estimate player skill by logistic regression, controlling for character and difficulty.

There is one effect per profile, far too many to collect to the driver. Given the few setup effects, however, each
profile's optimal effect depends only on its own runs and can be solved locally within a task. Newton's method
then only has to update the setup effects, with one aggregation per iteration.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions.sql import exprs
from runlens.operators.cohorts import filter_decided_solo_runs
from runlens.sources.workspace import stage

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_STEPS = 200
_TOLERANCE = 1e-7
_MAX_CELLS_PER_BATCH = 1 << 22
_RATINGS_SCHEMA = (
    "factor string, value string, runs bigint, wins bigint, odds_ratio double"
)


def player_skill_ratings(runs: DataFrame) -> DataFrame:
    """Return the ``odds_ratio`` and run counts for ``base`` and each ``profile``, ``character`` and ``ascension``.

    Uses the decided solo runs where all three are non-null. The effects minimize the log loss plus an L2 penalty
    of half their sum of squares, which keeps the effect finite for a player who always wins.
    """
    cells = (
        filter_decided_solo_runs(runs)
        .dropna(subset=["profile_id", "character", "ascension"])
        .groupBy("profile_id", "character", "ascension")
        .agg(*exprs("count(*) AS runs", "count_if(win) AS wins"))
    )
    cell_sql = "struct(array('base=all', 'character=' || character, 'ascension=' || ascension) AS setup, runs, wins)"
    players = stage(
        cells.groupBy("profile_id").agg(F.expr(f"collect_list({cell_sql}) AS cells"))
    )
    setup_features = players.selectExpr("inline(cells)").selectExpr(
        "explode(setup) AS name", "runs", "wins"
    )
    setup_stats = (
        setup_features.groupBy("name")
        .agg(*exprs("sum(runs) AS runs", "sum(wins) AS wins"))
        .toArrow()
    )
    feature_names = setup_stats["name"]
    effects = _fit_setup_effects(players, feature_names)

    def rate_players(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fit = _PlayerBatch(batch["cells"], feature_names, effects)
            totals = (
                fit.per_player(counts).astype(np.int64)
                for counts in (fit.runs, fit.wins)
            )
            columns = [
                ["profile"] * len(batch),
                batch["profile_id"].cast(pa.string()),
                *totals,
                np.exp(fit.skills),
            ]
            yield pa.record_batch(
                columns, ["factor", "value", "runs", "wins", "odds_ratio"]
            )

    setup_odds = runs.sparkSession.createDataFrame(
        setup_stats.append_column("odds_ratio", pa.array(np.exp(effects)))
    )
    setup_ratings = setup_odds.selectExpr(
        "split(name, '=', 2)[0]", "split(name, '=', 2)[1]", "runs", "wins", "odds_ratio"
    )
    return players.mapInArrow(rate_players, _RATINGS_SCHEMA).union(setup_ratings)


def _fit_setup_effects(
    players: DataFrame, feature_names: pa.ChunkedArray
) -> np.ndarray:
    effects = np.zeros(len(feature_names))

    def sum_derivatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(feature_names) + 1, len(feature_names)))
        slice_size = _MAX_CELLS_PER_BATCH // (len(feature_names) + 1) + 1
        for cells in (
            batch["cells"].slice(start, slice_size)
            for batch in batches
            for start in range(0, len(batch), slice_size)
        ):
            sums += _PlayerBatch(cells, feature_names, effects).derivatives()
        yield pa.record_batch({"entry": np.arange(sums.size), "amount": sums.ravel()})

    for _ in range(_MAX_STEPS):
        sums = (
            players.mapInArrow(sum_derivatives, "entry bigint, amount double")
            .groupBy("entry")
            .sum("amount")
            .toArrow()
        )
        sums = (
            sums.sort_by("entry")
            .column(1)
            .to_numpy()
            .reshape(len(feature_names) + 1, len(feature_names))
        )
        step = np.linalg.solve(sums[1:] + np.eye(len(feature_names)), sums[0] + effects)
        max_change = np.abs(step).max(initial=0)
        effects = effects - _damp_newton_step(step, 3 * max_change)
        if max_change < _TOLERANCE:
            return effects
    raise ArithmeticError(f"the effects did not settle in {_MAX_STEPS} steps")


def _damp_newton_step(step: np.ndarray, max_change: np.ndarray | float) -> np.ndarray:
    """Damp a Newton step that changes the log-odds by up to ``max_change`` to avoid overshooting on a logistic loss."""
    max_change = np.maximum(max_change, 1e-300)
    return step * (np.log1p(max_change) / max_change)


class _PlayerBatch:
    """Run and win counts by setup for a batch of players, with their optimal ``skills`` given the setup effects."""

    def __init__(
        self, cells: pa.Array, feature_names: pa.ChunkedArray, effects: np.ndarray
    ):
        setup, runs, wins = cells.flatten().flatten()
        self.runs = runs.to_numpy()
        self.wins = wins.to_numpy()
        self._player = np.repeat(
            np.arange(len(cells)), cells.value_lengths().to_numpy()
        )
        self._size = len(feature_names)
        self._parts = (
            pc.index_in(setup.flatten(), value_set=feature_names)
            .to_numpy()
            .astype(np.int64)
            .reshape(-1, 3)
            .T
        )
        self.skills = np.zeros(len(cells))
        for _ in range(_MAX_STEPS):
            win_prob = np.exp(
                -np.logaddexp(
                    0, -effects[self._parts].sum(axis=0) - self.skills[self._player]
                )
            )
            self._excess, self._variance = (
                self.runs * win_prob - self.wins,
                self.runs * win_prob * (1 - win_prob),
            )
            step = (self.per_player(self._excess) + self.skills) / (
                self.per_player(self._variance) + 1
            )
            if np.abs(step).max() < 1e-13:
                return
            self.skills -= _damp_newton_step(step, np.abs(step))
        raise ArithmeticError(f"the skills did not settle in {_MAX_STEPS} steps")

    def per_player(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self._player, values)

    def derivatives(self) -> np.ndarray:
        """Return the gradient stacked above the Hessian for the setup effects, with the skills profiled out."""

        def scatter_add(
            row_idx: np.ndarray | int, num_rows: int, values: np.ndarray
        ) -> np.ndarray:
            flat_idx = (row_idx * self._size + self._parts).ravel()
            return np.bincount(
                flat_idx, np.tile(values, 3), num_rows * self._size
            ).reshape(num_rows, self._size)

        setup_hessian = sum(
            scatter_add(feature_idx, self._size, self._variance)
            for feature_idx in self._parts
        )
        cross_hessian = scatter_add(self._player, len(self.skills), self._variance)
        schur_correction = cross_hessian.T @ (
            cross_hessian / (self.per_player(self._variance) + 1)[:, None]
        )
        return np.vstack(
            [scatter_add(0, 1, self._excess), setup_hessian - schur_correction]
        )
