"""Estimate the win probability of each game state with an absorbing Markov chain."""

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from runlens.functions.runs import FLOORS_WITH_ACTS, first_player_state, hp_band
from runlens.functions.sql import exprs, let
from runlens.operators.cohorts import filter_decided_solo_runs
from runlens.sources.sinks import create_small_dataframe

_NUM_HEALTH_BANDS = 10


def count_state_transitions(runs: DataFrame) -> DataFrame:
    """Count the transitions between (act, health band) states in decided solo runs.

    Floors without a health band are skipped. A run's terminal transition has a null ``next_act``, and ``wins``
    counts the terminal transitions that ended in a win.
    """
    state_sql = (
        f"struct(f.act AS act, {hp_band(first_player_state('f.point'))} AS hp_band)"
    )
    states_sql = f"filter(transform({FLOORS_WITH_ACTS}, f -> {state_sql}), here -> here.hp_band IS NOT NULL)"
    transitions_sql = let(
        "path",
        states_sql,
        "transform(path, (here, i) -> struct(here, get(path, i + 1) AS next))",
    )
    return (
        filter_decided_solo_runs(runs)
        .selectExpr("win", f"inline({transitions_sql})")
        .groupBy(
            "here.act",
            "here.hp_band",
            *exprs("next.act AS next_act", "next.hp_band AS next_band"),
        )
        .agg(*exprs("count(*) AS moves", "count_if(win AND next IS NULL) AS wins"))
    )


def state_win_chance(runs: DataFrame) -> DataFrame:
    """Compute the win probability of each (act, health band) state from the observed transition frequencies.

    The transition table grows with the number of acts, not the number of runs. Transitions never lead to an
    earlier act, so the acts are solved one at a time in reverse order, each as a system of ten linear equations.
    """
    transitions = count_state_transitions(runs).orderBy(F.desc("act")).toLocalIterator()
    schema = "act int, hp_band int, visits bigint, win_chance double"
    return create_small_dataframe(
        runs.sparkSession, list(_solve_win_probabilities(transitions)), schema
    )


def _solve_win_probabilities(
    transitions: Iterable[Row],
) -> Iterator[tuple[int, int, int, float]]:
    win_probs: dict[int, np.ndarray] = {}
    for act, act_transitions in groupby(
        transitions, key=lambda transition: transition.act
    ):
        visits = np.zeros(_NUM_HEALTH_BANDS, np.int64)
        within_act_counts = np.zeros((_NUM_HEALTH_BANDS, _NUM_HEALTH_BANDS))
        exit_wins = np.zeros(_NUM_HEALTH_BANDS)
        for transition in act_transitions:
            visits[transition.hp_band] += transition.moves
            if transition.next_act == act:
                within_act_counts[
                    transition.hp_band, transition.next_band
                ] += transition.moves
            elif transition.next_act is None:
                exit_wins[transition.hp_band] += transition.wins
            else:
                exit_wins[transition.hp_band] += (
                    transition.moves
                    * win_probs[transition.next_act][transition.next_band]
                )
        # Every run terminates, so the solution is unique. States that cannot reach a win must get 0 despite rounding.
        solution = np.linalg.solve(
            np.diag(np.maximum(visits, 1)) - within_act_counts, exit_wins
        )
        reachability = np.linalg.matrix_power(
            (within_act_counts + np.eye(_NUM_HEALTH_BANDS)) > 0, _NUM_HEALTH_BANDS
        )
        win_probs[act] = np.where(
            reachability @ (exit_wins > 0), solution.clip(0, 1), 0.0
        )
        for band in np.flatnonzero(visits).tolist():
            yield act, band, int(visits[band]), float(win_probs[act][band])
