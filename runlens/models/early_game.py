"""Model the outcome of solo runs from early-game features."""

import numpy as np
from pyspark.sql import DataFrame

from runlens.functions.runs import FLOOR_COUNT, FLOORS_WITH_ACTS, first_player_state
from runlens.functions.sql import clamp, length
from runlens.models.effects import IS_HELD_OUT, with_context_effect
from runlens.models.logistic import fit_logistic
from runlens.operators.cohorts import filter_decided_solo_runs
from runlens.sources.sinks import create_small_dataframe
from runlens.sources.workspace import stage

EARLY_FLOORS = 10

_FACTORS = ("ascension", "hp_share", "gold_hundreds", "elites", "cards_gained")
# Clamp the prediction features to plausible ranges so that an edited run cannot distort the fit.
_PREDICTORS = (
    clamp("ascension", 0, 20),
    clamp("coalesce(hp_share, 0.7)", 0, 1),
    clamp("damage_share", 0, 3),
    clamp("coalesce(max_hp, 70)", 20, 200),
    clamp("gold_hundreds", 0, 10),
    "elites",
    clamp("cards_gained", 0, 2 * EARLY_FLOORS),
    "10 * setup_effect",
)


def _extract_early_game_features(runs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Extract features from the first ``EARLY_FLOORS`` floors of the decided solo runs that got past them."""
    state_sql = first_player_state("element_at(early, -1).point")
    max_hp_sql = f"IF({state_sql}.max_hp > 0, {state_sql}.max_hp, NULL)"

    def sum_over_floors_sql(value_sql: str) -> str:
        return f"aggregate(early, 0D, (total, f) -> total + coalesce({value_sql}, 0))"

    return (
        filter_decided_solo_runs(runs)
        .filter(f"{FLOOR_COUNT} > {EARLY_FLOORS}")
        .selectExpr("*", f"slice({FLOORS_WITH_ACTS}, 1, {EARLY_FLOORS}) AS early")
        .selectExpr(
            "run_id",
            "win",
            "ascension",
            *extra_exprs,
            f"{max_hp_sql} AS max_hp",
            f"{state_sql}.current_hp / {max_hp_sql} AS hp_share",
            f"{state_sql}.current_gold / 100 AS gold_hundreds",
            "size(filter(early, f -> f.point.map_point_type = 'elite')) AS elites",
            f"{sum_over_floors_sql(length(first_player_state('f.point') + '.cards_gained'))} AS cards_gained",
            f"{sum_over_floors_sql(first_player_state('f.point') + '.damage_taken')} / {max_hp_sql} AS damage_share",
        )
    )


def win_factors(runs: DataFrame) -> DataFrame:
    """Estimate the odds ratio of winning per unit of difficulty, health, gold, elite fights and cards gained.

    Runs with a null in any of these features are dropped. The result is empty unless both outcomes occur.
    """
    model = fit_logistic(
        stage(_extract_early_game_features(runs).select("win", *_FACTORS)).dropna(),
        "win",
        _FACTORS,
    )
    coefficients = (
        {"intercept": model.intercept, **model.coefficients}
        if model.coefficients
        else {}
    )
    rows = [
        (feature, float(np.exp(coefficient)), model.rows)
        for feature, coefficient in coefficients.items()
    ]
    return create_small_dataframe(
        runs.sparkSession, rows, "feature string, odds_ratio double, runs bigint"
    )


def early_win_prediction(runs: DataFrame) -> DataFrame:
    """Train on 80% of the runs and predict the win probability of each run in the holdout set."""
    setup_tags_sql = ", ".join(
        f"concat_ws('=', '{name}', {name})"
        for name in ("character", "game_mode", "build_id")
    )
    setup_sql = (
        f"array_union(array({setup_tags_sql}), coalesce(modifiers, array())) AS setup"
    )
    examples = stage(_extract_early_game_features(runs, setup_sql))
    base_rate = (
        examples.filter(f"NOT {IS_HELD_OUT}")
        .selectExpr("coalesce(avg(CAST(win AS int)), 0)")
        .first()[0]
    )
    residual_sql = f"IF({IS_HELD_OUT}, NULL, CAST(win AS int)) - {base_rate!r}D"
    examples = stage(
        with_context_effect(
            examples, "setup_effect", residual_sql, prior=50, by=[], context="setup"
        )
    )
    model = fit_logistic(
        examples.filter(f"NOT {IS_HELD_OUT}"), "win", _PREDICTORS, tolerance=0.1
    )
    return examples.filter(IS_HELD_OUT).selectExpr(
        "run_id", "win", f"{model.probability()} AS win_probability"
    )
