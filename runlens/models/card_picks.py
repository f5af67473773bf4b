"""Card pick prediction and recommendation models for solo runs."""

from pyspark.sql import DataFrame

from runlens.functions.runs import POINTS, cards_gained, first_player_state
from runlens.functions.sql import clamp, exprs
from runlens.models.effects import (
    IS_HELD_OUT,
    category_key,
    with_context_effect,
    with_effect,
)
from runlens.models.logistic import fit_logistic
from runlens.operators.cohorts import filter_solo_runs
from runlens.sources.workspace import stage

_PICK_FEATURES = (
    "even_chance",
    "in_shop",
    "ln(floor)",
    "pick_habit",
    "is_held",
    "card_effect",
    "deck_effect",
)
_ADVICE_FEATURES = (
    "ln(expected / (1 - expected))",
    "is_skip",
    "10 * IF(is_skip, 0, card_effect)",
    "10 * deck_effect",
)


def offer_contexts(runs: DataFrame) -> DataFrame:
    """Return one row per floor with card offers, along with the features known at offer time.

    Each element of ``offers`` has ``card_id``, ``choice_idx`` and ``was_picked``. ``deck`` holds the distinct
    cards gained on earlier floors, and ``pick_habit`` is the smoothed pick rate over earlier offers.
    """
    offer_sql = "struct(offer.card.id AS card_id, choice_idx, offer.was_picked IS TRUE AS was_picked)"
    offers_sql = f"transform({first_player_state('point')}.card_choices, (offer, choice_idx) -> {offer_sql})"
    step_sql = f"""struct(coalesce(filter({offers_sql}, offer -> offer.card_id IS NOT NULL), array()) AS offers,
                      {cards_gained("point")} AS gains, point.map_point_type <=> 'shop' AS in_shop)"""
    # Running totals of the cards gained, offered and picked before each floor.
    prev_totals_sql = "element_at(totals, -1)"
    running_totals_sql = f"""
        aggregate(steps, array(struct(0 AS gained, 0 AS offered, 0 AS picked)), (totals, step) ->
            array_append(totals, struct(
                {prev_totals_sql}.gained + size(step.gains) AS gained,
                {prev_totals_sql}.offered + size(step.offers) AS offered,
                {prev_totals_sql}.picked + size(array_remove(step.offers.was_picked, false)) AS picked)))"""
    run_cols = "run_id", "character", "ascension", "win"
    return (
        filter_solo_runs(runs)
        .selectExpr(*run_cols, f"transform({POINTS}, point -> {step_sql}) AS steps")
        .selectExpr(
            "*", f"{running_totals_sql} AS totals", "flatten(steps.gains) AS gains"
        )
        .selectExpr(
            *run_cols, "totals", "gains", "posexplode_outer(steps) AS (i, step)"
        )
        .filter("size(step.offers) > 0")
        .selectExpr(
            *run_cols,
            "i + 1 AS floor",
            "step.in_shop",
            "step.offers",
            "array_distinct(slice(gains, 1, totals[i].gained)) AS deck",
            "(totals[i].picked + 1) / (totals[i].offered + 4) AS pick_habit",
        )
    )


def card_pick_prediction(runs: DataFrame) -> DataFrame:
    """Train on 80% of the runs and predict the pick probability of each offer in the holdout set.

    Features include the card's popularity, its interaction with each card gained so far, and the run's
    pick rate up to that floor.
    """
    screens = stage(offer_contexts(runs).drop("character", "ascension", "win"))
    offers = screens.selectExpr(
        "* EXCEPT (offers)", "1 / (size(offers) + 1) AS even_chance", "inline(offers)"
    )
    offers = offers.selectExpr("*", "array_contains(deck, card_id) AS is_held")
    residual_sql = f"IF({IS_HELD_OUT}, NULL, int(was_picked)) - even_chance"
    offers = with_effect(offers, "card_effect", residual_sql, 20, ["card_id"])
    examples = stage(
        with_context_effect(
            offers,
            "deck_effect",
            f"{residual_sql} - card_effect",
            50,
            ["card_id"],
            "deck",
        )
    )
    model = fit_logistic(
        examples.filter(f"NOT {IS_HELD_OUT}"), "was_picked", _PICK_FEATURES, tolerance=1
    )
    return examples.filter(IS_HELD_OUT).selectExpr(
        "run_id",
        "floor",
        "choice_idx",
        "card_id",
        "was_picked",
        f"{model.probability()} AS pick_probability",
    )


def card_pick_advice(runs: DataFrame) -> DataFrame:
    """Recommend the option with the highest estimated win probability for each floor with card offers.

    ``advice`` is ``pick`` with a ``card_id``, or ``skip``. ``gain_over_skip`` is the increase in win probability
    over skipping, ``followed`` is whether the player chose that option, and ``skipped`` is whether they took no card.
    The estimates come from observed choices and outcomes, so they are associations rather than causal effects.
    Effects are computed out of fold; otherwise target leakage would recommend a winning run's own choices.
    The ``held_out`` runs are excluded from all training, so they can be used to evaluate the predictions.
    """
    screens = stage(
        offer_contexts(runs).selectExpr(
            "run_id",
            "floor",
            "win",
            "offers",
            "deck",
            f"{category_key('character', 'ascension')} AS setup",
        )
    )
    # Fit the effects on successive residuals: floor, setup, choice, then choice given the deck.
    # Choices within a run share one outcome and are not independent samples, so use strong priors.
    label_sql = f"IF({IS_HELD_OUT}, NULL, int(win))"
    screens = with_effect(screens, "floor_effect", f"{label_sql} - 0.5D", 5, ["floor"])
    screens = with_effect(
        screens, "setup_effect", f"{label_sql} - 0.5D - floor_effect", 200, ["setup"]
    )
    skip_option_sql = "struct('' AS card_id, -1 AS choice_idx, NOT array_contains(offers.was_picked, true) AS was_picked)"
    options = screens.selectExpr(
        "run_id",
        "floor",
        "win",
        "deck",
        f"{clamp('0.5D + floor_effect + setup_effect', 0.02, 0.98)} AS expected",
        f"inline(concat(array({skip_option_sql}), offers)) AS (card_id, choice_idx, chosen)",
    ).selectExpr("*", "choice_idx < 0 AS is_skip")
    option_cols = ["is_skip", "card_id"]
    residual_sql = f"IF(chosen, {label_sql}, NULL) - expected"
    options = with_effect(options, "card_effect", residual_sql, 200, option_cols)
    options = stage(
        with_context_effect(
            options,
            "deck_effect",
            f"{residual_sql} - card_effect",
            200,
            option_cols,
            "deck",
        )
    )

    # The regression weights each effect by how well it generalizes to out-of-fold runs.
    model = fit_logistic(
        options.filter(f"chosen AND {label_sql} IS NOT NULL"),
        "win",
        _ADVICE_FEATURES,
        tolerance=1,
    )
    return (
        options.selectExpr("*", f"{model.probability()} AS chance")
        .groupBy("run_id", "floor")
        .agg(
            *exprs(
                "max(struct(chance, -choice_idx, is_skip, card_id, chosen)) AS best",
                "max(IF(is_skip, chance, NULL)) AS skip_chance",
                "bool_or(is_skip AND chosen) AS skipped",
            )
        )
        .selectExpr(
            "run_id",
            "floor",
            "IF(best.is_skip, 'skip', 'pick') AS advice",
            "IF(best.is_skip, NULL, best.card_id) AS card_id",
            "best.chance AS win_chance",
            "best.chance - skip_chance AS gain_over_skip",
            "best.chosen AS followed",
            "skipped",
            f"{IS_HELD_OUT} AS held_out",
        )
    )
