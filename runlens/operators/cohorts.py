"""Run cohorts used as input to analyses. Abandoned and duplicate runs are always retained."""

from pyspark.sql import DataFrame

from runlens.functions.runs import (
    ACT_COUNT,
    CHARACTER,
    DRAFTED_CARDS,
    FLOOR_COUNT,
    IS_DECIDED,
    IS_SOLO,
    first_player_state,
)
from runlens.operators.rows import with_columns_evaluated_once


def filter_solo_runs(runs: DataFrame) -> DataFrame:
    """Filter to runs with exactly one player and add that player's ``character``."""
    return runs.filter(IS_SOLO).selectExpr("*", f"{CHARACTER} AS character")


def filter_decided_solo_runs(runs: DataFrame) -> DataFrame:
    """Filter to solo runs with a known outcome."""
    return filter_solo_runs(runs.filter(IS_DECIDED))


def get_drafted_decks(runs: DataFrame, min_cards: int) -> DataFrame:
    """Return the decided solo runs with a non-null character and at least ``min_cards`` distinct drafted ``cards``."""
    decks = with_columns_evaluated_once(
        filter_decided_solo_runs(runs).filter("character IS NOT NULL"),
        cards=DRAFTED_CARDS,
    )
    return decks.filter(f"size(cards) >= {min_cards}").select(
        "run_id", "character", "cards", "win"
    )


def single_player_runs(runs: DataFrame) -> DataFrame:
    """Return one flat row per solo run with its outcome, length and player state on the final floor."""
    final_state_sql = first_player_state(
        "try_element_at(try_element_at(map_point_history, -1), -1)"
    )
    return filter_solo_runs(runs).selectExpr(
        "run_id",
        "profile_id",
        "character",
        "ascension",
        "game_mode",
        "win",
        "was_abandoned",
        f"{ACT_COUNT} AS acts_entered",
        f"{FLOOR_COUNT} AS floors_reached",
        f"{final_state_sql}.current_hp AS last_hp",
        f"{final_state_sql}.current_gold AS last_gold",
    )
