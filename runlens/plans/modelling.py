"""Jobs that fit models to the archive of typed runs. ``source`` is a data directory."""

from pyspark.sql import DataFrame, SparkSession

from runlens.models import (
    archetypes,
    card_picks,
    card_sets,
    early_game,
    nearest_deck,
    ratings,
    skill,
    unusual,
    win_chance,
)
from runlens.plans.analysis import read_outcomes
from runlens.schema import (
    FIGHT_FIELDS,
    OFFER_FIELDS,
    POINT_TYPE_FIELD,
    STATE_FIELDS,
    state_fields,
)

__all__ = [
    "card_pick_advice",
    "card_pick_prediction",
    "card_preference_ratings",
    "deck_archetypes",
    "early_win_prediction",
    "frequent_card_sets",
    "nearest_winning_deck",
    "player_skill_ratings",
    "state_win_chance",
    "unusual_runs",
    "win_driver_model",
]

_EARLY_GAME_FIELDS = (
    "ascension",
    POINT_TYPE_FIELD,
    *state_fields(
        "current_hp", "max_hp", "current_gold", "damage_taken", "cards_gained"
    ),
)
_OFFER_CONTEXT_FIELDS = (
    "ascension",
    POINT_TYPE_FIELD,
    *OFFER_FIELDS,
    *state_fields("cards_gained"),
)


def win_driver_model(spark: SparkSession, source: str) -> DataFrame:
    """Estimate how difficulty and early-game health, gold, elite fights and cards affect the odds of winning."""
    return early_game.win_factors(read_outcomes(spark, source, *_EARLY_GAME_FIELDS))


def early_win_prediction(spark: SparkSession, source: str) -> DataFrame:
    """Predict the outcome of held-out runs from their setup and first ten floors."""
    runs = read_outcomes(
        spark, source, "game_mode", "build_id", "modifiers", *_EARLY_GAME_FIELDS
    )
    return early_game.early_win_prediction(runs)


def player_skill_ratings(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each player's skill, controlling for character strength and difficulty."""
    return skill.player_skill_ratings(
        read_outcomes(spark, source, "profile_id", "ascension")
    )


def state_win_chance(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the win probability from each (act, health) state."""
    return win_chance.state_win_chance(
        read_outcomes(spark, source, *state_fields("current_hp", "max_hp"))
    )


def card_preference_ratings(spark: SparkSession, source: str) -> DataFrame:
    """Rate all cards on a common scale from players' pairwise pick preferences."""
    return ratings.card_preference_ratings(read_outcomes(spark, source, *OFFER_FIELDS))


def card_pick_prediction(spark: SparkSession, source: str) -> DataFrame:
    """Predict which of the cards offered in held-out runs are picked."""
    return card_picks.card_pick_prediction(
        read_outcomes(spark, source, *_OFFER_CONTEXT_FIELDS)
    )


def card_pick_advice(spark: SparkSession, source: str) -> DataFrame:
    """Recommend the pick or skip with the highest win probability for each card offer."""
    return card_picks.card_pick_advice(
        read_outcomes(spark, source, *_OFFER_CONTEXT_FIELDS)
    )


def frequent_card_sets(spark: SparkSession, source: str) -> DataFrame:
    """Mine frequent itemsets of up to five cards from winning decks."""
    return card_sets.frequent_card_sets(read_outcomes(spark, source, "players.deck"))


def deck_archetypes(spark: SparkSession, source: str) -> DataFrame:
    """Cluster each character's final decks into three archetypes and report their win rates."""
    return archetypes.deck_archetypes(read_outcomes(spark, source, "players.deck"))


def nearest_winning_deck(
    spark: SparkSession, source: str, orderings: int = 6
) -> DataFrame:
    """Find the approximate nearest winning deck for each lost run. Increase ``orderings`` to widen the search."""
    return nearest_deck.nearest_winning_deck(
        read_outcomes(spark, source, "players.deck"), orderings
    )


def unusual_runs(spark: SparkSession, source: str) -> DataFrame:
    """Compute anomaly scores so that modded or edited runs can be excluded from analyses."""
    runs = read_outcomes(
        spark, source, "run_time", *FIGHT_FIELDS, *state_fields(*STATE_FIELDS)
    )
    return unusual.unusual_runs(runs)
