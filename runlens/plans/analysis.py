"""Jobs that analyse the archive of typed runs. ``source`` is a data directory.

Each job declares the nested fields it needs, and only those are read from the archive.
"""

from pyspark.sql import DataFrame, SparkSession

from runlens.functions.runs import CHARACTER
from runlens.operators import decisions, outcomes, players, progression
from runlens.schema import (
    CHARACTER_FIELD,
    FIGHT_FIELDS,
    OFFER_FIELDS,
    POINT_TYPE_FIELD,
    state_fields,
)
from runlens.sources.tables import read_archive

__all__ = [
    "act_funnel",
    "adjusted_card_impact",
    "approx_floor_quantiles",
    "ascension_progress",
    "boss_entry_health",
    "card_head_to_head",
    "card_pair_synergy",
    "card_shift_by_build",
    "card_skip_impact",
    "daily_leaderboard",
    "daily_win_trend",
    "decision_impact",
    "encounter_difficulty",
    "floor_progression",
    "floor_survival",
    "modifier_impact",
    "party_outcomes",
    "player_retention",
    "release_balance_report",
    "relic_impact",
    "resource_flows",
    "rolling_profile_form",
    "route_impact",
    "top_killers_by_act",
    "win_rate_by",
    "win_rate_by_setup",
]


def read_outcomes(spark: SparkSession, source: str, *fields: str) -> DataFrame:
    """Read each run's outcome, player characters and the given fields from the archive."""
    return read_archive(spark, source, "win", CHARACTER_FIELD, *fields)


def win_rate_by(
    spark: SparkSession, source: str, by: str = "build_id,platform_type"
) -> DataFrame:
    """Compute the win rate of all decided runs, grouped by a comma-separated list of root fields or ``character``."""
    dimensions = [name.strip() for name in by.split(",")]
    runs = read_outcomes(
        spark, source, *(name for name in dimensions if name != "character")
    )
    return outcomes.win_rate_by(
        runs.selectExpr("*", f"{CHARACTER} AS character"), *dimensions
    )


def win_rate_by_setup(spark: SparkSession, source: str) -> DataFrame:
    """Compute win rates by character, ascension and game mode, individually and in every combination."""
    return outcomes.win_rate_by_setup(
        read_outcomes(spark, source, "ascension", "game_mode")
    )


def release_balance_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each character's win rate by release and whether shifts in the difficulty mix explain its changes."""
    return outcomes.compare_release_win_rates(
        read_outcomes(spark, source, "build_id", "ascension")
    )


def party_outcomes(spark: SparkSession, source: str) -> DataFrame:
    """Identify multiplayer runs and compare outcomes by party size and composition."""
    return outcomes.party_outcomes(read_outcomes(spark, source, POINT_TYPE_FIELD))


def modifier_impact(spark: SparkSession, source: str) -> DataFrame:
    """Compare each modifier's win rate with that of comparable runs without modifiers."""
    return outcomes.modifier_impact(
        read_outcomes(spark, source, "ascension", "modifiers")
    )


def daily_win_trend(spark: SparkSession, source: str) -> DataFrame:
    """Compute each character's daily and rolling 7-day win rates."""
    return outcomes.daily_win_trend(
        read_outcomes(spark, source, "profile_id", "start_time")
    )


def top_killers_by_act(spark: SparkSession, source: str, top: int = 5) -> DataFrame:
    """Rank the most frequent causes of death by character and act."""
    runs = read_outcomes(
        spark, source, "killed_by_encounter", "killed_by_event", POINT_TYPE_FIELD
    )
    return outcomes.top_killers_by_act(runs, top)


def encounter_difficulty(spark: SparkSession, source: str) -> DataFrame:
    """Measure each encounter's difficulty by turns taken, damage dealt and deaths caused."""
    runs = read_outcomes(
        spark,
        source,
        "killed_by_encounter",
        *FIGHT_FIELDS,
        *state_fields("damage_taken"),
    )
    return outcomes.encounter_difficulty(runs)


def floor_progression(spark: SparkSession, source: str) -> DataFrame:
    """Compare health and gold by floor between won and lost runs."""
    return progression.floor_progression(
        read_outcomes(spark, source, *state_fields("current_hp", "current_gold"))
    )


def approx_floor_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute approximate health and gold quantiles per floor for won and lost runs."""
    runs = read_outcomes(spark, source, *state_fields("current_hp", "current_gold"))
    return progression.approx_floor_quantiles(runs)


def floor_survival(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the survival probability for each floor by ascension."""
    return progression.floor_survival(
        read_outcomes(spark, source, "ascension", "was_abandoned", POINT_TYPE_FIELD)
    )


def act_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Count the runs that plan, enter and clear each act, broken down by the act's map."""
    return progression.act_funnel(
        read_outcomes(spark, source, "acts", "was_abandoned", POINT_TYPE_FIELD)
    )


def resource_flows(spark: SparkSession, source: str) -> DataFrame:
    """Report where gold and health are gained and lost, by run outcome."""
    runs = read_outcomes(
        spark, source, POINT_TYPE_FIELD, *state_fields(*progression.FLOW_FIELDS)
    )
    return progression.resource_flows(runs)


def route_impact(spark: SparkSession, source: str) -> DataFrame:
    """Report the frequency, damage taken and run outcomes for each sequence of three map points."""
    return progression.route_impact(
        read_outcomes(spark, source, POINT_TYPE_FIELD, *state_fields("damage_taken"))
    )


def boss_entry_health(spark: SparkSession, source: str) -> DataFrame:
    """Report boss death rates and run win rates by health at the start of the boss fight."""
    runs = read_outcomes(
        spark,
        source,
        "was_abandoned",
        POINT_TYPE_FIELD,
        *state_fields("current_hp", "max_hp"),
    )
    return progression.boss_entry_health(runs)


def rolling_profile_form(spark: SparkSession, source: str) -> DataFrame:
    """Track each player's experience, rolling win rate and streak across runs."""
    return players.rolling_profile_form(
        read_archive(spark, source, "profile_id", "start_time", "win")
    )


def ascension_progress(spark: SparkSession, source: str) -> DataFrame:
    """Report how many attempts players need for their first win at each ascension level."""
    return players.ascension_progress(
        read_outcomes(spark, source, "profile_id", "ascension", "start_time")
    )


def player_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute week-by-week retention for each weekly cohort of new players."""
    return players.player_retention(
        read_archive(spark, source, "profile_id", "start_time")
    )


def daily_leaderboard(spark: SparkSession, source: str, top: int = 10) -> DataFrame:
    """Rank players' first attempts on each daily seed, which gives every player the same map."""
    runs = read_outcomes(
        spark,
        source,
        "profile_id",
        "game_mode",
        "seed",
        "start_time",
        "run_time",
        POINT_TYPE_FIELD,
    )
    return players.daily_leaderboard(runs, top)


def decision_impact(spark: SparkSession, source: str) -> DataFrame:
    """For each card, compare runs that picked it with runs that always skipped it."""
    return decisions.decision_impact(read_outcomes(spark, source, *OFFER_FIELDS))


def adjusted_card_impact(spark: SparkSession, source: str) -> DataFrame:
    """Compare picking and skipping each card, stratified by character, ascension and act."""
    return decisions.adjusted_card_impact(
        read_outcomes(spark, source, "ascension", *OFFER_FIELDS)
    )


def card_skip_impact(spark: SparkSession, source: str) -> DataFrame:
    """Report whether skipping card rewards in the first act correlates with winning."""
    pick_fields = state_fields("card_choices.was_picked")
    return decisions.card_skip_impact(
        read_outcomes(spark, source, "players.deck.id", POINT_TYPE_FIELD, *pick_fields)
    )


def card_shift_by_build(spark: SparkSession, source: str) -> DataFrame:
    """Detect cards whose pick rate changed between consecutive game releases."""
    return decisions.card_shift_by_build(
        read_outcomes(spark, source, "build_id", *OFFER_FIELDS)
    )


def card_head_to_head(spark: SparkSession, source: str) -> DataFrame:
    """Report which card players prefer when two are offered together."""
    return decisions.card_head_to_head(read_outcomes(spark, source, *OFFER_FIELDS))


def card_pair_synergy(spark: SparkSession, source: str) -> DataFrame:
    """Find card pairs that frequently co-occur in decks and have a higher win rate together than separately."""
    return decisions.card_pair_synergy(read_outcomes(spark, source, "players.deck"))


def relic_impact(spark: SparkSession, source: str) -> DataFrame:
    """Compare each relic's win rate with the baseline for runs that progressed equally far."""
    return decisions.relic_impact(
        read_outcomes(spark, source, "players.relics", POINT_TYPE_FIELD)
    )
