"""Flatten typed runs into fact tables: floors, offers, relics, rooms, events and decks.

``keys`` names the columns that identify a run: ``run_id`` in the archive, ``file_path`` for runs read from
raw files. Columns named ``*_idx`` or ``seq`` are 0-based array indices. A null array is treated as empty; a
null element keeps its index and has null fields. None of these operators causes a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from runlens.functions.runs import FLOOR_ACTS, FLOORS_WITH_ACTS, POINTS
from runlens.functions.sql import flat_map, length, let
from runlens.operators.rows import explode_grouped
from runlens.schema import STATE_FIELDS

RUN_KEY = ("run_id",)

# Maps each balance to its (gain fields, loss fields).
LEDGER = {
    "current_gold": (("gold_gained",), ("gold_lost", "gold_spent", "gold_stolen")),
    "current_hp": (("hp_healed",), ("damage_taken",)),
    "max_hp": (("max_hp_gained",), ("max_hp_lost",)),
}


def explode_floors(
    runs: DataFrame, keep: Sequence[str] = RUN_KEY, keep_empty_runs: bool = False
) -> DataFrame:
    """Return one row per floor: the ``keep`` columns, ``act``, ``floor``, ``point``, ``previous`` and ``is_last``.

    The ``previous`` map point is looked up within the run's row, avoiding a window function. With
    ``keep_empty_runs``, a run without floors produces one row with a null ``floor``.
    """
    timelines = runs.selectExpr(
        *keep, f"{POINTS} AS points", f"{FLOOR_ACTS} AS floor_acts"
    )
    floors = timelines.selectExpr(
        *keep, "points", "posexplode_outer(floor_acts) AS (i, act)"
    )
    return (floors if keep_empty_runs else floors.filter("i IS NOT NULL")).selectExpr(
        *keep,
        "act",
        "i + 1 AS floor",
        "points[i] AS point",
        "get(points, i - 1) AS previous",
        "i + 1 = size(points) AS is_last",
    )


def floor_state(
    runs: DataFrame,
    keys: Sequence[str] = RUN_KEY,
    fields: Sequence[str] = STATE_FIELDS,
    keep_empty_runs: bool = False,
) -> DataFrame:
    """Return state ``fields`` per floor and player. A floor without stats gets one row with a null ``player_idx``."""
    floor_keys = (*keys, "act", "floor")
    states = explode_floors(runs, keys, keep_empty_runs).selectExpr(
        *floor_keys,
        "point.map_point_type",
        "posexplode_outer(point.player_stats) AS (player_idx, state)",
    )
    return states.select(
        *floor_keys,
        "player_idx",
        "map_point_type",
        *(f"state.{name}" for name in fields),
    )


def card_choices(
    runs: DataFrame,
    keys: Sequence[str] = RUN_KEY,
    fields: Sequence[str] = ("was_picked",),
) -> DataFrame:
    """Return one row per card offered to a player, with the given offer ``fields``."""
    floor_keys = (*keys, "act", "floor")
    return (
        explode_floors(runs, keys)
        .selectExpr(
            *floor_keys, "posexplode(point.player_stats) AS (player_idx, state)"
        )
        .selectExpr(
            *floor_keys,
            "player_idx",
            "posexplode(state.card_choices) AS (choice_idx, offer)",
        )
        .selectExpr(
            *floor_keys,
            "player_idx",
            "choice_idx",
            "offer.card.id AS card_id",
            *(f"offer.{f}" for f in fields),
        )
    )


def relics_held(runs: DataFrame, keys: Sequence[str] = RUN_KEY) -> DataFrame:
    """Return each player's final relics, with the act and map point type where each was acquired."""
    floor_added = "relic.floor_added_to_deck"
    floor_sql = f"get(floors, IF({floor_added} BETWEEN 1 AND size(floors), CAST({floor_added} AS int) - 1, NULL))"
    row_sql = f"""struct(player_idx, relic_idx, relic.id AS relic_id, {floor_added} AS floor_added_to_deck,
                     {floor_sql}.act AS act, {floor_sql}.point.map_point_type AS map_point_type)"""
    relics = flat_map(
        "players",
        f"(player, player_idx) -> transform(player.relics, (relic, relic_idx) -> {row_sql})",
    )
    return runs.selectExpr(*keys, f"inline({let('floors', FLOORS_WITH_ACTS, relics)})")


def run_events(runs: DataFrame, keys: Sequence[str] = RUN_KEY) -> DataFrame:
    """Combine ``room``, ``card_choice`` and ``card_gained`` events into a single timeline.

    Room events apply to the whole party and have a null ``player_idx``.
    """
    # Prepend a null placeholder for the party, so one generator handles all three event types.
    actors = explode_floors(runs, keys).selectExpr(
        *keys,
        "floor",
        "point.rooms",
        "posexplode(concat(array(NULL), coalesce(point.player_stats, array()))) AS (actor, state)",
    )
    event_arrays = actors.selectExpr(
        *keys,
        "floor",
        "nullif(actor, 0) - 1 AS player_idx",
        """stack(3, 'room', IF(actor = 0, rooms.model_id, NULL),
                    'card_choice', state.card_choices.card.id,
                    'card_gained', state.cards_gained.id) AS (kind, subjects)""",
    )
    return event_arrays.selectExpr(
        *keys,
        "floor",
        "player_idx",
        "kind",
        "posexplode(subjects) AS (seq, subject_id)",
    )


def room_visits(runs: DataFrame, keys: Sequence[str] = RUN_KEY) -> DataFrame:
    """Return one row per room visit, with its monsters and turns; ``is_last_room`` flags the run's final room."""
    row_sql = f"""struct(f.act AS act, f.floor AS floor, room_idx, f.point.map_point_type AS map_point_type,
                     room.room_type AS room_type, room.model_id AS model_id, room.turns_taken AS turns_taken,
                     room.monster_ids AS monster_ids, {length("room.monster_ids")} AS monster_count)"""
    visits = flat_map(
        FLOORS_WITH_ACTS,
        f"f -> transform(f.point.rooms, (room, room_idx) -> {row_sql})",
    )
    flagged = "transform(visits, (visit, i) -> struct(visit, i + 1 = size(visits) AS is_last_room))"
    return runs.selectExpr(*keys, f"inline({let('visits', visits, flagged)})").select(
        *keys, "visit.*", "is_last_room"
    )


def final_decks(runs: DataFrame, keys: Sequence[str] = RUN_KEY) -> DataFrame:
    """Count ``copies`` in the final deck and ``times_gained`` during the run for each player and card."""
    deck_cards = flat_map(
        "players",
        """(player, player_idx) -> transform(player.deck, card ->
               struct(player_idx, card.id AS card_id, true AS in_deck, card.floor_added_to_deck AS added))""",
    )
    gained_at_point = flat_map(
        "point.player_stats",
        """(state, player_idx) -> transform(state.cards_gained, card ->
               struct(player_idx, card.id AS card_id, false AS in_deck, CAST(NULL AS bigint) AS added))""",
    )
    gained_cards = flat_map(POINTS, f"point -> {gained_at_point}")
    cards = f"filter(concat({deck_cards}, {gained_cards}), card -> card.card_id IS NOT NULL)"
    return explode_grouped(runs, keys, cards, by=["player_idx", "card_id"]).selectExpr(
        "* EXCEPT (items)",
        "bigint(size(array_remove(items.in_deck, false))) AS copies",
        "bigint(size(array_remove(items.in_deck, true))) AS times_gained",
        "array_min(items.added) AS first_floor_added",
    )


def expected_balance_sql(
    measure: str, state: str, previous_state: str, numeric_type: str = "decimal(25)"
) -> str:
    """Build SQL for the expected ``LEDGER`` balance given the previous state. Null deltas are treated as 0."""
    gains, losses = LEDGER[measure]
    signed_fields = [("+", name) for name in gains] + [("-", name) for name in losses]
    deltas_sql = " ".join(
        f"{sign} coalesce({state}.{name}, 0)" for sign, name in signed_fields
    )
    return f"CAST(CAST({previous_state}.{measure} AS {numeric_type}) {deltas_sql} AS {numeric_type})"


def state_ledger_audit(runs: DataFrame, keys: Sequence[str] = RUN_KEY) -> DataFrame:
    """Return balances that do not reconcile with the same player's state on the previous floor.

    The check is skipped if either value is null. ``expected`` is null if it would overflow a bigint.
    """
    state_keys = (*keys, "floor", "player_idx")
    checks = ", ".join(
        f"'{name}', {expected_balance_sql(name, 'state', 'before')}, state.{name}"
        for name in LEDGER
    )
    return (
        explode_floors(runs, keys)
        .selectExpr(
            *keys,
            "floor",
            "previous",
            "posexplode(point.player_stats) AS (player_idx, state)",
        )
        .selectExpr(
            *state_keys, "state", "get(previous.player_stats, player_idx) AS before"
        )
        .selectExpr(
            *state_keys,
            f"stack({len(LEDGER)}, {checks}) AS (measure, expected, actual)",
        )
        .filter("expected != actual")
        .selectExpr(
            *state_keys, "measure", "try_cast(expected AS bigint) AS expected", "actual"
        )
    )
