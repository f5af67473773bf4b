"""Per-player statistics for multiplayer runs, computed within each run's row to avoid a shuffle."""

from pyspark.sql import DataFrame

from runlens.functions.runs import POINTS
from runlens.functions.sql import flat_map, length
from runlens.operators.rows import with_columns_evaluated_once


def get_party_members(runs: DataFrame) -> DataFrame:
    """Return one row per player in each multiplayer run, with their statistics and last known state.

    On each floor, a player is matched to the first state with their id. A null id, or one that duplicates an
    earlier player's, matches no state. Shares are relative to the party total, and null if that total is 0.
    ``floors_weakest`` counts the floors on which the player had the lowest health, including ties.
    """

    def sum_field(states_sql: str, field: str) -> str:
        zero = "CAST(0 AS decimal(30))"
        merge = f"CAST(total + coalesce(state.{field}, 0) AS decimal(30))"
        return f"aggregate({states_sql}, {zero}, (total, state) -> {merge})"

    ids_sql = "transform(players.id, (id, i) -> IF(array_position(players.id, id) = i + 1, id, NULL))"
    state_sql = "get(filter(point.player_stats, state -> state.player_id = id), 0)"
    # One array of player states per floor, in the same order as ``players``.
    floor_states = f"transform(coalesce({POINTS}, array()), point -> transform(ids, id -> {state_sql}))"
    parties = with_columns_evaluated_once(
        with_columns_evaluated_once(runs.filter("size(players) > 1"), ids=ids_sql),
        seats=floor_states,
    )
    parties = with_columns_evaluated_once(
        parties,
        damage=sum_field("flatten(seats)", "damage_taken"),
        gold=sum_field("flatten(seats)", "gold_gained"),
    )
    members = with_columns_evaluated_once(
        parties.selectExpr(
            "run_id",
            "win",
            "seats",
            "damage",
            "gold",
            "posexplode(players) AS (player_idx, player)",
        ),
        own="array_compact(transform(seats, states -> states[player_idx]))",
    )
    picked_cards = flat_map(
        "own", "state -> filter(state.card_choices, offer -> offer.was_picked)"
    )
    lowest_hp_floors = "filter(seats, states -> states[player_idx].current_hp = array_min(states.current_hp))"
    return members.selectExpr(
        "run_id",
        "player_idx",
        "player.id AS player_id",
        "player.character",
        "win",
        f"{length('own')} AS floors",
        f"{length(picked_cards)} AS cards_picked",
        f"try_divide(double({sum_field('own', 'damage_taken')}), double(damage)) AS damage_share",
        f"try_divide(double({sum_field('own', 'gold_gained')}), double(gold)) AS gold_share",
        f"{length(lowest_hp_floors)} AS floors_weakest",
        "try_element_at(own, -1).current_hp AS last_hp",
        "try_element_at(own, -1).current_gold AS last_gold",
    )
