"""SQL expressions over the columns of a typed run.

Acts and floors are 1-based, and floor numbering continues across acts. A null act keeps its number and
has no floors; a null map point counts as a floor with null fields.
"""

from runlens.functions.sql import clamp, flat_map, length, let

# Epoch-second bounds of the UTC years 1 to 9999.
FIRST_EPOCH_SECOND = -62135596800
LAST_EPOCH_SECOND = 253402300799

IS_SOLO = "array_size(players) = 1"
IS_DECIDED = "win IS NOT NULL"
IS_DATED = f"start_time BETWEEN 0 AND {LAST_EPOCH_SECOND}"
DIED = "(NOT win AND was_abandoned IS NOT TRUE)"

# Release builds have ids like v1.10.0 and sort numerically by major, minor and patch version.
IS_RELEASE = r"build_id RLIKE r'^v[0-9]{1,9}([.][0-9]{1,9}){2}\z'"
RELEASE_ORDER = "CAST(split(substr(build_id, 2), '[.]') AS array<int>), build_id"

CHARACTER = "get(players, 0).character"
PLAYER_COUNT = length("players")
ACT_COUNT = length("map_point_history")
FLOOR_COUNT = f"coalesce(aggregate(map_point_history, 0L, (total, points) -> total + {length('points')}), 0)"
LAST_ACT = "array_max(transform(map_point_history, (points, i) -> IF(array_size(points) > 0, i + 1, NULL)))"
START_DAY = "date_from_unix_date(CAST(start_time DIV 86400 AS int))"

# Per-floor arrays: map points, act numbers, and both combined as struct<act, floor, point>.
POINTS = "flatten(array_compact(map_point_history))"
FLOOR_ACTS = flat_map(
    "map_point_history", "(points, i) -> array_repeat(i + 1, array_size(points))"
)
FLOORS_WITH_ACTS = let(
    "floor_acts",
    FLOOR_ACTS,
    f"transform(coalesce({POINTS}, array()), (point, i) -> struct(floor_acts[i] AS act, i + 1 AS floor, point))",
)

# Sorted, distinct ids of the cards in the first player's final deck that were added during the run.
DRAFTED_CARDS = """
    sort_array(array_distinct(array_compact(transform(
        coalesce(get(players, 0).deck, array()), card -> IF(card.floor_added_to_deck > 1, card.id, NULL)))))"""


def first_player_state(point: str) -> str:
    """Return the first player's state at a map point, or null if it is missing."""
    return f"get({point}.player_stats, 0)"


def card_offers(point: str) -> str:
    """Return the first player's offers at a map point that have a card id; never null."""
    return f"coalesce(filter({first_player_state(point)}.card_choices, offer -> offer.card.id IS NOT NULL), array())"


def cards_gained(point: str) -> str:
    """Return the ids of the cards that the first player gained at a map point; never null."""
    return (
        f"coalesce(array_compact({first_player_state(point)}.cards_gained.id), array())"
    )


def hp_band(state: str) -> str:
    """Bucket HP into tenths of max HP (0 to 9); null unless both are non-null and max HP is positive."""
    bucket = f"CAST({state}.current_hp AS decimal(20)) * 10 DIV {state}.max_hp"
    return f"IF({state}.current_hp IS NOT NULL AND {state}.max_hp > 0, CAST({clamp(bucket, 0, 9)} AS int), NULL)"
