"""Schemas for a run and for the tables that store runs."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_NUMBER = LongType()
_FLAG = BooleanType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# What the game records for each player on each floor: three balances and their deltas.
STATE_FIELDS = (
    "player_id",
    "current_gold",
    "current_hp",
    "max_hp",
    "damage_taken",
    "hp_healed",
    "gold_gained",
    "gold_lost",
    "gold_spent",
    "gold_stolen",
    "max_hp_gained",
    "max_hp_lost",
)

# File extension of the game's saved runs.
RUN_SUFFIX = ".run"

# Sentinel the game writes when a run has no cause of death.
NO_CAUSE = "NONE.NONE"

_INVENTORY_ITEM_SCHEMA = _struct(floor_added_to_deck=_NUMBER, id=_TEXT)
_PLAYER_STATE_SCHEMA = _struct(
    card_choices=ArrayType(_struct(card=_INVENTORY_ITEM_SCHEMA, was_picked=_FLAG)),
    cards_gained=ArrayType(_struct(id=_TEXT)),
    **dict.fromkeys(STATE_FIELDS, _NUMBER),
)
_ROOM_SCHEMA = _struct(
    model_id=_TEXT, monster_ids=ArrayType(_TEXT), room_type=_TEXT, turns_taken=_NUMBER
)
_MAP_POINT_SCHEMA = _struct(
    map_point_type=_TEXT,
    player_stats=ArrayType(_PLAYER_STATE_SCHEMA),
    rooms=ArrayType(_ROOM_SCHEMA),
)
_PLAYER_SCHEMA = _struct(
    character=_TEXT,
    deck=ArrayType(_INVENTORY_ITEM_SCHEMA),
    id=_NUMBER,
    max_potion_slot_count=_NUMBER,
    potions=ArrayType(_TEXT),
    relics=ArrayType(_INVENTORY_ITEM_SCHEMA),
)
_RUN_FIELDS = {
    "acts": ArrayType(_TEXT),
    "ascension": _NUMBER,
    "build_id": _TEXT,
    "game_mode": _TEXT,
    "killed_by_encounter": _TEXT,
    "killed_by_event": _TEXT,
    "map_point_history": ArrayType(ArrayType(_MAP_POINT_SCHEMA)),
    "modifiers": ArrayType(_TEXT),
    "platform_type": _TEXT,
    "players": ArrayType(_PLAYER_SCHEMA),
    "run_time": _NUMBER,
    "schema_version": _NUMBER,
    "seed": _TEXT,
    "start_time": _NUMBER,
    "was_abandoned": _FLAG,
    "win": _FLAG,
}

RUN = _struct(**_RUN_FIELDS)
RUN_FILES = _struct(
    file_path=_TEXT,
    profile_id=_NUMBER,
    landed_at=TimestampType(),
    raw_bytes=BinaryType(),
)
RUN_LOGS = _struct(run_id=_NUMBER, profile_id=_NUMBER, **_RUN_FIELDS)
RUN_UPLOADS = _struct(
    upload_id=_NUMBER,
    received_at=TimestampType(),
    is_delete=_FLAG,
    run_id=_NUMBER,
    profile_id=_NUMBER,
    **_RUN_FIELDS,
)
PROFILES = _struct(profile_id=_NUMBER, platform_type=_TEXT, time_zone=_TEXT)


def state_fields(*names: str) -> tuple[str, ...]:
    """Return the dotted paths of per-floor player state fields, for use with ``prune_schema``."""
    return tuple(f"map_point_history.player_stats.{name}" for name in names)


CHARACTER_FIELD = "players.character"
POINT_TYPE_FIELD = "map_point_history.map_point_type"
FIGHT_FIELDS = (
    "map_point_history.rooms.model_id",
    "map_point_history.rooms.turns_taken",
)
OFFER_FIELDS = state_fields("card_choices.card.id", "card_choices.was_picked")


def prune_schema(schema: StructType, fields: Iterable[str]) -> StructType:
    """Prune ``schema`` to the given dotted field paths, which may traverse arrays.

    Catalyst cannot prune fields inside nested arrays or accessed in a lambda, so a job that needs one
    number per floor would decode whole timelines. Reading with a pruned schema avoids that.
    """
    subpaths: dict[str, list[str]] = {}
    for field in fields:
        name, _, subpath = field.partition(".")
        subpaths.setdefault(name, []).append(subpath)
    if unknown := subpaths.keys() - set(schema.names):
        raise ValueError(
            f"unknown fields {sorted(unknown)}; choose from {schema.names}"
        )
    return _struct(
        **{
            f.name: _prune_type(f.dataType, subpaths[f.name])
            for f in schema
            if f.name in subpaths
        }
    )


def _prune_type(data_type: DataType, fields: list[str]) -> DataType:
    if "" in fields:
        return data_type
    if isinstance(data_type, ArrayType):
        return ArrayType(_prune_type(data_type.elementType, fields))
    return prune_schema(data_type, fields)
