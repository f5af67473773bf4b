"""Synthetic runs, files and uploads for the tests, including malformed ones."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from runlens import schema

BASE_DATETIME = datetime(2024, 1, 1, tzinfo=UTC)
BASE_EPOCH_SECONDS = int(BASE_DATETIME.timestamp())
GUEST_PROFILE_ID = 0

SCHEMAS = {
    "run_files": to_arrow_schema(schema.RUN_FILES),
    "run_logs": to_arrow_schema(schema.RUN_LOGS),
    "run_uploads": to_arrow_schema(schema.RUN_UPLOADS),
    "profiles": to_arrow_schema(schema.PROFILES),
    "events": pa.schema({"event_id": pa.int64(), "props": pa.string()}),
}


def write_data_folder(folder: Path, **tables) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(list(rows), SCHEMAS[name]), folder / f"{name}.parquet"
        )
    return str(folder)


def append_table_file(folder: Path, name: str, rows) -> str:
    """Append a Parquet part file to a table directory."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, SCHEMAS[name]),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )
    return str(folder)


def make_file_rows(contents: dict[str, str | bytes]) -> list[dict]:
    return [
        {
            "file_path": path,
            "profile_id": index % 12,
            "landed_at": BASE_DATETIME
            + timedelta(days=31 * (index % 3), hours=index % 2 - 1),
            "raw_bytes": content.encode() if isinstance(content, str) else content,
        }
        for index, (path, content) in enumerate(contents.items())
    ]


def make_solo_run(
    run_id: int, win: bool | None, deck=(), character: str | None = "KNIGHT", **fields
) -> dict:
    player = {
        "character": character,
        "deck": [{"id": card, "floor_added_to_deck": 2} for card in deck],
    }
    return {"run_id": run_id, "win": win, "players": [player], **fields}


def random_run(rng: random.Random, null_rate: float = 0.05) -> dict:
    """Generate a run in which any value, element or list may be null, empty, duplicated or out of range."""

    def nullable(value):
        return None if rng.random() < null_rate else value

    def one_of(*values):
        return nullable(rng.choice(values))

    def list_of(factory, *sizes):
        return nullable([nullable(factory()) for _ in range(rng.choice(sizes))])

    def make_card_id():
        return one_of(
            *(f"CARD.{name}" for name in "ABCDEFGHIJKL"),
            "card.a",
            "CARD.A ",
            "CARD.é",
            "CARD.e\u0301",
            "",
        )

    def make_item(item_id):
        return {
            "floor_added_to_deck": one_of(1, 2, 2, 3, 5, 9, 14, 0, -3, 2**40),
            "id": item_id,
        }

    def make_offer():
        return {
            "card": nullable(make_item(make_card_id())),
            "was_picked": one_of(True, False, False),
        }

    def make_encounter_id(num_extra_ids):
        return rng.choice(
            [
                "ENCOUNTER.RATS",
                "ENCOUNTER.OGRE",
                f"ENCOUNTER.{rng.randrange(num_extra_ids)}",
            ]
        )

    def make_timestamp(window_hours):
        return BASE_EPOCH_SECONDS + 3600 * rng.randrange(window_hours)

    def make_state():
        return {
            **{name: one_of(0, 0, 0, 5) for name in schema.STATE_FIELDS},
            "current_gold": one_of(0, 5, 10, 250),
            "current_hp": one_of(-4, 0, 7, 35, 40, 63, 70, 99),
            "max_hp": one_of(70, 70, 70, 70, 75, 0),
            "damage_taken": one_of(0, 3, 5, 8, 21),
            "card_choices": list_of(make_offer, 0, 3, 4),
            "cards_gained": list_of(lambda: {"id": make_card_id()}, 0, 1, 2),
        }

    def make_room():
        return {
            "model_id": one_of(
                make_encounter_id(150), make_encounter_id(150), "EVENT.WELL"
            ),
            "monster_ids": list_of(lambda: "MONSTER.RAT", 0, 2),
            "room_type": one_of("monster", "event"),
            "turns_taken": one_of(0, 2, 9),
        }

    def make_map_point():
        point_type = one_of("monster", "monster", "elite", "boss", "shop", "Boss")
        return {
            "map_point_type": point_type,
            "player_stats": list_of(make_state, 1, 1, 1, 1, 2, 0),
            "rooms": list_of(make_room, 1, 1, 2, 0),
        }

    def make_player():
        return {
            "character": one_of(
                "CHARACTER.KNIGHT",
                "CHARACTER.KNIGHT",
                "CHARACTER.雪",
                "character.knight",
            ),
            "deck": list_of(lambda: make_item(make_card_id()), 0, 3, 24, 24),
            "id": one_of(1, 2),
            "max_potion_slot_count": one_of(3),
            "potions": list_of(lambda: "POTION.FIRE", 0, 1),
            "relics": list_of(
                lambda: make_item(
                    one_of("RELIC.RING", "RELIC.URN", f"RELIC.{rng.randrange(60)}")
                ),
                0,
                4,
            ),
        }

    return {
        "acts": list_of(lambda: "ACT.MARSH", 0, 3),
        "ascension": one_of(0, 0, 1, 10),
        "build_id": one_of(
            "v1.9.2",
            "v1.10.0",
            "v01.10.0",
            "v2.0.0",
            "v2.0",
            "v2.0.0\n",
            "v1234567890.0.0",
        ),
        "game_mode": one_of("standard", "standard", "Standard", "daily", ""),
        "killed_by_encounter": one_of(
            "NONE.NONE", make_encounter_id(9), make_encounter_id(9)
        ),
        "killed_by_event": one_of("NONE.NONE", "EVENT.WELL"),
        "map_point_history": list_of(
            lambda: list_of(make_map_point, 0, 2, 6, 9), 0, 1, 2, 3, 3
        ),
        "modifiers": list_of(lambda: "MODIFIER.FOG", 0, 2),
        "platform_type": one_of("desktop"),
        "players": list_of(make_player, 1, 1, 1, 1, 1, 1, 0, 2, 3),
        "run_time": one_of(900, 1800, -1),
        "schema_version": one_of(9, 10, 12),
        "seed": one_of("S1", ' a,"b"\\ ', "two\r\nlines", "None", ""),
        "start_time": one_of(
            make_timestamp(24),
            make_timestamp(24),
            make_timestamp(400),
            make_timestamp(400),
            0,
            -1,
            BASE_EPOCH_SECONDS * 1000,
        ),
        "was_abandoned": one_of(False, False, True),
        "win": one_of(False, False, True),
    }


def make_edge_case_archive(size: int = 300) -> list[dict]:
    """Generate a skewed archive: the guest profile owns over a third of the rows, and one run has many duplicates."""
    rng = random.Random(1)
    runs = [random_run(rng) for _ in range(size)]
    runs += [runs[0]] * 20 + runs[1:6]
    runs += [
        {},
        {},
        {"acts": []},
        {"acts": [None]},
        {"players": [None]},
        {"players": [{}]},
    ]
    run_ids = rng.sample(range(-50, 2 * len(runs)), len(runs))
    profile_ids = [GUEST_PROFILE_ID, GUEST_PROFILE_ID, 1, 2, None]
    return [
        {"run_id": run_id, "profile_id": rng.choice(profile_ids), **run}
        for run_id, run in zip(run_ids, runs, strict=True)
    ]


def make_edge_case_uploads(size: int = 150) -> list[dict]:
    """Generate out-of-order uploads with duplicates, timestamp ties, and deletes with and without a run payload."""
    rng = random.Random(2)
    uploads = []
    for upload_id in range(size):
        is_delete = rng.random() < 0.2
        uploads.append(
            {
                "upload_id": upload_id,
                "received_at": BASE_DATETIME
                + timedelta(hours=48 + rng.randrange(4), microseconds=rng.randrange(2)),
                "is_delete": is_delete,
                "run_id": rng.choice([7, rng.randrange(60), rng.randrange(1000, 1030)]),
                "profile_id": rng.choice(
                    [GUEST_PROFILE_ID, GUEST_PROFILE_ID, GUEST_PROFILE_ID, 1, None]
                ),
                **({} if is_delete and upload_id % 2 else random_run(rng)),
            }
        )
    uploads += rng.sample(uploads, 30)
    rng.shuffle(uploads)
    return uploads


# Malformed and edge-case file contents, each paired with its extraction rejection reason (None if accepted).
EDGE_CASE_CONTENTS = [
    (b'{"seed": "\xff"}', "bad_encoding"),
    (b'"\xed\xa0\x80"', "bad_encoding"),
    (b'"\xc0\xaf"', "bad_encoding"),
    (b"{}\xe2\x82", "bad_encoding"),
    (b"", "bad_json"),
    (b" \n", "bad_json"),
    (b'{"a":', "bad_json"),
    (b"{} junk", "bad_json"),
    (b"{},{}", "bad_json"),
    (b"{}]", "bad_json"),
    (b"\xef\xbb\xbf{}", "bad_json"),
    (b'{"a": NaN}', "bad_json"),
    (b'{"a": 01.5}', "bad_json"),
    (b'{"a": [1,]}', "bad_json"),
    (b"{1.5: 2}", "bad_json"),
    (b'{"a": "tab\there"}', "bad_json"),
    (b'[{"a": 1}]', "bad_root"),
    (b"[]", "bad_root"),
    (b"3", "bad_root"),
    (b"2.50", "bad_root"),
    (b"null", "bad_root"),
    (b'{"map_point_history": {"a": 1}}', "bad_history"),
    (b'{"map_point_history": 0.5, "acts": null}', "bad_history"),
    (b'{"map_point_history": true}', "bad_history"),
    (b'{"map_point_history": [[null]]}', "bad_history"),
    (b'{"map_point_history": [[{"player_stats": [3]}]]}', "bad_history"),
    (b'{"map_point_history": [[{"player_stats": "x"}]]}', "bad_history"),
    (b'{"map_point_history": [[{"player_stats": {"0": {}}}]]}', "bad_history"),
    (b'{"acts": null}', "bad_acts"),
    (b'{"acts": 1.5}', "bad_acts"),
    (b'{"acts": false}', "bad_acts"),
    (b" {}\r\n", None),
    ('{"seed": "\ufffd"}'.encode(), None),
    ('{"acts": "a🎲c", "map_point_history": "text"}'.encode(), None),
    (b'{"acts": {"a": 1, "a": 2, "b": 3}, "map_point_history": -0.0}', None),
    (b'{"map_point_history": {}, "never": []}', None),
    (b'{"map_point_history": [{"a": 1}], "players": {"character": "x"}}', None),
    (b'{"map_point_history": [[{"player_stats": 0e5}]], "players": [3]}', None),
    (b'{"map_point_history": [[{"player_stats": [{"current_gold": 5}]}], []]}', None),
    (
        b'{"map_point_history": [3, [7, {"player_stats": [{"current_gold": 0}, 1], "map_point_type": [1.0]}]]}',
        None,
    ),
    (
        b'{"map_point_history": [[{"player_stats": [{"current_gold": "12", "current_hp": 4.0, "max_hp": 9}]}]]}',
        None,
    ),
    (
        b'{"ascension": 1, "ascension": 2, "Win": true, "win": 1, "was_abandoned": "true"}',
        None,
    ),
    (
        b'{"ascension": 9223372036854775808, "run_time": -9223372036854775808, "schema_version": "9"}',
        None,
    ),
    (
        b'{"game_mode": {"b": [true, null], "a": 2.0}, "killed_by_encounter": false, "seed": 1e-7}',
        None,
    ),
    (
        b'{"game_mode": 123456789012345678901234567890123456789012345, "killed_by_encounter": 1E22}',
        None,
    ),
    (
        b'{"a.b": 1, "a": {"b": 2}, "": {"": {"acts[]": "x"}}, "players[].id": 1, "c": {}}',
        None,
    ),
    (
        b'{"a": [1, "1", true, "True", null, "None", {"b": 2}, [], 10, 2, ""], "schema_version": 12}',
        None,
    ),
    (
        b'{"note": ["A.", "A.\\n", "a.B", "AB.C.D"], "n": [{"\\ud83c\\udfb2": 1, "\\uff21": "\\u001b\\\\u001B"}]}',
        None,
    ),
    (
        b'{"deep": [0, '
        + b'{"x": [' * 12
        + b"null, 1.5"
        + b"]}" * 12
        + b'], "deep[].x[].x[].x[].x[].x": 1}',
        None,
    ),
]
EDGE_CASE_FILE_NAMES = [
    f"{stem}.run"
    for stem in (
        "notes",
        "1700000000000",
        "1_000",
        " 17",
        "+17",
        "-5",
        "1.run7",
        "",
        "١٧",
    )
]
NON_RUN_PATHS = ["p0/1.RUN", "p0/1.run.backup", "p0/old/1.run", "1.run"]


def make_edge_case_files() -> list[dict]:
    rng = random.Random(3)
    contents = {
        f"p1/{BASE_EPOCH_SECONDS + index}.run": content
        for index, (content, _) in enumerate(EDGE_CASE_CONTENTS)
    }
    contents |= {f"p2/{name}": "{}" for name in EDGE_CASE_FILE_NAMES} | dict.fromkeys(
        NON_RUN_PATHS, "{}"
    )
    for index in range(130):
        run = {**random_run(rng), "stamp": index}
        contents[f"p{rng.choice('0034')}/{BASE_EPOCH_SECONDS + index}.run"] = (
            json.dumps(run, indent=index % 2 or None)
        )
    return make_file_rows(contents)


_ZONES = [
    "Europe/Berlin",
    "Australia/Sydney",
    "Asia/Kolkata",
    "EST",
    "ROC",
    "europe/berlin",
    "PST",
    "+02:00",
    "",
    None,
]
EDGE_CASE_PROFILES = [
    {"profile_id": profile_id, "time_zone": zone}
    for profile_id, zone in enumerate(_ZONES)
]

_PROPS = [
    '{"k": 1}',
    '{"k": 1}',
    '{"k": "1"}',
    '{"k": [1.0, 1.00, 2e0, {"z": null}]}',
    "[[]]",
    "7",
    "{",
    "",
    None,
]
EDGE_CASE_EVENTS = [{"event_id": 1, "props": props} for props in _PROPS]
