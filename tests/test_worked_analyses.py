"""Tests for analysis jobs on four synthetic runs, with hand-calculated expected results."""

import pytest

from runlens.cli import JOBS
from runlens.plans import analysis
from tests.support import made_up
from tests.support.compare import assert_same_rows


def make_point(
    point_type, hp, gold, offered="", picked="", room_id=None, **extra_stats
):
    card_choices = [
        {"card": {"id": card}, "was_picked": card in picked} for card in offered
    ]
    stats = {
        "player_id": 1,
        "current_hp": hp,
        "max_hp": 100,
        "current_gold": gold,
        **extra_stats,
    }
    stats |= {
        "card_choices": card_choices,
        "cards_gained": [{"id": card} for card in picked],
    }
    return {
        "map_point_type": point_type,
        "player_stats": [stats],
        "rooms": [{"model_id": room_id}] if room_id else [],
    }


def make_run(run_id, win, deck, history, **fields):
    return made_up.make_solo_run(
        run_id,
        win,
        deck,
        map_point_history=history,
        ascension=0,
        game_mode="standard",
        **fields
    )


RUNS = [
    make_run(
        1,
        True,
        "A",
        [
            [make_point("monster", 90, 10, "AB", "A", "RATS", damage_taken=10)],
            [make_point("boss", 50, 30, damage_taken=40)],
        ],
        build_id="v1.9.0",
    ),
    make_run(
        2,
        False,
        "B",
        [
            [
                make_point("monster", 80, 20, "AB", "B", "RATS"),
                make_point("shop", 0, 5, "A"),
            ]
        ],
        build_id="v1.9.0",
    ),
    make_run(
        3,
        False,
        "",
        [[make_point("monster", 40, 0, "A", gold_spent=7)]],
        build_id="v1.10.0",
    ),
    {
        "run_id": 4,
        "win": True,
        "players": [
            {"id": 2, "character": "MAGE"},
            {
                "id": 1,
                "character": "KNIGHT",
                "relics": [{"id": "URN", "floor_added_to_deck": 1}],
            },
        ],
        "map_point_history": [
            None,
            [make_point("elite", 70, 9, "B", "B", damage_taken=30)],
        ],
    },
]

# Job name -> (columns to compare, expected rows). An empty string selects all columns.
EXPECTED = {
    "single_player_runs": (
        "run_id acts_entered floors_reached last_hp last_gold",
        [(1, 2, 2, 50, 30), (2, 1, 2, 0, 5), (3, 1, 1, 40, 0)],
    ),
    "card_choices": (
        "",
        [
            (1, 1, 1, 0, 0, "A", True),
            (1, 1, 1, 0, 1, "B", False),
            (2, 1, 1, 0, 0, "A", False),
            (2, 1, 1, 0, 1, "B", True),
            (2, 1, 2, 0, 0, "A", False),
            (3, 1, 1, 0, 0, "A", False),
            (4, 2, 1, 0, 0, "B", True),
        ],
    ),
    "relics_held": ("", [(4, 1, 0, "URN", 1, 2, "elite")]),
    "run_events": (
        "",
        [
            (1, 1, None, "room", 0, "RATS"),
            (1, 1, 0, "card_choice", 0, "A"),
            (1, 1, 0, "card_choice", 1, "B"),
            (1, 1, 0, "card_gained", 0, "A"),
            (2, 1, None, "room", 0, "RATS"),
            (2, 1, 0, "card_choice", 0, "A"),
            (2, 1, 0, "card_choice", 1, "B"),
            (2, 1, 0, "card_gained", 0, "B"),
            (2, 2, 0, "card_choice", 0, "A"),
            (3, 1, 0, "card_choice", 0, "A"),
            (4, 1, 0, "card_choice", 0, "B"),
            (4, 1, 0, "card_gained", 0, "B"),
        ],
    ),
    "room_visits": (
        "run_id floor model_id is_last_room",
        [(1, 1, "RATS", True), (2, 1, "RATS", True)],
    ),
    "state_ledger_audit": (
        "",
        [
            (1, 2, 0, "current_gold", 10, 30),
            (2, 2, 0, "current_gold", 20, 5),
            (2, 2, 0, "current_hp", 80, 0),
        ],
    ),
    "floor_progression": (
        "",
        [
            (True, 1, 1, 90.0, 10.0, None, None),
            (True, 2, 1, 50.0, 30.0, -40.0, 20.0),
            (False, 1, 2, 60.0, 10.0, None, None),
            (False, 2, 1, 0.0, 5.0, -80.0, -15.0),
        ],
    ),
    "decision_impact": (
        "",
        [("A", 4, 1, 0.25, 1, 1.0, 2, 0.0), ("B", 2, 1, 0.5, 1, 0.0, 1, 1.0)],
    ),
    "resource_flows": (
        "win act map_point_type floors runs net_gold_per_floor net_hp_per_floor",
        [
            (True, 1, "monster", 1, 1, 0.0, -10.0),
            (True, 2, "boss", 1, 1, 0.0, -40.0),
            (False, 1, "monster", 2, 2, -3.5, 0.0),
            (False, 1, "shop", 1, 1, 0.0, 0.0),
        ],
    ),
    "adjusted_card_impact": ("", [("A", 1, 1, 2, 1.0, 0.0), ("B", 1, 1, 1, 0.0, 1.0)]),
    "boss_entry_health": ("", [(2, 9, 1, 0, 0.0, 1.0)]),
    "card_head_to_head": ("", [("A", "B", 2, 1, 1, 0, 0.5)]),
    "card_shift_by_build": (
        "",
        [
            ("A", "v1.9.0", 3, 1 / 3, None, None, None),
            ("A", "v1.10.0", 1, 0.0, "v1.9.0", 1 / 3, -2 / 3),
            ("B", "v1.9.0", 2, 0.5, None, None, None),
        ],
    ),
    "card_skip_impact": ("", [("KNIGHT", 0, 1, 1, 1.0, 1.0)]),
    "final_decks": (
        "",
        [(1, 0, "A", 1, 1, 2), (2, 0, "B", 1, 1, 2), (4, 0, "B", 0, 1, None)],
    ),
    "floor_survival": ("", [(0, 1, 3, 1, 0, 2 / 3), (0, 2, 2, 1, 1, 1 / 3)]),
    "party_outcomes": (
        "",
        [
            (1, "KNIGHT", False, 3, 3, 1, 1 / 3, 5 / 3),
            (2, "KNIGHT+MAGE", True, 1, 1, 1, 1.0, 1.0),
        ],
    ),
    "release_balance_report": (
        "",
        [
            ("KNIGHT", "v1.9.0", 2, 1, 0.5, None, 0, None, None),
            ("KNIGHT", "v1.10.0", 1, 0, 0.0, "v1.9.0", 1, 0.0, 0.5),
        ],
    ),
    "model_party_members": (
        "",
        [
            (4, 0, 2, "MAGE", True, 0, 0, 0.0, None, 0, None, None),
            (4, 1, 1, "KNIGHT", True, 1, 1, 1.0, None, 1, 70, 9),
        ],
    ),
}


@pytest.fixture(scope="module")
def four_runs(tmp_path_factory) -> str:
    return made_up.write_data_folder(tmp_path_factory.mktemp("four"), run_logs=RUNS)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, four_runs, name):
    columns, expected_rows = EXPECTED[name]
    assert_same_rows(
        JOBS[name](spark, four_runs).select(*columns.split() or "*"), expected_rows
    )


def test_win_rates_by_character_and_by_setup(spark, four_runs):
    expected_by_release = [
        ("KNIGHT", "v1.9.0", 2, 1, 0.5),
        ("KNIGHT", "v1.10.0", 1, 0, 0.0),
        ("MAGE", None, 1, 1, 1.0),
    ]
    assert_same_rows(
        analysis.win_rate_by(spark, four_runs, "character, build_id"),
        expected_by_release,
    )
    by_setup_df = analysis.win_rate_by_setup(spark, four_runs)
    assert_same_rows(
        by_setup_df.select("runs", "wins", "win_rate"), [(3, 1, 1 / 3)] * 8
    )


def test_resource_flows_are_exact_despite_intermediate_overflow(spark, tmp_path):
    gains_by_type = {"shop": [-(2**63), -5, 10], "boss": [2**63 - 1, 2**63 - 1]}
    history = [
        [
            make_point(point_type, 1, 1, gold_gained=gain)
            for point_type, gains in gains_by_type.items()
            for gain in gains
        ]
    ]
    flows_df = analysis.resource_flows(
        spark,
        made_up.write_data_folder(tmp_path, run_logs=[make_run(1, True, "", history)]),
    )
    expected = [("shop", 5 - 2**63, (5 - 2**63) / 3), ("boss", None, 2.0**63)]
    assert_same_rows(
        flows_df.select("map_point_type", "gold_gained", "net_gold_per_floor"), expected
    )
