"""Tests for analysis jobs on two synthetic players over eight days, with hand-calculated expected results."""

from datetime import date

import pytest

from runlens.cli import JOBS
from runlens.plans import archive
from tests.support import made_up
from tests.support.compare import assert_same_rows

RATS, WELL = "ENCOUNTER.RATS", "EVENT.WELL"
MONDAY, TUESDAY, NEXT_MONDAY = (date(2024, 1, day) for day in (1, 2, 8))


def make_point(point_type, damage=0, turns=None):
    rooms = [{"model_id": RATS, "turns_taken": turns}] if turns else []
    return {
        "map_point_type": point_type,
        "player_stats": [{"damage_taken": damage}],
        "rooms": rooms,
    }


def run(run_id, profile_id, day_offset, win, deck, history, urn_floor=None, **fields):
    row = made_up.make_solo_run(
        run_id, win, deck, profile_id=profile_id, map_point_history=history, ascension=0
    )
    row["players"][0]["relics"] = (
        [{"id": "URN", "floor_added_to_deck": urn_floor}] if urn_floor else []
    )
    time_fields = {
        "start_time": made_up.BASE_EPOCH_SECONDS + 86_400 * day_offset + run_id,
        "run_time": 100 * run_id,
    }
    return (
        row
        | time_fields
        | {"acts": ["CAVE", "PEAK"], "game_mode": "daily", "seed": "S"}
        | fields
    )


HARD_ROUTE = [
    make_point("monster", 20, turns=4),
    make_point("rest"),
    make_point("monster", 60, turns=6),
]
EASY_ROUTE = [make_point("monster", 5), make_point("rest"), make_point("monster", 5)]
RUNS = [
    run(
        1,
        1,
        0,
        False,
        "AB",
        [[make_point("monster", 10, turns=2)]],
        killed_by_encounter=RATS,
    ),
    run(2, 1, 0, True, "AB", [HARD_ROUTE, [make_point("boss")]], urn_floor=3),
    run(3, 1, 7, True, "A", [], modifiers=["FOG"], game_mode="custom", seed=' "a",\nb'),
    run(
        4,
        2,
        1,
        False,
        "B",
        [EASY_ROUTE],
        urn_floor=1,
        killed_by_encounter="NONE.NONE",
        killed_by_event=WELL,
    ),
]

EXPECTED = {
    "act_funnel": [(1, "CAVE", 4, 3, 2, 1, 1 / 3), (2, "PEAK", 4, 1, 0, 1, 1.0)],
    "ascension_progress": [("KNIGHT", 0, 4, 2, 1, 2.0, 2)],
    "card_pair_synergy": [("A", "B", 2, 0.5, 1.0, 0.0, 8 / 9)],
    "daily_leaderboard": [("S", 1, 2, 4, False, 3, 400), ("S", 2, 1, 1, False, 1, 100)],
    "daily_win_trend": [
        ("KNIGHT", MONDAY, 2, 1, 0.5, 2, 0.5, 1),
        ("KNIGHT", TUESDAY, 1, 0, 0.0, 3, 1 / 3, 2),
        ("KNIGHT", NEXT_MONDAY, 1, 1, 1.0, 2, 0.5, 2),
    ],
    "encounter_difficulty": [(RATS, 3, 2, 4.0, 30.0, 20.0, 1, 0.5)],
    "modifier_impact": [("FOG", 1, 1, 1.0, 1 / 3)],
    "player_retention": [(MONDAY, 0, 2, 3, 1.0), (MONDAY, 1, 1, 1, 0.5)],
    "relic_impact": [("URN", 2, 1, 0.5, 2.0, (1 / 2 + 1 / 3) / 2)],
    "rolling_profile_form": [
        (1, 1, 1, 0, None, -1),
        (2, 1, 2, 1, 0.0, 1),
        (3, 1, 3, 2, 0.5, 2),
        (4, 2, 1, 0, None, -1),
    ],
    "route_impact": [(1, "monster", "rest", "monster", 2, 2, 0.5, 45.0)],
    "top_killers_by_act": [
        ("KNIGHT", 1, 1, RATS, 1, 0.5),
        ("KNIGHT", 1, 2, WELL, 1, 0.5),
    ],
}


@pytest.fixture(scope="module")
def two_players(tmp_path_factory) -> str:
    return made_up.write_data_folder(tmp_path_factory.mktemp("two"), run_logs=RUNS)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, two_players, name):
    assert_same_rows(JOBS[name](spark, two_players), EXPECTED[name])


def test_csv_round_trip_preserves_seed_with_quotes_and_newline(spark, two_players):
    custom_run_df = archive.csv_round_trip(spark, two_players).filter("run_id = 3")
    assert_same_rows(
        custom_run_df,
        [(3, "KNIGHT", 0, "custom", ' "a",\nb', None, 1_704_672_003, True)],
    )


def test_deduplicates_across_profiles_and_distinguishes_null_from_empty_array(
    spark, tmp_path
):
    extra_runs = [
        RUNS[0] | {"run_id": 0, "profile_id": 9},
        RUNS[2] | {"run_id": 5, "map_point_history": None},
    ]
    deduplicated_df = archive.deduplicate_runs(
        spark, made_up.write_data_folder(tmp_path, run_logs=RUNS + extra_runs)
    )
    assert_same_rows(
        deduplicated_df,
        [(0, 9, 2, 2), (2, 1, 1, 1), (3, 1, 1, 1), (4, 2, 1, 1), (5, 1, 1, 1)],
    )
