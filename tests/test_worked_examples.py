"""Tests on small datasets with hand-calculated expected results. All file contents are synthetic."""

import json
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.sql.types import ArrayType, StructType

from runlens import schema
from runlens.operators.documents import UnusableFileError
from runlens.operators.paths import json_column_profile, merge_profiles
from runlens.operators.walk import walk
from runlens.plans import extraction, profiling
from tests.support import made_up
from tests.support.compare import assert_same_rows, read_csv_rows, collect_records


def make_gold_point(*amounts):
    return {"player_stats": [{"current_gold": amount} for amount in amounts]}


SAMPLE_RUNS = {
    "p/1700000000.run": {
        "acts": ["A1", "A2", "A3"],
        "ascension": 2,
        "game_mode": "standard",
        "killed_by_encounter": "E.OGRE",
        "modifiers": [],
        "map_point_history": [
            [make_gold_point(5)],
            [make_gold_point(7), make_gold_point(40, 99)],
        ],
    },
    "p/1700000060.run": {
        "acts": ["A1"],
        "ascension": 10,
        "game_mode": "daily",
        "killed_by_encounter": "E.OGRE",
        "modifiers": [],
        "map_point_history": [[make_gold_point(5)], []],
    },
    "p/1700000120.run": {
        "acts": [],
        "ascension": None,
        "killed_by_encounter": "NONE.NONE",
        "win": True,
    },
    "p/1700000180.run": {},
}


@pytest.fixture
def corpus(tmp_path):
    def write_corpus(contents, name="source"):
        return made_up.write_data_folder(
            tmp_path / name, run_files=made_up.make_file_rows(contents)
        )

    return write_corpus


@pytest.fixture
def four_runs(corpus):
    return corpus(
        {path: json.dumps(run) for path, run in SAMPLE_RUNS.items()}
        | {"p/1700000240.run": '{"cut": '}
    )


def test_run_summary_writes_table_and_reports(spark, four_runs, tmp_path, caplog):
    output_dir = tmp_path / "not" / "there" / "yet"
    with caplog.at_level("INFO", "runlens"):
        for _ in range(2):
            extraction.run_summary(spark, four_runs, str(output_dir))

    expected = [
        [
            "file_path",
            "file",
            "date",
            "ascension",
            "game_mode",
            "killed_by",
            "acts_completed",
            "last_gold",
        ],
        [
            "p/1700000000.run",
            "1700000000.run",
            "2023-11-14 22:13:20",
            "2",
            "standard",
            "E.OGRE",
            "3",
            "40",
        ],
        [
            "p/1700000060.run",
            "1700000060.run",
            "2023-11-14 22:14:20",
            "10",
            "daily",
            "E.OGRE",
            "1",
            "",
        ],
        [
            "p/1700000120.run",
            "1700000120.run",
            "2023-11-14 22:15:20",
            "",
            "",
            "NONE.NONE",
            "0",
            "",
        ],
        [
            "p/1700000180.run",
            "1700000180.run",
            "2023-11-14 22:16:20",
            "",
            "",
            "",
            "0",
            "",
        ],
    ]
    assert (
        sorted(read_csv_rows(output_dir / "run_summary"))
        == read_csv_rows(output_dir / "preview")
        == expected
    )
    assert read_csv_rows(output_dir / "failed_files") == [
        ["file_path", "reason"],
        ["p/1700000240.run", "bad_json"],
    ]
    assert read_csv_rows(output_dir / "totals") == [
        ["processed", "failed", "mean_acts_completed"],
        ["4", "1", "1.0"],
    ]
    assert read_csv_rows(output_dir / "causes_of_death") == [
        ["killed_by", "count"],
        ["E.OGRE", "2"],
        ["NONE.NONE", "1"],
    ]
    assert "4 runs processed, 1 files failed" in caplog.text


def test_quarantine_partitions_files_by_status_and_preserves_raw_bytes(
    spark, corpus, tmp_path
):
    cases = {
        f"p/{number}.run": case
        for number, case in enumerate(made_up.EDGE_CASE_CONTENTS)
    }
    cases |= {
        "p/notes.run": (b"[]", "bad_name"),
        "p/1700000000000.run": (b"{}", "bad_name"),
    }
    source = corpus({path: content for path, (content, _) in cases.items()})
    extraction.quarantine_bad_files(spark, source, str(tmp_path))
    for status, has_reason in (("quarantined", True), ("accepted", False)):
        partition_df = spark.read.parquet(f"{tmp_path}/files/status={status}").select(
            "file_path", "raw_bytes", "reason"
        )
        assert_same_rows(
            partition_df,
            [
                (path, *case)
                for path, case in cases.items()
                if bool(case[1]) == has_reason
            ],
        )


def test_file_names_parse_as_timestamps_from_year_1_to_9999(spark, corpus):
    names = ["-62135596801", "-62135596800", "253402300799", "253402300800", "9" * 30]
    dates_df = extraction.run_summary(
        spark, corpus({f"p/{name}.run": "{}" for name in names})
    ).select("date")
    assert_same_rows(
        dates_df,
        [
            (datetime(1, 1, 1, tzinfo=UTC),),
            (datetime(9999, 12, 31, 23, 59, 59, tzinfo=UTC),),
        ],
    )


def test_previews_skip_many_leading_invalid_files(spark, corpus):
    source = corpus(
        {f"a/{number}.run": "" for number in range(120)} | {"b/1.run": '{"a": 1}'}
    )
    assert_same_rows(
        extraction.run_preview(spark, source).select("file_path"), [("b/1.run",)]
    )
    assert_same_rows(
        profiling.first_file_structure(spark, source), [("b/1.run", "a", "int", 1, "1")]
    )


def test_extract_fields_supports_special_characters_in_keys(spark, corpus):
    source = corpus(
        {
            "p/1.run": """{"hud.scale": 2.0, "it's": [{"a b": 1}, {"a b": "1"}, 3]}""",
            "p/2.run": "[]",
        }
    )
    fields_df = extraction.extract_fields(
        spark, source, "`hud.scale` string, `it's` array<struct<`a b` bigint>>"
    )
    assert_same_rows(fields_df, [("p/1.run", "2.0", [{"a b": 1}, {"a b": None}, None])])


def test_extract_fields_handles_column_name_collisions(spark, corpus):
    members = {"doc": 1, "file_path": 2, "win": 3, "Win": 4, 'say "hi"': 5}
    source = corpus({"p/1.run": json.dumps(members | {"inner": {"a": 6, "A": 7}})})
    column_defs = [
        *(f"`{key}` bigint" for key in members),
        "inner struct<a: bigint, A: string>",
    ]
    fields_df = extraction.extract_fields(spark, source, ", ".join(column_defs))
    assert fields_df.columns == ["_file_path", *members, "inner"]
    assert fields_df.collect() == [("p/1.run", 1, 2, 3, 4, 5, (6, "7"))]


def test_json_column_profile_supports_dotted_column_name(spark):
    profile_df = json_column_profile(spark.sql("""SELECT '{"k": 1}' AS `p.q`"""), "p.q")
    assert_same_rows(profile_df, [("k", "int", 1, 1, 1, 1)])


def test_key_profiles(spark, four_runs, tmp_path):
    profiling.key_count_profile(spark, four_runs, str(tmp_path))
    profiling.key_avg_profile(spark, four_runs, str(tmp_path))
    acts = [
        "[]",
        *(
            json.dumps(act, separators=",:")
            for act in SAMPLE_RUNS["p/1700000000.run"]["map_point_history"]
        ),
    ]
    expected = [
        ["key", "page", "values", "counts_per_run", "avg_count_per_run"],
        ["acts", "1", "A1; A2; A3", "3, 1, 0", "1.33"],
        ["ascension", "1", "10; 2; None", "1, 1, 1", "1.0"],
        ["game_mode", "1", "daily; standard", "1, 1", "1.0"],
        ["killed_by_encounter", "1", "E.OGRE; NONE.NONE", "1, 1, 1", "1.0"],
        ["map_point_history", "1", "; ".join(acts), "2, 2", "2.0"],
        ["modifiers", "1", "", "0, 0", "0.0"],
        ["win", "1", "True", "1", "1.0"],
    ]
    assert read_csv_rows(tmp_path / "key_count_profile") == [
        row[:4] for row in expected
    ]
    assert read_csv_rows(tmp_path / "key_avg_profile") == [
        row[:3] + row[4:] for row in expected
    ]
    for report in ("key_count_profile", "key_avg_profile"):
        assert read_csv_rows(tmp_path / "unusable_files" / report)[1:] == [
            ["p/1700000240.run", "bad_json"]
        ]


def test_mean_sizes_use_binary_floating_point_rounding(spark, corpus):
    contents = {
        f"p/{n}.run": json.dumps({"a" if n < 40 else "b": [0] if n in (0, 40) else []})
        for n in range(48)
    }
    assert_same_rows(
        profiling.key_avg_profile(spark, corpus(contents)),
        [("a", 1, "0", 0.03), ("b", 1, "0", 0.12)],
    )


def test_path_reports_traverse_first_array_element_and_sort_by_code_point(
    spark, corpus, tmp_path
):
    source = corpus(
        {
            "p/1.run": '{"a.b": 1, "a": {"b": 1}, "l": [[{"x": 2.0}], {"late": 1}], "e": [], "Z": null}'
        }
    )
    for job in (
        profiling.path_outline,
        profiling.path_profile,
        profiling.path_examples,
    ):
        job(spark, source, str(tmp_path))

    profile_text = "Z NoneType 1|a dict 1|a.b int 1|a.b int 2|e list 1|l list 1|l[] list 2|l[][] dict 3|l[][].x float 4"
    expected = [
        ["key_path", "type", "level"],
        *(line.split() for line in profile_text.split("|")),
    ]
    assert read_csv_rows(tmp_path / "path_profile") == expected
    assert read_csv_rows(tmp_path / "path_outline") == expected[:-1]
    expected_examples = [
        "example_value",
        "None",
        "{...}",
        "1",
        "[0 items]",
        "[2 items]",
        "[1 items]",
        "{...}",
        "2.0",
    ]
    assert [
        row[2] for row in read_csv_rows(tmp_path / "path_examples")
    ] == expected_examples
    missed_paths_df = profiling.path_coverage(spark, source).filter(
        "documents_first = 0"
    )
    assert [row["key_path"] for row in collect_records(missed_paths_df)] == ["l[].late"]


def build_populated_value(data_type):
    """Build a value of the given Spark type with every struct field populated and one element per array."""
    if isinstance(data_type, StructType):
        return {
            field.name: build_populated_value(field.dataType) for field in data_type
        }
    if isinstance(data_type, ArrayType):
        return [build_populated_value(data_type.elementType)]
    return {"string": "A.B", "long": 1, "boolean": False}[data_type.typeName()]


def get_run_field_paths() -> list[str]:
    point_prefix = "map_point_history[][]."
    stats_prefix = f"{point_prefix}player_stats[]."
    fields_by_prefix = {
        "": "acts acts[] ascension build_id game_mode killed_by_encounter killed_by_event map_point_history "
        "map_point_history[] map_point_history[][] modifiers platform_type players players[] run_time "
        "schema_version seed start_time was_abandoned win",
        point_prefix: "map_point_type player_stats player_stats[] rooms rooms[]",
        stats_prefix: "card_choices card_choices[] cards_gained cards_gained[] cards_gained[].id current_gold current_hp "
        "damage_taken gold_gained gold_lost gold_spent gold_stolen hp_healed max_hp max_hp_gained max_hp_lost "
        "player_id",
        f"{stats_prefix}card_choices[].": "card card.floor_added_to_deck card.id was_picked",
        f"{point_prefix}rooms[].": "model_id monster_ids monster_ids[] room_type turns_taken",
        "players[].": "character deck deck[] id max_potion_slot_count potions relics relics[]",
        "players[].deck[].": "floor_added_to_deck id",
        "players[].relics[].": "floor_added_to_deck id",
    }
    return [
        prefix + name
        for prefix, names in fields_by_prefix.items()
        for name in names.split()
    ]


def test_run_without_modifiers_or_potions_has_63_paths(spark, corpus):
    run = build_populated_value(schema.RUN) | {"modifiers": []}
    run["players"][0]["potions"] = []
    source = corpus({"p/1.run": json.dumps(run)})
    paths = collect_records(profiling.path_profile(spark, source))
    assert sorted(path["key_path"] for path in paths) == sorted(get_run_field_paths())
    assert Counter(path["level"] for path in paths) == dict(
        enumerate([16, 3, 7, 5, 6, 18, 3, 3, 2], 1)
    )
    assert Counter(path["type"] for path in paths) == {
        "int": 22,
        "str": 16,
        "list": 13,
        "dict": 9,
        "bool": 3,
    }
    assert profiling.path_outline(spark, source).count() == 26
    assert profiling.first_file_structure(spark, source).count() == 63


@pytest.mark.parametrize("depth", [1, 14])
def test_depth_is_inclusive(spark, corpus, depth):
    profile_df = profiling.path_profile(
        spark, corpus({"p/1.run": "[" * 20 + "]" * 20}), depth=depth
    )
    assert_same_rows(
        profile_df, [("[]" * level, "list", level) for level in range(1, depth + 1)]
    )


def test_coverage_has_no_depth_limit(spark, corpus):
    coverage_df = profiling.path_coverage(
        spark, corpus({"p/1.run": "[" * 400 + "]" * 400})
    )
    assert_same_rows(
        coverage_df.select("max_level"), [(level,) for level in range(1, 400)]
    )


def test_jobs_handle_deeply_nested_run_fields(spark, corpus):
    def make_nested_json(depth):
        return '{"a":' * depth + "1" + "}" * depth

    keys = ("win", "ascension", "game_mode", "acts", "players")
    nested_document = (
        "{" + ",".join(f'"{key}":{make_nested_json(998)}' for key in keys) + "}"
    )
    source = corpus({"p/1.run": nested_document})
    runs_df = extraction.extract_runs(spark, source).select(
        "file_path", "win", "ascension", "game_mode"
    )
    assert_same_rows(runs_df, [("p/1.run", None, None, make_nested_json(998))])
    assert_same_rows(
        profiling.key_values(spark, source).select("key", "value"),
        [(key, make_nested_json(998)) for key in keys],
    )
    assert_same_rows(
        profiling.schema_violations(spark, source).select("key_path"),
        [(key,) for key in keys],
    )
    assert profiling.path_coverage(spark, source).count() == len(keys) * 999


def test_walk_rejects_unknown_array_mode(spark):
    with pytest.raises(ValueError, match="last"):
        walk(spark.range(1), arrays="last")


@pytest.mark.parametrize(
    ("job", "culprit"),
    [
        (profiling.key_types, "p/2.run: bad_root"),
        (profiling.key_count_profile, "p/2.run: bad_root"),
        (profiling.key_avg_profile, "p/2.run: bad_root"),
        (profiling.strict_parse_gate, "p/2.run: bad_root"),
        (profiling.path_outline, "p/3.run: bad_json"),
        (profiling.path_profile, "p/3.run: bad_json"),
        (profiling.path_examples, "p/3.run: bad_json"),
    ],
)
def test_strict_mode_raises_on_first_invalid_file(spark, corpus, job, culprit):
    with pytest.raises(UnusableFileError, match=culprit):
        job(
            spark,
            corpus({"p/1.run": "{}", "p/2.run": "[]", "p/3.run": "{", "p/4.run": ""}),
            strict=True,
        )


def test_strict_mode_accepts_valid_files(spark, corpus):
    key_types_df = profiling.key_types(
        spark,
        corpus({"p/1.run": '{"a": 1}', "p/2.run": "{}", "p/3.txt": ""}),
        strict=True,
    )
    assert_same_rows(key_types_df, [("p/1.run", "a", "int")])


def test_new_monthly_profile_is_merged_with_stored_profiles(spark, tmp_path):
    december_file, february_file = made_up.make_file_rows(
        {"p/1.run": '{"a": 1, "b": 1}', "p/2.run": '{"a": 1}'}
    )
    for number, file in enumerate([february_file, december_file, february_file]):
        source = made_up.write_data_folder(
            tmp_path / f"source{number}", run_files=[file]
        )
        profiling.merge_path_profiles(spark, source, str(tmp_path))
    assert read_csv_rows(tmp_path / "path_catalog")[1:] == [
        ["a", "int", "1", "2", "2023-12", "2024-02"],
        ["b", "int", "1", "1", "2023-12", "2023-12"],
    ]


def test_merged_profiles_are_distinct_and_sorted(spark):
    left_df = spark.sql(
        "VALUES ('b', 10), ('b', 2), ('a', 1) AS profile(key_path, level)"
    )
    right_df = spark.sql("VALUES (1, 'a'), (1, 'B') AS profile(level, key_path)")
    assert merge_profiles(left_df, right_df).collect() == [
        ("B", 1),
        ("a", 1),
        ("b", 2),
        ("b", 10),
    ]
