"""Tests for linked flat tables, the star schema and the play diary. All runs and file contents are synthetic."""

import zoneinfo
from collections import Counter
from datetime import date, datetime

import pytest

from runlens.plans import extraction, profiling, star_schema
from runlens.plans.run_model import ModelIntegrityError
from runlens.plans.star_schema import StarSchema, build_star_schema
from tests.support import json_model, made_up
from tests.support.brute_force import Corpus, floors, group_by_key, items
from tests.support.compare import (
    assert_same_rows,
    read_csv_rows,
    get_physical_plan,
    collect_records,
    read_parquet_records,
)
from tests.test_restarts import Stopped, stop_after_writing


def clear_lists(value):
    if isinstance(value, dict):
        return {key: clear_lists(member) for key, member in value.items()}
    return [] if isinstance(value, list) else value


def expected_element_rows(value, pointer="", parent=None, path="", position=None):
    if parent is None or position is not None:
        yield pointer, parent, path, position, json_model.label(value), json_model.text(
            clear_lists(value)
        )
        parent = pointer
    for child_path, segment, child in json_model.children(path, value):
        child_pointer = (
            f"{pointer}/{str(segment).replace('~', '~0').replace('/', '~1')}"
        )
        yield from expected_element_rows(
            child,
            child_pointer,
            parent,
            child_path,
            segment if isinstance(value, list) else None,
        )


def test_unnest_emits_one_row_per_root_and_list_element(spark, folder, tmp_path):
    reference = Corpus(folder)
    expected = [
        (path, *row)
        for path, document in reference.documents.items()
        for row in expected_element_rows(document)
    ]
    assert_same_rows(profiling.unnest_to_tables(spark, folder, str(tmp_path)), expected)
    assert {
        row["file_path"] for row in read_parquet_records(tmp_path, "unusable_files")
    } == reference.files.keys() - reference.documents
    tables = {
        row["table_path"]: row["table"]
        for row in read_parquet_records(tmp_path, "catalog")
    }
    row_counts = {
        path: len(read_parquet_records(tmp_path / "tables", table))
        for path, table in tables.items()
    }
    assert row_counts == Counter(row[3] for row in expected)


def test_flat_tables_use_separate_columns_for_mixed_types_and_ambiguous_keys(
    spark, tmp_path
):
    nested_json = '{"k":' * 50_000 + "[]" + "}" * 50_000
    contents = {
        "p/1.run": '{"l/~": [{"a.b": 1, "a": {"b": 2.5}, "A": true}, {"a.b": "\\ud800"}, 7]}',
        "p/2.run": nested_json,
    }
    source = made_up.write_data_folder(
        tmp_path / "source", run_files=made_up.make_file_rows(contents)
    )
    assert nested_json in [
        row["content"]
        for row in collect_records(
            profiling.unnest_to_tables(spark, source, str(tmp_path))
        )
    ]
    catalog = [
        entry
        for entry in read_parquet_records(tmp_path, "catalog")
        if entry["table_path"] == "l/~[]"
    ]
    cells = [
        (row["pointer"], entry["keys"], row[entry["column"]])
        for row in read_parquet_records(tmp_path / "tables", catalog[0]["table"])
        for entry in catalog
        if row[entry["column"]] is not None
    ]
    first_row_cells = [
        ("/l~1~0/0", ["A"], True),
        ("/l~1~0/0", ["a", "b"], 2.5),
        ("/l~1~0/0", ["a.b"], 1),
    ]
    assert sorted(cells) == [
        *first_row_cells,
        ("/l~1~0/1", ["a.b"], "?"),
        ("/l~1~0/2", [], 7),
    ]


def test_partitioned_write_avoids_sort_and_per_row_table_name_hashing(
    spark, tmp_path, monkeypatch
):
    writes = []
    original_write_table = profiling.write_table

    def record_write(df, *path, **options):
        writes.append(
            (
                get_physical_plan(df),
                int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")),
            )
        )
        return original_write_table(df, *path, **options)

    monkeypatch.setattr(profiling, "write_table", record_write)
    numbers_json = f'{{"a":{2**63 - 1},"b":{2**63},"c":{-(2**63)},"d":{"9" * 5000}}}'
    contents = {
        "p/1.run": numbers_json,
        "p/2.run": numbers_json.replace("9" * 5000, "-0"),
    }
    source = made_up.write_data_folder(
        tmp_path / "source", run_files=made_up.make_file_rows(contents)
    )
    unnested_df = profiling.unnest_to_tables(spark, source, str(tmp_path))
    assert_same_rows(
        unnested_df.select("content"),
        [(text.replace("-0", "0"),) for text in contents.values()],
    )
    columns = sorted(
        (*entry["keys"], entry["data_type"], entry["values"])
        for entry in read_parquet_records(tmp_path, "catalog")
    )
    shared_columns = [("a", "bigint", 2), ("b", "string", 2), ("c", "bigint", 2)]
    assert columns == [*shared_columns, ("d", "bigint", 1), ("d", "string", 1)]
    write_plan, max_concurrent_writers = writes[0]
    assert "md5" not in write_plan and max_concurrent_writers > 1


def expected_member_usage(runs) -> list[tuple]:
    references = []
    for run in runs:
        has_valid_date = (
            run.get("start_time") is not None and 0 <= run["start_time"] <= 253402300799
        )
        points, players = [point for _, point in floors(run)], items(run, "players")
        states = [state for point in points for state in items(point, "player_stats")]
        members = {
            "build": [run.get("build_id")],
            "day": [
                (
                    str(json_model.parse_file_date(f"p/{run['start_time']}").date())
                    if has_valid_date
                    else None
                )
            ],
            "character": [player.get("character") for player in players],
            "card": [
                (offer.get("card") or {}).get("id")
                for state in states
                for offer in items(state, "card_choices")
            ],
            "relic": [
                relic.get("id")
                for player in players
                for relic in items(player, "relics")
            ],
            "room": [
                room.get("model_id")
                for point in points
                for room in items(point, "rooms")
            ],
        }
        references += [
            ((dimension, member), run["run_id"])
            for dimension in members
            for member in members[dimension]
        ]
    null_members = {
        (dimension, None): []
        for dimension in ("build", "day", "character", "card", "relic", "room")
    }
    return [
        (*member, len(run_ids), len(set(run_ids)))
        for member, run_ids in (null_members | group_by_key(references)).items()
    ]


def test_surrogate_keys_are_stable_across_incremental_interrupted_and_repeated_loads(
    spark, odd_folder, tmp_path, monkeypatch
):
    output = str(tmp_path / "star")
    initial_runs = made_up.make_edge_case_archive()[:40]
    initial_df = build_star_schema(
        spark,
        made_up.write_data_folder(tmp_path, run_logs=initial_runs),
        output,
        batches=1,
    )
    assert_same_rows(initial_df.drop("member_key"), expected_member_usage(initial_runs))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        stop_after_writing(patch, "fact_offers/load=1")
        build_star_schema(spark, odd_folder, output, batches=5)

    final_df = build_star_schema(spark, odd_folder, output, batches=2)
    assert_same_rows(
        final_df.drop("member_key"),
        expected_member_usage(made_up.make_edge_case_archive()),
    )
    assert (
        initial_df.drop("facts", "runs")
        .subtract(final_df.drop("facts", "runs"))
        .isEmpty()
    )
    assert final_df.filter(
        "member_key < 0 OR (member IS NULL) != (member_key = 0)"
    ).isEmpty()
    assert_same_rows(
        build_star_schema(spark, odd_folder, output), collect_records(final_df)
    )
    assert len(list((tmp_path / "star" / "fact_runs").iterdir())) == 3

    spark.sql("SELECT 1L AS run_id, 5L AS room_key").write.parquet(
        f"{output}/fact_rooms/load=0", mode="append"
    )
    with pytest.raises(ModelIntegrityError, match="key 5 of room"):
        StarSchema(spark, output).usage()


@pytest.mark.parametrize("loaded", [3, 37])
def test_incremental_load_skips_existing_runs_without_shuffling_new_runs(
    spark, tmp_path, monkeypatch, loaded
):
    archive = made_up.make_edge_case_archive()[:40]
    runs_df = spark.read.parquet(
        f"{made_up.write_data_folder(tmp_path, run_logs=archive)}/run_logs.parquet"
    )
    star = StarSchema(spark, str(tmp_path / "star"))
    plans = {}
    original_write_marked = star_schema.write_marked
    star.load(
        runs_df.filter(
            runs_df["run_id"].isin([run["run_id"] for run in archive[:loaded]])
        )
    )

    def record_write(df, path):
        plans[path] = get_physical_plan(df)
        original_write_marked(df, path)

    monkeypatch.setattr(star_schema, "write_marked", record_write)
    star.load(runs_df)
    assert_same_rows(star.usage().drop("member_key"), expected_member_usage(archive))
    assert [
        "hashpartitioning" in plan for path, plan in plans.items() if "/fact_" in path
    ] == [False] * 5


def test_empty_archive_produces_only_null_members(spark, empty_folder):
    assert_same_rows(
        build_star_schema(spark, empty_folder).drop("member_key"),
        expected_member_usage([]),
    )


def test_diary_groups_runs_by_player_local_date(spark, folder):
    reference = Corpus(folder)
    valid_zones = zoneinfo.available_timezones()
    entries = []
    zones = {
        row["profile_id"]: row["time_zone"]
        for row in read_parquet_records(folder, "profiles")
        if row["time_zone"] in valid_zones
    }
    for path, run in reference.runs.items():
        zone = zones.get(reference.files[path]["profile_id"], "America/New_York")
        start = (
            json_model.parse_file_date(path)
            .astimezone(zoneinfo.ZoneInfo(zone))
            .replace(tzinfo=None)
        )
        run_stats = start, run["win"], max(run["run_time"] or 0, 0), len(floors(run))
        entries.append(((path.split("/")[0], zone, start.date()), run_stats))
    expected = []
    for group_key, run_stats in group_by_key(entries).items():
        starts, wins, seconds, floors_reached = zip(*run_stats, strict=True)
        counts = len(wins), len(wins) - wins.count(None), wins.count(True)
        expected.append(
            (
                *group_key,
                *counts,
                min(starts),
                max(starts),
                sum(seconds) / 3600,
                max(floors_reached),
            )
        )
    assert_same_rows(extraction.local_play_diary(spark, folder), expected)


def test_raw_history_folder_uses_given_time_zone(spark, tmp_path):
    history_dir = tmp_path / "history"
    history_dir.mkdir()
    (history_dir / "1700000000.run").write_text('{"win": true, "run_time": 5400}')
    (history_dir / "1700000060.run").write_text("{")
    start = datetime(2023, 11, 15, 7, 13, 20)

    diary_df = extraction.local_play_diary(
        spark, str(history_dir), str(tmp_path), "Asia/Tokyo"
    )
    assert_same_rows(
        diary_df,
        [("history", "Asia/Tokyo", date(2023, 11, 15), 1, 1, 1, start, start, 1.5, 0)],
    )
    assert read_parquet_records(tmp_path, "rejected_files") == [
        {"file_path": "history/1700000060.run", "reason": "bad_json"}
    ]
    extraction.run_summary(spark, str(history_dir), str(tmp_path), "Asia/Tokyo")
    assert {
        read_csv_rows(tmp_path / table)[1][2]
        for table in ("local_runs", "run_summary", "preview")
    } == {str(start)}
    with pytest.raises(ValueError, match="IANA"):
        extraction.run_summary(spark, str(history_dir), time_zone="tokyo")
