"""Test the physical plan properties that determine whether the jobs scale."""

import re
from pathlib import Path

import pytest

from runlens import schema
from runlens.operators import ordering, timeline
from runlens.operators.walk import walk
from runlens.plans import analysis, archive, extraction, profiling, run_model
from runlens.sources.tables import read_archive, read_files
from tests.support import made_up
from tests.support.compare import get_physical_plan


@pytest.fixture(scope="module")
def many_files(tmp_path_factory) -> str:
    """Write tables with one file per core so that they are read the same way as large tables."""
    folder = tmp_path_factory.mktemp("many")
    for i in range(4):
        made_up.append_table_file(
            folder, "run_files", made_up.make_file_rows({f"p/{i}.run": "{}"})
        )
        made_up.append_table_file(folder, "run_logs", [made_up.make_solo_run(i, True)])
    return made_up.write_data_folder(folder, profiles=[])


def test_files_are_scanned_and_parsed_once_with_python_fallback_only_for_rejects(
    spark, many_files
):
    typed_df = extraction.read_run_files(spark, many_files, schema.RUN.names).filter(
        "reason IS NULL AND win"
    )
    nodes_df = walk(profiling.read_documents(spark, many_files)).filter("type = 'str'")
    for df in (
        timeline.floor_state(typed_df, ["file_path"]),
        nodes_df,
        profiling.key_values(spark, many_files),
    ):
        plan = get_physical_plan(df)
        assert plan.count("FileScan") == plan.count("parseJson(concat") == 1
        assert "Exchange" not in plan
        assert (
            plan.count("EvalPython")
            == plan.count("ArrowEvalPython [second_look(refused#")
            == 1
        )


@pytest.mark.parametrize(
    "job",
    [
        analysis.boss_entry_health,
        analysis.card_head_to_head,
        analysis.card_skip_impact,
        analysis.decision_impact,
        analysis.floor_progression,
        analysis.party_outcomes,
        analysis.resource_flows,
        analysis.route_impact,
    ],
)
def test_analyses_shuffle_only_partial_aggregates(spark, many_files, job):
    exchanges = re.findall("Exchange.*", get_physical_plan(job(spark, many_files)))
    assert len(exchanges) == 1 and "run_id" not in exchanges[0]


def test_final_decks_does_not_shuffle(spark, many_files):
    assert "Exchange" not in get_physical_plan(archive.final_decks(spark, many_files))


def test_only_small_tables_are_repartitioned(spark, many_files, odd_folder):
    assert "Exchange" in get_physical_plan(read_archive(spark, odd_folder))
    assert "Exchange" not in get_physical_plan(read_archive(spark, many_files))


def test_large_table_with_one_row_group_is_repartitioned(
    spark, odd_folder, monkeypatch
):
    monkeypatch.setattr("runlens.sources.tables._SMALLEST_SPLIT", 1)
    assert "Exchange" in get_physical_plan(read_archive(spark, odd_folder))


def test_path_index_shuffles_documents_before_exploding_values(spark, many_files):
    exchanges = re.findall(
        "Exchange.*", get_physical_plan(profiling.walk_paths(spark, many_files))
    )
    assert len(exchanges) == 1 and "key_path" not in exchanges[0]


@pytest.mark.parametrize(
    "job", [profiling.key_count_profile, profiling.key_avg_profile]
)
def test_key_values_are_sorted_and_deduplicated_in_one_shuffle(
    spark, many_files, monkeypatch, job
):
    plans, original_stage = [], ordering.stage
    monkeypatch.setattr(
        ordering,
        "stage",
        lambda df: plans.append(get_physical_plan(df)) or original_stage(df),
    )
    job(spark, many_files)
    assert re.findall(r"Exchange (\w+)partitioning", plans[0]) == ["range"]


def test_scans_prune_unused_columns(spark, many_files, capsys):
    assert "raw_bytes" not in get_physical_plan(
        extraction.run_local_time(spark, many_files)
    )
    analysis.floor_progression(spark, many_files).explain("formatted")
    plan = capsys.readouterr().out
    assert "player_stats:array<struct<current_gold:bigint,current_hp:bigint>>" in plan
    assert "IsNotNull(win)" in plan and "card_choices" not in plan


def test_model_build_scans_raw_bytes_once_and_audits_by_file(
    spark, many_files, monkeypatch
):
    plans = {}
    original_write_table = run_model.write_table

    def record_plan_and_write(df, path):
        plans[Path(path).stem] = get_physical_plan(df)
        return original_write_table(df, path)

    monkeypatch.setattr(run_model, "write_table", record_plan_and_write)
    run_model.build_run_model(spark, many_files)
    assert [
        name
        for name, plan in plans.items()
        for _ in re.findall("FileScan.*raw_bytes", plan)
    ] == ["parsed_files"]
    assert not re.search("Exchange.*(floor|idx)", plans["manifest"])
    assert run_model._compute_input_fingerprint(
        read_files(spark, many_files).drop("raw_bytes")
    )
