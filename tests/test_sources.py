"""Tests for directory scans, CSV I/O, keyed tables and staging storage."""

import hashlib
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest

from runlens.plans import archive, extraction
from runlens.session import preferring
from runlens.sources import workspace
from runlens.sources.folders import scan_tree
from runlens.sources.keyed_table import KeyedTable
from runlens.sources.sinks import read_csv, create_small_dataframe, write_csv
from runlens.streaming.files import stream_run_summary
from tests.support import made_up
from tests.support.brute_force import Corpus
from tests.support.compare import (
    assert_same_rows,
    get_physical_plan,
    read_parquet_records,
)


def write_file_tree(root: Path, contents: dict[str, bytes]) -> str:
    for path, content in contents.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)


def test_scan_ingests_matching_files_byte_for_byte(spark, tmp_path):
    # Synthetic contents, some deliberately malformed.
    run_files = {
        "p1/1.run": b"",
        "p1/_2.run": b"{}",
        "p1/.3.run": b"\xff\x00",
        "p22/récit [1] 100% *:.run": b"many\r\nlines\n",
        "_guests/1.run": b"{}",
    }
    source_dir = write_file_tree(
        tmp_path / "tree",
        run_files
        | dict.fromkeys([*made_up.NON_RUN_PATHS, "p1/folder.run/4.run"], b"{}"),
    )
    expected = [
        (path, path.split("/")[1], len(raw), hashlib.sha256(raw).hexdigest())
        for path, raw in run_files.items()
    ]
    assert_same_rows(
        extraction.scan_documents(spark, source_dir, str(tmp_path)), expected
    )
    landed_rows = read_parquet_records(tmp_path, "run_files")
    assert {row["file_path"]: row["raw_bytes"] for row in landed_rows} == run_files
    assert {row["profile_id"] for row in landed_rows} == {1, 22, None}
    backups_df = extraction.scan_documents(
        spark, f"file://{source_dir}", suffix=".backup"
    )
    assert_same_rows(backups_df.select("file_path"), [("p0/1.run.backup",)])


def test_only_new_files_are_ingested_and_streamed(spark, tmp_path):
    landing_dir = str(tmp_path / "lake")
    stream_dir = str(tmp_path / "live")
    for batch_files in (
        {"p/1.run": b"{}"},
        {"p/1.run": b"rewritten", "p/2.run": b""},
        {},
    ):
        extraction.scan_documents(
            spark,
            write_file_tree(tmp_path / "tree", batch_files),
            landing_dir,
            only_new=True,
        )
        summary_df = stream_run_summary(spark, landing_dir, stream_dir)
    assert_same_rows(
        summary_df.select("file_path", "reason"),
        [("p/1.run", None), ("p/2.run", "bad_json")],
    )


def test_file_contents_are_read_only_when_needed(spark, tmp_path):
    files_df = scan_tree(spark, str(tmp_path))
    assert "contents(" not in get_physical_plan(
        files_df.select("file_path", "landed_at")
    )
    incremental_plan = get_physical_plan(
        scan_tree(
            spark,
            str(tmp_path),
            known=create_small_dataframe(spark, [("p/1.run",)], "file_path string"),
        )
    )
    assert incremental_plan.index("contents(") < incremental_plan.index("LeftAnti")
    assert (
        get_physical_plan(extraction.mean_acts_completed(spark, files_df)).count(
            "contents("
        )
        == 1
    )


def test_directory_source_matches_table_source(spark, odd_folder, tmp_path):
    reference = Corpus(odd_folder)
    source_dir = write_file_tree(
        tmp_path, {row["file_path"]: row["raw_bytes"] for row in reference.listed}
    )
    assert_same_rows(extraction.run_summary(spark, source_dir), reference.run_summary())


def test_large_directory_is_listed_in_batches_and_read_in_parallel(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("runlens.sources.folders._NAMES_PER_BATCH", 700)
    contents = {f"p/{number}.run": str(number).encode() for number in range(3000)}
    files_df = scan_tree(spark, write_file_tree(tmp_path, contents))
    assert_same_rows(files_df.select("file_path", "raw_bytes"), contents.items())
    assert files_df.selectExpr("spark_partition_id()").distinct().count() > 4


def test_single_history_directory_is_a_valid_source(spark, tmp_path):
    history_dir = write_file_tree(
        tmp_path / "history", {"1.run": b"{}", "2.run": b"", "prefs.json": b"{}"}
    )
    assert_same_rows(extraction.ingest_counts(spark, history_dir), [(3, 1, 1, 1)])


def test_scan_rejects_same_source_and_output_directory(spark, odd_folder):
    with pytest.raises(ValueError, match="different folders"):
        extraction.scan_documents(spark, odd_folder, f"file://{odd_folder}/")


def test_deduplication_writes_full_records_for_retained_runs(
    spark, odd_folder, tmp_path
):
    retained_ids = {
        row.run_id
        for row in archive.deduplicate_runs(spark, odd_folder, str(tmp_path)).collect()
    }
    expected = [
        run
        for run in read_parquet_records(odd_folder, "run_logs")
        if run["run_id"] in retained_ids
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/distinct_run_logs.parquet"), expected
    )


def test_csv_round_trip_preserves_nonempty_strings(spark, tmp_path):
    fragments = [*',"\\\t\n\r #\0\ufeff\u2028\x1a', "a", "é", "e\u0301", "🎲"]
    texts = [
        "".join(parts)
        for size in (1, 2, 3)
        for parts in product(fragments, repeat=size)
    ]
    texts += ["None", "null", "12", "\\N", "x" * 3_000_000]
    rows = [(text, number, text) for number, text in enumerate(texts)]
    schema = "first string, number bigint, last string"
    write_csv(
        create_small_dataframe(
            spark, [*rows, ("", None, None), (None, -1, "")], schema
        ),
        str(tmp_path / "table"),
    )
    assert_same_rows(
        read_csv(spark, str(tmp_path / "table"), schema),
        [*rows, (None, None, None), (None, -1, None)],
    )


def test_csv_export_uses_minimal_quoting_and_overwrites_output(spark, tmp_path):
    run = made_up.make_solo_run(
        1, True, character=" padded ", game_mode="", seed='a,"b"\\', start_time=17
    )
    source = made_up.write_data_folder(tmp_path / "source", run_logs=[run])
    for _ in range(2):
        assert archive.csv_round_trip(spark, source, str(tmp_path)).count() == 1
    lines = {
        line
        for file in (tmp_path / "runs_export").glob("*.csv")
        for line in file.read_text().splitlines()
    }
    header = "run_id,character,ascension,game_mode,seed,killed_by,start_time,win"
    assert lines == {header, '1, padded ,,,"a,""b""\\",,17,true'}


def test_keyed_table_replaces_all_rows_of_a_key_across_compactions(spark, tmp_path):
    schema = "id int, note string"
    table = KeyedTable(
        spark, str(tmp_path / "table"), ["id"], schema, max_changes=2, buckets=1
    )
    assert table.read().isEmpty()
    batches = [
        [(1, "a"), (1, "b"), (2, "c")],
        [(1, "d"), (3, "e")],
        [(3, "f"), (3, "g")],
        [(2, "h")],
        [],
        [(1, "i")],
    ]
    expected = []
    for rows in batches:
        previous_rows, batch_id = expected, table.next_batch()
        expected = [row for row in previous_rows if row[0] not in dict(rows)] + rows
        table.replace(create_small_dataframe(spark, rows, schema), batch_id)
        assert_same_rows(table.read(), expected)
        assert_same_rows(table.read(before=batch_id), previous_rows)
    assert sorted(
        int(path.parent.name[:8]) for path in (tmp_path / "table").glob("*/*-full")
    ) == [0, 3]


def test_keyed_table_compacts_only_changed_buckets(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), ["id"], "id bigint, note int", max_changes=1
    )
    table.overwrite(spark.range(100).selectExpr("id", "0 AS note"), batch=0)
    for batch_id in (1, 2):
        table.replace(
            spark.range(7, 8).selectExpr("id", f"{batch_id} AS note"), batch_id
        )
    (bucket,) = table.buckets_of(spark.range(7, 8))
    assert [path.name for path in tmp_path.glob("00000002-*/part=*")] == [
        f"part={bucket}-full"
    ]
    assert_same_rows(table.read(), [(n, 2 * (n == 7)) for n in range(100)])


def test_keyed_table_purges_deleted_keys_with_default_success_marker_disabled(
    spark, tmp_path
):
    schema = "id int, note string"
    table = KeyedTable(
        spark,
        str(tmp_path),
        ["id"],
        schema,
        exists="note IS NOT NULL",
        max_changes=1,
        buckets=1,
    )
    with preferring(
        spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    ):
        for batch_id, rows in enumerate(
            [[(1, "a"), (2, "b")], [(1, None)], [(3, "c")]]
        ):
            table.replace(create_small_dataframe(spark, rows, schema), batch_id)
    assert_same_rows(table.read(before=2), [(2, "b")])
    assert_same_rows(table.read_all_versions(), [(2, "b"), (3, "c")])


def test_stage_writes_to_checkpoint_directory(spark):
    files = workspace.stage(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_requires_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_preferred_config_respects_session_settings_and_reverts_on_exit(spark):
    unset_key = "spark.sql.files.maxRecordsPerFile"
    configured_key = "spark.sql.shuffle.partitions"
    with preferring(spark, {unset_key: "5", configured_key: "99"}):
        assert (spark.conf.get(unset_key), spark.conf.get(configured_key)) == ("5", "8")
    assert (spark.conf.get(unset_key), spark.conf.get(configured_key)) == ("0", "8")
