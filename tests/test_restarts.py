"""Test that jobs produce the same rows after crashes, reruns and out-of-order input."""

import re
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.readwriter import DataFrameReader, DataFrameWriter

from runlens.plans import run_model, upkeep
from runlens.sources.keyed_table import KeyedTable
from runlens.streaming import files, sessions, uploads
from tests.support import made_up
from tests.support.brute_force import Corpus
from tests.support.compare import assert_same_rows, run_reference_sql


class Stopped(Exception):
    """Raised to simulate a process crash."""


def stop_after_writing(patch, path_fragment: str, committed: bool = True) -> None:
    """Patch the Parquet writer to raise ``Stopped`` after writing to a path containing ``path_fragment``."""
    original_parquet = DataFrameWriter.parquet

    def write_and_stop(writer, path, *args, **kwargs):
        if path_fragment not in path:
            return original_parquet(writer, path, *args, **kwargs)
        original_parquet(
            writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", committed
            ),
            path,
            *args,
            **kwargs,
        )
        raise Stopped(path)

    patch.setattr(DataFrameWriter, "parquet", write_and_stop)


def part_files(table_path) -> set[str]:
    return {file.name for file in table_path.glob("part-*")}


def test_model_build_resumes_and_detects_input_changes(
    spark, odd_folder, tmp_path, monkeypatch
):
    output = tmp_path / "model"
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        stop_after_writing(patch, "card_choices", committed=False)
        run_model.build_run_model(spark, odd_folder, str(output))
    parsed_part_files = part_files(output / "parsed_files.parquet")

    assert_same_rows(
        run_model.build_run_model(spark, odd_folder, str(output)),
        Corpus(odd_folder).build_run_model(),
    )
    assert part_files(output / "parsed_files.parquet") == parsed_part_files
    assert_same_rows(
        spark.read.parquet(f"{output}/rejected_files.parquet"),
        Corpus(odd_folder).quarantine_bad_files(),
    )

    subset_source = made_up.write_data_folder(
        tmp_path / "fewer", run_files=made_up.make_edge_case_files()[-3:]
    )
    assert_same_rows(
        run_model.build_run_model(spark, subset_source, str(output)),
        Corpus(subset_source).build_run_model(),
    )


def test_model_build_parses_only_newly_landed_files(spark, tmp_path):
    def build_model(folder_name, rows):
        source = made_up.write_data_folder(tmp_path / folder_name, run_files=rows)
        return run_model.build_run_model(spark, source, str(tmp_path)).select(
            "file_path", "reason"
        )

    build_model("earlier", made_up.make_file_rows({"p/1.run": "{}", "p/2.run": "{}"}))
    existing, updated, new = made_up.make_file_rows(
        dict.fromkeys(["p/1.run", "p/2.run", "p/3.run"], "[]")
    )
    manifest_df = build_model(
        "later",
        [
            existing,
            updated | {"landed_at": updated["landed_at"] + timedelta(days=1)},
            new,
        ],
    )
    assert_same_rows(
        manifest_df,
        [("p/1.run", None), ("p/2.run", "bad_root"), ("p/3.run", "bad_root")],
    )


@pytest.mark.parametrize(
    ("file_path", "flaw"),
    [("file_path", "key is repeated"), ("'p/0.run'", "without their run")],
)
def test_model_build_detects_duplicate_keys_and_orphan_rows(
    spark, tmp_path, file_path, flaw
):
    content = '{"players": [{"relics": [{"id": "RELIC.URN"}]}]}'
    source = made_up.write_data_folder(
        tmp_path / "source", run_files=made_up.make_file_rows({"p/1.run": content})
    )
    run_model.build_run_model(spark, source, str(tmp_path))
    relics_path = f"{tmp_path}/relics_held.parquet"
    invalid_df = spark.read.parquet(relics_path).selectExpr(
        f"{file_path} AS file_path", "* EXCEPT (file_path)"
    )
    invalid_df.write.parquet(relics_path, mode="append")
    with pytest.raises(run_model.ModelIntegrityError, match=flaw):
        run_model.build_run_model(spark, source, str(tmp_path))


@pytest.mark.parametrize("job", [upkeep.upsert_runs, upkeep.refresh_floor_state])
def test_upserts_tolerate_out_of_order_input_duplicates_and_crashes(
    spark, odd_folder, tmp_path, monkeypatch, job
):
    newest_first = sorted(
        made_up.make_edge_case_uploads(),
        key=lambda upload: upload["received_at"],
        reverse=True,
    )
    newer_source, older_source = (
        made_up.write_data_folder(
            tmp_path / name,
            run_logs=made_up.make_edge_case_archive(),
            run_uploads=batch,
        )
        for name, batch in (("newer", newest_first[:90]), ("older", newest_first[70:]))
    )
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        stop_after_writing(patch, "00000002-", committed=False)
        job(spark, newer_source, str(tmp_path))
    job(spark, newer_source, str(tmp_path), batches=2)
    assert_same_rows(
        job(spark, older_source, str(tmp_path), batches=1),
        run_reference_sql(job, odd_folder),
    )


@pytest.mark.parametrize(
    ("job", "last_write"),
    [
        (uploads.stream_daily_outcomes, "daily_outcomes/00000001"),
        (uploads.stream_win_rates, "win_rates/00000001"),
        (uploads.stream_win_rates, "run_versions/00000001"),
        (sessions.stream_play_sessions, "play_sessions/00000001"),
    ],
)
def test_upload_streams_recover_from_a_mid_batch_crash(
    spark, odd_folder, tmp_path, monkeypatch, job, last_write
):
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        stop_after_writing(patch, last_write)
        job(spark, odd_folder, str(tmp_path))
    assert_same_rows(
        job(spark, odd_folder, str(tmp_path)), run_reference_sql(job, odd_folder)
    )


@pytest.mark.parametrize(
    "job",
    [
        upkeep.upsert_runs,
        upkeep.refresh_floor_state,
        uploads.stream_win_rates,
        sessions.stream_play_sessions,
    ],
)
def test_single_upload_touches_one_bucket_per_table_and_replay_writes_none(
    spark, tmp_path, monkeypatch, job
):
    def make_upload(upload_id):
        fields = {
            "upload_id": upload_id,
            "profile_id": upload_id,
            "start_time": upload_id,
            "received_at": made_up.BASE_DATETIME,
        }
        return made_up.make_solo_run(upload_id % 100, True, is_delete=False, **fields)

    def list_bucket_paths():
        return {str(path) for path in output.glob("*/*/part=*")}

    def record_paths_and_read(reader, *paths):
        read_paths.update(path for path in paths if "/part=" in path)
        return original_parquet(reader, *paths)

    source = tmp_path / "source"
    output = tmp_path / "output"
    read_paths = set()
    original_parquet = DataFrameReader.parquet
    made_up.write_data_folder(source, run_logs=[])
    job(
        spark,
        made_up.append_table_file(
            source, "run_uploads", [make_upload(i) for i in range(100)]
        ),
        str(output),
    )
    initial_paths = list_bucket_paths()
    job(spark, str(source), str(output))
    assert list_bucket_paths() == initial_paths

    if job in (upkeep.upsert_runs, upkeep.refresh_floor_state):
        made_up.write_data_folder(source := tmp_path / "later", run_logs=[])
    # Exclude the full-table read for the job's return value, since it is not part of batch processing.
    original_read = KeyedTable.read

    def read_without_full_scan(table, before=None, buckets=None):
        return original_read(
            table, before, () if before is None and buckets is None else buckets
        )

    monkeypatch.setattr(KeyedTable, "read", read_without_full_scan)
    monkeypatch.setattr(DataFrameReader, "parquet", record_paths_and_read)
    job(
        spark,
        made_up.append_table_file(source, "run_uploads", [make_upload(107)]),
        str(output),
    )
    accessed_buckets = {
        re.search(r"(\w+)/[^/]+/part=(\d+)", path).groups()
        for path in read_paths | (list_bucket_paths() - initial_paths)
    }
    assert list_bucket_paths() > initial_paths and len(accessed_buckets) == len(
        dict(accessed_buckets)
    )


def test_floor_stream_deduplicates_uploads_across_restarts(spark, odd_folder, tmp_path):
    upload_rows = made_up.make_edge_case_uploads()
    for batch in (upload_rows[:120], upload_rows[60:]):
        source = made_up.append_table_file(tmp_path / "source", "run_uploads", batch)
        floor_state_df = uploads.stream_floor_state(spark, source, str(tmp_path))
    assert_same_rows(
        floor_state_df, run_reference_sql(uploads.stream_floor_state, odd_folder)
    )


def test_run_stream_resumes_and_reads_only_new_files(
    spark, odd_folder, tmp_path, monkeypatch
):
    file_rows = made_up.make_edge_case_files()
    files.stream_run_summary(
        spark,
        made_up.append_table_file(tmp_path / "source", "run_files", file_rows[::2]),
        str(tmp_path),
    )
    first_batch_files = part_files(tmp_path / "run_summary" / "batch=0")
    source = made_up.append_table_file(
        tmp_path / "source", "run_files", file_rows[1::2]
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        stop_after_writing(patch, "run_summary/batch=1")
        files.stream_run_summary(spark, source, str(tmp_path))
    assert_same_rows(
        files.stream_run_summary(spark, source, str(tmp_path)),
        Corpus(odd_folder).stream_run_summary(),
    )
    assert part_files(tmp_path / "run_summary" / "batch=0") == first_batch_files


def test_running_stream_ingests_newly_landed_files(spark, tmp_path, monkeypatch):
    first_file, *later_files = made_up.make_file_rows(
        {f"p/{i}.run": "{}" for i in range(3)}
    )
    source = made_up.append_table_file(tmp_path / "source", "run_files", [first_file])
    original_append_batch = files.append_batch

    def append_batch_and_add_files(df, path, batch_id):
        original_append_batch(df, path, batch_id)
        if path.endswith("run_summary"):
            if batch_id == 1:
                raise Stopped(path)
            for file in later_files:
                made_up.append_table_file(tmp_path / "source", "run_files", [file])

    monkeypatch.setattr(files, "append_batch", append_batch_and_add_files)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        files.stream_run_summary(spark, source, str(tmp_path), every="1 second")
    assert spark.read.parquet(f"{tmp_path}/run_summary").count() == 3


def test_each_new_path_is_reported_exactly_once(
    spark, odd_folder, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        stop_after_writing(patch, "new_paths/batch=1")
        files.stream_new_paths(spark, odd_folder, str(tmp_path))
    expected = list(Corpus(odd_folder).stream_new_paths())
    assert_same_rows(files.stream_new_paths(spark, odd_folder, str(tmp_path)), expected)
    reported_df = spark.read.parquet(f"{tmp_path}/new_paths").select("key_path", "type")
    assert_same_rows(reported_df, [row[:2] for row in expected])


def test_late_upload_merges_two_sessions(spark, tmp_path):
    def ingest_uploads(*start_times):
        rows = [
            made_up.make_solo_run(
                7,
                start == 0,
                upload_id=start,
                profile_id=1,
                start_time=start,
                is_delete=False,
            )
            | {"received_at": made_up.BASE_DATETIME + timedelta(weeks=1)}
            for start in start_times
        ]
        source = made_up.append_table_file(tmp_path / "source", "run_uploads", rows)
        return sessions.stream_play_sessions(spark, source, str(tmp_path))

    separate_session = (1, 21601, 21601, 1, 1, 0)
    assert_same_rows(
        ingest_uploads(0, 14400, 21601),
        [(1, 0, 0, 1, 1, 1), (1, 14400, 14400, 1, 1, 0), separate_session],
    )
    assert_same_rows(
        ingest_uploads(7200, 0), [(1, 0, 14400, 3, 1, 1), separate_session]
    )
