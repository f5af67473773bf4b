"""Tests for the CLI, run in the shared test Spark session."""

import pytest

from runlens import cli
from tests.support import made_up
from tests.support.compare import read_csv_rows, read_parquet_records


@pytest.fixture
def source(spark, tmp_path, monkeypatch) -> str:
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    files = made_up.make_file_rows({"p/1.run": '{"acts": ["A"]}', "p/2.run": ""})
    return made_up.write_data_folder(tmp_path / "source", run_files=files)


def test_passes_options_to_job(source, tmp_path, capsys):
    assert cli.main(["path_profile", source, str(tmp_path), "--depth", "1"]) == 0
    assert read_csv_rows(tmp_path / "path_profile")[1:] == [["acts", "list", "1"]]
    assert "acts" in capsys.readouterr().out


def test_output_table_name_defaults_to_job_name(source, tmp_path):
    assert cli.main(["ingest_counts", source, str(tmp_path)]) == 0
    assert read_parquet_records(tmp_path, "ingest_counts") == [
        {"listed": 2, "ignored": 0, "processed": 1, "failed": 1}
    ]


def test_strict_mode_failure_reports_file_and_writes_no_output(
    source, tmp_path, capsys
):
    assert cli.main(["key_types", source, str(tmp_path / "out"), "--strict"]) == 1
    assert "p/2.run: bad_json" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_one_folder_option_excludes_subfolders(source, tmp_path):
    (tmp_path / "history" / "old").mkdir(parents=True)
    for name in ("1.run", "2.run", "old/3.run"):
        (tmp_path / "history" / name).write_text("{}")
    assert (
        cli.main(
            [
                "mean_acts_completed",
                str(tmp_path / "history"),
                str(tmp_path),
                "--one-folder",
            ]
        )
        == 0
    )
    assert read_parquet_records(tmp_path, "mean_acts_completed") == [
        {"runs": 2, "mean_acts_completed": 0.0}
    ]


def test_missing_table_reports_clear_error(source, capsys):
    assert cli.main(["floor_survival", source]) == 1
    assert "run_logs.parquet does not exist" in capsys.readouterr().err


def test_unknown_field_reports_clear_error(source, capsys):
    assert cli.main(["win_rate_by", source, "--by", "colour"]) == 1
    assert "unknown fields ['colour']" in capsys.readouterr().err


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.JOBS)
