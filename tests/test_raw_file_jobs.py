"""Test each raw-file job against its brute-force reference implementation."""

from functools import cache

import pytest

from runlens.cli import JOBS
from runlens.operators.extraction import with_run_ids
from runlens.plans import extraction, profiling, report
from runlens.sources.tables import read_archive
from tests.support import made_up
from tests.support.brute_force import Corpus
from tests.support.compare import assert_same_rows, run_reference_sql, collect_records

get_reference_jobs = cache(Corpus)


@pytest.mark.parametrize("name", [name for name in JOBS if hasattr(Corpus, name)])
def test_job_matches_brute_force(spark, folder, name):
    assert_same_rows(
        JOBS[name](spark, folder), getattr(get_reference_jobs(folder), name)()
    )


def test_archive_preserves_all_typed_fields(spark, odd_folder, tmp_path):
    extraction.archive_run_files(spark, odd_folder, str(tmp_path))
    archive_df = read_archive(spark, str(tmp_path)).drop("run_id", "profile_id")
    assert_same_rows(archive_df, get_reference_jobs(odd_folder).runs.values())


def test_run_ids_are_unique_despite_hash_collisions(spark):
    files_df = spark.range(200).selectExpr("concat('p/', id, '.run') AS file_path")
    assert (
        with_run_ids(files_df, hash_digits=1).select("run_id").distinct().count() == 200
    )


def test_raw_file_reports_match_reference_sql_on_the_archive(
    spark, odd_folder, tmp_path
):
    runs = [
        {"run_id": run_id, **run}
        for run_id, run in enumerate(get_reference_jobs(odd_folder).runs.values())
    ]
    archive_folder = made_up.write_data_folder(
        tmp_path / "archive", run_logs=runs, run_uploads=[]
    )
    report.performance_report(spark, odd_folder, str(tmp_path))
    for name in report.REPORT_TABLES.keys() - {"scorecard"}:
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/{name}.parquet"),
            run_reference_sql(JOBS[name], archive_folder),
        )


def test_approx_cardinalities_are_within_tolerance(spark, folder):
    exact_counts = get_reference_jobs(folder).scalar_counts(with_nulls=False)
    rows = collect_records(profiling.approx_path_cardinality(spark, folder))
    assert sorted(row["key_path"] for row in rows) == sorted(exact_counts)
    for row in rows:
        counts = exact_counts[row["key_path"]]
        assert row["occurrences"] == counts.total()
        assert row["approx_distinct"] == pytest.approx(len(counts), rel=0.05)


def test_approx_frequent_values_includes_frequent_and_excludes_rare_values(
    spark, folder
):
    exact_counts = get_reference_jobs(folder).scalar_counts(with_nulls=True)
    rows = collect_records(profiling.approx_frequent_values(spark, folder))
    totals = {path: counts.total() for path, counts in exact_counts.items()}
    frequent = {
        (path, value)
        for path in exact_counts
        for value, count in exact_counts[path].items()
        if 20 * count >= totals[path]
    }
    assert frequent <= {(row["key_path"], row["value"]) for row in rows}
    for row in rows:
        counts = exact_counts[row["key_path"]]
        assert row["path_total"] == counts.total() <= 25 * counts[row["value"]]
        assert row["approx_count"] == pytest.approx(
            counts[row["value"]], abs=0.01 * counts.total()
        )
