"""Tests that task count scales with the input while task size stays bounded. All input files are synthetic."""

import json

import pytest

from runlens.operators.ordering import with_row_number
from runlens.plans import profiling
from runlens.session import preferring
from tests.support import made_up
from tests.support.brute_force import Corpus
from tests.support.compare import assert_same_rows, read_csv_rows, get_physical_plan

TASK_BYTES = 200_000


@pytest.fixture
def small_tasks(spark):
    with preferring(spark, {"spark.runlens.taskBytes": str(TASK_BYTES)}):
        yield


def write_documents_folder(path, documents) -> str:
    contents = {
        f"p/{number}.run": json.dumps(document)
        for number, document in enumerate(documents)
    }
    return made_up.write_data_folder(path, run_files=made_up.make_file_rows(contents))


@pytest.mark.parametrize("files", [300, 1500])
def test_path_index_partition_size_is_bounded(spark, tmp_path, small_tasks, files):
    source = write_documents_folder(
        tmp_path, ({"text": f"{n:01000}"} for n in range(files))
    )
    index_df = profiling.walk_paths(spark, source)
    assert_same_rows(index_df, Corpus(source).walk_paths())
    partition_counts = (
        index_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(row["count"] for row in partition_counts) * 1000 < TASK_BYTES


def assert_bounded_report(spark, output_dir, job, files: int) -> None:
    """Assert the report is correct, sorted and not skewed by long values. Each task writes one CSV, so file sizes reveal skew."""
    documents = (
        {"long": f"{n:04000}", "none": [], "same": 1, "seed": n, "time": -n}
        for n in range(files)
    )
    source = write_documents_folder(output_dir / "source", documents)
    assert_same_rows(
        job(spark, source, str(output_dir)), getattr(Corpus(source), job.__name__)()
    )
    assert (
        max(part.stat().st_size for part in (output_dir / job.__name__).glob("*.csv"))
        < 5 * TASK_BYTES
    )
    pages = [
        (key, int(page))
        for key, page, *_ in read_csv_rows(output_dir / job.__name__)[1:]
    ]
    assert pages == sorted(pages)


def test_key_count_profile_partition_size_is_bounded(spark, tmp_path, small_tasks):
    assert_bounded_report(spark, tmp_path, profiling.key_count_profile, files=1000)


def test_key_avg_profile_partition_size_is_bounded(spark, tmp_path, small_tasks):
    assert_bounded_report(spark, tmp_path, profiling.key_avg_profile, files=1000)


def test_row_numbering_does_not_reshuffle_sorted_rows(spark):
    with preferring(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        numbered_df = with_row_number(
            spark.range(9).selectExpr("id % 2 AS name", "id"), ["name"], ["id"]
        )
        assert "hashpartitioning" not in get_physical_plan(numbered_df)
        assert_same_rows(numbered_df, [(n % 2, n, n // 2 + 1) for n in range(9)])
