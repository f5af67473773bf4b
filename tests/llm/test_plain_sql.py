"""Compare corpus jobs that are fully expressible in SQL with their reference queries."""

import random

import pytest

from runlens.llm import queries
from tests.llm.corpus import (
    mutate_text,
    make_edge_case_rows,
    random_text,
    write_data_folder,
)
from tests.support.compare import assert_same_rows, run_reference_sql

pytestmark = pytest.mark.parametrize(
    "job", [queries.near_duplicate_components, queries.passage_removals]
)


def test_job_matches_reference_sql_on_sample_data(spark, sample_folder, job):
    assert_same_rows(job(spark, sample_folder), run_reference_sql(job, sample_folder))


def test_job_matches_reference_sql_on_edge_cases_and_chained_edits(
    spark, tmp_path, job
):
    rng = random.Random(0)
    revisions = [random_text(rng, 120)]
    for _ in range(30):
        revisions.append(mutate_text(rng, revisions[-1], rng.randrange(5)))
    source = write_data_folder(
        tmp_path, documents=[*enumerate(revisions), *make_edge_case_rows()]
    )
    assert_same_rows(job(spark, source), run_reference_sql(job, source))
