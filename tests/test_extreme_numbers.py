"""Tests that jobs do not fail with an overflow on edited save files, which can contain any 64-bit integer."""

import math
import random

import pytest

from runlens.cli import JOBS
from runlens.plans import analysis, archive, modelling
from runlens.streaming import sessions, uploads
from tests.support import made_up
from tests.support.compare import collect_records

EXTREME_VALUES = (2**63 - 1, -(2**63), 2**62, 2**31, -(2**31) - 1)
ID_COLUMNS = ("run_id", "upload_id")
JOBS_WITH_ARITHMETIC = [
    *analysis.__all__,
    *modelling.__all__,
    archive.relics_held.__name__,
    archive.state_ledger_audit.__name__,
    uploads.stream_daily_outcomes.__name__,
    sessions.stream_play_sessions.__name__,
]


def inject_extreme_values(value, rng: random.Random):
    """Build synthetic test data by replacing about 10% of integers outside ``ID_COLUMNS`` with extreme values."""
    if isinstance(value, dict):
        return {
            key: member if key in ID_COLUMNS else inject_extreme_values(member, rng)
            for key, member in value.items()
        }
    if isinstance(value, list):
        return [inject_extreme_values(element, rng) for element in value]
    return (
        rng.choice(EXTREME_VALUES)
        if type(value) is int and rng.random() < 0.1
        else value
    )


@pytest.fixture(scope="module")
def edited_folder(tmp_path_factory) -> str:
    return made_up.write_data_folder(
        tmp_path_factory.mktemp("edited"),
        run_logs=[
            inject_extreme_values(run, random.Random(run["run_id"]))
            for run in made_up.make_edge_case_archive()
        ],
        run_uploads=[
            inject_extreme_values(upload, random.Random(upload["upload_id"]))
            for upload in made_up.make_edge_case_uploads()
        ],
    )


@pytest.mark.parametrize("name", JOBS_WITH_ARITHMETIC)
def test_job_returns_rows_without_nan(spark, edited_folder, name):
    rows = collect_records(JOBS[name](spark, edited_folder))
    assert rows
    assert not any(
        isinstance(value, float) and math.isnan(value)
        for row in rows
        for value in row.values()
    )
